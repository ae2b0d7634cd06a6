"""SQL fragments shared by the ``sql`` modules, which define a DuckDB reference implementation of each query.

The reference queries follow the business rules step by step, without the optimizations of the Spark plans, and the
tests compare the results of both. They expect each raw table to be registered as a view of the same name.
"""

from tenorline.functions.dates import quarter_end_before
from tenorline.plans.defaults import RUN_DATE

QUARTER_END = f"DATE '{quarter_end_before(RUN_DATE)}'"


def clean_code_sql(expr: str) -> str:
    """Return SQL that trims and upper-cases ``expr``."""
    return f"upper(trim({expr}, ' '))"


def normalize_text_sql(expr: str) -> str:
    """Return SQL that upper-cases and trims ``expr``, collapsing each run of separators into a single space."""
    return f"trim(regexp_replace(upper({expr}), '[[:space:]_-]+', ' ', 'g'), ' ')"


def round_half_up_sql(expr: str, places: int) -> str:
    """Return SQL that rounds a double using its decimal string representation, with ties rounded away from zero."""
    return f"coalesce(round(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38, 22)), {places})::DOUBLE, {expr})"


def latest_load_sql(table: str, where: str = "true", per: str = "") -> str:
    """Return a subquery that filters ``table``, then keeps rows with the latest ``ingestion_ts`` in each ``per`` group."""
    partition_clause = f"PARTITION BY {per}" if per else ""
    return f"(SELECT * FROM {table} WHERE {where} QUALIFY ingestion_ts = max(ingestion_ts) OVER ({partition_clause}))"


def latest_period_sql(table: str, where: str = "true") -> str:
    """Return a subquery that selects the latest load of the most recent reporting date."""
    return latest_load_sql(
        table,
        f"{where} AND reporting_date = (SELECT max(reporting_date) FROM {table} WHERE {where})",
    )


def unpivot_positions_sql(positions: str) -> str:
    """Return a subquery that normalizes codes and unpivots the DV01 columns into one row per position and tenor."""
    return f"""(
    SELECT feed, asset_type, inception_date, ingestion_ts, {clean_code_sql("program_code")} AS program_code, legal_id,
           {clean_code_sql("security_currency")} AS security_currency,
           regexp_extract(cell, '_([0-9]+)m', 1)::INTEGER AS tenor_months, dv01
    FROM {positions} UNPIVOT INCLUDE NULLS (dv01 FOR cell IN (COLUMNS('^dv01_[0-9]+m$'))))"""


def null_safe_equals_sql(left_alias: str, right_alias: str, *columns: str) -> str:
    """Return a null-safe equality join condition on ``columns``."""
    return " AND ".join(
        f"{left_alias}.{column} IS NOT DISTINCT FROM {right_alias}.{column}"
        for column in columns
    )
