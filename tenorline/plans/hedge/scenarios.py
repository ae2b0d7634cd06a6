"""Transform raw shock loads into one curve per currency and scenario."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from tenorline.functions.text import normalize_code, parse_integer
from tenorline.functions.vectors import pivot_to_vector, vector_min
from tenorline.operators.joins import lookup, resolve_key
from tenorline.operators.selection import smallest_per_key
from tenorline.plans.hedge.exposure import tenor_index
from tenorline.plans.hedge.settings import CURRENCY_COLUMN, QUARTER_COLUMN


def clean_shocks(shocks: DataFrame, tenor_places: int) -> DataFrame:
    """Normalize the currency and tenor join keys.

    Tenors are rounded because source precision varies: one month can arrive as 0.083333 or 0.08333333, for example.
    """
    return shocks.withColumns(
        {
            "currency": normalize_code("currency"),
            "tenor": F.round("tenor", tenor_places),
        }
    )


def build_shock_cube(shocks: DataFrame, tenor_places: int) -> DataFrame:
    """Deduplicate shocks per quarter, currency, tenor and scenario, keeping the minimum and the source row count."""
    grouped_shocks = clean_shocks(shocks, tenor_places).groupBy(
        QUARTER_COLUMN, "currency", "tenor", "scenario"
    )
    return grouped_shocks.agg(
        F.min("shocks").alias("shocks"), count("*").alias("source_rows")
    )


def shock_curves(
    shocks: DataFrame,
    tenor_months: Sequence[int],
    tenor_places: int,
    keys: Sequence[str] = (QUARTER_COLUMN,),
) -> DataFrame:
    """Pivot the minimum shock per tenor into one ``shocks`` array per currency and scenario.

    This makes a loss a single dot product instead of a join and a sum per tenor. Scenarios that have none of the
    requested tenors are dropped.
    """
    indexed_shocks = shocks.dropna(subset=["currency", "scenario"]).withColumn(
        "slot", tenor_index(tenor_months, tenor_places)
    )
    grouped_shocks = indexed_shocks.dropna(subset=["slot"]).groupBy(
        *keys, normalize_code("currency").alias("currency"), "scenario"
    )
    return grouped_shocks.agg(
        pivot_to_vector("min", "slot", "shocks", len(tenor_months)).alias("shocks")
    )


def shock_coverage(
    shocks: DataFrame,
    tenor_months: Sequence[int],
    tenor_places: int,
    by_tenor: bool = False,
) -> DataFrame:
    """Return every quarter and currency in ``shocks``, flagged ``priceable`` if it has rows in ``shock_curves``.

    ``by_tenor`` adds the ``sound`` array at the cost of a shuffle by scenario. Each element is true if every scenario
    with that tenor has a value, false if any has only nulls, and null if no scenario has the tenor.
    """
    indexed_shocks = shocks.withColumns(
        {
            CURRENCY_COLUMN: normalize_code("currency"),
            "slot": tenor_index(tenor_months, tenor_places),
        }
    )
    is_priceable = bool_or(col("scenario").isNotNull() & col("slot").isNotNull()).alias(
        "priceable"
    )
    if not by_tenor:
        return indexed_shocks.groupBy(QUARTER_COLUMN, CURRENCY_COLUMN).agg(is_priceable)
    return (
        indexed_shocks.withColumn("sound", col("shocks").isNotNull())
        .groupBy(QUARTER_COLUMN, CURRENCY_COLUMN, "scenario")
        .agg(
            is_priceable,
            pivot_to_vector("max", "slot", "sound", len(tenor_months)).alias("sound"),
        )
        .groupBy(QUARTER_COLUMN, CURRENCY_COLUMN)
        .agg(
            bool_or("priceable").alias("priceable"),
            vector_min("sound", len(tenor_months)).alias("sound"),
        )
    )


def parse_average_shocks(average_shocks: DataFrame) -> DataFrame:
    """Normalize currency codes and parse padded scenario numbers as integers."""
    return average_shocks.withColumns(
        {"currency": normalize_code("currency"), "scenario": parse_integer("scenario")}
    )


def clean_average_shocks(average_shocks: DataFrame) -> DataFrame:
    """Deduplicate average shocks, keeping the minimum per quarter, currency and scenario."""
    parsed_shocks = parse_average_shocks(average_shocks).select(
        QUARTER_COLUMN, "currency", "scenario", "avg_shocks"
    )
    return smallest_per_key(parsed_shocks, "avg_shocks")


def get_covered_currencies(shock_table: DataFrame) -> DataFrame:
    """Return the quarter and normalized currency of every shock or average shock row, including invalid rows."""
    return shock_table.select(
        QUARTER_COLUMN, normalize_code("currency").alias(CURRENCY_COLUMN)
    )


def with_source_currency(
    df: DataFrame, covered_currencies: DataFrame, fallback: str, output_column: str
) -> DataFrame:
    """Add the currency whose shocks apply: the row's own if it is in ``covered_currencies``, else ``fallback``."""
    return resolve_key(
        df,
        CURRENCY_COLUMN,
        covered_currencies,
        fallback,
        output_column,
        within=[QUARTER_COLUMN],
    )


def build_currency_scenarios(
    holdings: DataFrame, curves: DataFrame, average_shocks: DataFrame | None = None
) -> DataFrame:
    """Return the applicable ``shocks`` per holding currency and scenario, plus ``avg_shocks`` if provided.

    ``holdings`` maps each currency to its ``shock_currency`` and ``average_currency``. Both lookups run here, before
    the join with holdings fans out the scenario rows.
    """
    source_columns = (
        ["shock_currency"]
        if average_shocks is None
        else ["shock_currency", "average_currency"]
    )
    currency_mapping = holdings.select(
        QUARTER_COLUMN, CURRENCY_COLUMN, *source_columns
    ).distinct()
    mapped_curves = curves.withColumnRenamed("currency", "shock_currency").join(
        currency_mapping, [QUARTER_COLUMN, "shock_currency"]
    )
    if average_shocks is None:
        return mapped_curves
    join_keys = {
        QUARTER_COLUMN: QUARTER_COLUMN,
        "currency": "average_currency",
        "scenario": "scenario",
    }
    return lookup(mapped_curves, average_shocks, join_keys, "average shock").drop(
        "average_currency"
    )
