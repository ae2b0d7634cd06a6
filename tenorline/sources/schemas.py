"""Schema definitions and enforcement for the raw tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenorline.errors import InputError
from tenorline.operators.quality import require_columns

# Timestamp of the load that ingested a row. Loads are append-only.
LOAD_TS = "ingestion_ts"

_BUSINESS_COLUMNS = {
    # Also has one double column per tenor, detected by column name.
    "dv01_positions": {
        "legal_id": "bigint",
        "feed": "string",
        "asset_type": "string",
        "inception_date": "date",
        "program_code": "string",
        "security_currency": "string",
        "source_system": "string",
    },
    "rate_shocks": {
        "scenario": "bigint",
        "currency": "string",
        "tenor": "double",
        "shocks": "double",
        "effective_date": "date",
    },
    "average_shocks": {
        "scenario": "string",
        "currency": "string",
        "avg_shocks": "double",
        "reporting_date": "date",
    },
    "portfolio_hierarchy": {
        "portfolio": "string",
        "tam_segment_name": "string",
        "tax_rate": "double",
        "reporting_date_key": "int",
        "target_currency_name": "string",
        "liability_segment_name": "string",
        "product_type_name": "string",
    },
    "sensitivities": {
        "portfolio": "string",
        "country_name": "string",
        "tax_indicator_name": "string",
        "balance_sheet_component_name": "string",
        "ifrs_earnings_component_name": "string",
        "scenario_name": "string",
        "amount": "double",
        "source_file": "string",
        "reporting_date": "date",
    },
    "dim_members": {
        "member_key": "bigint",
        "dim_name": "string",
        "member_name": "string",
        "member_date": "date",
        "forecast_seq": "int",
    },
    "portfolio_mapping": {
        "program_code": "string",
        "legal_id": "bigint",
        "security_currency": "string",
        "portfolio": "string",
    },
    "fx_rates": {
        "currency_code": "string",
        "bs_rate": "double",
        "is_rate": "double",
        "rate_date": "date",
    },
    "segment_gamma": {
        "tam_segment_name": "string",
        "currency_code": "string",
        "ir_gamma": "double",
        "reporting_date": "date",
        "run_date": "date",
    },
    "par_curves": {
        "currency_code": "string",
        "curve_name": "string",
        "tenor": "double",
        "parcurvevalue": "double",
        "reporting_date": "date",
    },
    "reference_portfolio": {
        "liability_segment_name": "string",
        "currency_code": "string",
        "curve_name": "string",
        "tenor": "double",
        "refportvalue": "double",
        "reporting_date": "date",
    },
    "capital_shocks": {
        "currency": "string",
        "scenario": "string",
        "tenor": "double",
        "is_urr": "boolean",
        "shocks_bps": "double",
    },
    "swap_spreads": {
        "portfolio": "string",
        "tenor": "double",
        "swap_rate": "double",
        "govt_rate": "double",
    },
}

SCHEMAS = {
    table: {**columns, LOAD_TS: "timestamp_ntz"}
    for table, columns in _BUSINESS_COLUMNS.items()
}

# Types in the same family may be cast to one another.
_TYPE_FAMILIES = (
    {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"},
    {"date", "timestamp", "timestamp_ntz"},
    {"boolean"},
)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def enforce_schema(
    df: DataFrame, schema: Mapping[str, str], table: str, optional: Collection[str] = ()
) -> DataFrame:
    """Cast ``df`` to ``schema``, or raise an error naming the table and the missing or incompatible column.

    Strings, including padded numbers, can be cast to any type; values that fail to cast become null. Columns that
    already have the declared type are not cast, which preserves predicate pushdown.
    """
    require_columns(df, [name for name in schema if name not in optional], table)
    mismatches = {
        name: actual_type
        for name, actual_type in df.dtypes
        if schema.get(name, actual_type) != actual_type
    }
    for name, actual_type in mismatches.items():
        type_pair = {actual_type.partition("(")[0], schema[name]}
        if actual_type != "void" and not any(
            type_pair <= family | {"string"} for family in _TYPE_FAMILIES
        ):
            raise InputError(
                f"Table {table} has {actual_type} in column {name}, where {schema[name]} is declared"
            )
    return (
        df.withColumns({name: col(name).try_cast(schema[name]) for name in mismatches})
        if mismatches
        else df
    )
