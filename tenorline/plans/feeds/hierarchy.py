"""Current versions and change history of the portfolio hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lag, lead, struct

from tenorline.functions.text import normalize_text
from tenorline.operators.selection import get_latest_per_key, deduplicate_by_key

TRACKED_ATTRIBUTES = (
    "tam_segment_name",
    "tax_rate",
    "target_currency_name",
    "product_type_name",
)


def get_current_versions(hierarchy: DataFrame) -> DataFrame:
    """Return the latest version of each portfolio in a single load, keeping tied rows so they remain visible."""
    versions = hierarchy.select(
        normalize_text("portfolio").alias("portfolio_norm"),
        "portfolio",
        "reporting_date_key",
        "tam_segment_name",
        "tax_rate",
        "target_currency_name",
        "liability_segment_name",
        "product_type_name",
    )
    return get_latest_per_key(versions, ["portfolio_norm"], "reporting_date_key")


def build_validity_periods(hierarchy: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods per portfolio. ``valid_to_key`` is exclusive, or null for the current period.

    Rows are first deduplicated to one per version, so a window partition holds at most one row per calendar day.
    """
    normalized = hierarchy.dropna(subset=["portfolio", "reporting_date_key"]).select(
        normalize_text("portfolio").alias("portfolio"),
        col("reporting_date_key").alias("valid_from_key"),
        *TRACKED_ATTRIBUTES,
    )
    tie_breakers = [asc_nulls_last(name) for name in TRACKED_ATTRIBUTES]
    versions = deduplicate_by_key(
        normalized, ["portfolio", "valid_from_key"], tie_breakers
    )
    window = Window.partitionBy("portfolio").orderBy("valid_from_key")
    attributes = struct(*TRACKED_ATTRIBUTES)
    changes = versions.withColumn(
        "unchanged", attributes.eqNullSafe(lag(attributes).over(window))
    ).filter("NOT unchanged")
    valid_to = lead("valid_from_key").over(window).alias("valid_to_key")
    return changes.select("portfolio", "valid_from_key", valid_to, *TRACKED_ATTRIBUTES)
