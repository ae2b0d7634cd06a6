"""Star schema reports that join the fact table to its dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, trunc

from tenorline.operators.joins import join_on
from tenorline.operators.selection import smallest_per_key
from tenorline.plans.warehouse.dimensions import UNKNOWN_KEY, Dimensions

UNKNOWN_CURRENCY = "UNKNOWN"


def compute_monthly_capital(facts_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute average, peak and closing daily capital per month and currency, excluding facts without a date."""

    def build_lookup(dimension: str, column_name: str) -> DataFrame:
        members_df = dimensions[dimension].filter(col("member_key") != UNKNOWN_KEY)
        return smallest_per_key(members_df, "natural_key").withColumnRenamed(
            "natural_key", column_name
        )

    totals_df = facts_df.groupBy("forecast_date_key", "currency_key").agg(
        F.sum("post_adjusted_amount").alias("capital"), count("*").alias("fact_rows")
    )
    with_date_df = join_on(
        totals_df,
        build_lookup("date", "day").dropna(),
        {"member_key": "forecast_date_key"},
    )
    enriched_df = join_on(
        with_date_df,
        build_lookup("currency", "currency_code"),
        {"member_key": "currency_key"},
        "left",
    )
    daily_df = (
        enriched_df.fillna(UNKNOWN_CURRENCY, ["currency_code"])
        .groupBy("day", "currency_code")
        .agg(F.sum("capital").alias("capital"), F.sum("fact_rows").alias("fact_rows"))
    )
    return daily_df.groupBy(
        trunc("day", "month").alias("month_start"), "currency_code"
    ).agg(
        count("*").alias("day_count"),
        F.sum("fact_rows").alias("fact_rows"),
        avg("capital").alias("average_capital"),
        F.max("capital").alias("peak_capital"),
        max_by("capital", "day").alias("closing_capital"),
    )
