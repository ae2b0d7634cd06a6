"""Run calendar mapping each run date to its reporting dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenorline.functions.dates import date_key, next_month_start, previous_quarter_end
from tenorline.operators.asof import asof_join
from tenorline.operators.selection import smallest_per_key
from tenorline.runtime.concurrency import run_concurrently
from tenorline.sources.loads import get_latest_load


def build_date_context(dim_members: DataFrame) -> DataFrame:
    """Return the previous quarter end, position date and latest forecast date for each run date.

    Dates before the first forecast are excluded.
    """
    calendar, forecast_calendar = run_concurrently(
        dim_members.sparkSession,
        lambda: get_latest_load(dim_members, col("dim_name") == "date"),
        lambda: get_latest_load(dim_members, col("dim_name") == "forecast_date"),
    )
    run_dates = (
        calendar.select(col("member_date").alias("run_date")).dropna().distinct()
    )
    forecasts = forecast_calendar.select(
        col("member_date").alias("forecast_date"), "forecast_seq"
    )
    joined = asof_join(
        run_dates,
        smallest_per_key(forecasts, "forecast_seq"),
        "run_date",
        "forecast_date",
    )
    quarter_end = previous_quarter_end("run_date")
    return joined.dropna(subset=["forecast_date"]).select(
        "run_date",
        date_key("run_date").alias("date_key"),
        quarter_end.alias("previous_quarter_end"),
        next_month_start(quarter_end).alias("position_date"),
        "forecast_date",
        date_key("forecast_date").alias("forecast_date_key"),
        "forecast_seq",
    )
