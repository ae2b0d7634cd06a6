"""Management reports on the daily capital history, which has one row per forecast date and series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_distinct, desc, grouping_id, lag

from tenorline.operators.selection import top_n_per_key
from tenorline.plans.capital.settings import SERIES_KEY

ROLLUP_LEVELS = ("country_name", "currency_code", "product_type")


def roll_up_capital(history: DataFrame) -> DataFrame:
    """Roll up daily capital and portfolio counts at each level from company total (depth 0) to product type."""
    grouping_sets = [
        ["forecast_date", *ROLLUP_LEVELS[:depth]]
        for depth in range(len(ROLLUP_LEVELS) + 1)
    ]
    totals = history.groupingSets(grouping_sets, "forecast_date", *ROLLUP_LEVELS).agg(
        (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("ir_ec_down").alias("ir_ec_down"),
        count_distinct("portfolio").alias("portfolio_count"),
    )
    return totals.select(
        "forecast_date", "depth", *ROLLUP_LEVELS, "ir_ec_down", "portfolio_count"
    )


def get_top_daily_movers(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's ``top_n`` series by absolute capital change since their previous forecast, rounded to cents."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("forecast_date")
    lag_columns = {
        "previous_date": lag("forecast_date").over(series_window),
        "previous_ec": lag("ir_ec_down").over(series_window),
    }
    abs_change = F.round(F.abs(col("ir_ec_down") - col("previous_ec")), 2)
    changes = (
        history.withColumns(lag_columns)
        .dropna(subset=["previous_date"])
        .withColumn("movement", abs_change)
    )
    movers = top_n_per_key(
        changes, ["forecast_date"], [desc("movement"), *SERIES_KEY], top_n, "mover_rank"
    )
    return movers.select(
        "forecast_date", "mover_rank", *SERIES_KEY, *lag_columns, "ir_ec_down"
    )
