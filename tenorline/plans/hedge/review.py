"""Hedge effectiveness reports: DV01 gap ladder, scenario regression, quarterly trend and backtest."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lag,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tenorline.functions.dates import is_quarter_end
from tenorline.functions.numbers import sum_legs
from tenorline.functions.text import normalize_text
from tenorline.operators.joins import join_on, join_rounded
from tenorline.operators.reshape import pivot_values
from tenorline.plans.capital.market import compute_daily_rating_moves
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import (
    BANK,
    BOND,
    CURRENCY_COLUMN,
    LIABILITY,
    QUARTER_COLUMN,
    HedgeSettings,
)
from tenorline.runtime.concurrency import run_concurrently
from tenorline.sources.loads import (
    list_business_dates,
    get_latest_load_per_key,
    latest_period,
)
from tenorline.sources.tables import Tables


def build_gap_ladder(partial_dv01: DataFrame) -> DataFrame:
    """Return each portfolio's asset and liability DV01 by tenor, with the net and cumulative net DV01."""
    legs = {"bond_dv01": BOND, "liability_dv01": LIABILITY, "bank_dv01": BANK}
    classified_dv01 = partial_dv01.dropna(subset=["asset_holding"]).withColumn(
        "portfolio", normalize_text("portfolio")
    )
    ladder = pivot_values(
        classified_dv01,
        ["portfolio", CURRENCY_COLUMN, "tenor"],
        "asset_holding",
        legs,
        "sum_partial_dv01",
        F.sum,
    )
    tenor_window = Window.partitionBy("portfolio", CURRENCY_COLUMN).orderBy("tenor")
    net_dv01 = sum_legs(*legs)
    return ladder.withColumns(
        {
            "net_dv01": net_dv01,
            "cumulative_net_dv01": F.sum(net_dv01).over(tenor_window),
        }
    )


def fit_effectiveness_regression(model: HedgeModel) -> DataFrame:
    """Regress bond loss on liability loss per portfolio and currency. A perfect hedge has slope -1."""
    x, y = "losses_ha_liab", "losses_ha_bond"

    def has_variance(column: str) -> Column:
        return F.min(column) != F.max(column)

    losses = model.losses_by(normalize_text("portfolio").alias("portfolio"))
    return (
        losses.filter(col("portfolio").isNotNull() & col(CURRENCY_COLUMN).isNotNull())
        .groupBy("portfolio", CURRENCY_COLUMN)
        .agg(
            count("*").alias("scenario_count"),
            when(has_variance(x), regr_slope(y, x)).alias("slope"),
            when(has_variance(x), regr_intercept(y, x)).alias("intercept"),
            when(has_variance(x) & has_variance(y), regr_r2(y, x)).alias("r_squared"),
        )
    )


def compute_at_risk_by_quarter(
    tables: Tables, settings: HedgeSettings = HedgeSettings()
) -> DataFrame:
    """Compute loss percentiles for every quarter with shocks, using each quarter's latest loads.

    ``previous_p95_ha`` holds the previous quarter's percentile of the total loss.
    """
    quarter_ends = list_business_dates(
        tables.read("rate_shocks").filter(is_quarter_end("effective_date")),
        "effective_date",
    )
    percentiles = HedgeModel(tables, quarter_ends, settings).percentiles()
    quarter_window = Window.partitionBy(CURRENCY_COLUMN).orderBy(QUARTER_COLUMN)
    return percentiles.withColumn("previous_p95_ha", lag("p95_ha").over(quarter_window))


def backtest_at_risk(model: HedgeModel) -> DataFrame:
    """Compare the realised loss from government curve moves with the percentile loss for each day after quarter end."""
    curves = model.inputs.tables.read("par_curves")
    quarter_end = model.quarter_end
    percentiles, opening_curves, daily_curves = run_concurrently(
        model.spark,
        lambda: model.percentiles(["ha"]),
        lambda: latest_period(curves, "reporting_date", quarter_end),
        lambda: get_latest_load_per_key(
            curves.filter(col("reporting_date") > quarter_end), ["reporting_date"]
        ),
    )
    rate_moves = compute_daily_rating_moves(daily_curves, opening_curves).filter(
        col("move_govt").isNotNull()
    )
    tenor_points = inline(arrays_zip(lit(model.tenors).alias("tenor"), "exposure"))
    holdings_by_tenor = model.holdings.dropna(subset=["asset_holding"]).select(
        CURRENCY_COLUMN, tenor_points
    )
    exposures = holdings_by_tenor.groupBy(CURRENCY_COLUMN, "tenor").agg(
        F.sum("exposure").alias("exposure")
    )
    realised_losses = (
        join_rounded(
            exposures,
            rate_moves,
            {"currency_code": CURRENCY_COLUMN},
            "tenor",
            model.settings.tenor_places,
        )
        .groupBy(col("forecast_date").alias("reporting_date"), CURRENCY_COLUMN)
        .agg(
            count_distinct("tenor").alias("tenor_count"),
            F.sum(col("exposure") * col("move_govt")).alias("realised_loss"),
        )
    )
    comparison = join_on(
        realised_losses,
        percentiles.select(CURRENCY_COLUMN, "p95_ha"),
        [CURRENCY_COLUMN],
        "left",
    )
    return comparison.withColumn(
        "exceeded", coalesce(col("realised_loss") > col("p95_ha"), lit(False))
    )
