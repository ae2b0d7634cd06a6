"""Compute forecast sensitivities and capital from sensitivity grids and rate moves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, upper, when

from tenorline.functions.conditions import classify
from tenorline.functions.numbers import to_amount, zero_if_null_or_nan
from tenorline.operators.interpolate import Spline
from tenorline.operators.joins import join_on
from tenorline.operators.reshape import unpivot_labelled
from tenorline.plans.capital.market import PORTFOLIO_POINT_KEY
from tenorline.plans.capital.settings import (
    CAPITAL_SCENARIO,
    CATEGORIES,
    FORECAST_SHIFT_BP,
    REPORTING_KEY,
    REPORTED_LABELS,
    SERIES_KEY,
)

# Offset of each revaluation from the blended move, in basis points.
OFFSETS = {
    "interp_base": 0,
    "interp_dn50": -FORECAST_SHIFT_BP,
    "interp_up50": FORECAST_SHIFT_BP,
}
RATES_UP, RATES_DOWN = "RF +50bps", "RF -50bps"
SHIFTED_VALUE_COLUMNS = {RATES_UP: "interp_up50", RATES_DOWN: "interp_dn50"}
OVERSIZED_AMOUNT_COLUMN = "oversized_amount"


def join_blended_move(grids: DataFrame, blended: DataFrame) -> DataFrame:
    """Join each grid to its rate ``move``. Join keys must match exactly, and unmatched grids are dropped."""
    return grids.join(
        blended.select(*PORTFOLIO_POINT_KEY, col("base").alias("move")),
        list(PORTFOLIO_POINT_KEY),
    )


def revalue(fitted: DataFrame, spline: Spline) -> DataFrame:
    """Add the value of each row's fitted spline at its ``move`` and at that move +/-50 bp."""
    return spline.evaluate(
        fitted, {name: col("move") + offset for name, offset in OFFSETS.items()}
    )


def category_totals(revalued: DataFrame) -> DataFrame:
    """Sum the revalued amounts by reporting key, category and tenor."""
    input_name = upper("model_input")
    category = classify(
        (input_name.contains(f" {label}"), label) for label in CATEGORIES
    ).alias("interp_category")
    sums = (F.sum(name).alias(name) for name in OFFSETS)
    return _add_reporting_labels(
        revalued.groupBy(*SERIES_KEY, category, "tenor").agg(*sums)
    )


def forecast_sensitivities(
    revalued: DataFrame,
    by: Sequence[str] = (),
    scenarios: Sequence[str] = (RATES_UP, RATES_DOWN),
) -> DataFrame:
    """Compute ``amount`` as shifted total minus base total per reporting key and scenario; null or NaN becomes 0."""
    scenario_columns = {
        scenario: SHIFTED_VALUE_COLUMNS[scenario] for scenario in scenarios
    }
    changes = (
        (F.sum(name) - F.sum("interp_base")).alias(name)
        for name in scenario_columns.values()
    )
    totals = revalued.groupBy(*SERIES_KEY, *by).agg(*changes)
    amounts = unpivot_labelled(
        totals, [*SERIES_KEY, *by], scenario_columns, "scenario", "amount"
    )
    return _add_reporting_labels(
        amounts.withColumn("amount", zero_if_null_or_nan("amount"))
    )


def to_decimal_amounts(forecast: DataFrame) -> DataFrame:
    """Cast ``amount`` to decimal for storage. On overflow it is null and ``oversized_amount`` holds the value."""
    decimal = to_amount("amount")
    return forecast.withColumns(
        {
            "amount": decimal,
            OVERSIZED_AMOUNT_COLUMN: when(decimal.isNull(), col("amount")),
        }
    )


def to_double_amounts(stored: DataFrame) -> DataFrame:
    """Cast the stored ``amount`` back to double, restoring overflowed values from ``oversized_amount``."""
    return stored.withColumn(
        "amount", coalesce(col("amount").cast("double"), OVERSIZED_AMOUNT_COLUMN)
    ).drop(OVERSIZED_AMOUNT_COLUMN)


def compute_stress_sizes(capital_shocks: DataFrame) -> DataFrame:
    """Compute ``stress_bp``, the magnitude of each currency's mean capital shock, excluding the ultimate long-term rate."""
    shocks = capital_shocks.filter(
        (col("scenario") == CAPITAL_SCENARIO) & ~col("is_urr")
    )
    return shocks.groupBy(col("currency").alias("currency_code")).agg(
        F.abs(avg("shocks_bps")).alias("stress_bp")
    )


def compute_rates_down_capital(
    forecast: DataFrame, stresses: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Scale the rates-down sensitivity to the currency's stress and return it as a loss; 0 if the stress is missing."""
    stressed = join_on(
        forecast.filter(col("scenario") == RATES_DOWN),
        stresses,
        ["currency_code"],
        "left",
    )
    gain = col("amount") * col("stress_bp") / FORECAST_SHIFT_BP
    return stressed.select(
        *by, *REPORTING_KEY, (0.0 - zero_if_null_or_nan(gain)).alias("ir_ec_down")
    )


def compute_capital_at_moves(
    fitted: DataFrame, spline: Spline, stresses: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute capital per reporting key and ``by`` columns directly from fitted splines with a rate ``move`` column."""
    return compute_rates_down_capital(
        forecast_sensitivities(revalue(fitted, spline), by, [RATES_DOWN]), stresses, by
    )


def _add_reporting_labels(df: DataFrame) -> DataFrame:
    labelled = df.withColumns(
        {name: lit(label) for name, label in REPORTED_LABELS.items()}
    )
    return labelled.select(
        *REPORTING_KEY, *(name for name in df.columns if name not in REPORTING_KEY)
    )
