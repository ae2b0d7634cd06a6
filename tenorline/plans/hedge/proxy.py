"""Per-currency proxy regression that predicts the total hedge loss from four key-rate shocks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_append, col, explode, lit, pmod, when

from tenorline.functions.conditions import all_of
from tenorline.functions.vectors import dot
from tenorline.operators.joins import join_on
from tenorline.operators.least_squares import (
    merge_factors,
    regression_coefficients,
    triangular_factors,
)
from tenorline.operators.sizing import broadcast_if_small
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import CURRENCY_COLUMN
from tenorline.runtime.scratch import materialize
from tenorline.sources.outputs import StageStore

KEY_RATES = {"shock_2y": 2, "shock_5y": 5, "shock_10y": 10, "shock_20y": 20}
TERMS = ("constant", *KEY_RATES, "shock_10y_squared")
# Sentinel fold ID for the fit on the full dataset, with no fold held out.
NO_FOLD = -1


@dataclass(frozen=True)
class LossProxy:
    """The stored ``coefficients`` per currency, and out-of-fold ``predictions`` for evaluating the fit."""

    coefficients: DataFrame
    predictions: DataFrame


def train_loss_proxy(
    model: HedgeModel, store: StageStore, num_folds: int = 5
) -> LossProxy:
    """Fit and cross-validate a regression for each currency with its own shocks, and store it as ``loss_proxy``.

    Each fold is reduced once to a small triangular factor. The cross-validation and full fits all merge those factors.
    """
    rates = {
        name: col("shocks")[model.slot_of(years)] for name, years in KEY_RATES.items()
    }
    is_valid_sample = (col(CURRENCY_COLUMN) == col("shock_currency")) & all_of(
        rate.isNotNull() for rate in rates.values()
    )
    samples = model.currency_losses.filter(is_valid_sample).select(
        CURRENCY_COLUMN,
        "scenario",
        pmod("scenario", lit(num_folds)).cast("int").alias("fold"),
        col("losses_ha").alias("actual_loss"),
        *(rate.alias(name) for name, rate in rates.items()),
    )
    samples = materialize(samples, "proxy_samples")
    fold_factors = triangular_factors(
        samples,
        [CURRENCY_COLUMN, "fold"],
        array_append(_build_features(), col("actual_loss")),
    )
    training_factors = fold_factors.withColumn(
        "held_out", explode(lit([NO_FOLD, *range(num_folds)]))
    ).filter("held_out != fold")
    fits = merge_factors(training_factors, [CURRENCY_COLUMN, "held_out"]).select(
        CURRENCY_COLUMN,
        "held_out",
        "row_count",
        regression_coefficients("factor").alias("coefficients"),
    )
    fits = materialize(fits, "proxy_fits")
    full_fits = (
        fits.filter(col("held_out") == NO_FOLD)
        .drop("held_out")
        .withColumn("terms", lit(list(TERMS)))
    )
    validation_samples = join_on(
        samples,
        broadcast_if_small(fits),
        {CURRENCY_COLUMN: CURRENCY_COLUMN, "held_out": "fold"},
        "left",
    )
    predictions = _predict(validation_samples).select(
        CURRENCY_COLUMN, "scenario", "fold", "actual_loss", "predicted_loss"
    )
    return LossProxy(store.keep("loss_proxy", lambda: full_fits), predictions)


def score_scenarios(key_rate_shocks: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``predicted_loss`` to rows with a currency and its four key-rate shocks, using one ``loss_proxy`` load."""
    with_coefficients = join_on(
        key_rate_shocks,
        coefficients.select(CURRENCY_COLUMN, "coefficients"),
        [CURRENCY_COLUMN],
        "left",
    )
    return _predict(with_coefficients).drop("coefficients")


def _build_features() -> Column:
    return array(lit(1.0), *KEY_RATES, col("shock_10y") * col("shock_10y"))


def _predict(df: DataFrame) -> DataFrame:
    prediction = when(
        col("coefficients").isNotNull(), dot("coefficients", "_terms", len(TERMS))
    )
    return (
        df.withColumn("_terms", _build_features())
        .withColumn("predicted_loss", prediction)
        .drop("_terms")
    )
