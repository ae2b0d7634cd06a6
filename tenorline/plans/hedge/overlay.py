"""Overlay hedges at liquid tenors that reduce each portfolio's first-order loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from tenorline.functions.text import normalize_text
from tenorline.functions.vectors import vector_sum, fill_null_entries
from tenorline.operators.joins import join_on
from tenorline.operators.least_squares import bounded_offsets, triangular_factors
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import CURRENCY_COLUMN

LIQUID_TENOR_YEARS = (2, 5, 10, 30)


def size_overlays(
    model: HedgeModel,
    tenor_years: Sequence[int] = LIQUID_TENOR_YEARS,
    limit_fraction: float = 0.05,
) -> DataFrame:
    """Compute the DV01 overlays that minimize root-mean-square loss over all scenarios, per portfolio and currency.

    Each overlay is capped at ``limit_fraction`` of the portfolio's gross exposure. Each currency's scenarios are
    reduced once to a tenor-by-tenor triangular factor, so the cost per portfolio is independent of the scenario count.
    """
    num_tenors = len(model.tenors)
    tenor_indices = [model.slot_of(years) for years in tenor_years]
    holdings, curves = model.gather("linear_holdings", "shock_curves")
    portfolios = (
        holdings.dropna(subset=["portfolio", CURRENCY_COLUMN])
        .withColumn("exposure", when(col("asset_holding").isNotNull(), col("exposure")))
        .groupBy(
            normalize_text("portfolio").alias("portfolio"),
            CURRENCY_COLUMN,
            "shock_currency",
        )
        .agg(
            vector_sum("exposure", num_tenors).alias("exposure"),
            (limit_fraction * F.sum("gross_exposure")).alias("overlay_limit"),
        )
    )
    factors = triangular_factors(
        curves, ["currency"], fill_null_entries("shocks", num_tenors)
    )
    overlays = join_on(portfolios, factors, {"currency": "shock_currency"}).withColumn(
        "best",
        bounded_offsets(
            "factor",
            fill_null_entries("exposure", num_tenors),
            tenor_indices,
            "overlay_limit",
        ),
    )
    rms_scale = abs(model.settings.loss_multiplier) / sqrt("row_count")
    return overlays.select(
        "portfolio",
        CURRENCY_COLUMN,
        "overlay_limit",
        (col("best.before") * rms_scale).alias("rms_before"),
        (col("best.after") * rms_scale).alias("rms_after"),
        *(
            col("best.offsets")[i].alias(f"overlay_{years}y")
            for i, years in enumerate(tenor_years)
        ),
    )
