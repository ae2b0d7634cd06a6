"""Stress tests of portfolio value under arbitrary parallel rate shifts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, try_divide

from tenorline.errors import InputError
from tenorline.operators.interpolate import Spline
from tenorline.plans.capital.grid import add_group_columns, aggregate_grids
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.capital.settings import (
    BUCKET_TENORS,
    MODEL_INPUT_KEY,
    GRID,
    SERIES_KEY,
)

LADDER_BP = (-300, -250, -150, -75, -25, 25, 75, 150, 250, 300)
LADDER_SPLINES = {
    "value_natural": Spline(GRID),
    "value_not_a_knot": Spline(GRID, boundary="not_a_knot"),
    "value_flat_ends": Spline(GRID, extrapolation="clamp"),
}


def compute_stress_ladder(
    model: CapitalModel, shifts_bp: Sequence[int] = LADDER_BP
) -> DataFrame:
    """Compute the value change per series and shift using natural, not-a-knot and flat-extrapolated splines."""
    ladder = aggregate_grids(model.grids, model.inputs.hierarchy)
    for spline in LADDER_SPLINES.values():
        ladder = spline.fit(ladder)
    ladder = ladder.withColumn("shift_bp", explode(lit(list(shifts_bp))))
    for name, spline in LADDER_SPLINES.items():
        ladder = spline.evaluate(ladder, {name: "shift_bp"})
    return ladder.select(*SERIES_KEY, "shift_bp", *LADDER_SPLINES)


def find_reverse_stress_shifts(
    model: CapitalModel, loss_limit: float = 100_000.0
) -> DataFrame:
    """Find each series' smallest up and down shifts with a loss of ``loss_limit``; null if none is within the grid."""
    if loss_limit <= 0:
        raise InputError(f"The loss limit must be positive, not {loss_limit}")
    fitted = model.spline.fit(aggregate_grids(model.grids, model.inputs.hierarchy))
    crossings = model.spline.first_crossings(fitted, SERIES_KEY, -loss_limit)
    return crossings.withColumnsRenamed(
        {"crossing_above": "up_shift_bp", "crossing_below": "down_shift_bp"}
    )


def fit_convexity(model: CapitalModel) -> DataFrame:
    """Fit ``amount = delta*bp + gamma*bp*bp/2`` to each group's parallel-shift amounts by least squares."""
    parallel_points = model.points.filter(
        (col("tenor") == BUCKET_TENORS[-1]) & col("amount").isNotNull()
    ).distinct()
    linear = col("bp").cast("double")
    amount = col("amount")
    quadratic = linear * linear / 2
    # Sums of products for the normal equations (l = linear, q = quadratic, a = amount).
    sum_ll = F.sum(linear * linear)
    sum_lq = F.sum(linear * quadratic)
    sum_qq = F.sum(quadratic * quadratic)
    sum_la = F.sum(linear * amount)
    sum_qa = F.sum(quadratic * amount)
    fits = parallel_points.groupBy(*MODEL_INPUT_KEY).agg(
        count("*").alias("point_count"),
        try_divide(
            sum_la * sum_qq - sum_qa * sum_lq, sum_ll * sum_qq - sum_lq * sum_lq
        ).alias("delta"),
        try_divide(
            sum_qa * sum_ll - sum_la * sum_lq, sum_ll * sum_qq - sum_lq * sum_lq
        ).alias("gamma"),
        (F.min("bp") < F.max("bp")).alias("determined"),
    )
    return add_group_columns(
        fits.filter("determined").drop("determined"), model.inputs.hierarchy
    )
