"""Cubic spline interpolation over a table of curves that share the same knots.

With fixed knots, a spline's second derivatives are a fixed linear map of its values. The map is solved once, while
the query plan is built, and every row is then fitted and evaluated with native column expressions.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, get_args

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tenorline.functions import ColumnLike, as_column
from tenorline.functions.vectors import matrix_product

Boundary = Literal["natural", "not_a_knot"]
Extrapolation = Literal["cubic", "clamp"]

# Enough iterations to narrow a segment below double precision.
BISECTION_STEPS = 60


class Spline:
    """A cubic spline fitted to each row, where ``grid`` maps value columns to knot positions.

    The ``natural`` boundary condition sets the second derivative to zero at the endpoints; ``not_a_knot`` uses one
    cubic for the two outermost segments. Outside the knot range, ``cubic`` extrapolates the outermost segment and
    ``clamp`` returns the endpoint value. Nulls propagate. Fitting and evaluation are separate steps, so a row can be
    fitted once and then replicated for many evaluation points.
    """

    def __init__(
        self,
        grid: Mapping[str, float],
        boundary: Boundary = "natural",
        extrapolation: Extrapolation = "cubic",
    ):
        self._columns = list(grid)
        self._knots = [float(knot) for knot in grid.values()]
        if len(grid) < 4 or (np.diff(self._knots) <= 0).any():
            raise ValueError("A spline needs at least four knots in ascending order")
        if boundary not in get_args(Boundary) or extrapolation not in get_args(
            Extrapolation
        ):
            raise ValueError(f"Unknown spline ends {boundary!r}, {extrapolation!r}")
        self._boundary = boundary
        self._extrapolation = extrapolation
        self._curvatures = f"{boundary}_curvatures"

    def fit(self, df: DataFrame) -> DataFrame:
        """Add array columns with each row's values and second derivatives at the knots."""
        curvatures = matrix_product(self._curvature_map(), self._columns)
        return df.withColumns(
            {"knot_values": F.array(*self._columns), self._curvatures: curvatures}
        )

    def evaluate(
        self, fitted_df: DataFrame, points: Mapping[str, ColumnLike]
    ) -> DataFrame:
        """Add a column per ``output: point`` entry, holding the value of the row's spline at that point."""
        eval_points = {
            name: self._limited(as_column(point).cast("double"))
            for name, point in points.items()
        }
        segments = {
            f"_{name}_segment": expr(
                " + ".join(f"int(`{name}` >= {knot}D)" for knot in self._knots[1:-1])
            )
            for name in eval_points
        }
        values = {
            name: self._value(name, segment_col)
            for name, segment_col in zip(eval_points, segments)
        }
        return (
            fitted_df.withColumns(eval_points)
            .withColumns(segments)
            .withColumns(values)
            .drop(*segments)
        )

    def first_crossings(
        self, fitted_df: DataFrame, keys: Sequence[str], level: float
    ) -> DataFrame:
        """Find where each row's spline first falls to ``level`` on each side of the knot at 0, within the knot range.

        ``keys`` must identify the rows, and each value at 0 must exceed ``level``. The result has ``crossing_above``
        and ``crossing_below``, null if there is no crossing. Dips between knots are detected too, because each
        segment's critical points are checked as well as its outer endpoint.
        """
        c0, c1, c2, c3 = (col(name) for name in ("c0", "c1", "c2", "c3"))

        def reaches_level(s: Column) -> Column:
            return c0 + s * (c1 + s * (c2 + s * c3)) <= level

        def bisect(upper: Column, step: Column) -> Column:
            midpoint = upper - col("bound") / F.pow(2, step)
            return when(reaches_level(midpoint), midpoint).otherwise(upper)

        # Roots of the derivative, using the quadratic formula that stays stable when the cubic term vanishes.
        q = -(c2 + when(c2 < 0, -1).otherwise(1) * sqrt(c2 * c2 - 3 * c3 * c1))
        critical_points = {"turn_1": try_divide(q, 3 * c3), "turn_2": try_divide(c1, q)}
        candidate_bounds = (
            when(s.between(0, 1) & reaches_level(s), s)
            for s in map(col, critical_points)
        )
        bound = least(when(col("far_value") <= level, 1.0), *candidate_bounds)
        fraction = aggregate(
            sequence(lit(1), lit(BISECTION_STEPS)), col("bound"), bisect
        )
        crossing = when(
            col("bound").isNotNull(), col("start") + col("width") * fraction
        )
        bracketed_df = (
            self._outward_cubics(fitted_df, keys)
            .withColumns(critical_points)
            .withColumn("bound", bound)
        )
        return (
            bracketed_df.withColumn("crossing", crossing)
            .groupBy(*keys)
            .agg(
                F.min(when(col("width") > 0, col("crossing"))).alias("crossing_above"),
                F.max(when(col("width") < 0, col("crossing"))).alias("crossing_below"),
            )
        )

    def _curvature_map(self) -> np.ndarray:
        """Return the matrix that maps knot values to second derivatives at the knots."""
        widths = np.diff(self._knots)
        num_knots = len(self._knots)
        lhs = np.zeros((num_knots, num_knots))
        rhs = np.zeros((num_knots, num_knots))
        for i, (left_width, right_width) in enumerate(zip(widths, widths[1:]), start=1):
            lhs[i, i - 1 : i + 2] = (
                left_width,
                2 * (left_width + right_width),
                right_width,
            )
            rhs[i, i - 1 : i + 2] = (
                6 / left_width,
                -6 / left_width - 6 / right_width,
                6 / right_width,
            )
        if self._boundary == "natural":
            lhs[0, 0] = lhs[-1, -1] = widths.sum()
        else:
            lhs[0, :3] = widths[1], -widths[0] - widths[1], widths[0]
            lhs[-1, -3:] = widths[-1], -widths[-2] - widths[-1], widths[-2]
        return np.linalg.solve(lhs, rhs)

    def _limited(self, point: Column) -> Column:
        if self._extrapolation == "cubic":
            return point
        first, last = self._knots[0], self._knots[-1]
        return when(point < first, first).when(point > last, last).otherwise(point)

    def _value(self, point_col: str, segment_col: str) -> Column:
        (x0, x1), (y0, y1), (curvature0, curvature1) = self._at_knots(
            col(segment_col), col(segment_col) + 1
        )
        dx_left = col(point_col) - x0
        dx_right = x1 - col(point_col)
        width = x1 - x0
        curvature_term = (
            (width + dx_right) * curvature0 + (width + dx_left) * curvature1
        ) * (1 / 6)
        return (
            dx_right * y0 + dx_left * y1 - dx_left * dx_right * curvature_term
        ) / width

    def _outward_cubics(self, fitted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per segment with the coefficients of c0 + c1*s + c2*s^2 + c3*s^3.

        The parameter s runs from 0 to 1, starting at the endpoint nearer to the knot at 0.
        """
        zero_index = self._knots.index(0.0)
        far_index = explode(
            lit([i for i in range(len(self._knots)) if i != zero_index])
        )
        near_index = col("_far") + when(col("_far") > zero_index, -1).otherwise(1)
        (start, end), (near_value, far_value), curvatures = self._at_knots(
            near_index, col("_far")
        )
        endpoints = {
            "start": start,
            "width": end - start,
            "c0": near_value,
            "far_value": far_value,
        }
        segments_df = fitted_df.withColumn("_far", far_index).withColumns(
            endpoints | dict(zip(("bend_near", "bend_far"), curvatures))
        )
        return segments_df.selectExpr(
            *(f"`{name}`" for name in (*keys, *endpoints)),
            "far_value - c0 - (2 * bend_near + bend_far) * width * width / 6 AS c1",
            "bend_near * width * width / 2 AS c2",
            "(bend_far - bend_near) * width * width / 6 AS c3",
        )

    def _at_knots(self, *indexes: Column) -> list[list[Column]]:
        """Return the positions, values and second derivatives at the given knot indexes."""
        arrays = (lit(self._knots), col("knot_values"), col(self._curvatures))
        return [[get(array, index) for index in indexes] for array in arrays]
