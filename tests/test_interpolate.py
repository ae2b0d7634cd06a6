"""Tests for spline interpolation against worked examples and dense sampling."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from tenorline.operators.interpolate import Spline
from tenorline.operators.reshape import literal_table
from tenorline.plans.capital.settings import GRID
from tests.brute_force import first_crossings, natural_spline
from tests.support import rows

PARABOLA = [240.0, 110.0, 52.5, 0.0, -47.5, -90.0, -160.0]
POINTS = [-150, -25, 25, 75, 150, 250]
SCHEMA = ", ".join(["id int", *(f"{name} double" for name in GRID)])


def evaluate(spark, spline: Spline, values: list, points: list) -> list:
    fitted = spline.fit(literal_table(spark, [(0, *values)], SCHEMA)).withColumn(
        "x", explode(lit(points))
    )
    return [row.y for row in spline.evaluate(fitted, {"y": "x"}).collect()]


@pytest.mark.parametrize(
    ("spline", "expected"),
    [
        (
            Spline(GRID),
            [173.3125, 25.640625, -24.359375, -69.453125, -126.6875, -193.3125],
        ),
        (Spline(GRID, boundary="not_a_knot"), [-x + x * x / 1000 for x in POINTS]),
        (
            Spline(GRID, extrapolation="clamp"),
            [173.3125, 25.640625, -24.359375, -69.453125, -126.6875, -160.0],
        ),
    ],
    ids=["natural", "not_a_knot", "clamp"],
)
def test_worked_example(spark, spline, expected):
    assert evaluate(spark, spline, PARABOLA, POINTS) == pytest.approx(expected)


@pytest.mark.parametrize("boundary", ["natural", "not_a_knot"])
def test_spline_interpolates_knots_and_reproduces_linear_functions(spark, boundary):
    spline = Spline(GRID, boundary)
    knots = list(GRID.values())
    values = [3.0, -1.0, 4.0, 1.0, -5.0, 9.0, 2.0]
    assert evaluate(spark, spline, values, knots) == pytest.approx(values)
    assert evaluate(
        spark, spline, [2.0 * x + 1 for x in knots], [-900, 7, 333]
    ) == pytest.approx([-1799, 15, 667])


def test_spline_matches_reference_solution_for_irregular_values(spark):
    values = [3.0, -1.0, 4.0, 1.0, -5.0, 9.0, 2.0]
    points = list(range(-310, 311, 20))
    assert evaluate(spark, Spline(GRID), values, points) == pytest.approx(
        natural_spline(values, np.array(points))
    )


def test_spline_propagates_nulls(spark):
    assert evaluate(spark, Spline(GRID), [None, *PARABOLA[1:]], [150]) == [None]
    assert evaluate(
        spark, Spline(GRID, extrapolation="clamp"), PARABOLA, [None, 0]
    ) == [None, 0]


@pytest.mark.parametrize(
    "arguments",
    [({"a": 0, "b": 1},), ({"a": 0, "b": 2, "c": 1, "d": 3},), (GRID, "periodic")],
)
def test_invalid_spline_definitions_are_rejected(arguments):
    with pytest.raises(ValueError):
        Spline(*arguments)


def test_first_crossings_match_dense_sampling(spark):
    grids = np.random.default_rng(3).normal(size=(60, 7)).tolist()
    dips_between_knots = [0.0, 0.0, 0.0, 0.0, -0.99, -0.99, 5.0]
    grids += [
        dips_between_knots,
        [0.0] * 7,
        [x / 100 for x in GRID.values()],
        [x / 200 for x in GRID.values()],
    ]
    grids = [[*grid[:3], 0.0, *grid[4:]] for grid in grids]
    spline = Spline(GRID)
    fitted = spline.fit(
        literal_table(spark, [(i, *grid) for i, grid in enumerate(grids)], SCHEMA)
    )
    result = [row[1:] for row in rows(spline.first_crossings(fitted, ["id"], -1.0))]
    assert result == [
        pytest.approx(first_crossings(grid, -1.0), abs=1e-4) for grid in grids
    ]
    assert 50 < result[60][0] < 100
