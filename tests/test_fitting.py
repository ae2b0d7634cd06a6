"""Tests for distributed least squares and clustering on small inputs, including degenerate cases."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tenorline.operators.clustering import refine_clusters
from tenorline.operators.least_squares import (
    bounded_offsets,
    principal_axes,
    regression_coefficients,
    triangular_factors,
)
from tenorline.operators.reshape import literal_table
from tests.brute_force import min_bounded_residual_norm, within_cluster_sum_of_squares
from tests.support import rows

RNG = np.random.default_rng(4)
POINTS = RNG.normal(size=(200, 3)) @ RNG.normal(size=(3, 3))
ONES = np.ones((len(POINTS), 1))


def compute_factors(spark, matrices: dict):
    records = [
        (key, row) for key, matrix in matrices.items() for row in matrix.tolist()
    ]
    df = literal_table(spark, records, "key string, row array<double>").repartition(3)
    return triangular_factors(df, ["key"], "row")


def test_triangular_factors_preserve_gram_matrix_for_any_shape(spark):
    matrices = {"tall": POINTS, None: POINTS[:2], "narrow": POINTS[:, :2]}
    result = {
        key: (count, np.array(factor))
        for key, count, factor in compute_factors(spark, matrices).collect()
    }
    assert result.keys() == matrices.keys()
    for key, (count, factor) in result.items():
        assert count == len(matrices[key])
        np.testing.assert_allclose(
            factor.T @ factor, matrices[key].T @ matrices[key], atol=1e-9
        )


def test_coefficients_are_null_without_unique_solution(spark):
    x, y = POINTS[:, :2], POINTS[:, 2:]
    matrices = {
        "sound": np.hstack([ONES, x, y]),
        "collinear": np.hstack([ONES, x[:, :1], 3 * x[:, :1] + 1, y]),
        "too few rows": np.hstack([ONES, x, y])[:2],
        "zero column": np.hstack([ONES, 0 * x, y]),
        "nan": np.hstack([ONES, x * np.nan, y]),
        "nan target": np.hstack([ONES, x, y * np.nan]),
    }
    result = dict(
        compute_factors(spark, matrices)
        .select("key", regression_coefficients("factor"))
        .collect()
    )
    assert result.pop("sound") == pytest.approx(
        np.linalg.lstsq(np.hstack([ONES, x]), y[:, 0])[0]
    )
    assert (
        np.isnan(result.pop("nan")).all() and np.isnan(result.pop("nan target")).all()
    )
    assert set(result.values()) == {None}


def test_principal_axes_propagate_nan(spark):
    points = np.hstack([ONES, POINTS])
    points[3, 2] = np.nan
    [[axes]] = (
        compute_factors(spark, {"nan": points})
        .select(principal_axes("factor", 2))
        .collect()
    )
    assert np.isnan(
        [[axis.scatter, axis.total_scatter, *axis.loadings] for axis in axes]
    ).all()


def test_principal_axes_handle_large_mean_and_zero_variance(spark):
    matrices = {
        "shifted": np.hstack([ONES, POINTS + 1e6]),
        "constant": np.hstack([ONES, 0 * POINTS + 0.1]),
    }
    result = dict(
        compute_factors(spark, matrices)
        .select("key", principal_axes("factor", 3))
        .collect()
    )
    variances = [axis.scatter / (len(POINTS) - 1) for axis in result["shifted"]]
    assert variances == pytest.approx(np.linalg.eigvalsh(np.cov(POINTS.T))[::-1])
    assert all(axis.loadings[0] > 0 for axis in result["shifted"])
    assert [axis.total_scatter for axis in result["constant"]] == [0, 0, 0]


@pytest.mark.parametrize("limit", [0.0, 0.3, 100.0])
def test_bounded_offsets_are_optimal_with_collinear_columns(spark, limit):
    matrix = np.hstack([POINTS, POINTS[:, :1], 0 * ONES])
    weights = np.array([1.0, -0.2, 0.5, 0.1, 2.0])
    offset_indices = [0, 1, 3, 4]
    solution = bounded_offsets("factor", lit(weights), offset_indices, lit(limit))
    result = compute_factors(spark, {"a": matrix}).select(solution).first()[0]
    assert max(map(abs, result.offsets)) <= limit
    assert result.after == pytest.approx(
        np.linalg.norm(matrix @ weights + matrix[:, offset_indices] @ result.offsets)
    )
    assert result.after == pytest.approx(
        min_bounded_residual_norm(matrix[:, offset_indices], matrix @ weights, limit)
    )


def compute_cluster_labels(
    spark, vectors: np.ndarray, initial_labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    points = zip(range(len(initial_labels)), vectors.tolist(), initial_labels.tolist())
    df = literal_table(spark, points, "id int, v array<double>, c int")
    return np.array(
        [
            label
            for _, label in rows(
                refine_clusters(df, "v", "c", num_clusters, 0.0).select("id", "c")
            )
        ]
    )


def test_clusters_are_non_empty_when_most_points_are_duplicates(spark):
    vectors = np.vstack([np.zeros((90, 3)), POINTS[:10]])
    initial_labels = np.arange(100) // 25
    labels = compute_cluster_labels(spark, vectors, initial_labels, 4)
    assert set(labels) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(
        vectors, labels
    ) <= within_cluster_sum_of_squares(vectors, initial_labels)


def test_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    labels = compute_cluster_labels(
        spark, np.array([[0.1, 0.0], [0.1, -0.0], [0.3, 1.0]] * 3), np.arange(9) % 4, 4
    )
    assert labels.tolist() == [0, 0, 1] * 3
