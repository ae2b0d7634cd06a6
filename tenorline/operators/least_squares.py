"""Least squares and principal axes for groups with any number of rows and a few columns.

Each task reduces its rows of a group to the triangular factor R of their QR decomposition, and the tasks' factors are
stacked and reduced again (tall-skinny QR; Demmel, Grigori, Hoemmen and Langou, 2012). R has the same column lengths
and angles as the full matrix, without the squared condition number of the normal equations, which matters because
neighbouring tenors move almost together.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, pandas_udf

from tenorline.functions import ColumnLike

# Relative size below which a singular value or a loading is rounding noise.
NOISE_TOLERANCE = 1e-11


def triangular_factors(
    df: DataFrame, keys: Sequence[str], row: ColumnLike
) -> DataFrame:
    """Per key, ``row_count`` and the square ``factor`` of the matrix whose rows are the arrays ``row``."""
    blocks = df.select(
        *keys, lit(1).cast("bigint").alias("row_count"), array(row).alias("factor")
    )
    return merge_factors(_reduce_within_partitions(blocks, keys), keys)


def merge_factors(factors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the factor of all the rows that the given factors stand for."""
    return _reduce_within_partitions(
        factors.select(*keys, "row_count", "factor").repartition(*keys), keys
    )


def regression_coefficients(factor: ColumnLike) -> Column:
    """Least-squares coefficients of the matrix's last column on the others.

    They are null if they are not unique, and otherwise NaN if the matrix is not finite.
    """

    @arrow_udf("array<double>")
    def solve(factors: pa.Array) -> pa.Array:
        def coefficients(matrix: np.ndarray) -> np.ndarray | None:
            design, target = matrix[:-1, :-1], matrix[:-1, -1]
            if np.isfinite(design).all():
                lengths = np.linalg.norm(design, axis=0)
                if (
                    not lengths.all()
                    or np.linalg.svd(design / lengths, compute_uv=False)[-1]
                    <= NOISE_TOLERANCE
                ):
                    return None
            return (
                np.linalg.solve(design, target)
                if np.isfinite(matrix).all()
                else np.full(len(target), np.nan)
            )

        return pa.array(
            [coefficients(np.array(rows)) for rows in factors.to_pylist()],
            pa.list_(pa.float64()),
        )

    return solve(factor)


def principal_axes(factor: ColumnLike, count: int) -> Column:
    """The ``count`` leading axes of a matrix whose first column is all ones, which centres the others.

    Each entry has its ``scatter`` (sum of squares along the axis), the ``total_scatter`` and the unit ``loadings``,
    signed so that the first that is not zero is positive. All are NaN if the matrix is not finite.
    """

    @arrow_udf(
        "array<struct<scatter: double, total_scatter: double, loadings: array<double>>>"
    )
    def decompose(factors: pa.Array) -> pa.Array:
        def axes(matrix: np.ndarray) -> list[dict]:
            if not np.isfinite(matrix).all():
                return [
                    {
                        "scatter": np.nan,
                        "total_scatter": np.nan,
                        "loadings": [np.nan] * (len(matrix) - 1),
                    }
                ] * count
            _, spreads, directions = np.linalg.svd(matrix[1:, 1:])
            scatters = np.where(
                spreads > NOISE_TOLERANCE * np.linalg.norm(matrix[:, 1:]),
                spreads**2,
                0.0,
            )
            return [
                {
                    "scatter": scatter,
                    "total_scatter": scatters.sum(),
                    "loadings": (
                        direction
                        * np.sign(direction[np.abs(direction) > NOISE_TOLERANCE][0])
                    ).tolist(),
                }
                for scatter, direction in zip(scatters[:count], directions)
            ]

        return pa.array([axes(np.array(rows)) for rows in factors.to_pylist()])

    return decompose(factor)


def bounded_offsets(
    factor: ColumnLike, weights: ColumnLike, slots: Sequence[int], limit: ColumnLike
) -> Column:
    """The changes to ``weights`` at ``slots``, each within ``limit``, that make ``matrix @ weights`` shortest.

    The result has ``offsets`` and the length ``before`` and ``after``. At the optimum every offset is either free or
    at a bound, so trying all 3^len(slots) patterns is exact, also where columns are collinear.
    """
    slots = list(slots)

    @pandas_udf("before double, after double, offsets array<double>")
    def minimise(
        factors: pd.Series, weight_rows: pd.Series, limits: pd.Series
    ) -> pd.DataFrame:
        matrices = np.stack([np.stack(rows) for rows in factors])
        residuals = matrices @ np.stack(weight_rows)[:, :, None]
        levers = np.nan_to_num(matrices[:, :, slots], posinf=0.0, neginf=0.0)
        bounds = limits.to_numpy()[:, None, None]
        best = np.zeros((len(matrices), len(slots), 1))
        before = shortest = np.linalg.norm(residuals, axis=(1, 2))
        for free in map(np.array, product((False, True), repeat=len(slots))):
            inverse = np.linalg.pinv(levers * free)
            for signs in product(
                *((0.0,) if is_free else (-1.0, 1.0) for is_free in free)
            ):
                pinned = np.array(signs)[:, None] * bounds
                offsets = np.clip(
                    pinned - inverse @ (residuals + levers @ pinned), -bounds, bounds
                )
                length = np.linalg.norm(residuals + levers @ offsets, axis=(1, 2))
                better = length < shortest
                best[better], shortest = offsets[better], np.where(
                    better, length, shortest
                )
        return pd.DataFrame(
            {"before": before, "after": shortest, "offsets": list(best[:, :, 0])}
        )

    return minimise(factor, weights, limit)


def _reduce_within_partitions(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold each task's blocks into one factor per key, batch by batch, so no group is held in memory."""
    keys = list(keys)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded, schema = {}, None
        for batch in batches:
            schema = batch.schema
            numbered = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            groups = numbered.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            for key, members in zip(
                groups.select(keys).to_pylist(), groups["row_list"]
            ):
                rows = batch["factor"].take(members.values).flatten()
                matrix = (
                    rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                )
                empty = {
                    **key,
                    "row_count": 0,
                    "factor": np.zeros((matrix.shape[1],) * 2),
                }
                group = folded.setdefault(tuple(key.values()), empty)
                group["row_count"] += (
                    batch["row_count"].take(members.values).sum().as_py()
                )
                group["factor"] = np.linalg.qr(
                    np.vstack([group["factor"], matrix]), mode="r"
                )
        if folded:
            records = [
                {**group, "factor": group["factor"].tolist()}
                for group in folded.values()
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    return blocks.mapInArrow(fold, blocks.schema)
