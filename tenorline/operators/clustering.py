"""K-means that improves a given grouping.

MLlib's k-means cannot start from a grouping, and so cannot promise to beat one. Here each step of Lloyd's algorithm
is one scan without a shuffle, and only sums per cluster leave the tasks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit


class _ClusterStats(NamedTuple):
    """What one scan learns about the grouping of the points around some centres."""

    sizes: np.ndarray
    sums: np.ndarray
    moved: int
    squares: float
    farthest: np.ndarray


def refine_clusters(
    points: DataFrame, vector: str, cluster: str, count: int, unsettled_share: float
) -> DataFrame:
    """Replace ``cluster``, numbered from 0, by ``count`` non-empty clusters with no greater sum of squares.

    The search ends when at most ``unsettled_share`` of the points are nearer to another cluster's mean than to their
    own, or when the sum of squares no longer falls. With ``count`` or fewer distinct vectors, each is a cluster.
    ``points`` is scanned often and should be stored.
    """
    distinct = points.select(vector).distinct().take(count + 1)
    if len(distinct) <= count:
        known = lit(sorted(row[vector] for row in distinct)).cast(
            "array<array<double>>"
        )
        return points.withColumn(cluster, array_position(known, col(vector)) - 1)
    points = points.withColumn(cluster, col(cluster).cast("bigint"))
    centres = None
    census = _compute_cluster_stats(points, vector, cluster, count, None, None)
    while True:
        means = _compute_centroids(census)
        following = _compute_cluster_stats(
            points, vector, cluster, count, centres, means
        )
        settled = (
            census.sizes.all()
            and following.moved <= unsettled_share * census.sizes.sum()
        )
        if settled or (centres is not None and not following.squares < census.squares):
            return (
                points
                if centres is None
                else _assign_clusters(points, vector, cluster, centres)
            )
        centres, census = means, following


def _compute_centroids(census: _ClusterStats) -> np.ndarray:
    """The clusters' means. An empty cluster starts afresh at the point that is worst served."""
    filled = census.sizes[:, None] > 0
    return np.where(
        filled, census.sums / np.maximum(census.sizes, 1)[:, None], census.farthest
    )


def _make_batch_reader(vector: str, cluster: str):
    """A function, sent to the tasks, that gives a batch's vectors and their clusters around some centres."""

    def read(
        batch: pa.RecordBatch, centres: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors = batch[vector].flatten().to_numpy().reshape(len(batch), -1)
        if centres is None:
            return vectors, batch[cluster].to_numpy()
        return vectors, np.stack(
            [((vectors - centre) ** 2).sum(axis=1) for centre in centres]
        ).argmin(axis=0)

    return read


def _compute_cluster_stats(
    points: DataFrame,
    vector: str,
    cluster: str,
    count: int,
    previous: np.ndarray | None,
    centres: np.ndarray | None,
) -> _ClusterStats:
    """Group around ``centres`` and compare with the grouping around ``previous``; None is the given grouping."""
    read = _make_batch_reader(vector, cluster)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = 0
        sums = 0.0
        moved = 0
        squares = 0.0
        farthest = (-1.0, [])
        for batch in batches:
            vectors, labels = read(batch, centres)
            sizes = sizes + np.bincount(labels, minlength=count)
            sums = sums + np.stack(
                [np.bincount(labels, axis, minlength=count) for axis in vectors.T],
                axis=1,
            )
            moved += int((labels != read(batch, previous)[1]).sum())
            gaps = ((vectors - (0.0 if centres is None else centres[labels])) ** 2).sum(
                axis=1
            )
            squares += gaps.sum()
            farthest = max(
                farthest, (gaps.max(), max(vectors[gaps == gaps.max()].tolist()))
            )
        if farthest[1]:
            summary = {
                "sizes": sizes.tolist(),
                "sums": sums.tolist(),
                "moved": moved,
                "squares": squares,
            }
            yield pa.RecordBatch.from_pylist(
                [summary | {"gap": farthest[0], "farthest": farthest[1]}]
            )

    schema = "sizes array<long>, sums array<array<double>>, moved long, squares double"
    schema += ", gap double, farthest array<double>"
    tasks = points.select(vector, cluster).mapInArrow(summarize, schema).collect()
    return _ClusterStats(
        np.sum([task.sizes for task in tasks], axis=0),
        np.sum([task.sums for task in tasks], axis=0),
        sum(task.moved for task in tasks),
        sum(task.squares for task in tasks),
        np.array(max((task.gap, task.farthest) for task in tasks)[1]),
    )


def _assign_clusters(
    points: DataFrame, vector: str, cluster: str, centres: np.ndarray
) -> DataFrame:
    read = _make_batch_reader(vector, cluster)

    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = batch.schema.get_field_index(cluster)
            yield batch.set_column(
                index, batch.schema.field(index), pa.array(read(batch, centres)[1])
            )

    return points.mapInArrow(relabel, points.schema)
