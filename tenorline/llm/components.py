"""Connected components of a graph of any size, using per-partition contraction and pointer jumping across partitions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tenorline.runtime.scratch import Materializer

EDGES_PER_TASK = 2**20
EDGE_SCHEMA = "node long, root long"


def connected_components(
    pairs: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``pairs`` is a materialized table of id pairs. Edges are first repartitioned evenly, so a high-degree node is
    contracted by many tasks in parallel.
    """
    num_tasks = max(math.ceil(pairs.count() / edges_per_task), 1)
    edges = materialize(
        pairs.repartition(num_tasks).mapInArrow(_contract_edges, EDGE_SCHEMA), "edges"
    )
    while num_tasks > 1:
        roots = edges.groupBy("node").agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
        joined = edges.join(
            roots.select(col("node").alias("root"), "lowest"), "root", "left"
        )
        if (
            roots.filter("lowest < highest").isEmpty()
            and joined.filter("lowest IS NOT NULL").isEmpty()
        ):
            return materialize(edges.distinct(), "edges")
        compressed = joined.select("node", coalesce("lowest", "root").alias("root"))
        edges = materialize(
            compressed.repartition(num_tasks, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            ),
            "edges",
        )
    return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})
