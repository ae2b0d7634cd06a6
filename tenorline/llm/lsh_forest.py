"""LSH forest (Bawa et al., 2005) implemented as a single distributed sort of each tree's MinHash labels."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, substring

from tenorline.llm.arrays import binary_array, flatten_bytes
from tenorline.llm.shingles import ShingleSets


@dataclass(frozen=True)
class Forest:
    """LSH forest that generates candidate pairs from MinHash signatures.

    A label is a tree index followed by ``max_depth`` MinHash values. Labels with a common prefix form a region (an
    LSH bucket). The prefix length starts at ``min_depth`` and grows until the region holds at most ``region_size``
    documents. Two sets with Jaccard similarity s share no region with probability (1 - s ** min_depth) ** trees.
    """

    trees: int
    min_depth: int = 5
    max_depth: int = 10
    region_size: int = 8

    def __post_init__(self):
        if not (
            0 < self.trees <= 256
            and 0 < self.min_depth <= self.max_depth
            and self.region_size > 1
        ):
            raise ValueError(
                f"{self} needs 1 to 256 trees, ordered positive depths and regions of at least two"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_probability: float = 1e-6
    ) -> "Forest":
        """Return the smallest forest whose false negative rate at ``similarity`` is at most ``miss_probability``.

        Lower similarity thresholds use a smaller ``min_depth``.
        """
        if not 0.3 <= similarity <= 1:
            raise ValueError("The similarity must lie between 0.3 and 1")
        min_depth = max(
            depth for depth in range(1, cls.min_depth + 1) if similarity**depth >= 0.25
        )
        miss_per_tree = max(1 - similarity**min_depth, miss_probability)
        return cls(math.ceil(math.log(miss_probability, miss_per_tree)), min_depth)

    @property
    def label_bytes(self) -> int:
        return 1 + 2 * self.max_depth

    def signatures(self, shingle_sets: ShingleSets) -> pa.Array:
        """Return one binary signature per shingle set, concatenating its labels from all trees."""
        labels = np.empty(
            (len(shingle_sets.sizes), self.trees, self.label_bytes), np.uint8
        )
        labels[:, :, 0] = np.arange(self.trees)
        labels[:, :, 1:] = (
            shingle_sets.min_hashes(self.trees * self.max_depth)
            .view(np.uint8)
            .reshape(*labels.shape[:2], -1)
        )
        return binary_array(
            labels.ravel(), np.full(len(labels), self.trees * self.label_bytes)
        )

    def neighbours(self, sketches: DataFrame) -> DataFrame:
        """Return candidate pairs (``low`` < ``high``) with their common prefix ``depth`` summed across trees.

        ``sketches`` must have ``doc_id`` and ``signature`` columns. The result also includes a self-pair for each
        overflow document: one that some tree may not have paired with every document sharing its first ``min_depth``
        MinHash values.
        """
        offsets = range(1, self.trees * self.label_bytes, self.label_bytes)
        labels = array(
            *(substring("signature", offset, self.label_bytes) for offset in offsets)
        )
        leaves = sketches.select("doc_id", explode(labels).alias("label"))
        sorted_leaves = leaves.repartitionByRange(
            "label", "doc_id"
        ).sortWithinPartitions("label", "doc_id")
        pairs = sorted_leaves.mapInArrow(
            lambda batches: map(self._pairs, batches), "low long, high long, depth long"
        )
        return pairs.groupBy("low", "high").agg(F.sum("depth").alias("depth"))

    def _pairs(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        ids = leaves["doc_id"].to_numpy()
        labels = flatten_bytes(leaves["label"])[0].reshape(-1, self.label_bytes)
        adjacent_depths = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        ) // 2
        region_depths = np.full(len(ids), self.max_depth + 1)
        for depth in range(self.max_depth, self.min_depth - 1, -1):
            region_ids = np.concatenate([[0], np.cumsum(adjacent_depths < depth)])
            region_depths[np.bincount(region_ids)[region_ids] <= self.region_size] = (
                depth
            )
        # The first and last regions may span batch boundaries, so treat them as overflow too.
        overflow_ids = ids[
            (region_depths > self.min_depth)
            | (region_ids == 0)
            | (region_ids == region_ids[-1])
        ]
        pair_chunks = [
            (overflow_ids, overflow_ids, np.zeros(len(overflow_ids), np.int64))
        ]
        common_depths = adjacent_depths
        required_depths = self.min_depth
        for offset in range(1, self.region_size):
            match_indices = np.flatnonzero(common_depths >= required_depths)
            pair_chunks.append(
                (
                    ids[match_indices],
                    ids[match_indices + offset],
                    common_depths[match_indices],
                )
            )
            common_depths = np.minimum(common_depths[:-1], adjacent_depths[offset:])
            required_depths = region_depths[: len(common_depths)]
        left_ids, right_ids, depths = map(np.concatenate, zip(*pair_chunks))
        return pa.record_batch(
            {
                "low": np.minimum(left_ids, right_ids),
                "high": np.maximum(left_ids, right_ids),
                "depth": depths,
            }
        )
