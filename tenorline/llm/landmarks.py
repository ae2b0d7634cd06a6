"""Find landmarks shared between documents. A landmark is a content-defined span of text.

Nearly all landmarks are unique, so they are shuffled as packed records rather than rows, and only the shared ones
become rows. Keys that are frequent within a task are counted map-side. Only the record carrying the count is routed
to the key's bucket, and the others are salted across buckets to avoid skew.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenorline.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_runs,
)
from tenorline.llm.texts import TextBatch, iter_chunks, map_chunks
from tenorline.runtime.session import get_parallelism

BUCKET_TEXT_BYTES = 2**24
PACKED_TEXT_BYTES = 2**21
SELECTOR_TEXT_BYTES = 2**17
LOCAL_FREQUENCY_THRESHOLD = 8
FILTER_BATCH_RECORDS = 2**21
RECORD_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("weight", "<i8"),
    ]
)
SHARED_SCHEMA = "key long, doc_id long, start int, length int, total long"

# Maps a batch of texts to the row index, start, length and 64-bit key of each landmark.
LandmarkSelector = Callable[
    [TextBatch], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


def find_shared_landmarks(
    texts: DataFrame, selector: LandmarkSelector, text_bytes: int
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``start`` and ``length`` for every landmark whose key also occurs in another document.

    Keys that are frequent within a single document may also be returned. ``total`` holds a key's occurrence count
    in one of its rows and 0 in the others. ``text_bytes``, the total size of the texts, determines the bucket count.
    """
    n_buckets = max(
        get_parallelism(texts.sparkSession), math.ceil(text_bytes / BUCKET_TEXT_BYTES)
    )

    def build_records(chunk: pa.RecordBatch) -> np.ndarray:
        rows, starts, lengths, keys = selector(TextBatch(chunk["text"]))
        columns = [
            keys.view(np.int64),
            chunk["doc_id"].to_numpy()[rows],
            starts,
            lengths,
            np.ones(len(rows)),
        ]
        return np.asarray(np.rec.fromarrays(columns, dtype=RECORD_DTYPE))

    def assign_buckets(chunk: pa.RecordBatch) -> dict:
        records = np.concatenate(
            [build_records(part) for part in iter_chunks([chunk], SELECTOR_TEXT_BYTES)]
        )
        _count_frequent(records)
        salt = np.where(records["weight"] == 0, np.arange(len(records)), 0)
        bucket_ids = ((records["key"] ^ salt) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts, counts = find_runs(bucket_ids[order])
        return {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "records": binary_array(records.take(order), counts),
        }

    # Which keys are frequent depends on the chunk, so a retried task must receive its rows in the same order.
    bucketed = map_chunks(
        texts.sortWithinPartitions("doc_id"),
        assign_buckets,
        "bucket int, records binary",
        PACKED_TEXT_BYTES,
    )
    return bucketed.repartitionById(n_buckets, "bucket").mapInArrow(
        sift_bucket, SHARED_SCHEMA
    )


def sift_bucket(
    batches: Iterator[pa.RecordBatch], at_once: int = FILTER_BATCH_RECORDS
) -> Iterator[pa.RecordBatch]:
    """Yield the shared landmarks in a bucket. Records of hot keys are flushed incrementally to limit memory use."""
    buffers = [np.zeros(0, np.uint8)]
    n_new_records = 0
    for batch in batches:
        buffers.append(flatten_bytes(batch["records"])[0])
        n_new_records += len(buffers[-1]) // RECORD_DTYPE.itemsize
        if n_new_records >= at_once:
            records = _count_shared(buffers)
            yield _to_record_batch(records[records["weight"] == 0])
            buffers = [records[records["weight"] > 0].view(np.uint8)]
            n_new_records = 0
    records = _count_shared(buffers)
    yield _to_record_batch(records[records["weight"] != 1])


def _count_frequent(records: np.ndarray) -> None:
    order, starts, counts = _group_by_key(records)
    _consolidate_weights(
        records,
        order,
        starts[counts >= LOCAL_FREQUENCY_THRESHOLD],
        counts[counts >= LOCAL_FREQUENCY_THRESHOLD],
    )


def _count_shared(buffers: list[np.ndarray]) -> np.ndarray:
    """Drain ``buffers`` and return their records, with the weights of shared or frequent keys consolidated."""
    records = np.concatenate(buffers).view(RECORD_DTYPE)
    buffers.clear()
    order, starts, counts = _group_by_key(records)
    doc_ids = records["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    is_shared |= np.maximum.reduceat(records["weight"][order], starts) > 1
    _consolidate_weights(records, order, starts[is_shared], counts[is_shared])
    return records


def _group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(np.ascontiguousarray(records["key"]))
    return order, *find_runs(records["key"][order])


def _consolidate_weights(
    records: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> None:
    """Sum the weights of each given run into its first record and zero the rest, in place.

    Any weight other than 1 therefore marks a record as shared.
    """
    indices = order[concat_ranges(starts, counts)]
    totals = np.add.reduceat(records["weight"][indices], counts_to_offsets(counts)[:-1])
    records["weight"][indices] = 0
    records["weight"][order[starts]] = totals


def _to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [records[name].copy() for name in RECORD_DTYPE.names],
        names=[*RECORD_DTYPE.names[:-1], "total"],
    )
