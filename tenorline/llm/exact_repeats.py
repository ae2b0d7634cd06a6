"""Exact substring deduplication: remove text found in an earlier document, using a distributed suffix array.

Only suffixes with equal prefixes need to be co-located. Each suffix is therefore keyed by the anchor of its prefix, a
content-defined substring (minimizer), and the suffix array is partitioned by anchor. Consecutive suffixes with the
same anchor are shuffled together as one fragment, and fragments whose anchor occurs in no other document are not
shuffled at all. Each partition sorts the suffixes of its distinct fragments using a difference cover and compares the
prefixes of adjacent suffixes byte for byte.

The fragments of a skewed anchor are salted across several partitions. Only the prefixes that occur first within their
own partition are then compared across partitions.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    xxhash64,
)

from tenorline.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    window_argmin,
)
from tenorline.llm.corpus import to_binary_texts, find_exact_duplicates, without
from tenorline.llm.excision import remove_spans
from tenorline.llm.landmarks import find_shared_landmarks
from tenorline.llm.staging import steps, store
from tenorline.llm.suffix_array import sort_suffixes
from tenorline.llm.texts import LOW_BYTE_MASKS, TextBatch, map_chunks
from tenorline.operators.sizing import broadcast_if_small
from tenorline.runtime.scratch import Materializer

FRAGMENTS_PER_PARTITION = 5_000
CUT_BYTES = 2**17


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, part_fragments: int = FRAGMENTS_PER_PARTITION
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns the same columns as ``remove_spans``. Substrings are matched against the original input and never cross
    document boundaries. Repeats within a single document are kept, and null texts are treated as empty. Spans are
    removed at byte offsets, so ``kept`` may contain partial UTF-8 characters.
    """
    texts = to_binary_texts(docs)
    with steps(docs.sparkSession) as materialize:
        hashed = texts.select(
            "doc_id",
            length("text").cast("long").alias("end"),
            sha2("text", 256).alias("digest"),
        )
        digests = materialize(hashed.filter(col("end") >= min_bytes), "digests")
        duplicates = materialize(
            find_exact_duplicates(digests, materialize).select(
                "doc_id", lit(0).alias("start"), "end"
            ),
            "copies",
        )

        total_bytes = digests.agg(F.sum("end")).first()[0] or 0
        anchors = materialize(
            find_shared_landmarks(
                without(texts, duplicates),
                partial(_select_anchors, min_bytes),
                total_bytes,
            ),
            "anchors",
        )
        fragments = materialize(
            _extract_fragments(texts, anchors, part_fragments), "fragments"
        )
        partitioned = fragments.repartition("part").sortWithinPartitions("part")
        schema = "doc_id long, start long, end long, undecided binary"
        local_results = materialize(
            partitioned.mapInArrow(partial(_compare_partitions, min_bytes), schema),
            "compared",
        )
        local_repeats = local_results.filter("undecided IS NULL").drop("undecided")
        spans = store(
            duplicates.union(local_repeats).union(
                _find_cross_partition_repeats(local_results, min_bytes, materialize)
            ),
            "repeats",
        )
    return remove_spans(texts, spans)


def _select_anchors(
    width: int, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragments as landmarks (rows, starts, lengths, anchor keys).

    A prefix's anchor is its half-width substring with the smallest hash.
    """
    anchor_bytes = width // 2 + 1
    hashes = (
        (texts.octets & LOW_BYTE_MASKS[min(anchor_bytes, 8)]) + GOLDEN_RATIO_64
    ) * GOLDEN_RATIO_64
    anchors = window_argmin(hashes, width - anchor_bytes + 1)
    start_limits = np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])
    boundaries = np.zeros(len(texts.data) + 1, bool)
    boundaries[np.concatenate([find_runs(anchors)[0], texts.bounds, start_limits])] = (
        True
    )
    boundaries = np.flatnonzero(boundaries)
    rows = texts.rows_at(boundaries[:-1])
    in_bounds = boundaries[:-1] < start_limits[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    suffix_counts = np.diff(boundaries)[in_bounds]
    keys = texts.span_hashes(anchors[starts], np.full(len(starts), anchor_bytes))
    return rows, starts - texts.bounds[rows], suffix_counts + width - 1, keys


def _extract_fragments(
    texts: DataFrame, anchors: DataFrame, part_fragments: int
) -> DataFrame:
    """Extract the ``text`` of each shared fragment, with its partition key ``part`` and whether its anchor is ``salted``."""
    skewed_anchors = anchors.filter(col("total") > part_fragments)
    salt_counts = broadcast_if_small(
        skewed_anchors.select("key", ceil(col("total") / part_fragments).alias("salts"))
    )
    partition_key = xxhash64("key", pmod(xxhash64("doc_id", "start"), "salts")).alias(
        "part"
    )
    fragment_list = collect_list(
        struct(
            partition_key, col("salts").isNotNull().alias("salted"), "start", "length"
        )
    )
    fragments_by_doc = (
        anchors.join(salt_counts, "key", "left")
        .groupBy("doc_id")
        .agg(fragment_list.alias("fragments"))
    )

    def slice_fragments(chunk: pa.RecordBatch) -> dict:
        batch = TextBatch(chunk["text"])
        rows = counts_to_group_ids(chunk["fragments"].value_lengths().to_numpy())
        partition_keys, salted, starts, lengths = chunk["fragments"].flatten().flatten()
        lengths = lengths.to_numpy()
        text = binary_array(
            batch.data[concat_ranges(batch.bounds[rows] + starts.to_numpy(), lengths)],
            lengths,
        )
        return {
            "part": partition_keys,
            "salted": salted,
            "doc_id": chunk["doc_id"].take(rows),
            "start": starts,
            "text": text,
        }

    schema = "part long, salted boolean, doc_id long, start int, text binary"
    return map_chunks(
        texts.join(fragments_by_doc, "doc_id"), slice_fragments, schema, CUT_BYTES
    )


def _compare_partitions(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans in fragments sorted by ``part``, processing a few complete partitions at a time."""
    pending = []
    for batch in batches:
        fragments = pa.concat_batches([*pending, batch])
        partition_keys = fragments["part"].to_numpy()
        complete_rows = int(np.searchsorted(partition_keys, partition_keys[-1]))
        if complete_rows:
            yield _find_repeated_spans(width, fragments.slice(0, complete_rows))
        pending = [fragments.slice(complete_rows)]
    for fragments in pending:
        yield _find_repeated_spans(width, fragments)


def _find_repeated_spans(width: int, fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Return the repeated spans, plus the unresolved spans of salted fragments with their bytes in ``undecided``."""
    encoded = fragments["text"].dictionary_encode()
    doc_ids = fragments["doc_id"].to_numpy()
    distinct = TextBatch(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    fragment_min_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(fragment_min_ids, codes, doc_ids)
    counts = distinct.lengths - width + 1
    prefix_min_ids = _min_doc_id_per_prefix(
        distinct,
        concat_ranges(distinct.bounds[:-1], counts),
        np.repeat(fragment_min_ids, counts),
        width,
    )

    rows = counts_to_group_ids(counts[codes])
    is_repeat = (
        prefix_min_ids[concat_ranges(counts_to_offsets(counts)[codes], counts[codes])]
        < doc_ids[rows]
    )
    run_starts, suffix_counts = find_runs(rows, is_repeat)
    should_emit = (
        is_repeat[run_starts]
        | fragments["salted"].to_numpy(zero_copy_only=False)[rows[run_starts]]
    )
    run_starts = run_starts[should_emit]
    lengths = suffix_counts[should_emit] + width - 1
    rows = rows[run_starts]
    undecided = ~is_repeat[run_starts]
    offsets = run_starts - counts_to_offsets(counts[codes])[rows]
    starts = fragments["start"].to_numpy()[rows] + offsets
    sizes = lengths * undecided
    text = binary_array(
        distinct.data[concat_ranges(distinct.bounds[codes[rows]] + offsets, sizes)],
        sizes,
    )
    text = text.take(pa.array(np.arange(len(rows)), mask=~undecided))
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "start": starts,
            "end": starts + lengths,
            "undecided": text,
        }
    )


def _min_doc_id_per_prefix(
    texts: TextBatch, suffixes: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """For each suffix, return the minimum document id among the given suffixes that share its first ``width`` bytes."""
    suffix_indices = np.full(len(texts.data), -1, np.int32)
    suffix_indices[suffixes] = np.arange(len(suffixes))
    order = suffix_indices[sort_suffixes(texts.data.astype(np.int64) + 1, width)]
    order = order[order >= 0]
    prefixes = (
        texts.octets[suffixes[order] + offset] & LOW_BYTE_MASKS[min(width - offset, 8)]
        for offset in range(0, width, 8)
    )
    starts, counts = find_runs(*prefixes)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(np.minimum.reduceat(doc_ids[order], starts), counts)
    return min_doc_ids


def _find_cross_partition_repeats(
    local_results: DataFrame, width: int, materialize: Materializer
) -> DataFrame:
    """Return the spans of ``undecided`` prefixes that occur in an earlier document in another partition."""
    offset = explode(sequence(lit(0), length("undecided") - width))
    prefixes = local_results.filter("undecided IS NOT NULL").withColumn(
        "offset", offset
    )
    prefixes = prefixes.withColumn(
        "prefix", substring("undecided", col("offset") + 1, width)
    )
    first_ids = materialize(
        prefixes.groupBy("prefix").agg(F.min("doc_id").alias("first_id")),
        "first_prefixes",
    )
    start = col("start") + col("offset")
    return (
        prefixes.join(first_ids, "prefix")
        .filter("doc_id > first_id")
        .select("doc_id", start, start + width)
    )
