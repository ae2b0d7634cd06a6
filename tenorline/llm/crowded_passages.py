"""Find passages whose unedited seeds are all high-frequency (crowded), searching every earlier document with those seeds.

Only segments that overlap no known passage are searched. Spark groups each such query segment with its source
segments, the context around its seeds in other documents. A prefix filter then selects candidate sources: a passage
preserves most of its unigrams and bigrams, and therefore some of the rarest. Candidates are verified in id order until
all seeds are covered or no candidates remain.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from tenorline.llm.arrays import (
    counts_to_offsets,
    flatten_lists,
    merge_spans,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    window_hashes,
)
from tenorline.llm.bands import HASH_BYTES, WordRows, screen_matches
from tenorline.llm.chaining import (
    Match,
    Passage,
    extract_chain_passages,
    passage_through,
)
from tenorline.llm.seeds import SimilarityCriteria
from tenorline.llm.texts import map_row_batches
from tenorline.operators.sizing import broadcast_if_small
from tenorline.runtime.scratch import Materializer

# Seeds first seen in the same window of this size form a family and share context. The search is exact for any size.
FAMILY_WORDS = 64
# Larger families are split into parts, and each (query part, source part) pair is searched in its own cell.
PART_WORDS = 2**21
BUCKET_WORDS = 2**19
WORDS_AT_ONCE = 2**18
HITS_AT_ONCE = 2**19
SEED_BATCH_SIZE = 2**15
LOW_32_MASK = 2**32 - 1
SEGMENT_SCHEMA = "doc_id long, family long, asks boolean, low long, high long, first_seed long, seeds long"
PASSAGE_COLUMNS = ("doc_id", "source_id", *Passage._fields)
PASSAGE_SCHEMA = ", ".join(f"{name} long" for name in PASSAGE_COLUMNS)


def group_seed_families(seeds: DataFrame) -> DataFrame:
    """Assign high-frequency seeds to families and collect them per document.

    ``seeds`` has the columns ``doc_id``, ``start`` and ``source``, the seed's first occurrence.
    """
    family = xxhash64("source.doc_id", floor(col("source.start") / FAMILY_WORDS))
    seed = struct(
        "start",
        family.alias("family"),
        (col("doc_id") > col("source.doc_id")).alias("later"),
    )
    return (
        seeds.select("doc_id", seed.alias("seed"))
        .groupBy("doc_id")
        .agg(collect_list("seed").alias("seeds"))
    )


def crowded_passages(
    families: DataFrame,
    words: DataFrame,
    known_passages: DataFrame,
    likeness: SimilarityCriteria,
    materialize: Materializer,
) -> DataFrame:
    """Find passages in ``words`` around the seeds from ``group_seed_families`` not covered by ``known_passages``."""
    known_spans = known_passages.groupBy("doc_id").agg(
        *(collect_list(name).alias(name) for name in ("start", "end"))
    )
    word_counts = words.select(
        "doc_id", (F.length("words") / HASH_BYTES).cast("long").alias("size")
    )
    documents = families.join(word_counts, "doc_id").join(known_spans, "doc_id", "left")
    segments = materialize(
        map_row_batches(documents, partial(_stretches, likeness), SEGMENT_SCHEMA),
        "stretches",
    )
    is_query = col("asks")
    size = col("high") - col("low")
    totals = segments.groupBy("family").agg(
        F.sum(when(is_query, size)).alias("asked"),
        F.sum(when(~is_query, size)).alias("held"),
        F.max(when(is_query, col("doc_id"))).alias("last_asker"),
    )
    totals = materialize(totals.filter("asked > 0"), "totals")
    query_parts, source_parts = (
        ceil(col(name) / PART_WORDS) for name in ("asked", "held")
    )
    shuffle_words = totals.agg(
        F.sum(col("asked") * source_parts + col("held") * query_parts)
    ).first()[0]
    if not shuffle_words:
        return known_passages.limit(0)

    def assign_parts(num_parts: Column, is_member: Column) -> Column:
        hashed_part = array(pmod(xxhash64("doc_id", "low"), num_parts))
        return explode(
            when(is_member, hashed_part).otherwise(sequence(lit(0), num_parts - 1))
        )

    relevant = segments.join(broadcast_if_small(totals), "family").filter(
        "asks OR doc_id < last_asker"
    )
    segment_words = substring(
        "words",
        (col("low") * HASH_BYTES + 1).cast("int"),
        (size * HASH_BYTES).cast("int"),
    )
    assigned = relevant.join(words, "doc_id").withColumn("words", segment_words)
    assigned = assigned.withColumn(
        "asking", assign_parts(query_parts, is_query)
    ).withColumn("holding", assign_parts(source_parts, ~is_query))
    # Number a family's cells consecutively so that they land in different buckets.
    cell = shiftright("family", 1) + col("asking") * source_parts + col("holding")
    num_buckets = math.ceil(shuffle_words / BUCKET_WORDS)
    cells = assigned.select(
        cell.alias("cell"), "doc_id", "asks", "low", "first_seed", "seeds", "words"
    )
    groups = (
        cells.withColumn("bucket", pmod("cell", lit(num_buckets)))
        .repartition(num_buckets, "bucket")
        .groupBy("bucket")
    )

    def search(bucket: pa.Table) -> pa.Table:
        passages = np.array(list(_search_bucket(likeness, bucket)), np.int64).reshape(
            -1, len(PASSAGE_COLUMNS)
        )
        return pa.table(dict(zip(PASSAGE_COLUMNS, passages.T)))

    return materialize(groups.applyInArrow(search, PASSAGE_SCHEMA), "further")


def _stretches(
    likeness: SimilarityCriteria, documents: pa.RecordBatch
) -> pa.RecordBatch:
    """Build each document's source and query segments, as word ranges from ``low`` to ``high``.

    A source segment contains a family's seeds. A query segment (``asks``) surrounds a run of uncovered ``seeds``.
    """
    width, reach = likeness.seed_words, likeness.reach
    sizes = documents["size"].to_numpy()
    doc_offsets = counts_to_offsets(sizes + reach) + reach
    starts, families, is_repeat = (
        field.to_numpy(zero_copy_only=False)
        for field in documents["seeds"].flatten().flatten()
    )
    positions = (
        np.repeat(doc_offsets[:-1], documents["seeds"].value_lengths().to_numpy())
        + starts
    )
    order = np.argsort(positions)
    positions, families, is_repeat = positions[order], families[order], is_repeat[order]

    def to_mask(indices: np.ndarray) -> np.ndarray:
        mask = np.zeros(doc_offsets[-1], bool)
        mask[indices] = True
        return mask

    def build_core_mask(
        seed_positions: np.ndarray, either_side: bool = False
    ) -> np.ndarray:
        return likeness.lacking(to_mask(seed_positions), width, either_side) == 0

    def expand_runs(
        allowed: np.ndarray, run_starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        edges = np.flatnonzero(allowed[1:] != allowed[:-1]) + 1
        next_edge = np.searchsorted(edges, run_starts, "right")
        lows = np.maximum(edges[next_edge - 1], run_starts - reach)
        stops = np.minimum(edges[next_edge], run_starts + counts + reach)
        return lows, stops + width - 1

    def find_seed_runs(
        selected: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        run_starts, counts = find_runs(
            positions[selected] - np.arange(selected.sum()), families[selected]
        )
        return families[selected][run_starts], positions[selected][run_starts], counts

    source_mask = to_mask(
        concat_ranges(doc_offsets[:-1], sizes - width + 1)
    ) & build_core_mask(positions, either_side=True)
    family_ids, run_starts, counts = find_seed_runs(source_mask[positions])
    unique_families, family_indices = np.unique(family_ids, return_inverse=True)
    lows, highs = merge_spans(
        *(
            (family_indices << 32) + bound
            for bound in expand_runs(source_mask, run_starts, counts)
        )
    )
    source_fields = [
        unique_families[lows >> 32],
        lows & LOW_32_MASK,
        highs & LOW_32_MASK,
        lows & LOW_32_MASK,
        np.zeros_like(lows),
    ]

    (lows, rows), (highs, _) = flatten_lists(documents["start"]), flatten_lists(
        documents["end"]
    )
    lows, highs = merge_spans(
        doc_offsets[rows] + lows - width + 1, doc_offsets[rows] + highs
    )
    uncovered = source_mask & ~to_mask(concat_ranges(lows, highs - lows))
    uncovered &= build_core_mask(positions[is_repeat & uncovered[positions]])
    family_ids, run_starts, counts = find_seed_runs(is_repeat & uncovered[positions])
    lows, highs = expand_runs(uncovered, run_starts, counts)
    # A short run needs no separate search, unless short runs alone can form a core.
    is_short = 2 * counts < likeness.intact(likeness.min_words, width)
    needs_search = (highs - lows >= likeness.min_words) & (
        ~is_short
        | build_core_mask(concat_ranges(run_starts[is_short], counts[is_short]))[
            run_starts
        ]
    )
    query_fields = [
        field[needs_search] for field in (family_ids, lows, highs, run_starts, counts)
    ]

    family_ids, lows, highs, run_starts, counts = map(
        np.concatenate, zip(source_fields, query_fields)
    )
    rows = np.searchsorted(doc_offsets, lows, "right") - 1
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(rows),
            "family": family_ids,
            "asks": counts > 0,
            "low": lows - doc_offsets[rows],
            "high": highs - doc_offsets[rows],
            "first_seed": run_starts - lows,
            "seeds": counts,
        }
    )


class _SourceSegmentIndex:
    """Inverted index of the unigrams, bigrams and seeds in source segments sorted by cell and document id."""

    def __init__(self, likeness: SimilarityCriteria, segments: pa.Table):
        self.doc_ids = segments["doc_id"].to_numpy()
        self.lows = segments["low"].to_numpy()
        self.rows = WordRows.of(segments["words"].combine_chunks(), likeness, 1)
        ngrams = (_hash_ngrams(self.rows, width) for width in _ngram_widths(likeness))
        keys = np.sort(
            np.concatenate([hashes & ~LOW_32_MASK | rows for rows, _, hashes in ngrams])
        )
        run_starts, counts = find_runs(keys)
        self.grams = keys[run_starts]
        self.counts = counts.astype(np.int32)
        rows, positions, hashes = _hash_ngrams(self.rows, likeness.seed_words)
        keys = _seed_keys(hashes, rows) | self.rows.words[positions - 1]
        order = np.argsort(keys)
        self.seeds, self.places, self.ahead = (
            keys[order],
            positions[order],
            _build_lookahead_bitsets(likeness, self.rows),
        )

    def having(
        self, ngrams: np.ndarray, start_rows: np.ndarray, stop_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each n-gram's posting list within rows ``[start_rows, stop_rows)``."""
        offsets = np.searchsorted(self.grams, ngrams | start_rows)
        return offsets, np.searchsorted(self.grams, ngrams | stop_rows) - offsets


def _search_bucket(likeness: SimilarityCriteria, bucket: pa.Table) -> Iterator[tuple]:
    sort_columns = ("cell", "doc_id", "asks", "low", "first_seed")
    bucket = bucket.sort_by(
        [
            (name, "descending" if name == "asks" else "ascending")
            for name in sort_columns
        ]
    )
    is_query, (start_rows, counts) = bucket["asks"].to_numpy(), find_runs(
        bucket["cell"].to_numpy()
    )
    # A query segment can only match the source segments that precede it in its cell.
    stop_rows = counts_to_offsets(~is_query)[:-1]
    start_rows = np.repeat(stop_rows[start_rows], counts)
    query_rows = np.flatnonzero(is_query & (start_rows < stop_rows))
    if len(query_rows):
        index = _SourceSegmentIndex(likeness, bucket.filter(~is_query))
        sizes = pc.binary_length(bucket["words"]).to_numpy() // HASH_BYTES
        for batch in _batch_slices(sizes[query_rows], WORDS_AT_ONCE):
            yield from _search_query_segments(
                likeness,
                bucket.take(query_rows[batch]),
                index,
                start_rows[query_rows[batch]],
                stop_rows[query_rows[batch]],
            )


def _search_query_segments(
    likeness: SimilarityCriteria,
    segments: pa.Table,
    index: _SourceSegmentIndex,
    start_rows: np.ndarray,
    stop_rows: np.ndarray,
) -> Iterator[tuple]:
    """Search each query segment's sources in batches of doubling size, until passages cover all of its seeds."""
    queries = WordRows.of(segments["words"].combine_chunks(), likeness, 0)
    width = likeness.seed_words
    doc_ids, lows, counts = (
        segments[name].to_numpy() for name in ("doc_id", "low", "seeds")
    )
    first_seeds = queries.starts + segments["first_seed"].to_numpy()
    seeds = concat_ranges(first_seeds, counts)
    seed_offsets = counts_to_offsets(counts)[:-1]
    uncovered = np.zeros(len(queries.words), bool)
    uncovered[seeds] = True
    hashes = window_hashes(queries.words.astype(np.uint64), width).view(np.int64)
    probes, min_overlaps = _select_rare_ngrams(
        likeness, queries, seeds, seed_offsets, index, start_rows, stop_rows
    )
    lookahead = _build_lookahead_bitsets(likeness, queries)
    cursors = start_rows
    batch_size = 16
    while (
        active := np.logical_or.reduceat(uncovered[seeds], seed_offsets)
        & (cursors < stop_rows)
    ).any():
        rows, ngrams, weights = probes = probes[:, active[probes[0]]]
        offsets, hits = index.having(
            ngrams, cursors[rows], np.minimum(cursors + batch_size, stop_rows)[rows]
        )
        cursors = cursors + batch_size
        batch_size = 2 * batch_size
        for pairs in _iter_candidate_pairs(
            index, rows, offsets, hits, weights, min_overlaps
        ):
            for batch in _batch_slices(counts[pairs >> 32], SEED_BATCH_SIZE):
                query_rows = pairs[batch] >> 32
                seed_probes = np.array(
                    [
                        concat_ranges(first_seeds[query_rows], counts[query_rows]),
                        np.repeat(pairs[batch], counts[query_rows]),
                    ]
                )
                matches = _find_seed_matches(
                    queries,
                    hashes,
                    width,
                    uncovered,
                    index,
                    *seed_probes[:, uncovered[seed_probes[0]]],
                )
                matches = matches[
                    _may_extend(likeness, lookahead, index.ahead, matches[:, 2:])
                ]
                passed, _ = screen_matches(
                    likeness, queries.words, index.rows.words, matches[:, 2:]
                )
                for row, source_row, query_pos, source_pos, length in sorted(
                    matches[passed].tolist()
                ):
                    if not uncovered[query_pos : query_pos + length - width + 1].any():
                        continue
                    row_start = int(queries.starts[row])
                    sequences = (queries.row(row), index.rows.row(source_row))
                    match = Match(
                        query_pos - row_start,
                        source_pos - int(index.rows.starts[source_row]),
                        length,
                    )
                    passages = extract_chain_passages(
                        *sequences, [match], likeness
                    ) or [passage_through(*sequences, match, likeness)]
                    for start, end, *source_span, edits in filter(None, passages):
                        uncovered[
                            row_start + max(start - width + 1, 0) : row_start + end
                        ] = False
                        span = lows[row] + start, lows[row] + end
                        yield doc_ids[row], index.doc_ids[source_row], *span, *(
                            index.lows[source_row] + source_span
                        ), edits


def _select_rare_ngrams(
    likeness: SimilarityCriteria,
    queries: WordRows,
    seeds: np.ndarray,
    seed_offsets: np.ndarray,
    index: _SourceSegmentIndex,
    start_rows: np.ndarray,
    stop_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query segment's rare unigrams or bigrams for the prefix filter.

    Returns the probes as (row, key, count), and each segment's minimum overlap: the number of those n-grams that every
    core leaves unedited. Any selection gives exact results. Selecting more n-grams means more hits to count, but
    raises the minimum overlap and leaves fewer candidates to align.
    """
    num_queries, options = len(start_rows), []
    best_costs, (min_overlaps, widths, limits) = np.full(num_queries, np.inf), np.zeros(
        (3, num_queries), np.int64
    )
    for width in _ngram_widths(likeness):
        rows, positions, hashes = _hash_ngrams(queries, width)
        keys, inverse, weights = np.unique(
            hashes & ~LOW_32_MASK | rows, return_inverse=True, return_counts=True
        )
        rows = keys & LOW_32_MASK
        ngrams = keys & ~LOW_32_MASK
        hits_by_position = np.zeros(len(queries.words), np.int32)
        _, hits = index.having(ngrams, start_rows[rows], stop_rows[rows])
        hits_by_position[positions] = hits[inverse]
        options.append(
            (width, positions, inverse, hits, np.array([rows, ngrams, weights]))
        )
        for limit in (
            4**power - 1 for power in range((int(hits.max()).bit_length() + 3) // 2)
        ):
            overlap = np.minimum.reduceat(
                likeness.lacking(hits_by_position > limit, width)[seeds], seed_offsets
            )
            cost = np.bincount(rows, hits * (hits <= limit), num_queries) * (
                1 + 4.0 ** (4 - np.minimum(overlap, 8))
            )
            better = (overlap > 0) & (cost < best_costs)
            best_costs[better], min_overlaps[better], widths[better], limits[better] = (
                cost[better],
                overlap[better],
                width,
                limit,
            )
    selected = []
    seed_spans = [
        seeds[seed_offsets],
        np.maximum.reduceat(seeds, seed_offsets) + likeness.seed_words,
    ]
    for width, positions, inverse, hits, probes in options:
        is_rare = ((widths[probes[0]] == width) & (hits <= limits[probes[0]]))[inverse]
        # A core that extends past this many rare n-grams on one side of the seeds meets the minimum overlap within them.
        margin, (start_ranks, end_ranks) = (
            width * likeness.most_edits + min_overlaps,
            np.searchsorted(positions[is_rare], seed_spans),
        )
        probe_indices = inverse[is_rare]
        rows = probes[0][probe_indices]
        ranks = np.arange(len(probe_indices))
        nearby = probe_indices[
            ((start_ranks - margin)[rows] <= ranks)
            & (ranks < (end_ranks + margin)[rows])
        ]
        selected.append(
            probes[:, (np.bincount(nearby, minlength=len(hits)) > 0) & (hits > 0)]
        )
    return np.hstack(selected), min_overlaps


def _iter_candidate_pairs(
    index: _SourceSegmentIndex,
    rows: np.ndarray,
    offsets: np.ndarray,
    hits: np.ndarray,
    weights: np.ndarray,
    min_overlaps: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of (query row, source row) pairs that meet the minimum n-gram overlap, each packed into an int64."""
    order = np.argsort(rows)
    rows = rows[order]
    offsets = offsets[order]
    hits = hits[order]
    weights = weights[order]
    for row_range in _batch_slices(
        np.bincount(rows, hits).astype(np.int64), HITS_AT_ONCE
    ):
        batch = slice(*np.searchsorted(rows, [row_range.start, row_range.stop]))
        postings = concat_ranges(offsets[batch], hits[batch])
        pairs = (
            np.repeat(rows[batch] << 32, hits[batch])
            | index.grams[postings] & LOW_32_MASK
        )
        pairs, inverse = np.unique(pairs, return_inverse=True)
        overlaps = np.bincount(
            inverse,
            np.minimum(np.repeat(weights[batch], hits[batch]), index.counts[postings]),
        )
        yield pairs[overlaps >= min_overlaps[pairs >> 32]]


def _find_seed_matches(
    queries: WordRows,
    hashes: np.ndarray,
    width: int,
    uncovered: np.ndarray,
    index: _SourceSegmentIndex,
    seeds: np.ndarray,
    pairs: np.ndarray,
) -> np.ndarray:
    """Return the maximal matches starting at these seeds, as rows of query row, source row and the ``Match`` fields."""
    sources = index.rows
    keys = _seed_keys(hashes[seeds], pairs & LOW_32_MASK)
    order = np.argsort(keys)
    seeds = seeds[order]
    pairs = pairs[order]
    keys = keys[order]
    # Occurrences preceded by the same word as the seed only extend the previous seed's match.
    continuation_keys = keys | queries.words[seeds - 1]
    key_bounds = (
        keys,
        continuation_keys,
        continuation_keys + uncovered[seeds - 1],
        keys | LOW_32_MASK,
    )
    first, skip, resume, stop = map(
        index.seeds.searchsorted, key_bounds, ("left", "left", "left", "right")
    )
    counts = np.concatenate([skip - first, stop - resume])
    source_starts = index.places[concat_ranges(np.concatenate([first, resume]), counts)]
    starts = np.repeat(np.tile(seeds, 2), counts)
    pairs = np.repeat(np.tile(pairs, 2), counts)
    lengths = np.zeros(len(starts), np.int64)
    rows = pairs & LOW_32_MASK
    active = np.flatnonzero(
        (sources.starts[rows] <= source_starts) & (source_starts < sources.ends[rows])
    )
    length = 0
    while len(
        active := active[
            queries.words[starts[active] + length]
            == sources.words[source_starts[active] + length]
        ]
    ):
        lengths[active] = length = length + 1
    return np.column_stack([pairs >> 32, rows, starts, source_starts, lengths])[
        lengths >= width
    ]


def _build_lookahead_bitsets(
    likeness: SimilarityCriteria, segments: WordRows
) -> np.ndarray:
    """Build two bitsets per position, summarizing the words a core can reach from there through edits alone."""
    bits = np.uint64(1) << np.array(
        [segments.words & 63, segments.words >> 6 & 63], np.uint64
    )
    window_size = 1
    while window_size <= likeness.most_edits:
        step = min(window_size, likeness.most_edits + 1 - window_size)
        bits = bits[:, :-step] | bits[:, step:]
        window_size = window_size + step
    return bits


def _may_extend(
    likeness: SimilarityCriteria,
    query_bitsets: np.ndarray,
    source_bitsets: np.ndarray,
    matches: np.ndarray,
) -> np.ndarray:
    """Return a mask of the matches that are long enough, or may have another matching word before or after them.

    The bitsets come from ``_build_lookahead_bitsets``.
    """
    starts, source_starts, lengths = matches.T
    is_candidate = lengths >= likeness.min_words
    for shift in (lengths, -likeness.most_edits - 1):
        is_candidate |= (
            query_bitsets.take(starts + shift, 1)
            & source_bitsets.take(source_starts + shift, 1)
        ).all(0)
    return is_candidate


def _ngram_widths(likeness: SimilarityCriteria) -> range:
    return range(1, min(likeness.seed_words, 2) + 1)


def _hash_ngrams(
    segments: WordRows, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, position and hash of every n-gram of ``width`` words."""
    counts = segments.ends - segments.starts - width + 1
    positions = concat_ranges(segments.starts, counts)
    return (
        counts_to_group_ids(counts),
        positions,
        window_hashes(segments.words.astype(np.uint64), width).view(np.int64)[
            positions
        ],
    )


def _seed_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix64((hashes ^ rows).view(np.uint64)).view(np.int64) & ~LOW_32_MASK


def _batch_slices(sizes: np.ndarray, batch_size: int) -> list[slice]:
    """Return consecutive slices of ``sizes`` that each sum to about ``batch_size``."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // batch_size, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]
