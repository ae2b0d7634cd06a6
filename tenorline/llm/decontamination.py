"""Detect benchmark contamination in documents using approximate matching.

An item with a budget of k word edits is split into k + 1 segments. Any occurrence within the budget leaves at least one
segment unedited, so exact segment hits identify every candidate position, with no false negatives.

Items often share a segment, such as a prompt template. Hits are therefore processed in bounded batches, and a bigram
count filter runs before the edit distance is computed: an edit changes at most two of an item's bigrams (Ukkonen, 1992).
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length

from tenorline.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    merge_spans,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    window_hashes,
)
from tenorline.llm.corpus import deduplicate_by_id
from tenorline.llm.edit_distance import substring_distance
from tenorline.llm.staging import store
from tenorline.llm.texts import TextBatch, WordBatch, byte_class, map_chunks
from tenorline.operators.ordered import with_position

BLOCK_BYTES = 16 * 2**20
FILTER_BITS = 24
HITS_AT_ONCE = 2**18
WORDS_AT_ONCE = 2**20
MATCH_SCHEMA = "doc_id long, item_id long, distance long"

ASCII_SEPARATORS = byte_class(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 8,
    block_bytes: int = BLOCK_BYTES,
    mark_short: bool = False,
) -> DataFrame:
    """Return one row of ``doc_id``, ``item_id`` and ``distance`` for each benchmark item found in a document.

    An item matches if some span of the document differs from it in at most ``error_percent`` of its words, counting
    insertions, deletions and substitutions. Case and punctuation are ignored, and in scripts without spaces each
    character is a word. Items with a null id or no words never match, nor do null or empty texts. Items that share
    an id are reported once, with their minimum distance.

    Items shorter than ``min_words`` must match exactly. They may be common phrases, so ``mark_short`` adds a ``short``
    column that flags matches based only on such items.

    The documents are not shuffled. They are scanned once per ``block_bytes`` of the benchmark, and only one block is
    held in memory and broadcast at a time.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError("error_percent must lie in 0..99 and min_words be positive")
    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    texts = deduplicate_by_id(docs, "text").select("doc_id", text)
    items = benchmark.select(col("item_id").cast("long"), text).filter(
        col("item_id").isNotNull()
    )

    def search_block(block: pa.Table) -> DataFrame:
        index = BenchmarkSegmentIndex(block, error_percent, min_words, mark_short)
        return store(
            map_chunks(
                texts, index.search, MATCH_SCHEMA + ", short boolean" * mark_short
            ),
            "matches",
        )

    matches = reduce(
        DataFrame.union, map(search_block, _iter_item_blocks(items, block_bytes))
    )
    return matches.groupBy("doc_id", "item_id").agg(
        *(F.min(name).alias(name) for name in matches.columns[2:])
    )


def extract_normalized_words(column: pa.Array) -> WordBatch:
    """Tokenize texts into lowercase runs of letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), f"({UNSPACED_SCRIPTS})|{OTHER_SEPARATORS}", r" \1 "
    )
    return TextBatch(normalized).words(ASCII_SEPARATORS)


class HashPrefixFilter:
    """Single-lookup membership filter over a sparse table of hash prefixes. Allows false positives but no false negatives."""

    def __init__(self, members: np.ndarray):
        self.shift = 64 - min(len(members).bit_length() + 6, FILTER_BITS)
        self.occupied = np.zeros(2 ** (64 - self.shift), bool)
        self.occupied[members >> self.shift] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self.occupied[hashes >> self.shift]


class BenchmarkSegmentIndex:
    """Index of the segments in a block of benchmark items, sorted by hash."""

    def __init__(
        self,
        block: pa.Table,
        error_percent: int,
        min_words: int,
        mark_short: bool = False,
    ):
        words = extract_normalized_words(block["text"].combine_chunks())
        self.item_ids = block["item_id"].to_numpy()
        self.words = words.hashes
        self.bounds = counts_to_offsets(words.counts)
        self.sizes = words.counts
        self.short = words.counts < min_words
        self.mark_short = mark_short
        self.budgets = np.where(self.short, 0, self.sizes * error_percent // 100)
        segment_counts = np.where(self.sizes > 0, self.budgets + 1, 0)
        items = counts_to_group_ids(segment_counts)
        segment_indices = concat_ranges(0, segment_counts)
        offsets, ends = (
            self.sizes[items] * boundary // segment_counts[items]
            for boundary in (segment_indices, segment_indices + 1)
        )
        self.widths = np.unique(ends - offsets).tolist()
        hashes = np.zeros(len(items), np.uint64)
        for width in self.widths:
            has_width = ends - offsets == width
            hashes[has_width] = window_hashes(self.words, width)[
                (self.bounds[items] + offsets)[has_width]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = items[order]
        self.offsets = offsets[order]
        self.pieces = HashPrefixFilter(hashes)
        bigram_starts, bigrams = words.grams(2)
        self.pairs = HashPrefixFilter(
            _salt_hashes_by_item(bigrams, words.rows[bigram_starts])
        )

    def search(self, chunk: pa.RecordBatch) -> dict:
        """Verify the span around each segment hit and return the matches, which may repeat a (document, item) pair."""
        words = extract_normalized_words(chunk["text"])
        bigrams = window_hashes(words.hashes, 2)
        verified = []
        for positions, segments in self._hits(words):
            for item, start, end in self._plausible(
                bigrams, *self._stretches(words, positions, segments)
            ):
                pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
                distance = substring_distance(pattern, words.hashes[start:end].tolist())
                if distance <= self.budgets[item]:
                    verified.append((words.rows[start], item, distance))
        rows, items, distances = np.array(verified, np.int64).reshape(-1, 3).T
        matches = {
            "doc_id": chunk["doc_id"].to_numpy()[rows],
            "item_id": self.item_ids[items],
            "distance": distances,
        }
        return matches | {"short": self.short[items]} if self.mark_short else matches

    def _hits(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of exact segment hits as (start word positions, segment indices)."""
        hit_ranges = [np.zeros((3, 0), np.int64)]
        for positions, hashes in map(words.grams, self.widths):
            candidates = np.flatnonzero(self.pieces.passes(hashes))
            left, right = (
                np.searchsorted(self.hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            hit_ranges.append(np.stack([positions[candidates], left, right - left]))
        positions, first_segments, counts = np.concatenate(hit_ranges, axis=1)
        for batch in _slice_by_weight(counts, HITS_AT_ONCE):
            yield np.repeat(positions[batch], counts[batch]), concat_ranges(
                first_segments[batch], counts[batch]
            )

    def _stretches(
        self, words: WordBatch, positions: np.ndarray, segments: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand hits into the maximal word spans that could contain their items, returned as (items, starts, ends)."""
        rows, items, text_bounds = (
            words.rows[positions],
            self.items[segments],
            counts_to_offsets(words.counts),
        )
        item_starts = positions - self.offsets[segments]
        starts = np.maximum(item_starts - self.budgets[items], text_bounds[rows])
        ends = np.minimum(
            item_starts + self.sizes[items] + self.budgets[items], text_bounds[rows + 1]
        )
        # Offset by item and row so that spans of different items or adjacent texts are not merged.
        starts, ends = merge_spans(
            *((items << 32) + rows + bounds for bounds in (starts, ends))
        )
        items, starts, ends = starts >> 32, starts % 2**32, ends % 2**32
        rows = (
            np.searchsorted(text_bounds + np.arange(len(text_bounds)), starts, "right")
            - 1
        )
        return items, starts - rows, ends - rows

    def _plausible(
        self,
        bigrams: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[list]:
        """Yield the spans that share enough bigrams with their item to possibly match within its edit budget."""
        counts = ends - starts - 1
        min_overlaps = self.sizes[items] - 1 - 2 * self.budgets[items]
        for batch in _slice_by_weight(counts, WORDS_AT_ONCE):
            probes = _salt_hashes_by_item(
                bigrams[concat_ranges(starts[batch], counts[batch])],
                np.repeat(items[batch], counts[batch]),
            )
            overlaps = np.diff(
                counts_to_offsets(self.pairs.passes(probes))[
                    counts_to_offsets(counts[batch])
                ]
            )
            yield from np.column_stack([items[batch], starts[batch], ends[batch]])[
                overlaps >= min_overlaps[batch]
            ].tolist()


def _salt_hashes_by_item(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    return hashes + items.astype(np.uint64) * GOLDEN_RATIO_64


def _slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Yield consecutive slices of ``weights`` that each sum to about ``size``."""
    return (
        slice(start, start + count)
        for start, count in zip(*find_runs(counts_to_offsets(weights)[:-1] // size))
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in blocks of about ``block_bytes``. Always yields at least one block, which may be empty."""
    item_bytes = octet_length("text").cast("long") + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    positioned = store(
        with_position(
            items.withColumn("all", lit(0)), ["all"], ["item_id", "text"], item_bytes
        ),
        "items",
    )
    for start in range(0, total_bytes, block_bytes):
        block = positioned.filter(
            col("position").between(start + 1, start + block_bytes)
        )
        yield block.select("item_id", "text").toArrow()
