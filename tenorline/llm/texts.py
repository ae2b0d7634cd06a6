"""Represent chunks of text as flat byte and word arrays, so tasks can vectorize across documents."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenorline.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    flatten_bytes,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    window_hashes,
)

CHUNK_BYTES = 2**19
ROW_BATCH_SIZE = 100
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_class(b" \t\n\v\f\r")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes`` of ``text``, to bound task memory."""
    for batch in batches:
        _, offsets = flatten_bytes(batch["text"])
        chunk_starts = np.flatnonzero(
            np.diff(offsets[:-1] // chunk_bytes, prepend=-1)
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk. ``text`` must be non-null, and ``func`` must return the columns of ``schema``."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in iter_chunks(batches, chunk_bytes)
        ),
        schema,
    )


def map_row_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of at most ``ROW_BATCH_SIZE`` rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch.slice(start, ROW_BATCH_SIZE))
                for start in range(0, len(batch), ROW_BATCH_SIZE)
            )

    return df.mapInArrow(process_partition, schema)


class WordBatch(NamedTuple):
    """The byte span, hash and text index of each word in a chunk, plus the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def grams(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each word n-gram. N-grams never cross text boundaries."""
        ngram_starts = concat_ranges(
            counts_to_offsets(self.counts)[:-1],
            np.maximum(self.counts - ngram_size + 1, 0),
        )
        return ngram_starts, window_hashes(self.hashes, ngram_size)[ngram_starts]


class TextBatch:
    """Texts concatenated into one byte buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column: pa.Array, lower_ascii: bool = False):
        data, self.bounds = flatten_bytes(column)
        padded = b"".join([data, bytes(8)])
        padded = np.frombuffer(padded.lower() if lower_ascii else padded, np.uint8)
        self.data = padded[: len(data)]
        self.lengths = np.diff(self.bounds)
        # Overlapping view that reads the eight bytes at each offset as a little-endian uint64.
        self.octets = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def among(self, class_mask: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.tobytes().translate(class_mask.tobytes()), bool)

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of byte values for each text."""
        bin_indices = np.repeat(np.arange(len(self)) * 256, self.lengths) + self.data
        return np.bincount(bin_indices, minlength=256 * len(self)).reshape(-1, 256)

    def words(
        self, separators: np.ndarray = WHITE_SPACE, cuts: np.ndarray | None = None
    ) -> WordBatch:
        """Split the texts into words on ``separators``, with additional splits before the byte offsets in ``cuts``."""
        in_word = self.among(~separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[
            self.bounds if cuts is None else np.append(self.bounds, cuts)
        ] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        counts = np.diff(np.searchsorted(starts, self.bounds))
        return WordBatch(
            starts,
            ends,
            self.span_hashes(starts, ends - starts),
            counts_to_group_ids(counts),
            counts,
        )

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span in eight-byte blocks."""
        hashes = mix64(
            (self.octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_block_counts)
        offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            self.octets[starts[span_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks - offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(extra_block_counts)[:-1],
        )
        return hashes

    def without(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes left after removing the given spans, and the remaining length of each text.

        Spans must be disjoint and must not cross text boundaries.
        """
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        removed_counts = np.bincount(
            self.rows_at(starts), ends - starts, len(self)
        ).astype(np.int64)
        return self.data[keep_mask], self.lengths - removed_counts
