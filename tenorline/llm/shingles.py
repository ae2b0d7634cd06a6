"""Word shingle sets and their compact sketches: digests, MinHash signatures and parity bitmaps."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tenorline.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from tenorline.llm.texts import TextBatch

PARITY_WORDS = 8


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text in a chunk, concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build the shingle set of each text, lowercasing ASCII letters.

        A text with fewer than ``shingle_size`` words yields a single shingle, and a text with no words yields none.
        """
        words = TextBatch(column, lower_ascii=True).words()
        is_short = (words.counts > 0) & (words.counts < shingle_size)
        counts = np.maximum(words.counts - shingle_size + 1, is_short)
        rows = counts_to_group_ids(counts)
        hashes = np.empty(len(rows), np.uint64)
        hashes[~is_short[rows]] = words.grams(shingle_size)[1]
        positional_hashes = mix64(
            words.hashes[is_short[words.rows]]
            + concat_ranges(1, words.counts[is_short]).astype(np.uint64)
            * GOLDEN_RATIO_64
        )
        hashes[is_short[rows]] = np.add.reduceat(
            positional_hashes, counts_to_offsets(words.counts[is_short])[:-1]
        )
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        unique_indices, _ = find_runs(hashes, rows)
        return cls(
            hashes[unique_indices],
            np.bincount(rows[unique_indices], minlength=len(counts)),
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set, as two 64-bit words, for testing set equality."""
        return np.column_stack(
            [
                self._reduce(np.add, values)
                for values in (self.hashes, mix64(self.hashes))
            ]
        )

    def min_hashes(self, num_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature, keeping 16 bits of the minimum 32-bit shingle hash per permutation."""
        values = (self.hashes >> 32).astype(np.uint32)
        multipliers = (
            mix64(
                np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        non_empty, starts = self._filled()
        signatures = np.zeros((num_permutations, len(self.sizes)), np.uint16)
        permuted = np.empty_like(values)
        for row, multiplier in zip(signatures, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return np.ascontiguousarray(signatures.T)

    def parities(self) -> np.ndarray:
        """Return a parity bitmap for each set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        num_bits = 64 * PARITY_WORDS
        bit_indices = counts_to_group_ids(self.sizes) * num_bits + (
            self.hashes % num_bits
        ).astype(np.int64)
        bitmaps = np.zeros(len(self.sizes) * PARITY_WORDS, np.int64)
        np.bitwise_xor.at(bitmaps, bit_indices // 64, 1 << bit_indices % 64)
        return bitmaps

    def _filled(self) -> tuple[np.ndarray, np.ndarray]:
        non_empty = np.flatnonzero(self.sizes)
        return non_empty, counts_to_offsets(self.sizes)[non_empty]

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        non_empty, starts = self._filled()
        reduced = np.zeros(len(self.sizes), values.dtype)
        reduced[non_empty] = operation.reduceat(values, starts)
        return reduced
