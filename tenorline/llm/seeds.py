"""Seed generation and q-gram count bounds for approximate passage search.

An edit changes at most q of a passage's word q-grams (Ukkonen, 1992). A long passage can be split into segments
shorter than twice the minimum length, and one of them, its core, has an edit rate no higher than the whole passage.
Filtering on bounds that hold for all cores therefore produces no false negatives.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tenorline.llm.arrays import counts_to_offsets
from tenorline.llm.texts import TextBatch


@dataclass(frozen=True)
class SimilarityCriteria:
    """Length and identity thresholds for a matching passage, and the search bounds derived from them."""

    min_words: int
    identity_percent: int

    def budget(self, length: int) -> int:
        """Return the maximum number of edits allowed in a passage of this length."""
        return length * (100 - self.identity_percent) // 100

    def intact(self, length: int, ngram_size: int) -> int:
        """Return the minimum number of unedited word n-grams in a passage of this length."""
        return length - ngram_size + 1 - ngram_size * self.budget(length)

    @cached_property
    def cores(self) -> range:
        return range(self.min_words, 2 * self.min_words)

    @cached_property
    def most_edits(self) -> int:
        """The maximum number of edits in a core."""
        return self.budget(self.cores[-1])

    @cached_property
    def reach(self) -> int:
        """The maximum number of words that a core spans in either document."""
        return self.cores[-1] + self.most_edits

    @cached_property
    def seed_words(self) -> int:
        """The length of the longest unedited n-gram that every passage is guaranteed to contain."""
        return min(length // (self.budget(length) + 1) for length in self.cores)

    def seeds(
        self, hash_partition: int, texts: TextBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, word offsets, lengths and hashes of the n-grams of ``seed_words`` words.

        Only n-grams whose top hash bit equals ``hash_partition`` (0 or 1) are included.
        """
        words = texts.words()
        starts, hashes = words.grams(self.seed_words)
        selected = np.flatnonzero(hashes >> 63 == hash_partition)
        starts = starts[selected]
        hashes = hashes[selected]
        rows = words.rows[starts]
        return (
            rows,
            starts - counts_to_offsets(words.counts)[rows],
            np.full(len(rows), self.seed_words),
            hashes,
        )

    def lacking(
        self, ngram_mask: np.ndarray, ngram_size: int, either_side: bool = False
    ) -> np.ndarray:
        """For each n-gram, return the minimum count of unedited n-grams outside ``ngram_mask`` in any enclosing core.

        With ``either_side``, the bound also holds in the source document, where the core may be longer.
        """
        dtype = np.min_scalar_type(-self.reach - 1)
        # The prefix sums may overflow, but their differences within a core fit the dtype.
        prefix_sums = np.cumsum(np.pad(ngram_mask, self.reach), dtype=dtype)
        lower_bounds = np.full(len(ngram_mask), self.reach, dtype)
        min_intact = self.reach + 1
        for length in reversed(self.cores):
            if self.intact(length, ngram_size) < min_intact:
                min_intact = self.intact(length, ngram_size)
                span = length + either_side * self.budget(length) - ngram_size + 1
                deficits = (
                    np.int64(min_intact).astype(dtype)
                    - prefix_sums[span:]
                    + prefix_sums[:-span]
                )
                window_size = 1
                while window_size < span:
                    step = min(window_size, span - window_size)
                    deficits = np.minimum(deficits[:-step], deficits[step:])
                    window_size = window_size + step
                lower_bounds = np.minimum(
                    lower_bounds, deficits[self.reach - span :][: len(ngram_mask)]
                )
        return np.maximum(lower_bounds, 0)
