"""Vectorized banded edit distance, used to prefilter candidate matches before alignment."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tenorline.llm.arrays import flatten_bytes
from tenorline.llm.chaining import EXTENSION_PATIENCE
from tenorline.llm.seeds import SimilarityCriteria

HASH_BYTES = 4
MATCH_BATCH_SIZE = 4096
# Interval, in words, at which alignments that exceed the edit budget are pruned.
STRIDE = 8


class WordRows(NamedTuple):
    """Concatenated rows of word hashes, padded so that no alignment core can span two rows."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, criteria: SimilarityCriteria, pad_value: int
    ) -> "WordRows":
        """Unpack a binary column. The two sides of a comparison must use different pad values."""
        data, offsets = flatten_bytes(column)
        offsets = offsets // HASH_BYTES
        pad_width = criteria.most_edits + 1
        starts = offsets[:-1] + pad_width * np.arange(1, len(offsets))
        return cls(
            np.insert(data.view(np.uint32), np.repeat(offsets, pad_width), pad_value),
            starts,
            starts + np.diff(offsets),
        )

    def row(self, index: int) -> memoryview:
        return memoryview(self.words[self.starts[index] : self.ends[index]])


def screen_matches(
    criteria: SimilarityCriteria,
    words: np.ndarray,
    source: np.ndarray,
    matches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks over ``matches``, whose rows hold the ``Match`` fields.

    The first marks matches for which ``passage_through`` finds a passage. The second marks those for which ``align``
    may find one from that match alone.
    """
    edits = np.arange(criteria.most_edits + 1)
    min_length_table = np.maximum(
        -(100 * np.add.outer(edits, edits) // (criteria.identity_percent - 100)),
        criteria.min_words,
    )
    has_passage, is_extendable = np.zeros((2, len(matches)), bool)
    for batch_start in range(0, len(matches), MATCH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + MATCH_BATCH_SIZE)
        starts, source_starts, lengths = matches[batch].T
        left_lengths, left_edits = _find_longest_alignments(
            criteria, words, source, starts - 1, source_starts - 1, -1
        )
        right_lengths, right_edits = _find_longest_alignments(
            criteria, words, source, starts + lengths, source_starts + lengths, 1
        )
        for prefix_lengths, min_lengths in zip(
            left_lengths + lengths.astype(np.int32), min_length_table.astype(np.int32)
        ):
            has_passage[batch] |= (
                right_lengths + prefix_lengths >= min_lengths[:, None]
            ).any(0)
        is_extendable[batch] = (
            np.minimum(left_edits, right_edits)
            <= criteria.budget(criteria.min_words) + EXTENSION_PATIENCE + 1
        )
    return has_passage, has_passage | is_extendable


def _find_longest_alignments(
    criteria: SimilarityCriteria,
    words: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute banded edit distances from each start position in the given direction.

    Return the length of the longest alignment ending on a matching word for each edit count, and the minimum number
    of edits over the first ``min_words`` words.
    """
    max_edits = criteria.most_edits
    over_budget = criteria.most_edits + 1
    dtype = np.min_scalar_type(2 * over_budget + STRIDE).type
    diagonals = np.arange(-max_edits, over_budget)
    max_lengths = np.zeros((over_budget + 1, len(starts)), np.int32)
    prefix_edits = np.full(len(starts), over_budget)
    # Keep one row of the edit distance matrix per match, with one cell per diagonal.
    distances = np.repeat(
        np.where(diagonals < 0, over_budget, diagonals).astype(dtype)[:, None],
        len(starts),
        1,
    )
    active = np.arange(len(starts))
    for block_start in range(0, criteria.reach, STRIDE):
        offsets = (
            direction
            * np.arange(
                block_start - max_edits,
                min(block_start + STRIDE, criteria.reach) + max_edits,
            )[:, None]
        )
        source_words = source.take(source_starts[active] + offsets, mode="clip")
        for row, word in enumerate(
            words.take(
                starts[active] + offsets[max_edits : len(offsets) - max_edits],
                mode="clip",
            )
        ):
            mismatches = (source_words[row : row + len(diagonals)] != word).view(
                np.uint8
            )
            length = block_start + row + 1
            max_lengths[
                (distances + mismatches * dtype(over_budget)).min(
                    0, initial=over_budget
                ),
                active,
            ] = length
            prev_distances = distances
            distances = distances + mismatches
            np.minimum(distances[:-1], prev_distances[1:] + 1, out=distances[:-1])
            for step in (1 << power for power in range(max_edits.bit_length())):
                np.minimum(
                    distances[step:], distances[:-step] + step, out=distances[step:]
                )
            if length == criteria.min_words:
                prefix_edits[active] = distances.min(0, initial=over_budget)
        within_budget = distances.min(0) <= max_edits
        if not within_budget.any():
            break
        active = active[within_budget]
        distances = distances.compress(within_budget, 1)
        np.minimum(distances, np.full(len(active), over_budget, dtype), out=distances)
    return max_lengths[:over_budget], prefix_edits
