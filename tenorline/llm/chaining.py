"""Collinear chaining of exact matches between two word sequences, and alignment of the resulting chains."""

from bisect import bisect_left, bisect_right
from collections.abc import Hashable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

from tenorline.llm.edit_distance import edit_distance
from tenorline.llm.seeds import SimilarityCriteria

# Gap penalty per word skipped in either sequence. Each matched word scores 1.
GAP_COST = 0.1
# X-drop threshold: stop extending an alignment once its score drops by more than the cost of this many edits.
EXTENSION_PATIENCE = 5

# An alignment extension as (length, source length, edit count), with lengths in words.
Extension = tuple[int, int, int]


class Match(NamedTuple):
    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries. Updates can only increase values."""

    def __init__(self, size: int, floor: tuple):
        self.floor = floor
        self.nodes = [floor] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        node = index + 1
        while node < len(self.nodes) and value > self.nodes[node]:
            self.nodes[node] = value
            node += node & -node

    def among_first(self, prefix_length: int) -> tuple:
        best = self.floor
        while prefix_length:
            best = max(best, self.nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return best


def score_chains(matches: Sequence[Match]) -> list[tuple[float, int]]:
    """Return the score of the best chain ending at each match, with the predecessor's index or -1.

    Matches must be sorted by ``start``. A match may follow one that ends before it starts in both sequences. The gap
    cost is linear, so the best predecessor is a prefix maximum over source positions, among the matches that end
    before the sweep line.
    """
    source_ends = sorted(match.source_start + match.length for match in matches)
    pending = sorted(
        ((match.start + match.length, index) for index, match in enumerate(matches)),
        reverse=True,
    )
    tree = MaxFenwickTree(len(matches), (float("-inf"), -1))
    scores = []
    for start, source_start, length in matches:
        while pending[-1][0] <= start:
            end, index = pending.pop()
            source_end = matches[index].source_start + matches[index].length
            adjusted_score = scores[index][0] + GAP_COST * (end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (adjusted_score, index))
        adjusted_score, predecessor = tree.among_first(
            bisect_right(source_ends, source_start)
        )
        gain = adjusted_score - GAP_COST * (start + source_start)
        scores.append((length + gain, predecessor) if gain > 0 else (length, -1))
    return scores


def iter_best_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Yield chains, best first, from matches sorted by ``start``. Each match belongs to exactly one chain."""
    scores, visited = score_chains(matches), set()
    for index in sorted(range(len(matches)), key=lambda index: -scores[index][0]):
        chain = []
        while index >= 0 and index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def align(
    words: Sequence, source: Sequence, chain: Sequence[Match], edit_cost: float
) -> Iterator[Passage]:
    """Align the gaps in a chain, split it where the sequences diverge, and extend each segment at both ends.

    Each passage has at most one edit per ``edit_cost`` words.
    """
    segments: list[Passage] = []
    for start, source_start, length in chain:
        segment = Passage(start, start + length, source_start, source_start + length, 0)
        if segments:
            prev = segments[-1]
            edits = edit_distance(
                words[prev.end : start], source[prev.source_end : source_start]
            )
            gap_within_budget = (
                edits - EXTENSION_PATIENCE
            ) * edit_cost <= start - prev.end
            if (
                gap_within_budget
                and (prev.edits + edits) * edit_cost <= segment.end - prev.start
            ):
                segment = segments.pop()._replace(
                    end=segment.end,
                    source_end=segment.source_end,
                    edits=prev.edits + edits,
                )
        segments.append(segment)
    reversed_words = words[::-1]
    reversed_source = source[::-1]
    for start, end, source_start, source_end, edits in segments:
        left = _extend_alignment(
            reversed_words,
            reversed_source,
            len(words) - start,
            len(source) - source_start,
            edit_cost,
        )
        right = _extend_alignment(words, source, end, source_end, edit_cost)
        yield Passage(
            start - left[0],
            end + right[0],
            source_start - left[1],
            source_end + right[1],
            edits + left[2] + right[2],
        )


def extract_chain_passages(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Match],
    criteria: SimilarityCriteria,
) -> list[Passage]:
    """Align a chain and return the passages with at least ``criteria.min_words`` words."""
    passages = align(words, source, chain, 100 / (100 - criteria.identity_percent))
    return [
        passage
        for passage in passages
        if passage.end - passage.start >= criteria.min_words
    ]


def passage_through(
    words: Sequence, source: Sequence, match: Match, criteria: SimilarityCriteria
) -> Passage | None:
    """Return the passage with the fewest edits that contains the match, or None.

    A passage is always found if the match lies within an alignment core.
    """
    start, source_start, length = match
    end = start + length
    source_end = source_start + length
    max_extension = criteria.reach
    left_context = (
        words[max(start - max_extension, 0) : start][::-1],
        source[max(source_start - max_extension, 0) : source_start][::-1],
    )
    right_context = (
        words[end : end + max_extension],
        source[source_end : source_end + max_extension],
    )

    def iter_valid_passages(
        left_extensions: list[Extension], right_extensions: list[Extension]
    ) -> Iterator[Passage]:
        for left, right in product(left_extensions, right_extensions):
            total_length = left[0] + length + right[0]
            edits = left[2] + right[2]
            if total_length >= criteria.min_words and edits <= criteria.budget(
                total_length
            ):
                yield Passage(
                    start - left[0],
                    end + right[0],
                    source_start - left[1],
                    source_end + right[1],
                    edits,
                )

    max_edits = criteria.budget(criteria.cores[-1])
    bounds = [
        _extension_upper_bounds(*context, max_edits)
        for context in (left_context, right_context)
    ]
    if not any(iter_valid_passages(*bounds)):
        return None
    extensions = (
        _find_longest_extensions(context[: bound[-1][0]], source_context, max_edits)
        for (context, source_context), bound in zip(
            (left_context, right_context), bounds
        )
    )
    return min(
        iter_valid_passages(*extensions),
        key=lambda passage: (passage.edits, passage.start - passage.end),
        default=None,
    )


def _extension_upper_bounds(
    words: Sequence, source: Sequence, max_edits: int
) -> list[Extension]:
    """Compute upper bounds for ``_find_longest_extensions``, counting only words absent from the source as edits."""
    source_vocab = set(source)
    edits = 0
    longest_by_edits = {0: (0, 0, 0)}
    for length, word in enumerate(words, 1):
        if word in source_vocab:
            longest_by_edits[edits] = length, length, edits
        elif (edits := edits + 1) > max_edits:
            break
    return list(longest_by_edits.values())


def _find_longest_extensions(
    words: Sequence, source: Sequence, max_edits: int
) -> list[Extension]:
    """Return the longest alignment ending on a matching word for each edit count up to ``max_edits``."""
    position_masks: dict[Hashable, int] = {}
    for position, word in enumerate(source[: len(words) + max_edits]):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(source)) - 1
    band_mask = (2 << 2 * max_edits) - 1
    vert_pos = full_mask
    vert_neg = 0
    longest_by_edits = {0: (0, 0, 0)}
    # Myers' bit-parallel algorithm: summing a column's vertical deltas gives the distance before each matching word.
    for length, word in enumerate(words):
        match_mask = position_masks.get(word, 0)
        candidate_ends = match_mask & (band_mask << length >> max_edits)
        while candidate_ends:
            prefix_mask = (candidate_ends & -candidate_ends) - 1
            if (
                edits := length
                + (vert_pos & prefix_mask).bit_count()
                - (vert_neg & prefix_mask).bit_count()
            ) <= max_edits:
                longest_by_edits[edits] = (
                    length + 1,
                    prefix_mask.bit_length() + 1,
                    edits,
                )
            candidate_ends &= candidate_ends - 1
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return list(longest_by_edits.values())


def _extend_alignment(
    words: Sequence, source: Sequence, start: int, source_start: int, edit_cost: float
) -> Extension:
    """Find the best-scoring X-drop extension by tracking the furthest-reaching point on each diagonal."""
    remaining = len(words) - start
    source_remaining = len(source) - source_start
    best = (0, 0, 0)
    best_score = 0.0
    edits = 0
    wavefront = {0: 0}
    lookahead = int(EXTENSION_PATIENCE * edit_cost / (edit_cost - 1)) + 3
    if set(words[start : start + lookahead]).isdisjoint(
        source[source_start : source_start + lookahead]
    ):
        return best
    while (
        wavefront
        and min(remaining, source_remaining + edits) - edit_cost * edits > best_score
    ):
        next_wavefront: dict[int, int] = {}
        for diagonal, offset in wavefront.items():
            limit = min(remaining, source_remaining - diagonal)
            while (
                offset < limit
                and words[start + offset] == source[source_start + offset + diagonal]
            ):
                offset += 1
            score = offset - edit_cost * edits
            if offset > limit or score < best_score - EXTENSION_PATIENCE * edit_cost:
                continue
            if score > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
            for next_diagonal, next_offset in (
                (diagonal - 1, offset + 1),
                (diagonal, offset + 1),
                (diagonal + 1, offset),
            ):
                if next_wavefront.get(next_diagonal, -1) < next_offset:
                    next_wavefront[next_diagonal] = next_offset
        wavefront, edits = next_wavefront, edits + 1
    return best
