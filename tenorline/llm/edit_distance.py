"""Myers' bit-parallel edit distance (1999), using Python integers to support patterns of any length."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


def edit_distance(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between two sequences."""
    if not pattern or not text:
        return len(pattern) + len(text)
    *_, distance = _iter_last_row_distances(pattern, text, anchored=True)
    return distance


def substring_distance(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    return (
        min(
            _iter_last_row_distances(pattern, text, anchored=False),
            default=len(pattern),
        )
        if pattern
        else 0
    )


def _iter_last_row_distances(
    pattern: Sequence[Hashable], text: Iterable[Hashable], anchored: bool
) -> Iterator[int]:
    """Yield the last cell of each column of the distance matrix. Columns are encoded as bit vectors of vertical deltas."""
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
        yield distance
