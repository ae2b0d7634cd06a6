"""DC3 suffix sorting, using the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import math

import numpy as np


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of positive ``symbols``, sorted by at least the first ``depth`` symbols.

    Suffixes at positions 1 and 2 modulo 3 are ranked by their first triple and sorted by recursing on those ranks.
    The remaining suffixes are then merged in by comparing at most two symbols and the rank of a sample suffix.
    """
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(5, np.int64)])
    if depth <= 3 or size <= 3:
        return np.argsort(
            _build_sort_keys(padded[:size], padded[1 : size + 1], padded[2 : size + 2])
        )

    # Terminate the mod-1 group with a padding triple when needed, so comparisons never cross into the mod-2 group.
    mod1_positions = np.arange(1, size + (size % 3 == 1), 3)
    sample = np.concatenate([mod1_positions, np.arange(2, size, 3)])
    order, triple_ranks = _sort_and_rank(
        _build_sort_keys(padded[sample], padded[sample + 1], padded[sample + 2])
    )
    if triple_ranks[order[-1]] < len(sample):
        order = sort_suffixes(triple_ranks, math.ceil(depth / 3))
    sample = sample[order][int(size % 3 == 1) :]
    ranks = np.zeros(size + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    mod1_keys = _build_sort_keys(padded[:size], ranks[1:-1])
    mod2_keys = _build_sort_keys(padded[:size], padded[1 : size + 1], ranks[2:])
    mod0_positions = 3 * np.argsort(mod1_keys[::3].copy())
    num_smaller = np.searchsorted(np.sort(mod1_keys[1::3]), mod1_keys[mod0_positions])
    num_smaller += np.searchsorted(np.sort(mod2_keys[2::3]), mod2_keys[mod0_positions])
    # Enforce monotonic counts, since the two comparisons may break ties differently beyond the sort depth.
    merge_indices = np.maximum.accumulate(num_smaller) + np.arange(len(mod0_positions))
    merged = np.full(size, -1)
    merged[merge_indices] = mod0_positions
    merged[merged < 0] = sample
    return merged


def _build_sort_keys(
    first_column: np.ndarray, *other_columns: np.ndarray
) -> np.ndarray:
    """Pack the columns into one integer key per row, preserving lexicographic order."""
    keys = first_column
    for column in other_columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            _, keys = _sort_and_rank(keys)
        keys = keys * radix + column
    return keys


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each key's one-based dense rank."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return order, ranks
