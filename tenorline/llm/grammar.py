"""Re-Pair compression (Larsson and Moffat, 1999) of one shard of token ids, with random access."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tenorline.llm.arrays import counts_to_offsets, mix64, concat_ranges, find_runs


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar that encodes one shard.

    Symbol ``s`` is the terminal ``alphabet[s]`` if ``s < len(alphabet)``, otherwise the pair ``rules[s - len(alphabet)]``.
    ``lengths`` holds the number of tokens each rule expands to, and ``sequence`` expands to the whole shard.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of tokens each symbol expands to."""
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    @cached_property
    def bounds(self) -> np.ndarray:
        """The token offset of each symbol in the sequence, followed by the total token count."""
        return counts_to_offsets(self.sizes[self.sequence])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the tokens in ``[start, stop)``. Only symbols that overlap the range are expanded."""
        stop = self.bounds[-1] if stop is None else min(stop, self.bounds[-1])
        tokens = np.empty(max(stop - start, 0), "<u4")
        first = np.searchsorted(self.bounds, start, "right") - 1
        last = np.searchsorted(self.bounds, stop)
        symbols = self.sequence[first:last]
        offsets = self.bounds[first:last] - start
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            tokens[offsets[is_terminal]] = self.alphabet[symbols[is_terminal]]
            (left, right), offsets = (
                self.rules[symbols[~is_terminal] - len(self.alphabet)].T,
                offsets[~is_terminal],
            )
            right_offsets = offsets + self.sizes[left]
            in_range = np.concatenate([right_offsets > 0, right_offsets < len(tokens)])
            symbols = np.concatenate([left, right])[in_range]
            offsets = np.concatenate([offsets, right_offsets])[in_range]
        return tokens

    def to_bytes(self) -> dict[str, bytes]:
        return {
            name: pack_bits(getattr(self, name).ravel())
            for name in self.__dataclass_fields__
        }

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> "Grammar":
        return cls(
            unpack_bits(alphabet),
            unpack_bits(rules).reshape(-1, 2),
            unpack_bits(lengths),
            unpack_bits(sequence),
        )


def compress(tokens: np.ndarray, min_count: int = 4) -> Grammar:
    """Replace frequent pairs with new symbols until no pair has ``min_count`` non-overlapping occurrences.

    Each pass replaces many pairs: every occurrence that is more frequent than the two pairs it overlaps. The symbols
    form a linked list, and a pass only checks pairs that were frequent or are new, since no other count can increase.
    """
    if min_count < 2:
        raise ValueError("A rule must be used at least twice")
    is_used = np.bincount(tokens) > 0
    alphabet = np.flatnonzero(is_used)
    n_tokens = len(tokens)
    symbols = (np.cumsum(is_used, dtype=np.int32) - 1)[tokens]
    next_pos = np.arange(1, n_tokens + 2, dtype=np.int32)
    prev_pos = np.arange(-1, n_tokens, dtype=np.int32)
    sizes = np.ones(len(alphabet), np.int64)
    rules = [np.zeros((0, 2), np.int64)]
    pair_starts = np.arange(max(n_tokens - 1, 0))
    while len(pair_starts):
        pairs = (
            symbols[pair_starts].astype(np.int64) * len(sizes)
            + symbols[next_pos[pair_starts]]
        )
        pair_starts, pair_ids, pairs = _find_frequent_pairs(
            pair_starts, pairs, min_count
        )
        selected = _resolve_overlaps(
            pair_ids, next_pos[pair_starts[:-1]] == pair_starts[1:], pairs
        )
        accepted = np.bincount(pair_ids[selected], minlength=len(pairs)) >= min_count
        if not accepted.any():
            break
        selected = selected[accepted[pair_ids[selected]]]
        left_pos = pair_starts[selected]
        right_pos = next_pos[left_pos]
        symbols[left_pos], symbols[right_pos] = (len(sizes) + np.cumsum(accepted) - 1)[
            pair_ids[selected]
        ], -1
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        rules.append(np.column_stack(np.divmod(pairs[accepted], len(sizes))))
        sizes = np.concatenate([sizes, sizes[rules[-1]].sum(axis=1)])
        pair_starts = np.sort(
            np.concatenate([pair_starts, prev_pos[left_pos[left_pos > 0]]]),
            kind="stable",
        )
        pair_starts = pair_starts[
            (np.diff(pair_starts, prepend=-1) > 0)
            & (symbols[pair_starts] >= 0)
            & (next_pos[pair_starts] < n_tokens)
        ]
    return Grammar(
        alphabet, np.concatenate(rules), sizes[len(alphabet) :], symbols[symbols >= 0]
    )


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack uint32 values at the bit width of the largest. The layout is width, count, then one bit plane per bit."""
    values = values.astype(np.uint32)
    width = int(values.max(initial=0)).bit_length()
    planes = (np.packbits(values & (1 << bit) != 0).tobytes() for bit in range(width))
    return b"".join([bytes([width]), len(values).to_bytes(4, "little"), *planes])


def unpack_bits(packed: bytes) -> np.ndarray:
    width = packed[0]
    count = int.from_bytes(packed[1:5], "little")
    values = np.zeros(count, np.uint32)
    for plane in np.frombuffer(packed, np.uint8)[5:].reshape(width, (count + 7) // 8)[
        ::-1
    ]:
        values <<= 1
        values |= np.unpackbits(plane, count=count)
    return values.astype(np.int64)


def _find_frequent_pairs(
    pair_starts: np.ndarray, pairs: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of frequent pairs, the pair id at each position, and the distinct pairs indexed by id."""
    index_bits = len(pairs).bit_length()
    if int(pairs.max()).bit_length() + index_bits < 64:
        # Packing the index into the low bits and sorting is several times faster than an argsort.
        packed = np.sort(pairs << index_bits | np.arange(len(pairs)))
        order = packed & (2**index_bits - 1)
        sorted_pairs = packed >> index_bits
    else:
        order = np.argsort(pairs)
        sorted_pairs = np.sort(pairs)
    starts, counts = find_runs(sorted_pairs)
    starts = starts[counts >= min_count]
    counts = counts[counts >= min_count]
    pair_ids = np.full(len(pairs), -1, np.int32)
    pair_ids[order[concat_ranges(starts, counts)]] = np.repeat(
        np.arange(len(starts), dtype=np.int32), counts
    )
    frequent = np.flatnonzero(pair_ids >= 0)
    return pair_starts[frequent], pair_ids[frequent], sorted_pairs[starts]


def _resolve_overlaps(
    pair_ids: np.ndarray, overlaps_next: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the indices of the occurrences that rank higher than those they overlap.

    In a run of one repeated symbol, only every second occurrence is counted.
    """
    repeats = np.flatnonzero(overlaps_next & (pair_ids[1:] == pair_ids[:-1])) + 1
    _, run_lengths = find_runs(repeats - np.arange(len(repeats)))
    skipped = repeats[concat_ranges(0, run_lengths) % 2 == 0]
    counts = np.bincount(pair_ids, minlength=len(pairs)) - np.bincount(
        pair_ids[skipped], minlength=len(pairs)
    )
    # Break ties by hash so that each pass compresses a long repeat along its whole length, not just at one end.
    ranks = (counts << 32 | np.argsort(mix64(pairs.astype(np.uint64))))[pair_ids]
    ranks[skipped] = 0
    is_selected = ranks > 0
    is_selected[1:] &= ~overlaps_next | (ranks[1:] > ranks[:-1])
    is_selected[:-1] &= ~overlaps_next | (ranks[:-1] > ranks[1:])
    return np.flatnonzero(is_selected)
