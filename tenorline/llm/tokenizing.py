"""Encode chunks of text as token ids using the ``tokenizers`` library."""

import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tenorline.llm.arrays import counts_to_offsets, concat_ranges
from tenorline.llm.texts import TextBatch, WordBatch, byte_class

CACHED_TOKENS = 2**23
WORDS_PER_CALL = 256
LETTERS = byte_class(string.ascii_letters.encode())
STOPS = byte_class(b".,;:!?")
SPACING_PROBE = (
    " It's  2 o'clock,\tnaïve\r\nreader\v(again).\f\nYes; see a.b, e.g.: why?! Oh!"
)


class Encoder:
    """Encodes texts exactly as the underlying tokenizer does, without adding special tokens.

    A probe string checks whether the tokenizer discards whitespace and splits letters from trailing punctuation. If
    so, a text's token ids are the concatenation of its words' ids, so each distinct word is encoded once and cached.
    The cache is cleared once it exceeds ``CACHED_TOKENS`` ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for text, token_id in vocabulary.items()
                if suffix and text.endswith(suffix)
            ]
        ] = True
        self.by_word = self._encodes_word_by_word()
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        if not self.by_word:
            encoded = [self._ids(text) for text in column.to_pylist()]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.array(
                [len(ids) for ids in encoded]
            )
        if len(self._tokens) > CACHED_TOKENS:
            self._forget()
        texts = TextBatch(column)
        words = _pretokenize(texts)
        unique_hashes, inverse = np.unique(words.hashes, return_inverse=True)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        cache_misses = unique_indices[
            self._hashes[np.searchsorted(self._hashes, unique_hashes)] != unique_hashes
        ]
        self._learn(
            words.hashes[cache_misses],
            _decode_spans(texts, words.starts[cache_misses], words.ends[cache_misses]),
        )
        cache_indices = np.searchsorted(self._hashes, unique_hashes)
        starts = self._starts[cache_indices][inverse]
        counts = self._counts[cache_indices][inverse]
        tokens = self._tokens[concat_ranges(starts, counts)].astype(np.uint32)
        return tokens, np.diff(
            counts_to_offsets(counts)[counts_to_offsets(words.counts)]
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encodes_word_by_word(self) -> bool:
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([SPACING_PROBE, *added_tokens])
        texts = TextBatch(pa.array([probe]))
        starts, ends, *_ = _pretokenize(texts)
        return self._ids(probe) == list(
            chain.from_iterable(map(self._ids, _decode_spans(texts, starts, ends)))
        )

    def _forget(self) -> None:
        # The last entry is a maximum-value sentinel that keeps cache lookups in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._starts, self._counts = np.zeros((2, 1), np.int32)
        self._tokens = np.zeros(0, np.min_scalar_type(len(self._ends_word)))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        order = np.argsort([word.isalpha() for word in words], kind="stable")
        encoded_batches = [
            self._encode_words([words[i] for i in batch])
            for batch in batched(order.tolist(), WORDS_PER_CALL)
        ]
        starts, counts = np.zeros((2, len(words)), np.int32)
        counts[order] = np.concatenate(
            [counts[:0], *(token_counts for _, token_counts in encoded_batches)]
        )
        starts[order] = len(self._tokens) + counts_to_offsets(counts[order])[:-1]
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(self._starts, insert_indices, starts)
        self._counts = np.insert(self._counts, insert_indices, counts)
        self._tokens = np.concatenate(
            [self._tokens, *(tokens for tokens, _ in encoded_batches)],
            dtype=self._tokens.dtype,
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words, and the token count of each word.

        Encoding the words as a single string is faster, provided the token ids mark word boundaries.
        """
        if all(map(str.isalpha, words)):
            tokens = np.array(self._ids(" ".join(words)), np.uint32)
            if len(word_ends := np.flatnonzero(self._ends_word[tokens])) == len(words):
                return tokens, np.diff(word_ends, prepend=-1)
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )


def _pretokenize(texts: TextBatch) -> WordBatch:
    punctuation_offsets = np.flatnonzero(texts.among(STOPS))
    return texts.words(
        cuts=punctuation_offsets[LETTERS[texts.data[punctuation_offsets - 1]]]
    )


def _decode_spans(texts: TextBatch, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    delimited_bytes = np.insert(
        texts.data[concat_ranges(starts, ends - starts)],
        np.cumsum(ends - starts),
        ord(" "),
    )
    return delimited_bytes.tobytes().decode().split(" ")[:-1]
