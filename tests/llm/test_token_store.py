import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenorline.llm import tokenizing
from tenorline.llm.grammar import Grammar, compress
from tenorline.llm.token_store import write_token_store
from tests.llm.samples import documents, prose, to_sliced_array, with_edge_case_texts
from tests.support import rows

WORD_TOKENIZER, BYTE_TOKENIZER = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
EDGE_CASE_TEXTS = [
    "it's é ́x ΟΔΟΣ İ",
    "a<|endoftext|>b <|endoftext|>",
    "   x\x1f\x85y 12 3",
    "",
    "\0 'll",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 7, 70_000]), max_size=200),
    st.integers(2, 4),
    st.integers(0, 220),
)
def test_grammar_round_trips_any_range_and_replaces_all_frequent_pairs(
    tokens, min_count, start
):
    grammar = Grammar.from_bytes(
        **compress(np.array(tokens, np.uint32), min_count).to_bytes()
    )
    assert grammar.expand().tolist() == tokens
    for length in (0, 1, 17):
        assert (
            grammar.expand(start, start + length).tolist()
            == tokens[start : start + length]
        )
    sequence = "".join(map(chr, grammar.sequence))
    assert all(
        sequence.count(a + b) < min_count
        for a, b in Counter(zip(sequence, sequence[1:]))
    )


def test_repetitive_tokens_compress_to_small_grammar():
    grammar = compress(
        np.tile(np.random.default_rng(0).integers(0, 49_000, 500, np.uint32), 400)
    )
    assert sum(map(len, grammar.to_bytes().values())) < 5000


@pytest.mark.parametrize(
    "file, by_word",
    [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)],
    ids=["words", "bytes"],
)
def test_encoder_matches_tokenizer_across_cache_evictions(monkeypatch, file, by_word):
    monkeypatch.setattr(tokenizing, "CACHED_TOKENS", 1500)
    tokenizer = Tokenizer.from_file(file)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    assert encoder.by_word == by_word
    for seed in range(5):
        texts = [*EDGE_CASE_TEXTS, prose(seed, 400)]
        tokens, counts = encoder.encode(to_sliced_array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            ids.tolist() for ids in np.split(tokens, counts.cumsum()[:-1])
        ] == expected


@pytest.fixture(scope="module")
def word_encoder() -> tokenizing.Encoder:
    return tokenizing.Encoder(Tokenizer.from_file(WORD_TOKENIZER).to_str())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("asJé'.,! \n7\u030c") | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(word_encoder, texts):
    tokens, counts = word_encoder.encode(to_sliced_array(texts))
    expected = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids.tolist() for ids in np.split(tokens, counts.cumsum()[:-1])] == expected


def test_token_store_returns_all_rows_in_doc_id_order(spark, tmp_path):
    texts = with_edge_case_texts(
        [prose(seed, 20 * seed + 1) for seed in range(30)] + EDGE_CASE_TEXTS
    )
    store = write_token_store(
        documents(spark, texts),
        str(tmp_path / "store"),
        WORD_TOKENIZER,
        2,
        shard_tokens=2000,
    )
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    token_stream = []
    expected = []
    for doc_id, text in [(-7, None), (-7, texts[-7]), *texts.items()]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert rows(store.documents()) == expected
    chunks = rows(store.tokens(1500, 9000))
    assert len(chunks) > 2 and chunks[0][0] == 1500
    assert (
        np.frombuffer(b"".join(ids for _, ids in chunks), "<u4").tolist()
        == token_stream[1500:9000]
    )


def test_empty_input_writes_empty_token_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, {}), str(tmp_path / "store"), WORD_TOKENIZER, 2
    )
    assert store.documents().collect() == []
