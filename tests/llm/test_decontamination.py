import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorline.llm import decontamination
from tenorline.llm.decontamination import BenchmarkSegmentIndex, find_contamination
from tenorline.llm.edit_distance import edit_distance, substring_distance
from tenorline.operators.reshape import literal_table
from tests.llm.samples import (
    documents,
    apply_random_edits,
    prose,
    reference_edit_distance,
    with_edge_case_texts,
    words,
)
from tests.support import rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=80)
TEXTS = st.lists(st.lists(st.sampled_from("abc"), max_size=14), min_size=1, max_size=6)


def build_benchmark(spark, items):
    return literal_table(spark, items, "item_id long, text string")


@settings(max_examples=200, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_bit_parallel_distances_match_reference(pattern, text):
    assert edit_distance(pattern, text) == reference_edit_distance(pattern, text)
    assert substring_distance(pattern, text) == reference_edit_distance(
        pattern, text, anywhere=True
    )


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = {
        item_id: words(item_id, 8 + 3 * item_id, vocabulary=12) for item_id in range(12)
    }
    texts = {
        doc_id: words(doc_id, doc_id % 3 * 9, 12)
        + apply_random_edits(items[doc_id % 12], rng.randrange(8), doc_id)
        for doc_id in range(100, 200)
    }
    distances = (
        (d, i, reference_edit_distance(items[i], texts[d], anywhere=True))
        for d in texts
        for i in items
    )
    expected = [
        (doc_id, i, distance)
        for doc_id, i, distance in distances
        if 5 * distance <= len(items[i])
    ]
    docs_df = documents(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    )
    benchmark_df = build_benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in items.items()]
    )
    assert (
        rows(find_contamination(docs_df, benchmark_df, block_bytes=block_bytes))
        == expected
    )
    assert 30 < len(expected) < len(texts)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, TEXTS, st.sampled_from([0, 20, 35, 70]), st.sampled_from([3, 1000]))
def test_batching_and_count_filter_preserve_matches_when_items_share_segments(
    items, texts, percent, batch_size
):
    def to_columns(id_column: str, word_lists: list[list[str]]) -> dict:
        return {
            id_column: range(len(word_lists)),
            "text": list(map(" ".join, word_lists)),
        }

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "HITS_AT_ONCE", batch_size)
        patch.setattr(decontamination, "WORDS_AT_ONCE", batch_size)
        index = BenchmarkSegmentIndex(
            pa.table(to_columns("item_id", items)), percent, min_words=1
        )
        matches = zip(
            *index.search(pa.record_batch(to_columns("doc_id", texts))).values()
        )
    assert {
        (doc_id, item_id): distance
        for doc_id, item_id, distance in sorted(matches, reverse=True)
    } == {
        (doc_id, item_id): distance
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item
        and 100 * (distance := reference_edit_distance(item, text, anywhere=True))
        <= percent * len(item)
    }


def test_ignores_case_and_punctuation_and_handles_edge_case_rows(spark):
    item = words(1, 20)
    halves = " ".join(item[:10]), " ".join(item[10:])
    texts = with_edge_case_texts(
        [f"«{'—'.join(item).upper()}»?", *halves, "問: 今日は東京で雨が降ります"]
    )
    suffix = " ".join(texts[max(texts) - 3].split()[-12:])
    items = [
        (1, prose(1, 20)),
        (1, prose(1, 20)),
        (None, prose(1, 10)),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, suffix),
    ]
    matches_df = find_contamination(
        documents(spark, texts),
        build_benchmark(spark, [*items, (6, "今日は東京で雪が降ります")]),
    )
    assert rows(matches_df) == [
        (-7, 1, 0),
        (2, 6, 1),
        (17, 4, 0),
        (20, 4, 0),
        (max(texts) - 3, 5, 0),
    ]


def test_short_items_require_exact_match_and_are_flagged(spark):
    items = {size: words(size, size) for size in range(1, 9)}
    texts = {size: ["before", *item, "after"] for size, item in items.items()}
    texts |= {10 + size: [*item[:-1], "changed"] for size, item in items.items()}
    docs_df = documents(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    )
    benchmark_df = build_benchmark(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    expected = [*((size, size, 0, size < 8) for size in items), (18, 8, 1, False)]
    assert sorted(rows(find_contamination(docs_df, benchmark_df))) == [
        match[:3] for match in expected
    ]
    assert (
        sorted(rows(find_contamination(docs_df, benchmark_df, mark_short=True)))
        == expected
    )


def test_empty_tables_have_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, {}), build_benchmark(spark, [(1, prose(1, 20))])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, {1: prose(1, 20)}), build_benchmark(spark, [])
        ).collect()
        == []
    )
