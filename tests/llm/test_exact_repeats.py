import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorline.llm.exact_repeats import remove_repeats
from tenorline.llm.landmarks import RECORD_DTYPE, sift_bucket
from tenorline.llm.suffix_array import sort_suffixes
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    prose,
    with_edge_case_texts,
    words,
)


def brute_force_exact_repeats(
    texts: dict[int, str | None], width: int
) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        repeat_starts = np.flatnonzero([substring in seen for substring in substrings])
        coverage_deltas = np.bincount(
            repeat_starts, minlength=len(data) + 1
        ) - np.bincount(repeat_starts + width, minlength=len(data) + 1)
        is_removed = coverage_deltas.cumsum() > 0
        bounds = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~is_removed[:-1]].tobytes()
        results[doc_id] = {
            "n_bytes": len(data),
            "span_starts": bounds[::2],
            "span_ends": bounds[1::2],
            "kept": retained_bytes,
        }
        seen.update(substrings)
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 2**40]), max_size=90),
    st.sampled_from([1, 4, 7, 10, 50, 100]),
)
def test_suffixes_are_sorted_up_to_depth(symbols, depth):
    suffix_array = sort_suffixes(np.array(symbols, np.int64), depth).tolist()
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols)))
    assert prefixes == sorted(prefixes)


def test_remove_repeats_matches_brute_force(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=50))
    texts = [
        " ".join(apply_random_edits(words(1, 300), seed, seed)) for seed in range(12)
    ]
    texts += [
        f"<{passage}>",
        f"[{passage[:49]}]",
        f"({passage})",
        passage,
        passage[:25],
        passage[25:],
        passage[:25],
    ]
    texts += [prose(2, 30) * 3, "ab" * 200, "ba" * 30 + "c", "\0" * 70, "\0" * 60 + "é"]
    texts = with_edge_case_texts(texts)
    assert collect_by_doc_id(
        remove_repeats(documents(spark, texts))
    ) == brute_force_exact_repeats(texts, 50)


@pytest.mark.parametrize("width", [5, 21])
def test_salting_skewed_anchors_preserves_results(spark, width):
    rng = random.Random(width)
    texts = {
        doc_id: "".join(rng.choices("aaaabc", k=rng.randrange(400)))
        for doc_id in range(150)
    }
    salted_df = remove_repeats(documents(spark, texts), width, part_fragments=3)
    assert collect_by_doc_id(salted_df) == brute_force_exact_repeats(texts, width)


def test_sift_bucket_streams_hot_key_in_bounded_batches():
    hot_records, unique_records = (
        [(key or doc_id + 10, doc_id, 0, 0, 1) for doc_id in range(500)]
        for key in (1, None)
    )
    records = [
        (2, 7, 0, 0, 1),
        (3, 7, 0, 0, 1),
        *hot_records,
        *unique_records,
        (2, 8, 0, 0, 1),
        (3, 7, 9, 0, 1),
    ]
    batches = [
        pa.record_batch({"records": [chunk.tobytes()]})
        for chunk in np.array_split(np.array(records, RECORD_DTYPE), 20)
    ]
    output_batches = list(sift_bucket(iter(batches), at_once=50))
    totals = (
        pa.Table.from_batches(output_batches)
        .group_by("key")
        .aggregate([("doc_id", "count"), ("total", "sum")])
    )
    assert sorted(tuple(row.values()) for row in totals.to_pylist()) == [
        (1, 500, 500),
        (2, 2, 2),
    ]
    assert max(map(len, output_batches)) <= 51


def test_empty_table_has_no_repeats(spark):
    assert remove_repeats(documents(spark, {})).collect() == []
