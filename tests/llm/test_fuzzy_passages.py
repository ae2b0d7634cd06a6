import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorline.llm import fuzzy_passages
from tenorline.llm.bands import screen_matches
from tenorline.llm.chaining import (
    GAP_COST,
    Match,
    align,
    iter_best_chains,
    score_chains,
    passage_through,
)
from tenorline.llm.fuzzy_passages import find_passages, remove_passages
from tenorline.llm.seeds import SimilarityCriteria
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    split_words,
    reference_edit_distance,
    with_edge_case_texts,
    words,
)

SOURCE = words(1, 600)
CASES = {
    "source": SOURCE,
    "verbatim": words(2, 80) + SOURCE[100:150] + words(3, 80),
    "too short": words(4, 80) + SOURCE[200:249] + words(5, 80),
    "edited": words(6, 30) + apply_random_edits(SOURCE[300:500], 16, 0) + words(7, 30),
    "reordered": SOURCE[500:600] + words(8, 70) + SOURCE[:90],
    "copy": SOURCE,
    "repeats itself": words(9, 70) * 3,
    "first half": words(10, 60)[:30],
    "second half": words(10, 60)[30:],
    "both halves": words(11, 20) + words(10, 60),
    "both halves again": words(10, 60) + words(12, 20),
    "giggle": ["ha"] * 20,
    "stutter": ["ha"] * 400,
    "stutter again": ["oh", *["ha"] * 300],
    "chant": ["hip", "hop"] * 45,
    "chant again": ["hip", "hop"] * 45,
    "refrain": words(14, 9) * 11,
    "refrain again": words(14, 9) * 11,
    "insert in a copy": SOURCE[:300] + words(9, 55) + SOURCE[300:],
    "clean": words(13, 500),
}
TEXTS = with_edge_case_texts([" ".join(text) for text in CASES.values()])
IDS = dict(zip(CASES, TEXTS))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.builds(Match, st.integers(0, 150), st.integers(0, 150), st.integers(1, 20)),
        max_size=25,
    )
)
def test_chain_scores_match_brute_force(matches):
    matches, best_scores = sorted(matches), []
    for match in matches:
        gaps = [
            (
                match.start - m.start - m.length,
                match.source_start - m.source_start - m.length,
            )
            for m in matches
        ]
        best_scores.append(
            match.length
            + max(
                [
                    0,
                    *(
                        s - GAP_COST * sum(gap)
                        for s, gap in zip(best_scores, gaps)
                        if min(gap) >= 0
                    ),
                ]
            )
        )
    assert [score for score, _ in score_chains(matches)] == pytest.approx(best_scores)
    assert (
        sorted(match for chain in iter_best_chains(matches) for match in chain)
        == matches
    )


def test_passages_are_valid_alignments_with_earlier_documents(spark):
    passages = find_passages(documents(spark, TEXTS)).collect()
    expected_cases = {
        "verbatim",
        "edited",
        "reordered",
        *(name for name in CASES if name.endswith(("copy", "again"))),
    }
    assert {passage.doc_id for passage in passages} == {
        IDS[name] for name in expected_cases
    } | {max(TEXTS)}
    for doc_id, source_id, start, end, source_start, source_end, edits in passages:
        target = split_words(TEXTS[doc_id])[start:end]
        source = split_words(TEXTS[source_id])[source_start:source_end]
        assert (
            source_id < doc_id
            and len(target) == end - start >= 50
            and 5 * edits <= len(target)
        )
        assert target == source or reference_edit_distance(target, source) <= edits
    assert sum(passage.doc_id == IDS["chant again"] for passage in passages) <= 2
    [edited_passage] = (
        passage for passage in passages if passage.doc_id == IDS["edited"]
    )
    assert edited_passage.end - edited_passage.start > 180 and edited_passage.edits > 10


def test_removes_only_duplicate_passages(spark):
    results = collect_by_doc_id(remove_passages(documents(spark, TEXTS)))
    retained = {
        name: results[doc_id]["kept"].decode().split() for name, doc_id in IDS.items()
    }
    assert retained["verbatim"] == words(2, 80) + words(3, 80)
    assert (retained["reordered"], retained["copy"], retained["stutter again"]) == (
        words(8, 70),
        [],
        ["oh"],
    )
    assert results[IDS["both halves again"]]["source_ids"] == [IDS["both halves"]]
    assert (
        retained["chant again"]
        == retained["refrain again"]
        == retained["insert in a copy"]
        == []
    )
    assert results.keys() == TEXTS.keys()
    for doc_id, result in results.items():
        assert bool(result["source_ids"]) == (
            result["kept"].decode() != (TEXTS[doc_id] or "")
        )


def test_finds_duplicates_when_overlapping_fragments_come_first(spark):
    texts, expected = [], []
    for seed, num_copies in ((20, 3), (21, 60)):
        passage = words(seed, 60)
        padded_copies = [
            [f"open{seed}x{i}", *passage, f"close{seed}x{i}"] for i in range(num_copies)
        ]
        texts += [passage[:40], passage[20:], passage, passage, *padded_copies]
        expected += [
            passage[:40],
            passage[20:],
            passage,
            [],
            *([text[0], text[-1]] for text in padded_copies),
        ]
    results = collect_by_doc_id(
        remove_passages(documents(spark, dict(enumerate(map(" ".join, texts)))))
    )
    assert [
        results[doc_id]["kept"].decode().split() for doc_id in range(len(texts))
    ] == expected


@pytest.mark.parametrize(
    "min_words, percent, period", [(50, 80, 8), (50, 80, 5), (30, 66, 3)]
)
def test_finds_entire_passage_with_evenly_spaced_edits(
    spark, min_words, percent, period
):
    source = words(22, 60 * period + 1)
    copy = [
        f"new{pos}" if pos % period == 1 else word for pos, word in enumerate(source)
    ]
    results = collect_by_doc_id(
        remove_passages(
            documents(spark, {1: " ".join(source), 2: " ".join(copy)}),
            min_words,
            percent,
        )
    )
    assert len(results[2]["kept"].split()) <= 2


def has_matching_passage(target: list[str], source: list[str]) -> bool:
    """Check for a passage of 50+ words with at least 80% similarity, using a full DP table per matching word pair."""
    for start, source_start in (
        (i, j)
        for i, word in enumerate(target[:-49])
        for j, source_word in enumerate(source)
        if word == source_word
    ):
        row = list(range(len(source) - source_start + 1))
        for length, word in enumerate(target[start:], 1):
            prev_row, row = row, [length]
            for pos, source_word in enumerate(source[source_start:]):
                if word == source_word and length >= 50 and 5 * prev_row[pos] <= length:
                    return True
                row.append(
                    min(
                        prev_row[pos] + (word != source_word),
                        prev_row[pos + 1] + 1,
                        row[-1] + 1,
                    )
                )
    return False


def test_edited_passage_detection_matches_brute_force(spark):
    sources = {seed: words(seed, 52 + seed % 20) for seed in range(100, 250)}
    copies = {
        seed + 1000: apply_random_edits(source, 8 + seed % 9, seed)
        for seed, source in sources.items()
    }
    expected = {
        doc_id
        for doc_id, copy in copies.items()
        if has_matching_passage(copy, sources[doc_id - 1000])
    }
    passages = find_passages(
        documents(spark, {i: " ".join(text) for i, text in (sources | copies).items()})
    ).collect()
    actual = {passage.doc_id for passage in passages}
    assert actual == expected, f"{len(actual & expected)} of {len(expected)} found"
    assert 50 < len(expected) < len(copies)
    for doc_id, source_id, start, end, source_start, source_end, edits in passages:
        distance = reference_edit_distance(
            copies[doc_id][start:end], sources[source_id][source_start:source_end]
        )
        assert 5 * distance <= 5 * edits <= end - start


@pytest.mark.parametrize(
    "texts",
    [{}, {1: " ".join(SOURCE[:14]), 2: " ".join(SOURCE[:14])}],
    ids=["empty", "phrase"],
)
def test_empty_table_and_short_texts_have_no_passages(spark, texts):
    assert find_passages(documents(spark, texts)).collect() == []


@pytest.mark.parametrize("min_words, percent", [(50, 80), (30, 66), (20, 95), (5, 99)])
def test_batch_screening_agrees_with_per_match_alignment(min_words, percent):
    criteria, source = SimilarityCriteria(min_words, percent), words(
        30, 400, vocabulary=12
    )
    target = apply_random_edits(source, 5 * (100 - percent), 31)
    word_ids = {word: word_id for word_id, word in enumerate(target + source, 2)}
    target, source = [word_ids[word] for word in target], [
        word_ids[word] for word in source
    ]
    position_pairs = (
        (i, j) for i in range(len(target) - 1) for j in range(len(source) - 1)
    )
    matches = [
        Match(i, j, 2)
        for i, j in position_pairs
        if target[i : i + 2] == source[j : j + 2]
    ]
    padded = np.array([0, *target, 0]), np.array([1, *source, 1])
    passage_mask, candidate_mask = screen_matches(
        criteria, *padded, np.array(matches) + [1, 1, 0]
    )
    assert passage_mask.tolist() == [
        passage_through(target, source, match, criteria) is not None
        for match in matches
    ]
    assert passage_mask.any() and not passage_mask.all()
    for match, is_candidate in zip(matches, candidate_mask):
        [passage] = align(target, source, [match], 100 / (100 - percent))
        assert is_candidate or passage.end - passage.start < min_words


def test_non_viable_repeated_word_matches_are_pruned_before_alignment(monkeypatch):
    calls = []
    monkeypatch.setattr(
        fuzzy_passages, "passage_through", lambda *args: calls.append(args)
    )
    target, source = (
        np.repeat(np.array(word_ids, np.uint32), 30).tobytes()
        for word_ids in ([5, 6, 7, 8], [9, 6, 10, 7])
    )
    matches = [Match(start, 30, 4)._asdict() for start in range(30, 57)]
    pair = {
        "doc_id": 2,
        "source_id": 1,
        "matches": matches,
        "words": target,
        "source_words": source,
    }
    assert (
        list(
            fuzzy_passages._align_pairs(
                SimilarityCriteria(50, 80), pa.RecordBatch.from_pylist([pair])
            )
        )
        == []
    )
    assert len(calls) == 0


def test_finds_edited_passage_when_many_earlier_documents_share_its_seeds(spark):
    source = words(40, 61)
    copy = [f"new{pos}" if pos % 10 == 5 else word for pos, word in enumerate(source)]
    fragments = [
        [f"open{i}", *part] for i in range(40) for part in (source[:35], source[26:])
    ]
    texts = [*fragments, source, copy]
    passages = find_passages(
        documents(spark, dict(enumerate(map(" ".join, texts))))
    ).collect()
    assert [tuple(passage) for passage in passages] == [(81, 80, 0, 61, 0, 61, 6)]


def test_finds_all_passages_when_documents_sharing_a_line_are_partitioned(
    spark, monkeypatch
):
    monkeypatch.setattr("tenorline.llm.crowded_passages.PART_WORDS", 3000)
    monkeypatch.setattr("tenorline.llm.crowded_passages.BUCKET_WORDS", 10_000)
    shared_line = words(41, 16)
    rng = random.Random(42)
    sources = {}
    copies = {}
    for seed in range(300, 400):
        body = words(seed, 36 + seed % 9)
        offset = rng.randrange(30)
        sources[seed], copy = body[:offset] + shared_line + body[offset:], list(body)
        # Edit every fourth word so that no 4-gram outside the shared line stays intact.
        edits = {
            *range(offset - 1, -1, -4),
            *range(offset, len(body), 4),
            *rng.sample(range(len(body)), seed % 3),
        }
        for pos in edits:
            copy[pos] = f"new{seed}x{pos}"
        copies[seed + 1000] = copy[:offset] + shared_line + copy[offset:]
    expected = {
        doc_id
        for doc_id, copy in copies.items()
        if has_matching_passage(copy, sources[doc_id - 1000])
    }
    passages = find_passages(
        documents(spark, {i: " ".join(text) for i, text in (sources | copies).items()})
    ).collect()
    assert {passage.doc_id for passage in passages} == expected
    assert 20 < len(expected) < len(copies)
    for doc_id, source_id, start, end, source_start, source_end, edits in passages:
        distance = reference_edit_distance(
            copies[doc_id][start:end], sources[source_id][source_start:source_end]
        )
        assert 5 * distance <= 5 * edits <= end - start and end - start >= 50
