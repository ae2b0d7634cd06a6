import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, expr

from tenorline.llm import quality_classifier
from tenorline.llm.corpus import read_table
from tenorline.llm.quality_classifier import score_quality
from tenorline.llm.quality_rules import max_allowed_rejections, apply_quality_rules
from tenorline.llm.queries import predict_quality
from tenorline.operators.reshape import literal_table
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    junk,
    prose,
    split_words,
    with_edge_case_texts,
    words,
)


def build_labels(spark, labels):
    return literal_table(spark, labels, "doc_id long, quality int")


def reference_text_stats(text: str | None) -> dict:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": len(b"".join(tokens).decode()),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    }


def test_stats_match_reference_and_only_base_rule_applies_without_labels(spark):
    repetitive_texts = [
        "a b\n\n \na b\na b \n \na b",
        "a b\n",
        "a b\r\na b\n",
        " ".join(words(1, 300, vocabulary=7)),
    ]
    texts = with_edge_case_texts(
        [
            *repetitive_texts,
            prose(1, 49),
            prose(1, 50),
            *(junk(seed, 70) for seed in range(4)),
        ]
    )
    results = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts), build_labels(spark, []))
    )
    assert results.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert reference_text_stats(text).items() <= results[doc_id].items()
        assert results[doc_id]["kept"] != results[doc_id]["base_failed"]


@pytest.mark.parametrize("trials", [0, 10, 58, 59, 300, 900])
def test_binomial_bound_is_exact(trials):
    pmf = [
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(trials + 1)
    ]
    assert (
        max_allowed_rejections(trials, 0.05, 0.05)
        == sum(sum(pmf[: k + 1]) <= 0.05 for k in range(trials + 1)) - 1
    )


def test_per_stratum_thresholds_retain_good_documents(spark):
    def get_stratum(doc_id: int) -> str | None:
        return None if doc_id < 800 else "formulas" if doc_id < 1600 else "rare"

    def build_text(doc_id: int) -> str:
        baseline_symbols = doc_id % 61 if get_stratum(doc_id) == "formulas" else 0
        return prose(doc_id, 100) + "#" * (
            baseline_symbols
            if doc_id % 5
            else 150 if get_stratum(doc_id) == "formulas" else 30
        )

    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(0, 1640, 2)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (9999, 0),
    ]
    docs_df = documents(
        spark, {doc_id: build_text(doc_id) for doc_id in range(1640)}, get_stratum
    )
    rejected_df = apply_quality_rules(docs_df, build_labels(spark, labels)).filter(
        "NOT kept"
    )
    assert collect_by_doc_id(rejected_df).keys() == set(range(0, 1600, 5))


def test_skips_thresholds_that_exceed_false_rejection_limit(spark):
    texts = {
        doc_id: prose(doc_id, 100) + "#" * 30 * (doc_id < 330) for doc_id in range(600)
    }
    labels_df = build_labels(spark, [(doc_id, int(doc_id >= 300)) for doc_id in texts])
    assert (
        apply_quality_rules(documents(spark, texts), labels_df)
        .filter("NOT kept")
        .count()
        == 0
    )


def test_classifier_estimates_prior_and_detects_junk_without_negative_labels(spark):
    texts = with_edge_case_texts(
        [
            (prose if seed % 10 > 2 else junk)(seed, 30 + seed % 90)
            for seed in range(1500)
        ]
    )
    is_good = {doc_id: seed % 10 > 2 for seed, doc_id in zip(range(1500), texts)}
    positive_labels = [
        (doc_id, 1) for doc_id in is_good if is_good[doc_id] and doc_id % 7 < 2
    ] * 2 + [(None, 1), (10**9, 1)]
    results = collect_by_doc_id(
        score_quality(
            documents(spark, texts),
            build_labels(spark, positive_labels),
            sample_rows=1000,
        )
    )
    assert results.keys() == texts.keys() and all(
        0 <= row["score"] <= 1 for row in results.values()
    )
    assert results[-7]["prior"] == pytest.approx(0.7, abs=0.05)
    assert (
        sum((results[doc_id]["score"] >= 0.3) != is_good[doc_id] for doc_id in is_good)
        < 10
    )


def score_small_corpus(spark, **options) -> dict[int, float]:
    docs_df = documents(
        spark,
        {seed: (prose if seed % 10 > 2 else junk)(seed, 60) for seed in range(400)},
    )
    labels_df = build_labels(spark, [(seed, 1) for seed in range(5, 400, 10)])
    return {
        doc_id: row["score"]
        for doc_id, row in collect_by_doc_id(
            score_quality(docs_df, labels_df, **options)
        ).items()
    }


def test_positive_sample_limit_does_not_drop_unlabelled_rows(spark):
    assert score_small_corpus(spark, sample_rows=40) == score_small_corpus(spark)


def test_distributed_and_local_aggregation_give_same_scores(spark, monkeypatch):
    # Each training step runs a Spark job, and a few steps are enough to check that the sums match.
    monkeypatch.setattr(quality_classifier, "STEPS", 10)
    local_scores = score_small_corpus(spark)
    monkeypatch.setattr(quality_classifier, "LOCAL_ROWS", 100)
    assert score_small_corpus(spark) == pytest.approx(local_scores)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scores_df = predict_quality(docs_df, labels_df)
    eval_df = scores_df.join(labels_df, "doc_id")
    assert (
        eval_df.filter("held_out").agg(avg(expr("int(predicted = quality)"))).first()[0]
        > 0.9
    )
    flipped_labels_df = eval_df.select(
        "doc_id", expr("IF(held_out, 1 - quality, quality) AS quality")
    )
    assert collect_by_doc_id(
        predict_quality(docs_df, flipped_labels_df)
    ) == collect_by_doc_id(scores_df)


def test_empty_tables(spark):
    assert (
        apply_quality_rules(
            documents(spark, {}), build_labels(spark, [(1, 1)])
        ).collect()
        == []
    )
    assert (
        score_quality(documents(spark, {}), build_labels(spark, [(1, 1)])).collect()
        == []
    )
    assert (
        score_quality(documents(spark, {1: "text"}), build_labels(spark, []))
        .first()
        .score
        == 0.5
    )
