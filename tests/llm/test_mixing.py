import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tenorline.llm.mixing import (
    SOURCES_PER_GROUP,
    cyclic_weights,
    hypergeometric,
    mix_sources,
    named_weights,
    split_quotas,
)
from tenorline.operators.reshape import literal_table
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    prose,
    split_words,
    with_edge_case_texts,
)
from tests.support import rows


def source_of(doc_id: int) -> str | None:
    return ("a", "B", "a", "é", None, "a", "c")[doc_id % 7]


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        rate = (budget - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source: 2 * size
            for source, size in sizes.items()
            if weights[source] * rate > 2 * size
        }
        if over_cap.keys() <= capped.keys():
            return {source: weights[source] * rate for source in sizes} | capped
        capped |= over_cap


def test_mix_meets_source_targets_and_is_deterministic(spark):
    texts = with_edge_case_texts(
        [prose(seed, 1 + seed * 37 % 900) for seed in range(700)]
    )
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text in texts.items():
        sizes[source_of(doc_id)] += len(split_words(text))
    targets = reference_budget_allocation(
        sizes, {"B": 5, "a": 2, "c": 1, "é": 5, None: 2}, 1.5 * sizes.total()
    )
    docs_df = documents(spark, texts, source_of)
    mix_args = (cyclic_weights([5, 2, 1]), 1.5, 2, 500, 200)
    mix = mix_sources(docs_df, *mix_args)
    results = collect_by_doc_id(mix.per_document())
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        assert (
            row["size"] == len(split_words(texts[doc_id]))
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        source = source_of(doc_id)
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        sampled_sizes[source] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, abs=0.5)

    order = rows(mix.order)
    assert order == rows(mix_sources(docs_df.repartition(5), *mix_args).order)
    shard_sizes = Counter(shard for shard, *_ in order)
    assert [entry[:2] for entry in order] == [
        (shard, pos) for shard in shard_sizes for pos in range(shard_sizes[shard])
    ]


def test_mix_meets_targets_when_sources_span_multiple_groups(spark):
    sizes = {doc_id: 1 + doc_id * 37 % 90 for doc_id in range(3 * SOURCES_PER_GROUP)}
    targets = reference_budget_allocation(
        sizes,
        {doc_id: (5, 2, 1)[doc_id % 3] for doc_id in sizes},
        1.5 * sum(sizes.values()),
    )
    docs_df = documents(
        spark,
        {doc_id: prose(doc_id, size) for doc_id, size in sizes.items()},
        "site{:04d}".format,
    )
    results = collect_by_doc_id(
        mix_sources(docs_df, cyclic_weights([5, 2, 1]), 1.5, 2, 20, 1200).per_document()
    )
    assert {doc_id: row["target"] for doc_id, row in results.items()} == pytest.approx(
        targets
    )
    assert {doc_id: row["taken"] for doc_id, row in results.items()} == pytest.approx(
        targets, abs=0.5
    )
    assert {shard for row in results.values() for shard in row["shards"]} == {0, 1, 2}


def test_mix_excludes_unweighted_sources_and_respects_caps(spark):
    docs_df = documents(
        spark, {doc_id: prose(doc_id, 10) for doc_id in range(1, 6)}, source_of
    )
    sampled_df = (
        mix_sources(docs_df, named_weights({"B": 1, None: 3}), 4.0, 2.5)
        .per_document()
        .select("doc_id", "taken")
    )
    assert rows(sampled_df) == [(1, 25), (2, 0), (3, 0), (4, 25), (5, 0)]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}], ids=["no rows", "no words"])
def test_mix_handles_empty_input(spark, texts):
    mix = mix_sources(documents(spark, texts), cyclic_weights([1]), 1.5, 2)
    assert rows(mix.per_document().select("doc_id", "target", "taken")) == [
        (doc_id, 0.0, 0) for doc_id in texts
    ]


@pytest.mark.parametrize(
    "marked, population, drawn", [(7, 20, 16), (300, 1000, 500), (0, 0, 0), (5, 5, 2)]
)
def test_quantiles_match_hypergeometric_distribution(spark, marked, population, drawn):
    args = (lit(value).cast("long") for value in (marked, population, drawn))
    quantiles_df = spark.range(1000).select(
        hypergeometric(*args, (col("id") + 0.5) / 1000)
    )
    observed_counts = Counter(value for [value] in quantiles_df.collect())
    for k in range(drawn + 1):
        probability = (
            math.comb(marked, k)
            * math.comb(population - marked, drawn - k)
            / math.comb(population, drawn)
        )
        assert abs(observed_counts[k] - 1000 * probability) <= 1


@pytest.mark.parametrize(
    "quotas, group_sources",
    [([44_000, 65_993, 0, 7], 256), ([44_000, 20_000, 0, 0, 7, 0, 5_993, 40_000], 2)],
    ids=["one group", "groups of groups"],
)
def test_split_quotas_allocates_exact_disjoint_ranges_with_full_shuffle_variance(
    spark, quotas, group_sources
):
    quotas_df = literal_table(spark, enumerate(quotas), "number int, quota long")
    num_shards = 1100
    allocations_df = split_quotas(quotas_df, 110_000, num_shards, 1, group_sources)
    counts = np.zeros((num_shards, len(quotas)))
    allocated = Counter()
    for shard, source_index, offset, count in rows(allocations_df):
        assert offset == allocated[source_index]
        allocated[source_index] += count
        counts[shard, source_index] = count
    assert counts.sum(axis=0).tolist() == quotas and (counts.sum(axis=1) == 100).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.4 * 0.6, rel=0.15)
