"""Tests for deduplication, running aggregates and order statistics on the default and skew-handling code paths."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, spark_partition_id

from tenorline.functions.numbers import quantile_rank
from tenorline.operators import ordered
from tenorline.operators.ordered import HOT_GROUP_ROWS, decumulate, with_position
from tenorline.operators.percentiles import (
    approximate_quantiles,
    nearest_rank,
    upper_tail,
    values_at_ranks,
)
from tenorline.operators.reshape import literal_table
from tenorline.operators.selection import get_latest_per_key, deduplicate_by_key
from tests.support import get_physical_plan, rows

NAN, INF = float("nan"), float("inf")
parametrize_skew_threshold = pytest.mark.parametrize(
    "limit", [HOT_GROUP_ROWS, 3], ids=["plain", "split"]
)


def exact_quantile(values: list[float], level: float) -> float:
    return np.sort(values)[math.ceil(round(len(values) * level, 9)) - 1] + 0.0


def test_latest_per_key_keeps_ties_and_treats_null_as_oldest(spark):
    versions = [
        ("a", 2, "x"),
        ("a", 2, "x"),
        ("a", 1, "y"),
        ("a", None, "z"),
        (None, None, "only"),
    ]
    latest = get_latest_per_key(
        literal_table(spark, versions, "key string, version int, v string"),
        ["key"],
        "version",
    )
    assert rows(latest) == [(None, None, "only"), ("a", 2, "x"), ("a", 2, "x")]


def test_deduplicate_by_key_reduces_rows_before_shuffle(spark):
    deduplicated = deduplicate_by_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")]
    )
    assert "Partial" in get_physical_plan(deduplicated)
    assert rows(deduplicated) == [(98, 0), (99, 1)]


@parametrize_skew_threshold
@pytest.mark.parametrize(
    ("method", "expected"),
    [("prior_sum", [1, 2, None, 2, 0]), ("lag", [1, 2, None, 3, 4])],
)
def test_decumulation(spark, limit, method, expected):
    amounts = [
        (None, 2, 1.0),
        (None, 5, 3.0),
        (None, 5, 3.0),
        (None, 5, None),
        (None, 7, 6.0),
        (None, 10, 10.0),
    ]
    df = literal_table(
        spark, [*amounts, ("small", 2, 5.0)], "key string, tenor int, amount double"
    )
    increments = decumulate(
        df, ["key"], "tenor", "amount", "step", method, hot_group_rows=limit
    )
    sorted_df = increments.orderBy("key", "tenor", asc_nulls_last("amount"))
    assert [row.step for row in sorted_df.collect()] == [*expected, 5]


def test_with_position_splits_skewed_group_across_tasks(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, id % 100, NULL) AS key", "-id AS v"
    )
    ranked = with_position(df, ["key"], ["v"], hot_group_rows=500)
    groups = defaultdict(list)
    for key, _, position, size in rows(ranked):
        groups[key].append((position, size))
    assert all(
        group == [(i + 1, len(group)) for i in range(len(group))]
        for group in groups.values()
    )
    slices = (
        spark.read.parquet(*(path for path in ranked.inputFiles() if "slices" in path))
        .groupBy("_slice")
        .count()
    )
    assert max(count for _, count in rows(slices)) < len(groups[None]) / 4


@parametrize_skew_threshold
def test_values_at_ranks_match_full_sort(spark, limit):
    rng = np.random.default_rng(2)
    groups = {
        "wide": (rng.standard_cauchy(700) * 1e6).tolist(),
        "narrow": (1000 + rng.random(300) / 1e6).tolist(),
        "tied": [0.0] * 200 + [-0.0] * 50 + [5.0] * 13,
        "extreme": [NAN, INF, -INF, 5e-324, -5e-324, 1.7e308, -1.7e308, 0.0],
        None: [-3.0],
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    levels = {"low": 0.01, "middle": 0.5, "high": 0.85, "top": 1.0}
    ranks = {
        name: lambda count, level=level: quantile_rank(count, level)
        for name, level in levels.items()
    }
    df = literal_table(spark, values, "key string, v double")
    result = values_at_ranks(
        df, ["key"], "v", ranks | {"beyond": lambda count: count + 1}, sort_rows=limit
    )
    expected = {
        key: [
            len(group),
            *(exact_quantile(group, level) for level in levels.values()),
            None,
        ]
        for key, group in groups.items()
    }
    zero_normalized = {
        key: [v if v is None else v + 0 for v in stats]
        for key, *stats in result.collect()
    }
    np.testing.assert_equal(zero_normalized, expected)


@parametrize_skew_threshold
def test_upper_tail_preserves_exact_positions_with_ties(spark, limit):
    rng = np.random.default_rng(6)
    groups = {
        "spread": rng.normal(size=200),
        "tied": rng.integers(-2, 2, 90),
        "flat": np.zeros(25),
        None: [1],
    }
    values = [
        (key, float(value), i)
        for key, group in groups.items()
        for i, value in enumerate(group)
    ]
    df = literal_table(
        spark, [*values, ("tied", None, 999)], "key string, v double, id int"
    )
    expected = {
        (*row, position, len(group))
        for key, group in groups.items()
        for position, row in enumerate(
            sorted(row for row in values if row[0] == key), start=1
        )
        if 10 * position >= 9 * len(group)
    }
    assert (
        set(rows(upper_tail(df, ["key"], "v", "id", 0.9, sort_rows=limit))) == expected
    )


def test_measures_are_ranked_independently(spark):
    df = spark.range(1, 5001).select(
        lit("CAD").alias("currency"), col("id").cast("double")
    )
    result = nearest_rank(
        df, ["currency"], {"rising": "id", "falling": -col("id")}, 0.95
    )
    assert rows(result) == [("CAD", 4750, -251)]


def test_approximate_quantiles_sort_nan_last(spark):
    df = literal_table(
        spark, [(NAN if i % 10 == 0 else float(i),) for i in range(100)], "v double"
    )
    result = df.agg(
        *approximate_quantiles("v", {"median": 0.5, "high": 0.95}, 10_000)
    ).first()
    np.testing.assert_equal(tuple(result), (55.0, NAN))


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(ordered, "TASK_ROWS", 1000, raising=False)
    df = spark.range(count).selectExpr(
        "id div 4 AS owner", "id % 4 AS tenor", "double(id % 4 + 1) AS amount"
    )
    increments = decumulate(df, ["owner"], "tenor", "amount", "step", "lag")
    result = increments.select("step", spark_partition_id().alias("task")).toArrow()
    assert result["step"].to_pylist() == [1.0] * count
    assert np.bincount(result["task"].to_numpy()).max() <= 1500
