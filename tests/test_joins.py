"""Tests for joins on missing, duplicate, inconsistently formatted and skewed keys."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, spark_partition_id

from tenorline.operators import joins
from tenorline.operators.asof import asof_join
from tenorline.operators.reshape import literal_table
from tenorline.operators.sizing import measure_size_bytes
from tests.support import get_physical_plan, rows


@pytest.fixture
def keys(spark):
    return literal_table(spark, [("a",), ("b",), (None,)], "key string")


def test_lookup_preserves_rows_and_does_not_match_null_keys(spark, keys):
    lookup_df = literal_table(
        spark,
        [("a", 1), (None, 2), ("unused", 3), ("unused", 4)],
        "key string, value int",
    )
    assert rows(joins.lookup(keys, lookup_df, ["key"], "test")) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]


def test_lookup_raises_on_duplicate_matching_keys(spark, keys):
    lookup_df = literal_table(spark, [("a", 1), ("a", 1)], "key string, value int")
    with pytest.raises(
        SparkRuntimeException,
        match="FX lookup would change the row count; it repeats the key a",
    ):
        joins.lookup(keys, lookup_df, ["key"], "FX").count()


def test_join_normalized_deduplicates_key_variants(spark):
    left = literal_table(spark, [("north_fund",), (None,)], "name string")
    name_variants = [("North Fund", 1), ("NORTH-FUND", 1), ("north fund", 2), (None, 3)]
    right = literal_table(spark, name_variants, "name string, v int")
    assert rows(joins.join_normalized(left, right, ["name"])) == [
        ("north_fund", 1),
        ("north_fund", 2),
    ]


def test_join_rounded_matches_doubles_at_given_precision(spark):
    left = literal_table(spark, [("a", 1 / 12)], "key string, tenor double")
    right = literal_table(
        spark, [("a", 0.083333, 1), ("a", 0.0833, 2)], "key string, tenor double, v int"
    )
    assert rows(joins.join_rounded(left, right, ["key"], "tenor", 6)) == [
        ("a", 1 / 12, 1)
    ]


@pytest.mark.parametrize(
    ("overrides", "of_a"), [({}, "old"), ({"a": "new", "B": "new"}, "new")]
)
def test_overrides_require_exact_key_match(keys, overrides, of_a):
    result = joins.apply_overrides(
        keys.withColumn("segment", lit("old")), overrides, "key", "segment"
    )
    assert rows(result) == [(None, "old"), ("a", of_a), ("b", "old")]


def test_missing_and_null_keys_resolve_to_fallback(spark, keys):
    available = literal_table(spark, [("a",), ("a",), (None,)], "key string")
    assert rows(joins.resolve_key(keys, "key", available, "z", "used")) == [
        (None, "z"),
        ("a", "a"),
        ("b", "z"),
    ]


def test_fallback_join_applies_only_to_unmatched_rows(spark):
    left_rows = [
        (1, "long", "CAD", "base"),
        (2, "long", "USD", "base"),
        (3, None, "CAD", "base"),
        (4, "x", "CAD", None),
    ]
    right_rows = [
        ("long", "CAD", 10),
        ("long", "CAD", 11),
        ("base", None, 20),
        (None, "CAD", 30),
    ]
    joined = joins.join_with_fallback(
        literal_table(
            spark, left_rows, "id int, segment string, currency string, spare string"
        ),
        literal_table(spark, right_rows, "name string, code string, weight int"),
        primary={"name": "segment", "code": "currency"},
        fallback={"name": "spare"},
    )
    assert rows(joined.select("id", "weight")) == [(1, 10), (1, 11), (2, 20), (3, 20)]


def test_densify_fills_gaps_with_zero(spark, keys):
    sparse_df = literal_table(
        spark, [("a", 2, 7.0), ("a", 3, 8.0)], "key string, day int, move double"
    )
    dense_df = joins.densify(keys.dropna(), "day", lit([1, 2]), sparse_df, ["key"])
    assert rows(dense_df) == [("a", 1, 0), ("a", 2, 7), ("b", 1, 0), ("b", 2, 0)]


def test_children_inherit_minimum_parent_value_without_proration(spark):
    values = literal_table(
        spark,
        [("n", 8.0), ("n", None), ("s", 5.0), ("empty", 1.0)],
        "parent string, gamma double",
    )
    bridge = literal_table(
        spark,
        [("n", "a"), ("n", "a"), ("n", "b"), ("s", "b")],
        "parent string, child string",
    )
    assert rows(
        joins.propagate_to_children(values, bridge, "parent", "child", "gamma")
    ) == [("a", 8.0), ("b", 5.0)]


def test_surrogate_keys_default_to_unknown_and_fan_out_on_duplicates(spark, keys):
    dimension = literal_table(
        spark, [("a", 1), ("a", 2), (None, 3)], "natural_key string, member_key bigint"
    )
    result = joins.resolve_surrogate_keys(
        keys, {"its_key": (dimension, "key")}, unknown=0
    )
    assert rows(result) == [(None, 0), ("a", 1), ("a", 2), ("b", 0)]


def test_measured_size_includes_long_strings(spark):
    assert (
        measure_size_bytes(
            literal_table(
                spark, [("x" * 5000, [1.0] * 100)], "s string, a array<double>"
            )
        )
        > 5800
    )


@pytest.mark.parametrize(
    "value",
    [
        "binary(text)",
        "array(text, NULL)",
        "struct(text)",
        "array(struct(1, array(text)))",
        "map(1, text)",
    ],
)
def test_measured_size_includes_binary_and_nested_strings(spark, value):
    text_df = literal_table(spark, [("x" * 5000,), (None,)], "text string")
    assert (
        5000
        < measure_size_bytes(
            text_df.selectExpr(f"if(text IS NULL, NULL, {value}) AS value")
        )
        < 5200
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_skew_join_distributes_hot_key_across_partitions(spark, limit, strategy):
    left_rows = [
        ("USD" if scenario % 10 else None, scenario) for scenario in range(800)
    ]
    right_rows = [("USD", 1), ("USD", 2), (None, 3), ("EUR", 4)]
    joined = joins.skew_join(
        literal_table(spark, left_rows, "currency string, scenario int"),
        literal_table(spark, right_rows, "currency string, book int"),
        ["currency"],
        spread_by="scenario",
        broadcast_bytes=limit,
    )
    assert strategy in get_physical_plan(joined)
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(joined)
    expected = sorted(
        (scenario, book)
        for key, scenario in left_rows
        for other, book in right_rows
        if key == other
    )
    assert rows(joined.select("scenario", "book")) == expected
    assert (
        max(count for _, count in rows(joined.groupBy(spark_partition_id()).count()))
        < len(expected) / 4
    )


def test_asof_join_matches_brute_force_across_years(spark):
    rng = np.random.default_rng(1)

    def sample_rows(count: int) -> list[tuple]:
        days = [
            date(2019, 1, 1) + timedelta(int(offset))
            for offset in rng.integers(0, 3000, count)
        ]
        return [
            (key, day)
            for day in days
            for key in rng.choice(["a", "b", "c", None], 1).tolist()
        ]

    quotes = [
        (*row, None if i == 2 else i)
        for i, row in enumerate(dict.fromkeys([*sample_rows(12), ("a", None)]))
    ]
    left_rows = [
        *sample_rows(150),
        *(quote[:2] for quote in quotes),
        ("unquoted", date(2030, 1, 1)),
    ] * 2

    def get_asof_quote(key, day) -> tuple:
        candidates = [
            quote[1:]
            for quote in quotes
            if key and day and quote[0] == key and quote[1] and quote[1] <= day
        ]
        return max(candidates, default=(None, None))

    left = literal_table(spark, left_rows, "key string, day date")
    joined = asof_join(
        left,
        literal_table(spark, quotes, "key string, since date, rate int"),
        "day",
        "since",
        ["key"],
    )
    assert sorted(rows(joined), key=str) == sorted(
        ((*row, *get_asof_quote(*row)) for row in left_rows), key=str
    )


def test_skew_join_partition_count_scales_with_output_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 100)
    left, right = (
        spark.range(n).selectExpr(f"id AS {name}", "id < 0 AS key")
        for name, n in [("a", 200), ("b", 6)]
    )
    assert (
        joins.skew_join(left, right, ["key"], "a")
        .select(spark_partition_id())
        .distinct()
        .count()
        == 12
    )
