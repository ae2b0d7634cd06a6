"""Edge-case tests for column functions."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, nullif

from tenorline.errors import InputError
from tenorline.functions import conditions, dates, numbers, text, vectors
from tenorline.operators.reshape import literal_table

NAN, INF = float("nan"), float("inf")


def evaluate_column(spark, column, values, data_type="string") -> list:
    return [
        row[0]
        for row in literal_table(spark, [(v,) for v in values], f"x {data_type}")
        .select(column)
        .collect()
    ]


def assert_maps(spark, column, cases: dict, data_type="string") -> None:
    assert evaluate_column(spark, column, cases, data_type) == list(cases.values())


def test_normalize_text_standardizes_case_and_separators_but_preserves_accents(spark):
    cases = {
        " a-_b\t\x0bc ": "A B C",
        "Société_é": "SOCIÉTÉ É",
        "a\xa0b": "A\xa0B",
        "--": "",
        None: None,
    }
    assert_maps(spark, text.normalize_text("x"), cases)


def test_normalize_code_trims_only_spaces(spark):
    assert_maps(
        spark, text.normalize_code("x"), {" usd  ": "USD", "\tusd": "\tUSD", None: None}
    )


def test_default_if_blank_replaces_null_like_values(spark):
    cases = {
        None: "d",
        "": "d",
        "NULL": "d",
        "NaN": "d",
        " ": " ",
        "nan ": "nan ",
        "Long": "Long",
    }
    assert_maps(spark, text.default_if_blank("x", lit("d")), cases)


def test_only_plain_integers_are_parsed(spark):
    cases = {" 007\t": 7, "+5": 5, "-3": -3, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(
        ["", "12.0", "1e3", "1 2", "١٢", "7\N{LINE SEPARATOR}", str(2**63), None]
    )
    assert_maps(spark, text.parse_integer("x"), cases)


def test_classify_uses_first_matching_rule(spark):
    label = conditions.classify(
        [(col("x") > 5, "high"), (col("x") > 0, "low")], default="none"
    )
    assert_maps(spark, label, {9: "high", 1: "low", 0: "none", None: "none"}, "int")
    assert_maps(spark, conditions.translate("x", {}), {"a": None})


def test_isin_tuples_does_not_match_null_fields(spark):
    pairs = literal_table(
        spark, [("a", "b"), ("a", "d"), ("a", None), ("c", "d")], "x string, y string"
    )
    matched = pairs.filter(conditions.isin_tuples(["x", "y"], [("a", "b"), ("c", "d")]))
    assert matched.collect() == [("a", "b"), ("c", "d")]


def test_numeric_functions_distinguish_null_from_nan(spark):
    values = [None, NAN, INF, -2.0]
    np.testing.assert_equal(
        evaluate_column(spark, numbers.sum_legs("x", lit(1.0)), values, "double"),
        [1, NAN, INF, -1],
    )
    assert evaluate_column(
        spark, numbers.zero_if_null_or_nan("x"), values, "double"
    ) == [0, 0, INF, -2]
    assert evaluate_column(spark, numbers.is_finite("x"), values, "double") == [
        False,
        False,
        False,
        True,
    ]


def test_to_amount_rounds_to_fifteen_decimals_and_returns_null_on_overflow(spark):
    amounts = {
        None: 0,
        NAN: 0,
        2 / 3: Decimal("0.666666666666667"),
        1e13: None,
        -INF: None,
    }
    assert_maps(spark, numbers.to_amount("x"), amounts, "double")


def test_quantile_rank_uses_exact_arithmetic(spark):
    assert_maps(
        spark,
        numbers.quantile_rank("x", 0.95),
        {1: 1, 20: 19, 21: 20, 5000: 4750, 10**18: 95 * 10**16},
        "bigint",
    )
    assert_maps(spark, numbers.quantile_rank("x", 0.07), {100: 7}, "bigint")


def test_find_rounded_index_matches_round_at_boundaries(spark):
    targets = [1 / 12, 0.25, 30.0]
    boundaries = [0.0833325, 0.0833335, 0.2499995, 0.2500005, 29.9999995, 30.0000005]
    values = [
        v
        for boundary in boundaries
        for v in (math.nextafter(boundary, 0), boundary, math.nextafter(boundary, INF))
    ]
    values += [0.0833, 0.0833333358168602, -0.25, NAN, INF, None]
    position = array_position(
        array(*(F.round(lit(target), 6) for target in targets)), F.round("x", 6)
    )
    expected = evaluate_column(spark, nullif(position, lit(0)) - 1, values, "double")
    assert (
        evaluate_column(
            spark, numbers.find_rounded_index("x", targets, 6), values, "double"
        )
        == expected
    )


def test_previous_quarter_end_is_strictly_earlier(spark):
    cases = {
        date(2026, 5, 11): date(2026, 3, 31),
        date(2026, 3, 31): date(2025, 12, 31),
        date(2024, 7, 1): date(2024, 6, 30),
    }
    assert_maps(spark, dates.previous_quarter_end("x"), cases, "date")
    assert {day: dates.quarter_end_before(day.isoformat()) for day in cases} == cases


def test_calendar_columns(spark):
    leap_day = date(2024, 2, 29)
    year_end = date(2025, 12, 31)
    assert_maps(
        spark,
        dates.next_month_start("x"),
        {leap_day: date(2024, 3, 1), year_end: date(2026, 1, 1)},
        "date",
    )
    assert_maps(spark, dates.date_key("x"), {leap_day: 20240229, None: None}, "date")
    assert_maps(
        spark, dates.is_quarter_end("x"), {leap_day: False, year_end: True}, "date"
    )


def test_timestamp_in_dst_gap_is_preserved(spark):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 1)
    assert_maps(
        spark,
        col("x") == dates.stamp_literal(timestamp),
        {timestamp: True},
        "timestamp_ntz",
    )


@pytest.mark.parametrize(
    "run_date",
    [None, "", "20260511", "2026-5-1", "2026-02-30", "yyyy-mm-dd", "0001-02-01"],
)
def test_invalid_run_dates_are_rejected(run_date):
    with pytest.raises(InputError, match="run date"):
        dates.quarter_end_before(run_date)


def test_vector_arithmetic_skips_null_entries(spark):
    schema = "a array<double>, b array<double>"
    pairs = literal_table(
        spark,
        [([1.0, 2.0, None], [10.0, None, 5.0]), ([4.0, None, None], None)],
        schema,
    )
    per_row = pairs.select(
        vectors.dot("a", "b", 3),
        vectors.count_non_null("a", 3),
        vectors.fill_null_entries("a", 3),
    )
    assert per_row.collect() == [(10, 2, [1, 2, 0]), (0, 1, [4, 0, 0])]
    assert pairs.agg(
        vectors.vector_sum("a", 3), vectors.vector_min("a", 3)
    ).first() == ([5, 2, None], [1, 2, None])
