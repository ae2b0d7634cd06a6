"""Tests for raw table reads, load selection and data quality checks."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tenorline.errors import GrainError, InputError
from tenorline.operators.quality import (
    find_fallback_keys,
    check_grain,
    require_non_empty,
)
from tenorline.operators.reshape import literal_table
from tenorline.sources import loads
from tenorline.sources.tables import Tables
from tests.builders import EARLY, LATE, STAMP, build_raw_table
from tests.support import get_physical_plan, rows

OLD, NEW = date(2026, 2, 28), date(2026, 3, 31)


@pytest.fixture
def history(spark):
    """Return a load history where the newer date was corrected once and the older date was reloaded last."""
    values = [
        ("a", OLD, LATE),
        ("a", NEW, EARLY),
        ("a", NEW, STAMP),
        ("a", NEW, STAMP),
        ("a", None, LATE),
    ]
    return literal_table(
        spark,
        [*values, (None, OLD, EARLY)],
        "part string, day date, ingestion_ts timestamp_ntz",
    )


def test_latest_load_is_selected_after_filtering(history):
    assert (
        rows(loads.get_latest_load(history, col("day") == NEW))
        == [("a", NEW, STAMP)] * 2
    )
    assert rows(loads.get_latest_load(history, col("part") == "absent")) == []


def test_latest_period_ignores_backfill_of_older_date(history):
    assert rows(loads.latest_period(history, "day")) == [("a", NEW, STAMP)] * 2
    assert rows(loads.latest_period(history, "day", on=OLD)) == [("a", OLD, LATE)]


def test_latest_period_is_selected_per_part(history):
    parts = {1: col("part") == "a", 2: col("part").isNull(), 3: lit(False)}
    latest = loads.get_latest_period_per_part(history, parts, "day", "delivery")
    assert rows(latest.select("delivery", "day")) == [(1, NEW), (1, NEW), (2, OLD)]


@pytest.mark.parametrize("max_literals", [1000, 1])
def test_latest_load_is_selected_per_key(history, max_literals):
    latest = loads.get_latest_load_per_key(history, ["part", "day"], max_literals)
    assert rows(latest) == [
        (None, OLD, EARLY),
        ("a", None, LATE),
        ("a", OLD, LATE),
        *[("a", NEW, STAMP)] * 2,
    ]


def test_incremental_bounds_are_exclusive(history):
    assert loads.get_high_watermark(history) == LATE
    assert loads.filter_after_watermark(history, None).count() == 6
    assert (
        rows(loads.filter_after_watermark(history, EARLY, before=LATE))
        == [("a", NEW, STAMP)] * 2
    )


def test_latest_period_avoids_shuffle_and_prunes_partitions(spark, tmp_path):
    rates = build_raw_table(spark, "fx_rates", "ingestion_ts", [(EARLY,), (STAMP,)])
    rates.write.partitionBy("ingestion_ts").parquet(str(tmp_path / "rates"))
    latest = loads.latest_period(
        Tables(spark, {"fx_rates": str(tmp_path / "rates")}).read("fx_rates"),
        "rate_date",
    )
    plan = get_physical_plan(latest)
    assert "Exchange" not in plan
    assert "EqualTo(rate_date,2026-03-31)" in plan
    assert re.search(r"PartitionFilters: \[[^]]*ingestion_ts", plan)
    assert rows(latest.select("ingestion_ts")) == [(STAMP,)]


def test_missing_column_error_includes_table_and_column(spark):
    tables = Tables(
        spark,
        {
            "fx_rates": build_raw_table(spark, "fx_rates", "bs_rate", []).drop(
                "rate_date"
            )
        },
    )
    with pytest.raises(InputError, match="fx_rates lacks the column.* rate_date"):
        tables.validate("fx_rates")
    with pytest.raises(InputError, match="No location .* par_curves"):
        tables.read("par_curves")


def test_type_mismatch_error_includes_table_and_column(spark):
    rates = build_raw_table(spark, "fx_rates", "bs_rate", []).withColumn(
        "rate_date", lit(20260331)
    )
    with pytest.raises(InputError, match="fx_rates has int in column rate_date"):
        Tables(spark, {"fx_rates": rates}).validate("fx_rates")


def test_catalog_table_is_conformed_to_declared_schema(spark):
    rates = build_raw_table(spark, "fx_rates", "currency_code", [(" 1.25 ",), ("n/a",)])
    rates = rates.withColumn("bs_rate", col("currency_code"))
    rates.toDF(*map(str.upper, rates.columns)).createOrReplaceTempView(
        "upper_case_rates"
    )
    conformed = Tables(spark, {"fx_rates": "upper_case_rates"}).read("fx_rates")
    assert rows(conformed.select("bs_rate")) == [(None,), (1.25,)]


def test_separate_position_feeds_may_have_different_tenors(spark):
    feeds = {
        "bonds": build_raw_table(spark, "dv01_positions", "12M", [(1.0,)]).drop("feed"),
        "swaps": build_raw_table(spark, "dv01_positions", "12M 24M", [(2.0, 3.0)]).drop(
            "feed"
        ),
    }
    positions = Tables(spark, {"dv01_positions": feeds}).read("dv01_positions")
    assert rows(positions.select("feed", "12m", "24m")) == [
        ("bonds", 1, None),
        ("swaps", 2, 3),
    ]
    with pytest.raises(InputError, match="bonds.* lacks the column.* legal_id"):
        Tables(
            spark,
            {"dv01_positions": feeds | {"bonds": feeds["bonds"].drop("legal_id")}},
        ).read("dv01_positions")


def test_tenor_columns_are_normalized_across_feeds_and_must_be_unique_per_feed(spark):
    feeds = {
        name: build_raw_table(spark, "dv01_positions", name, [(252.0,)])
        for name in ("12M", "dv01_12m")
    }
    assert rows(
        Tables(spark, {"dv01_positions": feeds}).read("dv01_positions").select("12m")
    ) == [(252,), (252,)]
    with pytest.raises(InputError, match="two columns for one tenor"):
        Tables(
            spark,
            {
                "dv01_positions": build_raw_table(
                    spark, "dv01_positions", "12M dv01_12m", []
                )
            },
        ).read("dv01_positions")


def test_point_in_time_read_excludes_later_loads(spark):
    tables = Tables(
        spark,
        {
            "fx_rates": build_raw_table(
                spark, "fx_rates", "ingestion_ts", [(EARLY,), (STAMP,), (LATE,)]
            )
        },
    )
    assert loads.get_high_watermark(tables.as_known_at(STAMP).read("fx_rates")) == STAMP


def test_quality_checks_raise_on_empty_input_and_row_count_change(history):
    with pytest.raises(InputError, match="No rows in the input.* curves$"):
        require_non_empty({"history": history, "curves": history.limit(0)})
    with pytest.raises(GrainError, match="turned 6 rows into 12"):
        check_grain(history, history.union(history), "The join")


@pytest.mark.parametrize(("fallback", "is_missing"), [("USD", False), ("EUR", True)])
def test_find_fallback_keys_includes_null_and_flags_missing_fallback(
    spark, fallback, is_missing
):
    holdings = literal_table(
        spark, [("USD",), ("CHF",), ("CHF",), (None,)], "currency string"
    )
    available = literal_table(spark, [("USD",), (None,)], "currency string")
    expected = [(None, fallback, is_missing), ("CHF", fallback, is_missing)]
    assert (
        rows(find_fallback_keys(holdings, "currency", available, fallback)) == expected
    )
