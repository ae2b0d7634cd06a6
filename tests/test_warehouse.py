"""Tests for fact publishing and the daily close, including recovery from interrupted runs."""

from datetime import timedelta

import pytest

from tenorline.errors import InputError
from tenorline.plans.capital.job import STAGES
from tenorline.plans.warehouse.close import FACT_TABLE, summarize_close, run_daily_close
from tenorline.sources.tables import Tables
from tests import builders
from tests.builders import DAY_1, DAY_2, LATE, RUN_DATE, STAMP, build_raw_table
from tests.support import fail_once_before_commit, rows, list_data_files

COMPARED_COLUMNS = (
    "forecast_date_key",
    "reporting_date_key",
    "portfolio_key",
    "risk_type_key",
    "currency_key",
    "load_ts",
)
EXPECTED_FACTS = [(2, 1, 11, 3, 0, STAMP), (3, 1, 11, 3, 0, LATE)]


@pytest.fixture
def sources(spark):
    return builders.build_capital_sources(spark)


def test_close_resumes_with_original_input_loads(spark, sources, tmp_path, monkeypatch):
    def run_close():
        return run_daily_close(Tables(spark, sources), str(tmp_path), RUN_DATE)

    fail_once_before_commit(monkeypatch, "blended_moves")
    with pytest.raises(OSError):
        run_close()
    grid_files = list_data_files(tmp_path / "sensitivity_grid")
    assert grid_files and not (tmp_path / FACT_TABLE).exists()

    correction = builders.build_government_curves(
        spark, [(DAY_2, LATE + timedelta(hours=1), 9.0)]
    )
    sources["par_curves"] = sources["par_curves"].union(correction)
    audit = run_close()
    files = list_data_files(tmp_path)
    assert run_close() == audit and list_data_files(tmp_path) == files
    assert list_data_files(tmp_path / "sensitivity_grid") == grid_files
    facts = spark.read.parquet(str(tmp_path / FACT_TABLE)).select(
        "post_adjusted_amount", "load_ts"
    )
    assert rows(facts) == [(pytest.approx(-80), audit.ingestion_ts)]
    load_counts = summarize_close(spark, str(tmp_path)).select(
        "table_name", "load_count"
    )
    assert dict(load_counts.collect()) == dict.fromkeys([*STAGES, FACT_TABLE], 1)


def test_close_resumed_after_later_close_publishes_facts_exactly_once(
    spark, sources, tmp_path
):
    def run_close(day, **options):
        return run_daily_close(
            Tables(spark, sources), str(tmp_path), RUN_DATE, day, **options
        ).ingestion_ts

    load_timestamps = [run_close(DAY_1, stop_after="curve_moves"), run_close(DAY_2)]
    assert [run_close(DAY_1), run_close(DAY_1)] == [load_timestamps[0]] * 2
    facts = spark.read.parquet(str(tmp_path / FACT_TABLE)).selectExpr(
        "load_ts", "round(post_adjusted_amount)"
    )
    assert rows(facts) == list(zip(load_timestamps, [-84, -80]))


def test_close_validates_dimension_schema_before_writing(spark, sources, tmp_path):
    sources["dim_members"] = sources["dim_members"].drop("member_key")
    with pytest.raises(InputError, match="dim_members lacks"):
        run_daily_close(Tables(spark, sources), str(tmp_path), RUN_DATE)
    assert not list_data_files(tmp_path)
