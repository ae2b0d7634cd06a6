"""Tests for the hedge model and its job stages, based on a worked example."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tenorline.errors import InputError
from tenorline.plans.hedge import diagnostics, exposure
from tenorline.plans.hedge.job import run_hedge_at_risk
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.reduction import cluster_scenarios
from tenorline.plans.hedge.review import compute_at_risk_by_quarter
from tenorline.plans.hedge.settings import CURRENCY_COLUMN, HedgeSettings
from tenorline.runtime.scratch import new_scratch_path
from tenorline.sources.tables import Tables
from tests.builders import (
    LATE,
    QUARTER_END,
    RUN_DATE,
    STAMP,
    build_hedge_sources,
    build_raw_table,
)
from tests.support import (
    fail_once_before_commit,
    get_physical_plan,
    rows,
    list_data_files,
    capture_write_plans,
)

STAGE_ROW_COUNTS = {
    "partial_dv01": 10,
    "scenario_losses": 100,
    "reporting_losses": 80,
    "loss_percentiles": 4,
}
EXPECTED_REPORT = [
    ("CAD", 0, 0, 0, 0, 475, 475),
    ("CHF", 0, 0, 0, 379.6875, 0, 379.6875),
    ("JPY", 0, 0, 0, 0, 0, 0),
    ("USD", 750, 20.25, 766, 1898.4375, 0, 1074.9375),
]


@pytest.fixture
def sources(spark):
    return build_hedge_sources(spark)


def build_model(spark, sources, **settings) -> HedgeModel:
    return HedgeModel(Tables(spark, sources), [QUARTER_END], HedgeSettings(**settings))


def test_failed_job_resumes_and_matches_expected_report(
    spark, sources, tmp_path, monkeypatch, caplog
):
    fail_once_before_commit(monkeypatch, "loss_percentiles")
    with pytest.raises(OSError):
        run_hedge_at_risk(
            Tables(spark, sources), str(tmp_path), RUN_DATE, load_ts=STAMP
        )
    run = run_hedge_at_risk(
        Tables(spark, sources), str(tmp_path), "2026-05-11", load_ts=STAMP
    )
    assert run.report.collect() == EXPECTED_REPORT
    for stage, count in STAGE_ROW_COUNTS.items():
        audit_counts = (
            spark.read.parquet(str(tmp_path / stage))
            .groupBy("ingestion_ts", "reporting_date", "run_date")
            .count()
        )
        assert rows(audit_counts) == [(STAMP, QUARTER_END, RUN_DATE, count)]
    assert "('rate_shocks', 'CHF', 'USD', False)" in caplog.text
    assert "has no rows" not in caplog.text


def test_resumed_job_ignores_later_loads_and_records_confidence_level(
    spark, sources, tmp_path, monkeypatch
):
    fail_once_before_commit(monkeypatch, "reporting_losses")
    with pytest.raises(OSError):
        run_hedge_at_risk(
            Tables(spark, sources), str(tmp_path), RUN_DATE, load_ts=STAMP
        )
    later_load = build_raw_table(
        spark,
        "rate_shocks",
        "currency tenor scenario shocks",
        [("USD", 1.0, 1, 9.0)],
        ingestion_ts=LATE,
    )
    tables = Tables(
        spark, sources | {"rate_shocks": sources["rate_shocks"].union(later_load)}
    )
    with pytest.raises(InputError, match="started with {'confidence': 0.95}"):
        run_hedge_at_risk(
            tables,
            str(tmp_path),
            RUN_DATE,
            HedgeSettings(confidence=0.99),
            load_ts=STAMP,
        )
    assert (
        run_hedge_at_risk(
            tables, str(tmp_path), RUN_DATE, load_ts=STAMP
        ).report.collect()
        == EXPECTED_REPORT
    )
    assert (
        spark.read.parquet(str(tmp_path / "loss_percentiles")).first().confidence
        == 0.95
    )


def test_job_scans_shocks_twice_and_cleans_up_scratch_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    scratch_dir = Path(new_scratch_path(spark, "unused")).parent
    plans = capture_write_plans(monkeypatch)
    initial_files = list_data_files(scratch_dir)
    run = run_hedge_at_risk(
        Tables.in_folder(spark, small_dir), str(tmp_path), RUN_DATE, report_gaps=True
    )
    assert "".join(plans).count("/rate_shocks.parquet") == 2
    assert list_data_files(scratch_dir) == initial_files and run.report.count() > 0


def test_clustering_handles_many_currencies_and_job_logs_every_fallback(
    spark, sources, tmp_path, caplog
):
    extra_rows = [
        ("derivatives", "GH_02", f"X{number:04d}", 1.0, 1.0) for number in range(1001)
    ]
    columns = "feed program_code security_currency dv01_12m dv01_24m"
    sources["dv01_positions"] = sources["dv01_positions"].union(
        build_raw_table(spark, "dv01_positions", columns, extra_rows)
    )
    nan_shocks = build_raw_table(
        spark,
        "rate_shocks",
        "currency tenor scenario shocks",
        [("CAD", 1.0, 21, float("nan"))],
    )
    sources["rate_shocks"] = sources["rate_shocks"].union(nan_shocks)
    assert (
        cluster_scenarios(build_model(spark, sources), unsettled_share=0)
        .filter("is_representative")
        .count()
        == 8
    )
    assert "1 NaN or infinite losses count as 0" in caplog.text
    run_hedge_at_risk(Tables(spark, sources), str(tmp_path), RUN_DATE)
    assert caplog.text.count("('rate_shocks', 'X") == 1001


def test_job_reports_data_gaps_in_direct_gamma_mode(spark, sources, tmp_path, caplog):
    sources["rate_shocks"] = sources["rate_shocks"].filter(
        "NOT (currency = 'CAD' AND tenor = 2)"
    )
    sources["average_shocks"] = sources["average_shocks"].withColumn(
        "currency", lit("CAD")
    )
    settings = HedgeSettings(gamma_mode="direct")
    findings = run_hedge_at_risk(
        Tables(spark, sources), str(tmp_path), RUN_DATE, settings, report_gaps=True
    ).findings
    assert rows(findings["missing_tenors"]) == [("CAD", [2.0])]
    assert rows(findings["incomplete_curves"]) == [("CAD", 20)]
    assert rows(findings["missing_gamma"].select(CURRENCY_COLUMN)) == [
        ("CAD",),
        ("CHF",),
        ("JPY",),
    ]
    assert "The fallback currency USD has no rows in average_shocks" in caplog.text


@pytest.mark.parametrize(
    ("table", "columns", "message"),
    [
        (
            "segment_gamma",
            ["currency_code"],
            "segment_gamma lacks the column.* currency_code",
        ),
        ("dv01_positions", ["dv01_12m", "dv01_24m"], "no tenor column"),
    ],
)
def test_job_fails_on_missing_column_before_writing(
    spark, sources, tmp_path, table, columns, message
):
    sources[table] = sources[table].drop(*columns)
    with pytest.raises(InputError, match=message):
        run_hedge_at_risk(Tables(spark, sources), str(tmp_path), RUN_DATE)
    assert not list_data_files(tmp_path)


def test_job_fails_on_lookup_join_fan_out(spark, sources, tmp_path, monkeypatch):
    monkeypatch.setattr(exposure, "smallest_per_key", lambda table, value: table)
    with pytest.raises(
        Exception, match="portfolio mapping lookup would change the row count"
    ):
        run_hedge_at_risk(Tables(spark, sources), str(tmp_path), RUN_DATE)
    assert not list(tmp_path.glob("*/load=*"))


def test_missing_fx_rate_zeroes_exposure(spark, sources):
    partial_dv01 = build_model(spark, sources).partial_dv01.filter("tenor = 2")
    expected = [
        ("GH_01", 1.25, -7.5),
        ("GH_02", 1.25, 18.75),
        ("GH_09", 1.5, 2.25),
        ("GH_14", 0, 0),
        ("MB_01", 1, 2),
    ]
    assert (
        rows(partial_dv01.select("program_code", "fx_rate", "sum_partial_dv01"))
        == expected
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"gamma_mode": "direct"}, {"USD": 16, "CHF": 0}),
        ({"gamma_by_currency": False}, {"USD": 8, "CHF": 8}),
        ({"default_gamma": 2}, {"USD": 8, "CHF": 2}),
    ],
)
def test_gamma_lookup_respects_settings(spark, sources, settings, expected):
    if "gamma_by_currency" in settings:
        sources["segment_gamma"] = sources["segment_gamma"].drop("currency_code")
    result = dict(
        build_model(spark, sources, **settings)
        .holdings.select(CURRENCY_COLUMN, "ir_gamma")
        .collect()
    )
    assert expected.items() <= result.items()


def test_reconciliation_reports_loss_with_missing_average_shock(spark, sources):
    sources["average_shocks"] = sources["average_shocks"].filter("scenario != ' 002'")
    liability = 100 * (3.75 + 7.5 / 2)
    bond = -100 * (7.5 + 18.75 / 2)
    reconciliation = diagnostics.reconcile_losses(build_model(spark, sources))
    assert rows(reconciliation) == [("USD", 2, 1, liability, bond, liability + bond)]


def test_doubling_every_position_doubles_every_linear_loss(spark, sources):
    expected = build_model(spark, sources).linear_losses.withColumn(
        "loss", 2 * col("loss")
    )
    sources["dv01_positions"] = sources["dv01_positions"].union(
        sources["dv01_positions"]
    )
    assert rows(build_model(spark, sources).linear_losses) == rows(expected)


def test_other_dates_and_superseded_loads_are_ignored(spark, sources):
    ignored_loads = [
        (date(2025, 12, 31), LATE),
        (QUARTER_END, STAMP.replace(day=9)),
        (date(2026, 2, 28), LATE),
    ]
    shock = {"currency": "CHF", "tenor": 1.0, "scenario": 1, "shocks": 9.0}
    ignored_shocks = build_raw_table(
        spark, "rate_shocks", "effective_date ingestion_ts", ignored_loads, **shock
    )
    sources["rate_shocks"] = sources["rate_shocks"].union(ignored_shocks).repartition(5)
    assert rows(compute_at_risk_by_quarter(Tables(spark, sources))) == [
        (QUARTER_END, *row, None) for row in EXPECTED_REPORT
    ]


def test_holdings_are_joined_to_scenarios_after_last_shuffle(spark, small_dir):
    plan = get_physical_plan(
        HedgeModel(Tables.in_folder(spark, small_dir), [QUARTER_END]).scenario_losses
    )
    assert plan.index("BroadcastHashJoin") < plan.index("Exchange")
    assert "dv01_positions" not in plan


def test_position_scan_prunes_columns_and_pushes_down_date_filter(spark, small_dir):
    plan = get_physical_plan(
        HedgeModel(Tables.in_folder(spark, small_dir), [QUARTER_END]).partial_dv01
    )
    assert "source_system" not in plan
    assert "EqualTo(inception_date,2026-04-01)" in plan


@pytest.mark.parametrize(
    "settings",
    [{"confidence": 0}, {"gamma_mode": "both"}, {"holdings": {"GH_01": "Cash"}}],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(InputError):
        HedgeSettings(**settings)
