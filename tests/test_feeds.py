"""Tests for file ingestion, the position snapshot and input validation."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenorline.plans.feeds.ingest import CSV_DIALECT, ingest_sensitivity_files
from tenorline.plans.feeds.positions import refresh_snapshot
from tenorline.plans.feeds.validation import validate_run_inputs
from tenorline.sources.loads import get_latest_load
from tenorline.sources.schemas import SCHEMAS
from tenorline.sources.tables import Tables
from tests.builders import (
    EARLY,
    EXTRACT_DATE,
    LATE,
    QUARTER_END,
    RUN_DATE,
    STAMP,
    build_raw_table,
)
from tests.support import rows, list_data_files


@pytest.fixture
def ingest(spark, tmp_path):
    """Return a function that writes an optional batch as CSV, then ingests the landing directory."""

    def run_ingest(batch=None):
        if batch is not None:
            batch.coalesce(1).write.options(**CSV_DIALECT).csv(
                str(tmp_path / "landing"), mode="append"
            )
        return ingest_sensitivity_files(
            spark, *(str(tmp_path / name) for name in ("landing", "raw", "quarantine"))
        )

    return run_ingest


def test_edge_case_strings_round_trip_through_csv(spark, ingest):
    # Synthetic names that exercise CSV quoting, escaping, encoding and null handling.
    texts = ["", None, " padded ", 'a,"b"', '"', "#1", "生命 é", "null"]
    texts += ["tab\there", "two\nlines", "a\r\nb", "back\\slash\\"]
    constants = {"portfolio": "P", "scenario_name": "S", "amount": 0.1 + 0.2}
    batch = build_raw_table(
        spark,
        "sensitivities",
        "country_name",
        [(text,) for text in texts * 2],
        **constants,
    )
    assert rows(ingest(batch)) == [(*row, None) for row in rows(batch)]


def test_invalid_rows_are_quarantined_and_files_are_ingested_once(
    spark, ingest, tmp_path
):
    cases = {
        "no_date": (None, " ", None, None),
        "no_portfolio": (QUARTER_END, "  ", None, None),
        "no_scenario": (QUARTER_END, "P", "", 1.0),
        "bad_amount": (QUARTER_END, "P", "S", float("-inf")),
        None: (QUARTER_END, "\t", "S", 0.0),
    }
    columns = "source_file reporting_date portfolio scenario_name amount"
    batch = build_raw_table(
        spark,
        "sensitivities",
        columns,
        [(reason, *row) for reason, row in cases.items()],
    )
    ingested = ingest(batch)
    assert rows(ingested.select("source_file", "reject_reason")) == rows(
        batch.select("source_file", "source_file")
    )
    assert ingested.filter("reject_reason = 'bad_amount'").first().amount is None
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 4
    assert (
        Tables(spark, {"sensitivities": str(tmp_path / "raw")})
        .read("sensitivities")
        .count()
        == 1
    )
    assert ingest().count() == 5
    assert ingest(batch).count() == 10


def test_large_single_date_batch_is_split_across_writers(
    spark, ingest, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tenorline.plans.feeds.ingest.ROWS_PER_WRITER", 100, raising=False
    )
    batch = build_raw_table(
        spark,
        "sensitivities",
        "portfolio scenario_name amount",
        [("P", "S", 1.0)] * 1000,
    )
    assert rows(ingest(batch)) == [(*row, None) for row in rows(batch)]
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "raw").glob("load=*/reporting_date=*/*.parquet")
    ]
    assert sum(row_counts) == 1000 and max(row_counts) <= 150
    assert all(
        "_row" not in spark.read.parquet(str(tmp_path / name)).columns
        for name in ("raw", "quarantine")
    )


def test_corrupt_lines_are_quarantined_with_raw_text_and_do_not_affect_latest_load(
    spark, ingest, tmp_path
):
    # The corrupt lines are synthetic.
    values = {
        "portfolio": "P",
        "scenario_name": "S",
        "amount": "1.0",
        "reporting_date": "2026-03-31",
    }
    fields = ",".join(
        values.get(name, "x") for name in list(SCHEMAS["sensitivities"])[:-1]
    )
    valid_line = f"{fields},{STAMP}"
    corrupt_lines = {
        valid_line[:-20]: "malformed",
        fields: "malformed",
        f"{valid_line},more": "malformed",
        f"{fields},": "no_stamp",
    }
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_text(
        "\n".join(
            [",".join(SCHEMAS["sensitivities"]), *corrupt_lines, *[valid_line] * 99]
        )
    )
    ingest()
    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .select("raw_text", "reject_reason")
        .collect()
    )
    assert {text.strip(): reason for text, reason in quarantined} == corrupt_lines
    assert get_latest_load(spark.read.parquet(str(tmp_path / "raw"))).count() == 99


def test_ingest_fails_on_missing_column(spark, ingest, tmp_path):
    with pytest.raises(StreamingQueryException, match="header"):
        ingest(
            build_raw_table(spark, "sensitivities", "portfolio", [("P",)]).drop(
                "scenario_name"
            )
        )
    assert not list_data_files(tmp_path)


def test_refresh_rewrites_only_reloaded_extracts(spark, tmp_path):
    older_date = date(2026, 1, 1)
    loads = [
        ("bonds", EXTRACT_DATE, EARLY, 1.0),
        ("bonds", EXTRACT_DATE, EARLY, 2.0),
        ("bonds", older_date, EARLY, 3.0),
    ]
    loads += [
        ("a/b=é", EXTRACT_DATE, EARLY, 4.0),
        ("bonds", EXTRACT_DATE, STAMP, 5.0),
        ("bonds", None, LATE, 6.0),
    ]
    positions = build_raw_table(
        spark,
        "dv01_positions",
        "feed inception_date ingestion_ts dv01_12m",
        loads,
        source_system="ledger",
    )
    assert rows(refresh_snapshot(positions, str(tmp_path), before=STAMP)) == rows(
        positions.filter("dv01_12m <= 4")
    )
    initial_files = list_data_files(tmp_path)
    for _ in range(2):
        assert rows(refresh_snapshot(positions, str(tmp_path))) == rows(
            positions.filter("dv01_12m IN (3, 4, 5)")
        )
        assert len(list_data_files(tmp_path) - initial_files) == 1


def test_validation_reports_all_inputs_even_when_empty(spark):
    empty_tables = {
        name: build_raw_table(
            spark, name, "dv01_12m" if name == "dv01_positions" else "", []
        )
        for name in SCHEMAS
    }
    report = {
        name: rest
        for name, *rest in validate_run_inputs(
            Tables(spark, empty_tables), RUN_DATE
        ).collect()
    }
    assert len(report) == 15
    assert report["derivatives"] == [EXTRACT_DATE, None, 0, False]
    assert report["sensitivities_2"] == [None, None, 0, False]
