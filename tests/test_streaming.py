"""Streaming tests covering out-of-order data, multiple micro-batches and failures between write and commit."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.defaults import CAPITAL_SETTINGS
from tenorline.plans.hedge.model import HedgeModel
from tenorline.sources.tables import Tables
from tenorline.streaming import sql
from tenorline.streaming.capital import CapitalStream
from tenorline.streaming.hierarchy import HierarchyStream
from tenorline.streaming.monitor import LoadMonitor
from tenorline.streaming.positions import Dv01Stream
from tenorline.streaming.shocks import SCENARIOS_PER_PARTITION, ScenarioLossStream
from tests import builders
from tests.builders import EARLY, LATE, QUARTER_END, STAMP
from tests.support import (
    assert_same_rows,
    fail_once_before_commit,
    rows,
    run_sql,
    list_data_files,
)


class LandingZone:
    """A landing folder that receives a table in batches and restarts the streaming query for each batch."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        name: str,
        start: Callable[[DataFrame], StreamingQuery],
    ):
        self.folder = base_dir / "landing"
        self.name = name
        self.start = start
        self.tables = Tables(spark, {name: str(self.folder)})
        self.folder.mkdir()

    def deliver(self, batch: pa.Table) -> None:
        pq.write_table(
            batch, self.folder / f"{len(list_data_files(self.folder))}.parquet"
        )
        self.start(self.tables.stream(self.name)).awaitTermination()

    def deliver_in_disorder(
        self, data_dir: str, monkeypatch, failing_table: str
    ) -> None:
        """Deliver three batches: some older rows, a mix of old and new rows whose commit fails, then the rest."""
        table = pq.read_table(Path(data_dir, f"{self.name}.parquet"))
        timestamps = sorted(table["ingestion_ts"].unique().to_pylist())
        is_recent = pc.greater_equal(
            table["ingestion_ts"], timestamps[-max(len(timestamps) // 8, 2)]
        ).to_numpy()
        batch_ids = np.random.default_rng(5).integers(is_recent.astype(int), 3)
        self.deliver(table.filter(batch_ids == 0))
        fail_once_before_commit(monkeypatch, f"{failing_table}/load=")
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            self.deliver(table.filter(batch_ids == 1))
        self.deliver(table.filter(batch_ids == 2))


def test_dv01_totals(spark, rough_dir, tmp_path, monkeypatch):
    totals = Dv01Stream(spark, str(tmp_path / "totals"))
    LandingZone(spark, tmp_path, "dv01_positions", totals.start).deliver_in_disorder(
        rough_dir, monkeypatch, "totals"
    )
    assert_same_rows(totals.read(), run_sql(sql.CURRENT_DV01_TOTALS_SQL, rough_dir))


def test_portfolio_master(spark, rough_dir, tmp_path, monkeypatch):
    master = HierarchyStream(spark, str(tmp_path / "master"))
    LandingZone(
        spark, tmp_path, "portfolio_hierarchy", master.start
    ).deliver_in_disorder(rough_dir, monkeypatch, "master")
    assert_same_rows(master.read(), run_sql(sql.PORTFOLIO_MASTER_SQL, rough_dir))


def test_load_monitor(spark, rough_dir, tmp_path, monkeypatch):
    monitor = LoadMonitor(spark, str(tmp_path / "monitor"))
    LandingZone(spark, tmp_path, "sensitivities", monitor.start).deliver_in_disorder(
        rough_dir, monkeypatch, "counts"
    )
    assert_same_rows(
        monitor.read(), run_sql(sql.SENSITIVITY_LOAD_COUNTS_SQL, rough_dir)
    )


def test_capital_forecast(spark, rough_dir, tmp_path, monkeypatch):
    model = CapitalModel(
        Tables.in_folder(spark, rough_dir), QUARTER_END, settings=CAPITAL_SETTINGS
    )
    forecast = CapitalStream(spark, str(tmp_path / "capital"))
    landing = LandingZone(
        spark, tmp_path, "par_curves", lambda curves: forecast.start(curves, model)
    )
    landing.deliver_in_disorder(rough_dir, monkeypatch, "forecast")
    assert_same_rows(
        forecast.read(), run_sql(sql.CURRENT_CAPITAL_FORECASTS_SQL, rough_dir)
    )


def test_scenario_losses_handle_currency_fallback_duplicates_and_reloads(
    spark, tmp_path, monkeypatch
):
    model = HedgeModel(
        Tables(spark, builders.build_hedge_sources(spark)), [QUARTER_END]
    )
    losses = ScenarioLossStream(spark, str(tmp_path / "priced"))
    high_id = 3 * SCENARIOS_PER_PARTITION
    landing = LandingZone(
        spark, tmp_path, "rate_shocks", lambda shocks: losses.start(shocks, model)
    )

    def ingest_shocks(*shocks: tuple) -> dict[int, float]:
        """Ingest shocks and return bank losses by scenario. The bank holds only CAD, with a one-year exposure of 2."""
        columns = "ingestion_ts currency scenario shocks"
        landing.deliver(
            builders.build_raw_table(
                spark, "rate_shocks", columns, shocks, tenor=1.0
            ).toArrow()
        )
        return dict(
            losses.read()
            .filter("security_currency = 'CAD'")
            .select("scenario", "bank_loss")
            .collect()
        )

    assert ingest_shocks((STAMP, "USD", 1, 1.0), (STAMP, "USD", high_id, 2.0)) == {
        1: 200,
        high_id: 400,
    }
    assert ingest_shocks((STAMP, " usd", 1, 0.5), (EARLY, "CAD", 1, 9.0)) == {
        1: 100,
        high_id: 400,
    }
    fail_once_before_commit(monkeypatch, "losses/load=")
    with pytest.raises(StreamingQueryException):
        ingest_shocks((STAMP, "CAD", 1, 3.0))
    assert ingest_shocks() == {1: 600}
    assert ingest_shocks((LATE, "USD", high_id, 4.0)) == {high_id: 800}
