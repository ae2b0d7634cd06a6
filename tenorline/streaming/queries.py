"""Run each streaming job over all raw data in a directory and return its output table from scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorline.functions.dates import quarter_end_before
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.defaults import CAPITAL_SETTINGS, RUN_DATE
from tenorline.plans.hedge.model import HedgeModel
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import new_scratch_path
from tenorline.sources.tables import Tables
from tenorline.streaming.capital import CapitalStream
from tenorline.streaming.facts import FactStream
from tenorline.streaming.hierarchy import HierarchyStream
from tenorline.streaming.monitor import LoadMonitor
from tenorline.streaming.positions import Dv01Stream
from tenorline.streaming.shocks import ScenarioLossStream


def stream_capital_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream the par curves and return each day's capital forecast based on its latest curves."""
    tables = Tables.in_folder(spark, data_dir)
    model = CapitalModel(
        tables, quarter_end_before(run_date), settings=CAPITAL_SETTINGS
    )
    capital_stream = CapitalStream(spark, new_scratch_path(spark, "forecast"))
    capital_stream.start(tables.stream("par_curves"), model).awaitTermination()
    return capital_stream.read()


def stream_dv01_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all position loads and return DV01 totals per extract, book and tenor."""
    dv01_stream = Dv01Stream(spark, new_scratch_path(spark, "dv01"))
    dv01_stream.start(
        Tables.in_folder(spark, data_dir).stream("dv01_positions")
    ).awaitTermination()
    return dv01_stream.read()


def stream_scenario_losses(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream the quarter's rate shocks and return first-order losses per currency and scenario."""
    tables = Tables.in_folder(spark, data_dir)
    loss_stream = ScenarioLossStream(spark, new_scratch_path(spark, "losses"))
    loss_stream.start(
        tables.stream("rate_shocks"), HedgeModel(tables, [quarter_end_before(run_date)])
    ).awaitTermination()
    return loss_stream.read()


def stream_hierarchy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hierarchy loads and return the portfolio master table."""
    hierarchy_stream = HierarchyStream(spark, new_scratch_path(spark, "portfolios"))
    hierarchy_stream.start(
        Tables.in_folder(spark, data_dir).stream("portfolio_hierarchy")
    ).awaitTermination()
    return hierarchy_stream.read()


def stream_sensitivity_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sensitivity loads and return duplicate row and invalid amount counts per file and day."""
    monitor = LoadMonitor(spark, new_scratch_path(spark, "monitor"))
    monitor.start(
        Tables.in_folder(spark, data_dir).stream("sensitivities")
    ).awaitTermination()
    return monitor.read()
