"""Entry points for running feed jobs and reports on a directory of raw tables. Output tables go to scratch space."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenorline.plans.defaults import (
    KNOWLEDGE_CUTOFF,
    POSITION_REFRESH_CUTOFFS,
    RUN_DATE,
)
from tenorline.plans.feeds import catalog, hierarchy, positions, run_calendar
from tenorline.plans.feeds.validation import validate_run_inputs
from tenorline.plans.hedge.settings import HedgeSettings
from tenorline.runtime.scratch import new_scratch_path
from tenorline.sources.loads import get_latest_load
from tenorline.sources.tables import Tables


def run_input_validation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the load selected for each input of the hedge and capital runs, and whether it is non-empty."""
    return validate_run_inputs(Tables.in_folder(spark, data_dir), run_date)


def date_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous quarter end, position date and latest forecast date for each calendar day."""
    return run_calendar.build_date_context(
        Tables.in_folder(spark, data_dir).read("dim_members")
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every load of the large feeds, flagged as current, superseded or late-arriving."""
    return catalog.build_load_catalog(Tables.in_folder(spark, data_dir))


def curve_corrections(
    spark: SparkSession, data_dir: str, cutoff: datetime = KNOWLEDGE_CUTOFF
) -> DataFrame:
    """Return the curve points changed by loads that arrived after the cutoff."""
    return catalog.find_curve_corrections(Tables.in_folder(spark, data_dir), cutoff)


def approx_shock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shock distribution per load, currency and tenor."""
    return catalog.estimate_shock_quantiles(
        Tables.in_folder(spark, data_dir).read("rate_shocks"),
        HedgeSettings.tenor_places,
    )


def approx_load_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct scenarios or portfolios in each large load."""
    return catalog.estimate_load_cardinality(Tables.in_folder(spark, data_dir))


def position_snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = POSITION_REFRESH_CUTOFFS,
) -> DataFrame:
    """Refresh the current positions table once per cutoff and return its final control totals."""
    loads = Tables.in_folder(spark, data_dir).read("dv01_positions")
    target_path = new_scratch_path(spark, "positions")
    snapshots = [
        positions.refresh_snapshot(loads, target_path, cutoff) for cutoff in cutoffs
    ]
    return positions.summarize_snapshot(snapshots[-1])


def position_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that changed when a position extract was reloaded."""
    return positions.find_restatements(
        Tables.in_folder(spark, data_dir).read("dv01_positions")
    )


def exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure per legal entity and monthly extract, converted at the FX rate as of the extract date."""
    tables = Tables.in_folder(spark, data_dir)
    tables.validate("dv01_positions", "fx_rates")
    extracts = tables.read("dv01_positions")
    fx_rates = tables.read("fx_rates")
    return positions.compute_exposure_history(
        extracts, fx_rates, HedgeSettings.base_currency
    )


def hierarchy_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each portfolio, including ties."""
    return hierarchy.get_current_versions(
        get_latest_load(Tables.in_folder(spark, data_dir).read("portfolio_hierarchy"))
    )


def hierarchy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each portfolio's segment, tax rate, currency and product."""
    return hierarchy.build_validity_periods(
        get_latest_load(Tables.in_folder(spark, data_dir).read("portfolio_hierarchy"))
    )
