"""Publication and warehouse report queries over a directory of raw tables. Outputs are written to scratch space."""

from collections.abc import Sequence
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorline.functions.dates import quarter_end_before
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.defaults import CAPITAL_SETTINGS, PUBLICATION_CUTOFFS, RUN_DATE
from tenorline.plans.warehouse.close import summarize_close, run_daily_close
from tenorline.plans.warehouse.reports import compute_monthly_capital
from tenorline.plans.warehouse.setup import WAREHOUSE_TABLES, set_up_warehouse
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import new_scratch_path
from tenorline.sources.outputs import LoadTable, Outputs
from tenorline.sources.tables import Tables


def daily_close_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    pauses: Sequence[str | None] = ("sensitivity_grid", None, None),
) -> DataFrame:
    """Run the daily close once per entry in ``pauses`` and return each output table's row and load counts.

    Each entry names the stage to stop after; None runs to completion.
    """
    tables = Tables.in_folder(spark, data_dir)
    output_path = new_scratch_path(spark, "close")
    for stage in pauses:
        run_daily_close(
            tables, output_path, run_date, settings=CAPITAL_SETTINGS, stop_after=stage
        )
    return summarize_close(spark, output_path)


def warehouse_setup_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Set up a new warehouse in the session catalog and return each dimension member with its fact count."""
    prefix = f"warehouse_{uuid4().hex}"
    outputs = Outputs(
        new_scratch_path(spark, "warehouse"),
        names={name: f"{prefix}_{name}" for name in WAREHOUSE_TABLES},
    )
    return set_up_warehouse(
        Tables.in_folder(spark, data_dir), outputs, run_date, CAPITAL_SETTINGS
    )
