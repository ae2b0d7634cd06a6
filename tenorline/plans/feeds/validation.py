"""Pre-run validation of the input loads for the hedge and capital runs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tenorline.functions.dates import quarter_end_before
from tenorline.operators.reshape import literal_table, union_feeds, union_labelled
from tenorline.plans.capital.inputs import CapitalInputs
from tenorline.plans.capital.settings import DELIVERIES
from tenorline.plans.hedge.inputs import HedgeInputs
from tenorline.runtime.concurrency import run_concurrently
from tenorline.sources.schemas import LOAD_TS
from tenorline.sources.tables import Tables

POSITION_FEEDS = ("fixed_income", "derivatives", "liabilities")


def validate_run_inputs(tables: Tables, run_date: date | str) -> DataFrame:
    """Report each hedge and capital input's business date, load timestamp and row count, and whether it is non-empty.

    Loads are selected by the same readers the runs use. A missing declared column raises an error naming it and its table.
    """
    quarter_end = quarter_end_before(run_date)
    hedge = HedgeInputs(tables, [quarter_end])
    capital = CapitalInputs(tables, quarter_end)
    run_concurrently(
        tables.spark,
        lambda: hedge.gather(*hedge.NAMES),
        lambda: capital.gather(*capital.NAMES),
    )
    # Inputs paired with the business date the run requests, or None for tables read without a date filter.
    requested_inputs = {
        **{
            feed: (
                hedge.positions.filter(col("feed") == feed),
                quarter_end + timedelta(1),
            )
            for feed in POSITION_FEEDS
        },
        "fx_rates": (hedge.fx_rates, quarter_end),
        "rate_shocks": (hedge.shocks, quarter_end),
        "average_shocks": (hedge.average_shocks, quarter_end),
        "segment_gamma": (hedge.gamma, quarter_end),
        "par_curves_quarter_end": (capital.opening_curves, quarter_end),
        "portfolio_mapping": (hedge.mapping, None),
        "portfolio_hierarchy": (hedge.hierarchy, None),
        "capital_shocks": (capital.capital_shocks, None),
    }
    # Inputs read at their own latest reporting date.
    latest_inputs = {
        "par_curves": capital.current_curves,
        "reference_portfolio": capital.asset_mixes,
        **{
            f"sensitivities_{n}": capital.sensitivities.filter(col("delivery") == n)
            for n in DELIVERIES
        },
    }
    actual_inputs = {
        name: df.select(LOAD_TS) for name, (df, _) in requested_inputs.items()
    } | {
        name: df.select(LOAD_TS, col("reporting_date").alias("business_date"))
        for name, df in latest_inputs.items()
    }
    expected_rows = [
        (name, business_date) for name, (_, business_date) in requested_inputs.items()
    ] + [(name, None) for name in latest_inputs]
    expected_inputs = literal_table(
        tables.spark, expected_rows, "input_name string, business_date date"
    )
    return (
        union_feeds([expected_inputs, union_labelled(actual_inputs, "input_name")])
        .groupBy("input_name")
        .agg(
            F.max("business_date").alias("business_date"),
            F.max(LOAD_TS).alias("load_ts"),
            count(LOAD_TS).alias("row_count"),
            (count(LOAD_TS) > 0).alias("passed"),
        )
    )
