"""Daily close: an idempotent, resumable job that runs the forecast and publishes the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tenorline.functions.dates import parse_date
from tenorline.operators.quality import require_non_empty
from tenorline.operators.reshape import literal_table, union_feeds, union_labelled
from tenorline.plans.capital.backfill import CAPITAL_SCHEMA
from tenorline.plans.capital.job import STAGES, start_or_resume_forecast, store_stages
from tenorline.plans.capital.settings import CapitalSettings
from tenorline.plans.warehouse.dimensions import dimension_members
from tenorline.plans.warehouse.facts import FACT_LOAD_TS, FACT_SCHEMA
from tenorline.plans.warehouse.publish import FactTarget, fact_target, publish_rows
from tenorline.sources.outputs import (
    Audit,
    LoadTable,
    Outputs,
    StageStore,
    format_load_id,
)
from tenorline.sources.schemas import LOAD_TS
from tenorline.sources.tables import Tables

FACT_TABLE = "capital_fact"


def run_daily_close(
    tables: Tables,
    output: str | Outputs,
    run_date: date | str,
    forecast_date: date | str | None = None,
    settings: CapitalSettings = CapitalSettings(),
    *,
    facts: str | FactTarget | None = None,
    stop_after: str | None = None,
) -> Audit:
    """Write the forecast stages to ``output`` and publish the capital facts under a single load timestamp.

    The first run for a run date and forecast date records the timestamp, the settings and the input watermarks.
    Reruns resume from the same input loads, skip completed stages, and are a no-op once the close is complete. A
    close publishes its own load even if later closes have already been published. ``stop_after`` names a stage
    after which to pause, for example to review it before anything is published.
    """
    spark, outputs = tables.spark, Outputs.of(output)
    forecast_label = (
        "latest"
        if forecast_date is None
        else parse_date(forecast_date, "forecast date")
    )
    run_id = f"close_{parse_date(run_date, 'run date')}_{forecast_label}"
    require_non_empty({"dim_members": dimension_members(tables)})
    model, store = start_or_resume_forecast(
        tables, outputs, run_id, run_date, forecast_date, settings
    )
    store_stages(model, store, stop_after or STAGES[-1])
    if stop_after is None:
        _publish_if_absent(
            tables,
            store,
            fact_target(spark, facts or outputs.table(spark, FACT_TABLE, FACT_SCHEMA)),
        )
    return store.audit


def summarize_close(spark: SparkSession, output: str | Outputs) -> DataFrame:
    """Return the row count and load count of each daily close output table."""
    load_ts_columns = dict.fromkeys(STAGES, LOAD_TS) | {FACT_TABLE: FACT_LOAD_TS}
    dfs_by_table = {
        name: Outputs.of(output)
        .table(spark, name, f"{ts_column} timestamp_ntz")
        .read()
        .toDF("stamp")
        for name, ts_column in load_ts_columns.items()
    }
    table_names_df = literal_table(
        spark, [(name,) for name in load_ts_columns], "table_name string"
    )
    combined_df = union_feeds(
        [union_labelled(dfs_by_table, "table_name"), table_names_df]
    )
    return combined_df.groupBy("table_name").agg(
        count("stamp").alias("row_count"), count_distinct("stamp").alias("load_count")
    )


def _publish_if_absent(tables: Tables, store: StageStore, facts: FactTarget) -> None:
    load_ts = store.audit.ingestion_ts
    if not facts.holds(FACT_LOAD_TS, load_ts):
        capital_df = store.outputs.table(tables.spark, "capital", CAPITAL_SCHEMA).read(
            [format_load_id(load_ts)]
        )
        if not publish_rows(tables, capital_df, facts):
            # Create the table for downstream readers even if no portfolio has capital.
            facts.append(literal_table(tables.spark, [], FACT_SCHEMA), "empty")
    elif isinstance(facts, LoadTable) and facts.name:
        facts.register(facts.name)
