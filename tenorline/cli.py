"""Command-line interface. Run ``python -m tenorline <command> --help`` for each job's usage."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame

from tenorline.errors import GrainError, InputError
from tenorline.functions.dates import parse_date, quarter_end_before
from tenorline.operators.ordered import DecumulationMethod
from tenorline.plans.capital import queries as capital_queries
from tenorline.plans.capital.backfill import run_capital_backfill
from tenorline.plans.capital.job import STAGES, run_capital_forecast
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.capital.settings import WING_FACTORS, CapitalSettings
from tenorline.plans.capital.swap_spreads import run_swap_spread_curation
from tenorline.plans.feeds import queries as feed_queries
from tenorline.plans.feeds.ingest import ingest_sensitivity_files
from tenorline.plans.feeds.positions import refresh_snapshot, summarize_snapshot
from tenorline.plans.hedge import queries as hedge_queries
from tenorline.plans.hedge.job import run_hedge_at_risk
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import GammaMode, HedgeSettings
from tenorline.plans.warehouse import queries as warehouse_queries
from tenorline.plans.warehouse.close import FACT_TABLE, run_daily_close
from tenorline.plans.warehouse.dimensions import Dimensions, dimension_members
from tenorline.plans.warehouse.facts import FACT_SCHEMA
from tenorline.plans.warehouse.publish import FactTarget, publish_capital
from tenorline.plans.warehouse.reconcile import reconcile_facts
from tenorline.plans.warehouse.setup import set_up_warehouse
from tenorline.runtime.session import build_session
from tenorline.sources.jdbc import JdbcTable
from tenorline.sources.outputs import Outputs
from tenorline.sources.tables import Tables
from tenorline.streaming.capital import CapitalStream
from tenorline.streaming.facts import FactStream
from tenorline.streaming.hierarchy import HierarchyStream
from tenorline.streaming.monitor import LoadMonitor
from tenorline.streaming.positions import Dv01Stream
from tenorline.streaming.shocks import ScenarioLossStream

log = logging.getLogger("tenorline")

REPORTS = {
    name: function
    for module in (hedge_queries, capital_queries, warehouse_queries, feed_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# Streams that depend only on their source table.
TABLE_STREAMS = {
    "dv01_positions": Dv01Stream,
    "portfolio_hierarchy": HierarchyStream,
    "sensitivities": LoadMonitor,
}


def hedge(tables: Tables, args: Namespace) -> DataFrame:
    """Run the quarterly hedge job."""
    settings = HedgeSettings(
        confidence=args.confidence,
        gamma_mode=args.gamma_mode,
        gamma_by_currency=not args.gamma_without_currency,
    )
    options = {"report_gaps": args.report_gaps, "load_ts": args.load_ts}
    return run_hedge_at_risk(
        tables, _build_outputs(args), args.run_date, settings, **options
    ).report


def forecast(tables: Tables, args: Namespace) -> DataFrame:
    """Run the daily capital forecast."""
    dates = args.run_date, args.forecast_date
    return run_capital_forecast(
        tables,
        _build_outputs(args),
        *dates,
        _build_capital_settings(args),
        load_ts=args.load_ts,
    ).stages["capital"]


def backfill(tables: Tables, args: Namespace) -> DataFrame:
    """Backfill one capital load per day in a date range."""
    dates = args.quarter_end, args.first, args.last
    return run_capital_backfill(
        tables,
        args.output,
        *dates,
        _build_capital_settings(args),
        name=args.register_as,
    )


def publish(tables: Tables, args: Namespace) -> None:
    """Publish new capital loads to the fact table."""
    publish_capital(tables, args.source, _facts(tables, args, args.output))


def reconcile(tables: Tables, args: Namespace) -> DataFrame:
    """Publish capital loads missing from the fact table and reconcile all loads against it."""
    return reconcile_facts(tables, args.source, _facts(tables, args, args.output))


def close(tables: Tables, args: Namespace) -> None:
    """Run or resume the daily forecast and its publication."""
    options = {"facts": _facts(tables, args, args.facts), "stop_after": args.stop_after}
    run_daily_close(
        tables,
        _build_outputs(args),
        args.run_date,
        args.forecast_date,
        _build_capital_settings(args),
        **options,
    )


def set_up(tables: Tables, args: Namespace) -> DataFrame:
    """Create the warehouse's catalog tables and run its first close."""
    return set_up_warehouse(
        tables, _build_outputs(args), args.run_date, _build_capital_settings(args)
    )


def swap_spreads(tables: Tables, args: Namespace) -> DataFrame:
    """Curate the latest swap spreads."""
    return run_swap_spread_curation(
        tables, _build_outputs(args), args.run_date, load_ts=args.load_ts
    )


def ingest(tables: Tables, args: Namespace) -> None:
    """Load delivered sensitivity files into the raw table."""
    ingest_sensitivity_files(tables.spark, args.source, args.output, args.quarantine)


def refresh_positions(tables: Tables, args: Namespace) -> DataFrame:
    """Refresh the snapshot of current positions."""
    return summarize_snapshot(
        refresh_snapshot(tables.read("dv01_positions"), args.output)
    )


def report(tables: Tables, args: Namespace) -> DataFrame:
    """Run a predefined query on the tables in --data and write the result as Parquet."""
    query = REPORTS[args.name]
    if args.table or not args.data:
        raise InputError(
            "A report reads all its tables from --data, and takes no --table"
        )
    accepts_run_date = "run_date" in inspect.signature(query).parameters
    options = (
        {"run_date": parse_date(args.run_date, "run date")} if accepts_run_date else {}
    )
    query(tables.spark, args.data, **options).write.parquet(args.output)
    return tables.spark.read.parquet(args.output)


def stream_table(tables: Tables, args: Namespace) -> None:
    """Stream positions into DV01 totals, the hierarchy into its master table, or sensitivities into load counts."""
    stream = TABLE_STREAMS[args.followed](tables.spark, args.output)
    stream.start(
        tables.stream(args.followed, _build_trigger_options(args)), args.interval
    ).awaitTermination()


def stream_losses(tables: Tables, args: Namespace) -> None:
    """Price the quarter's scenarios as their shocks arrive."""
    model = HedgeModel(tables, [quarter_end_before(args.run_date)])
    stream = ScenarioLossStream(tables.spark, args.output)
    stream.start(
        tables.stream("rate_shocks", _build_trigger_options(args)), model, args.interval
    ).awaitTermination()


def stream_forecast(tables: Tables, args: Namespace) -> None:
    """Update the capital forecast as curves arrive."""
    model = CapitalModel(
        tables,
        quarter_end_before(args.run_date),
        settings=_build_capital_settings(args),
    )
    curves = tables.stream("par_curves", _build_trigger_options(args))
    CapitalStream(tables.spark, args.output).start(
        curves, model, args.interval
    ).awaitTermination()


def stream_facts(tables: Tables, args: Namespace) -> None:
    """Publish capital loads as they arrive."""

    def load_current_dimensions() -> Dimensions:
        return Dimensions(dimension_members(tables.reopened()))

    stream = FactStream(tables.spark, args.output)
    stream.start(
        args.source,
        load_current_dimensions,
        args.interval,
        _build_trigger_options(args),
    ).awaitTermination()


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_capital_settings(args: Namespace) -> CapitalSettings:
    return CapitalSettings(
        args.extra_rate, dict(args.override), args.bucket_method, args.wing_divisor
    )


def _build_outputs(args: Namespace) -> Outputs:
    return Outputs(
        args.output, args.database, dict(args.output_location), dict(args.output_name)
    )


def _facts(
    tables: Tables, args: Namespace, location: str | None
) -> str | FactTarget | None:
    if not args.jdbc_url:
        return location
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    options = {name: str(value) for name, value in options.items()}
    return JdbcTable(
        tables.spark, args.jdbc_url, location or FACT_TABLE, FACT_SCHEMA, options
    )


def _build_trigger_options(args: Namespace) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(args.batch_files)} if args.batch_files else {}


_KEY_VALUE_KWARGS = {"type": _pair, "action": "append", "default": []}
OPTIONS = {
    "--data": {"help": "folder that holds <table>.parquet for each raw table"},
    "--table": {
        **_KEY_VALUE_KWARGS,
        "metavar": "NAME=LOCATION",
        "help": "path or catalog name of one raw table",
    },
    "--output": {"required": True, "help": "where the results are stored"},
    "--master": {"help": "Spark master, if spark-submit does not set it"},
    "--run-date": {
        "required": True,
        "help": "YYYY-MM-DD; selects the quarter that ended before it",
    },
    "--forecast-date": {"help": "YYYY-MM-DD; by default the last day with curves"},
    "--quarter-end": {"required": True, "help": "YYYY-MM-DD"},
    "--first": {"help": "first forecast date"},
    "--last": {"help": "last forecast date"},
    "--load-ts": {
        "type": datetime.fromisoformat,
        "help": "stamp of the stored load; repeat it to resume a run",
    },
    "--database": {"help": "catalog database in which to register the stored tables"},
    "--output-location": {
        **_KEY_VALUE_KWARGS,
        "metavar": "TABLE=PATH",
        "help": "path of one stored table",
    },
    "--output-name": {
        **_KEY_VALUE_KWARGS,
        "metavar": "TABLE=NAME",
        "help": "catalog name of one stored table",
    },
    "--register-as": {"help": "catalog name of the stored table"},
    "--confidence": {"type": float, "default": HedgeSettings.confidence},
    "--gamma-mode": {
        "choices": get_args(GammaMode),
        "default": HedgeSettings.gamma_mode,
    },
    "--gamma-without-currency": {
        "action": "store_true",
        "help": "apply a portfolio's gamma in every currency",
    },
    "--report-gaps": {
        "action": "store_true",
        "help": "also store missing tenors, curves and gamma",
    },
    "--extra-rate": {
        "type": int,
        "default": CapitalSettings.extra_rate,
        "help": "basis points added to every move",
    },
    "--override": {
        **_KEY_VALUE_KWARGS,
        "metavar": "PORTFOLIO=SEGMENT",
        "help": "liability segment of one portfolio",
    },
    "--bucket-method": {
        "choices": get_args(DecumulationMethod),
        "default": CapitalSettings.bucket_method,
    },
    "--wing-divisor": {
        "choices": list(WING_FACTORS),
        "default": CapitalSettings.wing_divisor,
    },
    "--stop-after": {"choices": STAGES, "help": "pause once this stage is stored"},
    "--source": {"required": True, "help": "folder to read from"},
    "--facts": {
        "help": "path, catalog name or database table of the facts, if not capital_fact in --output"
    },
    "--jdbc-url": {"help": "database that holds the fact table"},
    "--jdbc-options": {
        "type": Path,
        "metavar": "FILE",
        "help": "JDBC options as JSON, such as user and password",
    },
    "--batch-files": {
        "type": int,
        "help": "files per batch; further batches take the rest",
    },
    "--quarantine": {"required": True, "help": "where unusable rows are stored"},
    "--interval": {
        "help": "keep watching at this interval, such as '5 minutes', instead of ending when caught up"
    },
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "followed": {"choices": sorted(TABLE_STREAMS)},
}
_COMMON_OPTIONS = ("--data", "--table", "--output", "--master")
_CATALOG_OPTIONS = ("--database", "--output-location", "--output-name")
_STORAGE_OPTIONS = ("--load-ts", *_CATALOG_OPTIONS)
_JDBC_OPTIONS = ("--jdbc-url", "--jdbc-options")
_STREAMING_OPTIONS = ("--interval", "--batch-files")
_CAPITAL_OPTIONS = ("--extra-rate", "--override", "--bucket-method", "--wing-divisor")
COMMANDS: dict[Callable[[Tables, Namespace], DataFrame | None], tuple[str, ...]] = {
    hedge: (
        "--run-date",
        "--confidence",
        "--gamma-mode",
        "--gamma-without-currency",
        "--report-gaps",
        *_STORAGE_OPTIONS,
    ),
    forecast: ("--run-date", "--forecast-date", *_CAPITAL_OPTIONS, *_STORAGE_OPTIONS),
    backfill: (
        "--quarter-end",
        "--first",
        "--last",
        "--register-as",
        *_CAPITAL_OPTIONS,
    ),
    publish: ("--source", *_JDBC_OPTIONS),
    reconcile: ("--source", *_JDBC_OPTIONS),
    close: (
        "--run-date",
        "--forecast-date",
        "--stop-after",
        "--facts",
        *_CAPITAL_OPTIONS,
        *_CATALOG_OPTIONS,
        *_JDBC_OPTIONS,
    ),
    set_up: ("--run-date", *_CAPITAL_OPTIONS, *_CATALOG_OPTIONS),
    swap_spreads: ("--run-date", *_STORAGE_OPTIONS),
    ingest: ("--source", "--quarantine"),
    refresh_positions: (),
    report: ("name", "--run-date"),
    stream_table: ("followed", *_STREAMING_OPTIONS),
    stream_losses: ("--run-date", *_STREAMING_OPTIONS),
    stream_forecast: ("--run-date", *_STREAMING_OPTIONS, *_CAPITAL_OPTIONS),
    stream_facts: ("--source", *_STREAMING_OPTIONS),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tenorline", description="Interest-rate risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in (*options, *_COMMON_OPTIONS):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit code 1 if validation fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    folder_sources = Tables.in_folder(spark, args.data).sources if args.data else {}
    try:
        result = args.run(Tables(spark, folder_sources | dict(args.table)), args)
    except (InputError, GrainError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(truncate=False)
    return 0
