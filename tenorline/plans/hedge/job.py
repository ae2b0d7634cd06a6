"""Quarterly hedge job: reads raw loads, writes stage tables and reports loss percentiles per currency."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tenorline.plans.hedge import diagnostics
from tenorline.plans.hedge.losses import loss_percentiles
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import (
    CURRENCY_COLUMN,
    QUARTER_COLUMN,
    HedgeSettings,
)
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import job_scratch, materialize
from tenorline.sources.outputs import Audit, Outputs, StageStore, format_load_id
from tenorline.sources.runs import RunRecord
from tenorline.sources.tables import Tables

log = logging.getLogger(__name__)

# Warning message for each data quality check, keyed by findings table.
WARNINGS = {
    "borrowed_currencies": "Currencies borrow the fallback currency's shocks",
    "missing_tenors": "Tenors lack shocks",
    "incomplete_curves": "Losses rest on incomplete curves",
    "missing_gamma": "Portfolios lack gamma",
}


@dataclass(frozen=True)
class HedgeRun:
    """Result of a completed run: the ``report``, sorted by currency, and the stored data quality findings."""

    report: DataFrame
    findings: dict[str, DataFrame]
    audit: Audit


def run_hedge_at_risk(
    tables: Tables,
    output: str | Outputs,
    run_date: date | str,
    settings: HedgeSettings = HedgeSettings(),
    *,
    report_gaps: bool = False,
    load_ts: datetime | None = None,
    database: str | None = None,
) -> HedgeRun:
    """Compute the loss percentiles for the quarter that ended before ``run_date``.

    One load is appended to each of ``partial_dv01``, ``scenario_losses``, ``reporting_losses`` and
    ``loss_percentiles`` in ``output``; the last includes the ``confidence`` level. Currencies using fallback shocks are
    always stored and logged as warnings; with ``report_gaps``, so are missing tenors, incomplete curves and missing
    gamma. Pass the ``load_ts`` of an interrupted run to resume it from its original input loads. Settings must match.

    The run fails before writing if an input is missing a column. If a lookup would change the exposure or loss row
    count, the affected stage fails and is not written.
    """
    audit = Audit.for_run(run_date, load_ts=load_ts)
    outputs = Outputs.of(output, database)
    run_id = f"hedge_{format_load_id(audit.ingestion_ts)}"
    run = RunRecord(
        tables, outputs, run_id, asdict(settings) | {"run_date": audit.run_date}
    )
    model = HedgeModel(run.tables, [audit.reporting_date], settings)
    inputs = model.inputs
    inputs.validate()
    as_of_ts, _ = run_concurrently(
        tables.spark,
        lambda: run.tables.newest_stamp(*inputs.TABLES),
        lambda: inputs.gather(*inputs.NAMES),
    )
    with job_scratch(tables.spark):
        return _store_stages(
            model,
            StageStore(tables.spark, outputs, run.begin(audit, as_of_ts)),
            report_gaps,
        )


def _store_stages(model: HedgeModel, store: StageStore, report_gaps: bool) -> HedgeRun:
    audit = store.audit
    confidence = model.settings.confidence

    def store_stage(stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        return store.keep(stage, lambda: build().drop(QUARTER_COLUMN)).withColumn(
            QUARTER_COLUMN, col("reporting_date")
        )

    def store_percentiles() -> DataFrame:
        reporting_losses = store_stage(
            "reporting_losses", lambda: model.reporting_losses
        )
        confidence_column = lit(float(confidence)).alias("confidence")
        return store_stage(
            "loss_percentiles",
            lambda: loss_percentiles(reporting_losses, confidence).select(
                "*", confidence_column
            ),
        )

    model.partial_dv01, model.shock_coverage = run_concurrently(
        model.spark,
        lambda: store_stage("partial_dv01", lambda: model.partial_dv01),
        lambda: materialize(model.coverage(by_tenor=report_gaps), "shock_coverage"),
    )
    # Reuse the same materialized holdings and scenarios across all remaining stages and checks.
    model.linear_holdings = model.holdings
    model.linear_shocks = model.scenario_shocks
    checks = _build_gap_checks(model, report_gaps)
    percentiles, _, *findings = run_concurrently(
        model.spark,
        store_percentiles,
        lambda: store_stage("scenario_losses", lambda: model.scenario_losses),
        *(
            partial(_report_findings, store, name, build)
            for name, build in checks.items()
        ),
    )
    report = percentiles.drop(QUARTER_COLUMN, "confidence", *audit.columns()).orderBy(
        CURRENCY_COLUMN
    )
    return HedgeRun(report, dict(zip(checks, findings)), audit)


def _build_gap_checks(
    model: HedgeModel, report_gaps: bool
) -> dict[str, Callable[[], DataFrame]]:
    held_currencies = diagnostics.get_held_currencies(model.holdings)
    required_checks = {
        "borrowed_currencies": lambda: diagnostics.find_currencies_using_fallback(
            model, held_currencies
        )
    }
    optional_checks = {
        "missing_tenors": lambda: diagnostics.missing_tenors(model, held_currencies),
        "incomplete_curves": lambda: diagnostics.count_incomplete_curves(model),
        "missing_gamma": lambda: diagnostics.missing_gamma(
            model, [model.settings.gamma_mode]
        ),
    }
    return required_checks | optional_checks if report_gaps else required_checks


def _report_findings(
    store: StageStore, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Store a check's findings and log warnings: one per row for the fallback check, a row count for the others."""
    findings = store.keep(name, build).drop(*store.audit.columns())
    if name == "borrowed_currencies":
        missing_fallbacks = set()
        for row in findings.toLocalIterator():
            log.warning("%s: %s", WARNINGS[name], tuple(row))
            if row.fallback_missing:
                missing_fallbacks.add((row.fallback_currency, row.shock_table))
        for currency, table in sorted(missing_fallbacks):
            log.warning("The fallback currency %s has no rows in %s", currency, table)
    elif count := findings.count():
        log.warning(
            "%s: %d finding(s) in %s",
            WARNINGS[name],
            count,
            store.outputs.location(name),
        )
    return findings
