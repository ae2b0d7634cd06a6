"""Daily capital forecast job: reads the raw loads and writes seven stage tables."""

import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tenorline.errors import InputError
from tenorline.functions.dates import parse_date, quarter_end_before
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.capital.settings import REPORTING_KEY, CapitalSettings
from tenorline.plans.capital.valuation import OVERSIZED_AMOUNT_COLUMN
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import job_scratch
from tenorline.sources.outputs import (
    Audit,
    Outputs,
    StageStore,
    current_load_timestamp,
    format_load_id,
)
from tenorline.sources.runs import RunRecord
from tenorline.sources.tables import Tables

log = logging.getLogger(__name__)

# These stages depend only on the inputs and run concurrently; each later stage reads its upstream stages' tables.
INPUT_STAGES = ("curve_moves", "blended_moves", "model_inputs", "sensitivity_grid")
STAGES = (*INPUT_STAGES, "category_totals", "forecast_sensitivities", "capital")


@dataclass(frozen=True)
class CapitalRun:
    """The stored output of a run's completed stages, excluding the audit columns."""

    stages: dict[str, DataFrame]
    audit: Audit


def start_or_resume_forecast(
    tables: Tables,
    outputs: Outputs,
    run_id: str,
    run_date: date | str,
    forecast_date: date | str | None,
    settings: CapitalSettings,
    load_ts: datetime | None = None,
) -> tuple[CapitalModel, StageStore]:
    """Start or resume a run after validating its dates and table columns and checking that no input is empty."""
    as_of_date = (
        None if forecast_date is None else parse_date(forecast_date, "forecast date")
    )
    date_params = {
        "run_date": parse_date(run_date, "run date"),
        "forecast_date": as_of_date,
    }
    run = RunRecord(tables, outputs, run_id, asdict(settings) | date_params)
    model = CapitalModel(run.tables, quarter_end_before(run_date), as_of_date, settings)
    inputs = model.inputs
    _, as_of_date, latest_input_ts = run_concurrently(
        tables.spark,
        inputs.validate,
        lambda: inputs.forecast_date,
        lambda: run.tables.newest_stamp(*inputs.TABLES),
    )
    return model, StageStore(
        tables.spark,
        outputs,
        run.begin(Audit.for_run(run_date, as_of_date, load_ts), latest_input_ts),
    )


def run_capital_forecast(
    tables: Tables,
    output: str | Outputs,
    run_date: date | str,
    forecast_date: date | str | None = None,
    settings: CapitalSettings = CapitalSettings(),
    *,
    load_ts: datetime | None = None,
    last_stage: str = STAGES[-1],
    database: str | None = None,
) -> CapitalRun:
    """Forecast capital for ``forecast_date``, which defaults to the latest date with curve data.

    Appends one load to each stage table in ``output``, up to and including ``last_stage``. Nothing is written if an
    input is empty or missing a column. Pass the ``load_ts`` of a stopped run to resume from its stored stages.
    A resumed run reads its original input loads and requires the same dates and settings.
    """
    effective_load_ts = load_ts or current_load_timestamp()
    outputs = Outputs.of(output, database)
    run_id = f"forecast_{format_load_id(effective_load_ts)}"
    model, store = start_or_resume_forecast(
        tables, outputs, run_id, run_date, forecast_date, settings, effective_load_ts
    )
    return store_stages(model, store, last_stage)


def store_stages(
    model: CapitalModel, store: StageStore, last_stage: str = STAGES[-1]
) -> CapitalRun:
    """Write the stages up to and including ``last_stage``, skipping any that are already stored."""
    if last_stage not in STAGES:
        raise InputError(f"The last stage must be one of {STAGES}, not {last_stage!r}")
    selected_stages = STAGES[: STAGES.index(last_stage) + 1]

    def store_stage(stage: str) -> None:
        setattr(
            model,
            stage,
            store.keep(stage, lambda: getattr(model, stage)).drop(
                *store.audit.columns()
            ),
        )

    with job_scratch(model.spark):
        run_concurrently(
            model.spark,
            *(
                partial(store_stage, stage)
                for stage in selected_stages[: len(INPUT_STAGES)]
            ),
        )
        for stage in selected_stages[len(INPUT_STAGES) :]:
            store_stage(stage)
    if "forecast_sensitivities" in selected_stages:
        warn_decimal_overflow(model.forecast_sensitivities)
    return CapitalRun(
        {stage: getattr(model, stage) for stage in selected_stages}, store.audit
    )


def warn_decimal_overflow(stored_forecast: DataFrame) -> None:
    """Log a warning for each amount that overflows the decimal type and is stored as a double instead."""
    overflow_rows = stored_forecast.dropna(subset=[OVERSIZED_AMOUNT_COLUMN]).select(
        OVERSIZED_AMOUNT_COLUMN, *REPORTING_KEY, "scenario"
    )
    if overflow_rows.count():
        for amount, *key in overflow_rows.toLocalIterator():
            log.warning(
                "The amount %g of %s does not fit its decimal and is stored in %s",
                amount,
                key,
                OVERSIZED_AMOUNT_COLUMN,
            )
