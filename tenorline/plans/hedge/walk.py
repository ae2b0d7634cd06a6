"""Attribute the change in percentile loss between two quarter ends by updating one input at a time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tenorline.errors import InputError
from tenorline.operators.reshape import pivot_values
from tenorline.plans.hedge import exposure
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import (
    CURRENCY_COLUMN,
    QUARTER_COLUMN,
    HedgeSettings,
)
from tenorline.sources.tables import Tables

STEPS = ("opening", "after_positions", "after_fx", "after_gamma", "closing")


def compute_at_risk_walk(
    tables: Tables,
    opening_date: date,
    closing_date: date,
    settings: HedgeSettings = HedgeSettings(),
) -> DataFrame:
    """Compute each currency's total loss percentile at each of the ``STEPS``, or null if a step has no losses.

    The first step uses the opening quarter's inputs. Later steps switch to the closing quarter's positions, FX rates,
    gamma, and finally scenarios and average shocks. Each date uses its own latest load, all steps use the current
    mapping and hierarchy, and the fallback shock currency is resolved separately for each step.

    All steps are priced in one plan, with the step name stored in the quarter end column. Positions and shocks are
    aggregated per quarter before being exploded into steps, so five steps cost little more than two quarters.
    """
    if opening_date >= closing_date:
        raise InputError(
            f"The opening quarter end {opening_date} must lie before the closing one, {closing_date}"
        )

    def explode_to_steps(switch_step: str, df: DataFrame) -> DataFrame:
        opening_steps = list(STEPS[: STEPS.index(switch_step)])
        closing_steps = list(STEPS[STEPS.index(switch_step) :])
        steps = when(col(QUARTER_COLUMN) == opening_date, lit(opening_steps)).otherwise(
            lit(closing_steps)
        )
        return df.withColumn(QUARTER_COLUMN, explode(steps))

    model = HedgeModel(tables, [opening_date, closing_date], settings)
    inputs = model.inputs
    inputs.gather(*inputs.NAMES)
    dv01_totals = explode_to_steps(
        "after_positions", exposure.total_dv01(inputs.positions)
    )
    fx_rates = explode_to_steps("after_fx", inputs.fx_rates)
    model.books = exposure.enrich_books(
        dv01_totals, inputs.mapping, inputs.hierarchy, fx_rates, settings
    )
    model.portfolio_gamma = explode_to_steps("after_gamma", model.portfolio_gamma)
    model.shock_curves = explode_to_steps("closing", model.shock_curves)
    model.shock_coverage = explode_to_steps("closing", model.shock_coverage)
    inputs.average_shocks = explode_to_steps("closing", inputs.average_shocks)
    pivot_columns = {f"p95_{step}": step for step in STEPS}
    return pivot_values(
        model.percentiles(["ha"]),
        [CURRENCY_COLUMN],
        QUARTER_COLUMN,
        pivot_columns,
        "p95_ha",
        F.min,
    )
