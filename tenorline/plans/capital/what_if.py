"""What-if analysis of the capital forecast across calculation methods, rate moves and point-in-time cutoffs."""

from collections.abc import Iterable
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tenorline.errors import InputError
from tenorline.operators.ordered import DecumulationMethod
from tenorline.operators.reshape import (
    literal_table,
    pivot_values,
    union_labelled,
    unpivot_labelled,
)
from tenorline.plans.capital import grid, valuation
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.capital.settings import SERIES_KEY, WING_FACTORS, CapitalSettings
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import materialize
from tenorline.sources.tables import Tables

# Maps each output column of the comparison to its (bucket method, wing divisor).
METHODS = {
    "ec_as_written": ("prior_sum", "as_written"),
    "ec_previous_only": ("lag", "as_written"),
    "ec_matched_wings": ("prior_sum", "matched"),
    "ec_both": ("lag", "matched"),
}


def compare_methods(model: CapitalModel) -> DataFrame:
    """Compute capital per series for every combination of bucket method and wing divisor."""
    methods = get_args(DecumulationMethod)
    (blended_moves, stresses), *cells_by_method = run_concurrently(
        model.spark,
        lambda: model.gather("blended_moves", "stresses"),
        *(
            lambda method=method: grid.build_bucket_cells(model.points, method)
            for method in methods
        ),
    )
    variants = literal_table(
        model.spark,
        [
            (name, method, WING_FACTORS[divisor])
            for name, (method, divisor) in METHODS.items()
        ],
        "variant string, method string, factor int",
    )
    cells = union_labelled(dict(zip(methods, cells_by_method)), "method")
    grids = grid.extrapolate_wings(
        cells.join(broadcast(variants), "method"), col("factor"), by=["variant"]
    )
    aggregated_grids = grid.aggregate_grids(
        grids, model.inputs.hierarchy, ["variant", "tenor"]
    )
    fitted_grids = model.spline.fit(
        valuation.join_blended_move(aggregated_grids, blended_moves)
    )
    return _pivot_variants(
        valuation.compute_capital_at_moves(
            fitted_grids, model.spline, stresses, ["variant"]
        ),
        METHODS,
    )


def compute_move_attribution(model: CapitalModel) -> DataFrame:
    """Compute capital per series with no rate move, the risk-free move, and the risk-free plus credit spread moves."""
    moves, _ = run_concurrently(
        model.spark,
        lambda: materialize(model.rating_moves, "moves"),
        lambda: model.book,
    )
    blended = model.blended_book(moves, [model.inputs.forecast_date])
    steps = {
        "ec_quarter_end": lit(0.0),
        "ec_after_risk_free": "other_rf",
        "ec_after_spread": "move",
    }
    step_moves = unpivot_labelled(
        blended,
        [name for name in blended.columns if name != "move"],
        steps,
        "variant",
        "move",
    )
    return _pivot_variants(
        valuation.compute_capital_at_moves(
            step_moves, model.spline, model.stresses, ["variant"]
        ),
        steps,
    )


def compare_point_in_time_forecast(
    tables: Tables,
    quarter_end: date,
    cutoff: datetime,
    settings: CapitalSettings = CapitalSettings(),
) -> DataFrame:
    """Compare the latest forecast as of ``cutoff`` with the same date's forecast restated from all loads."""
    as_of_model = CapitalModel(
        tables.as_known_at(cutoff), quarter_end, settings=settings
    )
    forecast_date = as_of_model.inputs.forecast_date
    if forecast_date is None:
        raise InputError(f"No curves were loaded by {cutoff}")

    def select_capital(model: CapitalModel, output_column: str) -> DataFrame:
        return model.capital.select(*SERIES_KEY, col("ir_ec_down").alias(output_column))

    as_of_capital, restated_capital = run_concurrently(
        tables.spark,
        lambda: select_capital(as_of_model, "ec_as_known"),
        lambda: select_capital(
            CapitalModel(tables, quarter_end, forecast_date, settings), "ec_restated"
        ),
    )
    joined = as_of_capital.join(restated_capital, list(SERIES_KEY), "full")
    return joined.select(
        *SERIES_KEY,
        lit(forecast_date).alias("forecast_date"),
        "ec_as_known",
        "ec_restated",
    )


def _pivot_variants(capital: DataFrame, variants: Iterable[str]) -> DataFrame:
    return pivot_values(
        capital,
        SERIES_KEY,
        "variant",
        {name: name for name in variants},
        "ir_ec_down",
        F.min,
    )
