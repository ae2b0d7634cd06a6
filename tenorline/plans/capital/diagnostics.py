"""Diagnostic reports on data that the capital forecast silently drops or defaults."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
)

from tenorline.functions.conditions import classify
from tenorline.functions.text import normalize_text
from tenorline.functions.vectors import pivot_to_vector
from tenorline.operators.joins import flag_matches
from tenorline.operators.reshape import union_feeds
from tenorline.plans.capital.grid import add_group_columns, join_products
from tenorline.plans.capital.market import PORTFOLIO_POINT_KEY
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.capital.settings import MODEL_INPUT_KEY, SCENARIO_NAMES
from tenorline.plans.capital.valuation import RATES_DOWN, to_double_amounts


def compute_portfolio_coverage(model: CapitalModel) -> DataFrame:
    """Report each delivered portfolio's row counts at four stages and the first stage that drops it."""
    grids = flag_matches(
        *model.gather("sensitivity_grid", "blended_moves"),
        PORTFOLIO_POINT_KEY,
        "is_revalued",
    )
    hierarchy = model.inputs.hierarchy
    row_count = count("*")
    stage_counts = union_feeds(
        [
            model.inputs.sensitivities.groupBy("portfolio").agg(
                row_count.alias("snapshot_rows")
            ),
            join_products(
                model.amounts.distinct()
                .groupBy("portfolio")
                .agg(row_count.alias("model_input_rows")),
                hierarchy,
            ),
            grids.groupBy("portfolio").agg(
                row_count.alias("grid_rows"),
                count_if("is_revalued").alias("revalued_rows"),
            ),
        ]
    )
    count_cols = ["snapshot_rows", "model_input_rows", "grid_rows", "revalued_rows"]
    totals = (
        stage_counts.groupBy("portfolio")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .fillna(0, count_cols)
    )
    status = classify(
        [
            (~col("in_hierarchy"), "not_in_hierarchy"),
            (col("model_input_rows") == 0, "no_model_input"),
            (col("grid_rows") == 0, "no_grid"),
            (col("revalued_rows") == 0, "no_blended_move"),
            (col("revalued_rows") < col("grid_rows"), "partly_revalued"),
        ],
        default="covered",
    )
    join_key = {"name": normalize_text("portfolio")}
    flagged = flag_matches(
        totals, hierarchy.withColumns(join_key), join_key, "in_hierarchy"
    )
    return flagged.select("portfolio", *count_cols, status.alias("status"))


def compute_stress_exposure(model: CapitalModel) -> DataFrame:
    """Report the rates-down sensitivity and applied stress per currency. A missing stress results in zero capital."""
    forecast, stresses = model.gather("forecast_sensitivities", "stresses")
    exposures = (
        to_double_amounts(forecast)
        .filter(col("scenario") == RATES_DOWN)
        .groupBy("currency_code")
        .agg(
            count("*").alias("series_count"), F.sum("amount").alias("rates_down_amount")
        )
    )
    return exposures.join(stresses, "currency_code", "left")


def find_missing_scenario_labels(model: CapitalModel) -> DataFrame:
    """Return the groups with missing or conflicting amounts for any forecast scenario."""
    scenario_names = lit(sorted(SCENARIO_NAMES))
    scenario_index = (array_position(scenario_names, col("scenario_name")) - 1).alias(
        "slot"
    )
    distinct_amounts = model.amounts.select(
        *MODEL_INPUT_KEY, scenario_index, "amount"
    ).distinct()
    count_vector = pivot_to_vector("count", "slot", "amount", len(SCENARIO_NAMES))
    scenario_counts = distinct_amounts.groupBy(*MODEL_INPUT_KEY).agg(
        count_vector.alias("n")
    )
    invalid_groups = scenario_counts.filter(
        (array_min("n") == 0) | (array_max("n") > 1)
    ).select(
        *MODEL_INPUT_KEY,
        F.filter(scenario_names, lambda _, i: col("n")[i] == 0).alias(
            "missing_scenarios"
        ),
        F.filter(scenario_names, lambda _, i: col("n")[i] > 1).alias(
            "conflicting_scenarios"
        ),
    )
    return add_group_columns(invalid_groups, model.inputs.hierarchy)
