"""Backtest of the forecast model against the actual sensitivities delivered a quarter later."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenorline.functions.dates import quarter_end_before
from tenorline.operators.reshape import pivot_values, union_labelled
from tenorline.plans.capital import grid, valuation
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.capital.settings import (
    MODEL_INPUT_KEY,
    PORTFOLIO_KEY,
    SERIES_KEY,
    CapitalSettings,
)
from tenorline.runtime.concurrency import run_concurrently
from tenorline.sources.tables import Tables


def backtest_forecast(
    tables: Tables, quarter_end: date, settings: CapitalSettings = CapitalSettings()
) -> DataFrame:
    """Return the opening, forecast and actual amounts for ``quarter_end``, per series and 50 bp scenario.

    The forecast rolls forward using only the previous quarter's sensitivities and asset mixes. Missing amounts are null.
    """
    opening_date = quarter_end_before(quarter_end)
    forecast_model = CapitalModel(
        tables, opening_date, quarter_end, settings, book_date=opening_date
    )
    actual_model = CapitalModel(
        tables, quarter_end, settings=settings, book_date=quarter_end
    )
    builders = {
        "opening_amount": lambda: _sum_delivered_amounts(
            forecast_model.amounts, forecast_model.inputs.hierarchy
        ),
        "forecast_amount": lambda: valuation.to_double_amounts(
            forecast_model.forecast_sensitivities
        ),
        "actual_amount": lambda: _sum_delivered_amounts(
            grid.select_forecast_amounts(actual_model.inputs.sensitivities),
            forecast_model.inputs.hierarchy,
        ),
    }
    amounts = union_labelled(
        dict(zip(builders, run_concurrently(tables.spark, *builders.values()))), "side"
    )
    return pivot_values(
        amounts,
        [*SERIES_KEY, "scenario"],
        "side",
        {name: name for name in builders},
        "amount",
        F.min,
    )


def _sum_delivered_amounts(amounts: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Sum the minimum amount of each model input, per series and 50 bp scenario."""
    scenario_amounts = amounts.withColumnRenamed("scenario_name", "scenario").filter(
        col("amount").isNotNull()
    )
    scenario_amounts = scenario_amounts.filter(
        col("scenario").isin(*valuation.SHIFTED_VALUE_COLUMNS)
    )
    min_amounts = scenario_amounts.groupBy(*MODEL_INPUT_KEY, "scenario").agg(
        F.min("amount").alias("amount")
    )
    totals = min_amounts.groupBy(*PORTFOLIO_KEY, "scenario").agg(
        F.sum("amount").alias("amount")
    )
    return grid.join_products(totals, hierarchy)
