"""Entry points for the capital jobs and reports. Each reads a folder of raw tables; any writes go to scratch space."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenorline.functions.dates import quarter_end_before
from tenorline.plans.capital import (
    diagnostics,
    grid,
    reports,
    stress,
    valuation,
    what_if,
)
from tenorline.plans.capital.backtest import backtest_forecast
from tenorline.plans.capital.job import warn_decimal_overflow, run_capital_forecast
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.capital.swap_spreads import run_swap_spread_curation
from tenorline.plans.defaults import CAPITAL_SETTINGS, KNOWLEDGE_CUTOFF, RUN_DATE
from tenorline.runtime.scratch import new_scratch_path
from tenorline.sources.outputs import Audit, StageStore
from tenorline.sources.tables import Tables


def capital_forecast_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily forecast and return rates-down capital per portfolio for the latest curve date."""
    tables = Tables.in_folder(spark, data_dir)
    output = new_scratch_path(spark, "forecast")
    return run_capital_forecast(
        tables, output, run_date, settings=CAPITAL_SETTINGS
    ).stages["capital"]


def swap_spread_curation_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Curate the latest swap spreads per portfolio and tenor, filling gaps from the currency's curves."""
    return run_swap_spread_curation(
        Tables.in_folder(spark, data_dir), new_scratch_path(spark, "curated"), run_date
    )


def curve_moves(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the move of each curve point since the quarter end, in basis points."""
    return _build_model(spark, data_dir, run_date).curve_moves


def portfolio_segments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the liability segments mapped to each portfolio."""
    return _build_model(spark, data_dir, run_date).portfolio_segments


def portfolio_weights(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's rating weights by tenor."""
    return _build_model(spark, data_dir, run_date).portfolio_weights


def rating_grid(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's rate moves and weights, with the six ratings pivoted into columns."""
    return _build_model(spark, data_dir, run_date).rating_grid


def blended_moves(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the blended rate move per portfolio, currency and tenor."""
    return _build_model(spark, data_dir, run_date).blended_moves


def sensitivity_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest snapshot of both sensitivity deliveries."""
    return _build_model(spark, data_dir, run_date).inputs.sensitivities.drop(
        "source_file"
    )


def model_inputs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the labelled sensitivities used by the forecast."""
    return _build_model(spark, data_dir, run_date).model_inputs


def scenario_attributes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the model inputs with the scenario type, shift and tenor derived from their scenario labels."""
    model = _build_model(spark, data_dir, run_date)
    return grid.add_group_columns(
        grid.with_scenario_attributes(model.amounts.distinct()), model.inputs.hierarchy
    )


def bucket_sensitivities(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each model input's sensitivity per shift and tenor bucket."""
    return _build_model(spark, data_dir, run_date).bucket_sensitivities


def sensitivity_grid(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the seven-point sensitivity grid (-200 to +200 bp) per model input and tenor."""
    return _build_model(spark, data_dir, run_date).sensitivity_grid


def spline_revaluation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Revalue each grid at its portfolio's rate move and at that move +/-50 bp."""
    return _build_model(spark, data_dir, run_date).revaluation


def category_totals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Sum the revalued amounts by portfolio, category and tenor."""
    return _build_model(spark, data_dir, run_date).category_totals


def forecast_sensitivities(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write each portfolio's +/-50 bp sensitivities as decimals and return them as doubles."""
    model = _build_model(spark, data_dir, run_date)
    forecast = model.forecast_sensitivities
    audit = Audit.for_run(run_date, model.inputs.forecast_date)
    stored = StageStore(spark, new_scratch_path(spark, "forecast"), audit).keep(
        "forecast_sensitivities", lambda: forecast
    )
    warn_decimal_overflow(stored)
    return valuation.to_double_amounts(stored.drop(*audit.columns()))


def capital_forecast_backtest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare last quarter's 50 bp sensitivities with the forecast and actual values for this quarter end."""
    return backtest_forecast(
        Tables.in_folder(spark, data_dir),
        quarter_end_before(run_date),
        CAPITAL_SETTINGS,
    )


def capital_stress_exposure(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each currency's capital stress and the rates-down sensitivity it scales."""
    return diagnostics.compute_stress_exposure(_build_model(spark, data_dir, run_date))


def forecast_portfolio_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the stage, if any, at which each source portfolio is dropped from the forecast."""
    return diagnostics.compute_portfolio_coverage(
        _build_model(spark, data_dir, run_date)
    )


def missing_scenario_labels(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return model inputs with missing or conflicting scenario amounts."""
    return diagnostics.find_missing_scenario_labels(
        _build_model(spark, data_dir, run_date)
    )


def capital_method_comparison(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each portfolio's capital across bucket methods and wing divisors."""
    return what_if.compare_methods(_build_model(spark, data_dir, run_date))


def capital_move_attribution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's capital at the quarter end, after the risk-free move and after the spread move."""
    return what_if.compute_move_attribution(_build_model(spark, data_dir, run_date))


def capital_forecast_as_known(
    spark: SparkSession, data_dir: str, cutoff: datetime = KNOWLEDGE_CUTOFF
) -> DataFrame:
    """Compare the point-in-time forecast as of ``cutoff`` with the same day restated after later corrections."""
    tables = Tables.in_folder(spark, data_dir)
    return what_if.compare_point_in_time_forecast(
        tables, quarter_end_before(cutoff), cutoff, CAPITAL_SETTINGS
    )


def spline_stress_ladder(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's value change over a ladder of parallel shifts."""
    return stress.compute_stress_ladder(_build_model(spark, data_dir, run_date))


def reverse_stress_shift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the smallest parallel shifts that cause a loss of 100,000 for each portfolio."""
    return stress.find_reverse_stress_shifts(_build_model(spark, data_dir, run_date))


def sensitivity_convexity_fit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the first- and second-order rate sensitivities (delta and gamma) of each model input."""
    return stress.fit_convexity(_build_model(spark, data_dir, run_date))


def _build_model(spark: SparkSession, data_dir: str, run_date: date) -> CapitalModel:
    return CapitalModel(
        Tables.in_folder(spark, data_dir),
        quarter_end_before(run_date),
        settings=CAPITAL_SETTINGS,
    )
