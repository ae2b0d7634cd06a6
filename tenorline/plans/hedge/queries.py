"""Entry points that run hedge jobs and reports on a directory of raw tables, writing to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorline.functions.dates import quarter_end_before
from tenorline.plans.defaults import RUN_DATE
from tenorline.plans.hedge import (
    diagnostics,
    exposure,
    overlay,
    proxy,
    reduction,
    review,
    scenarios,
    tail,
    walk,
)
from tenorline.plans.hedge.job import run_hedge_at_risk
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import (
    CURRENCY_COLUMN,
    QUARTER_COLUMN,
    HedgeSettings,
)
from tenorline.runtime.scratch import new_scratch_path
from tenorline.sources.outputs import Audit, StageStore
from tenorline.sources.tables import Tables


def hedge_at_risk_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the quarterly job with gamma inherited from segments and return each currency's 95th-percentile loss."""
    return run_hedge_at_risk(
        Tables.in_folder(spark, data_dir), new_scratch_path(spark, "hedge"), run_date
    ).report


def hedge_at_risk_direct_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the quarterly job with gamma keyed by portfolio and all data quality checks enabled."""
    tables = Tables.in_folder(spark, data_dir)
    output = new_scratch_path(spark, "hedge")
    return run_hedge_at_risk(
        tables, output, run_date, HedgeSettings(gamma_mode="direct"), report_gaps=True
    ).report


def hedge_at_risk_shared_gamma(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return loss percentiles with portfolio gamma applied to every currency, as for gamma feeds with no currency."""
    settings = HedgeSettings(gamma_by_currency=False)
    model = HedgeModel(
        Tables.in_folder(spark, data_dir), [quarter_end_before(run_date)], settings
    )
    return model.percentiles().drop(QUARTER_COLUMN)


def dv01_by_tenor(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Unpivot the quarter's positions to one row per tenor."""
    return exposure.unpivot_dv01(_model(spark, data_dir, run_date).inputs.positions)


def dv01_totals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the quarter's DV01 per book and tenor, summed across all feeds."""
    return exposure.total_dv01(_model(spark, data_dir, run_date).inputs.positions).drop(
        QUARTER_COLUMN
    )


def partial_dv01(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each book's after-tax DV01 in the reporting currency."""
    return _model(spark, data_dir, run_date).partial_dv01.drop(QUARTER_COLUMN)


def shock_cube(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the quarter's shocks, one row per currency, tenor and scenario."""
    model = _model(spark, data_dir, run_date)
    return scenarios.build_shock_cube(
        model.inputs.shocks, model.settings.tenor_places
    ).drop(QUARTER_COLUMN)


def linear_losses(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the first-order loss per holding and scenario."""
    return _model(spark, data_dir, run_date).linear_losses.drop(QUARTER_COLUMN)


def gamma_by_segment(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the gamma that each portfolio inherits from its segment."""
    return _model(spark, data_dir, run_date).portfolio_gamma.select(
        "portfolio", "currency_code", "ir_gamma"
    )


def gamma_by_portfolio(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's gamma from a gamma table keyed directly by portfolio."""
    return _model(spark, data_dir, run_date).gamma_by("direct").drop(QUARTER_COLUMN)


def applied_average_shocks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the average shock applied per held currency and scenario, with the shock curve's source currency."""
    shocks = _model(spark, data_dir, run_date).scenario_shocks
    return shocks.select(CURRENCY_COLUMN, "scenario", "shock_currency", "avg_shocks")


def average_shocks_clean(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the quarter's average shocks, type-cast and deduplicated by currency and scenario."""
    return scenarios.clean_average_shocks(
        _model(spark, data_dir, run_date).inputs.average_shocks
    ).drop(QUARTER_COLUMN)


def scenario_losses(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the six loss measures per holding and scenario."""
    return _model(spark, data_dir, run_date).scenario_losses.drop(QUARTER_COLUMN)


def reporting_losses(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each currency's loss distribution, one row per scenario."""
    return _model(spark, data_dir, run_date).reporting_losses.drop(QUARTER_COLUMN)


def lookup_key_conflicts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find duplicate keys in the hedge run's lookup tables."""
    return diagnostics.find_lookup_key_conflicts(_model(spark, data_dir, run_date))


def unvalued_exposure(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find books whose exposure defaults to zero because of a failed lookup."""
    return diagnostics.unvalued_exposure(_model(spark, data_dir, run_date).books)


def missing_gamma(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find portfolios and currencies with missing gamma, checking both segment and direct modes."""
    return diagnostics.missing_gamma(_model(spark, data_dir, run_date))


def borrowed_currencies(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find position currencies that use the fallback currency's shocks or average shocks."""
    model = _model(spark, data_dir, run_date)
    positions, *_ = model.inputs.gather("positions", "shocks", "average_shocks")
    return diagnostics.find_currencies_using_fallback(
        model, diagnostics.get_held_currencies(positions)
    )


def missing_tenors(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find exposure tenors with missing or null shocks, per currency."""
    model = _model(spark, data_dir, run_date)
    positions, _ = model.inputs.gather("positions", "shocks")
    return diagnostics.missing_tenors(model, diagnostics.get_held_currencies(positions))


def incomplete_curves(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find losses computed from curves with missing tenors."""
    return diagnostics.incomplete_curves(_model(spark, data_dir, run_date))


def loss_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile detail losses against reported losses where an average shock is missing."""
    return diagnostics.reconcile_losses(_model(spark, data_dir, run_date))


def group_hedge_at_risk(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the company-wide 95th-percentile loss and the sum of the standalone currency percentiles."""
    return tail.compute_group_at_risk(_model(spark, data_dir, run_date))


def portfolio_hedge_at_risk(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the exact 95th-percentile and worst loss per legal entity and portfolio."""
    return tail.compute_portfolio_at_risk(_model(spark, data_dir, run_date))


def approx_loss_percentiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return approximate tail loss percentiles per holding, for very large scenario sets."""
    return tail.approximate_percentiles(_model(spark, data_dir, run_date))


def loss_tail_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each currency's loss, scenario and expected shortfall at four confidence levels."""
    return tail.compute_tail_profile(_model(spark, data_dir, run_date))


def worst_scenarios(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten worst scenarios per legal entity."""
    return tail.get_worst_scenarios(_model(spark, data_dir, run_date))


def tail_contributions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each holding's contribution to its currency's percentile loss and expected shortfall."""
    return tail.compute_tail_contributions(_model(spark, data_dir, run_date))


def tenor_attribution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Break down each currency's percentile loss by tenor."""
    return tail.compute_tenor_attribution(_model(spark, data_dir, run_date))


def at_risk_confidence_interval(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a confidence interval for each currency's percentile loss, given the scenario count."""
    return tail.compute_confidence_interval(_model(spark, data_dir, run_date))


def dv01_gap_ladder(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's asset and liability DV01 by tenor."""
    return review.build_gap_ladder(_model(spark, data_dir, run_date).partial_dv01)


def hedge_effectiveness_regression(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a regression that measures how well each portfolio's bonds offset its liabilities across scenarios."""
    return review.fit_effectiveness_regression(_model(spark, data_dir, run_date))


def hedge_at_risk_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss percentiles for every quarter in the input data."""
    return review.compute_at_risk_by_quarter(Tables.in_folder(spark, data_dir))


def hedge_at_risk_walk(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Attribute the quarterly change in each currency's percentile loss to positions, FX rates, gamma and scenarios."""
    closing_date = quarter_end_before(run_date)
    return walk.compute_at_risk_walk(
        Tables.in_folder(spark, data_dir),
        quarter_end_before(closing_date),
        closing_date,
    )


def hedge_backtest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest the percentile loss against the loss from actual curve moves on each day since quarter end."""
    return review.backtest_at_risk(_model(spark, data_dir, run_date))


def hedge_overlay(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the overlay hedges that minimize each portfolio's first-order loss, subject to limits."""
    return overlay.size_overlays(_model(spark, data_dir, run_date))


def shock_principal_components(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the principal components (level, slope and curvature) of each currency's shocks."""
    model = _model(spark, data_dir, run_date)
    return reduction.compute_principal_components(
        model.inputs.shocks, model.settings.tenor_places
    )


def scenario_clusters(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Group scenarios with similar losses into eight clusters, each with a representative scenario."""
    return reduction.cluster_scenarios(_model(spark, data_dir, run_date))


def loss_proxy_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return out-of-fold predictions of each currency's loss from four key-rate shocks."""
    store = StageStore(
        spark, new_scratch_path(spark, "models"), Audit.for_run(run_date)
    )
    return proxy.train_loss_proxy(_model(spark, data_dir, run_date), store).predictions


def _model(spark: SparkSession, data_dir: str, run_date: date) -> HedgeModel:
    return HedgeModel(Tables.in_folder(spark, data_dir), [quarter_end_before(run_date)])
