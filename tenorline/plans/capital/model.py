"""Capital forecast stages and their dependencies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenorline.operators.interpolate import Spline
from tenorline.operators.sizing import broadcast_if_small
from tenorline.plans.capital import grid, market, valuation
from tenorline.plans.capital.inputs import CapitalInputs
from tenorline.plans.capital.settings import (
    BUCKETED_SHIFTS,
    GRID,
    GROUP_KEY,
    REPORTING_KEY,
    SERIES_KEY,
    WING_FACTORS,
    CapitalSettings,
)
from tenorline.runtime.concurrency import (
    LazyEvaluationBase,
    run_concurrently,
    locked_cached_property,
)
from tenorline.runtime.scratch import materialize
from tenorline.sources.tables import Tables


class CapitalModel(LazyEvaluationBase):
    """The stages of a single forecast, built lazily on first access.

    The market branch (curves, weights, blended moves) and the sensitivity branch (inputs, buckets, grid) are independent
    until revaluation. Assigning a DataFrame to a stage, such as its stored copy, overrides it for downstream stages.
    """

    def __init__(
        self,
        tables: Tables,
        quarter_end: date,
        forecast_date: date | None = None,
        settings: CapitalSettings = CapitalSettings(),
        book_date: date | None = None,
    ):
        self.spark = tables.spark
        self.settings = settings
        self.inputs = CapitalInputs(tables, quarter_end, forecast_date, book_date)
        self.spline = Spline(GRID, settings.boundary, settings.extrapolation)

    @locked_cached_property
    def curve_moves(self) -> DataFrame:
        return market.curve_moves(
            *self.inputs.gather("current_curves", "opening_curves")
        ).drop("forecast_date")

    @locked_cached_property
    def rating_moves(self) -> DataFrame:
        current_curves, *_ = self.inputs.gather(
            "current_curves", "opening_curves", "forecast_date"
        )
        return self.moves_to(current_curves)

    @locked_cached_property
    def portfolio_segments(self) -> DataFrame:
        return market.portfolio_segments(self.inputs.hierarchy, self.settings.overrides)

    @locked_cached_property
    def profiles(self) -> DataFrame:
        """The materialized portfolio-to-``profile`` mapping. Portfolios with the same segments share a profile."""
        return materialize(
            market.build_segment_profiles(self.portfolio_segments), "profiles"
        )

    @locked_cached_property
    def profile_weights(self) -> DataFrame:
        profiles, asset_mixes = run_concurrently(
            self.spark, lambda: self.profiles, lambda: self.inputs.asset_mixes
        )
        return market.profile_weights(self.portfolio_segments, profiles, asset_mixes)

    @locked_cached_property
    def portfolio_weights(self) -> DataFrame:
        return market.expand_to_portfolios(self.profile_weights, self.profiles)

    @locked_cached_property
    def rated_profiles(self) -> DataFrame:
        """Each profile's move and weight for every rating."""
        weights, moves = self.gather("profile_weights", "rating_moves")
        weights_with_moves = market.join_rating_moves(
            market.pivot_rating_weights(weights), moves, [self.inputs.forecast_date]
        )
        return weights_with_moves.select(
            *market.PROFILE_POINT_KEY, *market.MOVE_COLUMNS, *market.WEIGHT_COLUMNS
        )

    @locked_cached_property
    def rating_grid(self) -> DataFrame:
        return market.expand_to_portfolios(self.rated_profiles, self.profiles)

    @locked_cached_property
    def blended_moves(self) -> DataFrame:
        return market.expand_to_portfolios(
            market.blend_moves(self.rated_profiles, self.settings.extra_rate),
            self.profiles,
        )

    @locked_cached_property
    def amounts(self) -> DataFrame:
        """The delivered amounts used by the forecast, materialized so that each delivery is scanned only once."""
        sensitivities, _ = self.inputs.gather("sensitivities", "hierarchy")
        return materialize(grid.select_forecast_amounts(sensitivities), "amounts")

    @locked_cached_property
    def model_inputs(self) -> DataFrame:
        enriched = grid.add_group_columns(
            self.amounts.distinct(), self.inputs.hierarchy
        )
        return enriched.select(
            *REPORTING_KEY, "scenario_name", "forecast_type", "model_input", "amount"
        )

    @locked_cached_property
    def points(self) -> DataFrame:
        return grid.to_scenario_points(self.amounts)

    @locked_cached_property
    def bucket_sensitivities(self) -> DataFrame:
        bucketed_points = self.points.filter(col("bp").isin(*BUCKETED_SHIFTS))
        return grid.add_group_columns(
            grid.compute_bucket_values(bucketed_points, self.settings.bucket_method),
            self.inputs.hierarchy,
        )

    @locked_cached_property
    def grids(self) -> DataFrame:
        """The seven-point sensitivity grid per country, portfolio, model input and tenor."""
        cells = grid.build_bucket_cells(self.points, self.settings.bucket_method)
        return grid.extrapolate_wings(cells, WING_FACTORS[self.settings.wing_divisor])

    @locked_cached_property
    def sensitivity_grid(self) -> DataFrame:
        """The grids per group, excluding rows with a null in any ``GROUP_KEY`` column."""
        return grid.add_group_columns(self.grids, self.inputs.hierarchy).dropna(
            subset=list(GROUP_KEY)
        )

    @locked_cached_property
    def revaluation(self) -> DataFrame:
        grids, blended_moves = self.gather("sensitivity_grid", "blended_moves")
        fitted_grids = self.spline.fit(
            valuation.join_blended_move(grids, blended_moves)
        )
        return valuation.revalue(fitted_grids, self.spline).select(
            *GROUP_KEY, "tenor", *valuation.OFFSETS
        )

    @locked_cached_property
    def category_totals(self) -> DataFrame:
        return valuation.category_totals(self.revaluation)

    @locked_cached_property
    def forecast_sensitivities(self) -> DataFrame:
        return valuation.to_decimal_amounts(
            valuation.forecast_sensitivities(self.category_totals)
        )

    @locked_cached_property
    def stresses(self) -> DataFrame:
        return broadcast_if_small(
            valuation.compute_stress_sizes(self.inputs.capital_shocks)
        )

    @locked_cached_property
    def capital(self) -> DataFrame:
        forecast, stresses = self.gather("forecast_sensitivities", "stresses")
        return valuation.compute_rates_down_capital(
            valuation.to_double_amounts(forecast), stresses
        )

    @locked_cached_property
    def book(self) -> DataFrame:
        """Materialized data that is independent of the forecast date: splines and rating weights per series and tenor."""
        grids, weights, _ = self.gather("grids", "profile_weights", "stresses")
        series_grids = grid.aggregate_grids(grids, self.inputs.hierarchy, ["tenor"])
        grids_with_profiles = series_grids.join(self.profiles, "portfolio")
        grids_with_weights = grids_with_profiles.join(
            market.pivot_rating_weights(weights), list(market.PROFILE_POINT_KEY)
        )
        return materialize(
            self.spline.fit(grids_with_weights).drop("profile", *GRID), "book"
        )

    def moves_to(self, curves: DataFrame) -> DataFrame:
        """Compute each rating's move from quarter end to ``curves``, which must contain one load per date."""
        return market.compute_daily_rating_moves(curves, self.inputs.opening_curves)

    def blended_book(self, moves: DataFrame, dates: Sequence[date | None]) -> DataFrame:
        """Replicate the book per ``forecast_date``, adding the blend of that date's materialized ``moves`` and its components.

        Each series has one row per tenor. Repartitioning by series before expanding the dates lets the downstream sum
        over tenors run without a shuffle.
        """
        daily_book = market.join_rating_moves(
            self.book.repartition(*SERIES_KEY), broadcast_if_small(moves), dates
        )
        return market.blend_moves(
            daily_book, self.settings.extra_rate
        ).withColumnRenamed("base", "move")

    def capital_on(self, moves: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Compute capital per key for each of ``dates`` from the materialized ``moves``."""
        blended_book = self.blended_book(moves, dates)
        return valuation.compute_capital_at_moves(
            blended_book, self.spline, self.stresses, ["forecast_date"]
        )
