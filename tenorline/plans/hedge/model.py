"""Hedge model stages and their dependencies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tenorline.errors import InputError
from tenorline.functions import ColumnLike
from tenorline.operators.joins import skew_join, join_on
from tenorline.operators.sizing import broadcast_if_small
from tenorline.plans.hedge import exposure, gamma, losses, scenarios
from tenorline.plans.hedge.inputs import HedgeInputs
from tenorline.plans.hedge.settings import (
    CURRENCY_COLUMN,
    HOLDING_KEY,
    MEASURES,
    QUARTER_COLUMN,
    GammaMode,
    HedgeSettings,
)
from tenorline.runtime.concurrency import (
    LazyEvaluationBase,
    run_concurrently,
    locked_cached_property,
)
from tenorline.runtime.scratch import materialize
from tenorline.sources.tables import Tables


class HedgeModel(LazyEvaluationBase):
    """Lazily built model stages for the given quarter ends.

    Positions are read once and aggregated to one materialized curve per holding. Shocks are shuffled once into one
    curve per scenario. All losses are products of the two. Assigning to a stage, for example to substitute its stored
    copy, overrides it for downstream stages.
    """

    def __init__(
        self,
        tables: Tables,
        quarter_ends: Sequence[date],
        settings: HedgeSettings = HedgeSettings(),
    ):
        self.spark = tables.spark
        self.settings = settings
        self.inputs = HedgeInputs(tables, quarter_ends, settings.gamma_by_currency)

    @property
    def quarter_end(self) -> date:
        """The model's quarter end. Raises ``InputError`` unless there is exactly one."""
        if len(self.inputs.quarter_ends) != 1:
            raise InputError(
                f"This needs a model of one quarter, not of {self.inputs.quarter_ends}"
            )
        return self.inputs.quarter_ends[0]

    @property
    def tenors(self) -> list[float]:
        """The tenor of each curve point, in years."""
        return [months / 12 for months in self.inputs.tenor_months]

    @property
    def pricer(self) -> losses.Pricer:
        return losses.Pricer(self.settings, len(self.tenors))

    def slot_of(self, years: float) -> int:
        """Return the index of a tenor in the curve arrays."""
        if years not in self.tenors:
            raise InputError(f"Positions have no tenor of {years} years")
        return self.tenors.index(years)

    @locked_cached_property
    def books(self) -> DataFrame:
        """DV01 per book and tenor, enriched from the lookup tables. Unmatched lookups are left null."""
        positions, *lookups = self.inputs.gather(
            "positions", "mapping", "hierarchy", "fx_rates"
        )
        return exposure.enrich_books(
            exposure.total_dv01(positions), *lookups, self.settings
        )

    @locked_cached_property
    def partial_dv01(self) -> DataFrame:
        """After-tax exposure per book and tenor."""
        return exposure.partial_dv01(self.books)

    @locked_cached_property
    def portfolio_gamma(self) -> DataFrame:
        """Gamma per normalized portfolio name, using the configured ``gamma_mode``."""
        return self.gamma_by(self.settings.gamma_mode)

    def gamma_by(self, mode: GammaMode) -> DataFrame:
        if mode == "direct":
            return gamma.get_direct_gamma(
                self.inputs.gamma, self.settings.gamma_by_currency
            )
        return gamma.get_segment_gamma(
            *self.inputs.gather("gamma", "hierarchy"), self.settings.gamma_by_currency
        )

    @locked_cached_property
    def shock_curves(self) -> DataFrame:
        return scenarios.shock_curves(
            self.inputs.shocks, self.inputs.tenor_months, self.settings.tenor_places
        )

    @locked_cached_property
    def shock_coverage(self) -> DataFrame:
        """Currencies that have shocks, with a flag for whether those shocks are usable for pricing."""
        return self.coverage(by_tenor=False)

    def coverage(self, by_tenor: bool) -> DataFrame:
        tenor_months = self.inputs.tenor_months
        decimal_places = self.settings.tenor_places
        return scenarios.shock_coverage(
            self.inputs.shocks, tenor_months, decimal_places, by_tenor
        )

    @locked_cached_property
    def exposure_curves(self) -> DataFrame:
        return exposure.exposure_curves(
            self.partial_dv01, self.inputs.tenor_months, self.settings.tenor_places
        )

    @locked_cached_property
    def linear_holdings(self) -> DataFrame:
        """Materialized holdings with the ``exposure`` curve and ``shock_currency`` needed for first-order losses."""
        return materialize(self._routed_curves(), "holdings")

    @locked_cached_property
    def holdings(self) -> DataFrame:
        """Like ``linear_holdings``, materialized with ``ir_gamma`` and ``average_currency`` for the gamma term."""
        curves, portfolio_gamma, average_shocks = run_concurrently(
            self.spark,
            self._routed_curves,
            lambda: self.portfolio_gamma,
            lambda: self.inputs.average_shocks,
        )
        covered_currencies = scenarios.get_covered_currencies(average_shocks)
        curves = scenarios.with_source_currency(
            curves,
            covered_currencies,
            self.settings.fallback_currency,
            "average_currency",
        )
        gamma_or_default = coalesce("ir_gamma", lit(float(self.settings.default_gamma)))
        return materialize(
            gamma.attach_gamma(curves, portfolio_gamma).withColumn(
                "ir_gamma", gamma_or_default
            ),
            "holdings",
        )

    @locked_cached_property
    def _measured_holdings(self) -> DataFrame:
        return broadcast_if_small(self.holdings)

    @locked_cached_property
    def linear_shocks(self) -> DataFrame:
        """Materialized ``shocks`` per held currency and scenario."""
        holdings, curves = self.gather("linear_holdings", "shock_curves")
        return materialize(
            scenarios.build_currency_scenarios(broadcast_if_small(holdings), curves),
            "linear_shocks",
        )

    @locked_cached_property
    def scenario_shocks(self) -> DataFrame:
        """Like ``linear_shocks``, materialized with ``avg_shocks`` for the gamma term."""
        holdings, curves = self.gather("_measured_holdings", "shock_curves")
        average_shocks = scenarios.clean_average_shocks(self.inputs.average_shocks)
        return materialize(
            scenarios.build_currency_scenarios(holdings, curves, average_shocks),
            "scenario_shocks",
        )

    @locked_cached_property
    def linear_losses(self) -> DataFrame:
        """First-order loss per holding and scenario."""
        holding_losses = self.pricer.linear_losses(
            join_holdings_to_scenarios(self.linear_shocks, self.linear_holdings)
        )
        return holding_losses.select(
            QUARTER_COLUMN, *HOLDING_KEY, "scenario", "loss", "tenor_count"
        )

    @locked_cached_property
    def scenario_losses(self) -> DataFrame:
        """The six loss measures per holding and scenario."""
        holding_losses = self.pricer.scenario_losses(
            join_holdings_to_scenarios(self.scenario_shocks, self.holdings)
        )
        return holding_losses.select(
            QUARTER_COLUMN,
            *HOLDING_KEY,
            "scenario",
            "ir_gamma",
            "avg_shocks",
            *MEASURES.values(),
        )

    @locked_cached_property
    def currency_losses(self) -> DataFrame:
        """The six loss measures per currency and scenario, with the underlying shocks."""
        currency_exposures = self.pricer.pool(self._measured_holdings, [])
        exposure_scenarios = join_on(
            self.scenario_shocks,
            currency_exposures,
            [QUARTER_COLUMN, CURRENCY_COLUMN],
            nulls_match=True,
        )
        return self.pricer.pooled_losses(exposure_scenarios).select(
            *self.scenario_shocks.columns, *MEASURES.values()
        )

    @locked_cached_property
    def reporting_losses(self) -> DataFrame:
        """The loss distribution of each currency."""
        return self.currency_losses.select(
            QUARTER_COLUMN, CURRENCY_COLUMN, "scenario", *MEASURES.values()
        )

    def percentiles(self, measures: Sequence[str] = tuple(MEASURES)) -> DataFrame:
        """Compute the loss at the configured confidence level, per currency and measure."""
        reporting_losses = self.reporting_losses.select(
            QUARTER_COLUMN, CURRENCY_COLUMN, *(MEASURES[name] for name in measures)
        )
        return losses.loss_percentiles(
            materialize(reporting_losses, "reporting"),
            self.settings.confidence,
            measures,
        )

    def losses_by(self, *group_by: ColumnLike) -> DataFrame:
        """Compute the six loss measures grouped by currency, scenario and the given holding columns."""
        return self.pricer.pooled_losses(
            join_holdings_to_scenarios(
                self.scenario_shocks, self.pricer.pool(self.holdings, group_by)
            )
        )

    def with_scenarios(self, holdings: DataFrame) -> DataFrame:
        """Filter to holdings that can be priced in at least one scenario."""
        priceable_currencies = self.shock_coverage.filter("priceable").select(
            QUARTER_COLUMN, CURRENCY_COLUMN
        )
        return join_on(
            holdings,
            priceable_currencies,
            {QUARTER_COLUMN: QUARTER_COLUMN, CURRENCY_COLUMN: "shock_currency"},
            "left_semi",
        )

    def _routed_curves(self) -> DataFrame:
        curves, covered_currencies = self.gather("exposure_curves", "shock_coverage")
        return scenarios.with_source_currency(
            curves,
            covered_currencies,
            self.settings.fallback_currency,
            "shock_currency",
        )


def join_holdings_to_scenarios(
    currency_scenarios: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Join each holding to its currency's scenarios. Output is partitioned by scenario with no post-join shuffle."""
    return skew_join(
        currency_scenarios,
        holdings,
        [QUARTER_COLUMN, CURRENCY_COLUMN],
        spread_by="scenario",
    )
