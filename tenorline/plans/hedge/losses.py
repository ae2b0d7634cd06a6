"""Loss calculations that apply scenario shocks to exposure curves.

Losses are linear in exposure and in gamma, so results above the holding level are computed from pre-aggregated
exposures. The full holding-by-scenario table is built only when it is the requested output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tenorline.functions import ColumnLike
from tenorline.functions.numbers import sum_legs, zero_if_null
from tenorline.functions.vectors import dot, count_non_null, vector_sum
from tenorline.operators.percentiles import nearest_rank
from tenorline.operators.reshape import zero_fill
from tenorline.plans.hedge.settings import (
    COMPONENT_COLUMNS,
    CURRENCY_COLUMN,
    LIABILITY,
    LINEAR_MEASURES,
    MEASURES,
    QUARTER_COLUMN,
    HedgeSettings,
)


@dataclass(frozen=True)
class Pricer:
    """Loss formulas for exposures joined to scenarios. ``tenors`` is the length of each curve."""

    settings: HedgeSettings
    tenors: int

    def first_order(self, exposure_column: str = "exposure") -> Column:
        """Return the first-order loss of an exposure curve under ``shocks``. Tenors without a shock contribute 0."""
        return (
            dot(exposure_column, "shocks", self.tenors) * self.settings.loss_multiplier
        )

    def second_order(self, squared_shock: Column) -> Column:
        """Return the gamma term. No FX rate, tax or basis-point factor is applied."""
        return self.settings.gamma_multiplier * squared_shock * col("ir_gamma")

    def linear_losses(self, holding_scenarios: DataFrame) -> DataFrame:
        """Add ``tenor_count`` and ``loss``. The loss is null if the row has no shocks or no holding class."""
        is_priceable = col("asset_holding").isNotNull() & (col("tenor_count") > 0)
        with_tenor_count = holding_scenarios.withColumn(
            "tenor_count", count_non_null("shocks", self.tenors)
        )
        return with_tenor_count.withColumn(
            "loss", when(is_priceable, self.first_order())
        )

    def scenario_losses(self, holding_scenarios: DataFrame) -> DataFrame:
        """Add the six loss measures to holdings joined to scenarios.

        Nulls are filled with 0 last, so a liability without an average shock keeps its linear loss but has totals of 0.
        """
        holding_class = col("asset_holding")
        components = {
            measure: when(holding_class == name, col("loss"))
            for name, measure in LINEAR_MEASURES.items()
        }
        components["losses_liab_with_gamma"] = when(
            holding_class == LIABILITY, self.second_order(squared_average_shock())
        )
        losses = with_totals(
            self.linear_losses(holding_scenarios).withColumns(components)
        )
        return zero_fill(losses, ["avg_shocks", *MEASURES.values()])

    def pool(self, holdings: DataFrame, group_by: Sequence[ColumnLike]) -> DataFrame:
        """Sum each holding class's curves, and liability ``ir_gamma`` if present, per currency and ``group_by``."""
        holding_class = col("asset_holding")
        curves = {
            f"{name}_exposure": when(holding_class == name, col("exposure"))
            for name in LINEAR_MEASURES
        }
        sums = [vector_sum(curve, self.tenors).alias(curve) for curve in curves]
        if "ir_gamma" in holdings.columns:
            sums.append(
                F.sum(when(holding_class == LIABILITY, col("ir_gamma"))).alias(
                    "ir_gamma"
                )
            )
        return (
            holdings.withColumns(curves)
            .groupBy(QUARTER_COLUMN, CURRENCY_COLUMN, *group_by)
            .agg(*sums)
        )

    def class_loss(self, holding_class: str) -> Column:
        """Return the first-order loss of a holding class's aggregated exposure, or 0 if it has no holdings."""
        return self.first_order(f"{holding_class}_exposure")

    def pooled_losses(self, exposure_scenarios: DataFrame) -> DataFrame:
        """Add the six loss measures to aggregated exposures joined to scenarios. The measures are never null."""
        components = {
            measure: self.class_loss(name) for name, measure in LINEAR_MEASURES.items()
        }
        components["losses_liab_with_gamma"] = zero_if_null(
            self.second_order(squared_average_shock())
        )
        return with_totals(exposure_scenarios.withColumns(components))


def squared_average_shock() -> Column:
    return col("avg_shocks") * col("avg_shocks")


def with_totals(components: DataFrame) -> DataFrame:
    """Add the liability total (null if either component is null) and the grand total (treating nulls as 0)."""
    liability_total = col("losses_liab_no_gamma") + col("losses_liab_with_gamma")
    return components.withColumns(
        {
            "losses_ha_liab": liability_total,
            "losses_ha": sum_legs(liability_total, "losses_ha_bond", "losses_bank"),
        }
    )


def aggregate_losses(
    losses: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum the components per ``keys`` and scenario, then recompute the totals so they include every linear loss."""
    sums = (F.sum(component).alias(component) for component in COMPONENT_COLUMNS)
    return with_totals(losses.groupBy(*keys, "scenario").agg(*sums, *extra_aggs))


def loss_percentiles(
    reporting_losses: DataFrame,
    confidence: float,
    measures: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Compute each measure's nearest-rank percentile per currency independently, so they may not sum to the total."""
    output_columns = {f"p95_{name}": MEASURES[name] for name in measures}
    return nearest_rank(
        reporting_losses, [QUARTER_COLUMN, CURRENCY_COLUMN], output_columns, confidence
    )
