"""The upper tail of the loss distribution: its size, its scenarios and who causes it. For a model of one quarter."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    ceil,
    col,
    desc,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    when,
)

from tenorline.functions.numbers import quantile_rank, zero_if_null
from tenorline.functions.text import normalize_text
from tenorline.functions.vectors import vector_sum
from tenorline.operators.joins import join_on
from tenorline.operators.percentiles import (
    approximate_quantiles,
    upper_tail,
    values_at_ranks,
)
from tenorline.operators.reshape import union_labelled, unpivot_labelled
from tenorline.operators.selection import top_n_per_key
from tenorline.plans.hedge.losses import aggregate_losses, squared_average_shock
from tenorline.plans.hedge.model import HedgeModel
from tenorline.plans.hedge.settings import (
    CURRENCY_COLUMN,
    HOLDING_KEY,
    LIABILITY,
    MEASURES,
)
from tenorline.runtime.scratch import materialize

TAIL_LEVELS_PERMILLE = (900, 950, 990, 995)
# Keeps estimated percentiles within 0.0002 of their level.
SKETCH_ACCURACY = 5_000


def compute_group_at_risk(model: HedgeModel) -> DataFrame:
    """Per measure, the percentile of the company's total beside the undiversified sum of the currencies' own."""
    reporting = materialize(model.reporting_losses, "reporting")
    scopes = union_labelled(
        {True: aggregate_losses(reporting, []), False: reporting}, "is_group"
    )
    long = unpivot_labelled(
        scopes, ["is_group", CURRENCY_COLUMN], MEASURES, "measure", "loss"
    )
    at_risk = {"at_risk": lambda count: quantile_rank(count, model.settings.confidence)}
    found = values_at_ranks(
        materialize(long, "scopes"),
        ["is_group", CURRENCY_COLUMN, "measure"],
        "loss",
        at_risk,
    )
    is_group = col("is_group")
    return found.groupBy("measure").agg(
        F.max(when(is_group, col("value_count"))).alias("scenario_count"),
        F.max(when(is_group, col("at_risk"))).alias("group_p95"),
        F.sum(when(~is_group, col("at_risk"))).alias("standalone_p95_sum"),
    )


def compute_portfolio_at_risk(model: HedgeModel) -> DataFrame:
    """The exact percentile and the worst loss of every portfolio in every legal entity, across its currencies."""
    keys = ["legal_id", "portfolio"]
    totals = aggregate_losses(
        model.losses_by("legal_id", normalize_text("portfolio").alias("portfolio")),
        keys,
    )
    ranks = {
        "p95_loss": lambda count: quantile_rank(count, model.settings.confidence),
        "worst_loss": lambda count: count,
    }
    found = values_at_ranks(
        materialize(totals.select(*keys, "losses_ha"), "totals"),
        keys,
        "losses_ha",
        ranks,
    )
    return found.withColumnRenamed("value_count", "scenario_count")


def approximate_percentiles(model: HedgeModel) -> DataFrame:
    """Estimated 95th and 99th percentile of every holding. Only sketches are shuffled, never the losses."""
    estimates = approximate_quantiles(
        "losses_ha", {"p95_loss": 0.95, "p99_loss": 0.99}, SKETCH_ACCURACY
    )
    losses = model.losses_by(*(name for name in HOLDING_KEY if name != CURRENCY_COLUMN))
    return losses.groupBy(*HOLDING_KEY).agg(
        F.count("*").alias("scenario_count"), *estimates
    )


def get_worst_scenarios(model: HedgeModel, count: int = 10) -> DataFrame:
    """Each legal entity's ``count`` worst scenarios with the legs of their losses."""
    totals = aggregate_losses(model.losses_by("legal_id"), ["legal_id"])
    return top_n_per_key(
        totals, ["legal_id"], [desc("losses_ha"), "scenario"], count, "loss_rank"
    ).select(
        "legal_id",
        "loss_rank",
        "scenario",
        col("losses_ha_liab").alias("liability_loss"),
        col("losses_ha_bond").alias("bond_loss"),
        col("losses_bank").alias("bank_loss"),
        col("losses_ha").alias("total_loss"),
    )


def compute_tail_profile(
    model: HedgeModel, levels_permille: Sequence[int] = TAIL_LEVELS_PERMILLE
) -> DataFrame:
    """Per currency and level: the loss, its scenario and the mean loss from there on."""
    tail = (
        _get_tail_scenarios(model, min(levels_permille) / 1000)
        .withColumn("level_permille", explode(lit(list(levels_permille))))
        .withColumn("loss_rank", expr("(group_size * level_permille + 999) div 1000"))
        .filter(col("position") >= col("loss_rank"))
    )
    return tail.groupBy(CURRENCY_COLUMN, "level_permille", "loss_rank").agg(
        F.max(when(col("position") == col("loss_rank"), col("scenario"))).alias(
            "scenario"
        ),
        F.min("losses_ha").alias("loss"),
        # Rounding could put the mean of equal losses just below them.
        greatest(avg("losses_ha"), F.min("losses_ha")).alias("expected_shortfall"),
    )


def compute_tail_contributions(model: HedgeModel) -> DataFrame:
    """Each holding's share of its currency's percentile loss and expected shortfall.

    A holding is priced twice only: under the percentile scenario and under the sum of the tail's shocks.
    """
    tail = _get_tail_scenarios(model, model.settings.confidence, "shocks", "avg_shocks")
    # The percentile scenario counts twice: on its own, and as part of the tail.
    spans = tail.withColumn(
        "is_percentile", explode(array_distinct(array(lit(False), "is_percentile")))
    )
    summed = spans.groupBy(CURRENCY_COLUMN, "is_percentile").agg(
        vector_sum("shocks", len(model.tenors)).alias("shocks"),
        F.sum(squared_average_shock()).alias("squared_shock"),
        F.count("*").alias("scenario_count"),
    )
    holding = col("asset_holding")
    first_order = when(holding.isNotNull(), model.pricer.first_order())
    second_order = when(
        holding == LIABILITY, model.pricer.second_order(col("squared_shock"))
    )
    mean_loss = (zero_if_null(first_order) + zero_if_null(second_order)) / col(
        "scenario_count"
    )
    return (
        join_on(model.holdings, summed, [CURRENCY_COLUMN], nulls_match=True)
        .groupBy(*HOLDING_KEY)
        .agg(
            F.max(when(col("is_percentile"), mean_loss)).alias("p95_contribution"),
            F.max(when(~col("is_percentile"), mean_loss)).alias(
                "shortfall_contribution"
            ),
        )
    )


def compute_tenor_attribution(model: HedgeModel) -> DataFrame:
    """The first-order loss of each currency's percentile scenario, by holding class and tenor."""
    tail = _get_tail_scenarios(model, model.settings.confidence, "shocks")
    scenario = tail.filter("is_percentile").select(
        CURRENCY_COLUMN, "scenario", "shocks"
    )
    classes = model.holdings.dropna(subset=["asset_holding"]).groupBy(
        CURRENCY_COLUMN, "asset_holding"
    )
    exposures = classes.agg(vector_sum("exposure", len(model.tenors)).alias("exposure"))
    points = arrays_zip(
        lit(model.tenors).alias("tenor"), "exposure", col("shocks").alias("shock")
    )
    by_tenor = join_on(exposures, scenario, [CURRENCY_COLUMN], nulls_match=True).select(
        CURRENCY_COLUMN, "asset_holding", "scenario", inline(points)
    )
    loss = zero_if_null(model.settings.loss_multiplier * col("exposure") * col("shock"))
    return by_tenor.select(
        CURRENCY_COLUMN,
        "asset_holding",
        "tenor",
        "scenario",
        "exposure",
        "shock",
        loss.alias("loss"),
    )


def compute_confidence_interval(model: HedgeModel, coverage: float = 0.95) -> DataFrame:
    """The bootstrap interval of each currency's percentile loss."""
    level = model.settings.confidence
    outside = (1 - coverage) / 2
    ranks = {
        "p95_ha": lambda count: quantile_rank(count, level),
        "lower_bound": lambda count: least(
            bootstrap_rank(count, level, outside), quantile_rank(count, level)
        ),
        "upper_bound": lambda count: greatest(
            bootstrap_rank(count, level, 1 - outside), quantile_rank(count, level)
        ),
    }
    losses = materialize(
        model.reporting_losses.select(CURRENCY_COLUMN, "losses_ha"), "losses"
    )
    return values_at_ranks(
        losses, [CURRENCY_COLUMN], "losses_ha", ranks
    ).withColumnRenamed("value_count", "scenario_count")


def bootstrap_rank(count: Column, level: float, chance: float) -> Column:
    """The rank that a resampled percentile stays at or below with the given ``chance``. No resampling is needed.

    The k-th smallest of n draws with replacement has rank ceil(n * U), where U follows Beta(k, n - k + 1). Its
    quantile has a closed form for k = n; otherwise it is formula 26.5.22 of Abramowitz and Stegun's handbook.
    """
    a = quantile_rank(count, level)
    b = count - a + 1
    z = NormalDist().inv_cdf(1 - chance)
    bias = (z * z - 3) / 6
    inverse_a = 1 / (2 * a - 1)
    inverse_b = 1 / (2 * b - 1)
    harmonic = 2 / (inverse_a + inverse_b)
    w = z * sqrt(harmonic + bias) / harmonic - (inverse_b - inverse_a) * (
        bias + 5 / 6 - 2 / (3 * harmonic)
    )
    return ceil(
        count * when(b == 1, F.pow(chance, 1 / a)).otherwise(a / (a + b * exp(2 * w)))
    )


def _get_tail_scenarios(model: HedgeModel, level: float, *carried: str) -> DataFrame:
    """Each currency's scenario at ``level``, marked ``is_percentile``, and all worse ones. Ties go by scenario."""
    losses = materialize(
        model.currency_losses.select(
            CURRENCY_COLUMN, "scenario", "losses_ha", *carried
        ),
        "losses",
    )
    tail = upper_tail(losses, [CURRENCY_COLUMN], "losses_ha", "scenario", level)
    return tail.withColumn(
        "is_percentile", col("position") == quantile_rank("group_size", level)
    )
