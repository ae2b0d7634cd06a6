"""Compute one rate move per portfolio, currency and tenor from yield curves and asset mixes."""

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat, concat_ws, lit, xxhash64

from tenorline.functions.numbers import zero_if_null
from tenorline.functions.text import default_if_blank, normalize_text
from tenorline.operators.joins import (
    apply_overrides,
    densify,
    skew_join,
    join_with_fallback,
)
from tenorline.operators.reshape import pivot_measures, zero_fill
from tenorline.plans.capital.settings import (
    CREDIT_RATINGS,
    FORECAST_SHIFT_BP,
    RATING_ALIASES,
    RATINGS,
)
from tenorline.runtime.scratch import materialize

SEGMENT_KEY = ("target_currency_name", "liability_segment_name")
CURVE_POINT_KEY = ("currency_code", "curve_name", "tenor")
PORTFOLIO_POINT_KEY = ("portfolio", "currency_code", "tenor")
PROFILE_POINT_KEY = ("profile", "currency_code", "tenor")
MOVE_COLUMNS = tuple(f"move_{rating.lower()}" for rating in RATINGS)
WEIGHT_COLUMNS = tuple(f"weight_{rating.lower()}" for rating in RATINGS)

BP_PER_PERCENT = 100
MOVE_PLACES, WEIGHT_PLACES = 4, 6


def curve_moves(current_curves: DataFrame, opening_curves: DataFrame) -> DataFrame:
    """Compute the move in basis points of each curve point present in both inputs, per ``forecast_date``.

    Join keys must match exactly. Duplicate points produce one row per pair so that conflicts remain visible.
    """
    joined = current_curves.join(
        opening_curves.select(*CURVE_POINT_KEY, col("parcurvevalue").alias("opening")),
        list(CURVE_POINT_KEY),
    )
    move_bp = F.round(
        (col("parcurvevalue") - col("opening")) * BP_PER_PERCENT, MOVE_PLACES
    )
    return joined.select(
        col("reporting_date").alias("forecast_date"),
        *CURVE_POINT_KEY,
        move_bp.alias("market_value_diff"),
    )


def compute_daily_rating_moves(
    current_curves: DataFrame, opening_curves: DataFrame
) -> DataFrame:
    """Compute each rating's minimum move per date, normalized currency and tenor, or null if it has none.

    The minimum move is the lowest current value minus the highest opening value, so aggregating first avoids join
    fan-out on duplicates.
    """
    par_rate = col("parcurvevalue")
    min_current = current_curves.groupBy("reporting_date", *CURVE_POINT_KEY).agg(
        F.min(par_rate).alias("parcurvevalue")
    )
    # Unlike max(x), -min(-x) prefers any number to NaN.
    max_opening = opening_curves.groupBy(*CURVE_POINT_KEY).agg(
        (-F.min(-par_rate)).alias("parcurvevalue")
    )
    moves = _normalize_curve_names(
        curve_moves(min_current, max_opening)
    ).withColumnRenamed("market_value_diff", "move")
    return pivot_measures(
        moves,
        ["forecast_date", "currency_code", "tenor"],
        "curve_name",
        RATINGS,
        {"move": F.min},
    )


def portfolio_segments(hierarchy: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Resolve each portfolio's liability segments.

    Overrides take precedence, followed by the hierarchy, then the currency's risk-free segment.
    """
    segment = default_if_blank("liability_segment_name", _risk_free_segment()).alias(
        "liability_segment_name"
    )
    base_segments = hierarchy.dropna(subset=["target_currency_name"]).select(
        "portfolio", "target_currency_name", segment
    )
    return apply_overrides(
        base_segments, overrides, "portfolio", "liability_segment_name"
    ).distinct()


def build_segment_profiles(segments: DataFrame) -> DataFrame:
    """Compute each portfolio's ``profile``, a 128-bit hash of its set of distinct segments.

    Weights and moves depend only on that set, so they are computed for a few profiles instead of every portfolio.
    """
    hashes = (bit_xor(xxhash64(lit(seed), *SEGMENT_KEY)) for seed in (1, 2))
    digest = concat_ws("_", *map(F.hex, hashes))
    return (
        segments.dropna(subset=["portfolio"])
        .groupBy("portfolio")
        .agg(digest.alias("profile"))
    )


def expand_to_portfolios(profile_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each profile's rows to its portfolios.

    The join is distributed by portfolio to avoid skew, since all portfolios may share one profile.
    """
    materialized = materialize(profile_rows, "per_profile")
    return skew_join(profiles, materialized, ["profile"], spread_by="portfolio").drop(
        "profile"
    )


def profile_weights(
    segments: DataFrame, profiles: DataFrame, asset_mixes: DataFrame
) -> DataFrame:
    """Compute each profile's weight per currency, rating and tenor.

    A segment with no asset mix in the portfolio's currency falls back to that currency's risk-free mix. Identical
    weights from multiple segments are deduplicated.
    """
    mixes = asset_mixes.select(
        normalize_text("liability_segment_name").alias("segment_key"),
        normalize_text("currency_code").alias("currency_key"),
        *CURVE_POINT_KEY,
        F.round("refportvalue", WEIGHT_PLACES).alias("weight"),
    )
    # Repartition by profile before the join fans out, so all downstream aggregations can reuse the partitioning.
    profile_segments = (
        segments.join(profiles, "portfolio")
        .select("profile", *SEGMENT_KEY)
        .distinct()
        .repartition("profile")
    )
    matched = join_with_fallback(
        profile_segments,
        mixes.distinct(),
        primary={
            "segment_key": normalize_text("liability_segment_name"),
            "currency_key": normalize_text("target_currency_name"),
        },
        fallback={"segment_key": normalize_text(_risk_free_segment())},
    )
    weights = _normalize_curve_names(
        matched.select("profile", *CURVE_POINT_KEY, "weight").distinct()
    )
    valid_weights = weights.replace(RATING_ALIASES, subset=["curve_name"]).filter(
        col("curve_name").isin(*RATINGS)
        & col("currency_code").isNotNull()
        & col("tenor").isNotNull()
    )
    return valid_weights.groupBy("profile", *CURVE_POINT_KEY).agg(
        zero_if_null(F.sum("weight")).alias("weight")
    )


def pivot_rating_weights(weights: DataFrame) -> DataFrame:
    """Pivot the weights to one column per rating, filling missing weights with 0."""
    pivoted = pivot_measures(
        weights, PROFILE_POINT_KEY, "curve_name", RATINGS, {"weight": F.sum}
    )
    return zero_fill(pivoted, WEIGHT_COLUMNS)


def join_rating_moves(
    df: DataFrame, moves: DataFrame, dates: Sequence[date | None]
) -> DataFrame:
    """Replicate each row per ``forecast_date`` and join that date's rating moves. Missing moves default to 0."""
    date_array = lit(
        [forecast_date and forecast_date.isoformat() for forecast_date in dates]
    ).cast("array<date>")
    return densify(df, "forecast_date", date_array, moves, ["currency_code", "tenor"])


def blend_moves(df: DataFrame, extra_rate: int) -> DataFrame:
    """Compute ``base`` as the sum of the unweighted government move, the weighted credit moves and ``extra_rate``."""
    weighted_moves = (
        col(f"move_{rating.lower()}") * col(f"weight_{rating.lower()}")
        for rating in CREDIT_RATINGS
    )
    components = {
        "other": lit(extra_rate),
        "rf": col("move_govt"),
        "spread": F.round(reduce(operator.add, weighted_moves), MOVE_PLACES),
        "other_rf": extra_rate + col("move_govt"),
    }
    base = col("other_rf") + col("spread")
    scenario_moves = {
        "base": base,
        "up50": base + FORECAST_SHIFT_BP,
        "dn50": base - FORECAST_SHIFT_BP,
    }
    return (
        df.withColumns(components)
        .withColumns(scenario_moves)
        .drop(*MOVE_COLUMNS, *WEIGHT_COLUMNS)
    )


def _risk_free_segment() -> Column:
    return concat("target_currency_name", lit(" Risk Free"))


def _normalize_curve_names(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: normalize_text(name) for name in ("currency_code", "curve_name")}
    )
