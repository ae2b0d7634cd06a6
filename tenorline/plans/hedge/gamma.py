"""Second-order rate sensitivity per portfolio."""

from pyspark.sql import DataFrame

from tenorline.functions.text import normalize_code, normalize_text
from tenorline.operators.joins import propagate_to_children, lookup
from tenorline.operators.selection import smallest_per_key
from tenorline.plans.hedge.settings import CURRENCY_COLUMN, QUARTER_COLUMN


def get_segment_gamma(
    gamma: DataFrame, hierarchy: DataFrame, by_currency: bool = True
) -> DataFrame:
    """Propagate segment gamma to portfolios without splitting it, using every version of each portfolio."""
    segment_portfolios = hierarchy.dropna(subset=["portfolio"]).select(
        normalize_text("tam_segment_name").alias("segment"),
        normalize_text("portfolio").alias("portfolio"),
    )
    return propagate_to_children(
        _prepare_gamma_keys(gamma, "segment", by_currency),
        segment_portfolios,
        "segment",
        "portfolio",
        "ir_gamma",
    )


def get_direct_gamma(gamma: DataFrame, by_currency: bool = True) -> DataFrame:
    """Return gamma per portfolio from a table whose segment column holds portfolio names."""
    return smallest_per_key(
        _prepare_gamma_keys(gamma, "portfolio", by_currency), "ir_gamma"
    )


def attach_gamma(holdings: DataFrame, portfolio_gamma: DataFrame) -> DataFrame:
    """Look up ``ir_gamma`` for each holding, leaving it null for unmatched portfolios."""
    join_keys = {
        QUARTER_COLUMN: QUARTER_COLUMN,
        "portfolio": normalize_text("portfolio"),
    }
    if "currency_code" in portfolio_gamma.columns:
        join_keys["currency_code"] = CURRENCY_COLUMN
    return lookup(holdings, portfolio_gamma, join_keys, "gamma")


def _prepare_gamma_keys(
    gamma: DataFrame, key_column: str, by_currency: bool
) -> DataFrame:
    keys = {key_column: normalize_text("tam_segment_name")}
    if by_currency:
        keys["currency_code"] = normalize_code("currency_code")
    return (
        gamma.withColumns(keys)
        .select(QUARTER_COLUMN, *keys, "ir_gamma")
        .dropna(subset=list(keys))
    )
