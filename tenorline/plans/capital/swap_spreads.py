"""Curate swap spreads (swap rate minus government rate) for each portfolio."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    struct,
    when,
)

from tenorline.functions.conditions import classify
from tenorline.functions.numbers import is_finite
from tenorline.functions.text import normalize_code, normalize_text
from tenorline.operators.quality import require_non_empty
from tenorline.operators.reshape import pivot_values, union_feeds
from tenorline.operators.selection import deduplicate_by_key
from tenorline.plans.capital.market import BP_PER_PERCENT, MOVE_PLACES
from tenorline.plans.capital.settings import GOVERNMENT
from tenorline.runtime.concurrency import run_concurrently
from tenorline.sources.loads import get_latest_load, latest_period
from tenorline.sources.outputs import Audit, Outputs, StageStore
from tenorline.sources.tables import Tables

SWAP = "SWAP"


def curate_swap_spreads(
    quotes: DataFrame, curves: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return the swap rate, government rate and spread in basis points per normalised portfolio and tenor.

    ``status`` is ``quoted`` when the portfolio has a quote with both rates (the smallest pair is used),
    ``from_curve`` when falling back to its currency's ``curves``, and ``no_rates`` when neither is available. Quotes
    for portfolios missing from the hierarchy are ``unknown_portfolio``. A portfolio with no tenors still gets one row.
    """
    portfolios = _get_current_portfolios(hierarchy)
    rate_pair = struct("swap_rate", "govt_rate")
    has_both_rates = is_finite("swap_rate") & is_finite("govt_rate")
    quoted_rates = quotes.filter(
        col("portfolio").isNotNull() & is_finite("tenor")
    ).select(
        normalize_text("portfolio").alias("portfolio"),
        "tenor",
        when(has_both_rates, rate_pair).alias("own"),
    )
    curve_rates = portfolios.join(
        _get_curve_rates(curves).filter(has_both_rates), "currency_code"
    )
    candidates = union_feeds(
        [
            quoted_rates,
            curve_rates.select("portfolio", "tenor", rate_pair.alias("market")),
        ]
    )
    min_rates = candidates.groupBy("portfolio", "tenor").agg(
        F.min("own").alias("own"), F.min("market").alias("market")
    )
    cases = {
        "known IS NULL": "unknown_portfolio",
        "own IS NOT NULL": "quoted",
        "market IS NOT NULL": "from_curve",
    }
    rates = coalesce("own", "market")
    return (
        portfolios.withColumn("known", lit(True))
        .join(min_rates, "portfolio", "full")
        .select(
            *portfolios.columns,
            "tenor",
            rates["swap_rate"].alias("swap_rate"),
            rates["govt_rate"].alias("govt_rate"),
            F.round(
                (rates["swap_rate"] - rates["govt_rate"]) * BP_PER_PERCENT, MOVE_PLACES
            ).alias("swap_spread_bp"),
            classify(
                ((expr(case), status) for case, status in cases.items()),
                default="no_rates",
            ).alias("status"),
        )
    )


def run_swap_spread_curation(
    tables: Tables,
    output: str | Outputs,
    run_date: date | str,
    *,
    load_ts: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Curate the latest ``swap_spreads`` load, append the result to that table in ``output``, and return it."""
    audit = Audit.for_run(run_date, load_ts=load_ts)
    quotes, curves, hierarchy = run_concurrently(
        tables.spark,
        lambda: get_latest_load(tables.read("swap_spreads")),
        lambda: latest_period(tables.read("par_curves"), "reporting_date"),
        lambda: get_latest_load(tables.read("portfolio_hierarchy")),
    )
    require_non_empty({"swap_spreads": quotes, "portfolio_hierarchy": hierarchy})
    store = StageStore(tables.spark, output, audit, database)
    return store.keep(
        "swap_spreads", lambda: curate_swap_spreads(quotes, curves, hierarchy)
    ).drop(*audit.columns())


def _get_curve_rates(curves: DataFrame) -> DataFrame:
    """Return the minimum swap and government rates per currency and tenor."""
    points = curves.filter(is_finite("parcurvevalue") & is_finite("tenor")).withColumns(
        {
            "currency_code": normalize_code("currency_code"),
            "curve_name": normalize_text("curve_name"),
        }
    )
    pivot_columns = {"swap_rate": SWAP, "govt_rate": GOVERNMENT}
    return pivot_values(
        points,
        ["currency_code", "tenor"],
        "curve_name",
        pivot_columns,
        "parcurvevalue",
        F.min,
    )


def _get_current_portfolios(hierarchy: DataFrame) -> DataFrame:
    attributes = {
        "currency_code": normalize_code("target_currency_name"),
        "tam_segment_name": col("tam_segment_name"),
        "product_type": col("product_type_name"),
    }
    valid_rows = hierarchy.dropna(subset=["portfolio"])
    versions = valid_rows.withColumns(
        {"portfolio": normalize_text("portfolio"), **attributes}
    )
    order_by = [desc_nulls_last("reporting_date_key"), *map(asc_nulls_last, attributes)]
    return deduplicate_by_key(versions, ["portfolio"], order_by).select(
        "portfolio", *attributes
    )
