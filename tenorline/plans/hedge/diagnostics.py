"""Reports on data quality issues that the hedge model silently tolerates. Each expects a single-quarter model."""

from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, size

from tenorline.functions.conditions import all_of, any_of
from tenorline.functions.text import normalize_code, normalize_text
from tenorline.functions.vectors import count_non_null
from tenorline.operators.joins import count_join_rows_per_key
from tenorline.operators.quality import find_fallback_keys, find_unmatched_keys
from tenorline.operators.reshape import union_labelled
from tenorline.plans.feeds.hierarchy import get_current_versions
from tenorline.plans.hedge import scenarios
from tenorline.plans.hedge.exposure import book_key_columns
from tenorline.plans.hedge.gamma import attach_gamma
from tenorline.plans.hedge.losses import aggregate_losses
from tenorline.plans.hedge.model import HedgeModel, join_holdings_to_scenarios
from tenorline.plans.hedge.settings import (
    BOOK_KEY,
    CURRENCY_COLUMN,
    HOLDING_KEY,
    LIABILITY,
    QUARTER_COLUMN,
    GammaMode,
)
from tenorline.runtime.concurrency import run_concurrently


def get_held_currencies(positions: DataFrame) -> DataFrame:
    """Return the distinct normalized currencies in positions or any downstream stage, including null."""
    return positions.select(
        QUARTER_COLUMN, normalize_code(CURRENCY_COLUMN).alias(CURRENCY_COLUMN)
    ).distinct()


def find_currencies_using_fallback(
    model: HedgeModel, held_currencies: DataFrame
) -> DataFrame:
    """Find held currencies that use the fallback currency's shocks or average shocks. Each is resolved independently."""
    shock_coverage, average_shocks = run_concurrently(
        model.spark, lambda: model.shock_coverage, lambda: model.inputs.average_shocks
    )
    coverage_by_table = {
        "rate_shocks": shock_coverage,
        "average_shocks": scenarios.get_covered_currencies(average_shocks),
    }
    fallback = model.settings.fallback_currency
    fallback_keys = {
        name: find_fallback_keys(held_currencies, CURRENCY_COLUMN, coverage, fallback)
        for name, coverage in coverage_by_table.items()
    }
    return union_labelled(fallback_keys, "shock_table").withColumnRenamed(
        "fallback", "fallback_currency"
    )


def missing_tenors(model: HedgeModel, held_currencies: DataFrame) -> DataFrame:
    """For each held currency, find the exposure tenors that have no shocks or a null shock in any scenario."""
    coverage = (
        model.shock_coverage
        if "sound" in model.shock_coverage.columns
        else model.coverage(by_tenor=True)
    )
    tenor_validity = coverage.select(
        col(CURRENCY_COLUMN).alias("shock_currency"), "sound"
    )
    resolved_currencies = scenarios.with_source_currency(
        held_currencies, coverage, model.settings.fallback_currency, "shock_currency"
    )
    missing_tenors = F.filter(
        lit(model.tenors), lambda _, i: ~col("sound")[i].eqNullSafe(True)
    )
    missing_by_currency = resolved_currencies.join(
        tenor_validity, "shock_currency", "left"
    ).select(CURRENCY_COLUMN, missing_tenors.alias("tenors"))
    return missing_by_currency.filter(size("tenors") > 0)


def incomplete_curves(model: HedgeModel) -> DataFrame:
    """Find losses computed from some, but not all, tenors of their curve."""
    expected_tenors = len(model.tenors)
    is_incomplete = col("asset_holding").isNotNull() & ~col("tenor_count").isin(
        0, expected_tenors
    )
    return model.linear_losses.filter(is_incomplete).select(
        *HOLDING_KEY,
        "scenario",
        "tenor_count",
        lit(expected_tenors).cast("bigint").alias("expected_tenors")
    )


def count_incomplete_curves(model: HedgeModel) -> DataFrame:
    """Return the row ``count`` of ``incomplete_curves`` per currency."""
    is_incomplete = ~count_non_null("shocks", len(model.tenors)).isin(
        0, len(model.tenors)
    )
    priced_holdings = model.linear_holdings.dropna(subset=["asset_holding"])
    return count_join_rows_per_key(
        model.linear_shocks.filter(is_incomplete), priced_holdings, [CURRENCY_COLUMN]
    )


def missing_gamma(
    model: HedgeModel, modes: Sequence[GammaMode] = get_args(GammaMode)
) -> DataFrame:
    """Find priced portfolios and currencies that fall back to the default gamma, for each lookup mode."""
    priced_portfolios = (
        model.with_scenarios(model.linear_holdings)
        .select(QUARTER_COLUMN, CURRENCY_COLUMN, "portfolio")
        .distinct()
    )
    unmatched_by_mode = {
        mode: find_unmatched_keys(
            attach_gamma(priced_portfolios, model.gamma_by(mode)),
            "ir_gamma",
            [CURRENCY_COLUMN, "portfolio"],
        )
        for mode in modes
    }
    return union_labelled(unmatched_by_mode, "gamma_mode")


def unvalued_exposure(books: DataFrame) -> DataFrame:
    """Find books whose risk is treated as zero, with flags for the failed lookups and the gross DV01 affected."""
    column_by_flag = {
        "no_portfolio": "portfolio",
        "no_tax_rate": "tax_rate",
        "no_fx_rate": "fx_rate",
        "no_holding": "asset_holding",
    }
    flagged = books.withColumns(
        {flag: col(column).isNull() for flag, column in column_by_flag.items()}
    )
    unvalued = flagged.filter(any_of(map(col, column_by_flag)))
    return unvalued.groupBy(*BOOK_KEY, *column_by_flag).agg(
        F.sum(F.abs("total_dv01")).alias("gross_dv01")
    )


def reconcile_losses(model: HedgeModel) -> DataFrame:
    """For scenarios with no average shock, report the loss omitted from the detail total but included in the reported total.

    Only those scenarios are priced at the detail level.
    """
    shocks_without_average = model.scenario_shocks.filter(col("avg_shocks").isNull())
    detail_losses = model.pricer.scenario_losses(
        join_holdings_to_scenarios(shocks_without_average, model.holdings)
    )
    totals = aggregate_losses(
        detail_losses,
        [CURRENCY_COLUMN],
        count_if(col("asset_holding") == LIABILITY).alias("affected_rows"),
        F.sum("losses_ha").alias("detail_total"),
    )
    return totals.filter(col("affected_rows") > 0).select(
        CURRENCY_COLUMN,
        "scenario",
        "affected_rows",
        col("losses_liab_no_gamma").alias("omitted_loss"),
        "detail_total",
        col("losses_ha").alias("reported_total"),
    )


def find_lookup_key_conflicts(model: HedgeModel) -> DataFrame:
    """Find duplicate keys in the lookup tables, with the number of distinct values for each key."""
    mapping, fx_rates, hierarchy, gamma, shocks, average_shocks = model.inputs.gather(
        "mapping", "fx_rates", "hierarchy", "gamma", "shocks", "average_shocks"
    )
    currency = normalize_code("currency_code").alias("currency")
    # Each DataFrame holds the lookup's key columns followed by its value column.
    lookups = {
        "portfolio_mapping": mapping.select(*book_key_columns(), "portfolio").toDF(
            "key_name", "legal_id", "currency", "portfolio"
        ),
        "fx_rates": fx_rates.select(currency, "bs_rate"),
        "portfolio_hierarchy": get_current_versions(hierarchy).selectExpr(
            "portfolio_norm AS key_name", "tax_rate"
        ),
        "segment_gamma": gamma.select(
            normalize_text("tam_segment_name").alias("key_name"), currency, "ir_gamma"
        ),
        "rate_shocks": scenarios.clean_shocks(
            shocks, model.settings.tenor_places
        ).select("currency", "tenor", "scenario", "shocks"),
        "average_shocks": scenarios.parse_average_shocks(average_shocks).select(
            "currency", "scenario", "avg_shocks"
        ),
    }
    conflicts = union_labelled(
        {name: _find_duplicate_keys(df) for name, df in lookups.items()}, "lookup_name"
    )
    return conflicts.select(
        "lookup_name",
        "key_name",
        "legal_id",
        "currency",
        "tenor",
        "scenario",
        "row_count",
        "value_count",
    )


def _find_duplicate_keys(df: DataFrame) -> DataFrame:
    *keys, value_column = df.columns
    counts = (
        count("*").alias("row_count"),
        count_distinct(value_column).alias("value_count"),
    )
    non_null_key_rows = df.filter(all_of(col(key).isNotNull() for key in keys))
    return non_null_key_rows.groupBy(*keys).agg(*counts).filter(col("row_count") > 1)
