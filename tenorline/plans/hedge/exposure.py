"""Transformation of positions into after-tax exposure curves in the reporting currency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc_nulls_last, when

from tenorline.functions.conditions import translate
from tenorline.functions.numbers import find_rounded_index, zero_if_null
from tenorline.functions.text import normalize_code, normalize_text
from tenorline.functions.vectors import pivot_to_vector
from tenorline.operators.joins import lookup
from tenorline.operators.reshape import tenor_columns, unpivot_tenors, zero_fill
from tenorline.operators.selection import deduplicate_by_key, smallest_per_key
from tenorline.plans.hedge.settings import (
    BOOK_KEY,
    CURRENCY_COLUMN,
    HOLDING_KEY,
    QUARTER_COLUMN,
    HedgeSettings,
)


def book_key_columns() -> list[Column]:
    """Return the book key columns with normalized program and currency codes."""
    return [
        normalize_code("program_code").alias("program_code"),
        col("legal_id"),
        normalize_code(CURRENCY_COLUMN).alias(CURRENCY_COLUMN),
    ]


def unpivot_dv01(positions: DataFrame) -> DataFrame:
    """Unpivot DV01 to one row per position and tenor, preserving nulls."""
    id_columns = ["feed", "asset_type", *BOOK_KEY]
    normalized = positions.select(
        "feed", "asset_type", *book_key_columns(), *tenor_columns(positions.columns)
    )
    return unpivot_tenors(normalized, id_columns, "dv01").select(
        *id_columns, "tenor", "dv01"
    )


def book_totals(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum positions by ``keys`` and book, keeping one column per tenor and treating nulls as 0."""
    totals = (
        zero_if_null(F.sum(name)).alias(name)
        for name in tenor_columns(positions.columns)
    )
    return positions.groupBy(*keys, *book_key_columns()).agg(*totals)


def total_dv01(positions: DataFrame) -> DataFrame:
    """Compute DV01 per book and tenor. Aggregates first to avoid unpivoting individual positions."""
    totals = unpivot_tenors(
        book_totals(positions, [QUARTER_COLUMN]),
        [QUARTER_COLUMN, *BOOK_KEY],
        "total_dv01",
    )
    return totals.select(QUARTER_COLUMN, *BOOK_KEY, "tenor", "total_dv01")


def attach_portfolio_tax(
    books: DataFrame, mapping: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Add each book's ``portfolio`` and the ``tax_rate`` from that portfolio's latest version."""
    portfolios = smallest_per_key(
        mapping.select(*book_key_columns(), "portfolio"), "portfolio"
    )
    versions = hierarchy.select(
        normalize_text("portfolio").alias("portfolio_key"),
        "reporting_date_key",
        "tax_rate",
    )
    latest_versions = deduplicate_by_key(
        versions,
        ["portfolio_key"],
        [desc_nulls_last("reporting_date_key"), asc_nulls_last("tax_rate")],
    )
    books_with_portfolio = lookup(books, portfolios, BOOK_KEY, "portfolio mapping")
    return lookup(
        books_with_portfolio,
        latest_versions.drop("reporting_date_key"),
        {"portfolio_key": normalize_text("portfolio")},
        "tax rate",
    )


def attach_fx(books: DataFrame, fx_rates: DataFrame, base_currency: str) -> DataFrame:
    """Add the closing ``fx_rate``. A missing rate defaults to 1 for the base currency and stays null otherwise."""
    rates = fx_rates.select(
        QUARTER_COLUMN,
        normalize_code("currency_code").alias(CURRENCY_COLUMN),
        col("bs_rate").alias("fx_rate"),
    )
    books_with_fx = lookup(
        books,
        smallest_per_key(rates, "fx_rate"),
        [QUARTER_COLUMN, CURRENCY_COLUMN],
        "FX rate",
    )
    return fill_base_fx_rate(books_with_fx, base_currency)


def fill_base_fx_rate(df: DataFrame, base_currency: str) -> DataFrame:
    """Default ``fx_rate`` to 1 for the base currency, which rate tables do not list."""
    return df.withColumn(
        "fx_rate", coalesce("fx_rate", when(col(CURRENCY_COLUMN) == base_currency, 1.0))
    )


def enrich_books(
    books: DataFrame,
    mapping: DataFrame,
    hierarchy: DataFrame,
    fx_rates: DataFrame,
    settings: HedgeSettings,
) -> DataFrame:
    """Add holding class, portfolio, tax rate and FX rate, leaving nulls where a lookup has no match."""
    holding_class = translate("program_code", settings.holdings)
    books_with_tax = attach_portfolio_tax(
        books.withColumn("asset_holding", holding_class), mapping, hierarchy
    )
    return attach_fx(books_with_tax, fx_rates, settings.base_currency)


def partial_dv01(enriched_books: DataFrame) -> DataFrame:
    """Compute after-tax DV01 in the reporting currency.

    Nulls are filled with 0 only after multiplying, so any missing factor results in zero exposure.
    """
    exposure = col("total_dv01") * col("fx_rate") * (1 - col("tax_rate"))
    numeric_columns = ["total_dv01", "fx_rate", "tax_rate", "sum_partial_dv01"]
    exposures = zero_fill(
        enriched_books.withColumn("sum_partial_dv01", exposure), numeric_columns
    )
    return exposures.select(
        QUARTER_COLUMN,
        *BOOK_KEY,
        "tenor",
        "asset_holding",
        "portfolio",
        *numeric_columns
    )


def tenor_index(tenor_months: Sequence[int], decimal_places: int) -> Column:
    """Return the curve index of the row's ``tenor`` (in years), or null if no position has that tenor."""
    return find_rounded_index(
        "tenor", [months / 12 for months in tenor_months], decimal_places
    )


def exposure_curves(
    exposures: DataFrame, tenor_months: Sequence[int], decimal_places: int
) -> DataFrame:
    """Aggregate to one row per holding, with an ``exposure`` array indexed by tenor and the ``gross_exposure``."""
    curve = pivot_to_vector("sum", "slot", "sum_partial_dv01", len(tenor_months))
    indexed = exposures.withColumn("slot", tenor_index(tenor_months, decimal_places))
    gross_exposure = F.sum(F.abs("sum_partial_dv01"))
    return indexed.groupBy(QUARTER_COLUMN, *HOLDING_KEY).agg(
        curve.alias("exposure"), gross_exposure.alias("gross_exposure")
    )
