"""Builders for the small synthetic raw tables used in tests."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tenorline.operators.reshape import literal_table
from tenorline.sources.schemas import SCHEMAS, to_ddl

RUN_DATE = date(2026, 5, 11)
QUARTER_END = date(2026, 3, 31)
EXTRACT_DATE = date(2026, 4, 1)
DAY_1, DAY_2 = date(2026, 5, 8), date(2026, 5, 11)
EARLY = datetime(2026, 4, 2, 8)
STAMP = datetime(2026, 4, 10, 9, 30, 0, 123456)
LATE = datetime(2026, 5, 12, 7)

_DEFAULTS = {
    "ingestion_ts": STAMP,
    "inception_date": EXTRACT_DATE,
    "reporting_date": QUARTER_END,
    "effective_date": QUARTER_END,
    "rate_date": QUARTER_END,
}


def build_raw_table(
    spark: SparkSession, table: str, columns: str, rows: Iterable[Sequence], **constants
) -> DataFrame:
    """Build a raw table from values for ``columns``, filling the rest with ``constants``, default dates or null."""
    column_names = columns.split()
    schema = SCHEMAS[table] | {
        name: "double" for name in column_names if name not in SCHEMAS[table]
    }
    records = [
        _DEFAULTS | constants | dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return literal_table(
        spark,
        [[record.get(name) for name in schema] for record in records],
        to_ddl(schema),
    )


def build_hedge_sources(spark: SparkSession) -> dict[str, DataFrame]:
    """Build six positions under twenty scenarios. CHF and JPY have no shocks of their own, and JPY has no FX rate."""
    scenarios = range(1, 21)
    positions = [
        ("fixed_income", "GH_02", 1, " usd ", 10.0, 20.0),
        ("derivatives", "GH_02", 1, "USD", -2.0, None),
        ("liabilities", "GH_01", 1, "USD", -4.0, -8.0),
        ("fixed_income", "MB_01", 2, "CAD", 4.0, 4.0),
        ("fixed_income", "GH_09", 3, "CHF", 2.0, 2.0),
        ("fixed_income", "GH_14", 4, "JPY", 100.0, 100.0),
    ]
    mapping = [
        (*position[1:4], "Beta" if position[2] == 2 else "Alpha")
        for position in positions
    ]
    hierarchy = [
        ("ALPHA", "North", 0.25, 20260331),
        ("Alpha", "North", 0.0, 20251231),
        ("Beta", "South", 0.5, 20260331),
    ]
    shocks = [
        (currency, tenor, s, shock)
        for s in scenarios
        for currency, tenor, shock in [
            ("USD", 1.0, (s - 10) / 8),
            ("USD", 2.0, (s - 10) / 16),
            ("CAD", 1.0, s / 16),
            ("CAD", 2.0, s / 16),
        ]
    ]
    table_specs = {
        "dv01_positions": (
            "feed program_code legal_id security_currency dv01_12m dv01_24m",
            positions,
        ),
        "portfolio_mapping": (
            "program_code legal_id security_currency portfolio",
            mapping,
        ),
        "portfolio_hierarchy": (
            "portfolio tam_segment_name tax_rate reporting_date_key",
            hierarchy,
        ),
        "fx_rates": ("currency_code bs_rate", [("USD", 1.25), ("CHF", 1.5)]),
        "rate_shocks": ("currency tenor scenario shocks", shocks),
        "average_shocks": (
            "currency scenario avg_shocks",
            [("USD", f" {s:03d}", (s - 10) / 4) for s in scenarios],
        ),
        "segment_gamma": (
            "tam_segment_name currency_code ir_gamma",
            [("north", "USD", 8.0), ("alpha", "USD", 16.0)],
        ),
    }
    return {
        name: build_raw_table(spark, name, *spec) for name, spec in table_specs.items()
    }


def build_government_curves(
    spark: SparkSession, loads: Iterable[tuple[date, datetime, float]]
) -> DataFrame:
    """Build a flat CAD government curve for each (reporting date, ingestion timestamp, rate) tuple."""
    rows = [(*load, float(tenor)) for load in loads for tenor in (2, 5, 7, 10, 20, 30)]
    columns = "reporting_date ingestion_ts parcurvevalue tenor"
    return build_raw_table(
        spark, "par_curves", columns, rows, currency_code="CAD", curve_name="Govt"
    )


def sensitivities(
    spark: SparkSession, amounts: Iterable[tuple[str, float | None]]
) -> DataFrame:
    """Build best-estimate sensitivities for portfolio Alpha from (scenario name, amount) pairs."""
    constants = {
        "portfolio": "Alpha",
        "country_name": "Norland",
        "tax_indicator_name": "Pre-Tax, Pre-MI",
        "balance_sheet_component_name": "Net Impact",
        "ifrs_earnings_component_name": "P&L",
        "source_file": "rates part 1.csv",
    }
    return build_raw_table(
        spark, "sensitivities", "scenario_name amount", amounts, **constants
    )


def build_capital_sources(spark: SparkSession) -> dict[str, DataFrame]:
    """Build one portfolio with the grid 240, 110, 52.5, 0, -47.5, -90, -160. Rates rise by 25 bp on day 2."""
    # The 200 bp amounts invert the wing formula, so the grid endpoints are exactly 240 and -160.
    amount_by_shift = {
        -200: 240 * 115 / 225,
        -100: 110.0,
        -50: 52.5,
        50: -47.5,
        100: -90.0,
        200: -160 * 85 / 175,
    }
    members = [
        ("portfolio", 11, "Alpha", None),
        ("risk_type", 3, "Interest Rate Risk", None),
    ]
    members += [
        ("date", key, None, day)
        for key, day in [(1, QUARTER_END), (2, DAY_1), (3, DAY_2)]
    ]
    ignored_stresses = [("FC", True, 999.0), ("FC", None, 999.0), ("fc", False, 999.0)]
    stresses = [("FC", False, -180.0), ("FC", False, 20.0), *ignored_stresses]
    table_specs = {
        "portfolio_hierarchy": (
            "portfolio target_currency_name product_type_name",
            [("Alpha", "CAD", "Par")],
        ),
        "reference_portfolio": (
            "liability_segment_name currency_code curve_name tenor refportvalue",
            [("CAD Risk Free", "CAD", "Govt", 30.0, 1.0)],
        ),
        "capital_shocks": (
            "currency scenario is_urr shocks_bps",
            [("CAD", *stress) for stress in stresses],
        ),
        "swap_spreads": (
            "portfolio tenor swap_rate govt_rate",
            [("Alpha", 2.0, 3.5, 3.25)],
        ),
        "dim_members": ("dim_name member_key member_name member_date", members),
    }
    return {
        name: build_raw_table(spark, name, *spec) for name, spec in table_specs.items()
    } | {
        "sensitivities": sensitivities(
            spark,
            [(f"RF {bp:+d}bps", amount) for bp, amount in amount_by_shift.items()],
        ),
        "par_curves": build_government_curves(
            spark, [(QUARTER_END, EARLY, 3.0), (DAY_1, STAMP, 3.0), (DAY_2, LATE, 3.25)]
        ),
    }


def build_edge_case_sources(spark: SparkSession) -> dict[str, DataFrame]:
    """Build random books, shocks and sensitivities with every kind of data gap that a fitted model must handle.

    CAD lacks 30-year shocks, EUR's are constant, GBP has three scenarios, and CHF and null use fallback shocks.
    """
    rng = np.random.default_rng(11)
    tenor_years = (2.0, 5.0, 10.0, 20.0, 30.0)
    currencies = ("USD", "CAD", "EUR", "GBP", "CHF", None)
    books = [
        (program, 1, currency)
        for program in ("GH_01", "GH_02", "XX_99")
        for currency in currencies
    ]
    positions = [
        ("derivatives", *book, *rng.normal(0, 100, 5).tolist()) for book in books
    ]
    mapping = [
        (*book, name)
        for book, name in zip(books, cycle(["Alpha", "alpha", "Beta", None, "ALPHA"]))
    ]
    shocks = [
        (currency, tenor, scenario, 0.1 if currency == "EUR" else rng.normal())
        for currency, scenarios in {
            "USD": range(-9, 40),
            "CAD": range(40),
            "EUR": range(9),
            "GBP": range(3),
        }.items()
        for scenario in scenarios
        for tenor in tenor_years
        if (currency, tenor) != ("CAD", 30)
    ]
    shocks += [
        *shocks[:7],
        (" usd", 5.0000001, 3, -4.0),
        ("USD", 2.0, 77, 1.0),
        ("USD", 5.0, 77, None),
    ]
    shocks += [(None, 2.0, 1, 9.0), ("USD", None, 1, 9.0), ("USD", 2.0, None, 9.0)]
    tenor_columns = " ".join(f"dv01_{12 * tenor:.0f}m" for tenor in tenor_years)
    table_specs = {
        "dv01_positions": (
            f"feed program_code legal_id security_currency {tenor_columns}",
            positions,
        ),
        "portfolio_mapping": (
            "program_code legal_id security_currency portfolio",
            mapping,
        ),
        "fx_rates": (
            "currency_code bs_rate",
            [(currency, 1.5) for currency in currencies],
        ),
        "rate_shocks": ("currency tenor scenario shocks", shocks),
        "portfolio_hierarchy": (
            "portfolio tam_segment_name tax_rate target_currency_name product_type_name",
            [
                ("Alpha", "North", 0.25, "CAD", product)
                for product in ("Par", "Par", "Non-par", None)
            ],
        ),
    }
    amount_by_shift = {
        -200: 1e5,
        -100: -1.2e5,
        -50: None,
        50: -99_000.0,
        100: -99_000.0,
        200: float("nan"),
    }
    sensitivities_df = sensitivities(
        spark,
        [(f"RF {bp:+d}bps", amount) for bp, amount in amount_by_shift.items()] * 2,
    )
    overrides = {
        name: build_raw_table(spark, name, *spec) for name, spec in table_specs.items()
    }
    return (
        build_capital_sources(spark)
        | build_hedge_sources(spark)
        | overrides
        | {"sensitivities": sensitivities_df}
    )


def write_tables(sources: dict[str, DataFrame], output_dir: Path) -> str:
    """Write each raw table to a Parquet file in ``output_dir`` and return the directory path."""
    for name, df in sources.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)
