"""Tests that check reports against hand-calculated results and reconcile them with each other."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tenorline.plans.capital import queries as capital
from tenorline.plans.feeds import queries as feeds
from tenorline.plans.hedge import queries as hedge
from tenorline.plans.hedge.settings import CURRENCY_COLUMN
from tenorline.runtime.concurrency import run_concurrently
from tests import builders
from tests.builders import (
    DAY_1,
    DAY_2,
    EARLY,
    LATE,
    QUARTER_END,
    STAMP,
    build_raw_table,
    write_tables,
)
from tests.support import rows


def sum_by_currency(df, column) -> dict:
    return dict(df.groupBy(CURRENCY_COLUMN).agg(F.sum(column)).collect())


def test_contributions_and_tenor_attribution_reconcile_with_tail_losses(
    spark, small_dir
):
    reports = (
        hedge.loss_tail_profile,
        hedge.tail_contributions,
        hedge.tenor_attribution,
        hedge.reporting_losses,
    )
    profile, contributions, tenors, losses = run_concurrently(
        spark, *(lambda fn=fn: fn(spark, small_dir) for fn in reports)
    )
    tail = profile.filter("level_permille = 950")
    expected_p95 = pytest.approx(sum_by_currency(tail, "loss"))
    assert sum_by_currency(contributions, "p95_contribution") == expected_p95
    assert sum_by_currency(contributions, "shortfall_contribution") == pytest.approx(
        sum_by_currency(tail, "expected_shortfall")
    )
    gamma = {
        (row[CURRENCY_COLUMN], row.scenario): row.losses_liab_with_gamma
        for row in losses.collect()
    }
    linear_losses = tenors.groupBy(CURRENCY_COLUMN, "scenario").sum("loss").collect()
    assert {
        currency: loss + gamma[currency, scenario]
        for currency, scenario, loss in linear_losses
    } == expected_p95


def test_realised_loss_equals_exposure_times_government_rate_change(spark, tmp_path):
    curves = builders.build_government_curves(
        spark, [(QUARTER_END, EARLY, 3.0), (DAY_1, STAMP, 3.25), (DAY_2, LATE, 5.5)]
    )
    data_dir = write_tables(
        builders.build_hedge_sources(spark) | {"par_curves": curves}, tmp_path
    )
    # The CAD book has an after-tax DV01 of 2 at two years, the only tenor it shares with the curves.
    realised = rows(hedge.hedge_backtest(spark, data_dir))
    assert realised == [
        (DAY_1, "CAD", 1, 50, 475, False),
        (DAY_2, "CAD", 1, 500, 475, True),
    ]


def test_hedge_at_risk_walk_updates_one_input_per_step(spark, tmp_path):
    opening_date = date(2025, 12, 31)
    sources = builders.build_hedge_sources(spark)
    dates = dict.fromkeys(
        ["rate_date", "effective_date", "reporting_date"], opening_date
    )
    prior_quarter_inputs = {
        "dv01_positions": (
            "feed program_code legal_id security_currency dv01_12m dv01_24m",
            [
                ("liabilities", "GH_01", 1, "USD", 8.0, None),
                ("liabilities", "GH_01", 9, None, 1.0, None),
            ],
        ),
        "fx_rates": ("currency_code bs_rate", [("USD", 1.0)]),
        "rate_shocks": ("currency tenor scenario shocks", [("USD", 1.0, 1, 1.0)]),
        "average_shocks": ("currency scenario avg_shocks", [("USD", "1", 2.0)]),
        "segment_gamma": (
            "tam_segment_name currency_code ir_gamma",
            [("north", "USD", 1.0)],
        ),
    }
    for name, spec in prior_quarter_inputs.items():
        late_load = build_raw_table(
            spark,
            name,
            *spec,
            **dates,
            inception_date=date(2026, 1, 1),
            ingestion_ts=LATE
        )
        sources[name] = sources[name].unionByName(late_load)
    data_dir = write_tables(sources, tmp_path)
    walk_df = hedge.hedge_at_risk_walk(spark, data_dir)
    # CAD falls back to the single USD scenario until the last step. CHF has an FX rate only in the new quarter.
    assert rows(walk_df.drop("p95_closing")) == [
        (None, 0, None, None, None),
        ("CAD", None, 200, 200, 200),
        ("CHF", None, 0, 225, 225),
        ("JPY", None, 0, 0, 0),
        ("USD", 600 + 2, 300 + 2, 375 + 2, 375 + 16),
    ]
    quarters = (
        hedge.hedge_at_risk_by_quarter(spark, data_dir)
        .groupBy(CURRENCY_COLUMN)
        .pivot("quarter_end")
        .min("p95_ha")
    )
    assert rows(walk_df.select(CURRENCY_COLUMN, "p95_opening", "p95_closing")) == rows(
        quarters
    )


def test_scenario_labels_are_parsed_into_attributes(spark, tmp_path):
    amounts = builders.sensitivities(
        spark, [("Partial RF-50, all tenors up to 7yr", 1.0), ("RF +200bps", 2.0)]
    )
    data_dir = write_tables(
        builders.build_capital_sources(spark) | {"sensitivities": amounts}, tmp_path
    )
    attributes = capital.scenario_attributes(spark, data_dir).select(
        "scenario_type", "bp", "tenor", "amount"
    )
    assert rows(attributes) == [("PARTIAL", -50, 7, 1), ("RF", 200, 30, 2)]


def test_hierarchy_history_merges_consecutive_unchanged_versions(spark, tmp_path):
    versions = [
        ("a", 1, 0.2),
        ("A ", 2, 0.2),
        ("A", 3, 0.4),
        ("A", 3, 0.3),
        ("A", 4, 0.2),
        ("A", None, 0.9),
    ]
    hierarchy = build_raw_table(
        spark, "portfolio_hierarchy", "portfolio reporting_date_key tax_rate", versions
    )
    periods = feeds.hierarchy_history(
        spark, write_tables({"portfolio_hierarchy": hierarchy}, tmp_path)
    )
    tax_rates = periods.select("valid_from_key", "valid_to_key", "tax_rate")
    assert rows(tax_rates) == [(1, 3, 0.2), (3, 4, 0.3), (4, None, 0.2)]


def test_curve_corrections_include_only_changed_points_on_reloaded_days(
    spark, tmp_path
):
    points = [
        (DAY_1, STAMP, 2.0, 3.0),
        (DAY_1, STAMP, 5.0, 3.0),
        (DAY_1, STAMP, 7.0, 3.0),
    ]
    points += [
        (DAY_1, LATE, 2.0, 3.0),
        (DAY_1, LATE, 5.0, 3.5),
        (DAY_2, LATE, 2.0, 4.0),
    ]
    curves = build_raw_table(
        spark, "par_curves", "reporting_date ingestion_ts tenor parcurvevalue", points
    )
    corrections = feeds.curve_corrections(
        spark, write_tables({"par_curves": curves}, tmp_path)
    )
    assert rows(corrections.select("tenor", "known_value", "corrected_value")) == [
        (5, 3, 3.5),
        (7, 3, None),
    ]
