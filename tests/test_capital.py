"""Tests for the capital forecast model and its job stages, using worked examples."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from tenorline.errors import InputError
from tenorline.plans.capital import market
from tenorline.plans.capital.job import STAGES, run_capital_forecast
from tenorline.plans.capital.model import CapitalModel
from tenorline.plans.capital.settings import CapitalSettings
from tenorline.plans.capital.swap_spreads import run_swap_spread_curation
from tenorline.sources.tables import Tables
from tests import builders
from tests.builders import (
    DAY_1,
    DAY_2,
    LATE,
    QUARTER_END,
    RUN_DATE,
    STAMP,
    build_raw_table,
)
from tests.support import get_physical_plan, rows, list_data_files, capture_write_plans


@pytest.fixture
def sources(spark):
    return builders.build_capital_sources(spark)


def build_model(spark, sources, **settings) -> CapitalModel:
    return CapitalModel(
        Tables(spark, sources), QUARTER_END, settings=CapitalSettings(**settings)
    )


@pytest.mark.parametrize(
    ("settings", "at_50", "at_200"),
    [
        ({}, [1, 2, 2, 0, -5, -14], [-12, -24, -24, 0, 60, 168]),
        ({"wing_divisor": "matched"}, [1, 2, 2, 0, -5, -14], [-6, -12, -12, 0, 30, 84]),
        ({"bucket_method": "lag"}, [1, 2, 3, 4, 5, 6], [8, 16, 24, 32, 40, 48]),
    ],
)
def test_sensitivity_grid_matches_worked_example(
    spark, sources, settings, at_50, at_200
):
    cumulative = {2: 1.0, 5: 3.0, 7: 6.0, 10: 10.0, 20: 15.0}
    amounts = [
        ("RF +50bps", 21.0),
        ("RF +100bps", 42.0),
        ("RF +200bps", 84.0),
        ("RF +200bps", 500.0),
    ]
    for bp in (50, 100):
        amounts += [
            (f"Partial RF+{bp}, all tenors up to {tenor}yr", value * bp / 50)
            for tenor, value in cumulative.items()
        ]
    sources["sensitivities"] = builders.sensitivities(spark, amounts * 2)
    grid = rows(
        build_model(spark, sources, **settings).sensitivity_grid.select(
            "tenor", "pos_50", "pos_200", "neg_200"
        )
    )
    assert grid == list(zip([2, 5, 7, 10, 20, 30], at_50, at_200, [0] * 6))


def test_zero_divisor_gives_flat_wing_and_missing_wing_gives_empty_grid(spark, sources):
    amounts = [("RF +50bps", 5.0), ("RF +100bps", 5.0)]
    for wing_amounts, expected in [
        ([("RF +200bps", 9.0)], [(5, 0)]),
        ([("RF -200bps", None)], [(5, 0)]),
        ([], []),
    ]:
        sources["sensitivities"] = builders.sensitivities(spark, amounts + wing_amounts)
        assert (
            rows(
                build_model(spark, sources).sensitivity_grid.select(
                    "pos_100", "pos_200"
                )
            )
            == expected
        )


def test_divisor_within_rounding_error_of_zero_gives_flat_wing(spark, sources):
    amounts = [
        ("Partial RF-50, all tenors up to 5yr", 100.1),
        ("Partial RF-100, all tenors up to 5yr", 1000.7),
    ]
    amounts += [("RF -50bps", 300.3), ("RF -100bps", 300.3), ("RF -200bps", 900.0)]
    sources["sensitivities"] = builders.sensitivities(spark, amounts)
    assert rows(
        build_model(spark, sources).sensitivity_grid.select("tenor", "neg_200")
    ) == [(5, 0), (30, 0)]


def test_blending_avoids_partition_skew_when_portfolios_share_a_profile(spark, sources):
    number_col = explode(sequence(lit(1), lit(4000))).alias("number")
    replicated_df = sources["portfolio_hierarchy"].select("*", number_col)
    sources["portfolio_hierarchy"] = replicated_df.withColumn(
        "portfolio", col("number").cast("string")
    )
    model = build_model(spark, sources)
    for stage_df in model.gather("portfolio_weights", "rating_grid", "blended_moves"):
        partition_sizes = [
            count
            for _, count in stage_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 2 * 4000 / 8


def test_job_scans_each_sensitivity_load_once(spark, small_dir, tmp_path, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    run_capital_forecast(Tables.in_folder(spark, small_dir), str(tmp_path), RUN_DATE)
    assert "".join(plans).count("/sensitivities.parquet") == 2


def test_swap_spreads_prefer_portfolio_quotes_and_flag_missing_data(
    spark, sources, tmp_path
):
    quotes = [
        ("alpha", 2.0, 3.75, 3.0),
        ("ALPHA", 2.0, 3.5, 3.25),
        ("Alpha", 5.0, float("nan"), 3.0),
    ]
    quotes += [
        ("Alpha", 7.0, 3.0, None),
        ("Gone", 2.0, 1.0, 1.5),
        (None, 2.0, 1.0, 1.0),
        ("Alpha", None, 1.0, 1.0),
    ]
    sources["swap_spreads"] = build_raw_table(
        spark, "swap_spreads", "portfolio tenor swap_rate govt_rate", quotes
    )
    common_fields = {
        "currency_code": "cad",
        "curve_name": "Swap",
        "reporting_date": DAY_2,
        "ingestion_ts": LATE,
    }
    swap_curve_df = build_raw_table(
        spark,
        "par_curves",
        "tenor parcurvevalue",
        [(2.0, 4.0), (5.0, 4.0)],
        **common_fields,
    )
    sources["par_curves"] = sources["par_curves"].union(swap_curve_df)
    curated_df = run_swap_spread_curation(
        Tables(spark, sources), str(tmp_path), RUN_DATE
    )
    assert rows(
        curated_df.select("portfolio", "tenor", "swap_spread_bp", "status")
    ) == [
        ("ALPHA", 2, 25, "quoted"),
        ("ALPHA", 5, 75, "from_curve"),
        ("ALPHA", 7, None, "no_rates"),
        ("GONE", 2, -50, "unknown_portfolio"),
    ]


def test_blending_weights_only_credit_moves(spark, sources):
    weights = [
        ("Govt", 0.1),
        ("AA", 0.5),
        ("AA", 0.5),
        ("BIG", 0.125),
        ("bb ", 0.125),
        ("Mortgage", 0.2),
    ]
    points = [(name, QUARTER_END, 3.0) for name in ("Govt", "AA", "BB", "BIG")]
    points += [
        ("Govt", DAY_2, 3.1),
        ("AA", DAY_2, 3.2),
        ("AA", DAY_2, 3.9),
        ("BB", DAY_2, 3.4),
        ("BIG", DAY_2, 0.0),
    ]
    common_fields = {"currency_code": "CAD", "tenor": 5.0}
    sources["par_curves"] = build_raw_table(
        spark,
        "par_curves",
        "curve_name reporting_date parcurvevalue",
        points,
        **common_fields,
    )
    sources["reference_portfolio"] = build_raw_table(
        spark,
        "reference_portfolio",
        "curve_name refportvalue",
        weights,
        liability_segment_name="long_term",
        **common_fields,
    )
    blended_df = build_model(
        spark, sources, extra_rate=3, overrides={"Alpha": "Long Term"}
    ).blended_moves
    assert rows(blended_df) == [("Alpha", "CAD", 5, 3, 10, 20, 13, 33, 83, -17)]


def test_minimum_move_ignores_nan_when_valid_values_exist(spark):
    current_df = builders.build_government_curves(
        spark, [(DAY_1, STAMP, level) for level in (3.5, 4.0, float("nan"))]
    )
    opening_df = builders.build_government_curves(
        spark, [(QUARTER_END, STAMP, level) for level in (2.0, 3.0, float("nan"))]
    )
    assert rows(
        market.compute_daily_rating_moves(current_df, opening_df)
        .select("move_govt")
        .distinct()
    ) == [(50,)]


def test_grid_plan_has_single_shuffle(spark, small_dir):
    plan = get_physical_plan(
        CapitalModel(Tables.in_folder(spark, small_dir), QUARTER_END).grids
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_job_appends_all_stage_tables_with_audit_columns(spark, sources, tmp_path):
    tables = Tables(spark, sources)
    first_run = run_capital_forecast(tables, str(tmp_path), RUN_DATE, load_ts=STAMP)
    second_run = run_capital_forecast(
        tables, str(tmp_path), RUN_DATE, DAY_1.isoformat(), load_ts=LATE
    )
    assert rows(first_run.stages["capital"]) == [
        (
            "Norland",
            "Alpha",
            "Pre-Tax, Pre-MI",
            "Net",
            "OCI",
            "CAD",
            "Par",
            pytest.approx(-80),
        )
    ]
    assert second_run.stages["capital"].first().ir_ec_down == pytest.approx(-84)
    forecast_df = first_run.stages["forecast_sensitivities"].select(
        "scenario", "amount"
    )
    assert dict(forecast_df.dtypes)["amount"] == "decimal(28,15)"
    assert dict(forecast_df.collect()) == pytest.approx(
        {"RF +50bps": Decimal("-45.09375"), "RF -50bps": Decimal(50)}
    )
    for stage in STAGES:
        stored_df = spark.read.parquet(str(tmp_path / stage))
        audit_df = stored_df.select(
            "ingestion_ts", "reporting_date", "run_date", "forecast_date"
        ).distinct()
        assert rows(audit_df) == [
            (STAMP, QUARTER_END, RUN_DATE, DAY_2),
            (LATE, QUARTER_END, RUN_DATE, DAY_1),
        ]


@pytest.mark.parametrize(
    ("change", "forecast_date", "message"),
    [
        (
            lambda shocks_df: shocks_df.limit(0),
            None,
            "No rows in the input.* capital_shocks",
        ),
        (
            lambda shocks_df: shocks_df.drop("is_urr"),
            None,
            "capital_shocks lacks the column.* is_urr",
        ),
        (
            lambda shocks_df: shocks_df,
            "11/05/2026",
            "forecast date must be given as YYYY-MM-DD",
        ),
        (
            lambda shocks_df: shocks_df,
            "2026-05-10",
            "No rows in the input.* current_curves",
        ),
    ],
)
def test_invalid_inputs_fail_job_before_writing(
    spark, sources, tmp_path, change, forecast_date, message
):
    sources["capital_shocks"] = change(sources["capital_shocks"])
    with pytest.raises(InputError, match=message):
        run_capital_forecast(
            Tables(spark, sources), str(tmp_path), RUN_DATE, forecast_date
        )
    assert not list_data_files(tmp_path)


def test_resumed_forecast_ignores_later_loads_and_rejects_changed_settings(
    spark, sources, tmp_path
):
    def run_forecast(**options):
        return run_capital_forecast(
            Tables(spark, sources), str(tmp_path), RUN_DATE, load_ts=STAMP, **options
        )

    run_forecast(last_stage="curve_moves")
    later_curves_df = builders.build_government_curves(
        spark, [(DAY_2, LATE + timedelta(hours=1), 9.0)]
    )
    sources["par_curves"] = sources["par_curves"].union(later_curves_df)
    with pytest.raises(InputError, match="started with {'extra_rate': 0}"):
        run_forecast(settings=CapitalSettings(extra_rate=5))
    assert run_forecast().stages["capital"].first().ir_ec_down == pytest.approx(-80)


@pytest.mark.parametrize(
    "settings",
    [{"extra_rate": 1.5}, {"bucket_method": "last"}, {"boundary": "periodic"}],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(InputError):
        CapitalSettings(**settings)
