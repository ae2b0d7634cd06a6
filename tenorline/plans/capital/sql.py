"""DuckDB reference SQL that defines the expected results of the capital queries."""

from tenorline.plans.defaults import KNOWLEDGE_CUTOFF
from tenorline.plans.sql import (
    QUARTER_END,
    clean_code_sql,
    round_half_up_sql,
    latest_load_sql,
    latest_period_sql,
    normalize_text_sql,
    null_safe_equals_sql,
)

_SERIES_KEY = "country_name, portfolio, currency_code, product_type"
_REPORTING_KEY = (
    "country_name, portfolio, tax_indicator_name, balance_sheet_component_name, ifrs_earnings_component_name, "
    "currency_code, product_type"
)
_GROUP_KEY = f"{_REPORTING_KEY}, forecast_type, model_input"
_RATINGS = ("govt", "aaa", "aa", "a", "bbb", "bb")
_GRID_COLUMNS = ("neg_200", "neg_100", "neg_50", "base", "pos_50", "pos_100", "pos_200")


def _curvatures(not_a_knot: bool = False) -> str:
    """Build a SQL list of the spline's second derivatives at the seven knots.

    The knots are symmetric, so the five continuity equations split into three for the even part of the values and
    two for the odd part, which are solved by substitution. Interval widths are in units of 50 bp.
    """
    widths = (2, 1, 1, 1, 1, 2)
    slopes = [
        f"({right} - {left}) / {width}"
        for left, right, width in zip(_GRID_COLUMNS, _GRID_COLUMNS[1:], widths)
    ]
    r1, r2, r3, r4, r5 = (
        f"(6 * ({right} - {left}) / 2500)" for left, right in zip(slopes, slopes[1:])
    )
    # Substituting the boundary condition reduces the outermost equation to a * M(100) + b * M(50) = r.
    a, b = (12, -3) if not_a_knot else (6, 1)
    even_50 = f"(({r4} + {r2}) / 2 - {r3} / 4 - ({r5} + {r1}) / 2 / {a}) / (3.5 - ({b}) / {a})"
    odd_50 = f"(({r4} - {r2}) / 2 - ({r5} - {r1}) / 2 / {a}) / (4 - ({b}) / {a})"
    sides = []
    for sign, outer_rhs in (("-", r1), ("+", r5)):
        curvature_50 = f"({even_50} {sign} {odd_50})"
        curvature_100 = f"(({outer_rhs} - ({b}) * {curvature_50}) / {a})"
        sides.append(
            [
                curvature_50,
                curvature_100,
                f"3 * {curvature_100} - 2 * {curvature_50}" if not_a_knot else "0",
            ]
        )
    return f"[{', '.join([*reversed(sides[0]), f'({r3} - 2 * {even_50}) / 4', *sides[1]])}]"


def _spline_sql(x: str, curvatures: str = "natural_bend") -> str:
    """Build a SQL expression that evaluates the spline in a ``splines`` row at ``x``."""
    i = f"(1 + len(list_filter(knots[2:6], lambda knot: knot <= {x})))"
    left = f"({x} - knots[{i}])"
    right = f"(knots[{i} + 1] - ({x}))"
    width = f"(knots[{i} + 1] - knots[{i}])"
    return f"""(({right} * heights[{i}] + {left} * heights[{i} + 1]) / {width}
        + (({right} ** 3 / {width} - {right} * {width}) * {curvatures}[{i}]
           + ({left} ** 3 / {width} - {left} * {width}) * {curvatures}[{i} + 1]) / 6)"""


def _number_or_zero(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} ELSE 0 END"


def build_capital_ctes(
    dates_sql: str = "SELECT max(reporting_date) FROM curves",
    known: str = "true",
    earlier: str = "sum(amount)",
    wing_factor: int = 2,
    base: str = "rf + spread",
    quarter_end: str = QUARTER_END,
    book_date: str | None = None,
) -> str:
    """Build a WITH clause of all forecast stages for the dates in ``dates_sql``, filtering source rows by ``known``."""

    def grid_side_sql(prefix: str, sign: str) -> str:
        return f"""
           min(bucket_value) FILTER (bp = {sign}50) AS {prefix}_50,
           min(bucket_value) FILTER (bp = {sign}100) AS {prefix}_100,
           {wing_factor} * sum(sum(bucket_value) FILTER (bp = {sign}100)) OVER whole
               - 2 * sum(sum(bucket_value) FILTER (bp = {sign}50)) OVER whole AS {prefix}_divisor,
           abs({prefix}_divisor) > 1e-13 * sum(sum(abs(bucket_value)) FILTER (bp IN ({sign}50, {sign}100))) OVER whole
               AS {prefix}_divides"""

    snapshot_filter = (
        f"{known} AND reporting_date = {book_date}" if book_date else known
    )
    return f"""
WITH curves AS {latest_load_sql("par_curves", known, "reporting_date")},
days(forecast_date) AS ({dates_sql}),
hierarchy AS {latest_load_sql("portfolio_hierarchy", known)},
mixes AS (
    SELECT *, {normalize_text_sql("liability_segment_name")} AS segment
    FROM {latest_period_sql("reference_portfolio", snapshot_filter)}),
snapshot AS (
    SELECT 1 AS delivery, * FROM {latest_period_sql("sensitivities", f"{snapshot_filter} AND contains(source_file, 'part 1')")}
    UNION ALL
    SELECT 2, * FROM {latest_period_sql("sensitivities", f"{snapshot_filter} AND contains(source_file, 'part 2')")}),
stresses AS (
    SELECT currency AS currency_code, abs(avg(shocks_bps)) AS stress FROM {latest_load_sql("capital_shocks", known)}
    WHERE scenario = 'FC' AND NOT is_urr GROUP BY ALL),
curve_moves AS (
    SELECT c.reporting_date AS forecast_date, currency_code, curve_name, tenor,
           {round_half_up_sql("(c.parcurvevalue - q.parcurvevalue) * 100", 4)} AS market_value_diff
    FROM curves c JOIN curves q USING (currency_code, curve_name, tenor)
    WHERE c.reporting_date IN (FROM days) AND q.reporting_date = {quarter_end}),
segments AS (
    SELECT DISTINCT portfolio, target_currency_name,
           CASE WHEN portfolio = 'Harbour Surplus' THEN 'USD Risk Free'
                WHEN lower(liability_segment_name) NOT IN ('', 'null', 'nan') THEN liability_segment_name
                ELSE target_currency_name || ' Risk Free' END AS liability_segment_name
    FROM hierarchy WHERE target_currency_name IS NOT NULL),
own_mixes AS (
    SELECT s.portfolio, s.target_currency_name, m.segment, m.currency_code, m.curve_name, m.tenor, m.refportvalue
    FROM segments s LEFT JOIN mixes m ON m.segment = {normalize_text_sql("s.liability_segment_name")}
        AND {normalize_text_sql("m.currency_code")} = {normalize_text_sql("s.target_currency_name")}),
matches AS (
    SELECT DISTINCT portfolio, currency_code, curve_name, tenor, {round_half_up_sql("refportvalue", 6)} AS weight FROM (
        SELECT portfolio, currency_code, curve_name, tenor, refportvalue FROM own_mixes
        UNION ALL
        SELECT o.portfolio, m.currency_code, m.curve_name, m.tenor, m.refportvalue
        FROM own_mixes o JOIN mixes m ON m.segment = {normalize_text_sql("o.target_currency_name || ' Risk Free'")}
        WHERE o.segment IS NULL)),
weights AS (
    SELECT portfolio, currency AS currency_code, if(rating = 'BIG', 'BB', rating) AS curve_name, tenor,
           coalesce(sum(weight), 0) AS weight
    FROM (SELECT portfolio, tenor, weight, {normalize_text_sql("currency_code")} AS currency,
                 {normalize_text_sql("curve_name")} AS rating
          FROM matches)
    WHERE rating IN ('GOVT', 'AAA', 'AA', 'A', 'BBB', 'BB', 'BIG')
      AND portfolio IS NOT NULL AND currency IS NOT NULL AND tenor IS NOT NULL
    GROUP BY ALL),
wide_moves AS (
    SELECT forecast_date, {normalize_text_sql("currency_code")} AS currency_code, tenor,
           {", ".join(f"min(market_value_diff) FILTER (rating = '{r.upper()}') AS move_{r}" for r in _RATINGS)}
    FROM (SELECT *, {normalize_text_sql("curve_name")} AS rating FROM curve_moves) GROUP BY ALL),
wide_weights AS (
    SELECT portfolio, currency_code, tenor,
           {", ".join(f"sum(weight) FILTER (curve_name = '{r.upper()}') AS weight_{r}" for r in _RATINGS)}
    FROM weights GROUP BY ALL),
rating_grid AS (
    SELECT forecast_date, portfolio, currency_code, tenor,
           {", ".join(f"coalesce({metric}_{r}, 0) AS {metric}_{r}" for metric in ("move", "weight") for r in _RATINGS)}
    FROM (SELECT *, unnest((SELECT list(forecast_date) FROM days)) AS forecast_date FROM wide_weights)
    LEFT JOIN wide_moves USING (forecast_date, currency_code, tenor)),
blended AS (
    SELECT forecast_date, portfolio, currency_code, tenor, 0 AS other, move_govt AS rf,
           {round_half_up_sql(" + ".join(f"move_{r} * weight_{r}" for r in _RATINGS[1:]), 4)} AS spread,
           rf AS other_rf, ({base})::DOUBLE AS base, base + 50 AS up50, base - 50 AS dn50
    FROM rating_grid),
labels AS (
    SELECT printf('Partial RF%+d, all tenors up to %dyr', bp, tenor) AS scenario_name, bp, tenor
    FROM (SELECT bp, unnest([2, 5, 7, 10, 20]) AS tenor FROM unnest([-100, -50, 50, 100]) shifts(bp))
    UNION ALL
    SELECT printf('RF %+dbps', bp), bp, 30 FROM unnest([-200, -100, -50, 50, 100, 200]) shifts(bp)),
components(balance_sheet_component_name, ifrs_earnings_component_name, model_input) AS (
    VALUES ('Net Impact', 'P&L', 'Gross BE'), ('Net Impact', 'OCI', 'Gross RA'),
           ('Net Impact', 'Impacts absorbed by CSM', 'Gross Excess CoG'), ('Liabilities Detail', 'RA', 'Modco BE')),
model_inputs AS (
    SELECT DISTINCT country_name, s.portfolio, tax_indicator_name, balance_sheet_component_name,
           ifrs_earnings_component_name, target_currency_name AS currency_code, product_type_name AS product_type,
           scenario_name, 'Net' AS forecast_type, model_input, amount
    FROM snapshot s
    JOIN labels USING (scenario_name)
    JOIN components USING (balance_sheet_component_name, ifrs_earnings_component_name)
    JOIN hierarchy h ON {normalize_text_sql("h.portfolio")} = {normalize_text_sql("s.portfolio")}
    WHERE tax_indicator_name = 'Pre-Tax, Pre-MI'),
buckets AS (
    SELECT DISTINCT {_GROUP_KEY}, bp, tenor, amount - coalesce({earlier} OVER (
        PARTITION BY {_GROUP_KEY}, bp ORDER BY tenor, amount NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bucket_value
    FROM model_inputs JOIN labels USING (scenario_name) WHERE abs(bp) < 200),
inner_points AS (
    SELECT {_GROUP_KEY}, tenor, 0::DOUBLE AS base, {grid_side_sql("neg", "-")}, {grid_side_sql("pos", "")}
    FROM buckets GROUP BY {_GROUP_KEY}, tenor WINDOW whole AS (PARTITION BY {_GROUP_KEY})),
parallels AS (
    SELECT {_GROUP_KEY}, min(amount) FILTER (scenario_name = 'RF -200bps') AS neg_parallel,
           min(amount) FILTER (scenario_name = 'RF +200bps') AS pos_parallel
    FROM model_inputs WHERE scenario_name IN ('RF -200bps', 'RF +200bps') GROUP BY ALL),
grid AS (
    SELECT {_GROUP_KEY}, tenor, {", ".join(f"{_number_or_zero(name)} AS {name}" for name in _GRID_COLUMNS)}
    FROM (SELECT *, (3 * neg_100 - 2 * neg_50) * neg_parallel / if(neg_divides, neg_divisor, NULL) AS neg_200,
                 (3 * pos_100 - 2 * pos_50) * pos_parallel / if(pos_divides, pos_divisor, NULL) AS pos_200
          FROM inner_points JOIN parallels USING ({_GROUP_KEY}))),
splines AS (
    SELECT {_GROUP_KEY}, tenor, [-200, -100, -50, 0, 50, 100, 200]::DOUBLE[] AS knots, [{", ".join(_GRID_COLUMNS)}] AS heights,
           {_curvatures()} AS natural_bend, {_curvatures(not_a_knot=True)} AS not_a_knot_bend
    FROM grid),
revalued AS (
    SELECT forecast_date, {_GROUP_KEY}, splines.tenor, {_spline_sql("base")} AS interp_base, {_spline_sql("dn50")} AS interp_dn50,
           {_spline_sql("up50")} AS interp_up50
    FROM splines JOIN blended USING (portfolio, currency_code, tenor)),
category_totals AS (
    SELECT forecast_date, country_name, portfolio, tax_indicator_name, 'Net' AS balance_sheet_component_name,
           'OCI' AS ifrs_earnings_component_name, currency_code, product_type,
           CASE model_input WHEN 'Gross RA' THEN 'RA' WHEN 'Gross Excess CoG' THEN 'COG' ELSE 'BE' END
               AS interp_category,
           tenor, sum(interp_base) AS interp_base, sum(interp_dn50) AS interp_dn50, sum(interp_up50) AS interp_up50
    FROM revalued GROUP BY ALL),
forecast AS (
    SELECT forecast_date, {_REPORTING_KEY}, unnest(['RF +50bps', 'RF -50bps']) AS scenario,
           unnest([sum(interp_up50) - sum(interp_base), sum(interp_dn50) - sum(interp_base)]) AS amount
    FROM category_totals GROUP BY forecast_date, {_REPORTING_KEY}),
capital AS (
    SELECT forecast_date, {_REPORTING_KEY}, {_number_or_zero("-amount * stress / 50")} AS ir_ec_down
    FROM forecast LEFT JOIN stresses USING (currency_code) WHERE scenario = 'RF -50bps'),
capital_loads AS (
    SELECT capital.*, {QUARTER_END} AS reporting_date, ingestion_ts::DATE AS run_date, ingestion_ts
    FROM capital JOIN (SELECT DISTINCT reporting_date AS forecast_date, ingestion_ts FROM curves) USING (forecast_date))
"""


def _capital_subquery(alias: str, ctes: str) -> str:
    return (
        f"({ctes} SELECT {_SERIES_KEY}, ir_ec_down AS {alias} FROM capital) {alias}_run"
    )


def _delivered_amounts_subquery(alias: str, reporting_date: str) -> str:
    return f"""({build_capital_ctes(book_date=reporting_date)}
    SELECT {_SERIES_KEY}, scenario, sum(smallest) AS {alias} FROM (
        SELECT {_SERIES_KEY}, model_input, scenario_name AS scenario, min(amount) AS smallest FROM model_inputs
        WHERE scenario_name IN ('RF +50bps', 'RF -50bps') AND amount IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)"""


LATEST_DAY_CTES = build_capital_ctes()
ALL_DAYS_CTES = build_capital_ctes(
    f"SELECT DISTINCT reporting_date FROM curves WHERE reporting_date > {QUARTER_END}"
)

CAPITAL_FORECAST_SQL = (
    f"{LATEST_DAY_CTES} SELECT * EXCLUDE (forecast_date) FROM capital"
)

CAPITAL_BACKFILL_SQL = f"{ALL_DAYS_CTES} FROM capital_loads"

_PREVIOUS_QUARTER_END = f"last_day({QUARTER_END} - INTERVAL 3 MONTH)"

FORECAST_BACKTEST_SQL = f"""
SELECT {_SERIES_KEY}, scenario, min(opening) AS opening_amount, min(rolled) AS forecast_amount, min(actual) AS actual_amount
FROM ({_delivered_amounts_subquery("opening", _PREVIOUS_QUARTER_END)} UNION ALL BY NAME {_delivered_amounts_subquery("actual", QUARTER_END)}
      UNION ALL BY NAME ({build_capital_ctes(f"SELECT {QUARTER_END}", quarter_end=_PREVIOUS_QUARTER_END, book_date=_PREVIOUS_QUARTER_END)}
                         SELECT {_SERIES_KEY}, scenario, {_number_or_zero("amount")} AS rolled FROM forecast))
GROUP BY ALL"""

CURVE_MOVES_SQL = f"{LATEST_DAY_CTES} SELECT * EXCLUDE (forecast_date) FROM curve_moves"

PORTFOLIO_SEGMENTS_SQL = f"{LATEST_DAY_CTES} FROM segments"

PORTFOLIO_WEIGHTS_SQL = f"{LATEST_DAY_CTES} FROM weights"

RATING_GRID_SQL = f"{LATEST_DAY_CTES} SELECT * EXCLUDE (forecast_date) FROM rating_grid"

BLENDED_MOVES_SQL = f"{LATEST_DAY_CTES} SELECT * EXCLUDE (forecast_date) FROM blended"

SENSITIVITY_SNAPSHOT_SQL = (
    f"{LATEST_DAY_CTES} SELECT * EXCLUDE (source_file) FROM snapshot"
)

MODEL_INPUTS_SQL = f"{LATEST_DAY_CTES} FROM model_inputs"

SCENARIO_ATTRIBUTES_SQL = f"""{LATEST_DAY_CTES}
SELECT {_GROUP_KEY}, scenario_name, if(tenor < 30, 'PARTIAL', 'RF') AS scenario_type, bp, tenor, amount
FROM model_inputs JOIN labels USING (scenario_name)"""

BUCKET_SENSITIVITIES_SQL = f"{LATEST_DAY_CTES} FROM buckets"

SENSITIVITY_GRID_SQL = f"{LATEST_DAY_CTES} FROM grid"

SPLINE_REVALUATION_SQL = (
    f"{LATEST_DAY_CTES} SELECT * EXCLUDE (forecast_date) FROM revalued"
)

CATEGORY_TOTALS_SQL = (
    f"{LATEST_DAY_CTES} SELECT * EXCLUDE (forecast_date) FROM category_totals"
)

FORECAST_SENSITIVITIES_SQL = f"""{LATEST_DAY_CTES}
SELECT {_REPORTING_KEY}, scenario, {_number_or_zero("amount")} AS amount FROM forecast"""

CAPITAL_STRESS_EXPOSURE_SQL = f"""{LATEST_DAY_CTES}
SELECT currency_code, count(*) AS series_count, sum({_number_or_zero("amount")}) AS rates_down_amount,
       min(stress) AS stress_bp
FROM forecast LEFT JOIN stresses USING (currency_code) WHERE scenario = 'RF -50bps' GROUP BY currency_code"""

FORECAST_PORTFOLIO_COVERAGE_SQL = f"""{LATEST_DAY_CTES},
counted AS (
    SELECT s.*,
           (SELECT count(*) FROM model_inputs t WHERE t.portfolio = s.portfolio) AS model_input_rows,
           (SELECT count(*) FROM grid t WHERE t.portfolio = s.portfolio) AS grid_rows,
           (SELECT count(*) FROM revalued t WHERE t.portfolio = s.portfolio) AS revalued_rows
    FROM (SELECT portfolio, count(*) AS snapshot_rows FROM snapshot GROUP BY ALL) s)
SELECT *,
       CASE WHEN NOT EXISTS (FROM hierarchy h WHERE {normalize_text_sql("h.portfolio")} = {normalize_text_sql("c.portfolio")})
                THEN 'not_in_hierarchy'
            WHEN model_input_rows = 0 THEN 'no_model_input'
            WHEN grid_rows = 0 THEN 'no_grid'
            WHEN revalued_rows = 0 THEN 'no_blended_move'
            WHEN revalued_rows < grid_rows THEN 'partly_revalued'
            ELSE 'covered' END AS status
FROM counted c"""

MISSING_SCENARIO_LABELS_SQL = f"""{LATEST_DAY_CTES},
expected AS (SELECT DISTINCT {_GROUP_KEY}, unnest((SELECT list(scenario_name) FROM labels)) AS scenario_name
             FROM (SELECT DISTINCT {_GROUP_KEY} FROM model_inputs)),
counted AS (
    SELECT e.*, count(DISTINCT amount) AS amounts
    FROM expected e LEFT JOIN model_inputs m ON {null_safe_equals_sql("e", "m", *_GROUP_KEY.split(", "), "scenario_name")} GROUP BY ALL)
SELECT {_GROUP_KEY},
       coalesce(list(scenario_name ORDER BY scenario_name) FILTER (amounts = 0), []) AS missing_scenarios,
       coalesce(list(scenario_name ORDER BY scenario_name) FILTER (amounts > 1), []) AS conflicting_scenarios
FROM counted GROUP BY ALL HAVING bool_or(amounts <> 1)"""

_PREVIOUS_AMOUNT_EXPR = "last_value(amount IGNORE NULLS)"

CAPITAL_METHOD_COMPARISON_SQL = f"""
FROM {_capital_subquery("ec_as_written", LATEST_DAY_CTES)}
JOIN {_capital_subquery("ec_previous_only", build_capital_ctes(earlier=_PREVIOUS_AMOUNT_EXPR))} USING ({_SERIES_KEY})
JOIN {_capital_subquery("ec_matched_wings", build_capital_ctes(wing_factor=3))} USING ({_SERIES_KEY})
JOIN {_capital_subquery("ec_both", build_capital_ctes(earlier=_PREVIOUS_AMOUNT_EXPR, wing_factor=3))} USING ({_SERIES_KEY})"""

CAPITAL_MOVE_ATTRIBUTION_SQL = f"""
FROM {_capital_subquery("ec_quarter_end", build_capital_ctes(base="0"))}
JOIN {_capital_subquery("ec_after_risk_free", build_capital_ctes(base="rf"))} USING ({_SERIES_KEY})
JOIN {_capital_subquery("ec_after_spread", LATEST_DAY_CTES)} USING ({_SERIES_KEY})"""

_CUTOFF_FILTER = f"ingestion_ts <= TIMESTAMP '{KNOWLEDGE_CUTOFF}'"
_LATEST_DATE_AT_CUTOFF_SQL = (
    f"SELECT max(reporting_date) FROM par_curves WHERE {_CUTOFF_FILTER}"
)

CAPITAL_FORECAST_AS_KNOWN_SQL = f"""
SELECT {_SERIES_KEY}, ({_LATEST_DATE_AT_CUTOFF_SQL}) AS forecast_date, ec_as_known, ec_restated
FROM {_capital_subquery("ec_as_known", build_capital_ctes(known=_CUTOFF_FILTER))}
FULL JOIN {_capital_subquery("ec_restated", build_capital_ctes(_LATEST_DATE_AT_CUTOFF_SQL))} USING ({_SERIES_KEY})"""

SPLINE_STRESS_LADDER_SQL = f"""{LATEST_DAY_CTES}
SELECT {_SERIES_KEY}, shift_bp, sum({_spline_sql("shift_bp")}) AS value_natural,
       sum({_spline_sql("shift_bp", "not_a_knot_bend")}) AS value_not_a_knot,
       sum({_spline_sql("greatest(-200, least(200, shift_bp))")}) AS value_flat_ends
FROM (SELECT *, unnest([-300, -250, -150, -75, -25, 25, 75, 150, 250, 300]) AS shift_bp FROM splines) GROUP BY ALL"""

SENSITIVITY_CONVEXITY_FIT_SQL = f"""{LATEST_DAY_CTES},
moments AS (
    SELECT {_GROUP_KEY}, count(*) AS point_count, sum(bp ** 2) AS b2, sum(bp ** 3) AS b3, sum(bp ** 4) AS b4,
           sum(amount * bp) AS a1, sum(amount * bp ** 2) AS a2
    FROM model_inputs JOIN labels USING (scenario_name) WHERE tenor = 30 AND amount IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT bp) > 1)
SELECT {_GROUP_KEY}, point_count, (a1 * b4 - a2 * b3) / (b2 * b4 - b3 * b3) AS delta,
       2 * (a2 * b2 - a1 * b3) / (b2 * b4 - b3 * b3) AS gamma
FROM moments"""

CAPITAL_ROLLUP_SQL = f"""{ALL_DAYS_CTES}
SELECT forecast_date, (3 - grouping(country_name) - grouping(currency_code) - grouping(product_type))::INTEGER AS depth,
       country_name, currency_code, product_type, sum(ir_ec_down) AS ir_ec_down,
       count(DISTINCT portfolio) AS portfolio_count
FROM capital GROUP BY forecast_date, ROLLUP (country_name, currency_code, product_type)"""

CAPITAL_DAILY_MOVERS_SQL = f"""{ALL_DAYS_CTES},
changes AS (
    SELECT forecast_date, {_SERIES_KEY}, lag(forecast_date) OVER series AS previous_date,
           lag(ir_ec_down) OVER series AS previous_ec, ir_ec_down
    FROM capital WINDOW series AS (PARTITION BY {_SERIES_KEY} ORDER BY forecast_date))
SELECT forecast_date, (row_number() OVER (
           PARTITION BY forecast_date ORDER BY {round_half_up_sql("abs(ir_ec_down - previous_ec)", 2)} DESC, {_SERIES_KEY}
       ))::INTEGER AS mover_rank, * EXCLUDE (forecast_date)
FROM changes WHERE previous_date IS NOT NULL QUALIFY mover_rank <= 20"""

SWAP_SPREADS_SQL = f"""
WITH portfolios AS (
    SELECT * EXCLUDE (reporting_date_key) FROM (
        SELECT {normalize_text_sql("portfolio")} AS portfolio, {clean_code_sql("target_currency_name")} AS currency_code,
               tam_segment_name, product_type_name AS product_type, reporting_date_key
        FROM {latest_load_sql("portfolio_hierarchy")} WHERE portfolio IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY portfolio ORDER BY reporting_date_key DESC, currency_code, tam_segment_name, product_type) = 1),
rates AS (
    SELECT {clean_code_sql("currency_code")} AS currency_code, tenor,
           min(parcurvevalue) FILTER ({normalize_text_sql("curve_name")} = 'SWAP') AS swap_rate,
           min(parcurvevalue) FILTER ({normalize_text_sql("curve_name")} = 'GOVT') AS govt_rate
    FROM {latest_period_sql("par_curves")} WHERE isfinite(parcurvevalue) AND isfinite(tenor) GROUP BY ALL),
quotes AS (
    SELECT {normalize_text_sql("portfolio")} AS portfolio, tenor, swap_rate, govt_rate
    FROM {latest_load_sql("swap_spreads")} WHERE portfolio IS NOT NULL AND isfinite(tenor)),
best AS (
    FROM (SELECT *, 1 AS preference FROM quotes WHERE isfinite(swap_rate) AND isfinite(govt_rate)
          UNION ALL
          SELECT portfolio, tenor, swap_rate, govt_rate, 2 FROM portfolios JOIN rates USING (currency_code)
          WHERE swap_rate IS NOT NULL AND govt_rate IS NOT NULL
          UNION ALL
          SELECT portfolio, tenor, NULL, NULL, 3 FROM quotes)
    QUALIFY row_number() OVER (PARTITION BY portfolio, tenor ORDER BY preference, swap_rate, govt_rate) = 1)
SELECT portfolio, currency_code, tam_segment_name, product_type, tenor, swap_rate, govt_rate,
       {round_half_up_sql("(swap_rate - govt_rate) * 100", 4)} AS swap_spread_bp,
       CASE WHEN portfolios.portfolio IS NULL THEN 'unknown_portfolio' WHEN preference = 1 THEN 'quoted'
            WHEN preference = 2 THEN 'from_curve' ELSE 'no_rates' END AS status
FROM portfolios FULL JOIN best USING (portfolio)"""
