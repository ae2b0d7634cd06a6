"""DuckDB reference SQL for the hedge queries."""

from tenorline.plans.sql import (
    QUARTER_END,
    clean_code_sql,
    round_half_up_sql,
    latest_load_sql,
    normalize_text_sql,
    unpivot_positions_sql,
    null_safe_equals_sql,
)

_MEASURES = ("liab_no_gamma", "liab_with_gamma", "ha_liab", "ha_bond", "bank", "ha")
_FULL_LOSS = (
    "losses_liab_no_gamma + losses_liab_with_gamma + losses_ha_bond + losses_bank"
)
_SCENARIO_NUMBER = "TRY_CAST(regexp_extract(scenario, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)"


def _p95(column: str) -> str:
    return f"list({column} ORDER BY {column})[(count(*) * 95 + 99) // 100]"


def build_hedge_ctes(
    quarters_sql: str = f"SELECT {QUARTER_END}", gamma: str = "inherited_gamma"
) -> str:
    """Build a WITH clause that defines every model stage for the quarter ends selected by ``quarters_sql``."""

    def quarter_loads_sql(table: str, date_column: str) -> str:
        return f"SELECT *, {date_column} AS quarter_end FROM {latest_load_sql(table, f'{date_column} IN (FROM quarters)', date_column)}"

    return f"""
WITH quarters AS ({quarters_sql}),
mapping AS {latest_load_sql("portfolio_mapping")},
hierarchy AS (SELECT *, {normalize_text_sql("portfolio")} AS name FROM {latest_load_sql("portfolio_hierarchy")}),
newest_versions AS (
    SELECT * FROM hierarchy
    QUALIFY reporting_date_key IS NOT DISTINCT FROM max(reporting_date_key) OVER (PARTITION BY name)),
fx_load AS ({quarter_loads_sql("fx_rates", "rate_date")}),
shock_load AS (
    SELECT quarter_end, {clean_code_sql("currency")} AS currency, {round_half_up_sql("tenor", 6)} AS tenor, scenario, shocks
    FROM ({quarter_loads_sql("rate_shocks", "effective_date")})),
average_load AS (
    SELECT quarter_end, {clean_code_sql("currency")} AS currency, {_SCENARIO_NUMBER} AS scenario, avg_shocks
    FROM ({quarter_loads_sql("average_shocks", "reporting_date")})),
gamma_load AS (
    SELECT quarter_end, {normalize_text_sql("tam_segment_name")} AS segment, {clean_code_sql("currency_code")} AS currency_code, ir_gamma
    FROM ({quarter_loads_sql("segment_gamma", "reporting_date")})),
cells AS (
    SELECT *, inception_date - 1 AS quarter_end, tenor_months / 12::DOUBLE AS tenor
    FROM {unpivot_positions_sql(latest_load_sql("dv01_positions", "inception_date - 1 IN (FROM quarters)", "feed, inception_date"))}),
totals AS (
    SELECT quarter_end, program_code, legal_id, security_currency, tenor, sum(coalesce(dv01, 0)) AS total_dv01
    FROM cells GROUP BY ALL),
mapped AS (
    SELECT t.*, (
        SELECT min(m.portfolio) FROM mapping m
        WHERE {clean_code_sql("m.program_code")} = t.program_code AND m.legal_id = t.legal_id
          AND {clean_code_sql("m.security_currency")} = t.security_currency) AS portfolio
    FROM totals t),
books AS (
    SELECT t.*,
           CASE WHEN program_code IN ('GH_02', 'GH_09', 'GH_14') THEN 'Bond'
                WHEN program_code = 'GH_01' THEN 'Liability'
                WHEN program_code = 'MB_01' THEN 'Bank' END AS asset_holding,
           (SELECT min(v.tax_rate) FROM newest_versions v WHERE v.name = {normalize_text_sql("t.portfolio")}) AS tax_rate,
           coalesce(
               (SELECT min(f.bs_rate) FROM fx_load f
                WHERE f.quarter_end = t.quarter_end AND {clean_code_sql("f.currency_code")} = t.security_currency),
               CASE WHEN security_currency = 'CAD' THEN 1 END) AS fx_rate
    FROM mapped t),
partial_dv01 AS (
    SELECT quarter_end, program_code, legal_id, security_currency, tenor, asset_holding, portfolio, total_dv01,
           coalesce(fx_rate, 0) AS fx_rate, coalesce(tax_rate, 0) AS tax_rate,
           coalesce(total_dv01 * b.fx_rate * (1 - b.tax_rate), 0) AS sum_partial_dv01
    FROM books b),
shock_cube AS (
    SELECT quarter_end, currency, tenor, scenario, min(shocks) AS shocks, count(*) AS source_rows
    FROM shock_load GROUP BY ALL),
averages AS (SELECT quarter_end, currency, scenario, min(avg_shocks) AS avg_shocks FROM average_load GROUP BY ALL),
routes AS (
    SELECT quarter_end, security_currency,
           coalesce((SELECT min(s.currency) FROM shock_load s
                     WHERE s.quarter_end = t.quarter_end AND s.currency = t.security_currency), 'USD') AS shock_currency
    FROM (SELECT DISTINCT quarter_end, security_currency FROM totals) t),
exposures AS (
    SELECT p.*, r.shock_currency, {round_half_up_sql("p.tenor", 6)} AS tenor_key
    FROM partial_dv01 p JOIN routes r ON {null_safe_equals_sql("p", "r", "quarter_end", "security_currency")}),
linear_losses AS (
    SELECT e.quarter_end, security_currency, asset_holding, portfolio, legal_id, scenario,
           100 * sum(sum_partial_dv01 * shocks) FILTER (asset_holding IS NOT NULL) AS loss,
           count(DISTINCT e.tenor) FILTER (shocks IS NOT NULL) AS tenor_count
    FROM exposures e
    JOIN shock_cube s ON s.quarter_end = e.quarter_end AND s.currency = e.shock_currency AND s.tenor = e.tenor_key
    WHERE scenario IS NOT NULL GROUP BY ALL),
inherited_gamma AS (
    SELECT quarter_end, h.name AS portfolio, currency_code, min(ir_gamma) AS ir_gamma
    FROM gamma_load g JOIN hierarchy h ON g.segment = {normalize_text_sql("h.tam_segment_name")}
    WHERE h.name IS NOT NULL AND currency_code IS NOT NULL GROUP BY ALL),
direct_gamma AS (
    SELECT quarter_end, segment AS portfolio, currency_code, min(ir_gamma) AS ir_gamma
    FROM gamma_load WHERE segment IS NOT NULL AND currency_code IS NOT NULL GROUP BY ALL),
shared_gamma AS (
    SELECT quarter_end, portfolio, security_currency AS currency_code, min(ir_gamma) AS ir_gamma
    FROM (SELECT quarter_end, h.name AS portfolio, ir_gamma
          FROM gamma_load g JOIN hierarchy h ON g.segment = {normalize_text_sql("h.tam_segment_name")})
    JOIN routes USING (quarter_end) GROUP BY ALL),
loss_terms AS (
    SELECT l.*, coalesce(g.ir_gamma, 0) AS ir_gamma, a.avg_shocks AS average,
           CASE asset_holding WHEN 'Liability' THEN loss END AS linear_term,
           CASE asset_holding WHEN 'Liability' THEN 0.5 * a.avg_shocks ** 2 * coalesce(g.ir_gamma, 0) END AS gamma_term
    FROM linear_losses l
    LEFT JOIN {gamma} g ON g.quarter_end = l.quarter_end AND g.portfolio = {normalize_text_sql("l.portfolio")}
        AND g.currency_code IS NOT DISTINCT FROM l.security_currency
    LEFT JOIN (SELECT DISTINCT quarter_end, currency FROM averages) own
        ON own.quarter_end = l.quarter_end AND own.currency = l.security_currency
    LEFT JOIN averages a
        ON a.quarter_end = l.quarter_end AND a.currency = coalesce(own.currency, 'USD') AND a.scenario = l.scenario),
scenario_losses AS (
    SELECT quarter_end, security_currency, asset_holding, portfolio, legal_id, scenario, ir_gamma,
           coalesce(average, 0) AS avg_shocks,
           coalesce(linear_term, 0) AS losses_liab_no_gamma,
           coalesce(gamma_term, 0) AS losses_liab_with_gamma,
           coalesce(linear_term + gamma_term, 0) AS losses_ha_liab,
           coalesce(CASE asset_holding WHEN 'Bond' THEN loss END, 0) AS losses_ha_bond,
           coalesce(CASE asset_holding WHEN 'Bank' THEN loss END, 0) AS losses_bank,
           losses_ha_liab + losses_ha_bond + losses_bank AS losses_ha,
           asset_holding = 'Liability' AND average IS NULL AS lacks_average
    FROM loss_terms),
reporting_losses AS (
    SELECT quarter_end, security_currency, scenario,
           sum(s.losses_liab_no_gamma) AS losses_liab_no_gamma, sum(s.losses_liab_with_gamma) AS losses_liab_with_gamma,
           sum(s.losses_liab_no_gamma) + sum(s.losses_liab_with_gamma) AS losses_ha_liab,
           sum(s.losses_ha_bond) AS losses_ha_bond, sum(s.losses_bank) AS losses_bank, sum({_FULL_LOSS}) AS losses_ha
    FROM scenario_losses s GROUP BY ALL),
percentiles AS (
    SELECT quarter_end, security_currency, {", ".join(f"{_p95('losses_' + measure)} AS p95_{measure}" for measure in _MEASURES)}
    FROM reporting_losses GROUP BY ALL),
ranked AS (
    SELECT security_currency, scenario, losses_ha,
           row_number() OVER (PARTITION BY security_currency ORDER BY losses_ha, scenario) AS place,
           count(*) OVER (PARTITION BY security_currency) AS n
    FROM reporting_losses),
tail AS (SELECT *, (n * 95 + 99) // 100 AS k FROM ranked WHERE place >= k)
"""


_HEDGE_CTES = build_hedge_ctes()

HEDGE_AT_RISK_SQL = f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end) FROM percentiles"

HEDGE_AT_RISK_DIRECT_SQL = f"{build_hedge_ctes(gamma='direct_gamma')} SELECT * EXCLUDE (quarter_end) FROM percentiles"

HEDGE_AT_RISK_SHARED_GAMMA_SQL = f"""{build_hedge_ctes(gamma="shared_gamma")}
SELECT * EXCLUDE (quarter_end) FROM percentiles"""

DV01_BY_TENOR_SQL = f"""{_HEDGE_CTES}
SELECT feed, asset_type, program_code, legal_id, security_currency, tenor, dv01 FROM cells"""

DV01_TOTALS_SQL = f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end) FROM totals"

PARTIAL_DV01_SQL = f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end) FROM partial_dv01"

SHOCK_CUBE_SQL = f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end) FROM shock_cube"

LINEAR_LOSSES_SQL = f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end) FROM linear_losses"

GAMMA_BY_SEGMENT_SQL = (
    f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end) FROM inherited_gamma"
)

GAMMA_BY_PORTFOLIO_SQL = (
    f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end) FROM direct_gamma"
)

APPLIED_AVERAGE_SHOCKS_SQL = f"""{_HEDGE_CTES}
SELECT DISTINCT l.security_currency, scenario, shock_currency, average AS avg_shocks
FROM loss_terms l JOIN routes r ON {null_safe_equals_sql("l", "r", "security_currency")}"""

AVERAGE_SHOCKS_CLEAN_SQL = f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end) FROM averages"

SCENARIO_LOSSES_SQL = (
    f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end, lacks_average) FROM scenario_losses"
)

REPORTING_LOSSES_SQL = (
    f"{_HEDGE_CTES} SELECT * EXCLUDE (quarter_end) FROM reporting_losses"
)

LOOKUP_KEY_CONFLICTS_SQL = f"""{_HEDGE_CTES},
entries AS (
    SELECT 'portfolio_mapping' AS lookup_name, {clean_code_sql("program_code")} AS key_name, legal_id,
           {clean_code_sql("security_currency")} AS currency, portfolio AS label
    FROM mapping WHERE program_code IS NOT NULL AND legal_id IS NOT NULL AND security_currency IS NOT NULL
    UNION ALL BY NAME
    SELECT 'fx_rates' AS lookup_name, {clean_code_sql("currency_code")} AS currency, bs_rate AS number
    FROM fx_load WHERE currency_code IS NOT NULL
    UNION ALL BY NAME
    SELECT 'portfolio_hierarchy' AS lookup_name, name AS key_name, tax_rate AS number
    FROM newest_versions WHERE name IS NOT NULL
    UNION ALL BY NAME
    SELECT 'segment_gamma' AS lookup_name, segment AS key_name, currency_code AS currency, ir_gamma AS number
    FROM gamma_load WHERE segment IS NOT NULL AND currency_code IS NOT NULL
    UNION ALL BY NAME
    SELECT 'rate_shocks' AS lookup_name, currency, tenor, scenario, shocks AS number
    FROM shock_load WHERE currency IS NOT NULL AND tenor IS NOT NULL AND scenario IS NOT NULL
    UNION ALL BY NAME
    SELECT 'average_shocks' AS lookup_name, currency, scenario, avg_shocks AS number
    FROM average_load WHERE currency IS NOT NULL AND scenario IS NOT NULL)
SELECT lookup_name, key_name, legal_id, currency, tenor, scenario, count(*) AS row_count,
       count(DISTINCT label) + count(DISTINCT number) AS value_count
FROM entries GROUP BY ALL HAVING count(*) > 1"""

UNVALUED_EXPOSURE_SQL = f"""{_HEDGE_CTES}
SELECT program_code, legal_id, security_currency, portfolio IS NULL AS no_portfolio, tax_rate IS NULL AS no_tax_rate,
       fx_rate IS NULL AS no_fx_rate, asset_holding IS NULL AS no_holding, sum(abs(total_dv01)) AS gross_dv01
FROM books WHERE no_portfolio OR no_tax_rate OR no_fx_rate OR no_holding GROUP BY ALL"""

MISSING_GAMMA_SQL = f"""{_HEDGE_CTES},
found AS (SELECT 'segment' AS gamma_mode, * FROM inherited_gamma UNION ALL SELECT 'direct', * FROM direct_gamma),
needed AS (SELECT DISTINCT unnest(['segment', 'direct']) AS gamma_mode, security_currency, portfolio FROM linear_losses)
SELECT * FROM needed n WHERE NOT EXISTS (
    FROM found f WHERE f.gamma_mode = n.gamma_mode AND f.portfolio = {normalize_text_sql("n.portfolio")}
        AND f.currency_code = n.security_currency AND f.ir_gamma IS NOT NULL)"""

BORROWED_CURRENCIES_SQL = f"""{_HEDGE_CTES},
present AS (
    SELECT 'rate_shocks' AS shock_table, currency FROM shock_load
    UNION SELECT 'average_shocks', currency FROM averages),
held AS (SELECT DISTINCT unnest(['rate_shocks', 'average_shocks']) AS shock_table, security_currency FROM totals)
SELECT *, 'USD' AS fallback_currency,
       NOT EXISTS (FROM present p WHERE p.shock_table = h.shock_table AND p.currency = 'USD') AS fallback_missing
FROM held h
WHERE NOT EXISTS (FROM present p WHERE p.shock_table = h.shock_table AND p.currency = h.security_currency)"""

MISSING_TENORS_SQL = f"""{_HEDGE_CTES}
SELECT t.security_currency, list_sort(list(DISTINCT t.tenor)) AS tenors
FROM (SELECT DISTINCT security_currency, tenor FROM totals) t
JOIN routes r ON {null_safe_equals_sql("t", "r", "security_currency")}
LEFT JOIN shock_cube s ON s.currency = r.shock_currency AND s.tenor = {round_half_up_sql("t.tenor", 6)}
WHERE s.shocks IS NULL GROUP BY ALL"""

INCOMPLETE_CURVES_SQL = f"""{_HEDGE_CTES}
SELECT * FROM (
    SELECT * EXCLUDE (quarter_end, loss), (SELECT count(DISTINCT tenor) FROM partial_dv01) AS expected_tenors
    FROM linear_losses)
WHERE asset_holding IS NOT NULL AND tenor_count NOT IN (0, expected_tenors)"""

LOSS_RECONCILIATION_SQL = f"""{_HEDGE_CTES}
SELECT security_currency, scenario, count(*) FILTER (lacks_average) AS affected_rows,
       sum(losses_liab_no_gamma) FILTER (lacks_average) AS omitted_loss, sum(losses_ha) AS detail_total,
       sum({_FULL_LOSS}) AS reported_total
FROM scenario_losses GROUP BY ALL HAVING affected_rows > 0"""

GROUP_HEDGE_AT_RISK_SQL = f"""{_HEDGE_CTES},
long AS (FROM reporting_losses UNPIVOT (loss FOR name IN (COLUMNS('^losses_')))),
company AS (
    SELECT name, count(*) AS scenario_count, {_p95("loss")} AS group_p95
    FROM (SELECT name, scenario, sum(loss) AS loss FROM long GROUP BY ALL) GROUP BY name),
standalone AS (SELECT name, security_currency, {_p95("loss")} AS p95 FROM long GROUP BY name, security_currency)
SELECT replace(name, 'losses_', '') AS measure, scenario_count, group_p95, sum(p95) AS standalone_p95_sum
FROM company JOIN standalone USING (name) GROUP BY ALL"""

PORTFOLIO_HEDGE_AT_RISK_SQL = f"""{_HEDGE_CTES}
SELECT legal_id, name AS portfolio, count(*) AS scenario_count, {_p95("loss")} AS p95_loss, max(loss) AS worst_loss
FROM (
    SELECT legal_id, {normalize_text_sql("portfolio")} AS name, scenario, sum({_FULL_LOSS}) AS loss
    FROM scenario_losses GROUP BY ALL)
GROUP BY legal_id, name"""

LOSS_TAIL_PROFILE_SQL = f"""{_HEDGE_CTES}
SELECT security_currency, level_permille, (n * level_permille + 999) // 1000 AS loss_rank,
       arg_min(scenario, place) AS scenario, arg_min(losses_ha, place) AS loss, avg(losses_ha) AS expected_shortfall
FROM (SELECT *, unnest([900, 950, 990, 995]) AS level_permille FROM ranked)
WHERE place >= loss_rank GROUP BY ALL"""

WORST_SCENARIOS_SQL = f"""{_HEDGE_CTES}
SELECT legal_id, (row_number() OVER (PARTITION BY legal_id ORDER BY total_loss DESC, scenario))::INTEGER AS loss_rank,
       * EXCLUDE (legal_id)
FROM (
    SELECT legal_id, scenario, sum(losses_liab_no_gamma + losses_liab_with_gamma) AS liability_loss,
           sum(losses_ha_bond) AS bond_loss, sum(losses_bank) AS bank_loss, sum({_FULL_LOSS}) AS total_loss
    FROM scenario_losses GROUP BY ALL)
QUALIFY loss_rank <= 10"""

TAIL_CONTRIBUTIONS_SQL = f"""{_HEDGE_CTES}
SELECT s.security_currency, asset_holding, portfolio, legal_id,
       coalesce(sum({_FULL_LOSS}) FILTER (place = k), 0) AS p95_contribution,
       coalesce(sum(({_FULL_LOSS}) / (n - k + 1)), 0) AS shortfall_contribution
FROM scenario_losses s LEFT JOIN tail t ON {null_safe_equals_sql("s", "t", "security_currency", "scenario")} GROUP BY ALL"""

TENOR_ATTRIBUTION_SQL = f"""{_HEDGE_CTES}
SELECT e.security_currency, asset_holding, e.tenor, t.scenario, sum(sum_partial_dv01) AS exposure, min(shocks) AS shock,
       coalesce(100 * sum(sum_partial_dv01) * min(shocks), 0) AS loss
FROM exposures e
JOIN tail t ON {null_safe_equals_sql("e", "t", "security_currency")} AND place = k
LEFT JOIN shock_cube s ON s.currency = e.shock_currency AND s.tenor = e.tenor_key AND s.scenario = t.scenario
WHERE asset_holding IS NOT NULL GROUP BY ALL"""

DV01_GAP_LADDER_SQL = f"""{_HEDGE_CTES},
legs AS (
    SELECT {normalize_text_sql("portfolio")} AS portfolio, security_currency, tenor,
           sum(sum_partial_dv01) FILTER (asset_holding = 'Bond') AS bond_dv01,
           sum(sum_partial_dv01) FILTER (asset_holding = 'Liability') AS liability_dv01,
           sum(sum_partial_dv01) FILTER (asset_holding = 'Bank') AS bank_dv01, sum(sum_partial_dv01) AS net_dv01
    FROM partial_dv01 WHERE asset_holding IS NOT NULL GROUP BY ALL)
SELECT *, sum(net_dv01) OVER (PARTITION BY portfolio, security_currency ORDER BY tenor) AS cumulative_net_dv01
FROM legs"""

HEDGE_EFFECTIVENESS_REGRESSION_SQL = f"""{_HEDGE_CTES},
points AS (
    SELECT {normalize_text_sql("portfolio")} AS portfolio, security_currency, scenario,
           sum(losses_liab_no_gamma + losses_liab_with_gamma) AS x, sum(losses_ha_bond) AS y
    FROM scenario_losses WHERE portfolio IS NOT NULL AND security_currency IS NOT NULL GROUP BY ALL),
centred AS (
    SELECT *, x - avg(x) OVER hedge AS dx, y - avg(y) OVER hedge AS dy
    FROM points WINDOW hedge AS (PARTITION BY portfolio, security_currency))
SELECT portfolio, security_currency, count(*) AS scenario_count,
       CASE WHEN min(x) <> max(x) THEN sum(dx * dy) / sum(dx * dx) END AS slope, avg(y) - slope * avg(x) AS intercept,
       CASE WHEN min(y) <> max(y) THEN slope * sum(dx * dy) / sum(dy * dy) END AS r_squared
FROM centred GROUP BY portfolio, security_currency"""

_QUARTERS_ON_FILE = """
SELECT DISTINCT effective_date FROM rate_shocks WHERE date_trunc('quarter', effective_date + 1) = effective_date + 1"""

HEDGE_AT_RISK_BY_QUARTER_SQL = f"""{build_hedge_ctes(_QUARTERS_ON_FILE)}
SELECT *, lag(p95_ha) OVER (PARTITION BY security_currency ORDER BY quarter_end) AS previous_p95_ha FROM percentiles"""

_WALK_STEPS = ("opening", "after_positions", "after_fx", "after_gamma", "closing")
# (table, date column, offset in days from the quarter end, first step that uses the closing quarter's data)
_WALKED_TABLES = (
    ("dv01_positions", "inception_date", 1, 1),
    ("fx_rates", "rate_date", 0, 2),
    ("segment_gamma", "reporting_date", 0, 3),
    ("rate_shocks", "effective_date", 0, 4),
    ("average_shocks", "reporting_date", 0, 4),
)


def _build_walk_step_sql(step: int) -> str:
    """Build the standard at-risk query over one walk step's inputs, all redated to the closing quarter."""
    opening_date = f"date_trunc('quarter', {QUARTER_END})::DATE - 1"
    redated_ctes = (
        f"""{table} AS (
            SELECT * REPLACE ({QUARTER_END} + {offset_days} AS {date_column}) FROM main.{table}
            WHERE {date_column} = {opening_date if step < switch_step else QUARTER_END} + {offset_days})"""
        for table, date_column, offset_days, switch_step in _WALKED_TABLES
    )
    return f"(WITH {', '.join(redated_ctes)} SELECT security_currency, {step} AS step, p95_ha FROM ({HEDGE_AT_RISK_SQL}))"


HEDGE_AT_RISK_WALK_SQL = f"""
SELECT security_currency,
       {", ".join(f"min(p95_ha) FILTER (step = {step}) AS p95_{name}" for step, name in enumerate(_WALK_STEPS))}
FROM ({" UNION ALL ".join(map(_build_walk_step_sql, range(len(_WALK_STEPS))))}) GROUP BY ALL"""

HEDGE_BACKTEST_SQL = f"""{_HEDGE_CTES},
curves AS {latest_load_sql("par_curves", per="reporting_date")},
moves AS (
    SELECT c.reporting_date, {normalize_text_sql("currency_code")} AS currency, tenor,
           min({round_half_up_sql("(c.parcurvevalue - q.parcurvevalue) * 100", 4)}) AS move
    FROM curves c JOIN curves q USING (currency_code, curve_name, tenor)
    WHERE c.reporting_date > {QUARTER_END} AND q.reporting_date = {QUARTER_END} AND {normalize_text_sql("curve_name")} = 'GOVT'
    GROUP BY ALL),
realised AS (
    SELECT reporting_date, security_currency, count(DISTINCT e.tenor) AS tenor_count,
           sum(sum_partial_dv01 * move) AS realised_loss
    FROM exposures e JOIN moves m ON m.currency = e.security_currency AND {round_half_up_sql("m.tenor", 6)} = e.tenor_key
    WHERE asset_holding IS NOT NULL AND move IS NOT NULL GROUP BY ALL)
SELECT r.*, p95_ha, coalesce(realised_loss > p95_ha, false) AS exceeded
FROM realised r LEFT JOIN percentiles USING (security_currency)"""
