"""DuckDB SQL reference implementations of the feed queries."""

from tenorline.plans.defaults import KNOWLEDGE_CUTOFF
from tenorline.plans.sql import (
    QUARTER_END,
    clean_code_sql,
    latest_load_sql,
    latest_period_sql,
    normalize_text_sql,
    unpivot_positions_sql,
    null_safe_equals_sql,
)

CURRENT_EXTRACTS = latest_load_sql(
    "dv01_positions", "inception_date IS NOT NULL", "feed, inception_date"
)

_EXTRACT_DATE = f"{QUARTER_END} + 1"
# Maps each input name to its (business date expression, source subquery).
_RUN_INPUTS = {
    **{
        feed: (
            _EXTRACT_DATE,
            latest_load_sql(
                "dv01_positions",
                f"feed = '{feed}' AND inception_date = {_EXTRACT_DATE}",
            ),
        )
        for feed in ("fixed_income", "derivatives", "liabilities")
    },
    "fx_rates": (
        QUARTER_END,
        latest_load_sql("fx_rates", f"rate_date = {QUARTER_END}"),
    ),
    "rate_shocks": (
        QUARTER_END,
        latest_load_sql("rate_shocks", f"effective_date = {QUARTER_END}"),
    ),
    "average_shocks": (
        QUARTER_END,
        latest_load_sql("average_shocks", f"reporting_date = {QUARTER_END}"),
    ),
    "segment_gamma": (
        QUARTER_END,
        latest_load_sql("segment_gamma", f"reporting_date = {QUARTER_END}"),
    ),
    "par_curves_quarter_end": (
        QUARTER_END,
        latest_load_sql("par_curves", f"reporting_date = {QUARTER_END}"),
    ),
    "par_curves": ("max(reporting_date)", latest_period_sql("par_curves")),
    "reference_portfolio": (
        "max(reporting_date)",
        latest_period_sql("reference_portfolio"),
    ),
    "sensitivities_1": (
        "max(reporting_date)",
        latest_period_sql("sensitivities", "contains(source_file, 'part 1')"),
    ),
    "sensitivities_2": (
        "max(reporting_date)",
        latest_period_sql("sensitivities", "contains(source_file, 'part 2')"),
    ),
    **{
        table: ("NULL", latest_load_sql(table))
        for table in ("portfolio_mapping", "portfolio_hierarchy", "capital_shocks")
    },
}

RUN_INPUT_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS input_name, {date_expr} AS business_date, max(ingestion_ts) AS load_ts, count(*) AS row_count,
               count(*) > 0 AS passed FROM {subquery}"""
    for name, (date_expr, subquery) in _RUN_INPUTS.items()
)

DATE_CONTEXT_SQL = f"""
WITH days AS (
    SELECT DISTINCT member_date AS run_date FROM {latest_load_sql("dim_members", "dim_name = 'date'")}),
forecasts AS (
    SELECT member_date AS day, min(forecast_seq) AS seq
    FROM {latest_load_sql("dim_members", "dim_name = 'forecast_date'")} GROUP BY ALL)
SELECT run_date, strftime(run_date, '%Y%m%d')::INTEGER AS date_key,
       date_trunc('quarter', run_date)::DATE - 1 AS previous_quarter_end,
       date_trunc('quarter', run_date)::DATE AS position_date,
       day AS forecast_date, strftime(day, '%Y%m%d')::INTEGER AS forecast_date_key, seq AS forecast_seq
FROM days ASOF JOIN forecasts ON run_date >= day"""

LOAD_CATALOG_SQL = f"""
WITH loads AS (
    SELECT *, count(*) AS row_count FROM (
        SELECT feed AS source_name, inception_date AS business_date, ingestion_ts FROM dv01_positions
        UNION ALL SELECT 'rate_shocks', effective_date, ingestion_ts FROM rate_shocks
        UNION ALL SELECT 'average_shocks', reporting_date, ingestion_ts FROM average_shocks
        UNION ALL SELECT 'par_curves', reporting_date, ingestion_ts FROM par_curves)
    GROUP BY ALL)
SELECT *,
       NOT EXISTS (FROM loads o WHERE {null_safe_equals_sql("o", "l", "source_name", "business_date")}
                   AND o.ingestion_ts > l.ingestion_ts) AS is_current,
       EXISTS (FROM loads o WHERE o.source_name = l.source_name AND o.business_date > l.business_date
               AND o.ingestion_ts < l.ingestion_ts) AS is_late,
       max(ingestion_ts) OVER (PARTITION BY source_name) AS high_watermark
FROM loads l"""

CURVE_CORRECTIONS_SQL = f"""
WITH timed AS (SELECT *, ingestion_ts > TIMESTAMP '{KNOWLEDGE_CUTOFF}' AS is_later FROM par_curves),
reloaded AS (SELECT reporting_date FROM timed GROUP BY ALL HAVING count(DISTINCT is_later) = 2)
SELECT reporting_date, currency_code, curve_name, tenor, min(parcurvevalue) FILTER (NOT is_later) AS known_value,
       min(parcurvevalue) FILTER (is_later) AS corrected_value
FROM {latest_load_sql("timed", "reporting_date IN (FROM reloaded)", "reporting_date, is_later")}
GROUP BY ALL HAVING known_value IS DISTINCT FROM corrected_value"""

POSITION_SNAPSHOT_SUMMARY_SQL = f"""
SELECT feed, inception_date, max(ingestion_ts) AS load_ts, count(*) // count(DISTINCT tenor_months) AS row_count,
       sum(abs(coalesce(dv01, 0))) AS gross_dv01
FROM {unpivot_positions_sql(CURRENT_EXTRACTS)} GROUP BY ALL"""

POSITION_RESTATEMENTS_SQL = f"""
WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY feed, inception_date ORDER BY ingestion_ts DESC) AS age
    FROM {unpivot_positions_sql("dv01_positions")} WHERE inception_date IS NOT NULL),
compared AS (
    SELECT feed, inception_date, program_code, legal_id, security_currency, tenor_months,
           sum(coalesce(dv01, 0)) FILTER (age = 2) AS previous_dv01,
           sum(coalesce(dv01, 0)) FILTER (age = 1) AS current_dv01
    FROM aged SEMI JOIN (FROM aged WHERE age = 2) USING (feed, inception_date) WHERE age <= 2 GROUP BY ALL)
SELECT * EXCLUDE (previous_dv01, current_dv01),
       CASE WHEN previous_dv01 IS NULL THEN 'added' WHEN current_dv01 IS NULL THEN 'removed'
            WHEN abs(current_dv01 - previous_dv01) > 0.005 THEN 'changed' END AS change_type,
       previous_dv01, current_dv01
FROM compared WHERE change_type IS NOT NULL"""

EXPOSURE_HISTORY_SQL = f"""
WITH totals AS (
    SELECT inception_date, feed, legal_id, security_currency, sum(coalesce(dv01, 0)) AS total_dv01
    FROM {unpivot_positions_sql(CURRENT_EXTRACTS)} GROUP BY ALL),
rates AS (
    SELECT {clean_code_sql("currency_code")} AS currency, rate_date AS fx_date, min(bs_rate) AS rate
    FROM {latest_load_sql("fx_rates", per="rate_date")} WHERE bs_rate IS NOT NULL GROUP BY ALL)
SELECT totals.*, fx_date, coalesce(rate, CASE WHEN security_currency = 'CAD' THEN 1 END) AS fx_rate,
       total_dv01 * fx_rate AS dv01_cad
FROM totals ASOF LEFT JOIN rates ON currency = security_currency AND inception_date >= fx_date"""

HIERARCHY_CURRENT_SQL = f"""
SELECT {normalize_text_sql("portfolio")} AS portfolio_norm, portfolio, reporting_date_key, tam_segment_name, tax_rate,
       target_currency_name, liability_segment_name, product_type_name
FROM {latest_load_sql("portfolio_hierarchy")}
QUALIFY rank() OVER (PARTITION BY portfolio_norm ORDER BY reporting_date_key DESC NULLS LAST) = 1"""

_TRACKED_COLUMNS = "tam_segment_name, tax_rate, target_currency_name, product_type_name"

HIERARCHY_HISTORY_SQL = f"""
WITH versions AS (
    SELECT {normalize_text_sql("portfolio")} AS name, reporting_date_key AS valid_from_key, {_TRACKED_COLUMNS}
    FROM {latest_load_sql("portfolio_hierarchy")} WHERE portfolio IS NOT NULL AND reporting_date_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, valid_from_key ORDER BY {_TRACKED_COLUMNS}) = 1),
starts AS (
    FROM versions
    QUALIFY ({_TRACKED_COLUMNS}) IS DISTINCT FROM lag(({_TRACKED_COLUMNS})) OVER (PARTITION BY name ORDER BY valid_from_key))
SELECT name AS portfolio, valid_from_key,
       lead(valid_from_key) OVER (PARTITION BY name ORDER BY valid_from_key) AS valid_to_key, {_TRACKED_COLUMNS}
FROM starts"""
