"""DuckDB reference SQL defining the expected results of the warehouse queries."""

from tenorline.plans.capital.sql import ALL_DAYS_CTES, LATEST_DAY_CTES
from tenorline.plans.defaults import RUN_DATE
from tenorline.plans.sql import latest_load_sql

# Maps each foreign key's role to its dimension and join condition.
_DIMENSION_JOIN_CONDITIONS = {
    "risk_type": ("risk_type", "member_name = 'Interest Rate Risk'"),
    "sub_risk_type": ("sub_risk_type", "member_name = 'Risk Free'"),
    "risk_measure_type": ("risk_measure_type", "member_name = 'EC'"),
    "measurement_frequency": ("measurement_frequency", "member_name = 'DAILY'"),
    "forecast_date": ("date", "member_date = c.forecast_date"),
    "reporting_date": ("date", "member_date = c.reporting_date"),
    "tax_indicator": ("tax_indicator", "member_name = c.tax_indicator_name"),
    "portfolio": ("portfolio", "member_name = c.portfolio"),
    "balance_sheet_component": (
        "balance_sheet_component",
        "member_name = c.balance_sheet_component_name",
    ),
    "ifrs_earnings_component": (
        "ifrs_earnings_component",
        "member_name = c.ifrs_earnings_component_name",
    ),
    "scenario": (
        "scenario",
        "member_name = 'EC non-parallel interest rate scenario A'",
    ),
    "currency": ("currency", "member_name = c.currency_code"),
}
_DIMENSION_JOINS = "\n".join(
    f"LEFT JOIN members m_{role} ON m_{role}.dim_name = '{dimension}' AND m_{role}.{condition}"
    for role, (dimension, condition) in _DIMENSION_JOIN_CONDITIONS.items()
)
_FACT_CTES = f""",
members AS {latest_load_sql("dim_members", per="dim_name")},
facts AS (
    SELECT {", ".join(f"coalesce(m_{role}.member_key, 0) AS {role}_key" for role in _DIMENSION_JOIN_CONDITIONS)},
           ir_ec_down AS pre_adjusted_amount, 0::DOUBLE AS adjustment_amount, ir_ec_down AS post_adjusted_amount,
           run_date, c.ingestion_ts AS load_ts
    FROM capital_loads c {_DIMENSION_JOINS})
"""

CAPITAL_FACTS_SQL = f"{ALL_DAYS_CTES}{_FACT_CTES} FROM facts"

FACT_RECONCILIATION_SQL = f"""{ALL_DAYS_CTES}{_FACT_CTES}
SELECT * FROM (
    SELECT ingestion_ts AS load_ts, max(forecast_date) AS forecast_date,
           CASE WHEN min(forecast_date) >= '{RUN_DATE:%Y-%m}-01' AND ingestion_ts <= (
                    SELECT max(ingestion_ts) FROM capital_loads WHERE forecast_date < '{RUN_DATE:%Y-%m}-01')
                THEN 'recovered' ELSE 'published' END AS status,
           count(*) AS source_rows, sum(ir_ec_down) AS source_amount
    FROM capital_loads GROUP BY ingestion_ts)
JOIN (
    SELECT load_ts, count(*) AS fact_rows, sum(post_adjusted_amount) AS fact_amount,
           count(*) FILTER (0 IN ({", ".join(f"{role}_key" for role in _DIMENSION_JOIN_CONDITIONS)})) AS unknown_key_rows
    FROM facts GROUP BY ALL) USING (load_ts)"""

_CLOSE_TABLES = {
    "curve_moves": "curve_moves",
    "blended_moves": "blended",
    "model_inputs": "model_inputs",
    "sensitivity_grid": "grid",
    "category_totals": "category_totals",
    "forecast_sensitivities": "forecast",
    "capital": "capital",
    "capital_fact": "facts",
}
_CLOSE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', count(*) FROM {cte}" for table, cte in _CLOSE_TABLES.items()
)

DAILY_CLOSE_SUMMARY_SQL = f"""{LATEST_DAY_CTES}{_FACT_CTES}
SELECT *, least(row_count, 1) AS load_count FROM ({_CLOSE_COUNTS}) counts(table_name, row_count)"""

FACT_KEY_AUDIT_SQL = f"""{ALL_DAYS_CTES}{_FACT_CTES},
used AS (
    SELECT dim_name, natural_key, count(*) AS source_rows, sum(abs(ir_ec_down)) AS gross_amount
    FROM (SELECT portfolio, currency_code AS currency, tax_indicator_name AS tax_indicator,
                 balance_sheet_component_name AS balance_sheet_component,
                 ifrs_earnings_component_name AS ifrs_earnings_component, forecast_date::VARCHAR AS date, ir_ec_down
          FROM capital) UNPIVOT (natural_key FOR dim_name IN (COLUMNS(* EXCLUDE (ir_ec_down))))
    GROUP BY ALL)
SELECT u.dim_name, natural_key, count(member_key) AS match_count, source_rows, gross_amount
FROM used u LEFT JOIN members m
    ON m.dim_name = u.dim_name AND natural_key = if(m.dim_name = 'date', member_date::VARCHAR, member_name)
GROUP BY ALL HAVING match_count <> 1"""

CAPITAL_STAR_REPORT_SQL = f"""{ALL_DAYS_CTES}{_FACT_CTES},
known AS (
    SELECT dim_name, member_key, min(member_date) AS day, min(member_name) AS name
    FROM members WHERE member_key <> 0 GROUP BY ALL),
daily AS (
    SELECT d.day, coalesce(c.name, 'UNKNOWN') AS currency_code, count(*) AS fact_rows,
           sum(post_adjusted_amount) AS total
    FROM facts
    JOIN known d ON d.dim_name = 'date' AND d.member_key = forecast_date_key AND d.day IS NOT NULL
    LEFT JOIN known c ON c.dim_name = 'currency' AND c.member_key = currency_key
    GROUP BY ALL)
SELECT date_trunc('month', day)::DATE AS month_start, currency_code, count(*) AS day_count,
       sum(fact_rows)::BIGINT AS fact_rows, avg(total) AS average_capital, max(total) AS peak_capital,
       arg_max(total, day) AS closing_capital
FROM daily GROUP BY ALL"""
