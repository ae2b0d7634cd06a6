"""DuckDB reference queries for the expected streaming outputs once all input has been processed."""

from tenorline.plans.capital.sql import ALL_DAYS_CTES
from tenorline.plans.feeds.sql import CURRENT_EXTRACTS
from tenorline.plans.hedge.sql import build_hedge_ctes
from tenorline.plans.sql import normalize_text_sql, unpivot_positions_sql

CURRENT_CAPITAL_FORECASTS_SQL = f"""{ALL_DAYS_CTES}
SELECT forecast_date, country_name, portfolio, currency_code, product_type, ir_ec_down, ingestion_ts AS curve_load_ts
FROM capital_loads"""

CURRENT_DV01_TOTALS_SQL = f"""
SELECT feed, inception_date, program_code, legal_id, security_currency, tenor_months,
       sum(coalesce(dv01, 0)) AS total_dv01, ingestion_ts AS load_ts
FROM {unpivot_positions_sql(CURRENT_EXTRACTS)} GROUP BY ALL"""

CURRENT_SCENARIO_LOSSES_SQL = f"""{build_hedge_ctes()}
SELECT security_currency, scenario,
       coalesce(sum(loss) FILTER (asset_holding = 'Liability'), 0) AS liability_loss,
       coalesce(sum(loss) FILTER (asset_holding = 'Bond'), 0) AS bond_loss,
       coalesce(sum(loss) FILTER (asset_holding = 'Bank'), 0) AS bank_loss
FROM linear_losses GROUP BY ALL"""

PORTFOLIO_MASTER_SQL = f"""
SELECT name AS portfolio, reporting_date_key, tax_rate, tam_segment_name, target_currency_name, product_type_name,
       min(ingestion_ts) OVER (PARTITION BY name) AS first_seen_ts, ingestion_ts AS last_seen_ts,
       ingestion_ts = max(ingestion_ts) OVER () AS is_active
FROM (SELECT *, {normalize_text_sql("portfolio")} AS name FROM portfolio_hierarchy WHERE portfolio IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY name
    ORDER BY ingestion_ts DESC, reporting_date_key DESC, tax_rate, tam_segment_name, target_currency_name,
             product_type_name) = 1"""

SENSITIVITY_LOAD_COUNTS_SQL = """
SELECT ingestion_ts::DATE AS load_day, source_file, sum(copies)::BIGINT AS row_count,
       sum(copies - 1)::BIGINT AS repeated_rows, sum(if(isfinite(amount), 0, copies))::BIGINT AS bad_amounts,
       count(DISTINCT portfolio) AS portfolio_count
FROM (SELECT *, count(*) AS copies FROM sensitivities GROUP BY ALL) GROUP BY ALL"""
