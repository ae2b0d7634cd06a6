"""Load catalog and data profiling for the large feeds, including superseded loads."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

from tenorline.functions.text import normalize_text
from tenorline.operators.joins import join_on
from tenorline.operators.percentiles import approximate_quantiles
from tenorline.operators.reshape import pivot_values, union_feeds, union_labelled
from tenorline.plans.hedge.scenarios import clean_shocks
from tenorline.runtime.concurrency import run_concurrently
from tenorline.sources.loads import get_latest_load_per_key, filter_after_watermark
from tenorline.sources.schemas import LOAD_TS
from tenorline.sources.tables import Tables

BUSINESS_DATE_COLUMNS = {
    "dv01_positions": "inception_date",
    "rate_shocks": "effective_date",
    "average_shocks": "reporting_date",
    "par_curves": "reporting_date",
}
# Limits the relative rank error of approximate quantiles to 0.001.
QUANTILE_ACCURACY = 1_000
# 2^14 HyperLogLog buckets give a standard error of 0.8%.
CARDINALITY_BUCKET_BITS = 14


def build_load_catalog(tables: Tables) -> DataFrame:
    """List every load with its row count, flagging the latest load per date and loads that arrived after a later date."""
    tables.validate(*BUSINESS_DATE_COLUMNS)
    feed_rows = union_feeds(
        tables.read(table).select(
            (col("feed") if table == "dv01_positions" else lit(table)).alias(
                "source_name"
            ),
            col(date_column).alias("business_date"),
            LOAD_TS,
        )
        for table, date_column in BUSINESS_DATE_COLUMNS.items()
    )
    period_key = ["source_name", "business_date"]
    loads = feed_rows.groupBy(*period_key, LOAD_TS).agg(count("*").alias("row_count"))
    # The windows run over one row per source and calendar day, regardless of the number of reloads.
    source_window = Window.partitionBy("source_name")
    later_dates_window = source_window.orderBy(
        asc_nulls_last("business_date")
    ).rowsBetween(1, Window.unboundedFollowing)
    periods = loads.groupBy(*period_key).agg(
        F.min(LOAD_TS).alias("first_ts"), F.max(LOAD_TS).alias("last_ts")
    )
    periods = periods.withColumns(
        {
            "overtaken_at": F.min(
                when(col("business_date").isNotNull(), col("first_ts"))
            ).over(later_dates_window),
            "high_watermark": F.max("last_ts").over(source_window),
        }
    )
    return join_on(loads, periods, period_key, nulls_match=True).select(
        *loads.columns,
        (col(LOAD_TS) == col("last_ts")).alias("is_current"),
        coalesce(col("overtaken_at") < col(LOAD_TS), lit(False)).alias("is_late"),
        "high_watermark",
    )


def find_curve_corrections(tables: Tables, cutoff: datetime) -> DataFrame:
    """Find curve points whose minimum value changed, for dates loaded by ``cutoff`` and reloaded after it.

    These corrections explain why a forecast made at the cutoff cannot be reproduced from the current loads.
    """
    curves = tables.read("par_curves")
    join_key = ["reporting_date"]
    as_of_curves, later_curves = run_concurrently(
        tables.spark,
        lambda: get_latest_load_per_key(
            tables.as_known_at(cutoff).read("par_curves"), join_key
        ),
        lambda: get_latest_load_per_key(
            filter_after_watermark(curves, cutoff), join_key
        ),
    )
    versions = {
        "known_value": as_of_curves.join(
            later_curves.select(*join_key).distinct(), join_key, "left_semi"
        ),
        "corrected_value": later_curves.join(
            as_of_curves.select(*join_key).distinct(), join_key, "left_semi"
        ),
    }
    point_key = [*join_key, "currency_code", "curve_name", "tenor"]
    pivot_columns = {name: name for name in versions}
    pivoted = pivot_values(
        union_labelled(versions, "side"),
        point_key,
        "side",
        pivot_columns,
        "parcurvevalue",
        F.min,
    )
    return pivoted.filter(~col("known_value").eqNullSafe(col("corrected_value")))


def estimate_shock_quantiles(rate_shocks: DataFrame, tenor_places: int) -> DataFrame:
    """Compute the shock range and approximate quantiles per load, currency and tenor to help detect mis-scaled loads."""
    shocks = clean_shocks(rate_shocks.filter(col("shocks").isNotNull()), tenor_places)
    return shocks.groupBy("effective_date", LOAD_TS, "currency", "tenor").agg(
        count("*").alias("shock_count"),
        F.min("shocks").alias("min_shock"),
        F.max("shocks").alias("max_shock"),
        *approximate_quantiles(
            "shocks", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, QUANTILE_ACCURACY
        ),
    )


def estimate_load_cardinality(tables: Tables) -> DataFrame:
    """Count rows and estimate distinct scenarios or portfolios per load to help detect truncated loads."""
    # Hash the name because the HyperLogLog sketch ignores empty strings.
    portfolio_hash = when(
        col("portfolio").isNotNull(), xxhash64(normalize_text("portfolio"))
    )
    columns_by_table = {
        "rate_shocks": ("effective_date", col("scenario")),
        "sensitivities": ("reporting_date", portfolio_hash),
    }
    tables.validate(*columns_by_table)
    keys_by_table = {
        table: tables.read(table).select(
            col(date_column).alias("business_date"), LOAD_TS, key.alias("key")
        )
        for table, (date_column, key) in columns_by_table.items()
    }
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg("key", CARDINALITY_BUCKET_BITS)
    )
    loads = union_labelled(keys_by_table, "table_name").groupBy(
        "table_name", "business_date", LOAD_TS
    )
    return loads.agg(
        count("*").alias("row_count"), approx_distinct.alias("distinct_keys")
    )
