"""Current snapshot, restatements and monthly exposure history of the position extracts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, xxhash64

from tenorline.functions.conditions import classify
from tenorline.functions.numbers import sum_legs
from tenorline.functions.text import normalize_code
from tenorline.operators.asof import asof_join
from tenorline.operators.joins import join_on
from tenorline.operators.reshape import pivot_values, tenor_columns, unpivot_tenors
from tenorline.operators.selection import smallest_per_key, top_n_per_key
from tenorline.plans.hedge.exposure import book_totals, fill_base_fx_rate
from tenorline.plans.hedge.settings import BOOK_KEY, CURRENCY_COLUMN
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import materialize
from tenorline.sources.current import VersionedTable
from tenorline.sources.loads import (
    get_high_watermark,
    get_latest_load_per_key,
    filter_after_watermark,
)
from tenorline.sources.schemas import LOAD_TS

# An extract is always loaded or reloaded in full.
EXTRACT_KEY = ("feed", "inception_date")


def partition_name_for_extract() -> Column:
    """Build the partition directory name for a row's extract. The feed name is hashed because it may not be path-safe."""
    return concat_ws("_", col("inception_date").cast("string"), F.hex(xxhash64("feed")))


def refresh_snapshot(
    positions: DataFrame, target_path: str, before: datetime | None = None
) -> DataFrame:
    """Incrementally refresh the current positions table at ``target_path`` and return it.

    Reads only loads after the table's high watermark and earlier than the optional ``before`` cutoff. The affected
    extracts are replaced atomically, without a shuffle. Nothing is written if there are no new loads.
    """
    snapshot = VersionedTable(
        positions.sparkSession,
        target_path,
        positions.schema,
        partition_name_for_extract(),
    )
    new_loads = filter_after_watermark(
        positions.dropna(subset=["inception_date"]),
        get_high_watermark(snapshot.read()),
        before,
    )
    if not new_loads.isEmpty():
        snapshot.replace(
            get_latest_load_per_key(new_loads, EXTRACT_KEY), snapshot.next_version()
        )
    return snapshot.read()


def summarize_snapshot(snapshot: DataFrame) -> DataFrame:
    """Compute control totals per extract."""
    gross_dv01 = sum_legs(*map(F.abs, tenor_columns(snapshot.columns)))
    return snapshot.groupBy(*EXTRACT_KEY).agg(
        F.max(LOAD_TS).alias("load_ts"),
        count("*").alias("row_count"),
        F.sum(gross_dv01).alias("gross_dv01"),
    )


def find_restatements(positions: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Find the books and tenors that an extract's latest reload added, removed or changed by more than ``tolerance``."""
    totals = materialize(
        book_totals(
            positions.dropna(subset=["inception_date"]), [*EXTRACT_KEY, LOAD_TS]
        ),
        "book_totals",
    )
    recent_loads = top_n_per_key(
        totals.select(*EXTRACT_KEY, LOAD_TS).distinct(),
        EXTRACT_KEY,
        [desc(LOAD_TS)],
        2,
        "age",
    )
    loads_to_compare = join_on(
        recent_loads,
        recent_loads.filter("age = 2").select(*EXTRACT_KEY),
        EXTRACT_KEY,
        "left_semi",
    )
    unpivoted = unpivot_tenors(
        join_on(totals, loads_to_compare, [*EXTRACT_KEY, LOAD_TS]),
        [*EXTRACT_KEY, *BOOK_KEY, "age"],
        "dv01",
    )
    keys = [*EXTRACT_KEY, *BOOK_KEY, "tenor_months"]
    pivot_columns = {"previous_dv01": 2, "current_dv01": 1}
    previous, current = map(col, pivot_columns)
    change_type = classify(
        [
            (previous.isNull(), "added"),
            (current.isNull(), "removed"),
            (F.abs(current - previous) > tolerance, "changed"),
        ]
    )
    changes = pivot_values(unpivoted, keys, "age", pivot_columns, "dv01", F.min).select(
        *keys, change_type.alias("change_type"), *pivot_columns
    )
    return changes.dropna(subset=["change_type"])


def compute_exposure_history(
    positions: DataFrame, fx_rates: DataFrame, base_currency: str
) -> DataFrame:
    """Compute pre-tax DV01 per legal entity, extract and currency, converted at the FX rate as of the extract date."""

    def compute_entity_totals() -> DataFrame:
        latest_positions = get_latest_load_per_key(
            positions.dropna(subset=["inception_date"]), EXTRACT_KEY
        )
        grouped = latest_positions.groupBy(
            "inception_date",
            "feed",
            "legal_id",
            normalize_code(CURRENCY_COLUMN).alias(CURRENCY_COLUMN),
        )
        total_dv01 = F.sum(sum_legs(*tenor_columns(positions.columns))).alias(
            "total_dv01"
        )
        return materialize(grouped.agg(total_dv01), "entity_totals")

    def prepare_fx_rates() -> DataFrame:
        latest_rates = get_latest_load_per_key(fx_rates, ["rate_date"]).filter(
            col("bs_rate").isNotNull()
        )
        normalized = latest_rates.select(
            normalize_code("currency_code"), "rate_date", "bs_rate"
        ).toDF(CURRENCY_COLUMN, "fx_date", "fx_rate")
        return smallest_per_key(normalized, "fx_rate")

    totals_with_fx = asof_join(
        *run_concurrently(
            positions.sparkSession, compute_entity_totals, prepare_fx_rates
        ),
        "inception_date",
        "fx_date",
        [CURRENCY_COLUMN]
    )
    return fill_base_fx_rate(totals_with_fx, base_currency).withColumn(
        "dv01_cad", col("total_dv01") * col("fx_rate")
    )
