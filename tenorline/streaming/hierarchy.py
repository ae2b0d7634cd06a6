"""Upsert hierarchy loads into a portfolio master table as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tenorline.functions.dates import stamp_literal
from tenorline.functions.text import normalize_text
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import Materializer
from tenorline.sources.current import VersionedTable
from tenorline.sources.loads import get_high_watermark
from tenorline.sources.schemas import LOAD_TS, to_ddl
from tenorline.streaming.runner import start_foreach_batch

# Listed in tie-break order for rows with the same load and version.
ATTRIBUTES = {
    "tax_rate": "double",
    "tam_segment_name": "string",
    "target_currency_name": "string",
    "product_type_name": "string",
}
MASTER_COLUMNS = {
    "portfolio": "string",
    "reporting_date_key": "int",
    **ATTRIBUTES,
    "first_seen_ts": "timestamp_ntz",
    "last_seen_ts": "timestamp_ntz",
    "is_active": "boolean",
}


class HierarchyStream:
    """Maintains one record per normalised portfolio. Portfolios missing from the latest load are marked inactive.

    ``num_buckets`` must not change once the target has been written.
    """

    def __init__(self, spark: SparkSession, target: str, num_buckets: int = 16):
        self.spark = spark
        self.target = target
        self._master = VersionedTable(
            spark,
            target,
            to_ddl(MASTER_COLUMNS),
            pmod(xxhash64("portfolio"), lit(num_buckets)),
        )

    def start(
        self, hierarchy: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            hierarchy.dropna(subset=["portfolio"]), self.target, self._apply, interval
        )

    def _apply(
        self, batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        """Upsert a micro-batch. A newer load's first rows deactivate all other portfolios, forcing a full rewrite."""
        normalized = batch_df.withColumns(
            {
                "portfolio": normalize_text("portfolio"),
                "first_seen_ts": col(LOAD_TS),
                "last_seen_ts": col(LOAD_TS),
            }
        )
        incoming = materialize(_deduplicate_portfolios(normalized), "portfolios")
        existing = self._master.read(before=batch_id)
        incoming_ts, existing_ts = run_concurrently(
            self.spark,
            lambda: get_high_watermark(incoming, "last_seen_ts"),
            lambda: get_high_watermark(existing, "last_seen_ts"),
        )
        if incoming_ts is None:
            return
        latest_ts = max(incoming_ts, existing_ts or incoming_ts)

        def merge_portfolios(df: DataFrame) -> DataFrame:
            return _deduplicate_portfolios(df).withColumn(
                "is_active", col("last_seen_ts") == stamp_literal(latest_ts)
            )

        self._master.merge(
            incoming, batch_id, merge_portfolios, complete=latest_ts != existing_ts
        )

    def read(self) -> DataFrame:
        return self._master.read()


def _deduplicate_portfolios(df: DataFrame) -> DataFrame:
    """Return each portfolio's latest record by load, then version. Ties use ascending attributes; nulls sort last."""
    recency_keys = [
        stamp_literal(datetime.max) - col("last_seen_ts"),
        -col("reporting_date_key").cast("bigint"),
    ]
    sort_keys = [
        expr
        for key in (*recency_keys, *map(col, ATTRIBUTES))
        for expr in (key.isNull(), key)
    ]
    deduplicated = df.groupBy("portfolio").agg(
        min_by(struct("reporting_date_key", *ATTRIBUTES), struct(*sort_keys)).alias(
            "record"
        ),
        F.min("first_seen_ts").alias("first_seen_ts"),
        F.max("last_seen_ts").alias("last_seen_ts"),
    )
    return deduplicated.select("portfolio", "record.*", "first_seen_ts", "last_seen_ts")
