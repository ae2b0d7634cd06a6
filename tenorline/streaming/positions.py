"""Streaming DV01 totals, updated as position extracts arrive or are reloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenorline.operators.reshape import tenor_columns, unpivot_tenors
from tenorline.operators.selection import get_latest_per_key
from tenorline.plans.feeds.positions import EXTRACT_KEY, partition_name_for_extract
from tenorline.plans.hedge.exposure import book_totals
from tenorline.plans.hedge.settings import BOOK_KEY
from tenorline.runtime.scratch import Materializer
from tenorline.sources.current import VersionedTable
from tenorline.sources.schemas import LOAD_TS, to_ddl
from tenorline.streaming.runner import start_foreach_batch

TOTAL_COLUMNS = {
    "feed": "string",
    "inception_date": "date",
    "program_code": "string",
    "legal_id": "bigint",
    "security_currency": "string",
    "tenor_months": "int",
    "total_dv01": "double",
    "load_ts": "timestamp_ntz",
}


class Dv01Stream:
    """Maintains totals per extract, book and tenor. Each micro-batch is aggregated once and never rescanned."""

    def __init__(self, spark: SparkSession, target: str):
        self.target = target
        self._totals = VersionedTable(
            spark, target, to_ddl(TOTAL_COLUMNS), partition_name_for_extract()
        )

    def start(
        self, positions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        projected = positions.select(
            *EXTRACT_KEY, *BOOK_KEY, LOAD_TS, *tenor_columns(positions.columns)
        )
        return start_foreach_batch(
            projected.dropna(subset=["inception_date"]),
            self.target,
            self._apply,
            interval,
        )

    def _apply(
        self, batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        """Merge a micro-batch into the per-load totals. A newer load replaces the extract's previous totals."""
        totals_by_book = book_totals(
            batch_df.withColumnRenamed(LOAD_TS, "load_ts"), [*EXTRACT_KEY, "load_ts"]
        )
        totals = unpivot_tenors(
            totals_by_book, [*EXTRACT_KEY, *BOOK_KEY, "load_ts"], "total_dv01"
        ).select(*TOTAL_COLUMNS)
        self._totals.merge(
            materialize(totals, "batch_totals"), batch_id, _sum_latest_loads
        )

    def read(self) -> DataFrame:
        return self._totals.read()


def _sum_latest_loads(totals: DataFrame) -> DataFrame:
    latest = get_latest_per_key(totals, EXTRACT_KEY, "load_ts")
    return latest.groupBy(*EXTRACT_KEY, *BOOK_KEY, "tenor_months", "load_ts").agg(
        F.sum("total_dv01").alias("total_dv01")
    )
