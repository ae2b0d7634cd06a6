"""Streaming data quality counts of duplicate rows and invalid amounts in sensitivity files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from tenorline.functions.numbers import is_finite
from tenorline.operators.joins import join_on
from tenorline.operators.reshape import union_feeds
from tenorline.runtime.scratch import Materializer
from tenorline.sources.current import VersionedTable
from tenorline.sources.outputs import DailyLoads
from tenorline.sources.schemas import LOAD_TS, SCHEMAS, to_ddl
from tenorline.streaming.runner import start_foreach_batch

DELIVERY_KEY_COLUMNS = {"load_day": "date", "source_file": "string"}
COUNT_COLUMNS = ("row_count", "repeated_rows", "bad_amounts", "portfolio_count")

_ROW_SCHEMA = SCHEMAS["sensitivities"] | {"load_day": "date"}


class LoadMonitor:
    """Maintains exact counts per source file and load day.

    Each micro-batch's distinct rows are partitioned by day and compared only with earlier rows in the same partitions.
    The resulting increments are then added to those days' counts.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.target = target
        self._seen = DailyLoads(
            spark, f"{target}/seen", to_ddl(_ROW_SCHEMA | {"copies": "bigint"})
        )
        count_schema = to_ddl(
            DELIVERY_KEY_COLUMNS | dict.fromkeys(COUNT_COLUMNS, "bigint")
        )
        self._counts = VersionedTable(
            spark, f"{target}/counts", count_schema, col("load_day")
        )

    def start(
        self, sensitivities: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(sensitivities, self.target, self._apply, interval)

    def _apply(
        self, batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        """Update the running counts with a micro-batch."""
        load_id = f"batch_{batch_id:012d}"
        with_load_day = batch_df.withColumn("load_day", col(LOAD_TS).cast("date"))
        days = self._seen.append_days(
            with_load_day.groupBy(*_ROW_SCHEMA).agg(count("*").alias("copies")),
            "load_day",
            load_id,
        )
        current_rows = self._seen.read_days(
            days, lambda stored_id: stored_id == load_id
        )
        previous_rows = self._seen.read_days(
            days, lambda stored_id: stored_id < load_id
        )
        new_rows = join_on(
            current_rows,
            previous_rows.select(*_ROW_SCHEMA),
            list(_ROW_SCHEMA),
            "left_anti",
            nulls_match=True,
        )
        portfolio_key = [*DELIVERY_KEY_COLUMNS, "portfolio"]
        portfolios = (
            current_rows.select(*portfolio_key).dropna(subset=["portfolio"]).distinct()
        )
        new_portfolios = join_on(
            portfolios,
            previous_rows.select(*portfolio_key).distinct(),
            portfolio_key,
            "left_anti",
            nulls_match=True,
        )
        occurrences = col("copies")
        increments = [
            current_rows.select(
                *DELIVERY_KEY_COLUMNS,
                occurrences.alias("row_count"),
                occurrences.alias("repeated_rows"),
                when(~is_finite("amount"), occurrences).alias("bad_amounts"),
            ),
            new_rows.select(*DELIVERY_KEY_COLUMNS, lit(-1).alias("repeated_rows")),
            new_portfolios.select(
                *DELIVERY_KEY_COLUMNS, lit(1).alias("portfolio_count")
            ),
        ]
        self._counts.merge(
            materialize(_sum_counts(union_feeds(increments)), "increments"),
            batch_id,
            _sum_counts,
        )

    def read(self) -> DataFrame:
        return self._counts.read()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS)
    )
