"""Publish capital loads to the fact table as they arrive."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenorline.plans.capital.backfill import CAPITAL_SCHEMA
from tenorline.plans.warehouse.dimensions import Dimensions
from tenorline.plans.warehouse.facts import FACT_SCHEMA, capital_facts
from tenorline.runtime.scratch import Materializer
from tenorline.sources.outputs import LoadTable
from tenorline.streaming.runner import start_foreach_batch


class FactStream:
    """Appends the fact rows for each capital file exactly once.

    Progress is tracked by file rather than timestamp, so late loads that a high watermark would skip are published too.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self._facts = LoadTable(spark, target, FACT_SCHEMA)

    def start(
        self,
        source: str,
        dimensions: Dimensions | Callable[[], Dimensions],
        interval: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the query on the capital table at ``source``. ``options`` are passed to Spark's file source.

        For a long-running query, pass ``dimensions`` as a callable so they are refreshed for every micro-batch.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int, _: Materializer) -> None:
            current_dimensions = dimensions() if callable(dimensions) else dimensions
            self._facts.append(
                capital_facts(batch_df, current_dimensions), f"batch_{batch_id:012d}"
            )

        capital_stream = LoadTable(self.spark, source, CAPITAL_SCHEMA).stream(options)
        return start_foreach_batch(capital_stream, self.target, publish_batch, interval)

    def read(self) -> DataFrame:
        return self._facts.read()
