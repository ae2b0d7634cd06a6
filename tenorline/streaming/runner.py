"""Start checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorline.runtime.scratch import Materializer, scratch_tables


def start_foreach_batch(
    stream_df: DataFrame,
    target: str,
    batch_fn: Callable[[DataFrame, int, Materializer], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, batch_id, materialize)`` for each micro-batch. A restart may replay the last one.

    By default the query processes all available data and stops. With a trigger ``interval`` such as "5 minutes", it
    keeps running. The checkpoint is stored under ``target`` so that source offsets always stay with the output.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(stream_df.sparkSession) as materialize:
            batch_fn(batch_df, batch_id, materialize)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{target}/_checkpoint"
    ).trigger(**trigger)
    return writer.foreachBatch(process_batch).start()
