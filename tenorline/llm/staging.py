"""Materialize operator steps to the cluster's shared storage, so losing an executor recomputes at most one step.

Aggregates are also materialized before being joined back to their input rows. This lets Spark split a skewed join key
across many tasks, which it cannot do while the join reuses the aggregate's shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tenorline.runtime.scratch import Materializer, materialize, scratch_tables

STAGING_SPARK_CONF = {
    # Delete shuffle files as soon as the write completes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each batch of texts has several off-heap copies across the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a result that remains available after its operator returns."""
    with lean_settings(df.sparkSession):
        return materialize(df, label)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``store`` for intermediate tables, which are deleted when the context exits."""
    step_ids = count()
    with scratch_tables(spark) as materialize_scratch:

        def stage(df: DataFrame, label: str) -> DataFrame:
            with lean_settings(spark):
                return materialize_scratch(df, f"{label}-{next(step_ids)}")

        yield stage


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STAGING_SPARK_CONF`` to actions run in the context, then restore the previous session settings."""
    previous_conf = {name: spark.conf.get(name) for name in STAGING_SPARK_CONF}
    for name, value in STAGING_SPARK_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)
