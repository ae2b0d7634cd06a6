"""Ingestion of sensitivity files from the landing directory into the raw table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)

from tenorline.functions.conditions import classify
from tenorline.functions.numbers import is_finite
from tenorline.functions.text import is_blank
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import Materializer
from tenorline.sources.outputs import LoadTable
from tenorline.sources.schemas import LOAD_TS, SCHEMAS, to_ddl
from tenorline.streaming.runner import start_foreach_batch

RAW_SCHEMA = to_ddl(SCHEMAS["sensitivities"])
# Corrupt record column: holds the raw text of records that do not match the schema.
RAW_TEXT = "raw_text"
QUARANTINE_SCHEMA = f"{RAW_SCHEMA}, reject_reason string, {RAW_TEXT} string"
ROWS_PER_WRITER = 500_000

# Files are RFC 4180 CSV with a header. Whitespace is preserved, an empty field is null and "" is an empty string.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": "true",
    # Validate each file's header against the schema instead of relying on column order.
    "enforceSchema": "false",
    # Spark also reads "" as null unless a separate null sentinel is set. U+FDD0 is reserved for such internal use.
    "nullValue": f"{chr(0xFDD0)}null",
    "columnNameOfCorruptRecord": RAW_TEXT,
}


def classify_rows(df: DataFrame) -> DataFrame:
    """Add the first matching ``reject_reason`` (null for valid rows) and set non-finite amounts to null.

    For rejected rows, ``raw_text`` holds the original record if it was malformed, otherwise its values serialized as CSV.
    """
    reason = classify(
        [
            (col("reporting_date").isNull(), "no_date"),
            (is_blank("portfolio"), "no_portfolio"),
            (is_blank("scenario_name"), "no_scenario"),
            (~is_finite("amount"), "bad_amount"),
            (col(RAW_TEXT).isNotNull(), "malformed"),
            (col(LOAD_TS).isNull(), "no_stamp"),
        ]
    )
    raw_text = when(
        reason.isNotNull(),
        coalesce(RAW_TEXT, to_csv(struct(*SCHEMAS["sensitivities"]), CSV_DIALECT)),
    )
    amount = when(is_finite("amount"), col("amount"))
    return df.withColumns(
        {"reject_reason": reason, RAW_TEXT: raw_text, "amount": amount}
    )


def ingest_sensitivity_files(
    spark: SparkSession, landing_path: str, raw_path: str, quarantine_path: str
) -> DataFrame:
    """Append new files in ``landing_path`` to ``raw_path``, partitioned by reporting date, and quarantine invalid rows.

    The streaming checkpoint tracks processed files, so reruns are idempotent. A header that does not match the declared
    schema fails the run before anything is written. Missing load timestamps are never filled in, because those rows
    would then be treated as the latest load. Returns the union of both tables, without the raw text.
    """
    raw_table = LoadTable(spark, raw_path, RAW_SCHEMA)
    quarantine_table = LoadTable(spark, quarantine_path, QUARANTINE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int, materialize: Materializer) -> None:
        classified = materialize(
            classify_rows(batch).withColumn("_row", monotonically_increasing_id()),
            "delivered",
        )
        is_valid = col("reject_reason").isNull()
        load_id = f"files_{batch_id:012d}"
        valid_rows = classified.filter(is_valid).drop("reject_reason", RAW_TEXT)
        run_concurrently(
            spark,
            lambda: raw_table.append(
                _repartition_for_write(valid_rows).drop("_row"),
                load_id,
                ["reporting_date"],
            ),
            lambda: quarantine_table.append(
                classified.filter(~is_valid).drop("_row"), load_id
            ),
        )

    file_stream = (
        spark.readStream.schema(f"{RAW_SCHEMA}, {RAW_TEXT} string")
        .options(**_READ_OPTIONS)
        .csv(landing_path)
    )
    start_foreach_batch(file_stream, raw_path, write_batch).awaitTermination()
    return raw_table.read().unionByName(
        quarantine_table.read().drop(RAW_TEXT), allowMissingColumns=True
    )


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Range-partition a materialized DataFrame by reporting date and ``_row`` into evenly sized partitions.

    Each task sorts all its rows before a date-partitioned write, and one Parquet split can hold many millions of rows.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_WRITER)
    return (
        df.repartitionByRange(num_partitions, "reporting_date", "_row")
        if num_partitions > 1
        else df
    )
