"""Helpers shared by all operators for reading, filtering and deduplicating document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tenorline.operators.sizing import broadcast_if_small
from tenorline.runtime.scratch import Materializer

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_with_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id`` and the given columns, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), *columns).filter(
        col("doc_id").isNotNull()
    )


def deduplicate_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Apply ``select_with_id`` and keep the greatest row per id, ordered by ``columns``.

    Checks for duplicate ids first, to avoid shuffling the texts when all ids are unique.
    """
    rows = select_with_id(docs, *columns)
    if rows.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return rows
    return (
        rows.groupBy("doc_id")
        .agg(F.max(struct(*columns)).alias("row"))
        .select("doc_id", "row.*")
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def to_binary_texts(docs: DataFrame) -> DataFrame:
    """Return one row of ``doc_id`` and binary ``text`` per document."""
    return deduplicate_by_id(docs, "text").select("doc_id", text_bytes())


def find_exact_duplicates(digests: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the rows that share a ``digest`` with a smaller ``doc_id``, adding the smallest id as ``first_id``.

    ``digests`` should be materialized.
    """
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    return digests.join(
        materialize(groups.filter("copies > 1").drop("copies"), "originals"), "digest"
    ).filter("doc_id > first_id")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents in ``ids``, which is evaluated for its size and so should be materialized or cheap."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents in ``ids``, which is evaluated for its size and so should be materialized or cheap."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti")
