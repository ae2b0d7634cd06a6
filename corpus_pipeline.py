"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, source mixing and tokenization.

Each stage consumes the output of the previous one. All but the last return the columns of ``documents`` and
drop any others. Nulls, duplicate ids and empty tables are handled as described in ``tenorline.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from tenorline.llm.corpus import (
    DOCUMENT_COLUMNS,
    deduplicate_by_id,
    read_table,
    without,
)
from tenorline.llm.decontamination import find_contamination
from tenorline.llm.near_duplicates import near_duplicate_groups
from tenorline.llm.queries import (
    predict_quality,
    build_production_mix,
    write_and_digest_tokens,
)
from tenorline.llm.staging import store
from tenorline.operators.sizing import broadcast_if_small


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return _drop_rejected(
        docs,
        predict_quality(docs, read_table(spark, sf_dir, "labels")).filter(
            "predicted = 0"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group, using an 80% similarity threshold."""
    return _drop_rejected(docs, near_duplicate_groups(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _drop_rejected(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the weighted mix.

    Texts are never truncated, so each source's one partially sampled document is kept if at least half is sampled.
    """
    sampled_ids = store(
        build_production_mix(docs).order.filter("2 * taken >= size").select("doc_id"),
        "uses",
    )
    return _deduplicate_documents(docs).join(broadcast_if_small(sampled_ids), "doc_id")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to a token store and return each row's location and checksum."""
    return write_and_digest_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, *DOCUMENT_COLUMNS[1:])


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return without(
        _deduplicate_documents(docs), store(rejected.select("doc_id"), "rejected")
    )
