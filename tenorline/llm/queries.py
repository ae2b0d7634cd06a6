"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from tenorline.llm.corpus import select_with_id, read_table
from tenorline.llm.decontamination import find_contamination
from tenorline.llm.exact_repeats import remove_repeats
from tenorline.llm.fuzzy_passages import remove_passages
from tenorline.llm.mixing import SourceMix, cyclic_weights, mix_sources
from tenorline.llm.near_duplicates import near_duplicate_groups
from tenorline.llm.quality_classifier import score_quality
from tenorline.llm.quality_rules import apply_quality_rules
from tenorline.llm.staging import store
from tenorline.llm.token_store import write_token_store
from tenorline.runtime.scratch import new_scratch_path

FOLDS = 5
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def predict_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs``, using the documents that are labelled good and not held out as training positives."""
    scores = score_quality(
        docs, labels.filter(col("quality") == 1), learn_from=~held_out()
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "prior",
    )


def build_production_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 1.5 times the corpus word count, with round-robin weights 5, 2, 1 and at most two epochs."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS)


def write_and_digest_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store (to the scratch directory by default), then read it back and checksum each document."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_store = write_token_store(
        docs,
        path or new_scratch_path(docs.sparkSession, "tokens"),
        tokenizer_file,
        EOS_TOKEN_ID,
    )
    return store(
        token_store.documents().select(
            "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
        ),
        "digests",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets ``MIN_QUALITY_SCORE``."""
    return predict_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signal counts and its result under quality rules calibrated per language."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 85% Jaccard similarity and whether the document is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        *_removal_count_columns(), sha2("kept", 256).alias("kept_sha256")
    )


def fuzzy_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that exactly or approximately match text in earlier documents."""
    return remove_passages(read_table(spark, data_dir, "documents")).select(
        *_removal_count_columns(),
        col("source_ids").alias("source_doc_ids"),
        col("kept").cast("string").alias("text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word-level edit distance."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return (
        select_with_id(docs)
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("item_id") > 0).alias("contaminated"),
            sort_array(collect_list("item_id")).alias("item_ids"),
            F.min("distance").alias("min_distance"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and the shards they are assigned to."""
    return build_production_mix(read_table(spark, data_dir, "documents")).per_document()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the compressed token stream and a checksum of its token IDs."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"))


def _removal_count_columns() -> list[Column | str]:
    removed_bytes = col("n_bytes") - length("kept")
    return [
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("span_starts").cast("long").alias("n_spans"),
    ]
