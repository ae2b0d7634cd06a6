"""Store a corpus's token ids as a single stream in ascending ``doc_id`` order, compressed per shard with Re-Pair.

A store is a directory of two Parquet tables, so it can be written to any file system that Spark can access.

- ``shards`` has one row per shard of whole documents: its ``part``, its token ``offset`` within that part,
  ``n_tokens``, the ``doc_ids`` and ``doc_tokens`` of its documents, and the four packed arrays of its grammar.
- ``parts`` has the stream offset ``part_start`` of each part. A part is the output of one task.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    spark_partition_id,
)

from tenorline.llm.arrays import binary_array, counts_to_offsets
from tenorline.llm.corpus import select_with_id
from tenorline.llm.grammar import Grammar, compress
from tenorline.llm.staging import lean_settings
from tenorline.llm.texts import iter_chunks
from tenorline.llm.tokenizing import Encoder

SHARD_TOKENS = 2**19
ENCODED_BYTES = 2**20
GRAMMAR_COLUMNS = ("alphabet", "rules", "lengths", "sequence")
SHARD_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "alphabet binary, rules binary, lengths binary, sequence binary"
)

# Document ids, token counts per document, and the concatenated token ids.
EncodedDocuments = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenStore":
    """Tokenize each text in full, append ``eos_token_id``, and write the store to the new directory ``path``.

    A null or empty text produces only the EOS token. Rows with a duplicate ``doc_id`` are all written, ordered by
    text. A shard is closed at the first document boundary where it holds at least ``shard_tokens`` tokens.
    """
    spark = docs.sparkSession
    # Python workers reuse a broadcast value across tasks, so storing the encoder in it preserves its word cache.
    encoder_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode(chunk: pa.RecordBatch) -> EncodedDocuments:
        if "encoder" not in encoder_state.value:
            encoder_state.value["encoder"] = Encoder(encoder_state.value["definition"])
        tokens, counts = encoder_state.value["encoder"].encode(chunk["text"])
        return (
            chunk["doc_id"].to_numpy(),
            counts + 1,
            np.insert(tokens, np.cumsum(counts), eos_token_id),
        )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, counts, tokens in _iter_shards(
            map(encode, iter_chunks(batches, ENCODED_BYTES)), shard_tokens
        ):
            header = {
                "offset": offset,
                "n_tokens": len(tokens),
                "doc_ids": doc_ids,
                "doc_tokens": counts,
            }
            yield pa.RecordBatch.from_pylist([header | compress(tokens).to_bytes()])
            offset += len(tokens)

    texts = select_with_id(docs, "text").withColumn(
        "text", make_valid_utf8(coalesce("text", lit("")))
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_texts.mapInArrow(build_shards, SHARD_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    with lean_settings(spark):
        shards.write.parquet(f"{path}/shards")
    store = TokenStore(spark, path)
    part_totals = (
        store.raw_shards().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    part_totals.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )
    return store


class TokenStore:
    """Reader for a token store. Token ids are returned as little-endian uint32 values in the binary column ``ids``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def raw_shards(self) -> DataFrame:
        return self.spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(
            f"{self.path}/shards"
        )

    def shards(self) -> DataFrame:
        """Return the shards with their ``start`` offset in the stream."""
        # The parts table has one row per write task, so it is small enough to broadcast.
        parts = broadcast(
            self.spark.read.schema("part int, part_start long").parquet(
                f"{self.path}/parts"
            )
        )
        return (
            self.raw_shards()
            .join(parts, "part")
            .withColumn("start", col("part_start") + col("offset"))
        )

    def documents(self) -> DataFrame:
        """Return one row per stored document: ``doc_id``, its ``start`` in the stream, ``n_tokens`` and ``ids``."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _iter_grammars(batches):
                counts = np.array(shard["doc_tokens"])
                columns = [
                    shard["doc_ids"],
                    shard["start"] + counts_to_offsets(counts)[:-1],
                    counts,
                ]
                ids = binary_array(grammar.expand(), counts)
                yield pa.record_batch(
                    [*columns, ids], names=["doc_id", "start", "n_tokens", "ids"]
                )

        return self.shards().mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Decode only the tokens in ``[start, stop)``, returning ``start`` and ``ids`` for each overlapping shard."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _iter_grammars(batches):
                overlap_start = max(start, shard["start"])
                ids = grammar.expand(
                    overlap_start - shard["start"], stop - shard["start"]
                )
                yield pa.RecordBatch.from_pylist(
                    [{"start": overlap_start, "ids": ids.tobytes()}]
                )

        overlaps_range = greatest("start", lit(start)) < least(
            col("start") + col("n_tokens"), lit(stop)
        )
        return (
            self.shards()
            .filter(overlaps_range)
            .mapInArrow(decode, "start long, ids binary")
        )


def _iter_shards(
    chunks: Iterable[EncodedDocuments], shard_tokens: int
) -> Iterator[EncodedDocuments]:
    """Regroup encoded documents into shards."""
    doc_ids = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    tokens = np.zeros(0, np.uint32)
    for chunk in chunks:
        doc_ids, counts, tokens = map(
            np.concatenate, zip((doc_ids, counts, tokens), chunk)
        )
        while len(tokens) >= shard_tokens:
            offsets = counts_to_offsets(counts)
            num_docs = np.searchsorted(offsets, shard_tokens)
            yield doc_ids[:num_docs], counts[:num_docs], tokens[: offsets[num_docs]]
            doc_ids = doc_ids[num_docs:]
            counts = counts[num_docs:]
            tokens = tokens[offsets[num_docs] :]
    if len(doc_ids):
        yield doc_ids, counts, tokens


def _iter_grammars(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            [shard] = batch.slice(row, 1).to_pylist()
            yield shard, Grammar.from_bytes(*(shard[name] for name in GRAMMAR_COLUMNS))
