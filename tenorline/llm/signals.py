"""Document-level text quality signals, used by both the quality rules and the classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenorline.llm.arrays import GOLDEN_RATIO_64, find_runs
from tenorline.llm.corpus import deduplicate_by_id, text_bytes
from tenorline.llm.texts import (
    WHITE_SPACE,
    TextBatch,
    WordBatch,
    byte_class,
    map_chunks,
)

REPEAT_WORDS = 3
NEWLINE = ord("\n")
UTF8_CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))

CHARACTER_CLASSES = {
    "word_chars": ~(WHITE_SPACE | UTF8_CONTINUATION_BYTES),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
    "n_punctuation": byte_class(string.punctuation.encode()),
}
SIGNALS = (
    "n_words",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
)


def compute_text_signals(docs: DataFrame, stratum_col: str | None = None) -> DataFrame:
    """Return each document's ``doc_id``, its ``stratum`` (``stratum_col`` cast to string, if given) and these counts.

    - ``n_words``: words delimited by ASCII whitespace, and ``word_chars``: the code points in those words.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_punctuation``: characters in each ASCII class.
    - ``n_lines``: non-blank lines, and ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``n_doubled_words``: words equal to the previous word.

    All counts are 0 for a null or empty text. Words and lines are compared by 64-bit hashes.
    """
    extra_cols = (
        [docs[stratum_col].cast("string").alias("stratum")] if stratum_col else []
    )
    extra_names = ["stratum"] * len(extra_cols)
    unique_docs = deduplicate_by_id(
        docs.select("doc_id", "text", *extra_cols), "text", *extra_names
    ).withColumn("text", text_bytes())

    def process_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            name: chunk[name] for name in ("doc_id", *extra_names)
        } | _compute_chunk_signals(TextBatch(chunk["text"]))

    schema_fields = [
        "doc_id long",
        *(f"{name} string" for name in extra_names),
        *(f"{name} long" for name in SIGNALS),
    ]
    return map_chunks(unique_docs, process_chunk, ", ".join(schema_fields))


def _compute_chunk_signals(texts: TextBatch) -> dict[str, np.ndarray]:
    words = texts.words()
    byte_counts = texts.byte_counts()

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts))

    line_rows, line_hashes = _hash_lines(texts, words)
    _, unique_line_indices = np.unique(
        _salt_hashes_by_text(line_hashes, line_rows), return_index=True
    )
    run_starts, _ = find_runs(words.hashes, words.rows)
    return {
        "n_words": words.counts,
        **{
            name: byte_counts[:, class_mask].sum(axis=1)
            for name, class_mask in CHARACTER_CLASSES.items()
        },
        "n_lines": count_per_text(line_rows),
        "n_dup_lines": count_per_text(line_rows)
        - count_per_text(line_rows[unique_line_indices]),
        "n_repeat_words": count_per_text(words.rows[_in_repeated_window(words)]),
        "n_doubled_words": words.counts - count_per_text(words.rows[run_starts]),
    }


def _salt_hashes_by_text(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return hashes + rows.astype(np.uint64) * GOLDEN_RATIO_64


def _hash_lines(texts: TextBatch, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each non-blank line."""
    starts = np.union1d(texts.bounds, np.flatnonzero(texts.data == NEWLINE) + 1)
    non_blank = np.flatnonzero(np.diff(np.searchsorted(words.starts, starts)))
    starts, ends = starts[non_blank], starts[non_blank + 1]
    ends -= texts.data[ends - 1] == NEWLINE
    return texts.rows_at(starts), texts.span_hashes(starts, ends - starts)


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    starts, hashes = words.grams(REPEAT_WORDS)
    keys = _salt_hashes_by_text(hashes, words.rows[starts])
    order = np.argsort(keys)
    _, occurrences = find_runs(keys[order])
    repeated_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[np.add.outer(repeated_starts, np.arange(REPEAT_WORDS))] = True
    return is_covered
