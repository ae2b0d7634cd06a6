"""Synthetic test documents and the edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenorline.operators.reshape import literal_table

# Column names that the operators also use, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "key",
    "start",
    "end",
    "kept",
    "score",
    "level",
    "stratum",
    "row",
    "part",
    "license",
)


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [_number_to_word(rng.randrange(vocabulary)) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(original: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    rng, edited = random.Random(seed), list(original)
    for i in range(num_edits):
        pos = rng.randrange(len(edited))
        new_word = f"edit{seed}x{i}"
        edited[pos : pos + 1] = rng.choice([[new_word], [], [new_word, edited[pos]]])
    return edited


def junk(seed: int, count: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, pipe-separated or repetitive, depending on the seed."""
    template = ("{1}!!", "{0}$$$", "{0} |", "{0} " * 9)[seed % 4]
    return " ".join(template.format(word, word.upper()) for word in words(seed, count))


def with_edge_case_texts(texts: list[str]) -> dict[int, str | None]:
    """Append null, empty, blank, short, non-ASCII and very long texts, some duplicated, and key all texts by ID."""
    long_text = prose(990, 120_000)
    edge_cases = [
        None,
        "",
        " \t\n",
        None,
        "One",
        "one",
        "ÉTÉ été 東京 😀 " * 9,
        "ÉTÉ été 東京 😀 " * 9,
        "x" * 9000,
        long_text,
    ]
    return {
        3 * i - 7: text
        for i, text in enumerate([*texts, *edge_cases, f"{long_text[:-900]} coda"])
    }


def documents(
    spark: SparkSession, texts: dict[int, str | None], source_fn=lambda doc_id: "web"
) -> DataFrame:
    """Build a documents table with conflicting column names. Unless empty, add a null-ID and two duplicate-ID rows."""
    rows = list(texts.items())
    if rows:
        rows += [(None, "no id"), rows[0], (rows[0][0], None)]
    rows = [
        (doc_id, text, *[source_fn(doc_id or 0)] * 2, len(text) if text else None)
        for doc_id, text in rows
    ]
    df = literal_table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))).coalesce(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def to_sliced_array(texts: list[str]) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, as Spark tasks receive them."""
    return pa.array(["before", *texts, "after"]).slice(1, len(texts))


def reference_edit_distance(pattern: list, text: list, anywhere: bool = False) -> int:
    """Compute Levenshtein distance with the full DP table, to the closest substring if ``anywhere`` is set."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def _number_to_word(number: int) -> str:
    syllables = ("ba", "do", "fé", "ki", "lu", "ma", "ne", "po", "ri", "tu")
    return "".join(syllables[int(digit)] for digit in str(number))
