"""Tests for the predefined corpus queries on the small dataset."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenorline.llm import queries, sql
from tests.llm.samples import collect_by_doc_id
from tests.llm.test_quality import reference_text_stats
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (queries.exact_repeats, sql.EXACT_REPEATS_SQL),
    ],
    ids=["near duplicates", "exact repeats"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(query(spark, small_dir), pa.table(connection.sql(statement)))


def test_quality_stats_match_reference(spark, small_dir, texts):
    results = collect_by_doc_id(queries.quality_verdicts(spark, small_dir))
    assert all(
        reference_text_stats(text).items() <= results[doc_id].items()
        for doc_id, text in texts.items()
    )


def test_exact_benchmark_matches_are_flagged_as_contaminated(spark, small_dir, texts):
    items = pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    leaks = collect_by_doc_id(queries.benchmark_leaks(spark, small_dir))
    exact_matches = [
        (doc_id, item["item_id"])
        for doc_id, text in texts.items()
        for item in items
        if item["text"] in text
    ]
    assert leaks.keys() == texts.keys() and exact_matches
    assert all(
        leaks[doc_id]["contaminated"] and item_id in leaks[doc_id]["item_ids"]
        for doc_id, item_id in exact_matches
    )


def test_fuzzy_dedup_removes_repeated_passages_and_preserves_unique_texts(
    spark, small_dir, texts
):
    results = collect_by_doc_id(queries.fuzzy_repeats(spark, small_dir))
    seen = set()
    for doc_id, text in sorted(texts.items()):
        assert results[doc_id]["source_doc_ids"] or results[doc_id]["text"] == text
        assert (
            text not in seen
            or len(text.split()) < 50
            or not results[doc_id]["text"].strip()
        )
        seen.add(text)
