"""Test every operator on a table that contains only null and empty texts."""

from tenorline.llm.decontamination import find_contamination
from tenorline.llm.exact_repeats import remove_repeats
from tenorline.llm.fuzzy_passages import remove_passages
from tenorline.llm.near_duplicates import near_duplicate_groups
from tenorline.llm.quality_classifier import score_quality
from tenorline.llm.quality_rules import apply_quality_rules
from tenorline.llm.queries import write_and_digest_tokens
from tenorline.llm.staging import STAGING_SPARK_CONF
from tests.llm.samples import documents, prose
from tests.llm.test_decontamination import build_benchmark
from tests.llm.test_quality import build_labels
from tests.support import rows


def test_operators_handle_only_null_and_empty_texts(spark):
    docs_df = documents(spark, {1: None, 2: ""}, lambda doc_id: None)
    labels_df = build_labels(spark, [(1, 1), (2, None)])
    original_conf = [spark.conf.get(name) for name in STAGING_SPARK_CONF]
    assert rows(near_duplicate_groups(docs_df)) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert rows(remove_repeats(docs_df)) == [(1, 0, [], [], b""), (2, 0, [], [], b"")]
    assert rows(remove_passages(docs_df)) == [
        (1, 0, [], [], b"", []),
        (2, 0, [], [], b"", []),
    ]
    assert (
        rows(find_contamination(docs_df, build_benchmark(spark, [(1, prose(1, 20))])))
        == []
    )
    assert (
        rows(apply_quality_rules(docs_df, labels_df).select("n_words", "kept"))
        == [(0, False)] * 2
    )
    assert (
        score_quality(docs_df, labels_df).filter("score BETWEEN 0 AND 1").count() == 2
    )
    assert rows(write_and_digest_tokens(docs_df).select("doc_id", "start")) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 3),
    ]
    assert [spark.conf.get(name) for name in STAGING_SPARK_CONF] == original_conf
