import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tenorline.llm.corpus import DOCUMENT_COLUMNS
from tenorline.llm.staging import store
from tenorline.operators.reshape import literal_table
from tests.llm.samples import documents, junk, prose, with_edge_case_texts
from tests.llm.test_token_store import WORD_TOKENIZER
from tests.support import rows

BENCHMARK_ITEM = prose(900, 30)
CLEAN_TEXTS = [prose(seed, 80 + seed) for seed in range(300)]
BAD_TEXTS = {
    "junk": junk(1, 90),
    "near copy": f"{CLEAN_TEXTS[5]} again",
    "leak": f"{prose(901, 90)} {BENCHMARK_ITEM}",
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    positive_labels = [(3 * index - 7, 1) for index in range(0, len(CLEAN_TEXTS), 2)]
    literal_table(spark, positive_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    literal_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = with_edge_case_texts(
        [*CLEAN_TEXTS, *BAD_TEXTS.values(), *(junk(seed, 90) for seed in range(2, 90))]
    )
    clean_ids = list(texts)[: len(CLEAN_TEXTS)]
    bad_ids = list(texts)[len(CLEAN_TEXTS) :][: len(BAD_TEXTS)]
    docs_df, ids_by_stage = (
        documents(spark, texts, lambda doc_id: ("a", None)[doc_id % 2]),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, folder), name)
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        assert all(text == texts[doc_id] for doc_id, text, *_ in docs_df.collect())
        ids_by_stage.append([doc_id for [doc_id] in rows(docs_df.select("doc_id"))])
    for stage_number, ids in enumerate(ids_by_stage[:3], 1):
        assert [
            doc_id for doc_id in ids if doc_id <= bad_ids[-1]
        ] == clean_ids + bad_ids[stage_number:]
    assert set(ids_by_stage[3]) <= set(ids_by_stage[2]) and len(
        set(ids_by_stage[3])
    ) < len(ids_by_stage[3])

    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    encoded = (
        tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        for doc_id in ids_by_stage[3]
    )
    checksums = [zlib.crc32(np.array([*ids, 2], "<u4")) for ids in encoded]
    digests_df = corpus_pipeline.encode_tokens(spark, docs_df, folder)
    assert rows(digests_df.select("doc_id", "ids_crc32")) == list(
        zip(ids_by_stage[3], checksums)
    )


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, {}).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
