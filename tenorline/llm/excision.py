"""Remove spans from document texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list

from tenorline.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flatten_lists,
    list_array,
    merge_spans,
)
from tenorline.llm.texts import TextBatch, map_chunks


def remove_spans(
    texts: DataFrame, spans: DataFrame, *aggregations: Column, in_words: bool = False
) -> DataFrame:
    """Remove the half-open ``spans`` (``doc_id``, ``start``, ``end``), which may overlap, from binary ``texts``.

    Returns one row per text with ``doc_id``, ``n_bytes``, the byte offsets ``span_starts`` and ``span_ends`` of its
    merged spans, the remaining bytes in ``kept``, and any ``aggregations`` over its spans (null if it has none).
    Input spans are byte offsets, or word offsets if ``in_words`` is set.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        *(collect_list(name).alias(name) for name in ("start", "end")), *aggregations
    )
    agg_dtypes = dict(spans_by_doc.dtypes[3:])

    def remove_chunk_spans(chunk: pa.RecordBatch) -> dict:
        batch = TextBatch(chunk["text"])
        (starts, rows), (ends, _) = flatten_lists(chunk["start"]), flatten_lists(
            chunk["end"]
        )
        if in_words:
            words = batch.words()
            word_offsets = counts_to_offsets(words.counts)[rows]
            starts = words.starts[word_offsets + starts]
            ends = words.ends[word_offsets + ends - 1]
        else:
            starts = batch.bounds[rows] + starts
            ends = batch.bounds[rows] + ends
        # Add a one-byte gap between texts so that spans of adjacent texts are not merged.
        starts, ends = merge_spans(starts + rows, ends + rows)
        rows = (
            np.searchsorted(batch.bounds + np.arange(len(batch) + 1), starts, "right")
            - 1
        )
        starts = starts - rows
        ends = ends - rows
        counts = np.bincount(rows, minlength=len(batch))
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": batch.lengths,
            "span_starts": list_array(starts - batch.bounds[rows], counts),
            "span_ends": list_array(ends - batch.bounds[rows], counts),
            "kept": binary_array(*batch.without(starts, ends)),
            **{name: chunk[name] for name in agg_dtypes},
        }

    schema = "doc_id long, n_bytes long, span_starts array<long>, span_ends array<long>, kept binary"
    schema += "".join(f", {name} {dtype}" for name, dtype in agg_dtypes.items())
    return map_chunks(
        texts.join(spans_by_doc, "doc_id", "left"), remove_chunk_spans, schema
    )
