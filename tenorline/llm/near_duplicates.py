"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to the first one, so exact duplicates add no further cost.
2. An LSH forest generates candidate pairs from each document's longest-common-prefix neighbours.
3. The best candidates are verified against the full shingle sets, and the resulting edges form provisional components.
4. The remaining candidates are verified only if they would merge two components.

The forest does not generate every pair in a region that overflowed and had to be split. An exact prefix filter (Xiao
et al., 2008) over just those documents generates the remaining candidates, so overflow does not reduce recall.
"""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    max_by,
    row_number,
    shiftright,
    size,
    struct,
)

from tenorline.llm.arrays import binary_array, list_array
from tenorline.llm.components import connected_components
from tenorline.llm.corpus import (
    to_binary_texts,
    find_exact_duplicates,
    filter_by_ids,
    without,
)
from tenorline.llm.lsh_forest import Forest
from tenorline.llm.shingles import PARITY_WORDS, ShingleSets
from tenorline.llm.staging import steps, store
from tenorline.llm.texts import map_chunks
from tenorline.runtime.scratch import Materializer

SKETCH_SCHEMA = "doc_id long, size long, digest binary, signature binary"
SHINGLE_SET_SCHEMA = "doc_id long, size long, shingles array<long>, parity array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    forest: Forest | None = None,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents are connected if their Jaccard similarity, as a percentage, is at least ``percent``.
    ``component_id`` is the smallest ID in the connected component, and only that document is kept.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields a single shingle;
    a text that is null or has no words yields none and never matches. The default forest has a false negative rate of
    one in a million for pairs at the similarity threshold.
    """
    texts, forest = to_binary_texts(docs), forest or Forest.for_similarity(
        percent / 100
    )

    def compute_sketches(chunk: pa.RecordBatch) -> dict:
        shingle_sets = ShingleSets.of(chunk["text"], shingle_words)
        digests = binary_array(shingle_sets.digests().ravel(), np.full(len(chunk), 2))
        return {
            "doc_id": chunk["doc_id"],
            "size": shingle_sets.sizes,
            "digest": digests,
            "signature": forest.signatures(shingle_sets),
        }

    def compute_shingle_sets(chunk: pa.RecordBatch) -> dict:
        shingle_sets = ShingleSets.of(chunk["text"], shingle_words)
        shingles = list_array(shingle_sets.hashes.view(np.int64), shingle_sets.sizes)
        parities = list_array(
            shingle_sets.parities(), np.full(len(chunk), PARITY_WORDS)
        )
        return {
            "doc_id": chunk["doc_id"],
            "size": shingle_sets.sizes,
            "shingles": shingles,
            "parity": parities,
        }

    with steps(docs.sparkSession) as materialize:
        sketches = materialize(
            map_chunks(texts, compute_sketches, SKETCH_SCHEMA), "sketches"
        )
        duplicates = materialize(
            find_exact_duplicates(sketches.filter("size > 0"), materialize).select(
                "doc_id", "first_id"
            ),
            "copies",
        )
        candidates = materialize(
            forest.neighbours(without(sketches.filter("size > 0"), duplicates)),
            "proposals",
        )
        candidate_texts = filter_by_ids(
            texts,
            candidates.select(explode(array("low", "high")).alias("doc_id")).distinct(),
        )
        roots = _cluster_verified_pairs(
            candidates,
            materialize(
                map_chunks(candidate_texts, compute_shingle_sets, SHINGLE_SET_SCHEMA),
                "sets",
            ),
            percent,
            materialize,
        )
        members = sketches.join(duplicates, "doc_id", "left").withColumn(
            "first_id", coalesce("first_id", "doc_id")
        )
        groups = _with_component(members, "first_id", roots, "component_id")
        is_canonical = (col("doc_id") == col("component_id")).alias("kept")
        return store(
            groups.select(
                "doc_id", col("size").alias("n_shingles"), "component_id", is_canonical
            ),
            "groups",
        )


def _cluster_verified_pairs(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    materialize: Materializer,
) -> DataFrame:
    """Verify candidate pairs and return their connected components as ``node`` and ``root`` columns."""
    pairs = candidates.filter("low < high")
    overflow_sets = filter_by_ids(
        shingle_sets, candidates.filter("low = high").select(col("low").alias("doc_id"))
    )
    postings = _with_hubs(
        _select_prefix_shingles(overflow_sets, percent, materialize),
        percent,
        materialize,
    )
    hub_candidates = postings.filter(
        _meets_jaccard_threshold(
            percent, least("rest", "hub.rest"), col("size") + col("hub.size")
        )
    )
    best_candidates = pairs.groupBy("high").agg(
        max_by("low", struct("depth", "low")).alias("low")
    )
    initial_pairs = materialize(
        best_candidates.unionByName(
            _canonicalize_pairs(hub_candidates, "doc_id", "hub.doc_id")
        ).distinct(),
        "tried",
    )
    roots = connected_components(
        materialize(_verify_pairs(initial_pairs, shingle_sets, percent), "links"),
        materialize,
    )

    labelled_pairs = _with_component(
        _with_component(pairs, "low", roots, "own"), "high", roots, "other"
    )
    cross_component_pairs = (
        labelled_pairs.filter("own != other")
        .select("low", "high")
        .union(_find_cross_component_pairs(postings, shingle_sets, roots, percent))
    )
    remaining_pairs = materialize(
        cross_component_pairs.distinct().join(
            initial_pairs, ["low", "high"], "left_anti"
        ),
        "untried",
    )
    return connected_components(
        materialize(
            _verify_pairs(remaining_pairs, shingle_sets, percent), "links"
        ).union(roots),
        materialize,
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold.

    Prefiltering on sizes and parities avoids shuffling the full sets for most non-matching pairs.
    """

    def join_set_columns(df: DataFrame, *columns: str) -> DataFrame:
        for side in ("low", "high"):
            df = df.join(
                shingle_sets.select("doc_id", *columns).toDF(
                    side, *(f"{side}_{name}" for name in columns)
                ),
                side,
            )
        return df

    total_size = col("low_size") + col("high_size")
    max_overlap = least(
        "low_size",
        "high_size",
        _parity_overlap_bound("low_parity", "high_parity", total_size),
    )
    prefiltered = join_set_columns(pairs, "size", "parity").filter(
        _meets_jaccard_threshold(percent, max_overlap, total_size)
    )
    overlap = size(array_intersect("low_shingles", "high_shingles")).cast("long")
    return (
        join_set_columns(prefiltered, "shingles")
        .filter(_meets_jaccard_threshold(percent, overlap, total_size))
        .select("low", "high")
    )


def _meets_jaccard_threshold(
    percent: int, overlap: Column, total_size: Column
) -> Column:
    return 100 * overlap >= percent * (total_size - overlap)


def _parity_overlap_bound(left_col: str, right_col: str, total_size: Column) -> Column:
    """Return an upper bound on the intersection size of two sets, using their parity bitmaps."""
    hamming_distances = (
        bit_count(col(left_col)[i].bitwiseXOR(col(right_col)[i]))
        for i in range(PARITY_WORDS)
    )
    return shiftright(total_size - reduce(operator.add, hamming_distances), 1)


def _select_prefix_shingles(
    shingle_sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Select each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    ``rest`` counts the set's shingles that are at least as frequent, which bounds the overlap in that case.
    """
    postings = shingle_sets.select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1"), "shared"
    )
    frequency_rank = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    ranked = postings.join(shared_shingles, "shingle").select(
        "shingle", "doc_id", "size", frequency_rank.alias("rest")
    )
    return materialize(
        ranked.filter(100 * col("rest") >= percent * col("size")), "prefixes"
    )


def _with_hubs(
    postings: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Add each shingle's ``hub``, the most representative document in its posting list.

    Drop postings that cannot meet the threshold even against the smallest set in that list.
    """
    rarer_count = (col("size") - col("rest")).alias("rarer")
    hubs = postings.groupBy("shingle").agg(
        F.min(struct(rarer_count, "doc_id", "size", "rest")).alias("hub"),
        F.min("size").alias("smallest"),
    )
    can_match = _meets_jaccard_threshold(
        percent, col("rest"), col("size") + col("smallest")
    )
    return materialize(
        postings.join(materialize(hubs, "hubs"), "shingle").filter(can_match),
        "postings",
    )


def _find_cross_component_pairs(
    postings: DataFrame, shingle_sets: DataFrame, roots: DataFrame, percent: int
) -> DataFrame:
    """Return candidate pairs that could still merge two components.

    At least one document in each pair must be outside the component of the shared shingle's hub.
    """
    labelled_postings = _with_component(
        postings.join(shingle_sets.select("doc_id", "parity"), "doc_id"),
        "doc_id",
        roots,
        "component",
    )
    outside_hub_component = _with_component(
        labelled_postings, "hub.doc_id", roots, "hub_component"
    ).filter("component != hub_component")
    other_postings = labelled_postings.select(
        "shingle",
        struct("doc_id", "size", "rest", "parity", "component").alias("other"),
    )
    total_size = col("size") + col("other.size")
    max_overlap = least(
        "rest",
        "other.rest",
        _parity_overlap_bound("parity", "other.parity", total_size),
    )
    pairs = outside_hub_component.join(other_postings, "shingle").filter(
        "component != other.component"
    )
    return _canonicalize_pairs(
        pairs.filter(_meets_jaccard_threshold(percent, max_overlap, total_size)),
        "doc_id",
        "other.doc_id",
    )


def _canonicalize_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        least(left_col, right_col).alias("low"),
        greatest(left_col, right_col).alias("high"),
    ).filter("low < high")


def _with_component(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    joined = df.withColumn("node", col(node_col)).join(roots, "node", "left")
    return joined.withColumn(output_col, coalesce("root", "node")).drop("node", "root")
