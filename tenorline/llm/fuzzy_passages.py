"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

Identical documents are deduplicated first. In the rest, each seed is joined to all earlier documents that contain it.
A frequent seed (flagged ``crowded``) would produce a quadratic number of matches, so it is joined only to its first
occurrence, as is every window of the minimum passage length that consists of frequent seeds. An exact duplicate
passage is therefore always paired with a document that contains it contiguously.

Seed counts and bigram counts filter out matches that cannot be part of a passage. The remaining matches are chained,
and the chains are aligned word by word, up to the document boundaries. For frequent seeds that are still not covered,
``crowded_passages`` searches all other earlier documents that contain them.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorline.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flatten_bytes,
    list_array,
    merge_spans,
    counts_to_group_ids,
    find_runs,
)
from tenorline.llm.bands import HASH_BYTES, WordRows, screen_matches
from tenorline.llm.chaining import (
    Match,
    Passage,
    iter_best_chains,
    extract_chain_passages,
    passage_through,
)
from tenorline.llm.corpus import (
    to_binary_texts,
    find_exact_duplicates,
    filter_by_ids,
    without,
)
from tenorline.llm.crowded_passages import (
    PASSAGE_SCHEMA,
    crowded_passages,
    group_seed_families,
)
from tenorline.llm.excision import remove_spans
from tenorline.llm.landmarks import find_shared_landmarks
from tenorline.llm.seeds import SimilarityCriteria
from tenorline.llm.staging import steps, store
from tenorline.llm.texts import ROW_BATCH_SIZE, TextBatch, map_chunks, map_row_batches
from tenorline.operators.sizing import broadcast_if_small
from tenorline.runtime.scratch import Materializer
from tenorline.runtime.session import get_parallelism

# Seeds with more occurrences than this are considered frequent and flagged in the "crowded" column.
FREQUENT_SEED_THRESHOLD = 32
SEED_SCHEMA = "key long, doc_id long, start int, lacking int, crowded boolean, opens_window boolean"
CANDIDATE_SCHEMA = "doc_id long, source_id long, matches array<struct<start int, source_start int, length int>>"


def find_passages(
    docs: DataFrame, min_words: int = 50, identity_percent: int = 80
) -> DataFrame:
    """Find passages of at least ``min_words`` words that are ``identity_percent`` identical to part of an earlier document.

    Returns ``doc_id`` with the word offsets ``start`` and ``end``, the smaller ``source_id`` with ``source_start``
    and ``source_end``, and the number of ``edits`` between the two. Passages may overlap. Words are delimited by
    ASCII whitespace. Null and short texts have no passages, and a document is not compared with itself.

    A passage begins and ends with an unedited word, and passages nested in another are omitted. Every exact duplicate
    passage is fully covered. Every near-duplicate passage overlaps a returned one, regardless of seed frequency.
    """
    return _find_passages_in_texts(to_binary_texts(docs), min_words, identity_percent)


def remove_passages(
    docs: DataFrame, min_words: int = 50, identity_percent: int = 80
) -> DataFrame:
    """Remove the passages found by ``find_passages``. Returns the columns of ``remove_spans`` plus ``source_ids``."""
    texts = to_binary_texts(docs)
    source_ids = sort_array(collect_set("source_id")).alias("source_ids")
    cleaned = remove_spans(
        texts,
        broadcast_if_small(_find_passages_in_texts(texts, min_words, identity_percent)),
        source_ids,
        in_words=True,
    )
    return cleaned.withColumn("source_ids", coalesce("source_ids", array()))


def _find_passages_in_texts(
    texts: DataFrame, min_words: int, identity_percent: int
) -> DataFrame:
    if not 50 <= identity_percent < 100 or min_words < 1:
        raise ValueError(
            "identity_percent must lie in 50..99 and min_words be positive"
        )
    likeness = SimilarityCriteria(min_words, identity_percent)
    with steps(texts.sparkSession) as materialize:
        hashed = texts.select(
            "doc_id", F.length("text").alias("size"), sha2("text", 256).alias("digest")
        )
        digests = materialize(hashed, "digests")
        duplicates = materialize(
            find_exact_duplicates(digests, materialize).select("doc_id", "first_id"),
            "copies",
        )
        deduplicated = without(texts, duplicates)
        text_bytes = digests.agg(F.sum("size")).first()[0] or 0
        candidates, families = _find_candidates(
            deduplicated, text_bytes, likeness, materialize
        )
        filtered_candidates = _plausible(
            deduplicated, candidates, likeness, materialize
        )
        candidate_ids = filtered_candidates.select(
            explode(array("doc_id", "source_id")).alias("doc_id")
        )
        words = materialize(
            _hash_words(
                filter_by_ids(
                    deduplicated,
                    candidate_ids.union(families.select("doc_id")).distinct(),
                ),
                np.uint32,
            ),
            "words",
        )
        aligned = _align_candidates(words, filtered_candidates, likeness, materialize)
        aligned = aligned.union(
            crowded_passages(families, words, aligned, likeness, materialize)
        )
        doc_window = Window.partitionBy("doc_id").orderBy(
            "start", desc("end"), "source_id", "edits", "source_start"
        )
        max_previous_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        outermost = (
            aligned.withColumn("reached", max_previous_end)
            .where("reached IS NULL OR end > reached")
            .drop("reached")
        )
        return store(
            outermost.union(_exact_duplicate_passages(texts, duplicates, min_words)),
            "passages",
        )


def _exact_duplicate_passages(
    texts: DataFrame, copies: DataFrame, min_words: int
) -> DataFrame:
    word_count = (F.length("words") / HASH_BYTES).cast("long").alias("size")
    doc_lengths = (
        _hash_words(filter_by_ids(texts, copies), np.uint32)
        .select("doc_id", word_count)
        .where(col("size") >= min_words)
    )
    return doc_lengths.join(copies, "doc_id").select(
        "doc_id", "first_id", lit(0), "size", lit(0), "size", lit(0)
    )


def _find_candidates(
    texts: DataFrame,
    text_bytes: int,
    likeness: SimilarityCriteria,
    materialize_result: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return groups of nearby matches with enough seeds for a passage, and the frequent seeds that need no rare ones."""
    with steps(texts.sparkSession) as materialize:
        seeds = _find_shared_seeds(texts, text_bytes, likeness, materialize).withColumn(
            "length", lit(likeness.seed_words)
        )
        occurrence = struct("doc_id", "start", "lacking", "length")
        rare_seeds = seeds.where("NOT crowded").select(
            "key", "doc_id", "start", "lacking", "length"
        )
        pairs = rare_seeds.alias("own").join(
            rare_seeds.alias("other").hint("merge"), "key"
        )
        pairs = pairs.select(
            "own.*",
            struct(*(f"other.{name}" for name in rare_seeds.columns[1:])).alias(
                "source"
            ),
        )
        frequent_seeds = seeds.where("crowded").select(
            "key", "doc_id", "start", "lacking", "length"
        )
        frequent_seeds = frequent_seeds.unionByName(
            materialize(
                _build_window_seeds(texts, seeds, likeness.min_words), "windows"
            )
        )
        first_occurrences = broadcast_if_small(
            materialize(
                frequent_seeds.groupBy("key").agg(F.min(occurrence).alias("source")),
                "firsts",
            )
        )
        pairs = pairs.unionByName(frequent_seeds.join(first_occurrences, "key"))
        seeds_needed = greatest("lacking", "source.lacking")
        match = struct(
            "source.doc_id",
            "start",
            col("source.start").alias("at"),
            "length",
            seeds_needed,
        )
        matches = (
            pairs.where("doc_id > source.doc_id")
            .select("doc_id", match.alias("match"))
            .repartition("doc_id")
        )
        matches_by_doc = matches.groupBy("doc_id").agg(
            collect_list("match").alias("matches")
        )
        candidates = materialize_result(
            map_row_batches(
                matches_by_doc,
                partial(_group_nearby_matches, likeness),
                CANDIDATE_SCHEMA,
            ),
            "candidates",
        )
        return candidates, materialize_result(
            group_seed_families(
                seeds.where("crowded AND lacking = 0").join(first_occurrences, "key")
            ),
            "families",
        )


def _find_shared_seeds(
    texts: DataFrame,
    text_bytes: int,
    likeness: SimilarityCriteria,
    materialize_result: Materializer,
) -> DataFrame:
    with steps(texts.sparkSession) as materialize:
        # One record per word is several times the size of the text, so shuffle half of the keys at a time.
        halves = (
            find_shared_landmarks(texts, partial(likeness.seeds, half), 2 * text_bytes)
            for half in (0, 1)
        )
        seeds = DataFrame.union(*(materialize(half, "shared") for half in halves))
        frequent_keys = materialize(
            seeds.where(col("total") > FREQUENT_SEED_THRESHOLD).select(
                "key", lit(True).alias("crowded")
            ),
            "crowds",
        )
        seeds = (
            seeds.drop("total")
            .join(broadcast_if_small(frequent_keys), "key", "left")
            .repartition("doc_id")
        )
        seed = struct("key", "start", col("crowded").isNotNull())
        seeds_by_doc = seeds.groupBy("doc_id").agg(collect_list(seed).alias("seeds"))
        return materialize_result(
            map_row_batches(
                seeds_by_doc, partial(_add_seed_context, likeness), SEED_SCHEMA
            ),
            "seeds",
        )


def _add_seed_context(
    likeness: SimilarityCriteria, documents: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per seed, with ``lacking`` and ``opens_window`` added.

    ``lacking`` is the number of additional seeds a passage core needs, assuming all frequent seeds match.
    ``opens_window`` is true if a window of only frequent seeds starts at this seed.
    """
    counts = documents["seeds"].value_lengths().to_numpy()
    keys, starts, is_frequent = (
        field.to_numpy(zero_copy_only=False)
        for field in documents["seeds"].flatten().flatten()
    )
    rows = counts_to_group_ids(counts)
    doc_offsets = counts_to_offsets(
        np.maximum.reduceat(starts, counts_to_offsets(counts)[:-1]) + likeness.reach + 1
    )
    positions = doc_offsets[rows] + starts
    frequent_mask = np.zeros(doc_offsets[-1], bool)
    frequent_mask[positions[is_frequent]] = True
    prefix_sums = counts_to_offsets(frequent_mask)
    seeds_per_window = likeness.min_words - likeness.seed_words + 1
    return pa.record_batch(
        {
            "key": keys,
            "doc_id": documents["doc_id"].take(rows),
            "start": starts,
            "lacking": likeness.lacking(
                frequent_mask, likeness.seed_words, either_side=True
            )[positions].astype(np.int32),
            "crowded": is_frequent,
            "opens_window": prefix_sums[positions + seeds_per_window]
            - prefix_sums[positions]
            == seeds_per_window,
        }
    )


def _build_window_seeds(texts: DataFrame, seeds: DataFrame, width: int) -> DataFrame:
    """Build an additional seed from each window of ``width`` words that contains only frequent seeds."""
    window_starts = seeds.where("opens_window")
    starts_by_doc = window_starts.groupBy("doc_id").agg(
        collect_list("start").alias("starts")
    )
    words = _hash_words(
        filter_by_ids(texts, window_starts.select("doc_id").distinct()), np.uint32
    )
    keys = transform(
        "starts",
        lambda start: xxhash64(
            substring("words", start * HASH_BYTES + 1, width * HASH_BYTES)
        ),
    )
    windows = words.join(starts_by_doc, "doc_id").select(
        "doc_id", inline(arrays_zip("starts", keys))
    )
    return windows.toDF("doc_id", "start", "key").withColumns(
        {"lacking": lit(0), "length": lit(width)}
    )


def _group_nearby_matches(
    likeness: SimilarityCriteria, documents: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep matches that have the required number of nearby matches from the same source, and group them by proximity."""
    rows = counts_to_group_ids(documents["matches"].value_lengths().to_numpy())
    fields = [
        rows,
        *(field.to_numpy() for field in documents["matches"].flatten().flatten()),
    ]
    order = np.lexsort(fields[2::-1])
    *fields, seeds_needed = (field[order] for field in fields)
    positions = (counts_to_group_ids(find_runs(*fields[:2])[1]) << 32) + fields[2]
    nearby_counts = np.searchsorted(
        positions, positions + likeness.reach
    ) - np.searchsorted(positions, positions - likeness.reach)
    rows, source_ids, *match_fields = _merge_seed_matches(
        *(field[nearby_counts >= seeds_needed] for field in fields)
    ).T
    positions = (
        counts_to_group_ids(find_runs(rows, source_ids)[1]) << 32
    ) + match_fields[0]
    group_starts = np.searchsorted(
        positions,
        merge_spans(positions, positions + match_fields[2] + likeness.reach)[0],
    )
    matches = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in match_fields], Match._fields
    )
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(rows[group_starts]),
            "source_id": source_ids[group_starts],
            "matches": list_array(matches, np.diff(group_starts, append=len(rows))),
        }
    )


def _merge_seed_matches(
    rows: np.ndarray,
    source_ids: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Merge overlapping or adjacent seed matches on the same diagonal. Returns the same five fields as sorted rows."""
    diagonals = source_starts - starts
    order = np.lexsort((diagonals, source_ids, rows))
    group_starts, counts = find_runs(rows[order], source_ids[order], diagonals[order])
    positions = (counts_to_group_ids(counts) << 32) + starts[order]
    span_starts, span_ends = merge_spans(positions, positions + lengths[order])
    seed_indices = order[group_starts[span_starts >> 32]]
    starts = span_starts % 2**32
    fields = [
        rows[seed_indices],
        source_ids[seed_indices],
        starts,
        starts + diagonals[seed_indices],
        span_ends - span_starts,
    ]
    return np.column_stack(fields)[np.lexsort(fields[2::-1])]


def _plausible(
    texts: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityCriteria,
    materialize: Materializer,
) -> DataFrame:
    """Keep the candidates whose surrounding text shares enough bigrams with the source.

    Most candidates fail this check, so each word is hashed to a single byte to keep the shuffle small.
    """
    sketches = materialize(_hash_words(texts, np.uint8), "sketches")
    for join_key, prefix in (("source_id", "source_"), ("doc_id", "")):
        starts = col(f"matches.{prefix}start")
        context_start = greatest(array_min(starts) - likeness.reach, lit(0))
        context_end = (
            array_max(
                zip_with(starts, "matches.length", lambda start, length: start + length)
            )
            + likeness.reach
        )
        candidates = candidates.join(sketches.toDF(join_key, "sketch"), join_key)
        candidates = candidates.withColumn(
            f"{prefix}words",
            substring("sketch", context_start + 1, context_end - context_start),
        ).drop("sketch")
    return materialize(
        map_row_batches(
            candidates, partial(_filter_by_pair_count, likeness), CANDIDATE_SCHEMA
        ),
        "plausible",
    )


def _filter_by_pair_count(
    likeness: SimilarityCriteria, candidates: pa.RecordBatch
) -> pa.RecordBatch:
    def encode_bigrams(column: str) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = flatten_bytes(candidates[column])
        return (counts_to_group_ids(np.diff(offsets)) << 16) | (
            words.astype(np.uint16) << 8 | np.roll(words, -1)
        ), offsets

    (doc_bigrams, offsets), in_source = encode_bigrams("words"), np.zeros(
        len(candidates) << 16, bool
    )
    in_source[encode_bigrams("source_words")[0]] = True
    has_enough_bigrams = (
        np.minimum.reduceat(likeness.lacking(in_source[doc_bigrams], 2), offsets[:-1])
        == 0
    )
    return candidates.select(["doc_id", "source_id", "matches"]).filter(
        has_enough_bigrams
    )


def _align_candidates(
    words: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityCriteria,
    materialize: Materializer,
) -> DataFrame:
    pairs = candidates.groupBy("doc_id", "source_id").agg(
        flatten(collect_list("matches")).alias("matches")
    )
    # The first document containing a seed can be the source of any number of others, so partition by doc_id to avoid skew.
    pairs = pairs.join(words.toDF("source_id", "source_words"), "source_id")
    pairs = pairs.repartition(get_parallelism(words.sparkSession), "doc_id").join(
        words, "doc_id"
    )
    return materialize(
        _map_rows(pairs, partial(_align_pairs, likeness), PASSAGE_SCHEMA), "aligned"
    )


def _align_pairs(likeness: SimilarityCriteria, pairs: pa.RecordBatch) -> Iterator[dict]:
    """Align the chains, best first, then try every alignment through each match that is still not covered.

    The best chain resolves most pairs. The matches outside it are screened in one batch, and few need alignment.
    """
    docs = WordRows.of(pairs["words"], likeness, 0)
    sources = WordRows.of(pairs["source_words"], likeness, 1)
    fields = np.column_stack(
        [pairs["matches"].flatten().field(name).to_numpy() for name in Match._fields]
    )
    pair_states, uncovered = [], []
    for row, (start, end) in enumerate(
        pairwise(counts_to_offsets(pairs["matches"].value_lengths().to_numpy()))
    ):
        matches = sorted(map(Match._make, fields[start:end].tolist()))
        best_chain, *chains = iter_best_chains(matches)
        passages = extract_chain_passages(
            docs.row(row), sources.row(row), best_chain, likeness
        )
        pair_states.append((matches, chains, passages))
        uncovered += [
            (row, *match) for match in matches if _is_outside_passages(passages, match)
        ]
    rows, starts, source_starts, lengths = (
        np.array(uncovered, np.int64).reshape(-1, 4).T
    )
    batch_matches = np.column_stack(
        [docs.starts[rows] + starts, sources.starts[rows] + source_starts, lengths]
    )
    match_candidates, chain_candidates = (
        set(compress(uncovered, mask))
        for mask in screen_matches(likeness, docs.words, sources.words, batch_matches)
    )
    for row, ids in enumerate(pairs.select(["doc_id", "source_id"]).to_pylist()):
        (matches, chains, passages), words, source_words = (
            pair_states[row],
            docs.row(row),
            sources.row(row),
        )
        for chain in chains:
            if (len(chain) > 1 or (row, *chain[0]) in chain_candidates) and any(
                _is_outside_passages(passages, match) for match in chain
            ):
                passages += extract_chain_passages(words, source_words, chain, likeness)
        for match in matches:
            if (row, *match) in match_candidates and _is_outside_passages(
                passages, match
            ):
                passages += filter(
                    None, [passage_through(words, source_words, match, likeness)]
                )
        yield from (ids | passage._asdict() for passage in passages)


def _is_outside_passages(passages: list[Passage], match: Match) -> bool:
    for passage in reversed(passages):
        if passage.start <= match.start <= passage.end - match.length:
            return False
    return True


def _hash_words(texts: DataFrame, kind: type) -> DataFrame:
    """Return the ``words`` of each text as packed hashes of dtype ``kind``."""

    def hash_chunk(chunk: pa.RecordBatch) -> dict:
        words = TextBatch(chunk["text"]).words()
        return {
            "doc_id": chunk["doc_id"],
            "words": binary_array(words.hashes.astype(kind), words.counts),
        }

    return map_chunks(texts, hash_chunk, "doc_id long, words binary")


def _map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            (row for batch in batches for row in func(batch)), ROW_BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return df.mapInArrow(map_partition, schema)
