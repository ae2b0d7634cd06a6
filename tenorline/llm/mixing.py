"""Mix sources according to target weights, using only DataFrame functions.

Each source's documents are concatenated in a seeded order, repeated across epochs until the source reaches its target,
and split into fixed-size blocks. A binary tree then allocates the sources' block quotas to output shards: each node
assigns its left child a multivariate hypergeometric sample of its own quotas. Shards therefore have the same
composition as under a global shuffle of the blocks, quotas are met exactly, and no step sorts more than one shard.

Each node holds a bounded group of sources. With multiple groups, the group totals are allocated first in the same way,
and each group's tree then fills the slots allocated to that group.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tenorline.llm.corpus import WORD_PATTERN, deduplicate_by_id
from tenorline.llm.staging import store
from tenorline.operators.joins import join_on
from tenorline.operators.ordered import with_running_aggregates, with_position
from tenorline.operators.sizing import broadcast_if_small
from tenorline.runtime.session import get_parallelism

# A prime larger than any block count, so modular multiplication by it permutes a source's blocks.
SHUFFLING_PRIME = 2**61 - 1
LEVELS_PER_TASK = 10
SOURCES_PER_GROUP = 256

# Maps (source name, source index) columns to a weight column. Indices are 0-based, in name order with nulls last.
WeightFunction = Callable[[Column, Column], Column]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    return lambda source, _: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(0.0),
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in name order."""
    return lambda _, source_index: get(
        lit(list(map(float, weights))), (source_index % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class SourceMix:
    """Result of ``mix_sources``.

    ``sizes``: one row per document, with ``doc_id``, ``source`` and ``size`` in words.

    ``targets``: one row per source, with ``source``, ``source_size``, ``weight``, ``target`` and block ``quota``.

    ``order``: one row per document occurrence, with ``shard``, ``position`` within the shard, ``doc_id``, ``epoch``,
    ``size`` and the number of words ``taken``. Only the last document of a source can be truncated.
    """

    sizes: DataFrame
    targets: DataFrame
    order: DataFrame

    def per_document(self) -> DataFrame:
        """Return each document's ``size``, source size and target, total words ``taken`` and assigned ``shards``."""
        usage = self.order.groupBy("doc_id").agg(
            F.sum("taken").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return (
            join_on(self.sizes, self.targets, ["source"], nulls_match=True)
            .join(usage, "doc_id", "left")
            .fillna({"taken": 0})
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                coalesce("shards", array()).alias("shards"),
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float,
    max_epochs: float,
    block_words: int = 2048,
    blocks_per_shard: int = 512,
    seed: int = 0,
) -> SourceMix:
    """Sample ``budget_share`` times the corpus word count from the sources, in proportion to their weights.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    Every source meets its target word count exactly. Null is treated as a separate source. Null or empty texts have
    size 0 and are never sampled. The result is deterministic for the same rows and ``seed``, and the number of
    sources is unlimited.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = store(
        deduplicate_by_id(docs, "text", "source").select(
            "doc_id", "source", word_count.alias("size")
        ),
        "sizes",
    )
    targets = store(
        _compute_source_targets(sizes, weights, budget_share, max_epochs, block_words),
        "targets",
    )
    total_blocks = targets.agg(F.sum("quota")).first()[0] or 0
    targets = broadcast_if_small(targets)
    num_shards = max(math.ceil(total_blocks / blocks_per_shard), 1)
    blocks = _assign_blocks_to_shards(
        split_quotas(targets, total_blocks, num_shards, seed), targets, seed
    )
    occurrences = _assign_documents_to_blocks(
        join_on(sizes, targets, ["source"], nulls_match=True),
        max_epochs,
        block_words,
        seed,
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "doc_id", "epoch"), "doc_id", "epoch"
    )
    order = occurrences.join(blocks, ["number", "block"]).withColumn(
        "position", row_number().over(shard_window) - 1
    )
    return SourceMix(
        sizes,
        targets,
        order.select("shard", "position", "doc_id", "epoch", "size", "taken"),
    )


def split_quotas(
    quotas: DataFrame,
    total_blocks: int,
    num_shards: int,
    seed: int,
    sources_per_group: int = SOURCES_PER_GROUP,
) -> DataFrame:
    """Split the ``quota`` of each source, keyed by ``number``, across equal-sized shards.

    Each output row assigns ``count`` consecutive draws from a source, starting at ``first``, to a ``shard``.
    """
    sources = quotas.filter("quota > 0").selectExpr(
        f"number DIV {sources_per_group} AS group", "number", "quota"
    )
    full_quota = struct(
        "number", lit(0).cast("long").alias("first"), col("quota").alias("count")
    )
    roots = sources.groupBy("group").agg(
        sort_array(collect_list(full_quota)).alias("parts")
    )
    num_levels = (num_shards - 1).bit_length()
    if sources.filter("group > 0").isEmpty():
        shard_columns = {
            "shard": col("cell"),
            "first": expr(
                f"CAST(cell AS DECIMAL(19)) * {total_blocks} DIV {num_shards}"
            ),
        }
        roots = roots.withColumn("high", lit(num_shards).cast("long"))
        return _allocate_by_tree_split(
            roots, lambda nodes: nodes.withColumns(shard_columns), num_levels, seed
        )
    group_quotas = store(
        sources.groupBy("group").sum("quota").toDF("number", "quota"), "group_quotas"
    )
    allocations = with_position(
        split_quotas(
            group_quotas, total_blocks, num_shards, seed + 1, sources_per_group
        ),
        ["number"],
        ["shard"],
    )
    cells = store(
        allocations.selectExpr(
            "number AS group", "position - 1 AS cell", "shard", "first"
        ),
        "cells",
    )
    roots = roots.join(cells.groupBy("group").agg(F.count("*").alias("high")), "group")
    return _allocate_by_tree_split(
        roots,
        lambda nodes: store(nodes.join(cells, ["group", "cell"]), "quota_tree"),
        num_levels,
        seed,
    )


def _allocate_by_tree_split(
    roots: DataFrame,
    resolve_cells: Callable[[DataFrame], DataFrame],
    num_levels: int,
    seed: int,
) -> DataFrame:
    """Split the quotas (``parts``) of each source ``group`` across its cells, the shards that receive its blocks.

    A node covers the cell range [``low``, ``high``), and ``before`` counts the group's blocks in earlier cells.
    ``resolve_cells`` adds the ``shard`` of each ``cell`` and ``first``, the offset of the group's first block in it.
    """

    def make_part(part: Column, first: Column, count: Column) -> Column:
        return struct(
            part["number"].alias("number"), first.alias("first"), count.alias("count")
        )

    def make_child(
        low: str, high: str, before: str, split_part: Callable[[Column, Column], Column]
    ) -> Column:
        parts = F.filter(
            zip_with("parts", "drawn", split_part), lambda part: part["count"] > 0
        ).alias("parts")
        return struct(
            col(low).alias("low"),
            col(high).alias("high"),
            col(before).alias("before"),
            parts,
        )

    zero = lit(0).cast("long")
    node_size = aggregate("parts.count", zero, lambda total, count: total + count)
    left_size = expr("first - before")
    left_counts = _multivariate_hypergeometric(
        col("parts"), node_size, left_size, xxhash64(lit(seed), "low", "high")
    )
    children = array(
        make_child(
            "low",
            "cell",
            "before",
            lambda part, n_left: make_part(part, part["first"], n_left),
        ),
        make_child(
            "cell",
            "high",
            "first",
            lambda part, n_left: make_part(
                part, part["first"] + n_left, part["count"] - n_left
            ),
        ),
    )
    nodes = roots.withColumns({"low": zero, "before": zero})
    for level in range(1, num_levels + 1):
        midpoints = resolve_cells(nodes.withColumn("cell", expr("(low + high) DIV 2")))
        nodes = (
            midpoints.withColumn("drawn", left_counts)
            .select("group", inline_outer(children))
            .filter("low < high")
        )
        if level % LEVELS_PER_TASK == 0:
            nodes = store(
                nodes.repartition(get_parallelism(nodes.sparkSession), "group", "low"),
                "quota_tree",
            )
    return store(
        resolve_cells(nodes.withColumnRenamed("low", "cell")).select(
            "shard", inline("parts")
        ),
        "shard_quotas",
    )


def hypergeometric(
    successes: Column, population: Column, draws: Column, quantile: Column
) -> Column:
    """Evaluate the hypergeometric inverse CDF at ``quantile``.

    The distribution counts successes in ``draws`` items sampled without replacement from a ``population`` containing
    ``successes`` of them. The support is truncated to within (8 standard deviations + 8) of the mean; the omitted
    probability mass is below 1e-10.
    """
    success_rate = successes / greatest(population, lit(1))
    failures_minus_draws = population - successes - draws
    mean = success_rate * draws
    half_width = (
        8
        * sqrt(
            mean
            * (1 - success_rate)
            * (population - draws)
            / greatest(population - 1, lit(1))
        )
        + 8
    )
    lower_bound = greatest(lit(0), -failures_minus_draws, floor(mean - half_width))
    support = sequence(lower_bound, least(successes, draws, ceil(mean + half_width)))

    def scan_cdf(threshold: Column) -> Column:
        """Sum the unnormalised masses and find the last value whose preceding total is at most ``threshold``."""

        def make_state(
            mass: Column, total: Column, value: Column, threshold: Column
        ) -> Column:
            return struct(
                mass.alias("mass"),
                total.alias("total"),
                value.alias("value"),
                threshold.alias("goal"),
            )

        def accumulate(acc: Column, value: Column) -> Column:
            pmf_ratio = (
                (successes - value)
                / (value + 1)
                * (draws - value)
                / (failures_minus_draws + value + 1)
            )
            selected = when(acc["total"] <= acc["goal"], value).otherwise(acc["value"])
            return make_state(
                acc["mass"] * pmf_ratio,
                acc["total"] + acc["mass"],
                selected,
                acc["goal"],
            )

        return aggregate(
            support, make_state(lit(1.0), lit(0.0), lower_bound, threshold), accumulate
        )

    return scan_cdf(quantile * scan_cdf(lit(0.0))["total"])["value"]


def _multivariate_hypergeometric(
    parts: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of ``draws`` from each part, conditioning each count on the previous ones."""

    def make_state(counts: Column, population: Column, draws: Column) -> Column:
        return struct(
            counts.alias("counts"),
            population.alias("population"),
            draws.alias("wanted"),
        )

    def sample_part(acc: Column, part: Column) -> Column:
        remaining_draws = acc["wanted"] - coalesce(
            try_element_at(acc["counts"], lit(-1)), lit(0)
        )
        count = hypergeometric(
            part["count"],
            acc["population"],
            remaining_draws,
            _hash_to_uniform(seed, part["number"]),
        )
        return make_state(
            array_append(acc["counts"], count),
            acc["population"] - part["count"],
            remaining_draws,
        )

    return aggregate(
        parts, make_state(array().cast("array<long>"), population, draws), sample_part
    )["counts"]


def _hash_to_uniform(*keys: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def _compute_source_targets(
    sizes: DataFrame,
    weights: WeightFunction,
    budget_share: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's word target and block quota by closed-form water-filling.

    Sources are sorted by cap-to-weight ratio. For each prefix, assume its sources are capped and divide the remaining
    budget among the rest. The maximum of these rates is the true number of words per unit of weight.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    source_sizes = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), expr("ceil(sqrt(count(*))) AS buckets")
    )
    ranked = with_position(
        store(source_sizes.withColumn("all", lit(0)), "sources"),
        ["all"],
        [asc_nulls_last("source")],
    )
    weighted = ranked.withColumn("number", col("position") - 1)
    weighted = store(
        weighted.withColumn("weight", weights(col("source"), col("number"))), "weights"
    )
    prefix_aggs = {"capped": (F.sum, cap), "capped_weight": (F.sum, weight)}
    total_aggs = {"total_size": (F.sum, "source_size"), "total_weight": (F.sum, weight)}
    running_totals = with_running_aggregates(
        weighted,
        ["all"],
        [try_divide(cap, weight).asc_nulls_last(), "number"],
        prefix_aggs,
        total_aggs,
    )
    remaining_budget = col("total_size") * float(budget_share) - zeroifnull("capped")
    rate = try_divide(
        remaining_budget, col("total_weight") - zeroifnull("capped_weight")
    )
    words_per_weight = (
        running_totals.filter(weight > 0).agg(F.max(rate)).first()[0] or 0.0
    )
    return (
        weighted.select("source", "source_size", "buckets", "number", "weight")
        .withColumn("target", least(cap, weight * words_per_weight))
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("quota", ceil(col("words") / block_words))
    )


def _assign_blocks_to_shards(
    shard_quotas: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Assign each block to exactly one shard by giving shards disjoint ranges of each source's permuted blocks."""
    draws = shard_quotas.join(targets.select("number", "quota"), "number")
    draws = draws.withColumn(
        "draw", explode(sequence("first", col("first") + col("count") - 1))
    )
    permuted = col("draw").cast("decimal(17)") * SHUFFLING_PRIME + xxhash64(
        lit(seed), "number"
    )
    return draws.select(
        "number", pmod(permuted, "quota").cast("long").alias("block"), "shard"
    )


def _assign_documents_to_blocks(
    docs: DataFrame, max_epochs: float, block_words: int, seed: int
) -> DataFrame:
    """Return one row per document occurrence, with the block in which it starts.

    A source with n documents is sorted in sqrt(n) random buckets, limiting each window partition to about sqrt(n) rows.
    """
    docs = docs.filter("size > 0").withColumn(
        "lot", _hash_to_uniform(lit(seed), "doc_id")
    )
    docs = docs.withColumn("bucket", floor(col("lot") * col("buckets")))
    bucket_totals = docs.groupBy("number", "bucket").agg(F.sum("size").alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy("number").orderBy("bucket")
    ) - col("total")
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("number", "bucket").orderBy("lot", "doc_id")
    ) - col("size")
    return (
        docs.withColumn("in_bucket", offset_in_bucket)
        .join(
            bucket_totals.select(
                "number", "bucket", bucket_offset.alias("before_bucket")
            ),
            ["number", "bucket"],
        )
        .withColumn(
            "epoch", explode(sequence(lit(0), lit(max(math.ceil(max_epochs) - 1, 0))))
        )
        .withColumn("start", expr("epoch * source_size + before_bucket + in_bucket"))
        .filter("start < words")
        .withColumns(
            {
                "taken": expr("least(size, words - start)"),
                "block": expr(f"start DIV {block_words}"),
            }
        )
        .select("number", "block", "doc_id", "epoch", "size", "taken")
    )
