"""Exact and approximate order statistics that never hold a group in memory."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    ceil,
    col,
    isnan,
    least,
    lit,
    log2,
    nanvl,
    when,
)

from tenorline.functions import ColumnLike
from tenorline.functions.conditions import any_of
from tenorline.functions.numbers import quantile_rank
from tenorline.operators.joins import join_on
from tenorline.operators.ordered import HOT_GROUP_ROWS, with_position
from tenorline.operators.reshape import pivot_values, union_feeds, unpivot_labelled
from tenorline.operators.sizing import broadcast_if_small
from tenorline.runtime.scratch import materialize

# Gives the wanted rank, from 1, for the number of values in a group.
RankRule = Callable[[Column], Column]

BINS_PER_DOUBLING = 16
# Every finite double other than 0 lies between 2^-1100 and 2^1100 in size.
EXPONENT_LIMIT = 1100


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, RankRule],
    sort_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Per key, ``value_count`` and the k-th smallest non-null value for each named rank; null if there are fewer.

    Up to ``sort_rows`` values are simply sorted. Beyond that a histogram finds the few bins that hold the ranks, and
    only their values are shuffled. ``df`` is read more than once and must give the same values each time.
    """

    def holds_a_rank(first: Column, last: Column, count: Column) -> Column:
        return any_of(rule(count).between(first, last) for rule in ranks.values())

    tallies = _with_unit_weight(df.select(*keys, value), value)
    if df.count() > sort_rows:
        near, stand_ins = _prune_histogram_bins(tallies, keys, value, holds_a_rank)
        distinct_values = near.groupBy(*keys, value).agg(
            F.sum("_weight").alias("_weight")
        )
        tallies = materialize(distinct_values.unionByName(stand_ins), "tallies")
    placed = with_position(tallies, keys, [value], "_weight", sort_rows)
    picks = (
        F.min(when(col("position") >= rule(col("group_size")), col(value))).alias(name)
        for name, rule in ranks.items()
    )
    return placed.groupBy(*keys).agg(F.max("group_size").alias("value_count"), *picks)


def nearest_rank(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, ColumnLike], level: float
) -> DataFrame:
    """Per key, the ceil(n * level)-th smallest value of each ``output: measure`` entry, ranked independently."""
    long = unpivot_labelled(
        df, keys, dict(enumerate(measures.values())), "_measure", "_value"
    )
    found = values_at_ranks(
        long,
        [*keys, "_measure"],
        "_value",
        {"_found": lambda count: quantile_rank(count, level)},
    )
    return pivot_values(
        found,
        keys,
        "_measure",
        {name: i for i, name in enumerate(measures)},
        "_found",
        F.min,
    )


def upper_tail(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_break: str,
    level: float,
    sort_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Each key's rows from rank ceil(n * level) upwards, with their ``position`` and the ``group_size`` n.

    Beyond ``sort_rows`` rows, only the histogram bins that reach into the tail are sorted. ``df`` is read more than
    once and must give the same values each time.
    """
    rows = _with_unit_weight(df, value)
    if df.count() > sort_rows:
        parts = _prune_histogram_bins(
            rows,
            keys,
            value,
            lambda _, last, count: last >= quantile_rank(count, level),
        )
        rows = materialize(union_feeds(parts), "tail")
    placed = with_position(rows, keys, [value, tie_break], "_weight", sort_rows)
    return placed.filter(col("position") >= quantile_rank("group_size", level)).drop(
        "_weight"
    )


def approximate_quantiles(
    value: str, levels: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Aggregates from one mergeable sketch, each within ``1 / accuracy`` of its level in rank.

    The sketch cannot order NaN, so NaN enters it as infinity and comes back where the level lies beyond all numbers.
    """
    sketch = approx_percentile(
        nanvl(value, lit(float("inf"))), list(levels.values()), accuracy
    )
    greatest_number = F.max(when(~isnan(value), col(value)))
    return [
        when(sketch[i] <= greatest_number, sketch[i])
        .otherwise(F.max(value))
        .alias(name)
        for i, name in enumerate(levels)
    ]


def _with_unit_weight(df: DataFrame, value: str) -> DataFrame:
    return df.filter(col(value).isNotNull()).withColumn("_weight", lit(1))


def _prune_histogram_bins(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    is_wanted: Callable[[Column, Column, Column], Column],
) -> tuple[DataFrame, DataFrame]:
    """The rows of the wanted histogram bins, and for each other bin one stand-in that carries its whole weight.

    ``is_wanted`` sees a bin's first and last rank and the size of its group.
    """
    binned = rows.withColumn("_bin", _logarithmic_bin(col(value)))
    weight = F.sum("_weight")
    group = Window.partitionBy(*keys)
    histogram = binned.groupBy(*keys, "_bin").agg(
        F.min(value).alias(value), weight.alias("_weight")
    )
    last = weight.over(group.orderBy("_bin"))
    marked = histogram.withColumn(
        "_wanted", is_wanted(last - col("_weight") + 1, last, weight.over(group))
    )
    histogram = materialize(marked, "histogram")
    wanted = broadcast_if_small(histogram.filter("_wanted").select(*keys, "_bin"))
    near = join_on(binned, wanted, [*keys, "_bin"], "left_semi", nulls_match=True).drop(
        "_bin"
    )
    return near, histogram.filter("NOT _wanted").select(*keys, value, "_weight")


def _logarithmic_bin(value: Column) -> Column:
    """A bin number that never falls as the value rises, and needs no knowledge of the values' range."""
    exponent = least(log2(F.abs(value)), lit(EXPONENT_LIMIT)) + EXPONENT_LIMIT
    size = ceil(exponent * BINS_PER_DOUBLING)
    return when(value > 0, size).when(value < 0, -size).otherwise(0)
