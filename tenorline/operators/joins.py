"""Equi-joins for dirty keys.

Broadcast hints are applied only after a size check or to configured values. Otherwise Spark chooses the join
strategy from table statistics, and adaptive query execution splits skewed partitions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    raise_error,
    sequence,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tenorline.functions import ColumnLike, as_column
from tenorline.functions.conditions import all_of
from tenorline.functions.text import normalize_text
from tenorline.operators.reshape import literal_table, zero_fill
from tenorline.operators.sizing import BROADCAST_THRESHOLD_BYTES, row_size_bytes
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.session import get_parallelism

# Salted blocks are assigned to tasks round-robin. Several per task balance the load when some are empty.
BLOCKS_PER_TASK = 16
PAIRS_PER_TASK = 5_000_000

# Column names shared by both sides, or a mapping from each right column to the left expression it must equal.
JoinKeys = Sequence[str] | Mapping[str, ColumnLike]


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join and drop the right side's key columns. ``nulls_match`` enables null-safe equality."""
    key_map = _normalize_join_keys(keys)
    # Project computed keys to columns first; a sort would otherwise re-evaluate them for every comparison.
    computed = {
        f"_left_{name}": key for name, key in key_map.items() if isinstance(key, Column)
    }
    join_cols = {
        f"_right_{name}": key if isinstance(key, str) else f"_left_{name}"
        for name, key in key_map.items()
    }
    condition = " AND ".join(
        f"`{lhs}` {'<=>' if nulls_match else '='} `{rhs}`"
        for rhs, lhs in join_cols.items()
    )
    if computed:
        left = left.withColumns(computed)
    return left.join(
        right.withColumnsRenamed(dict(zip(key_map, join_cols))), expr(condition), how
    ).drop(*computed, *join_cols)


def lookup(df: DataFrame, table: DataFrame, keys: JoinKeys, name: str) -> DataFrame:
    """Left join ``table``'s non-key columns onto ``df``, failing if a row has more than one match.

    The check is part of the query plan, so it needs no extra counts and fails the job before duplicates are committed.
    """
    key_map = _normalize_join_keys(keys)
    value_aggs = [
        first(column).alias(column) for column in table.columns if column not in key_map
    ]
    lookup_df = table.groupBy(*key_map).agg(count("*").alias("_matches"), *value_aggs)
    message = concat_ws(
        " ",
        lit(f"The {name} lookup would change the row count; it repeats the key"),
        *key_map.values(),
    )
    uniqueness_check = when(col("_matches") > 1, raise_error(message)).otherwise(True)
    return (
        join_on(df, lookup_df, key_map, "left")
        .filter(uniqueness_check)
        .drop("_matches")
    )


def join_normalized(
    left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``names`` columns, ignoring case and separators and keeping the left side's original values.

    The right side is deduplicated after normalization, so spelling variants do not cause fan-out.
    """
    keys = {name: normalize_text(name) for name in names}
    return join_on(left, right.withColumns(keys).distinct(), keys, how)


def join_rounded(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    float_key: str,
    scale: int,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys`` and on ``float_key`` rounded to ``scale`` decimals, as its precision differs between sides."""
    rounded_key = {float_key: F.round(float_key, scale)}
    return join_on(
        left,
        right.withColumns(rounded_key),
        _normalize_join_keys(keys) | rounded_key,
        how,
    )


def apply_overrides(
    df: DataFrame, overrides: Mapping[str, str], key: str, column: str
) -> DataFrame:
    """Replace ``column`` in rows whose ``key`` exactly matches an entry in the configured ``overrides``."""
    overrides_df = literal_table(
        df.sparkSession, overrides.items(), "_key string, _override string"
    )
    joined_df = join_on(df, broadcast(overrides_df), {"_key": key}, "left")
    return joined_df.withColumn(column, coalesce("_override", column)).drop("_override")


def flag_matches(
    df: DataFrame, other: DataFrame, keys: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``other``."""
    other_keys_df = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return join_on(df, other_keys_df, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def resolve_key(
    df: DataFrame,
    key: str,
    reference_df: DataFrame,
    fallback: str,
    output: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Set ``output`` to ``key`` if it exists in ``reference_df`` for the same ``within`` values, else ``fallback``."""
    flagged_df = flag_matches(df, reference_df, [*within, key], output)
    return flagged_df.withColumn(
        output, when(col(output), col(key)).otherwise(fallback)
    )


def join_with_fallback(
    df: DataFrame,
    table: DataFrame,
    primary: Mapping[str, ColumnLike],
    fallback: Mapping[str, ColumnLike],
) -> DataFrame:
    """Inner join one-to-many on the ``primary`` keys, using the ``fallback`` keys for unmatched rows.

    Each row's join key is first chosen by checking the distinct keys of ``table``, so fan-out happens in a single
    join and the partitioning of ``df`` is preserved when ``table`` is broadcast.
    """

    def build_key(kind: str, parts: Sequence[ColumnLike]) -> Column:
        parts = [as_column(part).cast("string") for part in parts]
        return when(
            all_of(part.isNotNull() for part in parts), array(lit(kind), *parts)
        )

    right_key = explode(
        array(
            build_key("primary", list(primary)), build_key("fallback", list(fallback))
        )
    )
    keyed_df = table.withColumn("_route", right_key).drop(*primary, *fallback)
    left_key = when(
        col("_found"), build_key("primary", list(primary.values()))
    ).otherwise(build_key("fallback", list(fallback.values())))
    return join_on(
        flag_matches(df, table, primary, "_found"), keyed_df, {"_route": left_key}
    ).drop("_found")


def densify(
    df: DataFrame, column: str, domain: Column, values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Explode each row over the constant array ``domain`` and left join ``values``, filling missing values with 0."""
    keys = [*keys, column]
    dense_df = join_on(df.withColumn(column, explode(domain)), values, keys, "left")
    return zero_fill(dense_df, [name for name in values.columns if name not in keys])


def propagate_to_children(
    values: DataFrame, bridge: DataFrame, parent: str, child: str, measure: str
) -> DataFrame:
    """Copy each parent's full ``measure`` to its children, taking the minimum when a child has several values.

    Other columns of ``values`` are kept as grouping keys. Both sides are deduplicated first to avoid extra fan-out.
    """
    keys = [name for name in values.columns if name not in (parent, measure)]
    min_measure = F.min(measure).alias(measure)
    parent_df = values.groupBy(parent, *keys).agg(min_measure)
    return (
        bridge.select(parent, child)
        .distinct()
        .join(parent_df, parent)
        .groupBy(child, *keys)
        .agg(min_measure)
    )


def resolve_surrogate_keys(
    df: DataFrame, roles: Mapping[str, tuple[DataFrame, str]], unknown: int
) -> DataFrame:
    """Add a surrogate key column for each ``key: (dimension, column)`` role.

    Each dimension has ``natural_key`` and ``member_key`` columns and may serve several roles. Unmatched rows get
    ``unknown``, and multiple matches produce multiple rows.
    """
    for key, (dimension, column) in roles.items():
        df = join_on(
            df,
            dimension.withColumnRenamed("member_key", key),
            {"natural_key": column},
            "left",
        )
    return df.fillna(unknown, list(roles))


def skew_join(
    stream: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Run a null-safe, many-to-many inner join on skewed, low-cardinality keys such as currencies.

    Work is partitioned by the ``spread_by`` column of ``stream``, never by the join key alone, so a hot key still
    uses every task. ``table`` is broadcast if its measured size fits in ``broadcast_bytes``. Otherwise both sides are
    salted, and each pair of salts forms a block of work. The task count scales with the estimated output rows. The
    estimate scans both sides, so inputs should be materialized or cheap to recompute.
    """
    spark = stream.sparkSession
    key_stats_df = table.groupBy(*keys).agg(
        F.sum(row_size_bytes(table)).alias("_bytes"), count("*").alias("_rows")
    )
    (table_bytes, max_fanout), stream_rows = run_concurrently(
        spark, key_stats_df.agg(F.sum("_bytes"), F.max("_rows")).first, stream.count
    )
    num_tasks = max(
        get_parallelism(spark),
        math.ceil(stream_rows * (max_fanout or 0) / PAIRS_PER_TASK),
    )
    if (table_bytes or 0) <= broadcast_bytes:
        return join_on(
            stream.repartition(num_tasks, spread_by),
            broadcast(table),
            keys,
            nulls_match=True,
        )
    num_salts = math.isqrt(BLOCKS_PER_TASK * num_tasks)

    def salt_and_repartition(
        df: DataFrame, salt_col: str, other_salt_col: str, hash_cols: Sequence[str]
    ) -> DataFrame:
        salted_df = df.withColumn(salt_col, pmod(F.hash(*hash_cols), lit(num_salts)))
        replicated_df = salted_df.withColumn(
            other_salt_col, explode(sequence(lit(0), lit(num_salts - 1)))
        )
        partition_id = (
            col("_table_salt") * num_salts + col("_stream_salt")
        ) % num_tasks
        return replicated_df.withColumn("_task", partition_id).repartitionById(
            num_tasks, "_task"
        )

    # Floating-point sums can differ when a task is retried, so they must not determine a row's salt.
    stable_cols = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, (StringType, IntegralType))
    ]
    left = salt_and_repartition(
        stream, "_stream_salt", "_table_salt", [spread_by]
    ).alias("stream")
    right = salt_and_repartition(
        table, "_table_salt", "_stream_salt", [*keys, *stable_cols]
    ).alias("table")
    salted_keys = [*keys, "_stream_salt", "_table_salt"]
    keys_match = all_of(
        col(f"stream.{name}").eqNullSafe(col(f"table.{name}")) for name in salted_keys
    )
    joined_df = left.join(
        right.hint("merge"), (col("stream._task") == col("table._task")) & keys_match
    )
    value_cols = [f"table.{name}" for name in table.columns if name not in keys]
    return joined_df.select(*(f"stream.{name}" for name in stream.columns), *value_cols)


def count_join_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the per-key row ``count`` of a null-safe inner join without producing the joined rows."""
    right_counts_df = right.groupBy(*keys).agg(count("*").alias("_partners"))
    counts_df = join_on(
        left.groupBy(*keys).count(), right_counts_df, keys, nulls_match=True
    )
    return counts_df.select(*keys, (col("count") * col("_partners")).alias("count"))


def _normalize_join_keys(keys: JoinKeys) -> dict[str, ColumnLike]:
    return dict(keys) if isinstance(keys, Mapping) else {name: name for name in keys}
