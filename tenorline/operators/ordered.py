"""Running aggregates and row positions in ordered groups of any size.

A window function processes each group in one task. To handle skew, group sizes are counted first: regular groups use
a plain window, while hot groups are range-partitioned into slices that are processed separately and combined using
their subtotals.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tenorline.functions import ColumnLike, as_column
from tenorline.functions.numbers import zero_if_null
from tenorline.operators.joins import join_on
from tenorline.operators.reshape import Aggregate, union_feeds
from tenorline.operators.sizing import broadcast_if_small
from tenorline.runtime.scratch import materialize
from tenorline.runtime.session import get_parallelism

HOT_GROUP_ROWS = 200_000
SLICE_ROWS = 2_000_000
TASK_ROWS = 250_000

# Maps output name to (aggregate, input). The aggregate must be able to merge its partial results, like sum, min or max.
AggregateSpecs = Mapping[str, tuple[Aggregate, ColumnLike]]
Transform = Callable[[DataFrame], DataFrame]
DecumulationMethod = Literal["prior_sum", "lag"]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    earlier: AggregateSpecs,
    totals: AggregateSpecs | None = None,
    *,
    distinct: bool = False,
    partition_by: Sequence[str] | None = None,
    then: Transform = lambda rows: rows,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add aggregates over each group's strictly preceding rows (``earlier``) and over the entire group (``totals``).

    ``order_by`` should produce few ties, because tied rows stay in one range partition. ``distinct`` deduplicates
    rows first. Regular groups are shuffled once, by all ``keys`` or by their subset ``partition_by``. A follow-up
    transform within those groups can be passed as ``then``, and needs no extra shuffle even when other groups are
    hot. ``df`` is read more than once, so it should be materialized or cheap to recompute.
    """
    totals, partition_by = totals or {}, partition_by or keys

    def with_inputs(rows: DataFrame) -> DataFrame:
        inputs = {
            name: as_column(value) for name, (_, value) in {**earlier, **totals}.items()
        }
        return (rows.distinct() if distinct else rows).withColumns(inputs)

    def aggregate_regular(rows: DataFrame) -> DataFrame:
        # By default Spark sizes tasks by compressed bytes, a poor estimate of sort and hash table memory.
        tasks = math.ceil((regular_rows or 0) / TASK_ROWS)
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitioned_df = (
            rows.repartition(max(tasks, cores), *partition_by)
            if tasks > 1
            else rows.repartition(*partition_by)
        )
        return then(
            _aggregate_over_window(
                with_inputs(partitioned_df), keys, order_by, earlier, totals
            )
        )

    counts_df = df.groupBy(*partition_by).agg(count("*").alias("_rows"))
    is_hot = col("_rows") > hot_group_rows
    hot_rows, regular_rows = counts_df.agg(
        *(F.sum(when(cond, col("_rows"))) for cond in (is_hot, ~is_hot))
    ).first()
    if not hot_rows:
        return aggregate_regular(df)
    hot_keys_df = broadcast_if_small(
        materialize(counts_df.filter(is_hot).select(*partition_by), "hot_keys")
    )
    hot_df = with_inputs(
        join_on(df, hot_keys_df, partition_by, "left_semi", nulls_match=True)
    )
    num_slices = max(get_parallelism(df.sparkSession), hot_rows // SLICE_ROWS)
    return aggregate_regular(
        join_on(df, hot_keys_df, partition_by, "left_anti", nulls_match=True)
    ).unionByName(
        then(_aggregate_in_slices(hot_df, keys, order_by, earlier, totals, num_slices))
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    weight: ColumnLike | None = None,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size``. A row with ``weight`` w spans w positions and gets the last."""
    weight = lit(1) if weight is None else as_column(weight)
    sum_spec = (F.sum, weight)
    ranked_df = with_running_aggregates(
        df,
        keys,
        order_by,
        {"position": sum_spec},
        {"group_size": sum_spec},
        hot_group_rows=hot_group_rows,
    )
    return ranked_df.withColumn("position", coalesce("position", lit(0)) + weight)


def decumulate(
    df: DataFrame,
    keys: Sequence[str],
    step: str,
    value: str,
    output: str,
    method: DecumulationMethod = "prior_sum",
    *,
    partition_by: Sequence[str] | None = None,
    then: Transform = lambda rows: rows,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Convert cumulative values to increments in ``step`` order.

    Rows are deduplicated, and ties are broken by value with nulls last. ``prior_sum`` subtracts all preceding values,
    so 1, 3, 6, 10 gives 1, 2, 2, 0. ``lag`` subtracts only the previous non-null value, which gives 1, 2, 3, 4. See
    ``with_running_aggregates`` for the keyword-only options.
    """
    if method == "prior_sum":
        agg_spec, baseline_col = (F.sum, value), "_earlier"
    elif method == "lag":
        agg_spec, baseline_col = (
            F.max,
            when(col(value).isNotNull(), struct(step, value)),
        ), f"_earlier.{value}"
    else:
        raise ValueError(f"Unknown decumulation method {method!r}")

    def with_delta(rows: DataFrame) -> DataFrame:
        return then(
            rows.withColumn(output, col(value) - zero_if_null(baseline_col)).drop(
                "_earlier"
            )
        )

    options = {
        "distinct": True,
        "partition_by": partition_by,
        "then": with_delta,
        "hot_group_rows": hot_group_rows,
    }
    return with_running_aggregates(
        df, keys, [step, asc_nulls_last(value)], {"_earlier": agg_spec}, **options
    )


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    earlier: AggregateSpecs,
    totals: AggregateSpecs,
) -> DataFrame:
    """Replace each spec's input column with its window aggregate."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            name: aggregate(name).over(preceding_window)
            for name, (aggregate, _) in earlier.items()
        }
        | {
            name: aggregate(name).over(full_window)
            for name, (aggregate, _) in totals.items()
        }
    )


def _aggregate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    earlier: AggregateSpecs,
    totals: AggregateSpecs,
    num_slices: int,
) -> DataFrame:
    """Compute window aggregates per range partition, seeding each with one row that aggregates all preceding ranges."""
    # Range boundaries are sampled; materializing keeps them consistent for both consumers and across task retries.
    partitioned_df = rows.repartitionByRange(num_slices, *keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    sliced_df = materialize(partitioned_df, "slices")
    subtotals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(
            aggregate(name).alias(name)
            for name, (aggregate, _) in {**earlier, **totals}.items()
        )
    )
    seed_rows_df = _aggregate_over_window(
        subtotals_df, keys, ["_slice"], earlier, totals
    )
    seeded_df = union_feeds(
        [sliced_df.drop(*totals).withColumn("_real", lit(True)), seed_rows_df]
    )
    aggregated_df = _aggregate_over_window(
        seeded_df,
        [*keys, "_slice"],
        [asc_nulls_first("_real"), *order_by],
        earlier,
        totals,
    )
    return aggregated_df.filter("_real").drop("_real", "_slice")
