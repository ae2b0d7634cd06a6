"""Select loads from tables that retain their full load history.

Loads are identified by a single aggregation over just the timestamp and date columns, then selected with a literal
filter. This avoids shuffling the full rows and enables partition pruning on tables partitioned by date or timestamp.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, desc, sort_array

from tenorline.functions.dates import stamp_literal
from tenorline.operators.joins import join_on
from tenorline.operators.reshape import literal_table, union_labelled
from tenorline.operators.selection import get_latest_per_key
from tenorline.runtime.concurrency import run_concurrently
from tenorline.sources.schemas import LOAD_TS

# Maximum number of selected loads to inline as literals before falling back to a distributed join.
MAX_LITERAL_LOADS = 1_000


def get_high_watermark(df: DataFrame, column: str = LOAD_TS) -> datetime | None:
    """Return the latest load timestamp, or None if the table is empty."""
    return df.agg(F.max(column)).first()[0]


def filter_after_watermark(
    df: DataFrame, watermark: datetime | None, before: datetime | None = None
) -> DataFrame:
    """Return rows with a load timestamp strictly between ``watermark`` and ``before``; None means unbounded."""
    filtered_df = (
        df if watermark is None else df.filter(col(LOAD_TS) > stamp_literal(watermark))
    )
    return (
        filtered_df
        if before is None
        else filtered_df.filter(col(LOAD_TS) < stamp_literal(before))
    )


def get_load_at(df: DataFrame, load_ts: datetime | None) -> DataFrame:
    """Return the rows loaded at ``load_ts``, or an empty DataFrame if it is None."""
    return (
        df.limit(0)
        if load_ts is None
        else df.filter(col(LOAD_TS) == stamp_literal(load_ts))
    )


def get_latest_load(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Filter by ``condition``, then return the latest load. Newer loads with no matching rows are ignored."""
    filtered_df = df if condition is None else df.filter(condition)
    return get_load_at(filtered_df, get_high_watermark(filtered_df))


def get_latest_load_per_key(
    df: DataFrame, keys: Sequence[str], max_literals: int = MAX_LITERAL_LOADS
) -> DataFrame:
    """Return the latest load for each combination of ``keys``, such as a feed, business date or dimension."""
    max_ts_df = df.groupBy(*keys).agg(F.max(LOAD_TS).alias(LOAD_TS))
    latest_loads = max_ts_df.take(max_literals + 1)
    if len(latest_loads) > max_literals:
        return get_latest_per_key(df, keys, LOAD_TS)
    # Unlike timestamp filters, key filters enable Parquet row group skipping.
    for key in keys:
        if None not in (values := {load[key] for load in latest_loads}):
            df = df.filter(col(key).isin(sorted(values)))
    timestamps = sorted({load[LOAD_TS] for load in latest_loads})
    if len(timestamps) < 2:
        return get_load_at(df, max(timestamps, default=None))
    candidates_df = df.filter(col(LOAD_TS).isin(*map(stamp_literal, timestamps)))
    latest_loads_df = literal_table(df.sparkSession, latest_loads, max_ts_df.schema)
    return join_on(
        candidates_df,
        broadcast(latest_loads_df),
        [*keys, LOAD_TS],
        "left_semi",
        nulls_match=True,
    )


def latest_period(df: DataFrame, date_column: str, on: date | None = None) -> DataFrame:
    """Return the latest load for business date ``on``, which defaults to the most recent date.

    A late reload of an older date does not take precedence over a newer date.
    """
    if on is not None:
        return get_latest_load(df, col(date_column) == on)
    periods_df = (
        df.dropna(subset=[date_column])
        .groupBy(date_column)
        .agg(F.max(LOAD_TS).alias(LOAD_TS))
    )
    latest_row = periods_df.orderBy(desc(date_column)).first()
    if latest_row is None:
        return df.limit(0)
    return get_load_at(
        df.filter(col(date_column) == latest_row[date_column]), latest_row[LOAD_TS]
    )


def get_latest_period_per_part(
    df: DataFrame,
    filters: Mapping[Any, Column],
    date_column: str,
    label_column: str,
    on: date | None = None,
) -> DataFrame:
    """Return the latest period for each subset of a feed, defined by a ``label: condition`` entry in ``filters``.

    Each subset is resolved separately because subsets arrive and are reloaded independently.
    """
    steps = (
        partial(latest_period, df.filter(condition), date_column, on)
        for condition in filters.values()
    )
    return union_labelled(
        dict(zip(filters, run_concurrently(df.sparkSession, *steps))), label_column
    )


def list_business_dates(df: DataFrame, date_column: str) -> list[date]:
    """Return the distinct business dates in ascending order.

    The result is safe to collect at any table size because it has at most one entry per calendar day.
    """
    return df.agg(sort_array(collect_set(date_column))).first()[0]
