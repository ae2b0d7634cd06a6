"""Data quality checks that fail a run, and reports of unmatched keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tenorline.errors import GrainError, InputError
from tenorline.operators.joins import join_on
from tenorline.runtime.concurrency import run_concurrently


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``InputError`` naming the table and any missing columns. Checks the schema without reading data."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"Table {table_name} lacks the column(s) {', '.join(missing)}")


def require_non_empty(inputs: Mapping[str, DataFrame]) -> None:
    """Raise ``InputError`` naming any empty inputs."""
    spark = next(iter(inputs.values())).sparkSession
    empty_flags = run_concurrently(spark, *(df.isEmpty for df in inputs.values()))
    empty_inputs = [name for name, is_empty in zip(inputs, empty_flags) if is_empty]
    if empty_inputs:
        raise InputError(f"No rows in the input(s) {', '.join(empty_inputs)}")


def check_grain(before_df: DataFrame, after_df: DataFrame, step: str) -> None:
    """Raise ``GrainError`` if ``step`` changed the row count."""
    expected, actual = run_concurrently(
        before_df.sparkSession, before_df.count, after_df.count
    )
    if actual != expected:
        raise GrainError(f"{step} turned {expected} rows into {actual}")


def find_unmatched_keys(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys for which a lookup left ``value`` null."""
    return df.filter(col(value).isNull()).select(*keys).distinct()


def find_fallback_keys(
    df: DataFrame, key: str, reference_df: DataFrame, fallback: str
) -> DataFrame:
    """Return the distinct keys missing from ``reference_df``, including null, and whether ``fallback`` is missing."""
    reference_keys_df = reference_df.select(key).distinct()
    fallback_count = (
        reference_keys_df.filter(col(key) == fallback).agg(count("*")).scalar()
    )
    unmatched_df = join_on(
        df.select(key).distinct(), reference_keys_df, [key], "left_anti"
    )
    return unmatched_df.select(
        key,
        lit(fallback).alias("fallback"),
        (fallback_count == 0).alias("fallback_missing"),
    )
