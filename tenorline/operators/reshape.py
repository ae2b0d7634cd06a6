"""Reshaping between wide and long formats."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorline.errors import InputError
from tenorline.functions import ColumnLike, as_column
from tenorline.functions.numbers import zero_if_null

Aggregate = Callable[[ColumnLike], Column]

# Tenor column names encode the tenor in months: "dv01_24m", or just "24M" in raw feed extracts.
TENOR_COLUMN_PATTERN = re.compile(r"(?:dv01_)?([0-9]+)m", re.IGNORECASE)


def tenor_columns(columns: Sequence[str]) -> dict[str, int]:
    """Map tenor columns to months, in ascending order. Raise ``InputError`` if there are none or a tenor is duplicated."""
    months = {
        name: int(match[1])
        for name in columns
        if (match := TENOR_COLUMN_PATTERN.fullmatch(name))
    }
    if not months:
        raise InputError(
            f"Table dv01_positions has no tenor column such as dv01_12m among {list(columns)}"
        )
    if len(set(months.values())) < len(months):
        raise InputError(
            f"Table dv01_positions has two columns for one tenor among {list(months)}"
        )
    return dict(sorted(months.items(), key=lambda item: item[1]))


def align_tenors(dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Rename each tenor column to match the first DataFrame that contains that tenor."""
    canonical_names: dict[int, str] = {}
    return [
        df.withColumnsRenamed(
            {
                name: canonical_names.setdefault(months, name)
                for name, months in tenor_columns(df.columns).items()
            }
        )
        for df in dfs
    ]


def unpivot_tenors(
    df: DataFrame, id_cols: Sequence[ColumnLike], value_col: str
) -> DataFrame:
    """Unpivot the tenor columns into rows with ``tenor_months`` and ``tenor`` in years. Nulls are preserved."""
    columns_by_months = {
        months: name for name, months in tenor_columns(df.columns).items()
    }
    return unpivot_labelled(
        df, id_cols, columns_by_months, "tenor_months", value_col
    ).withColumn("tenor", col("tenor_months") / 12)


def unpivot_labelled(
    df: DataFrame,
    id_cols: Sequence[ColumnLike],
    measures: Mapping[Any, ColumnLike],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and ``label: measure`` entry. Null measures are preserved."""
    long_df = df.select(
        *id_cols, posexplode(array(*measures.values())).alias(label_col, value_col)
    )
    return long_df.withColumn(label_col, lit(list(measures))[col(label_col)])


def pivot_cells(
    pivot_col: ColumnLike,
    values_by_alias: Mapping[str, Any],
    measure: ColumnLike,
    agg_func: Aggregate,
) -> list[Column]:
    """Build a conditional aggregate per ``alias: value`` entry, over the rows where ``pivot_col`` equals the value.

    The aggregates run in a single pass. ``F.sum`` gives a sum per category (null if absent) and ``F.count`` a count.
    """
    pivot_col, measure = as_column(pivot_col), as_column(measure)
    return [
        agg_func(when(pivot_col == value, measure)).alias(name)
        for name, value in values_by_alias.items()
    ]


def pivot_values(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    pivot_col: str,
    values_by_alias: Mapping[str, Any],
    measure: str,
    agg_func: Aggregate,
) -> DataFrame:
    """Group by ``keys`` and pivot the listed values of ``pivot_col``. Uses one shuffle where ``pivot`` needs two."""
    return df.groupBy(*keys).agg(
        *pivot_cells(pivot_col, values_by_alias, measure, agg_func)
    )


def pivot_measures(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    pivot_col: str,
    values: Sequence[str],
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Pivot each ``measure: aggregate`` entry into columns named ``<measure>_<value in lower case>``."""
    agg_exprs = [
        expr
        for measure, agg_func in measures.items()
        for expr in pivot_cells(
            pivot_col,
            {f"{measure}_{value.lower()}": value for value in values},
            measure,
            agg_func,
        )
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def union_feeds(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs_by_label: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_feeds(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def zero_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns. Unlike ``fillna``, this preserves NaN."""
    return df.withColumns({name: zero_if_null(name) for name in columns})


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a possibly empty DataFrame of literals that the optimizer treats as a local relation of known size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
