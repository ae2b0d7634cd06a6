"""Per-key row selection. Rows are reduced map-side first, so no single task receives all rows of a hot key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenorline.functions import ColumnLike
from tenorline.operators.joins import join_on


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, for ``n`` up to its window group limit threshold of 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Unlike ``dropDuplicates``, this does not depend on partitioning."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def smallest_per_key(df: DataFrame, value_col: str) -> DataFrame:
    """Return the minimum non-null ``value_col``, grouped by all other columns."""
    return df.groupBy(*(name for name in df.columns if name != value_col)).agg(
        F.min(value_col).alias(value_col)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the rows with the maximum ``version_col`` per key, including ties. Null versions rank as oldest."""
    latest_versions = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return join_on(
        df, latest_versions, [*keys, version_col], "left_semi", nulls_match=True
    )
