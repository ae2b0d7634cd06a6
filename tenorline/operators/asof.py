"""Backward as-of join on dates, without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    year,
)

from tenorline.operators.joins import join_on
from tenorline.operators.reshape import union_feeds


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_date: str,
    right_date: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the latest right row with the same ``by`` key on or before its date, or nulls if unmatched.

    ``right`` must be unique by key and date. It is unioned with only the distinct left dates and forward-filled per
    calendar year, with each year seeded by the latest row from earlier years. No window partition exceeds 733 rows,
    regardless of key skew in ``left``.
    """
    left_dates = left.select(*by, col(left_date).alias("_day")).dropna().distinct()
    right_records = right.dropna(subset=[*by, right_date]).select(
        *by,
        col(right_date).alias("_day"),
        year(right_date).alias("_year"),
        struct(
            right_date,
            *(name for name in right.columns if name not in (*by, right_date)),
        ).alias("_quote"),
    )
    max_year = left_dates.agg(F.max(year("_day"))).scalar()
    next_year = col("_year") + 1
    carryover_records = (
        right_records.groupBy(*by, "_year")
        .agg(F.max("_quote").alias("_quote"))
        .withColumn("_later_years", sequence(next_year, greatest(next_year, max_year)))
        .select(*by, explode("_later_years").alias("_year"), "_quote")
    )
    lookup_dates = left_dates.withColumns({"_year": year("_day"), "_asked": lit(True)})
    year_to_date_window = Window.partitionBy(*by, "_year").orderBy(
        asc_nulls_first("_day")
    )
    matches = (
        union_feeds([carryover_records, right_records, lookup_dates])
        .withColumn("_quote", F.max("_quote").over(year_to_date_window))
        .filter("_asked")
        .select(*by, col("_day").alias(left_date), "_quote.*")
    )
    return join_on(left, matches, [*by, left_date], "left")
