"""Tests for pivot, unpivot and union operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tenorline.errors import InputError
from tenorline.operators.reshape import (
    literal_table,
    pivot_measures,
    pivot_values,
    union_labelled,
    unpivot_tenors,
)
from tests.support import rows


def test_unpivot_detects_tenor_columns_by_name_and_preserves_nulls(spark):
    wide_df = literal_table(
        spark,
        [("a", 1.0, None, 9.0)],
        "id string, `24M` double, dv01_6m double, dv01_total double",
    )
    assert rows(unpivot_tenors(wide_df, ["id"], "dv01")) == [
        ("a", 6, None, 0.5),
        ("a", 24, 1.0, 2.0),
    ]


def test_unpivot_raises_without_tenor_column(spark):
    with pytest.raises(InputError, match="no tenor column"):
        unpivot_tenors(
            literal_table(spark, [], "id string, dv01 double"), ["id"], "dv01"
        )


@pytest.mark.parametrize(
    ("aggregate", "expected"),
    [(F.sum, (None, 3.0, None, None)), (count, (None, 2, 0, 0))],
)
def test_pivot_creates_one_column_per_listed_class(spark, aggregate, expected):
    values = [
        (None, "a", 1.0),
        (None, "a", 2.0),
        (None, "b", None),
        (None, "unlisted", 5.0),
    ]
    long_df = literal_table(spark, values, "key string, class string, value double")
    assert rows(
        pivot_values(
            long_df,
            ["key"],
            "class",
            {name: name for name in "abc"},
            "value",
            aggregate,
        )
    ) == [expected]


def test_pivot_supports_multiple_measures(spark):
    long_df = literal_table(
        spark,
        [(1, "AA", 3, 1), (1, "AA", 2, 1)],
        "key int, rating string, move int, weight int",
    )
    wide_df = pivot_measures(
        long_df, ["key"], "rating", ["AA", "B"], {"move": F.min, "weight": F.sum}
    )
    assert wide_df.first().asDict() == {
        "key": 1,
        "move_aa": 2,
        "move_b": None,
        "weight_aa": 2,
        "weight_b": None,
    }


def test_union_preserves_duplicates_and_matches_columns_by_name(spark):
    dfs = {
        "p": literal_table(spark, [(1, 2), (1, 2)], "a int, b int"),
        "q": literal_table(spark, [(3,)], "b int"),
    }
    assert rows(union_labelled(dfs, "part")) == [
        ("p", 1, 2),
        ("p", 1, 2),
        ("q", None, 3),
    ]
