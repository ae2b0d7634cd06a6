"""Arithmetic on short fixed-length arrays, such as a curve with one element per tenor.

Expressions are unrolled per element so that they support code generation, whereas Spark's higher-order array
functions are interpreted. Arrays are passed by column name.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product, skipping pairs that contain a null. Return 0 if all pairs are skipped."""
    return expr(
        " + ".join(
            f"coalesce(get(`{left}`, {i}) * get(`{right}`, {i}), 0D)"
            for i in range(length)
        )
    )


def count_non_null(vector: str, length: int) -> Column:
    """Count the non-null elements."""
    return expr(
        " + ".join(f"if(get(`{vector}`, {i}) IS NULL, 0L, 1L)" for i in range(length))
    )


def fill_null_entries(vector: str, length: int) -> Column:
    """Replace null elements with 0."""
    return _build_array_expr(f"coalesce(get(`{vector}`, {{i}}), 0D)", length)


def vector_sum(vector: str, length: int) -> Column:
    """Aggregate a group into its element-wise sum."""
    return _build_array_expr(f"sum(get(`{vector}`, {{i}}))", length)


def vector_min(vector: str, length: int) -> Column:
    """Aggregate a group into its element-wise minimum, ignoring nulls."""
    return _build_array_expr(f"min(get(`{vector}`, {{i}}))", length)


def pivot_to_vector(
    agg_func: str, index_col: str, value_col: str, length: int
) -> Column:
    """Pivot a group into an array whose element i is the SQL ``agg_func`` of ``value_col`` where ``index_col`` is i."""
    return _build_array_expr(
        f"{agg_func}(if(`{index_col}` = {{i}}, `{value_col}`, NULL))", length
    )


def dense_vector(index: Column, value: Column, length: int) -> Column:
    """Aggregate a group's ``(index, value)`` pairs into a dense array of any ``length``, filling gaps with 0."""

    def make_entry(index: Column, value: Column) -> Column:
        return struct(index.cast("int").alias("index"), value.alias("value"))

    def pad_with_zeros(prev_index: Column, entry: Column) -> Column:
        return array_append(
            array_repeat(lit(0.0), entry["index"] - prev_index - 1), entry["value"]
        )

    entries = sort_array(
        collect_list(when(index.isNotNull(), make_entry(index, value)))
    )
    with_sentinel = array_append(entries, make_entry(lit(length), lit(0.0)))
    return F.slice(
        flatten(
            zip_with(array_prepend(entries["index"], -1), with_sentinel, pad_with_zeros)
        ),
        1,
        length,
    )


def matrix_product(matrix: Sequence[Sequence[float]], columns: Sequence[str]) -> Column:
    """Compute ``matrix @ columns`` as an array, for a constant matrix."""
    terms = [
        [
            f"{float(weight)!r}D * `{name}`"
            for weight, name in zip(row, columns)
            if weight
        ]
        for row in matrix
    ]
    return expr(f"array({', '.join(' + '.join(row) or '0D' for row in terms)})")


def _build_array_expr(template: str, length: int) -> Column:
    return expr(f"array({', '.join(template.format(i=i) for i in range(length))})")
