"""Predicates and labels built from lists of rules."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def isin_tuples(columns: Sequence[str], allowed: Iterable[Sequence[Any]]) -> Column:
    """Return true where the columns equal one of the ``allowed`` tuples. Nulls never match.

    Uses per-column comparisons instead of a concatenated key to allow Parquet predicate pushdown.
    """
    return any_of(
        all_of(col(name) == value for name, value in zip(columns, values, strict=True))
        for values in allowed
    )


def translate(column: str, mapping: Mapping[Any, Any]) -> Column:
    """Look up the column's value in ``mapping``, returning null for unmapped values."""
    return classify((col(column) == key, value) for key, value in mapping.items())


def classify(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule, or ``default`` if none matches."""
    case_expr = None
    for condition, label in rules:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)
