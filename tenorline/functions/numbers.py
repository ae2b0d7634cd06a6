"""Numeric expressions with explicit null and NaN handling."""

import operator
from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, expr, lit, nanvl

from tenorline.functions import ColumnLike, as_column

AMOUNT_TYPE = "decimal(28,15)"


def zero_if_null(value: ColumnLike) -> Column:
    """Replace null with 0. NaN is preserved so that invalid input remains visible."""
    return coalesce(value, lit(0.0))


def zero_if_null_or_nan(value: ColumnLike) -> Column:
    """Replace null and NaN with 0."""
    return zero_if_null(nanvl(value, lit(0.0)))


def sum_legs(*legs: ColumnLike) -> Column:
    """Sum the legs row-wise, treating null as 0."""
    return reduce(operator.add, map(zero_if_null, legs))


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite values and false for null, NaN and infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def to_amount(value: ColumnLike) -> Column:
    """Cast to a monetary decimal with scale 15. Null and NaN become 0; overflow (magnitude >= 10^13) becomes null."""
    return zero_if_null_or_nan(value).try_cast(AMOUNT_TYPE)


def find_rounded_index(column: str, targets: Sequence[float], scale: int) -> Column:
    """Return the index of the positive target that equals the column when both are rounded half-up, or null.

    Comparing against each target's rounding interval is equivalent to using ``round``, but avoids converting every
    row to a decimal.
    """
    step = Decimal(1).scaleb(-scale)
    rounded_targets = (
        Decimal(repr(target)).quantize(step, ROUND_HALF_UP) for target in targets
    )
    cases = (
        f"WHEN `{column}` >= {target - step / 2}D AND `{column}` < {target + step / 2}D THEN {index}"
        for index, target in enumerate(rounded_targets)
    )
    return expr(f"CASE {' '.join(cases)} END")


def quantile_rank(count: ColumnLike, quantile: float) -> Column:
    """Compute ``ceil(count * quantile)`` in decimal arithmetic. With doubles, 100 * 0.07 would give rank 8."""
    return ceil(as_column(count) * lit(Decimal(str(quantile)))).cast("bigint")
