"""Normalization and parsing of codes, names and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    upper,
    when,
)

from tenorline.functions import ColumnLike, as_column

# Missing-value placeholders used by upstream spreadsheets, lowercased.
MISSING_VALUE_STRINGS = ("", "null", "nan")


def normalize_code(code: ColumnLike) -> Column:
    """Trim and uppercase a currency or program code."""
    return _propagate_null(code, upper(trim(code)))


def normalize_text(name: ColumnLike) -> Column:
    """Normalize a name for comparison: uppercase, collapse runs of whitespace, ``-`` and ``_`` to a space, and trim."""
    return _propagate_null(name, trim(regexp_replace(upper(name), r"[\s_-]+", " ")))


def default_if_blank(text: ColumnLike, default: Column) -> Column:
    """Replace nulls and missing-value placeholders with ``default``. The text is not trimmed before comparison."""
    return when(~lower(text).isin(*MISSING_VALUE_STRINGS), as_column(text)).otherwise(
        default
    )


def is_blank(text: ColumnLike) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return coalesce(trim(text), lit("")) == ""


def extract_int(label: ColumnLike, pattern: str, data_type: str = "int") -> Column:
    """Extract the first capture group of ``pattern`` as an integer. Return null on no match or overflow."""
    return regexp_extract(label, pattern, 1).try_cast(data_type)


def parse_integer(text: ColumnLike) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding whitespace. Return null for any other input."""
    return extract_int(text, r"\A\s*([+-]?[0-9]+)\s*\z", "bigint")


def _propagate_null(text: ColumnLike, normalized: Column) -> Column:
    """Wrap ``normalized`` so the optimizer can infer that the result is null only when ``text`` is null.

    The not-null filter pushed down from a join then tests the raw column, which avoids normalizing every row twice.
    """
    return when(isnotnull(text), coalesce(normalized, lit("")))
