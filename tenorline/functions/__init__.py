"""Column expressions that use only Spark built-in functions and support code generation."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Return ``value`` as a Column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value
