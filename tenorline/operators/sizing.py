"""Size checks that stand before every broadcast hint."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
FIELD_BYTES = 8
VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def row_size_bytes(df: DataFrame) -> Column:
    """Uncompressed size of a row, with all that is nested in it."""
    return FIELD_BYTES + _struct_size_bytes(struct("*"), df.schema)


def measure_size_bytes(df: DataFrame) -> int:
    """Uncompressed size of ``df``. This runs it, so pass a stored or cheap frame."""
    return df.agg(F.sum(row_size_bytes(df))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and mark it, and any aggregate of it, for broadcast if it fits. Otherwise joins shuffle it."""
    return broadcast(df) if measure_size_bytes(df) <= BROADCAST_THRESHOLD_BYTES else df


def _struct_size_bytes(value: Column, schema: StructType) -> Column:
    variable = [
        field for field in schema if isinstance(field.dataType, VARIABLE_LENGTH_TYPES)
    ]
    sizes = (
        _payload_size_bytes(value[field.name], field.dataType) for field in variable
    )
    return reduce(operator.add, sizes, lit(FIELD_BYTES * len(schema)).cast("bigint"))


def _payload_size_bytes(value: Column, kind: DataType) -> Column:
    """What a value of one of the ``VARIABLE_TYPES`` takes beyond its own field."""
    if isinstance(kind, StructType):
        return _struct_size_bytes(value, kind)
    if isinstance(kind, MapType):
        entry = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _payload_size_bytes(map_entries(value), ArrayType(entry))
    if not isinstance(kind, ArrayType):
        return coalesce(octet_length(value), lit(0))
    size = array_size(value).cast("bigint") * FIELD_BYTES
    if isinstance(kind.elementType, VARIABLE_LENGTH_TYPES):
        size = aggregate(
            value,
            size,
            lambda total, item: total + _payload_size_bytes(item, kind.elementType),
        )
    return coalesce(size, lit(0))
