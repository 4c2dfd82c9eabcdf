"""Column helpers for DataFrames whose schema is only known at runtime."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

# Logical widths in bytes; all other fixed-width types default to 8.
_TYPE_BYTE_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    DecimalType: 16,
}


def quote_identifier(name: str) -> str:
    """Quote a column name so special characters such as ``.`` and ``#`` are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with exactly these names."""
    return [column(name) for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Supports predicate pushdown, unlike ``dropna``."""
    return all_of(column(name).isNotNull() for name in names)


def row_bytes(schema: StructType) -> Column:
    """Return a row's logical size: UTF-8 length for strings, type width for numbers, 0 for null."""
    return _sum_sizes(
        _value_bytes(column(field.name), field.dataType) for field in schema
    )


def _sum_sizes(sizes: Iterable[Column]) -> Column:
    return reduce(operator.add, sizes, lit(0).cast("bigint"))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(data_type, StructType):
        size = _sum_sizes(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        size = aggregate(
            value,
            _sum_sizes([]),
            lambda acc, item: acc + _value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _value_bytes(map_keys(value), ArrayType(data_type.keyType))
        size = key_bytes + _value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    else:
        size = lit(_TYPE_BYTE_WIDTHS.get(type(data_type), 8))
    return when(value.isNull(), 0).otherwise(size)
