"""Type conversions that behave the same whether or not the session runs in ANSI mode.

Conversions never fail a query: a value that does not fit its new type becomes NULL.
In particular, to an integer type a floating value is truncated toward zero while NaN
or a value outside the type's range gives NULL; a 64-bit integer outside the 32-bit
range gives NULL; text such as ``'1.9'`` gives 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text holding an integer part and an optional fraction: group 1 is the integer part.
_DECIMAL_TEXT_RE = r"^(\s*[+-]?[0-9]+)\.[0-9]*\s*$"

# Names used in target-schema tables, with their Spark types.
TYPE_NAMES: dict[str, T.DataType] = {
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "float": T.FloatType(),
    "real": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def parse_type(name: str) -> T.DataType:
    """Spark type for a type name such as ``int`` or ``decimal(10,2)``."""
    key = name.strip().lower()
    if key in TYPE_NAMES:
        return TYPE_NAMES[key]
    return T._parse_datatype_string(key)


def convert(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert ``column`` from ``source`` to ``target`` without ever raising."""
    if source == target:
        return column
    if isinstance(source, T.StringType) and isinstance(target, T.IntegralType):
        column = F.regexp_replace(column, _DECIMAL_TEXT_RE, "$1")
    return column.try_cast(target)
