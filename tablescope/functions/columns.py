"""Column roles, names and missing-value predicates, worked out from the schema alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, FloatType, NumericType, StringType,
                               StructType, TimestampNTZType)

# Substrings that mark a column as time-like when found in its lower-cased name.
TIME_NAME_PARTS = ("date", "time", "day", "month", "year", "hour", "minute", "second")

NUMERIC = "NUMERIC"
STRING = "STRING"


def quote(name: str) -> str:
    """Back-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that is safe for names holding dots or spaces."""
    return F.col(quote(name))


def type_name(data_type: DataType) -> str:
    """Short type name (``int``, ``bigint``, ``string``); zone-less timestamps print as ``timestamp``."""
    if isinstance(data_type, TimestampNTZType):
        return "timestamp"
    return data_type.simpleString()


def role_of(data_type: DataType) -> str:
    """``NUMERIC`` for any numeric type, ``STRING`` for strings, else the upper-cased type name."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    if isinstance(data_type, StringType):
        return STRING
    return type_name(data_type).upper()


def numeric_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_time_like(name: str) -> bool:
    lowered = name.lower()
    return any(part in lowered for part in TIME_NAME_PARTS)


def time_like_columns(schema: StructType) -> list[str]:
    """Time-like columns by name, in schema order; the first drives the automatic roll-up."""
    return [f.name for f in schema.fields if is_time_like(f.name)]


def missing(df: DataFrame, name: str, nan_is_missing: bool = True) -> Column:
    """NULL, or NaN when the column is floating point and ``nan_is_missing`` is set."""
    c = col(name)
    if nan_is_missing and is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def round_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half away from zero to 2 places; 0 when whole is 0."""
    return F.coalesce(F.round(F.try_divide(part * F.lit(100.0), whole), 2), F.lit(0.0))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
