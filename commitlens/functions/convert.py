"""Conversions that refuse a value instead of losing it."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T


def convert(column: str, source: T.DataType, target: T.DataType):
    """Cast one column; a value that does not convert exactly raises at run time."""
    c = F.col(column)
    if source == target:
        return c
    if isinstance(target, T.StringType) and isinstance(source, (T.StructType, T.MapType, T.ArrayType)):
        return F.to_json(c)
    if isinstance(source, T.StringType) and isinstance(target, T.DecimalType) and target.scale == 0:
        whole = c.rlike(r"^[+-]?[0-9]+\z")
    else:
        whole = F.lit(True)
    value = F.when(whole, c.try_cast(target))
    if isinstance(source, T.NumericType) and isinstance(target, T.NumericType):
        value = F.when(value.cast(source) == c, value)  # a fraction or a digit would be lost
    failure = F.raise_error(F.concat(F.lit(f"column {column}: not a {target.simpleString()}: "), c.cast("string")))
    return F.when(c.isNull() | value.isNotNull(), value).otherwise(failure.cast(target))
