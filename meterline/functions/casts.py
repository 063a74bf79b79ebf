"""Casts from delivered column types to declared ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def exact_cast(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast a column so that no value changes silently.

    Integral targets take a value only when it is whole and fits; any other
    value (a fraction, an overflow, NaN) becomes NULL while the row is kept.
    Other targets use a tolerant cast that yields NULL instead of failing.
    """
    if source == target:
        return column
    if isinstance(target, _INTEGRAL) and isinstance(source, _FRACTIONAL):
        lo, hi = _bounds(target)
        whole = (column == F.floor(column)) & column.between(lo, hi)
        return F.when(whole, column.try_cast(target))
    return column.try_cast(target)


def _bounds(target: T.DataType) -> tuple[int, int]:
    if isinstance(target, T.ByteType):
        return -(2**7), 2**7 - 1
    if isinstance(target, T.ShortType):
        return -(2**15), 2**15 - 1
    if isinstance(target, T.IntegerType):
        return _INT_MIN, _INT_MAX
    return -(2**63), 2**63 - 1
