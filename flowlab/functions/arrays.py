"""Array expressions over score and pixel lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_nan(arr: str | Column) -> Column:
    """True when any element is NaN (NaN is never equal to itself in exists)."""
    return F.exists(_col(arr), lambda x: F.isnan(x))


def argmax(arr: str | Column) -> Column:
    """0-based position of the first largest element; null for null lists,
    empty lists or lists holding NaN."""
    a = _col(arr)
    pos = (F.array_position(a, F.array_max(a)) - 1).cast("int")
    return F.when(a.isNull() | (F.size(a) == 0) | has_nan(a), F.lit(None).cast("int")).otherwise(pos)


def one_hot(label: str | Column, n: int) -> Column:
    """n-long indicator list, 1.0 at ``label``; null for null or out-of-range."""
    lab = _col(label)
    vec = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                      lambda i: F.when(i == lab, F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.when(lab.isNull() | (lab < 0) | (lab >= n), F.lit(None)).otherwise(vec)


def array_sum(arr: str | Column) -> Column:
    """Sum of a numeric array as double (0 for an empty array)."""
    return F.aggregate(_col(arr), F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def sum_squares(arr: str | Column) -> Column:
    """Sum of squares of a numeric array as double."""
    return F.aggregate(_col(arr), F.lit(0.0),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))
