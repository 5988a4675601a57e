"""Vector arithmetic on array columns, kept inside Spark's generated code.

Elements are cast to double before multiplying, so float vectors give the
same inner products as a double-precision reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_double(v: Column | str) -> Column:
    return F.transform(_c(v), lambda x: x.cast("double"))


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product in double; null if either side is null."""
    prods = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(v: Column | str) -> Column:
    """Euclidean length in double."""
    squares = F.transform(_c(v), lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, s: acc + s))


def append_value(v: Column | str, value: Column) -> Column:
    """The vector as double elements with ``value`` appended."""
    return F.concat(as_double(v), F.array(value.cast("double")))


def book_extension(book_norm: Column, max_norm: Column) -> Column:
    """sqrt(max(0, M^2 - |v|^2)): the extra coordinate that gives every book norm M."""
    return F.sqrt(F.greatest(F.lit(0.0), max_norm * max_norm - book_norm * book_norm))
