"""Column expressions for dense vectors stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(vector) -> Column:
    """Widen a float array to double before any arithmetic."""
    return _col(vector).cast("array<double>")


def combine(signs, *vectors) -> Column:
    """Element-wise signed sum, in double, of equally long vectors.

    ``combine((1, -1, 1), a, b, c)`` is ``a - b + c``.
    """
    if len(signs) != len(vectors):
        raise ValueError("one sign per vector")
    acc = as_double(vectors[0])
    if signs[0] < 0:
        acc = F.transform(acc, lambda x: -x)
    for sign, vec in zip(signs[1:], vectors[1:]):
        if sign > 0:
            acc = F.zip_with(acc, as_double(vec), lambda x, y: x + y)
        else:
            acc = F.zip_with(acc, as_double(vec), lambda x, y: x - y)
    return acc


def is_zero(vector) -> Column:
    """True when every element is 0."""
    return F.forall(_col(vector), lambda x: x == 0)
