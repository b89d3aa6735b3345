"""Column expressions over dense vectors stored as ``array<double>``.

They run inside the JVM as higher-order array functions, so no Python touches a
row.  Vectors of different lengths give ``NULL`` rather than a silent truncation,
because ``zip_with`` pads the shorter side with nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_vector(values: Sequence[float]) -> Column:
    """A constant ``array<double>`` column."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def to_double_array(c: Column | str) -> Column:
    return as_col(c).cast("array<double>")


def is_usable_vector(c: Column | str) -> Column:
    """Not null, not empty, and every element present and finite."""
    c = as_col(c)
    return (
        c.isNotNull()
        & (F.size(c) > 0)
        & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    )


def vsum(c: Column | str) -> Column:
    return F.aggregate(as_col(c), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot(a: Column | str, b: Column | str) -> Column:
    """a . b, or NULL when the lengths differ."""
    a, b = as_col(a), as_col(b)
    return F.when(F.size(a) == F.size(b), vsum(F.zip_with(a, b, lambda x, y: x * y)))


def norm(a: Column | str) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column | str, b: Column | str) -> Column:
    """a . b / (|a| |b|); NULL when a norm is zero or the lengths differ."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared element differences (no square root)."""
    a, b = as_col(a), as_col(b)
    return F.when(F.size(a) == F.size(b), vsum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def clamp_negatives(c: Column | str) -> Column:
    """Every negative element replaced by 0.0."""
    return F.transform(as_col(c), lambda x: F.greatest(x, F.lit(0.0)))


def scale_elements(c: Column | str, means: Sequence[float], stds: Sequence[float]) -> Column:
    """(x_j - mean_j) / std_j, or 0.0 where std_j is 0 (a constant position)."""
    m = literal_vector(means)
    s = literal_vector(stds)
    return F.transform(
        as_col(c),
        lambda x, i: F.when(F.element_at(s, i + 1) == 0.0, F.lit(0.0))
        .otherwise((x - F.element_at(m, i + 1)) / F.element_at(s, i + 1)),
    )
