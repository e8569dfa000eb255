"""Point validity and Euclidean distance as column expressions.

A point table inside the library has ``id``, ``c0 .. c{d-1}`` (doubles) and
``weight``.  Distances are written out dimension by dimension, adding squared
differences left to right: the expression stays inside whole-stage code
generation (array lambdas would not), and the sum is bit-for-bit the one a SQL
engine computes for ``(x1-x2)*(x1-x2) + (y1-y2)*(y1-y2)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def coord_names(d: int, prefix: str = "c") -> list[str]:
    return [f"{prefix}{i}" for i in range(d)]


def dims_of(columns: Sequence[str], prefix: str = "c") -> int:
    """Number of coordinate columns ``c0, c1, ...`` in a column list."""
    d = 0
    while f"{prefix}{d}" in columns:
        d += 1
    return d


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(INF))


def has_valid_coords(coords: Column, d: int) -> Column:
    """True when ``coords`` is an array of exactly ``d`` finite values.

    Unrolled per element for the known ``d``, so the test compiles into the
    scan's generated code instead of running an interpreted lambda per row.
    """
    finite = is_finite(F.get(coords, 0))
    for i in range(1, d):
        finite = finite & is_finite(F.get(coords, i))
    return F.coalesce(coords.isNotNull() & (F.size(coords) == d) & finite, F.lit(False))


def invalid_reason(coords: Column, d: int) -> Column:
    """First reason a coordinate array is unusable, or null when it is valid."""
    return (
        F.when(coords.isNull(), F.lit("null_coords"))
        .when(F.size(coords) != d, F.lit("wrong_dimension"))
        .when(~F.forall(coords, is_finite), F.lit("non_finite"))
    )


def sq_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Squared Euclidean distance, summed over dimensions from first to last."""
    terms = [(x - y) * (x - y) for x, y in zip(a, b)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return F.sqrt(sq_distance(a, b))


def double_sql(v: float) -> str:
    """A double as a Spark SQL literal that parses back to exactly the same value."""
    return f"({float(v)!r}D)"


def distance_sql(names: Sequence[str], point: Sequence[float]) -> str:
    """SQL text of the distance from columns ``names`` to a fixed point.

    One expression string is handed to the JVM in one call, instead of one
    call per arithmetic node; the sum runs over dimensions first to last.
    """
    terms = [f"(`{n}` - {double_sql(v)}) * (`{n}` - {double_sql(v)})" for n, v in zip(names, point)]
    return "sqrt(" + " + ".join(terms) + ")"


def cols(names: Sequence[str], table: str | None = None) -> list[Column]:
    return [F.col(f"{table}.{n}" if table else n) for n in names]


def lits(values: Sequence[float]) -> list[Column]:
    return [F.lit(float(v)) for v in values]
