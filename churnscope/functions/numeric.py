"""Null-safe arithmetic, rounding and bucketing on Columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round2(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    return F.round(_col(c), places)


def percentage(part: str | Column, whole: str | Column, places: int | None = 2) -> Column:
    """``100 * part / whole``, rounded half up to ``places`` (unrounded when None)."""
    p = F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))
    return p if places is None else F.round(p, places)


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def range_edges(start: float, end: float, step: float) -> list[float]:
    """Evenly spaced edges from ``start`` by ``step`` up to the first edge at or past ``end``."""
    if step <= 0:
        raise ValueError("step must be positive")
    if end < start:
        raise ValueError("end must not precede start")
    count = math.ceil((end - start) / step)
    return [start + i * step for i in range(count + 1)]


def bucket_index(c: str | Column, edges: Sequence[float]) -> Column:
    """Number of edges at most the value: 0 below the first edge, ``len(edges)`` at or past the last.

    NULL and NaN give NULL.  A ``CASE`` chain keeps this in generated code;
    the edge list is a small parameter, not data.
    """
    if not edges:
        raise ValueError("edges must not be empty")
    if list(edges) != sorted(edges):
        raise ValueError("edges must be increasing")
    col = _col(c).cast("double")
    expr = F.when(col.isNull() | F.isnan(col), F.lit(None).cast("int"))
    for i in range(len(edges) - 1, -1, -1):
        expr = expr.when(col >= F.lit(float(edges[i])), F.lit(i + 1))
    return expr.otherwise(F.lit(0))


def bucket_bounds(edges: Sequence[float]) -> list[tuple[int, float | None, float | None]]:
    """(bucket, lower, upper) for every bucket index, open at both ends."""
    out = []
    for b in range(len(edges) + 1):
        lo = float(edges[b - 1]) if b > 0 else None
        hi = float(edges[b]) if b < len(edges) else None
        out.append((b, lo, hi))
    return out
