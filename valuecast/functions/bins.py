"""Bin indexes for histograms over fixed edges.

Bins are ``[lo, hi)`` and the last one is closed ``[lo, hi]``; values outside
the edges get NULL.  The index is a plain expression, so a histogram is one
``groupBy`` over it, left-joined to the full list of bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def uniform_bin_index(col: Column | str, start: float, width: float,
                      bins: int) -> Column:
    """Index of equal-width bins starting at ``start`` (``bins`` of them)."""
    x = _c(col).cast("double")
    end = start + width * bins
    idx = F.floor((x - F.lit(start)) / F.lit(width)).cast("bigint")
    return (F.when(x.isNull() | F.isnan(x), None)
            .when(x == F.lit(end), F.lit(bins - 1).cast("bigint"))
            .when((x >= F.lit(start)) & (x < F.lit(end)), idx))


def log2_bin_index(col: Column | str, n_edges: int) -> Column:
    """Index k of bins ``[2^k, 2^(k+1))`` over edges ``2^0 .. 2^(n_edges-1)``.

    The last bin ``[2^(n-2), 2^(n-1)]`` is closed.  Computed by comparisons
    against the exact powers of two, never by a floating log.
    """
    x = _c(col).cast("double")
    top = float(2 ** (n_edges - 1))
    expr = None
    for k in range(n_edges - 2, -1, -1):
        cond = x >= F.lit(float(2 ** k))
        expr = (F.when(cond, F.lit(k)) if expr is None
                else expr.when(cond, F.lit(k)))
    inside = (x >= F.lit(1.0)) & (x <= F.lit(top))
    return F.when(inside, expr.cast("bigint") if expr is not None else None)


def bin_index_edges(col: Column | str, edges: Sequence[float]) -> Column:
    """Index of ``[e_i, e_(i+1))`` for arbitrary ascending edges."""
    x = _c(col).cast("double")
    n = len(edges) - 1
    expr = None
    for i in range(n - 1, -1, -1):
        cond = x >= F.lit(float(edges[i]))
        expr = (F.when(cond, F.lit(i)) if expr is None
                else expr.when(cond, F.lit(i)))
    inside = (x >= F.lit(float(edges[0]))) & (x <= F.lit(float(edges[-1])))
    return F.when(inside, expr.cast("bigint"))
