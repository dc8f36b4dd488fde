"""Exact and approximate quantiles of a numeric column.

An exact quantile with linear interpolation needs the values at two ranks.
Spark's ``percentile`` aggregate gathers every distinct value into one task;
here ``percentile_approx`` proposes values near each rank, counting the rows
below them narrows the range that holds it, and the range is searched again
until a proposed value is the one at the rank.  Only such values and their
counts reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ACCURACY = 100_000


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float],
                    accuracy: int = _ACCURACY) -> list[float | None]:
    """Quantiles of the non-null values of ``col``, interpolated linearly at
    position ``q * (n - 1)`` of the ascending values (the common "linear"
    definition).  Returns None for every q when there are no values."""
    values = df.select(F.col(col).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v")).persist()
    try:
        n = values.count()
        if not n:
            return [None for _ in qs]
        positions = [q * (n - 1) for q in qs]
        at = _values_at(values, n, {edge(p) for p in positions for edge in (math.floor, math.ceil)}, accuracy)
        return [_lerp(at[math.floor(p)], at[math.ceil(p)], p - math.floor(p)) for p in positions]
    finally:
        values.unpersist()


def _between(low: float | None, high: float | None) -> Column:
    inside = F.lit(True)
    if low is not None:
        inside &= F.col("v") > low
    if high is not None:
        inside &= F.col("v") < high
    return inside


def _counts(values: DataFrame, cuts: list[float]) -> list[tuple[float, int, int]]:
    """Each cut with the number of values below it and the number up to it."""
    at = F.array(*map(F.lit, cuts))
    place = 2 * F.size(F.filter(at, lambda cut: cut < F.col("v"))) + F.array_contains(at, F.col("v")).cast("int")
    rows = dict(values.groupBy(place.alias("place")).count().collect())
    upto = list(accumulate(rows.get(i, 0) for i in range(2 * len(cuts))))
    return [(cut, upto[2 * i], upto[2 * i + 1]) for i, cut in enumerate(cuts)]


def _values_at(values: DataFrame, n: int, ranks: Iterable[int], accuracy: int) -> dict[int, float]:
    """The values at ``ranks`` (from 0) of the ``n`` ascending ``values``.

    Every turn leaves a smaller range, as its proposed values lie within.  With
    the default accuracy three turns are enough for a trillion rows."""
    found: dict[int, float] = {}
    # Ranks by the open range that holds them, its rows before and within.
    ranges = {(None, None, 0, n): sorted(ranks)}
    while ranges:
        proposals = values.agg(*(
            F.percentile_approx(F.when(_between(low, high), F.col("v")), sorted({
                min(max((rank - before + 1) / within + shift / accuracy, 0.0), 1.0)
                for rank in held for shift in (-2, 0, 2)}), accuracy)
            for (low, high, before, within), held in ranges.items())).first()
        counts = _counts(values, sorted({cut for proposed in proposals for cut in proposed}))
        narrowed = defaultdict(list)
        for (low, high, before, within), held in ranges.items():
            for rank in held:
                start, end, first, after = low, high, before, before + within
                for cut, below, upto in counts:
                    if below <= rank < upto:
                        found[rank] = cut
                    elif upto <= rank and upto > first:
                        start, first = cut, upto
                    elif below > rank and below < after:
                        end, after = cut, below
                if rank not in found:
                    narrowed[start, end, first, after - first].append(rank)
        ranges = narrowed
    return found


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation evaluated from the nearer end, as common
    numerical libraries do, so that results agree to the last bit."""
    diff = b - a
    return b - diff * (1.0 - t) if t >= 0.5 else a + diff * t


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """One interpolated quantile; see :func:`exact_quantiles`."""
    return exact_quantiles(df, col, [q])[0]


def approx_quantile(df: DataFrame, col: str, q: float,
                    accuracy: int = 10_000) -> DataFrame:
    """One-row DataFrame ``(players, p_approx)`` from ``percentile_approx``.

    The result is one of the values, within ``1 / accuracy`` of the target
    rank, computed from mergeable per-partition summaries of bounded size.
    """
    return df.agg(F.count(col).alias("players"),
                  F.percentile_approx(F.col(col).cast("double"), q, accuracy)
                  .alias("p_approx"))
