"""Per-entity totals, value thresholds and labels.

Totals are one ``groupBy`` with map-side partial sums, exact so that a total
is the same each time it is taken.  Thresholds are quantiles of the per-entity
totals (see :mod:`valuecast.operators.quantiles`) and come back as scalars, so
labelling is a plain comparison with a literal.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.functions import exact_sum
from valuecast.operators.quantiles import exact_quantile


def _total(amount: str) -> Column:
    return F.coalesce(exact_sum(amount).cast("double"), F.lit(0.0))


def entity_totals(df: DataFrame, entity: str,
                  amounts: Sequence[tuple[str, str]]) -> DataFrame:
    """Per entity: ``rows`` and, per ``(name, column)``, ``{name}_total``
    (sum of non-NULL values, 0 when all are NULL) and ``{name}_count``
    (non-NULL values)."""
    aggs = [F.count("*").alias("rows")]
    for name, col in amounts:
        aggs.append(_total(col).alias(f"{name}_total"))
        aggs.append(F.count(col).alias(f"{name}_count"))
    return df.groupBy(entity).agg(*aggs)


def deposit_totals(df: DataFrame, entity: str = "client_id",
                   amount: str = "deposit_amount_eur",
                   out: str = "total") -> DataFrame:
    """Per entity the sum of ``amount`` with NULLs as 0."""
    return df.groupBy(entity).agg(_total(amount).alias(out))


def value_threshold(totals: DataFrame, col: str = "total", q: float = 0.95,
                    exclude_zero: bool = False) -> float | None:
    """Linearly interpolated ``q`` quantile of the totals."""
    if exclude_zero:
        totals = totals.where(F.col(col) != 0)
    return exact_quantile(totals, col, q)


def label_by_threshold(totals: DataFrame, threshold: float | None,
                       col: str = "total", out: str = "label") -> DataFrame:
    """``label = total > threshold``; a total equal to it is false."""
    t = F.lit(threshold).cast("double")
    return totals.withColumn(out, F.coalesce(F.col(col) > t, F.lit(False)))


def total_before(df: DataFrame, times: DataFrame, entity: str, ts: str,
                 amount: str, before: str, keys: Sequence[str] = (),
                 out: str = "early_total") -> DataFrame:
    """Per row of ``times`` (entity, ``before`` time and extra ``keys``):
    the sum of ``amount`` over the entity's rows strictly before that time.
    NULL when there is no such row, 0 when they only hold NULL amounts."""
    joined = (df.select(entity, ts, amount)
              .join(times.select(entity, before, *keys), entity)
              .where(F.col(ts) < F.col(before)))
    sums = joined.groupBy(entity, *keys).agg(
        F.count("*").alias("_rows"), _total(amount).alias("_s"))
    return (times.join(sums, [entity, *keys], "left")
            .withColumn(out, F.when(F.col("_rows") > 0, F.col("_s")))
            .drop("_rows", "_s"))


def drop_already_reached(labels: DataFrame, threshold: float | None,
                         early: str = "early_total",
                         label: str = "label") -> DataFrame:
    """Remove positives whose early total already exceeds the threshold;
    a NULL early total is kept."""
    t = F.lit(threshold).cast("double")
    return labels.where(~(F.coalesce(F.col(early) > t, F.lit(False))
                          & F.col(label)))


def forward_totals(df: DataFrame, entity: str, ts: str, amount: str,
                   starts: Sequence[datetime], periods_days: Sequence[int]
                   ) -> DataFrame:
    """Per entity of ``df``, start date and period: the sum of ``amount`` over
    ``[start, start + period)``, 0 for entities with nothing there.

    One pass: every (start, period) pair is a conditional sum in the same
    aggregate, then unpacked to rows.  Every entity appears for every pair.
    """
    pairs = [(s, p) for s in starts for p in periods_days]
    aggs = []
    for i, (s, p) in enumerate(pairs):
        lo = F.lit(s).cast("timestamp")
        cond = (F.col(ts) >= lo) & (F.col(ts) < lo + F.make_dt_interval(F.lit(p)))
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col(amount))), F.lit(0.0))
                    .alias(f"_t{i}"))
    wide = df.groupBy(entity).agg(*aggs)
    structs = [F.struct(F.lit(s).cast("timestamp").alias("period_start"),
                        F.lit(p).cast("bigint").alias("days"),
                        F.col(f"_t{i}").alias("total_deposit"))
               for i, (s, p) in enumerate(pairs)]
    return wide.select(entity, F.inline(F.array(*structs)))
