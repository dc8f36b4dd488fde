"""Row filters and gap filling that the jobs compose.

Time filters are plain comparisons on the time column, so Parquet scans can
prune row groups with them; calendar filters are turned into half-open time
ranges for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _bound(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v).cast("timestamp")


def filter_time_range(df: DataFrame, ts: str, start=None, end=None,
                      closed: str = "left") -> DataFrame:
    """Rows with ``ts`` between ``start`` and ``end`` (times, column names
    or Columns; either may be None).  ``closed``: ``left`` ``[s, e)``,
    ``right`` ``(s, e]``, ``both`` or ``neither``."""
    cond = F.lit(True)
    t = F.col(ts)
    if start is not None:
        cond = cond & ((t >= _bound(start)) if closed in ("left", "both")
                       else (t > _bound(start)))
    if end is not None:
        cond = cond & ((t <= _bound(end)) if closed in ("right", "both")
                       else (t < _bound(end)))
    return df.where(cond)


def filter_calendar(df: DataFrame, ts: str, year: int,
                    months: tuple[int, int] | None = None,
                    day: tuple[int, int] | None = None) -> DataFrame:
    """Rows of one day ``(month, day)`` of ``year``, or of the inclusive
    month range ``months`` of ``year`` (UTC), as a half-open time range."""
    if day is not None:
        start = datetime(year, day[0], day[1], tzinfo=timezone.utc)
        end_expr = _bound(start) + F.expr("INTERVAL 1 DAY")
        return df.where((F.col(ts) >= _bound(start)) & (F.col(ts) < end_expr))
    first, last = months or (1, 12)
    start = datetime(year, first, 1, tzinfo=timezone.utc)
    end = (datetime(year + 1, 1, 1, tzinfo=timezone.utc) if last == 12
           else datetime(year, last + 1, 1, tzinfo=timezone.utc))
    return filter_time_range(df, ts, start, end)


def valid_rows(df: DataFrame, col: str, rule: str = "not_null") -> DataFrame:
    """Keep non-NULL (``not_null``), non-zero (``non_zero``) or strictly
    positive (``positive``) values of ``col``."""
    c = F.col(col)
    conds = {"not_null": c.isNotNull(), "non_zero": c.isNotNull() & (c != 0),
             "positive": c > 0}
    if rule not in conds:
        raise ValueError(f"rule must be one of {sorted(conds)}")
    return df.where(conds[rule])


def fill_missing(df: DataFrame, numeric: float | None = 0.0,
                 text: str | None = "missing",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Missing (NULL or NaN) numbers become ``numeric`` and missing strings
    ``text``; ``None`` leaves that kind alone."""
    cols = []
    pick = set(columns) if columns is not None else None
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if pick is not None and f.name not in pick:
            cols.append(c)
        elif numeric is not None and isinstance(f.dataType,
                                                (T.FloatType, T.DoubleType)):
            cols.append(F.when(c.isNull() | F.isnan(c), F.lit(numeric))
                        .otherwise(c).alias(f.name))
        elif numeric is not None and isinstance(f.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(numeric).cast(f.dataType))
                        .alias(f.name))
        elif text is not None and isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit(text)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def one_row_per_entity(df: DataFrame, entity: str,
                       order_by: Sequence[str] | None = None) -> DataFrame:
    """Distinct entity ids, or each entity's first row by ``order_by`` (the
    remaining columns break ties, so the pick is deterministic)."""
    if not order_by:
        return df.select(entity).distinct()
    rest = [c for c in df.columns if c not in order_by and c != entity]
    w = Window.partitionBy(entity).orderBy(*order_by, *rest)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))
