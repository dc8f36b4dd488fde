"""Reporting periods of a timestamp (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_SCALES = ("AllTime", "YearMonth", "YearQuarter", "HalfYear", "FullYear")


def time_bucket(ts: Column | str, scale: str) -> Column:
    """Label of the period holding ``ts``.

    ``AllTime`` -> ``All Time``; ``YearMonth`` -> ``2021-03``; ``YearQuarter``
    -> ``2021-Q1``; ``HalfYear`` -> ``2021-H1`` / ``2021-H2``; ``FullYear`` ->
    ``2021``.  Any other scale is an error.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    year = F.date_format(c, "yyyy")
    if scale == "AllTime":
        return F.when(c.isNotNull(), F.lit("All Time"))
    if scale == "YearMonth":
        return F.date_format(c, "yyyy-MM")
    if scale == "YearQuarter":
        return F.concat(year, F.lit("-Q"), F.quarter(c).cast("string"))
    if scale == "HalfYear":
        half = F.when(F.month(c) <= 6, F.lit("-H1")).otherwise(F.lit("-H2"))
        return F.concat(year, half)
    if scale == "FullYear":
        return year
    raise ValueError(f"unknown time scale {scale!r}; use one of {PERIOD_SCALES}")
