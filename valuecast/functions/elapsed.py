"""Elapsed time between two timestamps, rounded down.

``datediff`` counts calendar-date boundaries and ``timestampdiff(DAY)``
truncates toward zero; reports here need whole days rounded *down*, so minus
one hour is -1 day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (bigint)."""
    diff = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(diff / F.lit(_MICROS_PER_DAY)).cast("bigint")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (bigint)."""
    diff = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")
