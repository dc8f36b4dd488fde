"""Running totals in time order and the first time they cross a threshold.

Rows of one entity and time enter together, so results do not depend on the
order of rows within a time.  Amounts are first summed per entity and time;
the ordered window then runs over at most one row per distinct time of an
entity, bounded by the calendar rather than by the entity's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuecast.functions import exact_sum


def per_time_sums(df: DataFrame, entity: str, ts: str, amount: str,
                  nulls: str = "zero") -> DataFrame:
    """Per entity and time: the summed amount (NULL as 0, a decimal) and the
    running total up to and including that time.  The last running total
    equals the entity's total to the bit.

    ``nulls='ffill'`` repeats the previous row's amount for a NULL one, as
    some older reports did; the default treats NULL as 0.
    """
    if nulls == "ffill":
        w_rows = (Window.partitionBy(entity).orderBy(ts)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        df = df.withColumn(amount, F.coalesce(
            F.last(amount, ignorenulls=True).over(w_rows), F.lit(0.0)))
    elif nulls != "zero":
        raise ValueError("nulls must be 'zero' or 'ffill'")
    per_time = df.groupBy(entity, ts).agg(
        F.coalesce(exact_sum(amount), F.lit(0)).alias("amount_at_time"))
    w = (Window.partitionBy(entity).orderBy(ts)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_time.withColumn(
        "running", F.sum("amount_at_time").over(w).cast("double"))


def running_totals(df: DataFrame, entity: str, ts: str, amount: str,
                   out: str = "running") -> DataFrame:
    """Every input row with its entity's running total at its time."""
    sums = per_time_sums(df, entity, ts, amount).select(
        entity, ts, F.col("running").alias(out))
    return df.join(sums, [entity, ts], "left")


def first_crossing(df: DataFrame, entity: str, ts: str, amount: str,
                   threshold: float | None, strict: bool = True,
                   nulls: str = "zero", out: str = "crossed_at"
                   ) -> DataFrame:
    """Per entity: the first time its running total is ``> threshold``
    (``>=`` with ``strict=False``), else NULL.  Every entity appears."""
    sums = per_time_sums(df, entity, ts, amount, nulls)
    t = F.lit(threshold).cast("double")
    hit = (F.col("running") > t) if strict else (F.col("running") >= t)
    return sums.groupBy(entity).agg(
        F.min(F.when(hit, F.col(ts))).alias(out),
        F.min(ts).alias("first_row"))
