"""Distinct counts and most frequent values of categorical columns within
time windows.

Rows are spread to the windows that hold them and to one row per categorical
column, then counted per (window, entity, column, value) with map-side
combine.  A second aggregate per (window, entity) gives the number of
distinct values and the mode (ties to the smallest value in code-point
order).  Neither step gathers a group's values into a list, so a very
active entity never overloads one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.operators.features import Slice


def window_category_stats(df: DataFrame, entity: str,
                          slices: Sequence[Slice], categoricals: Sequence[str],
                          counted: Sequence[tuple[str, str | None]] = ()
                          ) -> DataFrame:
    """One row per window and entity with a row in the window.

    ``counted`` lists ``(name, column)`` row counts: column None counts rows,
    otherwise non-NULL values.  For each categorical column ``c`` the output
    has ``distinct_c`` and ``mode_c``.
    """
    names = F.array(*[F.when(s.cond, F.lit(dict(s.labels)["window"]))
                      for s in slices])
    spread = df.select("*", F.explode(F.filter(names, lambda x: x.isNotNull()))
                       .alias("window"))
    items: list[Column] = []
    for name, col in counted:
        val = F.lit("") if col is None else F.when(F.col(col).isNotNull(),
                                                   F.lit(""))
        items.append(F.struct(F.lit("#" + name).alias("attr"), val.alias("value")))
    for c in categoricals:
        items.append(F.struct(F.lit(c).alias("attr"),
                              F.col(c).cast("string").alias("value")))
    stacked = (spread.select("window", entity, F.inline(F.array(*items)))
               .where(F.col("value").isNotNull()))
    per_value = stacked.groupBy("window", entity, "attr", "value").agg(
        F.count("*").alias("n"))
    aggs = []
    for name, _ in counted:
        aggs.append(F.coalesce(F.sum(F.when(F.col("attr") == "#" + name,
                                            F.col("n"))), F.lit(0))
                    .cast("bigint").alias(name))
    for c in categoricals:
        is_c = F.col("attr") == c
        aggs.append(F.count_if(is_c).cast("bigint").alias(f"distinct_{c}"))
        aggs.append(F.min(F.when(is_c, F.struct((-F.col("n")).alias("neg_n"),
                                                 F.col("value").alias("v"))))
                    .alias(f"_m_{c}"))
    out = per_value.groupBy("window", entity).agg(*aggs)
    return out.select("window", entity, *[n for n, _ in counted],
                      *[x for c in categoricals
                        for x in (F.col(f"distinct_{c}"),
                                  F.col(f"_m_{c}.v").alias(f"mode_{c}"))])
