"""First and second transaction times of each entity.

FTD is an entity's earliest row time; STD is the time of its second row in
time order, equal to FTD when the first two rows share a time, NULL with a
single row.  Rows are first counted per entity and time (map-side combine),
so the ranking window sees at most one row per distinct time of an entity,
however many rows a very active entity has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def milestones(df: DataFrame, entity: str = "client_id",
               ts: str = "timestamp_hour", first: str = "ftd",
               second: str = "std") -> DataFrame:
    """One row per entity: ``entity, first, second``."""
    per_time = (df.where(F.col(ts).isNotNull())
                .groupBy(entity, ts).agg(F.count("*").alias("_n")))
    w = Window.partitionBy(entity).orderBy(ts)
    top2 = (per_time.withColumn("_rk", F.row_number().over(w))
            .where(F.col("_rk") <= 2))
    return (top2.groupBy(entity).agg(
        F.min(ts).alias(first),
        F.max(F.when(F.col("_rk") == 1, F.col("_n"))).alias("_n1"),
        F.max(F.when(F.col("_rk") == 2, F.col(ts))).alias("_t2"))
        .select(entity, first,
                F.when(F.col("_n1") >= 2, F.col(first))
                .otherwise(F.col("_t2")).alias(second)))


def first_event_time(df: DataFrame, entity: str = "client_id",
                     ts: str = "timestamp_hour",
                     out: str = "first_time") -> DataFrame:
    """Each entity's earliest time, repeated on every one of its rows."""
    firsts = df.groupBy(entity).agg(F.min(ts).alias(out))
    return df.join(firsts, entity, "left")


def anchor_times(miles: DataFrame, horizons, entity: str = "client_id"
                 ) -> DataFrame:
    """Per horizon model and entity: the anchor time (FTD or STD) and the
    prediction time ``anchor + offset_days``.  Entities without the anchor
    are absent.  ``horizons`` is a sequence of
    :class:`valuecast.plans.presets.Horizon`; each entity row is expanded to
    one row per model by a literal array, so the plan stays a narrow map."""
    models = F.array(*[
        F.struct(F.lit(h.model).alias("model"), F.lit(h.anchor).alias("anchor"),
                 F.lit(int(h.offset_days)).alias("offset_days"))
        for h in horizons])
    exploded = miles.select("*", F.inline(models))
    anchor = (F.when(F.upper("anchor") == "FTD", F.col("ftd"))
              .when(F.upper("anchor") == "STD", F.col("std")))
    return (exploded.withColumn("anchor_time", anchor)
            .where(F.col("anchor_time").isNotNull())
            .withColumn("prediction_time",
                        F.col("anchor_time")
                        + F.make_dt_interval(F.col("offset_days")))
            .select("model", entity, "anchor", "offset_days", "anchor_time",
                    "prediction_time"))
