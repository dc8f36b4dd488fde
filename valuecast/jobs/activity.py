"""Activity jobs: calendar-window features of bets, selections, casino play
and sessions; session time parsing; correlations and aggregation specs."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.functions import elapsed_seconds, parse_utc_timestamp
from valuecast.jobs.common import ENTITY, HOUR, table
from valuecast.operators.aggspec import (correlated_columns as mark_correlated,
                                         correlation_matrix, infer_agg_spec,
                                         numeric_columns)
from valuecast.operators.categorical import window_category_stats
from valuecast.operators.features import (Metric, segment_slices,
                                          trailing_slices,
                                          trailing_window_filter,
                                          windowed_features)
from valuecast.plans.presets import (ACTIVITY_SOURCES, CALENDAR_WINDOWS,
                                     CASINO, DEFAULT_CUTOFF,
                                     SESSION_CATEGORICALS)


def _calendar(df: DataFrame, metrics, cutoff: datetime, ts: str = HOUR,
              segments=()) -> DataFrame:
    slices = trailing_slices(ts, cutoff, CALENDAR_WINDOWS)
    if segments:
        slices = segment_slices(slices, segments)
    return windowed_features(df, [ENTITY], slices, metrics,
                             trailing_window_filter(ts, cutoff,
                                                    CALENDAR_WINDOWS))


def trailing_bet_features(spark: SparkSession, root: str,
                          cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per calendar window and player: sportsbook stakes, winnings, bet
    counts and live-bet share."""
    metrics = [Metric("rows", "rows"), Metric("stake_sum", "sum", "stake"),
               Metric("stake_count", "count", "stake"),
               Metric("winnings_sum", "sum", "winnings"),
               Metric("winnings_count", "count", "winnings"),
               Metric("bet_count_sum", "sum", "bet_count"),
               Metric("live_sum", "sum_bool", "is_live"),
               Metric("live_mean", "mean_bool", "is_live")]
    return _calendar(table(spark, root, "sportsbook_bets"), metrics, cutoff)


def trailing_selection_features(spark: SparkSession, root: str,
                                cutoff: datetime = DEFAULT_CUTOFF
                                ) -> DataFrame:
    """Per calendar window and player: selection stakes and odds."""
    metrics = [Metric("rows", "rows"), Metric("stake_sum", "sum", "stake"),
               Metric("stake_count", "count", "stake"),
               Metric("odds_sum", "sum", "odds"),
               Metric("odds_count", "count", "odds")]
    return _calendar(table(spark, root, "bet_selections"), metrics, cutoff)


def casino_segment_features(spark: SparkSession, root: str,
                            cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per casino segment (bonus / non-bonus / rake / non-rake), calendar
    window and player: stake, winnings and spins."""
    metrics = [Metric("rows", "rows"), Metric("stake_sum", "sum", "stake"),
               Metric("stake_count", "count", "stake"),
               Metric("winnings_sum", "sum", "winnings"),
               Metric("winnings_count", "count", "winnings"),
               Metric("spins_sum", "sum", "spin_count")]
    return _calendar(table(spark, root, "casino_spins"), metrics, cutoff,
                     segments=CASINO.segments)


def session_times(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with parsed ``start_at`` and ``end_at``."""
    s = table(spark, root, "client_sessions")
    return (s.withColumn("start_at", parse_utc_timestamp("start_time"))
            .withColumn("end_at", parse_utc_timestamp("end_time")))


def session_features(spark: SparkSession, root: str,
                     cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per calendar window and player: sessions, tokens, and the number of
    distinct values and most common value of device, product, login type
    and logout source."""
    s = session_times(spark, root).where(
        trailing_window_filter("start_at", cutoff, CALENDAR_WINDOWS))
    slices = trailing_slices("start_at", cutoff, CALENDAR_WINDOWS)
    out = window_category_stats(s, ENTITY, slices, SESSION_CATEGORICALS,
                                counted=[("sessions", None),
                                         ("tokens", "token")])
    return out.select("window", ENTITY, "sessions", "tokens",
                      "distinct_device_id", "mode_device_id",
                      "distinct_product", "mode_product",
                      "distinct_login_type", "mode_login_type",
                      "distinct_logout_source", "mode_logout_source")


def parse_session_times(spark: SparkSession, root: str) -> DataFrame:
    """Per session: UTC start and end and whole seconds between."""
    s = session_times(spark, root)
    return s.select("id", "start_at", "end_at",
                    elapsed_seconds("start_at", "end_at")
                    .alias("duration_seconds"))


def session_duration_features(spark: SparkSession, root: str,
                              cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per calendar window and player: sessions started in it, how many of them
    were still open at the cutoff or end before they start, and the total and
    mean seconds of the others.  What happens after the cutoff changes nothing."""
    s = session_times(spark, root).where(
        trailing_window_filter("start_at", cutoff, CALENDAR_WINDOWS))
    still_open = F.col("end_at").isNull() | (F.col("end_at") >= F.lit(cutoff))
    kind = (F.when(still_open, "open").when(F.col("end_at") < F.col("start_at"), "reversed")
            .otherwise("timed"))
    names = F.array(*[F.when(w.cond, F.lit(w.tag)) for w in
                      trailing_slices("start_at", cutoff, CALENDAR_WINDOWS)])
    rows = s.select(ENTITY, kind.alias("kind"), F.explode(F.array_compact(names)).alias("window"),
                    elapsed_seconds("start_at", "end_at").alias("seconds"))
    timed = F.when(F.col("kind") == "timed", F.col("seconds"))
    return rows.groupBy("window", ENTITY).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("kind") == "open").alias("open_sessions"),
        F.count_if(F.col("kind") == "reversed").alias("reversed_sessions"),
        F.coalesce(F.sum(timed), F.lit(0)).alias("total_seconds"),
        F.avg(timed).alias("mean_seconds"))


def approx_distinct_devices(spark: SparkSession, root: str,
                            rsd: float = 0.01) -> DataFrame:
    """Per player: sessions and HyperLogLog estimates of distinct devices and
    products (relative standard deviation ``rsd``).

    A sketch lists its values until there are enough of them to fill registers,
    so that players with a few devices take a few bytes each."""
    registers = max(4, min(21, math.ceil(2 * math.log2(1.04 / rsd))))

    def estimate(column: str) -> Column:
        # Sketches skip empty strings, which are values too.
        value = F.concat(F.lit("="), F.col(column).cast("string"))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, registers))

    s = table(spark, root, "client_sessions")
    return s.groupBy(ENTITY).agg(
        F.count("*").alias("sessions"),
        estimate("device_id").alias("devices_approx"),
        estimate("product").alias("products_approx"))


def _sources(spark: SparkSession, root: str):
    for src in ACTIVITY_SOURCES:
        yield src, table(spark, root, src.table)


def measure_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Per activity table and pair of numeric columns: pairs and Pearson r."""
    parts = [correlation_matrix(df).select(F.lit(src.table)
                                           .alias("source_table"), "*")
             for src, df in _sources(spark, root)]
    return _union(parts)


def correlated_columns(spark: SparkSession, root: str,
                       threshold: float = 0.8) -> DataFrame:
    """Per activity table and numeric column: whether correlation pruning
    drops it and the earliest column it matches."""
    parts = []
    for src, df in _sources(spark, root):
        cols = numeric_columns(df)
        marks = mark_correlated(correlation_matrix(df, cols), cols, threshold)
        parts.append(marks.select(F.lit(src.table).alias("source_table"),
                                  "column", "dropped", "first_match"))
    return _union(parts)


def aggregation_spec(spark: SparkSession, root: str) -> DataFrame:
    """Per activity table: the measure columns and aggregates the automatic
    spec keeps after exclusions and correlation pruning."""
    rows = []
    for src, df in _sources(spark, root):
        spec = infer_agg_spec(df, src.exclude)
        rows += [(src.table, c, fn) for c, fn in spec.entries()]
    return spark.createDataFrame(
        rows, "source_table string, column string, fn string")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
