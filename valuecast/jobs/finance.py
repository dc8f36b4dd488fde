"""Finance jobs: windowed features, totals, thresholds, labels, milestones
and running totals of deposits and withdrawals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.functions import (elapsed_days, net_amount, time_bucket)
from valuecast.jobs.common import (DEPOSIT, ENTITY, HOUR, WITHDRAWAL, finance,
                                   finance_milestones, finance_totals,
                                   high_value_threshold, horizons,
                                   registrations, table, utc)
from valuecast.operators.features import (Metric, anchored_slices,
                                          open_slices, partial_sums,
                                          slices_to_long, trailing_slices,
                                          trailing_window_filter,
                                          windowed_features, _ts_lit)
from valuecast.operators.cohorts import join_anchor_window
from valuecast.operators.milestones import anchor_times
from valuecast.operators.quantiles import approx_quantile
from valuecast.operators.running import first_crossing, running_totals
from valuecast.operators.timelines import Grid, Track, windowed_rows
from valuecast.operators.totals import (drop_already_reached, entity_totals,
                                        forward_totals, label_by_threshold,
                                        total_before)
from valuecast.plans.horizons import find_horizon
from valuecast.plans.presets import (BACKFILL_END, BACKFILL_START,
                                     BACKFILL_STEP, CALENDAR_WINDOWS,
                                     DEFAULT_CUTOFF, EARLY_LIFE_WINDOWS,
                                     FINANCE_MEASURES, LONG_WINDOWS)

FINANCE_METRICS = [Metric("rows", "rows")] + [
    m for name, col in FINANCE_MEASURES
    for m in (Metric(f"{name}_sum", "sum", col),
              Metric(f"{name}_count", "count", col))]
DEPOSIT_METRICS = [Metric("rows", "rows"),
                   Metric("deposit_sum", "sum", DEPOSIT),
                   Metric("deposit_count", "count", DEPOSIT),
                   Metric("withdrawal_sum", "sum", WITHDRAWAL),
                   Metric("withdrawal_count", "count", WITHDRAWAL)]


def trailing_finance_features(spark: SparkSession, root: str,
                              cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per calendar window ``[cutoff - w, cutoff)`` and player: rows and the
    sums and counts of the four money columns."""
    fin = finance(spark, root)
    slices = trailing_slices(HOUR, cutoff, CALENDAR_WINDOWS)
    out = windowed_features(fin, [ENTITY], slices, FINANCE_METRICS,
                            trailing_window_filter(HOUR, cutoff,
                                                   CALENDAR_WINDOWS))
    return out.select("window", ENTITY, "rows", "deposit_sum", "deposit_count",
                      "withdrawal_sum", "withdrawal_count", "paid_bonus_sum",
                      "paid_bonus_count", "cashback_sum", "cashback_count")


def recent_finance_features(spark: SparkSession, root: str,
                            as_of: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per long look-back window ``[as_of - w, +inf)`` and player: deposit and
    withdrawal sums and counts; rows after ``as_of`` count too."""
    fin = finance(spark, root)
    widest = max(w.length for w in LONG_WINDOWS)
    slices = open_slices(HOUR, as_of, LONG_WINDOWS)
    return windowed_features(fin, [ENTITY], slices, DEPOSIT_METRICS,
                             F.col(HOUR) >= _ts_lit(as_of - widest))


def anchored_finance_features(spark: SparkSession, root: str) -> DataFrame:
    """Per early-life model, window ``[e - w, e]`` (e = FTD or STD plus the
    model's offset) and player: deposit and withdrawal sums and counts."""
    fin = finance(spark, root)
    anchors = anchor_times(finance_milestones(spark, root),
                           horizons(spark, root), ENTITY)
    widest = max(w.length for w in EARLY_LIFE_WINDOWS)
    joined = join_anchor_window(
        fin, anchors.select("model", ENTITY, "prediction_time"), ENTITY, HOUR,
        "prediction_time", widest)
    slices = anchored_slices(HOUR, "prediction_time", EARLY_LIFE_WINDOWS)
    out = windowed_features(joined, ["model", ENTITY, "prediction_time"],
                            slices, DEPOSIT_METRICS)
    return out.select("model", "window", ENTITY, "rows", "deposit_sum",
                      "deposit_count", "withdrawal_sum", "withdrawal_count")


def weekly_backfill_rows(fin: DataFrame, registered: DataFrame,
                         start: datetime = BACKFILL_START,
                         end: datetime = BACKFILL_END,
                         step=BACKFILL_STEP,
                         cutoffs: Sequence[datetime] | None = None) -> DataFrame:
    """Per weekly cutoff, calendar window and registered player: deposit and
    withdrawal sums and counts.  One pass over each player's hours fills all
    windows of all cutoffs, so no row is copied to the cutoffs that it counts for.
    With ``cutoffs``, some of the grid's, only rows between the first and last of
    them are read, and only those are computed."""
    if cutoffs:
        start, end = min(cutoffs), max(cutoffs)
    widest = max(w.length for w in CALENDAR_WINDOWS)
    rows = fin.where((F.col(HOUR) >= _ts_lit(start - widest))
                     & (F.col(HOUR) < _ts_lit(end)))
    hours, sums = partial_sums(rows, [ENTITY, HOUR], DEPOSIT_METRICS)
    kinds = dict(hours.dtypes)
    doubles = tuple(m.col for m in sums if kinds[m.col] == "double")
    longs = tuple(m.col for m in sums if kinds[m.col] == "bigint")
    found = windowed_rows(
        [Track(hours, HOUR, doubles, longs)], registered.select(ENTITY).distinct(), ENTITY,
        [w.length for w in CALENDAR_WINDOWS], Grid(start, end, step, tuple(cutoffs) if cutoffs else None))
    # Totals stand in the arrays from the longest window to the shortest with a row.
    windows = sorted(CALENDAR_WINDOWS, key=lambda w: w.length, reverse=True)
    wide = found.select(F.col("end").alias("cutoff"), ENTITY, *[
        F.get(F.col(name), F.lit(k * len(group) + group.index(m.col))).alias(f"{m.name}_{w.name}")
        for k, w in enumerate(windows) for m in sums
        for name, group in (("d0_0", doubles), ("n0_0", longs)) if m.col in group])
    out = slices_to_long(wide, ["cutoff", ENTITY], trailing_slices(HOUR, "cutoff", CALENDAR_WINDOWS), sums)
    return out.select("cutoff", "window", ENTITY, "rows", "deposit_sum",
                      "deposit_count", "withdrawal_sum", "withdrawal_count")


def registered_ids(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "client_details").select(
        F.col("id").alias(ENTITY)).distinct()


def client_lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per finance player: rows, deposit and withdrawal totals and counts."""
    out = entity_totals(finance(spark, root), ENTITY,
                        [("deposit", DEPOSIT), ("withdrawal", WITHDRAWAL)])
    return out.select(ENTITY, "rows", "deposit_total", "deposit_count",
                      "withdrawal_total", "withdrawal_count")


def high_value_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """One row: players, 95th percentile of lifetime deposits with and
    without zero totals, and the means."""
    totals = finance_totals(spark, root)
    p95 = high_value_threshold(spark, root)
    p95_nz = high_value_threshold(spark, root, exclude_zero=True)
    agg = totals.agg(F.count("*").alias("players"),
                     F.avg("total").alias("mean_total"),
                     F.avg(F.when(F.col("total") != 0, F.col("total")))
                     .alias("mean_nonzero"))
    return agg.select("players", F.lit(p95).cast("double").alias("p95"),
                      F.lit(p95_nz).cast("double").alias("p95_nonzero"),
                      "mean_total", "mean_nonzero")


def approx_high_value_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th percentile of lifetime deposits from mergeable
    summaries (rank error 1e-4), for very large player populations."""
    out = approx_quantile(finance_totals(spark, root), "total", 0.95, 10_000)
    return out.select(F.col("players").cast("bigint"),
                      F.col("p_approx").alias("p95_approx"))


def high_roller_labels(spark: SparkSession, root: str,
                       q: float = 0.95) -> DataFrame:
    """Per finance player: lifetime deposits, the q-quantile threshold and
    ``label = total > threshold``."""
    totals = finance_totals(spark, root)
    t = high_value_threshold(spark, root, q)
    return label_by_threshold(totals, t).select(
        ENTITY, F.col("total").alias("total_deposit"),
        F.lit(t).cast("double").alias("threshold"), "label")


def big_depositor_share(spark: SparkSession, root: str,
                        amount: float = 1000.0) -> DataFrame:
    """Players, players with lifetime deposits above ``amount``, and share."""
    totals = finance_totals(spark, root)
    return totals.agg(F.count("*").alias("players"),
                      F.count_if(F.col("total") > amount).alias("labelled")) \
        .withColumn("share", F.when(F.col("players") > 0,
                                    F.col("labelled") / F.col("players")))


def deposits_before_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Per model and player with the model's anchor: prediction time and the
    deposits before it (NULL without earlier rows)."""
    fin = finance(spark, root)
    anchors = anchor_times(finance_milestones(spark, root),
                           horizons(spark, root), ENTITY)
    out = total_before(fin, anchors.select(ENTITY, "model", "prediction_time"),
                       ENTITY, HOUR, DEPOSIT, "prediction_time", ["model"],
                       "early_deposit")
    return out.select("model", ENTITY, "prediction_time", "early_deposit")


def early_life_labels(spark: SparkSession, root: str,
                      model: str = "std+4w") -> DataFrame:
    """High-value labels of the players having the model's anchor, without
    positives whose deposits before prediction time already exceed the
    threshold."""
    return early_life_label_table(spark, root, [model]).drop("model")


def early_life_label_table(spark: SparkSession, root: str,
                           models: list[str] | None = None) -> DataFrame:
    """:func:`early_life_labels` for several models at once, with ``model``."""
    fin = finance(spark, root)
    hs = horizons(spark, root)
    if models is not None:
        hs = [find_horizon(hs, m) for m in models]
    threshold = high_value_threshold(spark, root)
    totals = label_by_threshold(finance_totals(spark, root), threshold)
    anchors = anchor_times(finance_milestones(spark, root), hs, ENTITY)
    early = total_before(fin, anchors.select(ENTITY, "model", "anchor_time",
                                             "prediction_time"),
                         ENTITY, HOUR, DEPOSIT, "prediction_time", ["model"],
                         "early_deposit")
    joined = early.join(totals, ENTITY)
    kept = drop_already_reached(joined, threshold, "early_deposit", "label")
    return kept.select("model", ENTITY, "anchor_time", "prediction_time",
                       F.col("total").alias("total_deposit"), "early_deposit",
                       "label")


def client_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Per finance player: FTD, STD, registration time and whole days from
    registration to each."""
    miles = finance_milestones(spark, root)
    regs = registrations(spark, root)
    out = miles.join(regs, ENTITY, "left")
    return out.select(ENTITY, "ftd", "std", "registered",
                      elapsed_days("registered", "ftd").alias("days_to_ftd"),
                      elapsed_days("registered", "std").alias("days_to_std"))


def running_deposit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every finance row with its player's running deposits at its hour."""
    fin = finance(spark, root).select(ENTITY, HOUR, DEPOSIT)
    out = running_totals(fin, ENTITY, HOUR, DEPOSIT, "running_deposit")
    return out.select(ENTITY, HOUR, DEPOSIT, "running_deposit")


def first_threshold_crossing(spark: SparkSession, root: str) -> DataFrame:
    """Per finance player: first hour the running deposits exceed the
    high-value threshold, else NULL."""
    t = high_value_threshold(spark, root)
    out = first_crossing(finance(spark, root), ENTITY, HOUR, DEPOSIT, t)
    return out.select(ENTITY, "crossed_at")


def months_to_high_value(spark: SparkSession, root: str) -> DataFrame:
    """For players above the non-zero 95th percentile: first row, first hour
    running deposits reach it, and the months (days / 30) between."""
    t = high_value_threshold(spark, root, exclude_zero=True)
    totals = finance_totals(spark, root)
    high = totals.where(F.col("total") > F.lit(t)).select(ENTITY)
    fin = finance(spark, root).join(high, ENTITY, "left_semi")
    reach = first_crossing(fin, ENTITY, HOUR, DEPOSIT, t, strict=False,
                           out="reached_at")
    return reach.select(ENTITY, "first_row", "reached_at",
                        (elapsed_days("first_row", "reached_at") / 30.0)
                        .alias("months"))


def forward_deposit_totals(spark: SparkSession, root: str,
                           dates=("2021-01-01", "2021-02-01"),
                           periods=(7, 14)) -> DataFrame:
    """Per finance player, start date and period: deposits in
    ``[date, date + period)``, 0 when none."""
    starts = [utc(d) for d in dates]
    out = forward_totals(finance(spark, root), ENTITY, HOUR, DEPOSIT, starts,
                         list(periods))
    return out.select(ENTITY, "period_start", "days", "total_deposit")


def player_net_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per finance player: summed deposit minus withdrawal under both NULL
    rules."""
    fin = finance(spark, root)
    return fin.groupBy(ENTITY).agg(
        F.coalesce(F.sum(net_amount(DEPOSIT, WITHDRAWAL, "propagate")),
                   F.lit(0.0)).alias("net_propagate"),
        F.coalesce(F.sum(net_amount(DEPOSIT, WITHDRAWAL, "zero")),
                   F.lit(0.0)).alias("net_zero"))


def finance_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct finance hour: its reporting-period labels."""
    hours = finance(spark, root).select(HOUR).distinct()
    return hours.select(HOUR,
                        time_bucket(HOUR, "AllTime").alias("all_time"),
                        time_bucket(HOUR, "YearMonth").alias("year_month"),
                        time_bucket(HOUR, "YearQuarter").alias("year_quarter"),
                        time_bucket(HOUR, "HalfYear").alias("half_year"),
                        time_bucket(HOUR, "FullYear").alias("full_year"))


def monthly_deposit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per month with finance rows: total deposits and number of deposits."""
    fin = finance(spark, root)
    return fin.groupBy(F.date_format(HOUR, "yyyy-MM").alias("month")).agg(
        F.coalesce(F.sum(DEPOSIT), F.lit(0.0)).alias("deposit_total"),
        F.count(DEPOSIT).alias("deposits"))


def cohort_split(spark: SparkSession, root: str) -> DataFrame:
    """Players with an STD, each in ``train`` or the ``holdout`` list."""
    miles = finance_milestones(spark, root).where(F.col("std").isNotNull())
    holdout = (table(spark, root, "id_lists")
               .where(F.col("list_name") == "holdout")
               .select(ENTITY).distinct().withColumn("_h", F.lit(True)))
    return miles.join(holdout, ENTITY, "left").select(
        ENTITY, F.when(F.col("_h"), F.lit("holdout")).otherwise(F.lit("train"))
        .alias("group"))


def train_test_assignment(spark: SparkSession, root: str,
                          test_fraction: float = 0.2, seed: int = 42
                          ) -> DataFrame:
    """Per finance player: ``train`` or ``test`` from a hash of the seed and
    the player id alone."""
    from valuecast.operators.model import split_column
    players = finance(spark, root).select(ENTITY).distinct()
    return players.select(ENTITY, split_column(ENTITY, test_fraction, seed)
                          .alias("split"))


def player_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per registered player: attributes, lifetime deposits, milestones and
    the high-value label (threshold over all finance players)."""
    details = table(spark, root, "client_details")
    t = high_value_threshold(spark, root)
    totals = finance_totals(spark, root)
    miles = finance_milestones(spark, root)
    base = details.select(F.col("id").alias(ENTITY), "client_gender",
                          "language", "region")
    out = base.join(totals, ENTITY, "left").join(miles, ENTITY, "left")
    return out.select(ENTITY, "client_gender", "language", "region",
                      F.col("total").alias("total_deposit"), "ftd", "std",
                      F.coalesce(F.col("total") > F.lit(t), F.lit(False))
                      .alias("high_value"))
