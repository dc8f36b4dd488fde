"""Report jobs: attribute frequencies, histograms on fixed and power-of-two
bins, monthly milestone counts and curves, period distributions, percentile
bands, threshold attainment, table overlap and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecast.functions import (elapsed_days, log2_bin_index, net_amount,
                                 time_bucket, uniform_bin_index)
from valuecast.functions.amounts import exact_sum
from valuecast.jobs.common import (DEPOSIT, ENTITY, HOUR, WITHDRAWAL, finance,
                                   finance_milestones, finance_totals,
                                   high_value_threshold, registrations, table,
                                   utc)
from valuecast.jobs.finance import months_to_high_value
from valuecast.operators import reports as rp
from valuecast.operators.filters import filter_calendar
from valuecast.operators.quantiles import exact_quantiles
from valuecast.operators.running import first_crossing

DIMENSION_ATTRIBUTES = ("client_gender", "language", "status_name", "region")
PLAYER_TABLES = (("finance_hourly", "client_id"),
                 ("sportsbook_bets", "client_id"),
                 ("bet_selections", "client_id"),
                 ("casino_spins", "client_id"),
                 ("client_sessions", "client_id"),
                 ("client_kpi", "client_id"),
                 ("client_details", "id"))
PROFILED_TABLES = ("client_details", "finance_hourly", "sportsbook_bets",
                   "bet_selections", "casino_spins", "client_sessions",
                   "client_kpi", "horizon_bonus", "id_lists", "saved_scores",
                   "model_horizons", "feed_lines")


def _pow2(n_edges: int) -> list[float]:
    return [float(2 ** k) for k in range(n_edges - 1)]


def attribute_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registered players per value of gender, language, status and region,
    values as stored."""
    return rp.value_counts(table(spark, root, "client_details"),
                           DIMENSION_ATTRIBUTES)


def top_region_share(spark: SparkSession, root: str, k: int = 5
                     ) -> DataFrame:
    """The k regions with most registered players, as shares of those k."""
    return rp.top_k_share(table(spark, root, "client_details"), "region", k)


def age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Registered players' ages in five-year bins 0 .. 95."""
    details = table(spark, root, "client_details")
    return rp.fixed_histogram(details, uniform_bin_index("age", 0.0, 5.0, 19),
                              [5.0 * k for k in range(19)])


def balance_log2_histogram(spark: SparkSession, root: str,
                           day: str = "2022-01-01") -> DataFrame:
    """Balance snapshots of one day on power-of-two bins."""
    d = utc(day)
    rows = filter_calendar(table(spark, root, "client_kpi"), "date", d.year,
                           day=(d.month, d.day))
    return rp.fixed_histogram(rows, log2_bin_index("balance", 20), _pow2(20),
                              count_name="rows_in_bin")


def lifetime_amount_log2_histogram(spark: SparkSession, root: str
                                   ) -> DataFrame:
    """Players' lifetime deposit and withdrawal totals on power-of-two bins."""
    totals = finance(spark, root).groupBy(ENTITY).agg(
        F.coalesce(F.sum(DEPOSIT), F.lit(0.0)).alias("deposit"),
        F.coalesce(F.sum(WITHDRAWAL), F.lit(0.0)).alias("withdrawal"))
    long = totals.select(ENTITY, F.inline(F.array(
        F.struct(F.lit("deposit").alias("measure"),
                 F.col("deposit").alias("amount")),
        F.struct(F.lit("withdrawal").alias("measure"),
                 F.col("withdrawal").alias("amount")))))
    return rp.fixed_histogram(long, log2_bin_index("amount", 20), _pow2(20),
                              group=["measure"])


def sessions_per_client_histogram(spark: SparkSession, root: str
                                  ) -> DataFrame:
    """Sessions per player on power-of-two bins 1 .. 2^15."""
    per = table(spark, root, "client_sessions").groupBy(ENTITY).agg(
        F.count("*").alias("sessions"))
    return rp.fixed_histogram(per, log2_bin_index("sessions", 16),
                              [2 ** k for k in range(15)],
                              start_type="bigint")


def monthly_milestone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registrations, FTDs and STDs per month."""
    regs = rp.monthly_counts(registrations(spark, root), "registered") \
        .withColumn("kind", F.lit("registration"))
    miles = finance_milestones(spark, root)
    ftd = rp.monthly_counts(miles, "ftd").withColumn("kind", F.lit("ftd"))
    std = rp.monthly_counts(miles, "std").withColumn("kind", F.lit("std"))
    return (regs.unionByName(ftd).unionByName(std)
            .select("kind", "month", "players"))


def milestone_cumulative_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative registrations, FTDs and STDs by month with shares."""
    counts = monthly_milestone_counts(spark, root)
    return rp.cumulative_curve(counts, "kind", "month").select(
        "kind", "month", "players", "running", "share", "remaining",
        "months_before_last")


def _period_distribution(spark, root, scale, amount_col) -> DataFrame:
    fin = finance(spark, root)
    period = time_bucket(HOUR, scale)
    per = fin.groupBy(period.alias("period"), ENTITY).agg(
        F.coalesce(F.sum(amount_col), F.lit(0.0)).alias("amount"))
    players = per.groupBy("period").agg(F.count("*").alias("period_players"))
    hist = rp.fixed_histogram(per, log2_bin_index("amount", 20), _pow2(20),
                              group=["period"])
    return hist.join(players, "period").select(
        "period", "bin_start", "players", "percent", "period_players")


def period_deposit_distribution(spark: SparkSession, root: str,
                                scale: str = "YearMonth") -> DataFrame:
    """Per period: depositing players and their period deposits on
    power-of-two bins."""
    return _period_distribution(spark, root, scale, F.col(DEPOSIT))


def period_net_distribution(spark: SparkSession, root: str,
                            scale: str = "YearMonth") -> DataFrame:
    """Per period: transacting players and their net amounts (deposits minus
    withdrawals, NULL when either is missing) on power-of-two bins."""
    return _period_distribution(spark, root, scale,
                                net_amount(DEPOSIT, WITHDRAWAL, "propagate"))


def percentile_band_totals(spark: SparkSession, root: str) -> DataFrame:
    """Deposits contributed by each five-percentile band of players."""
    totals = finance_totals(spark, root)
    qs = [k / 20 for k in range(21)]
    edges = exact_quantiles(totals, "total", qs)
    if edges[0] is None:
        edges = [0.0] * 21
    labels = [f"{5 * k}-{5 * (k + 1)}th" for k in range(20)]
    return rp.percentile_band_totals(totals, "total", edges, labels)


def threshold_attainment_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share and cumulative share of high-value players by whole months to
    reach the threshold (curve bins -1 .. 22, bars 0 .. 22)."""
    months = months_to_high_value(spark, root).select("months").cache()
    curve = rp.fixed_histogram(
        months, uniform_bin_index("months", -1.0, 1.0, 24),
        list(range(-1, 23)), start_type="bigint")
    # The curve has 24 rows, so one ordered window over it is cheap.
    w = Window.orderBy("bin_start").rowsBetween(Window.unboundedPreceding,
                                                Window.currentRow)
    bars = months.groupBy(uniform_bin_index("months", 0.0, 1.0, 23)
                          .alias("_b")).agg(F.count("*").alias("_bp"))
    total_high = months.count()
    out = (curve.withColumn("cumulative_percent", F.sum("percent").over(w))
           .join(bars, F.col("_b") == F.col("bin_start"), "left"))
    bar = F.when(F.col("bin_start") < 0, F.lit(None).cast("double")).otherwise(
        F.lit(0.0) if total_high == 0 else
        100.0 * F.coalesce(F.col("_bp"), F.lit(0)) / F.lit(float(total_high)))
    return out.select(F.col("bin_start").alias("k"), "players", "percent",
                      "cumulative_percent", bar.alias("bar_percent"))


def milestone_gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Days from registration to FTD (1-day bins) and to STD (2-day bins)."""
    gaps = finance_milestones(spark, root).join(registrations(spark, root),
                                                ENTITY)
    long = gaps.select(F.inline(F.array(
        F.struct(F.lit("ftd").alias("milestone"),
                 elapsed_days("registered", "ftd").alias("gap")),
        F.struct(F.lit("std").alias("milestone"),
                 elapsed_days("registered", "std").alias("gap")))))
    ftd = rp.fixed_histogram(long.where(F.col("milestone") == "ftd"),
                             uniform_bin_index("gap", 0.0, 1.0, 19),
                             list(range(19)), start_type="bigint") \
        .withColumn("milestone", F.lit("ftd"))
    std = rp.fixed_histogram(long.where(F.col("milestone") == "std"),
                             uniform_bin_index("gap", 0.0, 2.0, 19),
                             [2 * k for k in range(19)], start_type="bigint") \
        .withColumn("milestone", F.lit("std"))
    return ftd.unionByName(std).select("milestone", "bin_start", "players",
                                       "percent")


def deposits_before_crossing(spark: SparkSession, root: str) -> DataFrame:
    """How many positive deposits players made before first exceeding the
    high-value threshold (unit bins 0 .. 79)."""
    t = high_value_threshold(spark, root)
    fin = finance(spark, root)
    crossed = first_crossing(fin, ENTITY, HOUR, DEPOSIT, t) \
        .where(F.col("crossed_at").isNotNull()).select(ENTITY, "crossed_at")
    n = (fin.join(crossed, ENTITY)
         .where((F.col(DEPOSIT) > 0) & (F.col(HOUR) < F.col("crossed_at")))
         .groupBy(ENTITY).agg(F.count("*").alias("n")))
    return rp.fixed_histogram(n, uniform_bin_index("n", 0.0, 1.0, 79),
                              list(range(79)), start_type="bigint")


def client_table_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each ordered pair of player tables: share of A's players in B."""
    tables = [(name, table(spark, root, name), key)
              for name, key in PLAYER_TABLES]
    return rp.key_overlap(tables).select("table_a", "table_b", "a_players",
                                         "shared", "percent")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: position, type, rows and non-NULL values."""
    out = None
    for name in PROFILED_TABLES:
        part = rp.table_profile(name, table(spark, root, name))
        out = part if out is None else out.unionByName(part)
    return out


def cohort_value_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per month in which players started and month since: how many of them were
    active, what they deposited, and the deposits so far in all and per player.
    Months without activity have rows too.

    Activity is added up per player and month first; the windows then run over
    cohorts, which are as few as the months."""
    month = F.trunc("timestamp_hour", "month")
    players = finance(spark, root).groupBy("client_id", month.alias("month")).agg(
        exact_sum("deposit_amount_eur").alias("deposit"))
    starts = players.groupBy("client_id").agg(F.min("month").alias("start"))
    active = players.join(starts, "client_id").groupBy("start", "month").agg(
        F.count("*").alias("active_players"), F.sum("deposit").alias("deposit"))
    last = active.agg(F.max("month").alias("last"))
    grid = (active.where("month = start").crossJoin(F.broadcast(last))
            .select("start", F.col("active_players").alias("players"),
                    F.explode(F.sequence("start", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    so_far = Window.partitionBy("start").orderBy("month")
    filled = grid.join(active, ["start", "month"], "left").select(
        F.date_format("start", "yyyy-MM").alias("cohort"),
        F.months_between("month", "start").cast("bigint").alias("month_no"), "players",
        F.coalesce("active_players", F.lit(0)).alias("active_players"),
        F.coalesce(F.col("deposit").cast("double"), F.lit(0.0)).alias("deposit_total"),
        F.coalesce(F.sum("deposit").over(so_far).cast("double"), F.lit(0.0)).alias("cumulative_deposit"))
    return filled.withColumn("deposit_per_player", F.col("cumulative_deposit") / F.col("players"))
