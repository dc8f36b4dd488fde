"""One table of every player's days, kept up to date as late rows arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.functions import parse_utc_timestamp
from valuecast.functions.amounts import exact_sum
from valuecast.jobs.common import DEPOSIT, ENTITY, HOUR, WITHDRAWAL, table
from valuecast.session import work_dir
from valuecast.sources.snapshots import read_snapshots, write_snapshots
from valuecast.sources.tables import stored_rows

#: Money and counts of a day, and the table and value that each adds up.
MONEY = {"deposits": ("finance_hourly", DEPOSIT), "withdrawals": ("finance_hourly", WITHDRAWAL),
         "bet_stake": ("sportsbook_bets", "stake"), "bet_winnings": ("sportsbook_bets", "winnings"),
         "casino_stake": ("casino_spins", "stake"), "casino_winnings": ("casino_spins", "winnings")}
COUNTS = {"bets": ("sportsbook_bets", "bet_count"), "selections": ("bet_selections", None),
          "spins": ("casino_spins", "spin_count"), "sessions": ("client_sessions", None)}
_COLUMNS = ("deposits", "withdrawals", "bets", "bet_stake", "bet_winnings", "selections", "spins", "casino_stake",
            "casino_winnings", "sessions")
_SEEN = "source string, month string, rows long, seen_at timestamp"


def daily_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = dict.fromkeys(source for source, _ in (MONEY | COUNTS).values())
    return {name: table(spark, root, name) for name in names}


def _timed(name: str, df: DataFrame) -> DataFrame:
    """Rows of a source that have a time, as ``at``."""
    at = parse_utc_timestamp("start_time") if name == "client_sessions" else F.col(HOUR)
    return df.withColumn("at", at).where("at is not null")


def _month(at: Column) -> Column:
    return F.date_format(at, "yyyy-MM")


def daily_activity(tables: dict[str, DataFrame], months: list[str] | None = None) -> DataFrame:
    """Per player and UTC day with activity in any source: its measures, 0 where a source
    has nothing, and the ``month``.  All sources are added up in one aggregate, per task
    first.  With ``months``, only those."""
    parts = []
    for name, df in tables.items():
        rows = _timed(name, df)
        if months is not None:
            # The range reaches the scan, the list needn't.
            first, last = (F.to_timestamp(F.lit(f"{month}-01")) for month in (min(months), max(months)))
            rows = rows.where((F.col("at") >= first) & (F.col("at") < last + F.expr("INTERVAL 1 MONTH"))
                              & _month(F.col("at")).isin(months))
        parts.append(rows.select(
            ENTITY, F.to_date("at").alias("day"),
            *(F.col(value).cast("double").alias(m) for m, (source, value) in MONEY.items() if source == name),
            *((F.col(value) if value else F.lit(1)).cast("bigint").alias(m) for m, (source, value) in COUNTS.items() if source == name)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    out = rows.groupBy(ENTITY, "day").agg(
        *(F.coalesce(exact_sum(m).cast("double"), F.lit(0.0)).alias(m) for m in MONEY),
        *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in COUNTS))
    return out.select(ENTITY, "day", *_COLUMNS, _month(F.col("day")).alias("month"))


def update_daily_activity(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> list[str]:
    """Bring the table at ``path`` up to date with ``tables``, and return the months built.

    A month is built again if a source's number of rows in it isn't what the last update
    saw: new rows and late ones both change it.  Other months are neither read in full nor
    written.  The numbers are stored after the months, so a stopped update is repeated."""
    counts = reduce(DataFrame.union, (
        _timed(name, df).groupBy(_month(F.col("at")).alias("month")).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("source"), "month", "rows") for name, df in tables.items()))
    seen = stored_rows(spark, f"{path}/_seen", _SEEN).groupBy("source", "month").agg(
        F.max(F.struct("seen_at", "rows"))["rows"].alias("seen"))
    found = counts.join(seen, ["source", "month"], "full").where(
        F.coalesce("rows", F.lit(0)) != F.coalesce("seen", F.lit(0))).select(
        "source", "month", F.coalesce("rows", F.lit(0)).alias("rows")).collect()
    months = sorted({row["month"] for row in found})
    if months:
        write_snapshots(daily_activity(tables, months), path, "month", months)
        (spark.createDataFrame([tuple(row) for row in found], "source string, month string, rows long")
         .withColumn("seen_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{path}/_seen"))
    return months


def stored_daily_activity(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    return read_snapshots(spark, path, daily_activity(tables).schema, "month").drop("month")


def player_daily_activity(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every player's daily deposits, bets, spins and sessions, stored by month at
    ``path`` (default: a new store) and brought up to date."""
    path = path or work_dir(spark, "player_daily_activity")
    tables = daily_tables(spark, root)
    update_daily_activity(spark, tables, path)
    return stored_daily_activity(spark, tables, path)
