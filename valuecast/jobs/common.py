"""Shared inputs of the jobs: tables, totals, thresholds and milestones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.functions import parse_utc_timestamp
from valuecast.operators.milestones import milestones
from valuecast.operators.quantiles import exact_quantile
from valuecast.operators.totals import deposit_totals
from valuecast.plans.horizons import horizon_list
from valuecast.sources.tables import load_table

ENTITY = "client_id"
HOUR = "timestamp_hour"
DEPOSIT = "deposit_amount_eur"
WITHDRAWAL = "withdrawal_amount_eur"


def utc(text: str) -> datetime:
    """A UTC instant from ``YYYY-MM-DD[ hh:mm[:ss]]``."""
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not a time: {text!r}")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def finance(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "finance_hourly")


def finance_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per finance player: lifetime deposits, NULLs as 0."""
    return deposit_totals(finance(spark, root), ENTITY, DEPOSIT, "total")


def high_value_threshold(spark: SparkSession, root: str, q: float = 0.95,
                         exclude_zero: bool = False) -> float | None:
    """Interpolated ``q`` quantile of lifetime deposit totals of all finance
    players, zero totals included unless ``exclude_zero``."""
    totals = finance_totals(spark, root)
    if exclude_zero:
        totals = totals.where(F.col("total") != 0)
    return exact_quantile(totals, "total", q)


def finance_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Per finance player: ``ftd`` and ``std``."""
    return milestones(finance(spark, root), ENTITY, HOUR, "ftd", "std")


def registrations(spark: SparkSession, root: str) -> DataFrame:
    """Per registered player: ``client_id`` and parsed ``registered`` time."""
    details = table(spark, root, "client_details")
    return details.select(F.col("id").alias(ENTITY),
                          parse_utc_timestamp("created").alias("registered"))


def horizons(spark: SparkSession, root: str):
    return horizon_list(table(spark, root, "model_horizons"))
