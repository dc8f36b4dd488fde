"""Snapshots of SQL query results from an operational database."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def snapshot_name(at: datetime | None = None) -> str:
    """Run-time name of a snapshot: ``%Y-%m-%d_%H-%M-%S`` (UTC)."""
    at = at or datetime.now(timezone.utc)
    return at.strftime("%Y-%m-%d_%H-%M-%S")


def snapshot_query(spark: SparkSession, url: str, query: str, out: str,
                   properties: dict[str, str] | None = None,
                   partition_column: str | None = None,
                   lower: int | None = None, upper: int | None = None,
                   partitions: int = 8, at: datetime | None = None
                   ) -> tuple[str, DataFrame]:
    """Run ``query`` on the database at ``url`` and store the result as
    Parquet under ``out/<run time>``.  With a numeric ``partition_column``
    and bounds, the read is split into ``partitions`` parallel range
    queries instead of one connection."""
    reader = spark.read.format("jdbc").option("url", url).option(
        "dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    path = f"{out.rstrip('/')}/{snapshot_name(at)}"
    df.write.mode("errorifexists").parquet(path)
    return path, spark.read.parquet(path)
