"""Intermediate tables in the shared work folder.

Writing a table and reading it back cuts the lineage: a lost executor costs
the tasks it was running, never the stages before the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.session import work_dir

#: A side of a join with at most this many short rows is broadcast.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (a stored table of short rows) marked for broadcast if it has at
    most ``most`` rows; otherwise unchanged, so that the join shuffles."""
    return F.broadcast(df) if df.count() <= most else df


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Jobs that run in here pass at most ``rows`` rows at once to Python.  Every task
    holds a batch several times over, in the JVM and in Python, and Spark's 10,000
    whole texts can take hundreds of megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
