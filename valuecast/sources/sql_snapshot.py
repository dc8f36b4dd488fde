"""Snapshots of SQL query results over the stored tables.

The tables are registered as temporary views under their names, the query
runs on Spark SQL (so Catalyst prunes columns and pushes filters into the
scans), and the result is stored under a folder named by the run time.
For an operational database reached over JDBC see
:func:`valuecast.sources.jdbc.snapshot_query`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from valuecast.sources.jdbc import snapshot_name


def snapshot_sql(spark: SparkSession, tables: dict[str, DataFrame],
                 query: str, out: str, at: datetime | None = None
                 ) -> tuple[str, DataFrame]:
    """Run ``query`` over ``tables`` and store it as ``out/<run time>``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    path = f"{out.rstrip('/')}/{snapshot_name(at)}"
    spark.sql(query).write.mode("errorifexists").parquet(path)
    return path, spark.read.parquet(path)
