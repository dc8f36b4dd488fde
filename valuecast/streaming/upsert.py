"""A table kept current by a stream's micro-batches.

Each batch writes its changed rows to a folder of its own, named by the batch,
and readers take the latest row of every key.  A batch costs as much as it
changes, whatever the size of the table.  No earlier row is ever touched, so a
crash loses nothing; the replayed batch writes the same folder again.  A table
belongs to one stream checkpoint, which numbers the batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def upsert(changed: DataFrame, batch_id: int, path: str) -> None:
    """Add a micro-batch's rows, at most one per key, to the table at ``path``."""
    changed.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_table(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of each key."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
            .select(*keys, "latest.*"))
