"""Cohort lists: headed CSV files of player ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_cohort_csv(spark: SparkSession, path: str,
                    id_column: str = "ClientId") -> DataFrame:
    """Ids of a headed CSV file (or folder of them) as ``client_id`` bigint;
    every data line is a row, repeats kept."""
    return (spark.read.option("header", True)
            .schema(f"{id_column} bigint").csv(path)
            .select(F.col(id_column).alias("client_id")))


def write_cohort_csv(df: DataFrame, path: str,
                     id_column: str = "ClientId") -> None:
    """Write ``client_id`` values as a headed CSV."""
    (df.select(F.col("client_id").alias(id_column))
     .write.mode("overwrite").option("header", True).csv(path))
