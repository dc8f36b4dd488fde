"""Prediction exports for downstream teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_predictions(df: DataFrame, path: str) -> None:
    """Headed CSV of ``ClientId, Prediction,
    DepositAmountInEURAtPredictionTime``."""
    (df.select(F.col("client_id").alias("ClientId"),
               F.col("prediction").alias("Prediction"),
               F.col("deposit_at_prediction")
               .alias("DepositAmountInEURAtPredictionTime"))
     .write.mode("overwrite").option("header", True).csv(path))
