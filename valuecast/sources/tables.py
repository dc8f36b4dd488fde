"""Load stored tables by name from a folder of Parquet datasets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; works on any Hadoop-compatible URI."""
    return spark.read.parquet(table_path(root, name))


def stored_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows that this library stored at ``path``; none if there is nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_tables(spark: SparkSession, root: str, names: Iterable[str],
                report: list[str] | None = None) -> dict[str, DataFrame]:
    """Several tables by name.  Unreadable ones are skipped and their names,
    with the reason, appended to ``report``."""
    out: dict[str, DataFrame] = {}
    for name in names:
        try:
            out[name] = load_table(spark, root, name)
        except AnalysisException as exc:
            if report is not None:
                report.append(f"{name}: {exc}")
    return out
