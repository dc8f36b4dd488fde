"""File sources and stores: JSON feeds, cohort CSV, snapshot store."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import types as T

from valuecast.sources.cohorts import read_cohort_csv, write_cohort_csv


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_cohort_csv_round_trip(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    ids = spark.createDataFrame([(5,), (7,), (5,)], "client_id long")
    write_cohort_csv(ids, path)
    back = read_cohort_csv(spark, path)
    assert back.schema["client_id"].dataType == T.LongType()
    assert sorted(r.client_id for r in back.collect()) == [5, 5, 7]


def test_sql_snapshot_round_trip(spark):
    from valuecast.sources.sql_snapshot import snapshot_sql
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, None)],
                              "client_id long, amount double")
    at = datetime(2024, 5, 6, 7, 8, 9)
    path, df = snapshot_sql(spark, {"t": t},
                            "SELECT client_id, sum(amount) AS s FROM t "
                            "GROUP BY client_id", out, at)
    assert path.endswith("/2024-05-06_07-08-09")
    assert sorted((r.client_id, r.s) for r in df.collect()) == [(1, 5.0),
                                                               (2, None)]
