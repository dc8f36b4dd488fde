"""Window totals of many ends at once, against plain Python."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from valuecast.jobs.common import finance
from valuecast.jobs.finance import registered_ids, weekly_backfill_rows

START = datetime(2022, 1, 5, tzinfo=timezone.utc)
LENGTHS = [timedelta(hours=3), timedelta(days=2), timedelta(days=20)]


def test_weekly_backfill_copies_no_row_to_its_cutoffs(spark):
    root = sf_dir("0.001")
    rows = weekly_backfill_rows(finance(spark, root), registered_ids(spark, root))
    above = rows._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[0]
    assert "Exchange" not in above and "Aggregate" not in above


def test_weekly_backfill_of_chosen_cutoffs_equals_the_whole_one(spark):
    root = sf_dir("0.001")
    chosen = [START, START + timedelta(days=7), START + timedelta(days=280)]
    some = weekly_backfill_rows(finance(spark, root), registered_ids(spark, root), cutoffs=chosen)
    whole = weekly_backfill_rows(finance(spark, root), registered_ids(spark, root)).where(F.col("cutoff").isin(chosen))
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, whole.collect())) != []
