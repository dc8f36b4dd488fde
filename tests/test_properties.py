"""Properties of the feature plans: backfill equals per-cutoff results,
results do not depend on partitioning, rows at or after a cutoff never
change it, and the plans stay JVM-side with one shuffle per source."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from valuecast.jobs.common import finance
from valuecast.jobs.finance import (registered_ids, trailing_finance_features,
                                    weekly_backfill_rows)
from valuecast.operators.features import (Metric,
                                          conditional_aggregate,
                                          trailing_slices)
from valuecast.plans.presets import CALENDAR_WINDOWS, Window


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v
                        for v in r) for r in df.collect())


def test_backfill_equals_single_cutoff(spark):
    root = sf_dir("0.01")
    start, end = datetime(2022, 1, 5), datetime(2022, 3, 2)
    fill = weekly_backfill_rows(finance(spark, root),
                                registered_ids(spark, root), start, end,
                                timedelta(days=7))
    one = datetime(2022, 2, 2)
    at = trailing_finance_features(spark, root, one).join(
        registered_ids(spark, root), "client_id", "left_semi").select(
        "window", "client_id", "rows", "deposit_sum", "deposit_count",
        "withdrawal_sum", "withdrawal_count")
    sub = fill.where(F.col("cutoff") == F.lit(one)).drop("cutoff")
    assert _rows(sub) == _rows(at)


def test_rows_after_cutoff_do_not_matter(spark):
    root = sf_dir("0.01")
    cutoff = datetime(2022, 6, 1)
    fin = finance(spark, root)
    a = trailing_finance_features(spark, root, cutoff)
    from valuecast.operators.features import (trailing_window_filter,
                                              windowed_features)
    from valuecast.jobs.finance import FINANCE_METRICS
    before = fin.where(F.col("timestamp_hour") < F.lit(cutoff))
    b = windowed_features(before, ["client_id"],
                          trailing_slices("timestamp_hour", cutoff,
                                          CALENDAR_WINDOWS),
                          FINANCE_METRICS,
                          trailing_window_filter("timestamp_hour", cutoff,
                                                 CALENDAR_WINDOWS))
    assert _rows(a) == _rows(b.select(*a.columns))


def test_repartitioning_does_not_change_results(spark):
    root = sf_dir("0.01")
    fin = finance(spark, root)
    sl = trailing_slices("timestamp_hour", datetime(2023, 6, 1),
                         CALENDAR_WINDOWS)
    m = [Metric("rows", "rows"),
         Metric("deposit_sum", "sum", "deposit_amount_eur")]
    a = conditional_aggregate(fin, ["client_id"], sl, m)
    b = conditional_aggregate(fin.repartition(13), ["client_id"], sl, m)
    assert _rows(a) == _rows(b)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n_windows", [1, 7, 20])
def test_one_shuffle_whatever_the_windows(spark, n_windows):
    fin = finance(spark, sf_dir("0.001"))
    windows = [Window(f"w{i}", timedelta(days=i + 1)) for i in range(n_windows)]
    sl = trailing_slices("timestamp_hour", datetime(2023, 6, 1),
                         windows)
    df = conditional_aggregate(fin, ["client_id"], sl,
                               [Metric("rows", "rows"),
                                Metric("s", "sum", "deposit_amount_eur")])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_widest_window_filter_reaches_the_scan(spark):
    df = trailing_finance_features(spark, sf_dir("0.001"))
    plan = _plan(df)
    assert "PushedFilters" in plan and "timestamp_hour" in plan


def test_equal_bins_agree_with_their_edges(spark):
    from valuecast.operators.evaluation import histogram_equal_bins
    rows = [(span, float(day)) for span in (52, 104, 208, 312, 416)
            for day in range(0, span + 1, span // 52)]
    values = spark.createDataFrame(rows, "span long, days double")
    for row in histogram_equal_bins(values, ["span"], "days", 52).collect():
        inside = [d for span, d in rows if span == row.span
                  and (row.bin_start <= d < row.bin_end
                       or row.bin == 51 and d == row.bin_end)]
        assert len(inside) == row.players
