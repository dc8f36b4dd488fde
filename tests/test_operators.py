"""Hand-worked cases for the operators, on small rows built here."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuecast.functions import (bin_index_edges, elapsed_days,
                                 parse_utc_timestamp, time_bucket)
from valuecast.operators import evaluation as ev
from valuecast.operators.categorical import window_category_stats
from valuecast.operators.features import (Metric, anchored_slices,
                                          trailing_slices, windowed_features)
from valuecast.operators.milestones import anchor_times, milestones
from valuecast.operators.quantiles import exact_quantiles
from valuecast.operators.running import first_crossing, running_totals
from valuecast.operators.totals import (drop_already_reached, entity_totals,
                                        forward_totals, label_by_threshold,
                                        total_before, value_threshold,
                                        deposit_totals)
from valuecast.plans.presets import Horizon, Window

D = datetime
FIN_SCHEMA = ("seq int, client_id long, timestamp_hour timestamp, "
              "deposit_amount_eur double, withdrawal_amount_eur double")
FINANCE_SMALL = [
    (1, 1, D(2021, 1, 1), 10.0, None),     # on the 7-day lower edge
    (2, 1, D(2021, 1, 2), None, 5.0),      # STD is a withdrawal
    (3, 1, D(2021, 1, 7, 21), 20.0, 0.0),  # on the 3-hour lower edge
    (4, 1, D(2021, 1, 8), 40.0, None),     # on the cutoff
    (5, 1, D(2021, 2, 1), 100.0, None),    # on STD + 30 days
    (6, 2, D(2021, 1, 7, 12), None, 7.0),  # one row, no deposit
    (7, 3, D(2020, 12, 1), 50.0, None),    # tied timestamps
    (8, 3, D(2020, 12, 1), 30.0, 10.0),    # tied timestamps
    (9, 4, D(2020, 6, 1), 500.0, None),    # high value early
    (10, 4, D(2020, 6, 10), 500.0, None),  # high value early
]
METRICS = [Metric("rows", "rows"),
           Metric("deposit_sum", "sum", "deposit_amount_eur"),
           Metric("deposit_count", "count", "deposit_amount_eur")]


@pytest.fixture(scope="module")
def fin(spark):
    return spark.createDataFrame(FINANCE_SMALL, FIN_SCHEMA)


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_milestones(fin):
    got = {r.client_id: r.std for r in milestones(fin).collect()}
    assert got == {1: D(2021, 1, 2), 2: None, 3: D(2020, 12, 1),
                   4: D(2020, 6, 10)}


def test_trailing_windows(fin):
    windows = [Window("3_hours", timedelta(hours=3)),
               Window("7_days", timedelta(days=7)),
               Window("60_days", timedelta(days=60))]
    out = windowed_features(fin, ["client_id"],
                            trailing_slices("timestamp_hour",
                                            D(2021, 1, 8), windows),
                            METRICS).collect()
    got = {(r.window, r.client_id): (r.deposit_sum, r.deposit_count)
           for r in out}
    assert got == {("3_hours", 1): (20.0, 1), ("7_days", 1): (30.0, 2),
                   ("7_days", 2): (0.0, 0), ("60_days", 1): (30.0, 2),
                   ("60_days", 2): (0.0, 0), ("60_days", 3): (80.0, 2)}


def test_anchored_windows(fin):
    h = [Horizon("std+30", "STD", 30)]
    anchors = anchor_times(milestones(fin), h)
    rows = fin.join(anchors, "client_id")
    windows = [Window("1_day", timedelta(days=1)),
               Window("30_days", timedelta(days=30))]
    out = windowed_features(rows, ["client_id"],
                            anchored_slices("timestamp_hour",
                                            "prediction_time", windows),
                            METRICS).collect()
    got = {(r.window, r.client_id): (r.deposit_sum, r.deposit_count)
           for r in out}
    assert got == {("1_day", 1): (100.0, 1), ("30_days", 1): (160.0, 3),
                   ("30_days", 3): (80.0, 2), ("30_days", 4): (500.0, 1)}


def test_forward_totals(fin):
    out = forward_totals(fin, "client_id", "timestamp_hour",
                         "deposit_amount_eur", [D(2021, 1, 1)], [7, 14])
    got = {(r.client_id, r.days): r.total_deposit for r in out.collect()}
    assert got == {(1, 7): 30.0, (1, 14): 70.0, (2, 7): 0.0, (2, 14): 0.0,
                   (3, 7): 0.0, (3, 14): 0.0, (4, 7): 0.0, (4, 14): 0.0}


def test_totals_thresholds_and_labels(fin):
    totals = deposit_totals(fin)
    assert {r.client_id: r.total for r in totals.collect()} == {
        1: 170.0, 2: 0.0, 3: 80.0, 4: 1000.0}
    t = value_threshold(totals)
    assert t == pytest.approx(875.5)
    assert value_threshold(totals, exclude_zero=True) == pytest.approx(917.0)
    anchors = anchor_times(milestones(fin), [Horizon("m", "STD", 28)])
    early = total_before(fin, anchors.select("client_id", "prediction_time"),
                         "client_id", "timestamp_hour", "deposit_amount_eur",
                         "prediction_time")
    got = {r.client_id: r.early_total for r in early.collect()}
    assert got == {1: 70.0, 3: 80.0, 4: 1000.0}
    labelled = label_by_threshold(totals, t).join(early, "client_id", "left")
    kept = drop_already_reached(labelled, t)
    assert sorted(r.client_id for r in kept.collect()) == [1, 2, 3]


def test_entity_totals_and_net(fin):
    from valuecast.functions import net_amount
    out = fin.groupBy("client_id").agg(
        F.coalesce(F.sum(net_amount("deposit_amount_eur",
                                    "withdrawal_amount_eur")), F.lit(0.0))
        .alias("p"),
        F.sum(net_amount("deposit_amount_eur", "withdrawal_amount_eur",
                         "zero")).alias("z"))
    got = {r.client_id: (r.p, r.z) for r in out.collect()}
    assert got == {1: (20.0, 165.0), 2: (0.0, -7.0), 3: (20.0, 70.0),
                   4: (0.0, 1000.0)}
    tot = entity_totals(fin, "client_id", [("deposit", "deposit_amount_eur")])
    assert {r.client_id: r.deposit_count for r in tot.collect()} == {
        1: 4, 2: 0, 3: 2, 4: 2}


def test_running_totals_and_crossings(fin):
    run = running_totals(fin, "client_id", "timestamp_hour",
                         "deposit_amount_eur").where("client_id = 1")
    assert [r.running for r in run.orderBy("seq").collect()] == [
        10.0, 10.0, 30.0, 70.0, 170.0]
    reach = first_crossing(fin, "client_id", "timestamp_hour",
                           "deposit_amount_eur", 70.0, strict=False)
    cross = first_crossing(fin, "client_id", "timestamp_hour",
                           "deposit_amount_eur", 70.0)
    ffill = first_crossing(fin, "client_id", "timestamp_hour",
                           "deposit_amount_eur", 70.0, nulls="ffill")
    assert _by(reach.collect(), "client_id")[(1,)].crossed_at == D(2021, 1, 8)
    assert _by(cross.collect(), "client_id")[(1,)].crossed_at == D(2021, 2, 1)
    assert _by(ffill.collect(), "client_id")[(1,)].crossed_at == D(2021, 1, 8)


def test_totals_do_not_depend_on_row_order(spark):
    # 0.1 + 0.2 + 0.3 and 0.3 + 0.2 + 0.1 differ as sums of doubles.
    up = [(1, D(2021, 1, d), a) for d, a in ((1, 0.1), (2, 0.2), (3, 0.3))]
    down = [(2, D(2021, 1, d), a) for d, a in ((1, 0.3), (2, 0.2), (3, 0.1))]
    odd = [(3, D(2021, 1, 1), None), (3, D(2021, 1, 2), float("nan"))]
    df = spark.createDataFrame(
        up + down + odd, "client_id long, at timestamp, amount double").coalesce(1)
    totals = deposit_totals(df, amount="amount")
    assert {r.client_id: r.total for r in totals.collect()} == {
        1: 0.6, 2: 0.6, 3: 0.0}
    assert not label_by_threshold(totals, 0.6).where("label").count()
    crossed = first_crossing(df, "client_id", "at", "amount", 0.6)
    reached = first_crossing(df, "client_id", "at", "amount", 0.6, strict=False)
    assert {r.crossed_at for r in crossed.collect()} == {None}
    assert {r.client_id: r.crossed_at for r in reached.collect()} == {
        1: D(2021, 1, 3), 2: D(2021, 1, 3), 3: None}


SCORES = [("m", 1, True, 0.9), ("m", 2, False, 0.8), ("m", 3, True, 0.5),
          ("m", 4, False, 0.5), ("m", 5, False, 0.1)]


def test_scores_small(spark):
    scores = spark.createDataFrame(
        SCORES, "model string, client_id long, label boolean, score double")
    th = spark.createDataFrame([("m", 0.5)], "model string, threshold double")
    c = ev.confusion_at(scores, th).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (1, 1, 1, 2)
    auc = ev.pr_auc(scores).first()
    assert auc.pr_auc == pytest.approx(0.75)
    pts = sorted((r.recall, r.precision) for r in ev.pr_curve(scores).collect())
    assert pts == sorted([(0.0, 1.0), (0.5, 1.0), (0.5, 0.5), (1.0, 0.5),
                          (1.0, 0.4)])


def test_fixed_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 4, 8, 9]], "x double")
    got = [r.b for r in df.select(bin_index_edges("x", [1, 2, 4, 8]).alias("b"))
           .collect()]
    assert got == [None, 0, 1, 2, 2, None]
    from valuecast.operators.reports import percentile_band_totals
    vals = spark.createDataFrame([(float(v),) for v in [0, 0, 1, 5, 10]],
                                 "total double")
    bands = percentile_band_totals(vals, "total", [0, 0, 5, 10],
                                   ["a", "b", "c"]).collect()
    assert {r.band: r.players for r in bands} == {1: 0, 2: 2, 3: 1}


def test_elapsed_days_rounds_down(spark):
    df = spark.createDataFrame([(D(2021, 1, 2, 0), D(2021, 1, 1, 23)),
                                (D(2021, 1, 1, 0), D(2021, 1, 2, 23))],
                               "a timestamp, b timestamp")
    assert [r.d for r in df.select(elapsed_days("a", "b").alias("d"))
            .collect()] == [-1, 1]


def test_parse_mixed_times(spark):
    texts = ["2021-03-04 10:00:00.000000+00:00", "2021-03-04T10:00:00Z",
             "2021-03-04 10:00:00 UTC", "2021-03-04 10:00:00",
             " 2021-03-04T14:00:00.5+04:00 ", "", "N/A",
             "0000-00-00 00:00:00", "2021-02-30 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_utc_timestamp("t").alias("p"))
           .collect()]
    ten = D(2021, 3, 4, 10)
    assert got == [ten, ten, ten, ten, ten + timedelta(microseconds=500000),
                   None, None, None, None, None]


def test_time_buckets(spark):
    df = spark.createDataFrame([(D(2021, 3, 4),), (D(2021, 7, 1),)],
                               "ts timestamp")
    got = df.select(time_bucket("ts", "YearQuarter").alias("q"),
                    time_bucket("ts", "HalfYear").alias("h")).collect()
    assert [(r.q, r.h) for r in got] == [("2021-Q1", "2021-H1"),
                                         ("2021-Q3", "2021-H2")]
    with pytest.raises(ValueError):
        time_bucket("ts", "Week")


def test_distinct_and_mode(spark):
    df = spark.createDataFrame([(1, D(2021, 1, 1), v) for v in "baba"],
                               "client_id long, ts timestamp, device string")
    sl = trailing_slices("ts", D(2021, 1, 2),
                         [Window("1_day", timedelta(days=1))])
    r = window_category_stats(df, "client_id", sl, ["device"],
                              [("sessions", None)]).first()
    assert (r.sessions, r.distinct_device, r.mode_device) == (4, 2, "a")


def test_exact_quantiles_are_narrowed_down_from_rough_proposals(spark):
    # Half of the values are equal; an accuracy of 3 proposes values far from the ranks.
    values = [float(i * i % 7919) for i in range(5000)] + [12.5] * 5000 + [float("inf"), -1e300]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").repartition(7)
    qs = [0.0, 0.01, 0.33, 0.5, 0.77, 0.95, 0.9999]
    want = [float(np.quantile(values, q)) for q in qs]
    assert exact_quantiles(df, "v", qs, accuracy=3) == want
    assert exact_quantiles(df, "v", qs) == want
    assert exact_quantiles(df.where("v > 1e9 and v < 2e9"), "v", qs) == [None] * len(qs)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    # Many ties and a spike of zeros, as in real deposit totals.
    vals = np.concatenate([np.zeros(300), rng.integers(0, 50, 700) * 1.5,
                           rng.exponential(100, 500)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    qs = [0.0, 0.05, 0.5, 0.95, 0.999, 1.0]
    got = exact_quantiles(df, "v", qs)
    want = np.percentile(vals, [q * 100 for q in qs])
    assert got == pytest.approx(list(want))


def test_filters_and_fill(spark, fin):
    from valuecast.operators.filters import (fill_missing, filter_calendar,
                                             filter_time_range,
                                             one_row_per_entity, valid_rows)
    got = filter_time_range(fin, "timestamp_hour", D(2021, 1, 1),
                            D(2021, 1, 8)).select("seq").collect()
    assert sorted(r.seq for r in got) == [1, 2, 3, 6]
    both = filter_time_range(fin, "timestamp_hour", D(2021, 1, 1),
                             D(2021, 1, 8), closed="both").count()
    assert both == 5
    assert filter_calendar(fin, "timestamp_hour", 2020, day=(12, 1)).count() == 2
    assert filter_calendar(fin, "timestamp_hour", 2021, months=(1, 1)).count() == 5
    assert valid_rows(fin, "withdrawal_amount_eur", "positive").count() == 3
    assert valid_rows(fin, "withdrawal_amount_eur", "non_zero").count() == 3
    filled = fill_missing(fin.withColumn("s", F.lit(None).cast("string")))
    r = filled.where("seq = 2").first()
    assert (r.deposit_amount_eur, r.s) == (0.0, "missing")
    first = one_row_per_entity(fin, "client_id", ["timestamp_hour"])
    assert {r.client_id: r.seq for r in first.collect()} == {1: 1, 2: 6, 3: 7,
                                                             4: 9}
