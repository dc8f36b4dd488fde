"""Jobs without reference SQL, checked against brute-force pandas versions
on the sf0.01 tables."""

import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import sf_dir
from valuecast.jobs import activity, finance

ROOT = sf_dir("0.01")


def _pd(name):
    return pd.read_parquet(os.path.join(ROOT, f"{name}.parquet"))


def test_measure_correlations_match_pairwise_pandas(spark):
    got = activity.measure_correlations(spark, ROOT).toPandas()
    for table, part in got.groupby("source_table"):
        df = _pd(table)
        for r in part.itertuples():
            both = df[[r.column_a, r.column_b]].dropna().astype(float)
            assert r.pairs == len(both)
            if len(both) < 2 or both[r.column_a].nunique() < 2 \
                    or both[r.column_b].nunique() < 2:
                assert pd.isna(r.r)
            else:
                want = np.corrcoef(both[r.column_a], both[r.column_b])[0, 1]
                assert r.r == pytest.approx(want, abs=1e-9)


def test_correlated_columns_follow_the_matrix(spark):
    corr = activity.measure_correlations(spark, ROOT).toPandas()
    marks = activity.correlated_columns(spark, ROOT).toPandas()
    for r in marks.itertuples():
        hits = corr[(corr.source_table == r.source_table)
                    & (corr.column_b == r.column) & (corr.r.abs() > 0.8)]
        assert r.dropped == (len(hits) > 0)


def test_session_features_brute_force(spark):
    got = activity.session_features(spark, ROOT).toPandas()
    s = _pd("client_sessions")
    parsed = activity.parse_session_times(spark, ROOT).toPandas()[["id", "start_at"]]
    s = s.merge(parsed, on="id")
    cutoff = pd.Timestamp("2023-06-01")
    windows = {"3_hours": pd.Timedelta(hours=3), "1_week": pd.Timedelta(days=7),
               "2_month": pd.Timedelta(days=60)}
    for name, w in windows.items():
        rows = s[(s.start_at >= cutoff - w) & (s.start_at < cutoff)]
        mine = got[got.window == name].set_index("client_id")
        assert len(mine) == rows.client_id.nunique()
        for cid, g in rows.groupby("client_id"):
            r = mine.loc[cid]
            assert r.sessions == len(g) and r.tokens == g.token.notna().sum()
            dev = g.device_id.dropna()
            assert r.distinct_device_id == dev.nunique()
            if len(dev):
                counts = dev.value_counts()
                best = sorted(counts[counts == counts.max()].index)[0]
                assert r.mode_device_id == best


def test_approx_distinct_devices_within_tolerance(spark):
    got = activity.approx_distinct_devices(spark, ROOT).toPandas().set_index("client_id")
    s = _pd("client_sessions")
    exact = s.groupby("client_id").agg(n=("id", "size"),
                                       d=("device_id", "nunique"),
                                       p=("product", "nunique"))
    assert len(got) == len(exact)
    j = exact.join(got)
    assert (j.n == j.sessions).all()
    for est, true in ((j.devices_approx, j.d), (j.products_approx, j.p)):
        assert ((est - true).abs() <= np.maximum(1, 0.05 * true)).all()


def test_approx_threshold_rank_error(spark):
    got = finance.approx_high_value_threshold(spark, ROOT).first()
    f = _pd("finance_hourly")
    totals = np.sort(f.groupby("client_id").deposit_amount_eur.sum().values)
    assert got.players == len(totals)
    assert got.p95_approx in set(totals)
    lo, hi = np.percentile(totals, 94), np.percentile(totals, 96)
    assert lo <= got.p95_approx <= hi


def test_train_test_assignment_share(spark):
    got = finance.train_test_assignment(spark, ROOT).toPandas()
    n = len(got)
    share = (got.split == "test").mean()
    assert abs(share - 0.2) <= 0.005 + 3 * np.sqrt(0.16 / n)
    again = finance.train_test_assignment(spark, ROOT).toPandas()
    assert got.sort_values("client_id").split.tolist() == \
        again.sort_values("client_id").split.tolist()


def test_device_sketches_are_small_and_count_empty_names(spark, tmp_path):
    # Made-up sessions.
    rows = [(1, "", "a"), (1, "x", "a"), (1, "X", None), (2, None, None)]
    spark.createDataFrame(rows, "client_id long, device_id string, product string").write.parquet(
        str(tmp_path / "client_sessions.parquet"))
    df = activity.approx_distinct_devices(spark, str(tmp_path))
    assert sorted(map(tuple, df.collect())) == [(1, 3, 3, 1), (2, 1, 0, 0)]
    # A player's partial estimate is no row of thousands of registers.
    partial = df._jdf.queryExecution().sparkPlan().children().head()
    assert partial.output().size() < 10
