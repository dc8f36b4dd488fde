"""Compare a Spark result with a reference result as multisets of rows."""

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("client_details", "finance_hourly", "sportsbook_bets",
          "bet_selections", "casino_spins", "client_sessions", "client_kpi",
          "horizon_bonus", "id_lists", "saved_scores", "model_horizons",
          "feed_lines")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if type(v) is date:
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        row = []
        for v in rec:
            if v is pd.NaT:
                row.append(None)
            else:
                try:
                    if pd.isna(v):
                        row.append(None)
                        continue
                except (TypeError, ValueError):
                    pass
                row.append(_norm_value(v))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 6)) if isinstance(v, float) else (2, str(v))
                 for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, ref: pd.DataFrame):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(ref.columns), (cols, list(ref.columns))
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(ref, cols), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} reference rows"
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), (ra, rb)
