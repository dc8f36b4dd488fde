"""Point-in-time features: per entity, aggregates of activity inside time
windows that end at a cutoff, at an entity's own prediction time, or that are
open-ended after an as-of time.

Every window (and every segment, such as bonus or non-bonus casino play) is a
boolean condition on the row.  All of them feed ONE ``groupBy`` per source,
with conditional aggregates, so the number of shuffles does not grow with the
number of windows, segments or cutoffs.  Rows outside the widest window are
filtered first, and that filter reaches the Parquet scan.  Partial
aggregation runs map-side, so a very active entity costs one partial row per
task rather than one task full of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.plans.presets import Window


@dataclass(frozen=True)
class Metric:
    """One output measure: ``fn`` of column ``col`` named ``name``.

    fn: ``sum`` (NULL-skipping, 0 when only NULLs), ``count`` (non-NULL
    values), ``sum_bool`` (true values), ``mean_bool`` (share of true among
    non-NULL), ``rows`` (row count; ``col`` unused), ``ratio`` (sum of ``col``
    over sum of ``of``).
    """
    name: str
    fn: str
    col: str | None = None
    of: str | None = None


@dataclass(frozen=True)
class Slice:
    """A labelled condition on rows (SQL text): a window, possibly within a
    segment."""
    labels: tuple[tuple[str, str], ...]
    cond_sql: str
    tag: str

    @property
    def cond(self) -> Column:
        return F.expr(self.cond_sql)


def _ts_lit(t: datetime) -> Column:
    return F.lit(t).cast("timestamp")


def _ts_sql(end: datetime | str) -> str:
    """SQL for a window end: a timestamp literal or a column name."""
    if isinstance(end, datetime):
        if end.tzinfo is not None:
            end = end.astimezone(timezone.utc).replace(tzinfo=None)
        return f"TIMESTAMP '{end.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
    return f"`{end}`"


def _minus(end: str, td: timedelta) -> str:
    return f"{end} - INTERVAL {int(td.total_seconds())} SECONDS"


def trailing_slices(ts: str, end: datetime | str,
                    windows: Sequence[Window]) -> list[Slice]:
    """Windows ``[end - w, end)``; ``end`` is a time or a column name."""
    e = _ts_sql(end)
    return [Slice((("window", w.name),),
                  f"(`{ts}` >= {_minus(e, w.length)} AND `{ts}` < {e})",
                  w.name) for w in windows]


def anchored_slices(ts: str, end: datetime | str,
                    windows: Sequence[Window]) -> list[Slice]:
    """Windows ``[end - w, end]``, closed at both ends."""
    e = _ts_sql(end)
    return [Slice((("window", w.name),),
                  f"(`{ts}` >= {_minus(e, w.length)} AND `{ts}` <= {e})",
                  w.name) for w in windows]


def open_slices(ts: str, as_of: datetime | str,
                windows: Sequence[Window]) -> list[Slice]:
    """Windows ``[as_of - w, +inf)``: no upper bound."""
    e = _ts_sql(as_of)
    return [Slice((("window", w.name),), f"(`{ts}` >= {_minus(e, w.length)})",
                  w.name) for w in windows]


def segment_slices(slices: Sequence[Slice],
                   segments: Sequence[tuple[str, str, bool]]) -> list[Slice]:
    """Cross windows with segments ``(label, flag column, value)``.  A NULL
    flag matches neither value; a row may fall in several segments."""
    out = []
    for label, flag, value in segments:
        for s in slices:
            out.append(Slice((("segment", label),) + s.labels,
                             f"({s.cond_sql} AND `{flag}` = {str(value).lower()})",
                             f"{s.tag}_{label}"))
    return out


def _agg_sql(metric: Metric, cond: str) -> str:
    if metric.fn == "rows":
        return f"count_if({cond})"
    x = f"`{metric.col}`"
    if metric.fn == "sum":
        return f"sum(CASE WHEN {cond} THEN {x} END)"
    if metric.fn == "count":
        return f"count(CASE WHEN {cond} THEN {x} END)"
    if metric.fn == "sum_bool":
        return f"sum(CASE WHEN {cond} THEN CAST({x} AS INT) END)"
    if metric.fn == "mean_bool":
        return f"avg(CASE WHEN {cond} THEN CAST({x} AS INT) END)"
    if metric.fn == "ratio":
        return (f"try_divide(sum(CASE WHEN {cond} THEN {x} END), "
                f"sum(CASE WHEN {cond} THEN `{metric.of}` END))")
    raise ValueError(f"unknown aggregate {metric.fn!r}")


def partial_sums(df: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
                 ) -> tuple[DataFrame, tuple[Metric, ...]]:
    """Add up ``df`` per ``keys`` before its rows are joined or copied.

    Returns one row per key tuple and the metrics that give the same results
    on those rows as ``metrics`` on ``df``.  With an hour among the keys, an
    entity has at most one row an hour, however active it is."""
    sums, merged = {}, []
    for m in metrics:
        if m.fn == "rows":
            sums["_rows"] = F.count("*")
            merged.append(Metric(m.name, "sum", "_rows"))
            continue
        total, seen = f"_sum_{m.col}", f"_n_{m.col}"
        x = F.col(m.col)
        sums[total] = F.sum(x.cast("int") if m.fn in ("sum_bool", "mean_bool") else x)
        if m.fn in ("count", "mean_bool"):
            sums[seen] = F.count(x)
        merged.append({"sum": Metric(m.name, "sum", total),
                       "sum_bool": Metric(m.name, "sum", total),
                       "count": Metric(m.name, "sum", seen),
                       "mean_bool": Metric(m.name, "ratio", total, seen)}[m.fn])
    return (df.groupBy(*keys).agg(*(c.alias(name) for name, c in sums.items())),
            tuple(merged))


def conditional_aggregate(df: DataFrame, keys: Sequence[str],
                          slices: Sequence[Slice], metrics: Sequence[Metric],
                          name_fmt: str = "{metric}_{tag}") -> DataFrame:
    """Wide table: one row per key tuple, one column per metric and slice,
    named by ``name_fmt``.  Windows without rows give NULL (sum included);
    windows whose rows hold only NULL values give sum 0 and count 0.

    Expressions are generated as SQL text, so a wide spec costs one parse
    on the JVM per expression instead of many driver round trips."""
    aggs = []
    for i, s in enumerate(slices):
        aggs.append(f"count_if({s.cond_sql}) AS `__r{i}`")
        for j, m in enumerate(metrics):
            if m.fn != "rows":
                aggs.append(f"{_agg_sql(m, s.cond_sql)} AS `__m{i}_{j}`")
    wide = df.groupBy(*keys).agg(*[F.expr(a) for a in aggs])
    cols = [f"`{k}`" for k in keys]
    for i, s in enumerate(slices):
        rows = f"`__r{i}`"
        for j, m in enumerate(metrics):
            out = name_fmt.format(metric=m.name, tag=s.tag)
            if m.fn == "rows":
                val = f"CASE WHEN {rows} > 0 THEN {rows} END"
            elif m.fn in ("sum", "sum_bool"):
                zero = ("CAST(0 AS DOUBLE)"
                        if m.fn == "sum" and _is_double(df, m.col)
                        else "CAST(0 AS BIGINT)")
                val = f"CASE WHEN {rows} > 0 THEN coalesce(`__m{i}_{j}`, {zero}) END"
            else:
                val = f"CASE WHEN {rows} > 0 THEN `__m{i}_{j}` END"
            cols.append(f"{val} AS `{out}`")
    return wide.selectExpr(*cols)


def _is_double(df: DataFrame, col: str) -> bool:
    t = df.schema[col].dataType.simpleString()
    return t in ("double", "float") or t.startswith("decimal")


def _sql_str(v: str) -> str:
    if "'" in v or "\\" in v:
        raise ValueError(f"label {v!r} holds a quote or backslash")
    return f"'{v}'"


def slices_to_long(wide: DataFrame, keys: Sequence[str],
                   slices: Sequence[Slice], metrics: Sequence[Metric],
                   name_fmt: str = "{metric}_{tag}",
                   rows_name: str = "rows") -> DataFrame:
    """Turn the wide table into one row per key, slice labels and metrics,
    keeping only slices with at least one row."""
    label_names = [k for k, _ in slices[0].labels]
    structs = []
    for s in slices:
        fields = [f"{_sql_str(v)} AS `{k}`" for k, v in s.labels]
        fields += [f"`{name_fmt.format(metric=m.name, tag=s.tag)}` AS `{m.name}`"
                   for m in metrics]
        structs.append(f"named_struct({', '.join(_named(f) for f in fields)})")
    long = wide.selectExpr(*[f"`{k}`" for k in keys],
                           f"inline(array({', '.join(structs)}))")
    return (long.where(F.col(rows_name).isNotNull() & (F.col(rows_name) > 0))
            .select(*label_names, *keys, *[m.name for m in metrics]))


def _named(field: str) -> str:
    expr, name = field.rsplit(" AS ", 1)
    return f"{_sql_str(name.strip('`'))}, {expr}"


def windowed_features(df: DataFrame, keys: Sequence[str],
                      slices: Sequence[Slice], metrics: Sequence[Metric],
                      prefilter: Column | None = None) -> DataFrame:
    """Long output: one row per slice labels and key with a row in the slice.
    ``metrics`` must include a ``rows`` metric named ``rows``."""
    if prefilter is not None:
        df = df.where(prefilter)
    wide = conditional_aggregate(df, keys, slices, metrics)
    return slices_to_long(wide, keys, slices, metrics)


def trailing_window_filter(ts: str, end: datetime,
                           windows: Sequence[Window]) -> Column:
    """Rows inside the widest trailing window; a plain range on the time
    column, which Parquet scans push down."""
    widest = max(w.length for w in windows)
    return (F.col(ts) >= _ts_lit(end - widest)) & (F.col(ts) < _ts_lit(end))


# --- weekly cutoff grids -------------------------------------------------

_US = 1_000_000


def explode_to_cutoffs(df: DataFrame, ts: str, start: datetime,
                       end: datetime, step: timedelta, widest: timedelta,
                       out: str = "cutoff", closed_right: bool = False
                       ) -> DataFrame:
    """Attach to each row every grid cutoff whose trailing window (up to
    ``widest``) holds it: cutoffs ``c`` with ``c - widest <= ts < c``.

    The grid runs from ``start`` to ``end`` inclusive every ``step``.  Each
    row gets at most ``widest / step + 1`` copies, computed from its own time;
    no join against the grid is needed.
    """
    o = int(start.timestamp() * _US)
    s = int(step.total_seconds() * _US)
    w = int(widest.total_seconds() * _US)
    last = int((end.timestamp() * _US - o) // s)
    t = F.unix_micros(F.col(ts))
    first_idx = F.greatest(F.floor((t - F.lit(o)) / F.lit(s)) + 1, F.lit(0))
    last_idx = F.least(F.floor((t + F.lit(w) - F.lit(o)) / F.lit(s)),
                       F.lit(last))
    idx = F.explode(F.when(first_idx <= last_idx,
                           F.sequence(first_idx.cast("bigint"),
                                      last_idx.cast("bigint")))
                    .otherwise(F.array().cast("array<bigint>")))
    return (df.select("*", idx.alias("_ci"))
            .withColumn(out, F.timestamp_micros(F.lit(o) + F.col("_ci") * F.lit(s)))
            .drop("_ci"))


def cutoff_grid(spark, start: datetime, end: datetime, step: timedelta,
                out: str = "cutoff") -> DataFrame:
    """The inclusive grid of cutoffs as a one-column DataFrame."""
    secs = int(step.total_seconds())
    return spark.sql(
        f"SELECT explode(sequence(timestamp'{start.strftime('%Y-%m-%d %H:%M:%S')}', "
        f"timestamp'{end.strftime('%Y-%m-%d %H:%M:%S')}', "
        f"INTERVAL {secs} SECONDS)) AS {out}")
