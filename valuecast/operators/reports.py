"""Report tables: frequencies, histograms, monthly counts, cumulative curves,
percentile bands, key overlap between tables and table profiles.

Each report is an aggregate over a bin or period expression, left-joined to
the full list of bins so that empty bins appear.  The bin lists are small
literal arrays whose size is fixed by the parameters, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, cols: Sequence[str],
                 out: str = "players") -> DataFrame:
    """Per column and distinct non-NULL value: row count.  Values are taken
    exactly as stored (case and blanks matter)."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string")
                 .alias("value")) for c in cols])))
    return (stacked.where(F.col("value").isNotNull())
            .groupBy("attribute", "value").agg(F.count("*").alias(out)))


def top_k_share(df: DataFrame, col: str, k: int = 5) -> DataFrame:
    """The k most frequent non-NULL values (ties by value ascending), each as
    a percentage of the k chosen values' rows."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count("*").alias("players")))
    top = counts.orderBy(F.col("players").desc(), F.col(col).asc()).limit(k)
    w = Window.orderBy(F.col("players").desc(), F.col(col).asc())
    w_all = Window.partitionBy(F.lit(1))
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"), col, "players",
        (100.0 * F.col("players") / F.sum("players").over(w_all))
        .alias("percent"))


def fixed_histogram(values: DataFrame, bin_col: Column, bin_starts: Sequence,
                    group: Sequence[str] = (), count_name: str = "players",
                    start_type: str = "double",
                    denominators: DataFrame | None = None) -> DataFrame:
    """Counts per ``bin_col`` index (0 .. len(bin_starts) - 1), every bin
    listed, with ``percent`` = 100 x count / binned count of the group (0 when
    the group has none).  ``bin_starts`` gives each bin's label."""
    counted = (values.withColumn("_bin", bin_col)
               .where(F.col("_bin").isNotNull())
               .groupBy(*group, "_bin").agg(F.count("*").alias(count_name)))
    labels = F.array(*[F.struct(F.lit(i).cast("bigint").alias("_bin"),
                                F.lit(b).cast(start_type).alias("bin_start"))
                       for i, b in enumerate(bin_starts)])
    if group:
        keys = values.select(*group).distinct()
        if denominators is not None:
            keys = denominators.select(*group).distinct()
        grid = keys.select(*group, F.inline(labels))
    else:
        grid = values.sparkSession.range(1).select(F.inline(labels))
    joined = grid.join(counted, [*group, "_bin"], "left").withColumn(
        count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint"))
    w = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(1))
    total = F.sum(count_name).over(w)
    return joined.select(
        *group, "bin_start", count_name,
        F.when(total == 0, F.lit(0.0))
        .otherwise(100.0 * F.col(count_name) / total).alias("percent"))


def monthly_counts(df: DataFrame, ts: str, out: str = "players") -> DataFrame:
    """Rows per ``yyyy-MM`` month of a time column; NULL times left out."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(F.date_format(ts, "yyyy-MM").alias("month"))
            .agg(F.count("*").alias(out)))


def cumulative_curve(counts: DataFrame, group: str, period: str,
                     count: str = "players") -> DataFrame:
    """Within each group in period order: running count, running share,
    remaining share and number of periods after this one.  Runs on the
    small per-period aggregate."""
    w = (Window.partitionBy(group).orderBy(period)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(group)
    w_desc = Window.partitionBy(group).orderBy(F.col(period).desc())
    return (counts.withColumn("running", F.sum(count).over(w))
            .withColumn("share", F.col("running") / F.sum(count).over(w_all))
            .withColumn("remaining", 1 - F.col("share"))
            .withColumn("months_before_last",
                        (F.row_number().over(w_desc) - 1).cast("bigint")))


def percentile_band_totals(totals: DataFrame, col: str,
                           edges: Sequence[float], labels: Sequence[str]
                           ) -> DataFrame:
    """Sum and count of totals per band ``(e_(i-1), e_i]``, band = number of
    edges strictly below the value; band 0 (values at the minimum) is left
    out.  Every band 1 .. len(edges) - 1 is listed."""
    edge_arr = F.array(*[F.lit(float(e)) for e in edges])
    band = F.size(F.filter(edge_arr, lambda e: e < F.col(col)))
    counted = (totals.withColumn("band", band.cast("bigint"))
               .where(F.col("band") >= 1)
               .groupBy("band").agg(F.count("*").alias("players"),
                                    F.sum(col).alias("deposit_total")))
    grid = totals.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("band"),
                 F.lit(lab).alias("label")) for i, lab in enumerate(labels)])))
    return grid.join(counted, "band", "left").select(
        "band", "label",
        F.coalesce(F.col("players"), F.lit(0)).cast("bigint").alias("players"),
        F.coalesce(F.col("deposit_total"), F.lit(0.0)).alias("deposit_total"))


def key_overlap(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """For every ordered pair (A, B) of tables: distinct keys of A, how many
    are also in B, and the percentage.

    Each key gets a bit mask of the tables holding it (one union and one
    ``groupBy`` with ``bit_or``), then one aggregate counts every pair; no
    sets of tables or keys are gathered anywhere.
    """
    union = None
    for i, (_, df, key) in enumerate(tables):
        part = df.select(F.col(key).cast("bigint").alias("_k"),
                         F.lit(1 << i).alias("_m")) \
            .where(F.col("_k").isNotNull())
        union = part if union is None else union.unionByName(part)
    masks = union.groupBy("_k").agg(F.bit_or("_m").alias("_m"))
    aggs = []
    n = len(tables)
    for i in range(n):
        aggs.append(F.count_if(F.col("_m").bitwiseAND(1 << i) != 0)
                    .alias(f"a{i}"))
        for j in range(n):
            if i != j:
                both = (1 << i) | (1 << j)
                aggs.append(F.count_if(F.col("_m").bitwiseAND(both) == both)
                            .alias(f"s{i}_{j}"))
    wide = masks.agg(*aggs)
    pairs = [F.struct(F.lit(tables[i][0]).alias("table_a"),
                      F.lit(tables[j][0]).alias("table_b"),
                      F.col(f"a{i}").alias("a_players"),
                      F.col(f"s{i}_{j}").alias("shared"))
             for i in range(n) for j in range(n) if i != j]
    return wide.select(F.inline(F.array(*pairs))).withColumn(
        "percent", F.when(F.col("a_players") == 0, F.lit(0.0))
        .otherwise(100.0 * F.col("shared") / F.col("a_players")))


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: position, type name, row count and non-NULL count, from
    one aggregate over the table."""
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}")
        for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("table_name"),
                     F.lit(f.name).alias("column"),
                     F.lit(i + 1).cast("bigint").alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("_rows").alias("rows"),
                     F.col(f"_nn{i}").alias("non_null"))
            for i, f in enumerate(fields)]
    return wide.select(F.inline(F.array(*rows)))
