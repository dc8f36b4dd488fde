"""Evaluation of stored scores ``(model, client_id, label, score)``.

Scores are first counted per model, score and label; every metric below runs
on those counts, whose size is bounded by the number of distinct scores
rather than the number of players.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecast.plans.presets import HIGH_PRECISION_ABOVE


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def score_counts(scores: DataFrame) -> DataFrame:
    """Per model and score: positives and negatives."""
    return scores.groupBy("model", "score").agg(
        F.count_if(F.col("label")).alias("pos"),
        F.count_if(~F.col("label")).alias("neg"))


def threshold_name(threshold: Column) -> Column:
    return (F.when(threshold > F.lit(HIGH_PRECISION_ABOVE),
                   F.lit("High precision"))
            .otherwise(F.lit("High recall")))


def confusion_at(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per model and threshold (from ``thresholds``: model, threshold):
    tn, fp, fn, tp with ``flagged = score > threshold``.  Models without
    scores are absent."""
    counts = score_counts(scores)
    joined = counts.join(F.broadcast(thresholds.select("model", "threshold")
                                     .distinct()), "model")
    flagged = F.col("score") > F.col("threshold")
    return joined.groupBy("model", "threshold").agg(
        F.sum(F.when(~flagged, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(flagged, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~flagged, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("tp"))


def binary_metrics(confusion: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return (confusion
            .withColumn("accuracy", _ratio(tp + tn, tp + tn + fp + fn))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("fpr", _ratio(fp, fp + tn))
            .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall"))))


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall and F1 averaged with class-size weights."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    pos, neg = tp + fn, tn + fp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * p1 * r1, p1 + r1), _ratio(2 * p0 * r0, p0 + r0)
    total = pos + neg
    return confusion.select(
        "model", "threshold",
        _ratio(p1 * pos + p0 * neg, total).alias("weighted_precision"),
        _ratio(r1 * pos + r0 * neg, total).alias("weighted_recall"),
        _ratio(f1_1 * pos + f1_0 * neg, total).alias("weighted_f1"))


def threshold_sweep(scores: DataFrame, steps: int = 100) -> DataFrame:
    """Precision, recall and FPR at thresholds ``k / steps``; every model gets
    every k.  The grid is a literal array, so no join is needed."""
    counts = score_counts(scores)
    grid = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))
                         .alias("k"))
    t = F.col("k") / F.lit(float(steps))
    flagged = F.col("score") > t
    agg = grid.groupBy("model", "k").agg(
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(flagged, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~flagged, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~flagged, F.col("neg")).otherwise(0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        "model", F.col("k").cast("bigint").alias("k"),
        (F.col("k") / F.lit(float(steps))).alias("threshold"),
        "tp", "fp", _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"), _ratio(fp, fp + tn).alias("fpr"))


_SCORE_BUCKETS = 1024


def cumulative_counts(scores: DataFrame) -> DataFrame:
    """Per model and distinct score: counts at that score and the running
    counts ``tp`` / ``fp`` of all scores at or above it, with the model's
    ``positives`` and ``players``.

    Scores (probabilities in [0, 1]) are cut into fixed buckets.  Bucket
    totals (a bounded table) give each bucket the counts of all higher
    buckets; the ordered window then runs per model *and* bucket, so no
    single task has to walk every distinct score of a model.
    """
    counts = score_counts(scores).withColumn(
        "bucket", F.least(F.greatest(F.floor(F.col("score") * _SCORE_BUCKETS),
                                     F.lit(0)), F.lit(_SCORE_BUCKETS - 1)))
    per_bucket = counts.groupBy("model", "bucket").agg(
        F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    w_hi = (Window.partitionBy("model").orderBy(F.col("bucket").desc())
            .rowsBetween(Window.unboundedPreceding, -1))
    w_model = Window.partitionBy("model")
    offsets = per_bucket.select(
        "model", "bucket",
        F.coalesce(F.sum("bpos").over(w_hi), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("bneg").over(w_hi), F.lit(0)).alias("off_neg"),
        F.sum("bpos").over(w_model).alias("positives"),
        F.sum(F.col("bpos") + F.col("bneg")).over(w_model).alias("players"))
    w = (Window.partitionBy("model", "bucket").orderBy(F.col("score").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counts.join(offsets, ["model", "bucket"])
            .withColumn("tp", F.col("off_pos") + F.sum("pos").over(w))
            .withColumn("fp", F.col("off_neg") + F.sum("neg").over(w))
            .drop("off_pos", "off_neg", "bucket"))


def pr_curve(scores: DataFrame) -> DataFrame:
    """Per model: one point per distinct score s (flagged = score >= s), plus
    the start point (score NULL, recall 0, precision 1)."""
    run = cumulative_counts(scores)
    points = run.select(
        "model", "score",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("positives")).alias("recall"))
    starts = scores.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("score"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(starts)


def pr_auc(scores: DataFrame, precision_cap: float | None = None
           ) -> DataFrame:
    """Trapezoid area under :func:`pr_curve`, per model, with positives and
    players.  The previous point of each score is its running counts minus
    its own counts, so no ordering beyond the running sums is needed."""
    run = (cumulative_counts(scores)
           .withColumn("tp0", F.col("tp") - F.col("pos"))
           .withColumn("fp0", F.col("fp") - F.col("neg")))

    def prec(tp, fp, start_one):
        p = F.when(tp + fp == 0, F.lit(1.0) if start_one else F.lit(0.0)) \
            .otherwise(tp / (tp + fp))
        if precision_cap is not None:
            p = F.least(p, F.lit(precision_cap))
        return p
    recall = _ratio(F.col("tp"), F.col("positives"))
    recall0 = _ratio(F.col("tp0"), F.col("positives"))
    # The point before the first score is the start point (precision 1).
    p_now = prec(F.col("tp"), F.col("fp"), False)
    p_prev = prec(F.col("tp0"), F.col("fp0"), True)
    area = (recall - recall0) * (p_now + p_prev) / 2
    return run.groupBy("model").agg(
        F.first("positives").alias("positives"),
        F.first("players").alias("players"),
        F.sum(area).alias("pr_auc"))


def flag_scores(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row per model, threshold and scored entity with ``flagged``."""
    joined = scores.join(F.broadcast(thresholds.select("model", "threshold")
                                     .distinct()), "model")
    return joined.select(
        "model", "threshold", "client_id",
        threshold_name(F.col("threshold")).alias("threshold_name"),
        (F.col("score") > F.col("threshold")).alias("flagged"))


def baseline_positives(confusion: DataFrame, baseline_model: str = "ftd"
                       ) -> int | None:
    """Positives of the baseline model (one scalar), None without scores."""
    row = (confusion.where(F.col("model") == baseline_model)
           .agg(F.max(F.col("tp") + F.col("fn")).alias("p")).first())
    return None if row is None else row["p"]


def model_scorecard(confusion: DataFrame, base_positives: int | None
                    ) -> DataFrame:
    """Recall, precision and FPR rounded half-to-even to 3 places, counts,
    and positives relative to the baseline model's positives."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    base = F.lit(base_positives).cast("double")
    return confusion.select(
        "model", "threshold",
        threshold_name(F.col("threshold")).alias("threshold_name"),
        (tp + fn).alias("positives"), "tp", "fp",
        F.bround(_ratio(tp, tp + fn), 3).alias("recall"),
        F.bround(_ratio(tp, tp + fp), 3).alias("precision"),
        F.bround(_ratio(fp, fp + tn), 3).alias("fpr"),
        F.when(base > 0, (tp + fn) / base).alias("ftd_share"))


def histogram_equal_bins(values: DataFrame, group: Sequence[str], col: str,
                         bins: int) -> DataFrame:
    """Per group: ``bins`` equal-width bins from the group's min to max (each
    ``[lo, hi)``, the last closed; min == max gives value +- 0.5), with
    counts; empty bins included."""
    rng = values.groupBy(*group).agg(F.min(col).alias("_lo"),
                                     F.max(col).alias("_hi"))
    rng = (rng.withColumn("_lo2", F.when(F.col("_lo") == F.col("_hi"),
                                         F.col("_lo") - 0.5).otherwise(F.col("_lo")))
           .withColumn("_hi2", F.when(F.col("_lo") == F.col("_hi"),
                                      F.col("_hi") + 0.5).otherwise(F.col("_hi")))
           .select(*group, F.col("_lo2").alias("lo"), F.col("_hi2").alias("hi")))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    x = F.col(col).cast("double")
    near = F.least(F.floor((x - F.col("lo")) / width), F.lit(bins - 1))
    # The quotient can be off by one at an edge; the edges themselves decide.
    idx = (F.when(x < F.col("lo") + near * width, near - 1)
           .when((near < bins - 1) & (x >= F.col("lo") + (near + 1) * width), near + 1)
           .otherwise(near))
    counted = (values.join(rng, list(group))
               .withColumn("bin", F.when(x == F.col("hi"), F.lit(bins - 1))
                           .otherwise(idx).cast("bigint"))
               .groupBy(*group, "bin").agg(F.count("*").alias("players")))
    all_bins = rng.select(*group, "lo", "hi",
                          F.explode(F.sequence(F.lit(0).cast("bigint"),
                                               F.lit(bins - 1).cast("bigint")))
                          .alias("bin"))
    bw = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (all_bins.join(counted, [*group, "bin"], "left")
            .select(*group, "bin",
                    (F.col("lo") + F.col("bin") * bw).alias("bin_start"),
                    F.when(F.col("bin") == bins - 1, F.col("hi"))
                    .otherwise(F.col("lo") + (F.col("bin") + 1) * bw)
                    .alias("bin_end"),
                    F.coalesce(F.col("players"), F.lit(0)).cast("bigint")
                    .alias("players")))
