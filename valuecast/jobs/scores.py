"""Evaluation jobs over stored model scores: confusion counts, metrics,
sweeps, precision-recall curves, scorecards, lead times and overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecast.functions import elapsed_days
from valuecast.jobs.common import (DEPOSIT, ENTITY, HOUR, finance,
                                   finance_milestones, finance_totals,
                                   high_value_threshold, horizons, table)
from valuecast.operators import evaluation as ev
from valuecast.operators.milestones import anchor_times
from valuecast.operators.running import first_crossing
from valuecast.operators.totals import total_before
from valuecast.plans.horizons import find_horizon


def _scores(spark, root):
    return table(spark, root, "saved_scores")


def _thresholds(spark, root):
    return table(spark, root, "model_horizons").select("model", "threshold")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per model and decision threshold: tn, fp, fn, tp."""
    return ev.confusion_at(_scores(spark, root), _thresholds(spark, root)) \
        .select("model", "threshold", "tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per model and threshold: accuracy, precision, recall, FPR and F1."""
    conf = ev.confusion_at(_scores(spark, root), _thresholds(spark, root))
    return ev.binary_metrics(conf).select("model", "threshold", "accuracy",
                                          "precision", "recall", "fpr", "f1")


def weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per model and threshold: class-size weighted precision, recall, F1."""
    conf = ev.confusion_at(_scores(spark, root), _thresholds(spark, root))
    return ev.weighted_metrics(conf)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Per model: metrics at the hundred thresholds 0.00 .. 0.99."""
    return ev.threshold_sweep(_scores(spark, root), 100)


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per model: precision-recall points, one per distinct score."""
    return ev.pr_curve(_scores(spark, root))


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per model: positives, players and trapezoid area under the PR curve."""
    return ev.pr_auc(_scores(spark, root)).select("model", "positives",
                                                  "players", "pr_auc")


def flag_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per model, threshold and scored player: the flag and the setting's
    name (high precision or high recall)."""
    return ev.flag_scores(_scores(spark, root), _thresholds(spark, root))


def model_scorecard(spark: SparkSession, root: str,
                    baseline_model: str = "ftd") -> DataFrame:
    """Per model and threshold: rounded recall, precision and FPR, counts and
    positives relative to the baseline model."""
    conf = ev.confusion_at(_scores(spark, root), _thresholds(spark, root))
    conf = conf.cache()
    base = ev.baseline_positives(conf, baseline_model)
    return ev.model_scorecard(conf, base)


def true_positives(spark: SparkSession, root: str) -> DataFrame:
    """Scored players with label true and score above each threshold."""
    scores = _scores(spark, root).where(F.col("label"))
    return scores.join(F.broadcast(_thresholds(spark, root).distinct()),
                       "model").where(F.col("score") > F.col("threshold"))


def true_positive_value(spark: SparkSession, root: str) -> DataFrame:
    """Per model and threshold: true positives with finance rows and their
    mean lifetime deposits, rounded half to even."""
    tps = true_positives(spark, root).join(finance_totals(spark, root),
                                           ENTITY)
    return tps.groupBy("model", "threshold").agg(
        F.count("*").alias("players"),
        F.bround(F.avg("total"), 0).alias("mean_deposit"))


def lead_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Per true positive: weeks (whole days / 7) from the model's prediction
    time to its first crossing of the high-value threshold; only weeks > 0."""
    t = high_value_threshold(spark, root)
    crossed = first_crossing(finance(spark, root), ENTITY, HOUR, DEPOSIT, t) \
        .where(F.col("crossed_at").isNotNull()).select(ENTITY, "crossed_at")
    anchors = anchor_times(finance_milestones(spark, root),
                           horizons(spark, root), ENTITY)
    tps = (true_positives(spark, root)
           .join(anchors.select("model", ENTITY, "prediction_time"),
                 ["model", ENTITY])
           .join(crossed, ENTITY))
    weeks = elapsed_days("prediction_time", "crossed_at") / 7.0
    return tps.select("model", "threshold", ENTITY, weeks.alias("weeks")) \
        .where(F.col("weeks") > 0)


def _median_from_counts(values: DataFrame, group: list[str], col: str
                        ) -> DataFrame:
    """Per group: count, mean and median of ``col``, found from the counts of
    each distinct value (a set bounded by the value range, not the rows)."""
    counts = values.groupBy(*group, col).agg(F.count("*").alias("_c"))
    w = (Window.partitionBy(*group).orderBy(col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*group)
    ranked = (counts.withColumn("_upto", F.sum("_c").over(w))
              .withColumn("_n", F.sum("_c").over(w_all))
              .withColumn("_lo", F.floor((F.col("_n") - 1) / 2))
              .withColumn("_hi", F.floor(F.col("_n") / 2)))
    return ranked.groupBy(*group).agg(
        F.first("_n").alias("players"),
        (F.sum(F.col(col) * F.col("_c")) / F.first("_n")).alias("mean"),
        ((F.min(F.when(F.col("_upto") > F.col("_lo"), F.col(col)))
          + F.min(F.when(F.col("_upto") > F.col("_hi"), F.col(col)))) / 2)
        .alias("median"))


def prediction_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per model and threshold: correctly flagged players with a later
    threshold crossing, and the mean and median weeks of lead time."""
    out = _median_from_counts(lead_weeks(spark, root), ["model", "threshold"],
                              "weeks")
    return out.select("model", "threshold", "players",
                      F.col("mean").alias("mean_weeks"),
                      F.col("median").alias("median_weeks"))


def lead_time_histogram(spark: SparkSession, root: str,
                        bins: int = 104) -> DataFrame:
    """Per model and threshold: lead-time weeks in equal-width bins."""
    return ev.histogram_equal_bins(lead_weeks(spark, root),
                                   ["model", "threshold"], "weeks", bins)


def prediction_overrides(spark: SparkSession, root: str,
                         model: str = "std+4w", cut: float = 0.25,
                         lifetime_above: float = 500.0,
                         early_between: tuple[float, float] = (100.0, 250.0)
                         ) -> DataFrame:
    """The model's predictions with manual overrides: listed players and
    players matching the deposit rule are set to true; the model's own
    answer and the reason are kept."""
    scores = _scores(spark, root).where(F.col("model") == model)
    listed = (table(spark, root, "id_lists")
              .where(F.col("list_name") == "override")
              .select(ENTITY).distinct().withColumn("_listed", F.lit(True)))
    h = find_horizon(horizons(spark, root), model)
    anchors = anchor_times(finance_milestones(spark, root), [h], ENTITY)
    early = total_before(finance(spark, root),
                         anchors.select(ENTITY, "prediction_time"), ENTITY,
                         HOUR, DEPOSIT, "prediction_time", [], "early")
    facts = early.join(finance_totals(spark, root), ENTITY)
    lo, hi = early_between
    rule = facts.select(ENTITY, ((F.col("total") > lifetime_above)
                                 & (F.col("early") > lo)
                                 & (F.col("early") < hi)).alias("_rule"))
    out = (scores.join(listed, ENTITY, "left").join(rule, ENTITY, "left"))
    model_pred = F.col("score") > F.lit(cut)
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    matches = F.coalesce(F.col("_rule"), F.lit(False))
    return out.select(
        ENTITY, model_pred.alias("model_prediction"),
        (is_listed | matches | model_pred).alias("prediction"),
        F.when(is_listed, F.lit("listed")).when(matches, F.lit("rule"))
        .alias("override_reason"))
