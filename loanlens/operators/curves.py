"""Exact ranking metrics of a score against a binary label: ROC, AUC and F-measure.

Rows are first reduced to one point per distinct score (counts of positives and
negatives, partially aggregated before the shuffle). Cumulative counts in
descending score order come from :func:`loanlens.operators.ordering.running_totals`,
so no step holds all points in one task. Positive means label 1; any other
non-null label is negative. Rows with a null label or a null or NaN score are
left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import col, is_missing, is_positive
from loanlens.operators.ordering import range_bounds, range_count, running_totals
from loanlens.session import materialize


class MissingClassError(ValueError):
    """Raised when the scored rows lack positives or negatives."""


def usable_rows(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.where(col(label).isNotNull() & col(score).isNotNull() & ~F.isnan(col(score)))


def score_points(df: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """One row per (group, distinct score): pos and neg row counts."""
    # Taken out of an array of one, a row's score is computed once. As a plain column its whole expression would be
    # repeated in each condition on it, and a model's score then grows beyond what the JVM compiles.
    point = F.struct(F.col(score).cast("double").alias("threshold"), is_positive(label).alias("_positive"))
    rows = df.where(col(label).isNotNull()).select(*groups, F.inline(F.array(point)))
    points = rows.where(~is_missing("threshold")).groupBy(*groups, "threshold").agg(
        F.count_if(F.col("_positive")).alias("pos"), F.count_if(~F.col("_positive")).alias("neg")
    )
    # One row per distinct score: small, and read by several passes below.
    return materialize(points)


def summarize(points: DataFrame) -> tuple[int, int, list[float]]:
    """(positives, negatives, score range bounds); fails when a class is absent."""
    row = points.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.count(F.lit(1)).alias("points")).first()
    p, n = int(row["p"] or 0), int(row["n"] or 0)
    if p == 0 or n == 0:
        raise MissingClassError(f"both classes are needed: {p} positives, {n} negatives")
    return p, n, range_bounds(points, "threshold", range_count(row["points"]))


def class_counts(points: DataFrame) -> tuple[int, int]:
    """(positives, negatives); fails when either class is absent."""
    p, n, _ = summarize(points)
    return p, n


def cumulative_points(points: DataFrame, groups: Sequence[str] = (), bounds=None) -> DataFrame:
    """Adds cum_pos and cum_neg: counts with score >= threshold (per group)."""
    # Points come materialized from score_points, so they are not written again.
    return running_totals(points, "threshold", ["pos", "neg"], descending=True, groups=groups, bounds=bounds,
                          materialized=True)


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """threshold, fpr, tpr: one point per distinct score plus the (null, 0, 0) origin."""
    points = score_points(df, score, label)
    p, n, bounds = summarize(points)
    cum = cumulative_points(points, bounds=bounds)
    curve = cum.select(
        "threshold",
        (F.col("cum_neg") / F.lit(float(n))).alias("fpr"),
        (F.col("cum_pos") / F.lit(float(p))).alias("tpr"),
    )
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return curve.unionByName(origin)


def _auc_terms(cum: DataFrame) -> F.Column:
    # Trapezoid of each point: neg_i * (cum_pos_i + cum_pos_{i-1}) / 2, with
    # cum_pos_{i-1} = cum_pos_i - pos_i; divided by P * N it is the share of
    # (positive, negative) pairs ranked correctly, ties counting one half.
    return F.col("neg").cast("double") * (F.lit(2.0) * F.col("cum_pos") - F.col("pos"))


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """auc, positives, negatives: the exact trapezoid area under the ROC curve."""
    points = score_points(df, score, label)
    p, n, bounds = summarize(points)
    cum = cumulative_points(points, bounds=bounds)
    return cum.agg(
        (F.sum(_auc_terms(cum)) / F.lit(2.0 * p * n)).alias("auc"),
    ).select("auc", F.lit(p).cast("long").alias("positives"), F.lit(n).cast("long").alias("negatives"))


def auc_value(df: DataFrame, score: str, label: str) -> float | None:
    """The exact AUC as a number, or None when a class is absent."""
    try:
        return roc_auc(df, score, label).first()["auc"]
    except MissingClassError:
        return None


def segment_auc(df: DataFrame, score: str, label: str, group: str) -> DataFrame:
    """Per group value (null is a group): loans, defaults and the exact AUC within the group;
    auc is null when the group lacks a class."""
    points = score_points(df, score, label, groups=[group])
    cum = cumulative_points(points, groups=[group])
    agg = cum.groupBy(group).agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.sum(_auc_terms(cum)).alias("_area")
    )
    return agg.select(
        group,
        (F.col("_p") + F.col("_n")).alias("loans"),
        F.col("_p").alias("defaults"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_area") / (F.lit(2.0) * F.col("_p").cast("double") * F.col("_n").cast("double"))).alias("auc"),
    )


def _f_measure(p: int, n: int) -> F.Column:
    tpc = F.col("cum_pos").cast("double")
    fpc = F.col("cum_neg").cast("double")
    big_p, big_n = F.lit(float(p)), F.lit(float(n))
    return F.when(tpc == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) / (F.lit(1.0) + (big_p * fpc) / (big_n * tpc) + big_p / tpc)
    )


@dataclass
class ScoreSummary:
    """Exact ranking quality of a score: class counts, AUC and the best class-weighted F."""

    positives: int
    negatives: int
    auc: float
    best_f_measure: float
    best_threshold: float


def summarize_scores(df: DataFrame, score: str, label: str) -> ScoreSummary:
    """AUC, best F-measure and its threshold from one pass of cumulative counts."""
    points = score_points(df, score, label)
    p, n, bounds = summarize(points)
    cum = cumulative_points(points, bounds=bounds)
    # The largest (F, threshold) pair is the best F with the highest threshold among ties.
    best = F.max(F.struct(_f_measure(p, n).alias("f"), F.col("threshold").alias("t")))
    row = cum.agg((F.sum(_auc_terms(cum)) / F.lit(2.0 * p * n)).alias("auc"), best.alias("best")).first()
    return ScoreSummary(p, n, float(row["auc"]), float(row["best"]["f"]), float(row["best"]["t"]))


def f_measure_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Class-weighted F-measure at every distinct threshold (score >= t predicts default).

    With weights r = N / n for positives and 1 - r = P / n for negatives,
    F = 2 tp / (tp + fp + P) reduces to 2 / (1 + (P * fpc) / (N * tpc) + P / tpc)
    over the counts tpc and fpc, so both classes weigh exactly the same.
    """
    points = score_points(df, score, label)
    p, n, bounds = summarize(points)
    cum = cumulative_points(points, bounds=bounds)
    return cum.select("threshold", _f_measure(p, n).alias("f_measure"))


def threshold_report(df: DataFrame, score: str, label: str) -> DataFrame:
    """ROC point and F-measure at every distinct score, and whether it is the best threshold.

    Best is the highest F-measure, at the highest threshold among exact ties. The ROC origin has
    neither threshold nor F-measure. ``df`` isn't read again once this returns.
    """
    points = score_points(df, score, label)
    p, n, bounds = summarize(points)
    curve = cumulative_points(points, bounds=bounds).select(
        "threshold", (F.col("cum_neg") / F.lit(float(n))).alias("fpr"), (F.col("cum_pos") / F.lit(float(p))).alias("tpr"),
        _f_measure(p, n).alias("f_measure"))
    best = curve.agg(F.max(F.struct("f_measure", "threshold")).alias("best")).first()["best"]["threshold"]
    origin = df.sparkSession.createDataFrame(
        [(None, 0.0, 0.0, None, False)], "threshold double, fpr double, tpr double, f_measure double, best boolean")
    return curve.withColumn("best", F.col("threshold") == F.lit(best)).unionByName(origin)


def best_threshold(curve: DataFrame) -> DataFrame:
    """The largest f_measure and its threshold; the highest threshold among exact ties."""
    return curve.orderBy(F.desc("f_measure"), F.desc("threshold")).limit(1).select("threshold", "f_measure")


def binned_auc(df: DataFrame, score: str, label: str, bins: int = 1000) -> float:
    """Area under a ROC curve of at most ``bins`` points of consecutive scores."""
    rows = usable_rows(df, score, label)
    class_counts(score_points(rows, score, label))
    data = rows.select(
        F.col(score).cast("double").alias("raw"), is_positive(label).cast("double").alias("label")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="raw", labelCol="label", metricName="areaUnderROC", numBins=bins
    )
    return float(evaluator.evaluate(data))


def scalar_frame(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    """A one-row DataFrame of already computed figures."""
    return spark.createDataFrame([values], schema)
