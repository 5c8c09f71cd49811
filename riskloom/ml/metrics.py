"""Evaluation of scores against labels: exact ROC AUC, precision, recall and calibration.

The AUC is the Mann-Whitney statistic with ties counted half. Scores are
first reduced to one row per distinct score with its positive and negative
counts (a map-side-combined aggregate); the running count of negatives below
each score is then computed per score range with offsets from a small table
of range totals, so no single task sorts all scores. The limits of the ranges are
quantiles of the distinct scores, so that crowded scores spread evenly too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score ranges for the running sums.
SCORE_RANGES = 256


def score_range(per_score: DataFrame, column: str = "_s") -> Column:
    """The number of the range that a score falls in; each range gets about as many rows of ``per_score``."""
    shares = [i / SCORE_RANGES for i in range(1, SCORE_RANGES)]
    limits = per_score.select(F.percentile_approx(column, shares, 10_000)).first()[0] or []
    return F.size(F.filter(F.lit(limits).cast("array<double>"), lambda limit: limit < F.col(column)))


def _score_stats(scored: DataFrame, threshold: float, score: str, label: str) -> DataFrame:
    """One row of AUC numerator, class sizes and threshold counts, from per-score counts."""
    per_score = (scored.groupBy(F.col(score).alias("_s"))
                 .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                      F.count_if(F.col(label) != 1).alias("_neg")))
    with_range = per_score.withColumn("_r", score_range(per_score))
    totals = with_range.groupBy("_r").agg(F.sum("_neg").alias("_rneg"))
    # At most SCORE_RANGES rows: a proven bound, so the window and the
    # broadcast below stay small whatever the data size.
    offsets = totals.select(
        "_r", F.coalesce(F.sum("_rneg").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_off"))
    within = Window.partitionBy("_r").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (with_range.join(F.broadcast(offsets), "_r")
              .withColumn("_below", F.col("_off") + F.coalesce(F.sum("_neg").over(within), F.lit(0))))
    above = F.col("_s") > threshold
    return ranked.agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_u"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"),
        F.coalesce(F.sum(F.when(above, F.col("_pos"))), F.lit(0)).alias("_tp"),
        F.coalesce(F.sum(F.when(above, F.col("_pos") + F.col("_neg"))), F.lit(0)).alias("_pp"))


def _auc() -> Column:
    return F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                  F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: ``auc`` (NULL when a class is empty), ``positives`` and ``negatives``."""
    return _score_stats(scored, 0.5, score, label).select(_auc().alias("auc"), "positives", "negatives")


def evaluation_report(scored: DataFrame, min_auc: float = 0.90, threshold: float = 0.5,
                      score: str = "score", label: str = "label") -> DataFrame:
    """AUC, precision and recall at ``score > threshold`` (0 when undefined), size and verdict."""
    stats = _score_stats(scored, threshold, score, label)
    precision = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pp").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("positives").cast("double")),
                        F.lit(0.0))
    return stats.select(_auc().alias("auc"), precision.alias("precision"), recall.alias("recall"),
                        (F.col("positives") + F.col("negatives")).alias("rows"),
                        F.coalesce(_auc() >= min_auc, F.lit(False)).alias("promote"))


def score_calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Per score band (1.0 in the top band): rows, frauds, mean score and fraud share."""
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("int")
    return (scored.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("label") == 1).alias("frauds"),
                 F.avg("score").alias("mean_score"))
            .withColumn("fraud_share", F.col("frauds").cast("double") / F.col("rows").cast("double")))
