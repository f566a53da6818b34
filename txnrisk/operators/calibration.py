"""Calibration: scores turned into probabilities by the best rising fit to known labels."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMALS = 6


def rounded(score: str = "fraud_probability"):
    """Scores are compared at six decimals, so there are at most a million and one different ones."""
    return F.round(score, DECIMALS)


def fit_calibration(known: DataFrame, score: str = "fraud_probability", label: str = "is_fraud") -> IsotonicRegressionModel | None:
    """The never-falling function of ``score`` with the least squared error to ``label``; None without rows.

    Rows are first counted by their rounded score, so the learner gets one weighted point for each,
    however many rows there are.
    """
    points = known.groupBy(rounded(score).alias("score")).agg(
        F.avg(F.coalesce(F.col(label), F.lit(False)).cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(points)


def calibrate(scores: DataFrame, model: IsotonicRegressionModel | None, score: str = "fraud_probability") -> DataFrame:
    """``scores`` with the score rounded and its ``calibrated_probability``, NULL without a model.

    Between two known scores the probability runs in a straight line; beyond the outermost it stays level.
    """
    rows = scores.withColumn(score, rounded(score))
    if model is None:
        return rows.withColumn("calibrated_probability", F.lit(None).cast("double"))
    return model.setFeaturesCol(score).setPredictionCol("calibrated_probability").transform(rows)
