"""Classifiers, early stopping, hold-out evaluation and importances, on MLlib.

Models are fitted by MLlib's distributed learners; only model parameters and
per-round losses (one number per round) reach the driver.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.hashing import uniform
from txnrisk.operators import evaluation as ev
from txnrisk.operators.boosting import fit_boosted
from txnrisk.operators.features import Encoding, numbers_and_codes

# Boosted model a: depth-wise trees with row and feature sampling.
BOOST_A = dict(maxIter=100, maxDepth=6, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="0.8",
               maxMemoryInMB=1024, seed=42)
# Boosted model b: leaf-size regularised, finer bins, no row sampling, its own seed.
BOOST_B = dict(maxIter=100, maxDepth=6, stepSize=0.1, minInstancesPerNode=20, maxBins=255,
               subsamplingRate=1.0, featureSubsetStrategy="all", maxMemoryInMB=1024, seed=4242)
# Baselines.
GRADIENT_BOOSTING = dict(maxIter=100, maxDepth=3, stepSize=0.1, seed=42)
FOREST = dict(numTrees=100, featureSubsetStrategy="sqrt", maxDepth=30, impurity="gini",
              bootstrap=True, seed=42)


# Rows of a trial fit.
MAX_FIT_ROWS = 20_000


def bounded(rows: DataFrame, most: int = MAX_FIT_ROWS) -> DataFrame:
    """``rows`` if there are at most ``most``, else about that many by a hash of their id."""
    n = rows.count()
    if n <= most:
        return rows
    logging.getLogger("txnrisk").info("a model is fitted on about %d of %d labelled rows", most, n)
    return rows.where(uniform("fitted rows", F.col("transaction_id").cast("string")) < most / n)


def learner_input(rows: DataFrame) -> DataFrame:
    """Label and features in one partition for each core, cached: learners read them several times a round."""
    return rows.select("label", "features").repartition(rows.sparkSession.sparkContext.defaultParallelism).persist()


def with_label(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def gbt(prefix: str = "", features_col: str = "features", **params) -> GBTClassifier:
    """A boosted-tree classifier whose output columns carry ``prefix``."""
    model = GBTClassifier(featuresCol=features_col, labelCol="label", lossType="logistic", **params)
    return (model.setProbabilityCol(f"{prefix}probability").setRawPredictionCol(f"{prefix}raw")
            .setPredictionCol(f"{prefix}prediction"))


def logistic(n_rows: int, c: float = 1.0, max_iter: int = 1000) -> LogisticRegression:
    """Ridge logistic regression equal to penalty C on the summed log-likelihood.

    MLlib averages the loss over rows, so C on the sum is regParam = 1 / (C n).
    """
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                              regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True)


def forest(**params) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", **{**FOREST, **params})


def positive_probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def patience_cut(losses: Sequence[float], patience: int = 10) -> tuple[int, int]:
    """(best round, last evaluated round), rounds from 1, stopping ``patience`` rounds after the best."""
    best, best_loss = 1, float("inf")
    for i, loss in enumerate(losses, start=1):
        if loss < best_loss:
            best, best_loss = i, loss
        if i - best >= patience:
            return best, i
    return best, len(losses)


def save_first_trees(spark: SparkSession, full: str, rounds: int, path: str) -> None:
    """Save the boosted model at ``full`` with its first ``rounds`` trees only: the model after that many rounds.

    A saved model has one row for each tree node and one for each tree, and names its number of trees.
    """
    trees = spark.read.parquet(f"{full}/treesMetadata")
    trees.where(F.col(trees.columns[0]) < rounds).write.parquet(f"{path}/treesMetadata")
    spark.read.parquet(f"{full}/data").where(F.col("treeID") < rounds).write.parquet(f"{path}/data")
    about = json.loads(spark.read.text(f"{full}/metadata").first()[0])
    about["numTrees"] = about["paramMap"]["maxIter"] = rounds
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/metadata")


def fit_early_stopped(train: DataFrame, valid: DataFrame, encoding: Encoding, prefix: str, params: dict, path: str,
                      patience: int = 10) -> tuple[GBTClassificationModel, list[float], int]:
    """Fit encoded rows until ``patience`` rounds bring no better validation log-loss, and keep the trees up to the best round.

    Returns the model, saved in the new folder ``path``, the loss of each evaluated round and the best round.
    """
    losses = fit_boosted(gbt(prefix, **params), numbers_and_codes(train, encoding), encoding.width, f"{path}/full",
                         numbers_and_codes(valid, encoding), patience, by_slot=False)
    best, last = patience_cut(losses, patience)
    save_first_trees(train.sparkSession, f"{path}/full", best, f"{path}/kept")
    return GBTClassificationModel.load(f"{path}/kept"), losses[:last], best


def holdout_quality(scored: DataFrame, prob_col: str, name: str, threshold: float = 0.5) -> DataFrame:
    """One row: tp, fp, fn, tn at probability >= threshold and the exact ROC area."""
    longf = scored.select(F.when(F.col("label") == 1.0, 1).otherwise(0).alias("y"),
                          F.lit(name).alias("model"), F.col(prob_col).alias("score"))
    counts = ev.confusion_counts(longf, threshold)
    auc = ev.roc_auc(longf).select("model", "auc")
    return counts.join(auc, "model")


def importance_table(slots: DataFrame, values: Vector, col: str) -> DataFrame:
    """(feature, value) for every slot; only values of slots that a model uses leave the driver."""
    used = [(i, float(x)) for i, x in enumerate(values.toArray()) if x]
    table = slots.sparkSession.createDataFrame(used, f"slot int, {col} double")
    return slots.join(table, "slot", "left").select(F.col("name").alias("feature"), F.coalesce(col, F.lit(0.0)).alias(col))
