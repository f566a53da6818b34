"""Model jobs: train the two boosted models, evaluate them, save and load the bundle, score.

Training rows are the stratified split of aligned labelled payments; scaling and vocabularies are
fitted on training rows only, and every row and slot reaches both models. What is fitted is saved and registered below the
work folder, and reused by later jobs as long as the payments files and the settings are unchanged.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import models as ml
from txnrisk.operators.features import Encoding, encode, fit_encoding, load_encoding, read_encoded
from txnrisk.operators.scorer import Scorer, load_scorer, save_scorer, score, score_encoded
from txnrisk.plans.align import aligned_pending
from txnrisk.plans.features import split_table
from txnrisk.session import output_path, tune_session
from txnrisk.sources import registry
from txnrisk.sources.files import store

ENSEMBLE_MODELS = {"boost_a": ("a_", ml.BOOST_A), "boost_b": ("b_", ml.BOOST_B)}
log = logging.getLogger("txnrisk")


def run_id(now: dt.datetime | None = None) -> str:
    """Run identifier: the start time as yyyyMMdd_HHmmss."""
    return (now or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def _model_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder of models fitted on the present payments files with the present settings.

    Its name changes with either, so a saved model is never used for other data.
    """
    files = (spark.read.parquet(os.path.join(source_dir, "payments.parquet"))
             .select("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").distinct()
             .agg(F.sum(F.xxhash64("file_name", "file_size", "file_modification_time").cast("decimal(38,0)")))
             .first()[0])
    version = hashlib.sha1(f"{files}|{ENSEMBLE_MODELS}".encode()).hexdigest()[:12]
    return output_path(spark, source_dir, "models", version, *parts)


def saved(spark: SparkSession, source_dir: str, name: str, make: Callable[[str], object]) -> str:
    """Folder of what is saved as ``name`` for the present payments; ``make(path)`` saves it if nothing is."""
    root = _model_dir(spark, source_dir)
    found = registry.newest(spark, root, name)
    if found is not None:
        return found.path
    path = registry.new_path(root, name)
    make(path)
    registry.register(spark, root, name, path)
    return path


def encoded_split(spark: SparkSession, source_dir: str) -> tuple[Encoding, DataFrame, DataFrame]:
    """The preprocessing, and the rows to fit on and the hold-out with features and label."""
    def make(path: str) -> None:
        split = ml.with_label(split_table(spark, source_dir))
        train = split.where(F.col("split") == "train")
        encoding = fit_encoding(train, f"{path}/encoding")
        encode(train, encoding, f"{path}/train")
        encode(split.where(F.col("split") == "test"), encoding, f"{path}/test")

    path = saved(spark, source_dir, "encoded_split", make)
    return load_encoding(spark, f"{path}/encoding"), read_encoded(spark, f"{path}/train"), read_encoded(spark, f"{path}/test")


class Boosted(NamedTuple):
    """An early-stopped boosted model: where it is saved, and its validation loss by round."""

    model: GBTClassificationModel
    path: str
    rounds: DataFrame


def boosted_model(spark: SparkSession, source_dir: str, name: str) -> Boosted:
    """Fit, or load, one of the two boosted models."""
    tune_session(spark)
    prefix, params = ENSEMBLE_MODELS[name]

    def make(path: str) -> None:
        encoding, train, test = encoded_split(spark, source_dir)
        _, losses, best = ml.fit_early_stopped(train, test, encoding, prefix, params, path)
        rows = [(i, float(loss), i <= best) for i, loss in enumerate(losses, start=1)]
        spark.createDataFrame(rows, "round int, log_loss double, kept boolean").coalesce(1).write.parquet(f"{path}/rounds")

    path = saved(spark, source_dir, name, make)
    return Boosted(GBTClassificationModel.load(f"{path}/kept"), f"{path}/kept", spark.read.parquet(f"{path}/rounds"))


def _boost_report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    model = boosted_model(spark, source_dir, name).model
    scored = model.transform(encoded_split(spark, source_dir)[2]).withColumn(
        "_p", ml.positive_probability(model.getProbabilityCol()))
    return ml.holdout_quality(scored, "_p", name).select(
        "model", F.lit(model.getNumTrees).cast("int").alias("trees"), "tp", "fp", "fn", "tn", "auc")


def train_boosted_a(spark: SparkSession, source_dir: str) -> DataFrame:
    return _boost_report(spark, source_dir, "boost_a")


def train_boosted_b(spark: SparkSession, source_dir: str) -> DataFrame:
    return _boost_report(spark, source_dir, "boost_b")


def early_stopping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation log-loss per evaluated round of boost_a, with the kept rounds marked."""
    return boosted_model(spark, source_dir, "boost_a").rounds


def bundle_path(spark: SparkSession, source_dir: str) -> str:
    """Folder of the scoring bundle: preprocessing and both boosted models. A new bundle has a new folder."""
    def make(path: str) -> None:
        models = [boosted_model(spark, source_dir, name).model for name in ENSEMBLE_MODELS]
        save_scorer(spark, encoded_split(spark, source_dir)[0], models, path)

    return saved(spark, source_dir, "bundle", make)


def bundle(spark: SparkSession, source_dir: str) -> Scorer:
    return load_scorer(spark, bundle_path(spark, source_dir))


def train_ensemble(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out quality of boost_a, boost_b and their average; metrics recorded under a run id."""
    started = run_id()
    scored = score_encoded(bundle(spark, source_dir), encoded_split(spark, source_dir)[2])
    parts = []
    for name, col in [("boost_a", ml.positive_probability("a_probability")),
                      ("boost_b", ml.positive_probability("b_probability")),
                      ("ensemble", F.col("fraud_probability"))]:
        parts.append(ml.holdout_quality(scored.withColumn("_p", col), "_p", name))
    quality = parts[0].unionByName(parts[1]).unionByName(parts[2])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    report = quality.select(
        "model", (tp + fp + fn + F.col("tn")).alias("rows"), (tp + fn).alias("frauds"), "auc",
        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))
    return store(report, output_path(spark, source_dir, "runs", started, "ensemble_metrics"))


def scored_pending(spark: SparkSession, source_dir: str, scorer: Scorer) -> DataFrame:
    """Score aligned pending payments, write them and log a summary."""
    scored = score(scorer, aligned_pending(spark, source_dir)).select(
        "transaction_id", "customer_id", "amount", "fraud_probability", "predicted_fraud")
    written = store(scored, output_path(spark, source_dir, "scored", "pending_payments"))
    total, flagged = written.agg(F.count(F.lit(1)), F.count_if(F.col("predicted_fraud") == 1)).first()
    log.info("%d rows scored, %d flagged (%.3f%%)", total, flagged, 100.0 * flagged / total if total else float("nan"))
    return written


def score_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score pending payments with the saved bundle."""
    return scored_pending(spark, source_dir, bundle(spark, source_dir))


def score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score aligned pending payments with the saved boost_a and its fitted preprocessing."""
    model = boosted_model(spark, source_dir, "boost_a").model
    rows = encode(aligned_pending(spark, source_dir), encoded_split(spark, source_dir)[0])
    scored = model.transform(rows).withColumn("probability", ml.positive_probability("a_probability"))
    return scored.select("transaction_id", "probability",
                         F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"))


def tree_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised impurity-gain importance of each feature slot of boost_a."""
    model = boosted_model(spark, source_dir, "boost_a").model
    return ml.importance_table(encoded_split(spark, source_dir)[0].slots, model.featureImportances, "importance")


def split_count_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of internal nodes splitting on each feature slot across all trees of boost_b.

    The saved model stores one row per node; counting internal nodes per feature index is an aggregate over that table.
    """
    nodes = spark.read.parquet(f"{boosted_model(spark, source_dir, 'boost_b').path}/data")
    counts = (nodes.where(F.col("nodeData.leftChild") >= 0)
              .groupBy(F.col("nodeData.split.featureIndex").alias("slot")).agg(F.count(F.lit(1)).alias("splits")))
    slots = encoded_split(spark, source_dir)[0].slots
    return slots.join(counts, "slot", "left").select(
        F.col("name").alias("feature"), F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"))
