"""Whole analysis runs: the data exploration, the training-set preparation, the comparison of
baseline models and the report over scored payments, each returned as one long table of figures."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.text import address_city, address_country
from txnrisk.functions.timeparts import parse_event_time
from txnrisk.operators import distribution as dist
from txnrisk.operators import profile as prof
from txnrisk.operators import sampling
from txnrisk.operators.align import align_rows, shop_rows
from txnrisk.operators.encoding import NUMERIC_FEATURES
from txnrisk.operators.features import encode, fit_encoding, numbers_and_slots, sparse_vector
from txnrisk.operators.models import importance_table
from txnrisk.operators.smote import oversample
from txnrisk.operators.tuning_log import cumulative_importance
from txnrisk.plans import reports
from txnrisk.plans.baselines import balanced_split, baseline_model, save_versions
from txnrisk.plans.models import run_id
from txnrisk.session import cut_lineage, output_path, tune_session
from txnrisk.sources.files import materialize, store
from txnrisk.sources.tables import read_payments

TRAINING_NUMERICS = [*NUMERIC_FEATURES, "hour", "day_of_week", "month", "user_transaction_frequency"]
TRAINING_CATEGORIES = ["payment_method", "device_id", "city", "country"]


def _long(df: DataFrame, section: str, name, detail, value) -> DataFrame:
    def col(x):
        if x is None:
            return F.lit(None).cast("string")
        return F.col(x).cast("string") if isinstance(x, str) else x.cast("string")
    return df.select(F.lit(section).alias("section"), col(name).alias("name"), col(detail).alias("detail"),
                     (F.col(value) if isinstance(value, str) else value).cast("double").alias("value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exploration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, types, missing values, amount statistics, class balance and fraud by method,
    device, city and hour, as (section, name, detail, value) rows."""
    payments = read_payments(spark, source_dir)
    profile = prof.table_profile(payments)
    shares = prof.value_shares(payments.withColumn("label", F.col("is_fraud").cast("string")), "label")
    parts = [
        _long(profile.where(F.col("position") == 0), "shape", F.lit("rows"), None, "rows"),
        _long(profile.groupBy().count(), "shape", F.lit("columns"), None, "count"),
        _long(profile, "type", "column_name", "data_type", "non_null"),
        _long(prof.null_counts(payments), "missing", "column_name", None, "nulls"),
        _long(prof.describe_numeric(payments, "amount"), "amount", "statistic", None, "value"),
        _long(shares, "class_share", "label", None, "share"),
        _long(prof.fraud_by_payment(payments), "fraud_by_payment", "payment_method", "is_fraud", "rows"),
        _long(prof.fraud_by_device(payments), "fraud_by_device", "device_id", "is_fraud", "rows"),
        _long(prof.fraud_by_city(payments), "fraud_by_city", "city", "is_fraud", "rows"),
        _long(prof.fraud_by_hour(payments), "fraud_by_hour", "hour", "is_fraud", "rows"),
    ]
    return _union(parts)


def own_time_and_place(payments: DataFrame) -> DataFrame:
    """Aligned labelled payments, each with the hour, day, month, city and country of its own delivery, written once."""
    time = parse_event_time(F.col("timestamp"))
    own = {"hour": F.hour(time), "day_of_week": F.weekday(time), "month": F.month(time),
           "city": address_city(F.col("shipping_address")), "country": address_country(F.col("shipping_address"))}
    rows = shop_rows(payments.withColumns(own), extra=tuple(own))
    return cut_lineage(align_rows(rows, extra=tuple(own)).where(F.col("is_fraud").isNotNull()))


def with_customer_frequency(split: DataFrame) -> DataFrame:
    """Add ``user_transaction_frequency``: the customer's number of training rows, NULL without one."""
    frequency = (split.where("split = 'train' and customer_id is not null").groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("user_transaction_frequency")))
    return split.join(frequency, "customer_id", "left")


def prepare_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time and address features, a stratified 80/20 split, customer frequency and encoding fitted on training rows only,
    and an oversampled training set. Tables go to a new folder; their list is returned.

    ``encoded`` and ``oversampled_train`` hold sparse vectors; ``encoding`` holds the names of their slots.
    """
    tune_session(spark)
    root = output_path(spark, source_dir, "training_set", uuid.uuid4().hex)
    split = materialize(sampling.stratified_split(own_time_and_place(read_payments(spark, source_dir))), f"{root}/split",
                        partition_by=["split"])
    rows = with_customer_frequency(split)
    encoding = fit_encoding(rows.where("split = 'train'"), f"{root}/encoding", TRAINING_NUMERICS, TRAINING_CATEGORIES)
    encoded = encode(rows.select("transaction_id", "is_fraud", "split", *TRAINING_NUMERICS, *TRAINING_CATEGORIES), encoding,
                     f"{root}/encoded")
    numbers, slots = numbers_and_slots(encoding)
    balanced = oversample(encoded.where("split = 'train'").select(
        "transaction_id", "is_fraud", numbers.alias("features"), slots.alias("codes")))
    # A synthetic row sets the indicators of both its ends in part; where they agree, in full.
    pairs = F.flatten(F.zip_with("codes", "other_codes", lambda x, y: F.when(
        x == y, F.array(F.struct(x.alias("slot"), F.lit(1.0).alias("weight")))).otherwise(F.array_sort(F.array(
            F.struct(x.alias("slot"), (1 - F.col("gap")).alias("weight")), F.struct(y.alias("slot"), F.col("gap").alias("weight")))))))
    vector = sparse_vector(encoding, F.col("features"), pairs["slot"], pairs["weight"])
    balanced.select("transaction_id", "is_fraud", "synthetic", vector.alias("features")).write.parquet(f"{root}/oversampled_train")
    tables = encoded.select(F.col("split").alias("table"), "is_fraud").union(
        spark.read.parquet(f"{root}/oversampled_train").select(F.lit("oversampled_train"), "is_fraud"))
    name = F.when(F.col("table") == "oversampled_train", F.col("table")).otherwise("encoded")
    return tables.groupBy("table").agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_fraud").alias("frauds")).withColumn(
        "path", F.concat(F.lit(f"{root}/"), name))


def model_development(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, compare and save the three baselines, and explain the best one by its importances,
    as (section, name, detail, value) rows."""
    started = run_id()
    versions = save_versions(spark, source_dir, started)
    best = versions.where("best").first()
    model, slots = baseline_model(spark, source_dir, best.model), balanced_split(spark, source_dir)[0].slots
    values = model.coefficients if best.model == "logistic" else model.featureImportances
    importances = importance_table(slots, values, "importance").select(
        F.lit(started).alias("run_id"), F.lit(best.model).alias("model_name"), "feature", F.abs("importance").alias("importance"))
    explained = store(cumulative_importance(importances), output_path(spark, source_dir, "runs", started, "importances"))
    parts = [_long(versions, "baseline", "model", F.lit(metric), metric) for metric in ("accuracy", "precision", "recall", "f1")]
    parts += [_long(versions.where("best"), "best_version", "version", F.lit("f1"), "f1"),
              _long(explained, "importance", "feature", F.lit("importance"), "importance"),
              _long(explained, "importance", "feature", F.lit("cumulative_percent"), "cumulative_percent")]
    return _union(parts)


def prediction_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class counts, score histogram, amount against score, top risks, score figures by
    method and mean score by weekday, as (section, name, detail, value) rows."""
    labelled = reports.labelled_scores(spark, source_dir)
    parts = [
        _long(labelled.groupBy("predicted_fraud").count(), "predicted_class", "predicted_fraud", None, "count"),
        _long(reports.actual_vs_predicted(spark, source_dir), "actual_vs_predicted", "is_fraud",
              "predicted_fraud", "rows"),
        _long(reports.score_histogram(spark, source_dir), "score_histogram", "bin", "lower", "rows"),
        _long(dist.amount_vs_score(labelled), "amount_vs_score",
              F.concat_ws(":", F.col("amount_bin").cast("string"), F.col("score_bin").cast("string")),
              "predicted_fraud", "rows"),
        _long(reports.top_risk(spark, source_dir), "top_risk", "rank", "transaction_id", "fraud_probability"),
        _long(reports.score_box_by_payment(spark, source_dir), "score_by_method", "payment_method",
              F.lit("median"), "median"),
        _long(reports.score_by_weekday(spark, source_dir), "score_by_weekday", "weekday", F.lit("mean"),
              "mean_score"),
    ]
    return _union(parts)
