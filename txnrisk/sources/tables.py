"""Readers for the raw tables, each with an explicit schema.

Reading with a fixed schema keeps types stable across files and lets Parquet
prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("shipping_address", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PENDING_SCHEMA = T.StructType([f for f in PAYMENTS_SCHEMA.fields if f.name != "is_fraud"])

PARTNER_SCHEMA = T.StructType([
    T.StructField("trans_id", T.StringType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("prod_id", T.LongType()),
    T.StructField("pay_method", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("fraud_flag", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

RISK_SCORES_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("scorer", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

TUNING_FOLDS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("candidate", T.IntegerType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("fold", T.IntegerType()),
    T.StructField("fit_seconds", T.DoubleType()),
    T.StructField("score_seconds", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])

FEATURE_IMPORTANCES_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "pending_payments": PENDING_SCHEMA,
    "partner_payments": PARTNER_SCHEMA,
    "risk_scores": RISK_SCORES_SCHEMA,
    "tuning_folds": TUNING_FOLDS_SCHEMA,
    "feature_importances": FEATURE_IMPORTANCES_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "payments")


def read_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "pending_payments")


def read_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "partner_payments")


def read_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "risk_scores")


def read_tuning_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "tuning_folds")


def read_feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feature_importances")
