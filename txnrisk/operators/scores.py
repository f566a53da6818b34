"""Upstream scores: latest score per payment and scorer, the ensemble, and labelled scores.

All three are keyed aggregates (max of an ordering struct), so Spark combines
rows map-side and a re-scored or repeated key never concentrates work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.text import nan_to_null
from txnrisk.functions.timeparts import parse_event_time

SCORERS = ("scorer_a", "scorer_b")


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (transaction_id, scorer): the latest scored_at; ties go to the greatest
    score, with NULL and NaN lowest. NaN is returned as NULL."""
    ranked = scores.select("transaction_id", "scorer",
                           F.struct(F.col("scored_at"), nan_to_null(F.col("score")).alias("score"))
                           .alias("_s"))
    return (ranked.groupBy("transaction_id", "scorer").agg(F.max("_s").alias("_s"))
            .select("transaction_id", "scorer", F.col("_s.score").alias("score"),
                    F.col("_s.scored_at").alias("scored_at")))


def flag(probability, threshold: float = 0.5):
    """1 when the probability is at least the threshold, 0 below it, NULL when NULL."""
    return (F.when(probability >= F.lit(threshold), F.lit(1))
            .when(probability < F.lit(threshold), F.lit(0)))


def ensemble_scores(latest: DataFrame, scorers=SCORERS, threshold: float = 0.5) -> DataFrame:
    """Both scorers side by side, their mean when both exist, and the flag at the threshold."""
    a, b = scorers
    wide = latest.groupBy("transaction_id").agg(
        F.max(F.when(F.col("scorer") == a, F.col("score"))).alias("score_a"),
        F.max(F.when(F.col("scorer") == b, F.col("score"))).alias("score_b"))
    p = (F.col("score_a") + F.col("score_b")) / F.lit(2.0)
    return (wide.withColumn("fraud_probability", p)
            .withColumn("predicted_fraud", flag(F.col("fraud_probability"), threshold)))


def payment_details(payments: DataFrame) -> DataFrame:
    """Per transaction id: any-true label over labelled rows, and details of its latest row."""
    order = F.struct(F.col("ingested_at"), nan_to_null(F.col("amount")).alias("amount"),
                     F.col("customer_id"), F.col("payment_method"),
                     parse_event_time(F.col("timestamp")).alias("event_time"))
    return (payments.groupBy("transaction_id").agg(
        F.bool_or("is_fraud").alias("is_fraud"), F.max(order).alias("_d"))
        .where(F.col("is_fraud").isNotNull())
        .select("transaction_id", F.col("_d.customer_id").alias("customer_id"),
                F.col("_d.payment_method").alias("payment_method"),
                F.col("_d.amount").alias("amount"), F.col("_d.event_time").alias("event_time"),
                "is_fraud"))


def labelled_scores(ensemble: DataFrame, payments: DataFrame) -> DataFrame:
    """Scored payments that carry a label, one row per transaction id."""
    scored = ensemble.where(F.col("fraud_probability").isNotNull())
    return (scored.join(payment_details(payments), "transaction_id")
            .select("transaction_id", "customer_id", "payment_method", "amount", "event_time",
                    "is_fraud", "fraud_probability", "predicted_fraud", "score_a", "score_b"))
