"""Alignment jobs: raw feeds in, model-schema tables out.

Each job reads its tables with fixed schemas, aligns them, writes the result
below the session's work folder (replacing earlier output, so a rerun after a
stop gives the same table) and returns the written table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import align as ops
from txnrisk.operators.history import asof_backward
from txnrisk.session import output_path, tune_session
from txnrisk.sources.files import materialize, write_csv
from txnrisk.sources.tables import read_partner, read_payments, read_pending

log = logging.getLogger("txnrisk")

# Event-time parsing shared by the reference SQL below (DuckDB dialect).
_EVENT_TIME_SQL = """
CASE WHEN regexp_full_match(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'),
                            '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
     THEN try_cast(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS TIMESTAMP) END"""

_STRIP = "regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
_FLAG_SQL = ("CASE WHEN lower(" + _STRIP.format(col="fraud_flag") + ") IN ('true', 't', 'yes', 'y', '1') THEN true "
             "WHEN lower(" + _STRIP.format(col="fraud_flag") + ") IN ('false', 'f', 'no', 'n', '0') THEN false END")


def _history_sql(prepared: str, ties: str, extra: str = "") -> str:
    """History features over a CTE ``p`` of prepared rows (DuckDB dialect)."""
    ties_order = ", ".join(f"{t.strip()} NULLS FIRST" for t in ties.split(","))
    return f"""
WITH p AS ({prepared}), k AS (
  SELECT *, epoch_us(t) AS us FROM p WHERE customer_id IS NOT NULL
), f AS (
  SELECT *,
    lag(t) OVER (PARTITION BY customer_id ORDER BY us, {ties_order}, product_id NULLS FIRST,
                 payment_method NULLS FIRST, device_id NULLS FIRST, amount NULLS FIRST,
                 is_fraud NULLS FIRST) AS pt,
    count(*) OVER (PARTITION BY customer_id ORDER BY us
                   RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) - 1 AS v
  FROM k
)
SELECT {extra}transaction_id, customer_id, product_id, payment_method, device_id, amount, is_fraud,
       coalesce((epoch_us(t) - epoch_us(pt)) / 1e6, -1.0) AS time_since_last_transaction,
       CAST(v AS DOUBLE) AS transactions_past_1hr,
       CAST(hour(t) AS BIGINT) AS timestamp_hour, CAST(day(t) AS BIGINT) AS timestamp_day,
       CAST(isodow(t) - 1 AS BIGINT) AS timestamp_weekday,
       CAST(coalesce(hour(pt), -1) AS BIGINT) AS prev_timestamp_hour,
       CAST(coalesce(day(pt), -1) AS BIGINT) AS prev_timestamp_day,
       CAST(coalesce(isodow(pt) - 1, -1) AS BIGINT) AS prev_timestamp_weekday
FROM f
UNION ALL
SELECT {extra}transaction_id, customer_id, product_id, payment_method, device_id, amount, is_fraud,
       -1.0, 0.0, hour(t), day(t), isodow(t) - 1, -1, -1, -1
FROM p WHERE customer_id IS NULL
"""


_SHOP_ROWS_SQL = f"""
  SELECT transaction_id, customer_id, product_id, payment_method, device_id,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, is_fraud,
         coalesce({_EVENT_TIME_SQL.format(col='"timestamp"')},
                  TIMESTAMP '2025-04-07 00:00:00') AS t
  FROM payments"""

_PARTNER_ROWS_SQL = f"""
  SELECT trans_id AS transaction_id, cust_id AS customer_id, prod_id AS product_id,
         pay_method AS payment_method, device AS device_id,
         CASE WHEN isnan(amt) THEN NULL ELSE amt END AS amount, {_FLAG_SQL} AS is_fraud,
         coalesce(ts, TIMESTAMP '2025-04-07 00:00:00') AS t
  FROM partner_payments"""

# Reference SQL: the 15 aligned columns of payments, with the fill-in time 2025-04-07.
ALIGN_TRANSACTIONS_SQL = _history_sql(_SHOP_ROWS_SQL, "transaction_id")

# Reference SQL: the partner feed aligned the same way.
ALIGN_PARTNER_FEED_SQL = _history_sql(_PARTNER_ROWS_SQL, "transaction_id")

# Reference SQL: both channels with histories across channels.
UNIFIED_TRANSACTIONS_SQL = _history_sql(
    f"""SELECT 'shop' AS channel, CAST(transaction_id AS VARCHAR) AS transaction_id, customer_id, product_id,
               payment_method, device_id, amount, is_fraud, t FROM ({_SHOP_ROWS_SQL})
        UNION ALL
        SELECT 'partner', transaction_id, customer_id, product_id, payment_method, device_id, amount,
               is_fraud, t FROM ({_PARTNER_ROWS_SQL})""",
    "channel, transaction_id", extra="channel, ")

FRAUD_BY_VELOCITY_SQL = f"""
SELECT transactions_past_1hr, count(*) AS rows, count(*) FILTER (WHERE is_fraud) AS frauds,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM ({ALIGN_TRANSACTIONS_SQL}) WHERE is_fraud IS NOT NULL GROUP BY 1
"""

ALIGNMENT_WARNINGS_SQL = f"""
SELECT 'payments' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE ({_EVENT_TIME_SQL.format(col='"timestamp"')}) IS NULL) AS bad_time,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE is_fraud IS NULL) AS null_label,
       count(*) FILTER (WHERE isnan(amount)) AS nan_amount,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount FROM payments
UNION ALL
SELECT 'partner_payments', count(*), count(*) FILTER (WHERE ts IS NULL),
       count(*) FILTER (WHERE cust_id IS NULL), count(*) FILTER (WHERE ({_FLAG_SQL}) IS NULL),
       count(*) FILTER (WHERE isnan(amt)), count(*) FILTER (WHERE amt IS NULL) FROM partner_payments
UNION ALL
SELECT 'pending_payments', count(*),
       count(*) FILTER (WHERE ({_EVENT_TIME_SQL.format(col='"timestamp"')}) IS NULL),
       count(*) FILTER (WHERE customer_id IS NULL), NULL,
       count(*) FILTER (WHERE isnan(amount)), count(*) FILTER (WHERE amount IS NULL)
FROM pending_payments
"""

CLEAN_FOR_SCORING_SQL = f"""
SELECT transaction_id, customer_id, product_id, payment_method, shipping_address, ip_address, device_id,
       amount, CAST(hour(t) AS BIGINT) AS prev_timestamp_hour, CAST(day(t) AS BIGINT) AS prev_timestamp_day,
       CAST(isodow(t) - 1 AS BIGINT) AS prev_timestamp_weekday
FROM (SELECT *, {_EVENT_TIME_SQL.format(col='"timestamp"')} AS t FROM pending_payments)
"""

CALENDAR_ADDRESS_FEATURES_SQL = f"""
SELECT transaction_id, CAST(hour(t) AS INTEGER) AS hour, CAST(isodow(t) - 1 AS INTEGER) AS day_of_week,
       CAST(month(t) AS INTEGER) AS month,
       CASE WHEN len(parts) >= 2 THEN regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g') END AS city,
       regexp_replace(parts[-1], '^\\s+|\\s+$', '', 'g') AS country
FROM (SELECT *, {_EVENT_TIME_SQL.format(col='"timestamp"')} AS t, string_split(shipping_address, ',') AS parts
      FROM payments)
"""

ASOF_LAST_LABELLED_PAYMENT_SQL = f"""
WITH l AS (
  SELECT transaction_id, customer_id, t FROM ({_SHOP_ROWS_SQL.replace('FROM payments', 'FROM pending_payments')
                                               .replace(' is_fraud,', ' NULL AS is_fraud,')})),
r AS (
  SELECT transaction_id AS last_transaction_id, customer_id, amount AS last_amount, is_fraud AS last_is_fraud,
         {_EVENT_TIME_SQL.format(col='"timestamp"')} AS rt
  FROM payments WHERE is_fraud IS NOT NULL AND customer_id IS NOT NULL)
SELECT l.transaction_id, l.customer_id, m.last_transaction_id, m.last_amount, m.last_is_fraud
FROM l LEFT JOIN LATERAL (
  SELECT * FROM r WHERE r.customer_id = l.customer_id AND r.rt IS NOT NULL AND r.rt <= l.t
  ORDER BY r.rt DESC, r.last_transaction_id DESC LIMIT 1) m ON true
"""


def align_transactions(spark: SparkSession, source_dir: str,
                       as_of: dt.datetime | str | None = None) -> DataFrame:
    """Align raw payments, log how many event times were filled in, write and return the table."""
    tune_session(spark)
    payments = read_payments(spark, source_dir)
    replaced = ops.replaced_time_count(payments).first()["replaced"]
    log.info("align_transactions: %d event times replaced by the fill-in time", replaced)
    aligned = ops.align_transactions(payments, as_of)
    return materialize(aligned, output_path(spark, source_dir, "aligned", "payments", uuid.uuid4().hex))


def aligned_pending(spark: SparkSession, source_dir: str,
                    as_of: dt.datetime | str | None = None) -> DataFrame:
    """Pending payments aligned the same way (no label), written once per input folder."""
    tune_session(spark)
    aligned = ops.align_transactions(read_pending(spark, source_dir), as_of)
    return materialize(aligned, output_path(spark, source_dir, "aligned", "pending_payments", uuid.uuid4().hex))


def align_partner_feed(spark: SparkSession, source_dir: str,
                       as_of: dt.datetime | str | None = None) -> DataFrame:
    """Align the partner channel; write and return the table."""
    tune_session(spark)
    aligned = ops.align_partner_feed(read_partner(spark, source_dir), as_of)
    return materialize(aligned, output_path(spark, source_dir, "aligned", "partner_payments", uuid.uuid4().hex))


def align_feed(feed: DataFrame, path: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Align any feed of payments, such as a CSV file read with ``read_csv``.

    The aligned rows go to ``path/table`` as Parquet and, sorted by customer and time, to
    ``path/csv``. The first five are logged.
    """
    tune_session(feed.sparkSession)
    timed = materialize(ops.align_feed(feed, as_of), f"{path}/table")
    in_order = timed.orderBy("customer_id", "event_time")
    aligned = timed.drop("event_time")
    write_csv(in_order.select(*aligned.columns), f"{path}/csv")
    for row in in_order.select(*aligned.columns).take(5):
        log.info("aligned: %s", row.asDict())
    return aligned


def unified_transactions(spark: SparkSession, source_dir: str,
                         as_of: dt.datetime | str | None = None) -> DataFrame:
    """Both channels with histories across channels; write and return the table."""
    tune_session(spark)
    rows = ops.unified_transactions(read_payments(spark, source_dir),
                                    read_partner(spark, source_dir), as_of)
    return materialize(rows, output_path(spark, source_dir, "aligned", "unified", uuid.uuid4().hex))


def alignment_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems alignment has to repair, counted per raw table."""
    return ops.alignment_warnings(read_payments(spark, source_dir),
                                  read_partner(spark, source_dir),
                                  read_pending(spark, source_dir))


def clean_for_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-scoring cleanup of pending payments: own calendar parts as previous-time columns."""
    return ops.clean_for_scoring(read_pending(spark, source_dir))


def clean_aligned_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same cleanup of the aligned partner channel, which has no raw time column."""
    return ops.clean_without_time(align_partner_feed(spark, source_dir))


def calendar_address_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour, weekday, month, city and country of each payment."""
    return ops.calendar_address_features(read_payments(spark, source_dir))


def fraud_by_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud rate of labelled aligned payments by one-hour velocity."""
    aligned = align_transactions(spark, source_dir)
    return (aligned.where(F.col("is_fraud").isNotNull())
            .groupBy("transactions_past_1hr")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_fraud").alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("rows")))


def asof_last_labelled_payment(spark: SparkSession, source_dir: str,
                               as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each pending payment with the same customer's latest labelled payment at or before it."""
    tune_session(spark)
    from txnrisk.functions.timeparts import parse_event_time
    left = ops.shop_rows(read_pending(spark, source_dir), as_of).select(
        "transaction_id", "customer_id", "event_time")
    right = (read_payments(spark, source_dir)
             .where(F.col("is_fraud").isNotNull())
             .select("transaction_id", "customer_id", "amount", "is_fraud",
                     parse_event_time(F.col("timestamp")).alias("event_time")))
    matched = asof_backward(left, right, key="customer_id", payload=["amount", "is_fraud"])
    return matched.select("transaction_id", "customer_id", "last_transaction_id",
                          "last_amount", "last_is_fraud")
