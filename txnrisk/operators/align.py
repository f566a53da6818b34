"""Alignment of raw payment feeds to the fixed model schema.

Any feed is first renamed to the model's column names, its event time parsed
(with a fill-in time for missing or junk values), NaN amounts turned into
NULL, and then the per-customer history features are derived in one
distributed pass (see ``txnrisk.operators.history``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.text import address_city, address_country, nan_to_null, parse_flag
from txnrisk.functions.timeparts import as_of_literal, calendar_parts, parse_event_time
from txnrisk.operators.history import add_history_features
from txnrisk.operators.ordering import range_buckets, running_total

log = logging.getLogger("txnrisk")

ALIGNED_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "payment_method", "device_id", "amount",
    "is_fraud", "time_since_last_transaction", "transactions_past_1hr", "timestamp_hour",
    "timestamp_day", "timestamp_weekday", "prev_timestamp_hour", "prev_timestamp_day",
    "prev_timestamp_weekday",
]

# Alternative column names accepted for each model column, in order of preference.
COLUMN_ALIASES = {
    "transaction_id": ["trans_id"],
    "customer_id": ["cust_id", "user_id"],
    "product_id": ["prod_id", "item_id"],
    "payment_method": ["pay_method", "payment_type"],
    "device_id": ["device"],
    "amount": ["amt", "transaction_amount", "price"],
    "is_fraud": ["fraud_flag"],
    "timestamp": ["ts", "date", "time"],
    "shipping_address": ["delivery_address"],
    "ip_address": ["ip"],
}


def rename_aliases(df: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Rename alias columns to model names.

    A column already named as the target wins; otherwise the first alias
    present is used. Other aliases of the same target are dropped, so the
    result never holds two columns for one model name.
    """
    aliases = COLUMN_ALIASES if aliases is None else aliases
    present = set(df.columns)
    renames: dict[str, str] = {}
    drops: list[str] = []
    for target, names in aliases.items():
        candidates = [n for n in names if n in present]
        if target in present:
            drops.extend(candidates)
        elif candidates:
            renames[candidates[0]] = target
            drops.extend(candidates[1:])
    return df.drop(*drops).withColumnsRenamed(renames)


def _event_time(raw: Column, as_of: dt.datetime | str | None) -> Column:
    return F.coalesce(raw, as_of_literal(as_of))


def shop_rows(payments: DataFrame, as_of: dt.datetime | str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Model-named columns of shop payments plus a non-NULL ``event_time`` and ``extra`` columns."""
    is_fraud = F.col("is_fraud") if "is_fraud" in payments.columns else F.lit(None).cast("boolean")
    return payments.select(
        *extra, "transaction_id", "customer_id", "product_id", "payment_method", "device_id",
        nan_to_null(F.col("amount")).alias("amount"),
        is_fraud.alias("is_fraud"),
        _event_time(parse_event_time(F.col("timestamp")), as_of).alias("event_time"))


def partner_rows(partner: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Model-named columns of the partner feed; its id stays text, labels are parsed."""
    renamed = rename_aliases(partner.drop("note"))
    return renamed.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        "customer_id", "product_id", "payment_method", "device_id",
        nan_to_null(F.col("amount")).alias("amount"),
        parse_flag(F.col("is_fraud")).alias("is_fraud"),
        _event_time(F.col("timestamp").cast("timestamp_ntz"), as_of).alias("event_time"))


def align_rows(rows: DataFrame, tie_cols=("transaction_id",), bucket_hours: float = 6.0,
               extra: tuple[str, ...] = ()) -> DataFrame:
    """History features over prepared rows, projected to the aligned columns."""
    featured = add_history_features(rows, key="customer_id", time_col="event_time",
                                    tie_cols=tie_cols, bucket_hours=bucket_hours)
    return featured.select(*extra, *ALIGNED_COLUMNS)


def align_transactions(payments: DataFrame, as_of: dt.datetime | str | None = None,
                       bucket_hours: float = 6.0) -> DataFrame:
    """Raw shop payments to the 15-column model schema, one row per input row."""
    return align_rows(shop_rows(payments, as_of), bucket_hours=bucket_hours)


def align_partner_feed(partner: DataFrame, as_of: dt.datetime | str | None = None,
                       bucket_hours: float = 6.0) -> DataFrame:
    """The partner channel in the model schema, with a text transaction id."""
    return align_rows(partner_rows(partner, as_of), bucket_hours=bucket_hours)


def spread_times(feed: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Add ``event_time`` to a feed without times: one minute apart, the last row at ``as_of``.

    Rows are taken in order of arrival (``ingested_at``), then id, then the other columns.
    """
    first = [c for c in ("ingested_at", "transaction_id") if c in feed.columns]
    order = [*first, *[c for c in feed.columns if c not in first]]
    placed = running_total(range_buckets(feed, order), [F.col(c) for c in order], F.col("_range"), out="_place")
    minutes_ago = F.lit(feed.count() - 1) - F.col("_place")
    ago = F.make_dt_interval(days=F.floor(minutes_ago / 1440).cast("int"), mins=(minutes_ago % 1440).cast("int"))
    return placed.withColumn("event_time", as_of_literal(as_of) - ago).drop("_range", "_place")


def convert_columns(feed: DataFrame) -> DataFrame:
    """Text columns of a feed in the types of the model schema.

    A column with a value that does not fit its type stays text as a whole, with a warning.
    Labels are written ``true`` or ``false``.
    """
    readings = {"customer_id": F.col("customer_id").try_cast("bigint"),
                "product_id": F.col("product_id").try_cast("bigint"),
                "amount": F.col("amount").try_cast("double"),
                "is_fraud": parse_flag(F.col("is_fraud")).cast("string")}
    types = dict(feed.dtypes)
    readings = {c: reading for c, reading in readings.items() if types.get(c) == "string"}
    if not readings:
        return feed
    misfits = feed.agg(*[F.count_if(F.col(c).isNotNull() & reading.isNull()).alias(c)
                         for c, reading in readings.items()]).first()
    for c in readings:
        if misfits[c]:
            log.warning("column %s stays text: %d values do not fit its type", c, misfits[c])
    return feed.withColumns({c: reading for c, reading in readings.items() if not misfits[c]})


def align_feed(feed: DataFrame, as_of: dt.datetime | str | None = None, bucket_hours: float = 6.0) -> DataFrame:
    """Any feed of payments in the model schema, with ``event_time`` as an extra first column.

    Known alternative column names are accepted, and model columns that the feed lacks are left
    out. Without a customer column all rows belong to customer 0; without a time column rows get
    times one minute apart that end at ``as_of``.
    """
    rows = convert_columns(rename_aliases(feed))
    if "customer_id" not in rows.columns:
        log.warning("no customer column: all rows are taken as customer 0")
        rows = rows.withColumn("customer_id", F.lit(0).cast("bigint"))
    if "timestamp" in rows.columns:
        time = parse_event_time(F.col("timestamp").cast("string"))
        replaced = rows.agg(F.count_if(time.isNull())).first()[0]
        if replaced:
            log.warning("%d event times are missing or unreadable and were replaced", replaced)
        rows = rows.withColumn("event_time", _event_time(time, as_of))
    else:
        log.warning("no time column: rows get times one minute apart")
        rows = spread_times(rows, as_of)
    if dict(rows.dtypes).get("amount") == "double":
        rows = rows.withColumn("amount", nan_to_null(F.col("amount")))

    given = [c for c in ALIGNED_COLUMNS if c in rows.columns]
    ties = []
    if "transaction_id" in given:
        rows = rows.withColumn("_no_id", F.col("transaction_id").isNull())
        ties = ["_no_id", "transaction_id"]
    featured = add_history_features(rows.select("event_time", *given, *ties[:1]), tie_cols=ties,
                                    bucket_hours=bucket_hours)
    return featured.select("event_time", *[c for c in ALIGNED_COLUMNS if c in featured.columns])


def unified_transactions(payments: DataFrame, partner: DataFrame,
                         as_of: dt.datetime | str | None = None,
                         bucket_hours: float = 6.0) -> DataFrame:
    """Both channels appended; histories span channels, ordered by time, channel, id text."""
    shop = (shop_rows(payments, as_of)
            .withColumn("transaction_id", F.col("transaction_id").cast("string"))
            .withColumn("channel", F.lit("shop")))
    part = partner_rows(partner, as_of).withColumn("channel", F.lit("partner"))
    rows = shop.unionByName(part)
    return align_rows(rows, tie_cols=("channel", "transaction_id"), bucket_hours=bucket_hours,
                      extra=("channel",))


def replaced_time_count(payments: DataFrame) -> DataFrame:
    """How many event times alignment replaces with the fill-in time."""
    return payments.agg(F.count_if(parse_event_time(F.col("timestamp")).isNull()).alias("replaced"))


def alignment_warnings(payments: DataFrame, partner: DataFrame, pending: DataFrame) -> DataFrame:
    """Per raw table: rows, bad times, missing customers, missing labels, NaN and NULL amounts."""
    def shop_counts(df: DataFrame, name: str, has_label: bool) -> DataFrame:
        label = (F.count_if(F.col("is_fraud").isNull()) if has_label
                 else F.lit(None).cast("bigint"))
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(parse_event_time(F.col("timestamp")).isNull()).alias("bad_time"),
            F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
            label.alias("null_label"),
            F.count_if(F.isnan("amount")).alias("nan_amount"),
            F.count_if(F.col("amount").isNull()).alias("null_amount"))

    partner_counts = partner.agg(
        F.lit("partner_payments").alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts").isNull()).alias("bad_time"),
        F.count_if(F.col("cust_id").isNull()).alias("null_customer"),
        F.count_if(parse_flag(F.col("fraud_flag")).isNull()).alias("null_label"),
        F.count_if(F.isnan("amt")).alias("nan_amount"),
        F.count_if(F.col("amt").isNull()).alias("null_amount"))
    return (shop_counts(payments, "payments", True)
            .unionByName(partner_counts)
            .unionByName(shop_counts(pending, "pending_payments", False)))


def clean_for_scoring(pending: DataFrame) -> DataFrame:
    """Own hour, day and weekday written into the previous-time columns; raw time dropped."""
    ts = parse_event_time(F.col("timestamp"))
    parts = calendar_parts(ts, prefix="prev_timestamp_")
    return pending.select(
        "transaction_id", "customer_id", "product_id", "payment_method", "shipping_address",
        "ip_address", "device_id", "amount", *[v.alias(k) for k, v in parts.items()])


def clean_without_time(rows: DataFrame) -> DataFrame:
    """Pre-scoring cleanup of a table without a raw time: previous-time columns 0, addresses dropped."""
    zeros = {f"prev_timestamp_{part}": F.lit(0).cast("bigint") for part in ("hour", "day", "weekday")}
    return rows.withColumns(zeros).drop("shipping_address", "ip_address")


def calendar_address_features(payments: DataFrame) -> DataFrame:
    """Hour, weekday (Monday 0) and month of the event time; city and country of the address."""
    ts = parse_event_time(F.col("timestamp"))
    return payments.select(
        "transaction_id",
        F.hour(ts).cast("int").alias("hour"),
        F.weekday(ts).cast("int").alias("day_of_week"),
        F.month(ts).cast("int").alias("month"),
        address_city(F.col("shipping_address")).alias("city"),
        address_country(F.col("shipping_address")).alias("country"))
