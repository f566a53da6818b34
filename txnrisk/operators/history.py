"""Per-customer history features: recency, one-hour velocity and the as-of match.

A customer's history is its rows ordered by event time, then by tie-break
columns. The features need an ordered, partitioned window, and a naive
``Window.partitionBy(customer)`` puts every row of a hot customer (the shared
guest account, or a flood of rows stamped with one fill-in time) into one task.
These plans avoid that in three steps:

1. Rows are collapsed to one row per distinct (customer, time) with a partial
   aggregate, so any number of tied rows becomes one row before a shuffle.
2. The window over those distinct times is partitioned by (customer, time
   bucket). Each bucket also receives the rows of the previous bucket that are
   inside the look-back window, and the last time of the previous non-empty
   bucket, so features that look back across a bucket edge stay exact while a
   hot customer spreads over as many tasks as it has buckets.
3. The per-time features are joined back to the rows on (customer, time);
   adaptive execution splits a skewed join key.

Rows with a NULL customer each stand alone and never enter the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.timeparts import MICROS_PER_HOUR, calendar_parts, to_micros
from txnrisk.session import cut_lineage

HISTORY_FEATURES = [
    "time_since_last_transaction",
    "transactions_past_1hr",
    "timestamp_hour",
    "timestamp_day",
    "timestamp_weekday",
    "prev_timestamp_hour",
    "prev_timestamp_day",
    "prev_timestamp_weekday",
]


def _bucket(us: Column, bucket_us: int) -> Column:
    return F.floor(us / F.lit(bucket_us)).cast("bigint")


def distinct_time_features(times: DataFrame, key: str, lookback_us: int,
                           bucket_us: int, carry: Sequence[str] = ()) -> DataFrame:
    """Velocity and previous distinct time for each distinct (key, _us).

    ``times`` holds one row per distinct (key, _us, _ts) with ``_n``, the number
    of rows at that time. Returns (key, _us, _velocity, _prev_us, _prev_ts)
    where _velocity counts rows in (_us - lookback, _us] minus one, plus the
    ``carry`` columns of each time passed through unchanged.
    """
    if bucket_us < lookback_us:
        raise ValueError("the time bucket must be at least as long as the look-back window")
    t = times.withColumn("_b", _bucket(F.col("_us"), bucket_us))
    real = t.select(key, "_b", "_us", "_ts", F.col("_n").alias("_cnt"), F.lit(True).alias("_real"),
                    *carry)
    blank = [F.lit(None).cast(t.schema[c].dataType).alias(c) for c in carry]
    # Rows near the end of a bucket are also needed by the next bucket's look-back.
    carried = (t.where(F.col("_us") > (F.col("_b") + 1) * F.lit(bucket_us) - F.lit(lookback_us))
               .select(key, (F.col("_b") + 1).alias("_b"), "_us", "_ts",
                       F.col("_n").alias("_cnt"), F.lit(False).alias("_real"), *blank))
    # The last time of the previous non-empty bucket gives the first row its predecessor.
    last_per_bucket = t.groupBy(key, "_b").agg(F.max(F.struct("_us", "_ts")).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    previous = (last_per_bucket
                .withColumn("_prev", F.lag("_last").over(by_bucket))
                .where(F.col("_prev").isNotNull())
                .select(key, "_b", F.col("_prev._us").alias("_us"), F.col("_prev._ts").alias("_ts"),
                        F.lit(0).cast("bigint").alias("_cnt"), F.lit(False).alias("_real"), *blank))
    stacked = real.unionByName(carried).unionByName(previous)
    w = Window.partitionBy(key, "_b").orderBy("_us")
    frame = w.rangeBetween(-(lookback_us - 1), 0)
    return (stacked
            .withColumn("_velocity", F.sum("_cnt").over(frame) - F.lit(1))
            .withColumn("_prev_us", F.lag("_us").over(w))
            .withColumn("_prev_ts", F.lag("_ts").over(w))
            .where("_real")
            .select(key, "_us", "_velocity", "_prev_us", "_prev_ts", *carry))


def add_history_features(rows: DataFrame, key: str = "customer_id", time_col: str = "event_time",
                         tie_cols: Sequence[str] = ("transaction_id",),
                         window_hours: float = 1.0, bucket_hours: float = 6.0) -> DataFrame:
    """Append the eight history features to every row of ``rows``.

    ``time_col`` must be a non-NULL ``timestamp_ntz``. Within a customer, rows
    are ordered by time, then ``tie_cols``. ``time_since_last_transaction`` is
    seconds since the previous row (-1 for the first); ``transactions_past_1hr``
    counts the customer's other rows in (t - window, t], ties and repeats
    included; calendar parts are hour, day of month and weekday (Monday 0) of
    the row and of its predecessor (-1 if none). NULL-key rows stand alone.
    One output row per input row; column order is the input's plus the features.
    """
    out_cols = list(rows.columns)
    lookback_us = int(round(window_hours * MICROS_PER_HOUR))
    bucket_us = int(round(bucket_hours * MICROS_PER_HOUR))
    content = [c for c in out_cols if c not in (key, time_col) and c not in tie_cols]
    base = rows.withColumn("_us", to_micros(F.col(time_col)))

    # Rows and distinct times are written once: several steps below read them, and row numbers stay the same in all.
    keyed = cut_lineage(base.where(F.col(key).isNotNull()).withColumn("_row", F.monotonically_increasing_id()))
    order = F.struct(*tie_cols, *content, "_row")
    times = cut_lineage(keyed.groupBy(key, "_us", F.col(time_col).alias("_ts")).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("_row", order).alias("_first")))
    per_time = distinct_time_features(times, key, lookback_us, bucket_us, carry=["_first"])

    joined = keyed.join(per_time, [key, "_us"])
    own = calendar_parts(F.col(time_col))
    is_first = F.col("_row") == F.col("_first")
    has_prev = F.col("_prev_us").isNotNull()
    prev_parts = calendar_parts(F.col("_prev_ts"), prefix="prev_timestamp_")
    gap = F.when(~is_first, F.lit(0.0)).when(
        has_prev, (F.col("_us") - F.col("_prev_us")).cast("double") / F.lit(1e6)).otherwise(F.lit(-1.0))

    def prev_part(name: str) -> Column:
        own_name = name.replace("prev_", "")
        return (F.when(~is_first, own[own_name])
                .when(has_prev, prev_parts[name]).otherwise(F.lit(-1).cast("bigint")))

    keyed_out = joined.select(
        *[F.col(c) for c in out_cols],
        gap.alias("time_since_last_transaction"),
        F.col("_velocity").cast("double").alias("transactions_past_1hr"),
        *[v.alias(k) for k, v in own.items()],
        *[prev_part(n).alias(n) for n in prev_parts])

    alone = base.where(F.col(key).isNull()).select(
        *[F.col(c) for c in out_cols],
        F.lit(-1.0).alias("time_since_last_transaction"),
        F.lit(0.0).alias("transactions_past_1hr"),
        *[v.alias(k) for k, v in own.items()],
        *[F.lit(-1).cast("bigint").alias(n) for n in prev_parts])
    return keyed_out.unionByName(alone)


def asof_backward(left: DataFrame, right: DataFrame, key: str, payload: Sequence[str],
                  left_time: str = "event_time", right_time: str = "event_time",
                  right_order: str = "transaction_id", prefix: str = "last_",
                  bucket_hours: float = 24.0) -> DataFrame:
    """Give each left row the latest right row of the same key at or before its time.

    Among right rows at the same time the one with the largest ``right_order``
    wins. There is no tolerance; a left row with a NULL key or no match gets
    NULL in every ``prefix`` column, and a NULL payload never falls back to an
    earlier right row. Right rows are first reduced to one per (key, time), the
    left side to its distinct (key, time) probes; the match runs in a window
    partitioned by (key, time bucket) that is seeded with the last right row
    before each bucket, then joins back to the left rows.
    """
    bucket_us = int(round(bucket_hours * MICROS_PER_HOUR))
    fields = [right_order, *payload]
    r = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
         .select(key, to_micros(F.col(right_time)).alias("_us"),
                 F.struct(*[F.col(c) for c in fields]).alias("_hit")))
    r = r.groupBy(key, "_us").agg(F.max_by("_hit", F.col(f"_hit.{right_order}")).alias("_hit"))
    r = r.withColumn("_b", _bucket(F.col("_us"), bucket_us))

    probes = (left.where(F.col(key).isNotNull())
              .select(key, to_micros(F.col(left_time)).alias("_us")).distinct()
              .withColumn("_b", _bucket(F.col("_us"), bucket_us)))

    # Last right row of each bucket, carried to every later probe bucket of the key.
    last_r = r.groupBy(key, "_b").agg(F.max_by(F.struct("_us", "_hit"), F.col("_us")).alias("_carry"))
    buckets = (probes.select(key, "_b").distinct()
               .join(last_r, [key, "_b"], "full"))
    by_bucket = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (buckets.withColumn("_seed", F.last("_carry", ignorenulls=True).over(by_bucket))
             .where(F.col("_seed").isNotNull())
             .select(key, "_b", F.col("_seed._us").alias("_us"), F.col("_seed._hit").alias("_hit"),
                     F.lit(0).alias("_side")))
    stacked = (r.select(key, "_b", "_us", "_hit", F.lit(0).alias("_side"))
               .unionByName(seeds)
               .unionByName(probes.select(key, "_b", "_us", F.lit(None).cast(r.schema["_hit"].dataType)
                                          .alias("_hit"), F.lit(1).alias("_side"))))
    # Right rows sort before probes at the same time, so "at or before" holds.
    w = (Window.partitionBy(key, "_b").orderBy("_us", "_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    matched = (stacked.withColumn("_match", F.last("_hit", ignorenulls=True).over(w))
               .where(F.col("_side") == 1)
               .select(key, "_us", "_match"))
    keyed = (left.where(F.col(key).isNotNull())
             .withColumn("_us", to_micros(F.col(left_time)))
             .join(matched, [key, "_us"], "left"))
    # NULL keys never match; keeping them out of the join avoids one hot NULL partition.
    alone = left.where(F.col(key).isNull()).withColumn("_match", F.lit(None).cast(matched.schema["_match"].dataType))
    return keyed.select(*[F.col(c) for c in left.columns], "_match").unionByName(
        alone.select(*[F.col(c) for c in left.columns], "_match")).select(
        *[F.col(c) for c in left.columns],
        *[F.col(f"_match.{c}").alias(f"{prefix}{c}") for c in fields])
