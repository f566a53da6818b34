"""Vocabularies, integer codes, standard scaling and one-hot encoding.

The long-form operators here state exactly what the fitted model features are
(slot by slot); ``txnrisk.operators.features`` builds the equivalent MLlib
pipeline used for training and scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordering import range_buckets, running_total

NUMERIC_FEATURES = ["amount", "time_since_last_transaction", "prev_timestamp_hour",
                    "prev_timestamp_day", "prev_timestamp_weekday"]
CATEGORICAL_FEATURES = ["payment_method", "device_id"]


def sorted_vocabulary(df: DataFrame, col: str, null_last: bool = False) -> DataFrame:
    """(value, code): distinct non-NULL values coded 0..k-1 in code-point order.

    With ``null_last`` a NULL entry is added with code k when the column has
    NULLs. Distinct values are numbered by ranges of similar size, so a large vocabulary is
    not sorted in one task, even if all its values begin alike.
    """
    values = df.select(F.col(col).alias("value")).distinct()
    known = range_buckets(values.where(F.col("value").isNotNull()), ["value"])
    coded = running_total(known, [F.col("value")], F.col("_range"), out="code")
    coded = coded.select("value", F.col("code").cast("int").alias("code"))
    if not null_last:
        return coded
    size = coded.agg(F.count(F.lit(1)).cast("int").alias("code"))
    has_null = values.where(F.col("value").isNull()).limit(1)
    null_row = has_null.crossJoin(size).select("value", "code")
    return coded.unionByName(null_row)


def category_codes(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Rows of ``df`` with ``<col>_code`` per column: its vocabulary code, -1 for NULL.

    Vocabulary tables are joined without a broadcast hint; adaptive execution
    broadcasts them when their measured size is small.
    """
    out = df.select(*keep, *cols)
    for c in cols:
        vocab = sorted_vocabulary(df, c).withColumnsRenamed({"value": c, "code": f"{c}_code"})
        out = out.join(vocab, c, "left")
    return out.select(*keep, *[F.coalesce(F.col(f"{c}_code"), F.lit(-1)).alias(f"{c}_code") for c in cols])


def fit_scaling(fit_rows: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column over its non-NULL values.

    One aggregate; only two numbers per column reach the driver.
    """
    row = fit_rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def scaled(col: str, mean: float | None, std: float | None):
    """(x - mean) / std, or (x - mean) when std is 0; NULL stays NULL."""
    x = F.col(col).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    centred = x - F.lit(float(mean))
    if std is None or std == 0:
        return centred
    return centred / F.lit(float(std))


def apply_scaling(rows: DataFrame, stats: dict[str, tuple[float, float]],
                  keep: Sequence[str] = ("transaction_id",)) -> DataFrame:
    return rows.select(*keep, *[scaled(c, m, s).alias(c) for c, (m, s) in stats.items()])


def one_hot_long(rows: DataFrame, vocabularies: dict[str, DataFrame],
                 key: str = "transaction_id") -> DataFrame:
    """One row per input row and column: (key, column_name, value, slot or NULL if unseen)."""
    parts = []
    for c, vocab in vocabularies.items():
        v = vocab.select(F.col("value").alias("_value"), F.col("code").alias("slot"))
        r = rows.select(key, F.lit(c).alias("column_name"), F.col(c).alias("value"))
        parts.append(r.join(v, r["value"].eqNullSafe(v["_value"]), "left")
                     .select(key, "column_name", "value", "slot"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_slots(vocabularies: dict[str, DataFrame], numerics: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """(slot, name): num__<col> for the numerics, then cat__<col>_<value> per vocabulary entry."""
    spark = next(iter(vocabularies.values())).sparkSession
    nums = spark.createDataFrame([(i, f"num__{c}") for i, c in enumerate(numerics)], "slot int, name string")
    out, offset = nums, len(numerics)
    for c, vocab in vocabularies.items():
        size = vocab.count()
        out = out.unionByName(vocab.select(
            (F.col("code") + F.lit(offset)).cast("int").alias("slot"),
            F.concat(F.lit(f"cat__{c}_"), F.coalesce(F.col("value"), F.lit(""))).alias("name")))
        offset += size
    return out
