"""The model's feature vector, with its vocabulary kept as a distributed table.

Slots: the scaled numerics (a missing value becomes 0, the mean), then one indicator per sorted
value of each categorical column. A NULL category is a value of its own, sorted last; a value unseen
in fitting sets no indicator. Slot numbers are joined to the rows from the table of slots, so however many devices
there are, only the number of slots reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.encoding import (CATEGORICAL_FEATURES, NUMERIC_FEATURES, fit_scaling, scaled,
                                        sorted_vocabulary)
from txnrisk.session import cut_lineage, new_table_path


class Encoding(NamedTuple):
    """Fitted preprocessing: ``slots`` has slot, column_name, value and name of every feature."""

    stats: dict[str, tuple[float | None, float | None]]
    categorical: list[str]
    slots: DataFrame
    width: int


def fit_encoding(train: DataFrame, path: str, numerics: Sequence[str] = NUMERIC_FEATURES,
                 categorical: Sequence[str] = CATEGORICAL_FEATURES) -> Encoding:
    """Fit scaling and vocabularies on ``train`` only and save them to the new folder ``path``."""
    spark = train.sparkSession
    stats = fit_scaling(train, numerics)
    text = F.lit(None).cast("string")
    parts = [spark.createDataFrame([(i, c) for i, c in enumerate(numerics)], "slot int, column_name string").select(
        "slot", "column_name", text.alias("value"), F.concat(F.lit("num__"), "column_name").alias("name"))]
    offset = len(stats)
    for c in categorical:
        known = cut_lineage(sorted_vocabulary(train, c, null_last=True))
        parts.append(known.select((F.col("code") + offset).cast("int").alias("slot"), F.lit(c).alias("column_name"), "value",
                                  F.concat(F.lit(f"cat__{c}_"), F.coalesce("value", F.lit(""))).alias("name")))
        offset += known.count()
    slots = reduce(DataFrame.unionByName, parts)
    return save_encoding(Encoding(stats, list(categorical), slots, offset), path)


def save_encoding(encoding: Encoding, path: str) -> Encoding:
    """Save to the new folder ``path`` and load from there."""
    spark = encoding.slots.sparkSession
    encoding.slots.write.parquet(f"{path}/slots")
    columns = [(i, c, *encoding.stats.get(c, (None, None)), c in encoding.stats)
               for i, c in enumerate([*encoding.stats, *encoding.categorical])]
    spark.createDataFrame(columns, "place int, column_name string, mean double, std double, numeric boolean").coalesce(
        1).write.parquet(f"{path}/columns")
    return load_encoding(spark, path)


def load_encoding(spark: SparkSession, path: str) -> Encoding:
    columns = spark.read.parquet(f"{path}/columns").orderBy("place").collect()
    slots = spark.read.parquet(f"{path}/slots")
    return Encoding({r.column_name: (r.mean, r.std) for r in columns if r.numeric},
                    [r.column_name for r in columns if not r.numeric], slots, slots.count())


def sparse_vector(encoding: Encoding, numbers: Column, slots: Column, weights: Column) -> Column:
    """A feature vector as the struct that Parquet stores for it: all numerics, then ``slots`` in order with ``weights``."""
    return F.struct(
        F.lit(0).cast("byte").alias("type"), F.lit(encoding.width).alias("size"),
        F.concat(F.array(*[F.lit(i) for i in range(len(encoding.stats))]), slots).alias("indices"),
        F.concat(numbers, weights).alias("values"))


def numbers_and_slots(encoding: Encoding, features: str = "features") -> tuple[Column, Column]:
    """The scaled numerics of a vector made by ``encode``, and the slots of its categories."""
    vector, n = F.unwrap_udt(features), len(encoding.stats)
    rest = F.size(vector["indices"]) - n
    return F.slice(vector["values"], 1, n), F.slice(vector["indices"], F.lit(n + 1), rest)


def numbers_and_codes(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """Encoded ``rows`` with ``numbers`` and, for each category in order, the slot of its value or NULL in ``codes``.

    ``label`` and ``transaction_id`` are kept, and nothing else.
    """
    ranges = {r.column_name: (r["first"], r["last"]) for r in encoding.slots.groupBy("column_name").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")).collect()}
    numbers, slots = numbers_and_slots(encoding)

    def code(category: str) -> Column:
        return F.get(F.filter(slots, lambda s: s.between(*ranges[category])), F.lit(0))

    codes = [code(c) for c in encoding.categorical]
    kept = [c for c in ("transaction_id", "label") if c in rows.columns]
    return rows.select(*kept, numbers.alias("numbers"), F.array(*codes).cast("array<int>").alias("codes"))


def encode(rows: DataFrame, encoding: Encoding, path: str | None = None) -> DataFrame:
    """``rows`` with the vector ``features``, written once to ``path`` or a new folder.

    The vector is built as the struct that Parquet stores for it and read back as a vector.
    """
    out = rows.drop("features")
    names = out.columns
    for i, c in enumerate(encoding.categorical):
        known = encoding.slots.where(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("slot").alias(f"_slot{i}"))
        out = out.join(known, out[c].eqNullSafe(known["_value"]), "left").drop("_value")
    numbers = [F.coalesce(scaled(c, *stats), F.lit(0.0)) for c, stats in encoding.stats.items()]
    found = F.array_compact(F.array(*[F.col(f"_slot{i}") for i in range(len(encoding.categorical))]).cast("array<int>"))
    vector = sparse_vector(encoding, F.array(*numbers), found, F.transform(found, lambda _: F.lit(1.0)))
    path = path or new_table_path(out.sparkSession)
    out.select(*names, vector.alias("features")).write.parquet(path)
    return read_encoded(out.sparkSession, path)


def read_encoded(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``encode``."""
    fields = [T.StructField(f.name, VectorUDT()) if f.name == "features" else f
              for f in spark.read.parquet(path).schema.fields]
    return spark.read.schema(T.StructType(fields)).parquet(path)
