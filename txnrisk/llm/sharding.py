"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their content, so a shard is a random mix and equal texts
lie side by side. A sample of keys, drawn in proportion to record size, gives splitters that cut the
order into many ranges of about equal size. The sizes of the ranges are then measured in full; a range that came out too large
is sampled again and cut further, down to single records if need be. Neighbouring ranges
together make up a shard, and a boundary between shards falls between records.

Only splitters and range sizes reach the driver: a number fixed by ``RANGES``, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.hashing import uniform
from txnrisk.session import cut_lineage

SHARDS = 16
#: Ranges that the order is cut into, and sampled keys for each.
RANGES = 1024
SAMPLES = 16
#: A range is cut again if it holds more than so many times its share.
OVERFULL = 2


def _range_of(splitters: np.ndarray):
    """Number of the range that holds a key and tie: how many splitters are not above it."""
    keys, ties = splitters["key"].copy(), splitters["tie"].copy()

    @F.pandas_udf("int")
    def place(key: pd.Series, tie: pd.Series) -> pd.Series:
        found = np.searchsorted(keys, key.to_numpy(), "right")
        first = np.searchsorted(keys, key.to_numpy(), "left")
        # Only a very frequent key has splitters of its own; its records are told apart by their tie.
        for at in np.unique(first[found > first]):
            rows = np.flatnonzero((first == at) & (found > first))
            last = np.searchsorted(keys, keys[at], "right")
            found[rows] = at + np.searchsorted(ties[at:last], tie.to_numpy()[rows], "right")
        return pd.Series(found)
    return place


def _splitters(sample: pd.DataFrame, n: int, known: np.ndarray) -> np.ndarray:
    """Quantiles of a sample and the ``known`` splitters, in order.

    A key is cut before its first record, so equal keys stay together, unless it holds several quantiles.
    """
    sample = sample.sort_values(["key", "tie"], ignore_index=True)
    at = np.unique(np.arange(1, n) * len(sample) // n) if len(sample) else []
    chosen = sample.iloc[at]
    ties = chosen["tie"].where(chosen["key"].duplicated() | chosen["key"].isin(known["key"]), np.iinfo(np.int64).min)
    new = np.array(list(zip(chosen["key"], ties, strict=True)), known.dtype)
    return np.unique(np.concatenate([known, new]))


def _cut_ranges(keyed: DataFrame, total: int, ranges: int, samples: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Splitters of the ranges, and the measured ``size`` of each range."""
    share = total / ranges
    splitters = np.zeros(0, [("key", np.int64), ("tie", np.int64)])
    sizes, attempt = pd.DataFrame({"range": [0], "size": [total]}), 0
    while True:
        # Keys are drawn from ranges to cut, each record in proportion to its size; the chance depends on its key alone.
        chance = samples * F.least("size", F.lit(share)) / share
        sample = (keyed.select("key", "tie", "size", _range_of(splitters)("key", "tie").alias("range"))
                  .where(F.col("range").isin(sizes["range"].tolist())
                         & (uniform(f"splitter{attempt}", F.concat_ws(":", "key", "tie")) < chance))
                  .select("key", "tie", "range").toPandas())
        known = splitters
        for place, size in zip(sizes["range"], sizes["size"], strict=True):
            splitters = _splitters(sample[sample["range"] == place], -(-int(size) // max(int(share), 1)), splitters)
        measured = keyed.select("size", _range_of(splitters)("key", "tie").alias("range")).groupBy("range").agg(
            F.sum("size").alias("size"), F.max("size").alias("largest")).orderBy("range").toPandas()
        sizes = measured[measured["size"] > OVERFULL * share + measured["largest"]]
        attempt += 1
        if sizes.empty or len(splitters) == len(known):
            return splitters, measured[["range", "size"]]


def shard_records(records: DataFrame, key: Column, tie: Column, size: Column, shards: int = SHARDS,
                  ranges: int = RANGES, samples: int = SAMPLES) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (a gapless position in it) so that the summed ``size`` of shards is nearly equal.

    ``key`` and ``tie`` are integers that order the records. Records of equal ``key`` share a shard unless they fill a range of their own;
    records of equal ``key`` and ``tie`` can't be told apart and stay in one range. Nulls order first, a null size
    counts as 1 and sizes are at least 1. Input columns named ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    spark, names = records.sparkSession, [c for c in records.columns if c not in ("shard", "slot")]
    lowest = F.lit(np.iinfo(np.int64).min)
    keyed = cut_lineage(records.select(
        F.struct(F.lit(0), *[F.col(f"`{c}`") for c in names]).alias("record"), F.coalesce(key.cast("long"), lowest).alias("key"),
        F.coalesce(tie.cast("long"), lowest).alias("tie"), F.greatest(F.coalesce(size.cast("long"), F.lit(1)), F.lit(1)).alias("size")))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    splitters, sizes = _cut_ranges(keyed, total, ranges, samples)
    sizes["before"] = sizes["size"].cumsum() - sizes["size"]
    starts = spark.createDataFrame(pa.table({"range": pa.array(sizes["range"], pa.int32()),
                                             "before": pa.array(sizes["before"], pa.int64())}))

    def dealt(*columns: str) -> DataFrame:
        in_range = Window.partitionBy("range").orderBy("key", "tie", "size")
        alike = Window.partitionBy("range", "key")
        placed = keyed.select(*columns, "key", "tie", "size", _range_of(splitters)("key", "tie").alias("range"))
        ahead = F.coalesce(F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        placed = placed.withColumns({"ahead": ahead, "row": F.row_number().over(in_range)})
        # Equal keys go where the middle of their stretch lies.
        middle = F.min("ahead").over(alike) + F.sum("size").over(alike) / 2
        placed = placed.withColumn("middle", middle).join(F.broadcast(starts), "range")
        shard = F.least(F.floor((F.col("before") + F.col("middle")) * shards / total), F.lit(shards - 1))
        return placed.select(*columns, "range", "row", shard.cast("int").alias("shard"))

    parts = dealt().groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("shard", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    return dealt("record").join(F.broadcast(offsets), ["shard", "range"]).select(
        *[F.col("record").getField(c).alias(c) for c in names], "shard", (F.col("offset") + F.col("row")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shard_records`` as Parquet, one folder for each shard, in order of slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, source_dir: str, shards: int = SHARDS) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return shard_records(docs, F.col("text_hash"), F.xxhash64("doc_id"), F.col("size"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
