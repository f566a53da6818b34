"""Shards of nearly equal size, with frequent keys and very large records."""

import pytest
from pyspark.sql import functions as F

from txnrisk.llm.sharding import shard_records, write_shards


def shards_of(df, **options):
    return shard_records(df, F.col("key"), F.col("id"), F.col("size"), **options)


@pytest.fixture(scope="module")
def records(spark):
    # A third of all records have one key; one record is as large as 500 others; `shard` and `tie` clash with own names.
    return spark.range(6000).select(
        "id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id")).alias("key"),
        F.when(F.col("id") == 11, 5000).otherwise(F.col("id") % 20 + 1).alias("size"), F.lit("old").alias("shard"),
        F.lit(None).cast("string").alias("tie"))


def test_sizes_are_near_equal_and_slots_gapless(records):
    found = shards_of(records, shards=5, ranges=100)
    assert found.columns == ["id", "key", "size", "tie", "shard", "slot"]
    rows = found.collect()
    assert sorted(r.id for r in rows) == list(range(6000))
    share = sum(r["size"] for r in rows) / 5
    for shard in range(5):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - share) <= 5000 + 0.1 * share
    assert sorted(map(tuple, shards_of(records, shards=5, ranges=100).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_small_groups_stay_together(spark):
    df = spark.range(4000).select("id", F.xxhash64(F.floor(F.col("id") / 4)).alias("key"), F.lit(10).alias("size"))
    found = shards_of(df, shards=8, ranges=64)
    assert found.groupBy("key").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = [r["count"] for r in found.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.1 * 500


def test_odd_tables(spark):
    schema = "id long, key long, size long"
    assert shards_of(spark.createDataFrame([], schema)).count() == 0
    odd = spark.createDataFrame([(None, None, None), (1, 1, 0), (1, 1, 0), (2, None, -5)], schema)
    rows = shards_of(odd, shards=3).collect()
    assert len(rows) == 4 and all(0 <= r.shard < 3 for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_written_shards_read_back(spark, records, tmp_path):
    write_shards(shards_of(records, shards=3), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 6000 and back.select("shard").distinct().count() == 3
