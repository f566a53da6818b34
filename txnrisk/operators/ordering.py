"""Global order without a single-task window.

A window with no partition (or partitioned by a two-valued label) sorts the
whole table in one task. ``running_total`` instead splits the order into
buckets that are non-decreasing in it, numbers rows inside each bucket with a
partitioned window, and adds per-bucket offsets taken from a small table of
bucket totals. That table has one row per (stratum, bucket), so its size is
bounded by the caller's bucket count and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.hashing import hash32
from txnrisk.session import cut_lineage

DEFAULT_BUCKETS = 4096


def hash_bucket(h: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Order-preserving bucket of a 32-bit hash value."""
    return F.floor(h * F.lit(buckets) / F.lit(4294967296)).cast("int")


def unit_bucket(x: Column, buckets: int = DEFAULT_BUCKETS, descending: bool = False) -> Column:
    """Order-preserving bucket of a value in [0, 1] (values outside are clamped)."""
    b = F.floor(x * F.lit(buckets)).cast("int")
    b = F.when(b < 0, F.lit(0)).when(b > buckets, F.lit(buckets)).otherwise(b)
    return F.lit(buckets) - b if descending else b


def range_buckets(df: DataFrame, order: Sequence[Column | str], out: str = "_range") -> DataFrame:
    """Add ``out``: the number of the row's range in ``order``, NULL first.

    Spark samples the cut points, so ranges are of similar size however the values are
    spread. The table is written once, which fixes the ranges for every later use.
    """
    return cut_lineage(df.repartitionByRange(*order).withColumn(out, F.spark_partition_id()))


def running_totals(df: DataFrame, order: Sequence[Column], bucket: Column, weights: dict[str, Column],
                   strata: Sequence[str] = (), keep_bucket: bool = False) -> DataFrame:
    """Add a column for each of ``weights``: its sum over the rows strictly before each row in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within each stratum and take a bounded number of values.
    All sums come from one exchange and one window. Rows tied in ``order`` are counted in an arbitrary but
    complete order. With ``keep_bucket`` the bucket stays as ``_bk``, so a later step by the same buckets
    needs no further exchange.
    """
    in_bucket = Window.partitionBy(*strata, "_bk")
    before = in_bucket.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = df.withColumn("_bk", bucket).withColumns({f"_wt_{out}": w.cast("bigint") for out, w in weights.items()})
    d = d.withColumns({f"_in_{out}": F.coalesce(F.sum(f"_wt_{out}").over(before), F.lit(0)) for out in weights})
    # Bucket totals come from the windowed rows, so the input is shuffled once and both branches reuse that exchange.
    totals = d.groupBy(*strata, "_bk").agg(*[F.max(F.col(f"_in_{out}") + F.col(f"_wt_{out}")).alias(f"_off_{out}") for out in weights])
    earlier = Window.partitionBy(*strata).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*strata, "_bk", *[F.coalesce(F.sum(f"_off_{out}").over(earlier), F.lit(0)).alias(f"_off_{out}")
                                              for out in weights])
    out = d.join(F.broadcast(offsets), [*strata, "_bk"]).withColumns({
        name: F.col(f"_off_{name}") + F.col(f"_in_{name}") for name in weights})
    out = out.drop(*[f"_{part}_{name}" for part in ("wt", "in", "off") for name in weights])
    return out if keep_bucket else out.drop("_bk")


def running_total(df: DataFrame, order: Sequence[Column], bucket: Column,
                  strata: Sequence[str] = (), weight: Column | None = None,
                  out: str = "_before") -> DataFrame:
    """``running_totals`` of one weight, by default the number of rows."""
    return running_totals(df, order, bucket, {out: F.lit(1) if weight is None else weight}, strata)


def collapse_copies(df: DataFrame, count_col: str = "_copies") -> DataFrame:
    """One row per distinct row with its number of copies (a partial aggregate)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Inverse of ``collapse_copies``: repeat each row ``count_col`` times, then drop it."""
    return (df.where(F.col(count_col) > 0)
            .withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))))
            .drop("_rep", count_col))


def keyed_order(df: DataFrame, key: str, seed: int, salt: str) -> list[Column]:
    """A pseudo-random but repeatable order of rows: hash of the key, then key, then content."""
    content = F.xxhash64(*[F.col(c) for c in df.columns if not c.startswith("_")])
    return [hash32(f"{salt}{seed}", F.col(key)), F.col(key), content]
