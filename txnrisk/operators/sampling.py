"""Exact, repeatable splits, samples and folds.

Rows are put in a pseudo-random order by hashing a seed with the row key
(``keyed_order``), which depends only on the data, never on partitioning.
Exact quotas come from running totals in that order (``running_total``), so no
step numbers all rows in one task. Identical rows are first collapsed into one
row with a copy count: however many copies a row has, it is one row until the
end, where it is expanded back, and a quota boundary may fall inside its copies.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.hashing import hash32
from txnrisk.operators.ordering import collapse_copies, expand_copies, hash_bucket, running_total
from txnrisk.session import cut_lineage

COPIES = "_copies"


def _ordered(rows: DataFrame, key: str, seed: int, salt: str, strata: Sequence[str]) -> DataFrame:
    collapsed = collapse_copies(rows, COPIES)
    h = hash32(f"{salt}{seed}", F.col(key))
    content = F.xxhash64(*[F.col(c) for c in rows.columns])
    return running_total(collapsed, [h, F.col(key).cast("string"), content], hash_bucket(h),
                         strata=strata, weight=F.col(COPIES), out="_before")


def _overlap(start: Column, count: Column, lo: Column, hi: Column) -> Column:
    """Size of [start, start + count) intersected with [lo, hi)."""
    size = F.least(start + count, hi) - F.greatest(start, lo)
    return F.when(size > 0, size).otherwise(F.lit(0)).cast("bigint")


def _expand_parts(df: DataFrame, parts: list[tuple[str, Column]], out: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(v).alias(out), n.alias("_n")) for v, n in parts])
    exploded = df.select(*[c for c in df.columns if not c.startswith("_")], F.inline(cells))
    return expand_copies(exploded, "_n")


def largest_remainder_quotas(class_counts: dict, total_quota: int) -> dict:
    """Split ``total_quota`` over classes in proportion to their counts (largest remainder).

    Leftover units go to the largest fractional remainders, the larger class first on ties.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    base = {c: (total_quota * k) // n for c, k in class_counts.items()}
    left = total_quota - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((total_quota * class_counts[c]) % n), -class_counts[c]))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(rows: DataFrame, label: str = "is_fraud", key: str = "transaction_id",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test'): ceil(share * n) test rows, class shares kept exactly.

    The first rows of each class in pseudo-random order are test rows. Counts by class and range of the order, a bounded
    number, tell in which range a class's last test row lies. Only the rows of that range are put in order; all others
    are dealt out where they are.
    """
    bucket = hash_bucket(hash32(f"split{seed}", F.col(key)))
    held = rows.groupBy(label, bucket.alias("_range")).agg(F.count(F.lit(1)).alias("n")).orderBy("_range").collect()
    counts = Counter()
    for r in held:
        counts[r[label]] += r["n"]
    edges = []
    for value, left in largest_remainder_quotas(counts, math.ceil(test_share * sum(counts.values()))).items():
        for r in held:
            if r[label] == value:
                edge = r["_range"]
                if left <= r["n"]:
                    break
                left -= r["n"]
        edges.append((value, edge, left))
    edges = F.broadcast(rows.sparkSession.createDataFrame(
        edges, f"{label} {rows.schema[label].dataType.simpleString()}, _edge int, _quota bigint"))
    placed = rows.withColumn("_range", bucket).join(edges, label)
    at_edge = cut_lineage(placed.where("_range = _edge").select(*rows.columns))
    ranked = _ordered(at_edge, key, seed, "split", [label]).join(edges, label)
    test = _overlap(F.col("_before"), F.col(COPIES), F.lit(0), F.col("_quota"))
    ordered = _expand_parts(ranked, [("test", test), ("train", F.col(COPIES) - test)], "split")
    others = placed.where("_range <> _edge").withColumn("split", F.when(F.col("_range") < F.col("_edge"), "test").otherwise("train"))
    return ordered.unionByName(others.select(*ordered.columns))


def random_split(rows: DataFrame, key: str = "transaction_id", test_share: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Add ``split`` with exactly ceil(share * n) test rows, without strata."""
    n = rows.count()
    quota = math.ceil(test_share * n)
    ranked = _ordered(rows, key, seed, "random", [])
    test = _overlap(F.col("_before"), F.col(COPIES), F.lit(0), F.lit(quota))
    return _expand_parts(ranked, [("test", test), ("train", F.col(COPIES) - test)], "split")


def exact_sample(rows: DataFrame, key: str = "transaction_id", rate: float = 0.05, seed: int = 42,
                 first_share: float = 0.7) -> DataFrame:
    """Exactly floor(n * rate) rows without replacement, in groups 'a' (floor(0.7 k)) and 'b'."""
    n = rows.count()
    k = math.floor(n * rate)
    a = math.floor(first_share * k)
    ranked = _ordered(rows, key, seed, "sample", [])
    in_a = _overlap(F.col("_before"), F.col(COPIES), F.lit(0), F.lit(a))
    in_b = _overlap(F.col("_before"), F.col(COPIES), F.lit(a), F.lit(k))
    return _expand_parts(ranked, [("a", in_a), ("b", in_b)], "sample_group")


def stratified_folds(rows: DataFrame, label: str = "is_fraud", key: str = "transaction_id",
                     folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0..folds-1): per class and in total, fold sizes differ by at most one.

    Classes are laid end to end in one pseudo-random sequence and positions are
    dealt round-robin, so each class is a contiguous run of the deal.
    """
    counts = sorted(((r[label], r["n"]) for r in
                     rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()),
                    key=lambda t: (t[0] is None, t[0]))
    offsets, run = [], 0
    for cls, cnt in counts:
        offsets.append((cls, run))
        run += cnt
    spark = rows.sparkSession
    off_df = spark.createDataFrame(offsets, f"{label} {rows.schema[label].dataType.simpleString()}, _off bigint")
    ranked = _ordered(rows, key, seed, "fold", [label]).join(F.broadcast(off_df), label)
    start = F.col("_off") + F.col("_before")
    c = F.col(COPIES)
    parts = []
    for f in range(folds):
        shift = F.pmod(F.lit(f) - start, F.lit(folds))
        parts.append((f, (F.floor(c / folds) + F.when(shift < F.pmod(c, F.lit(folds)), 1).otherwise(0))
                      .cast("bigint")))
    cells = F.array(*[F.struct(F.lit(v).alias("fold"), n.alias("_n")) for v, n in parts])
    exploded = ranked.select(*[x for x in ranked.columns if not x.startswith("_")], F.inline(cells))
    return expand_copies(exploded, "_n")
