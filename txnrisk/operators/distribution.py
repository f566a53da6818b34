"""Distribution reports over scores: histogram, kernel density, 2-D counts, weekday means.

Each report reduces rows to a small table first (bins or distinct values with
counts) and computes on that, so the work per task stays bounded however many
rows share a value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _capped_bin(x, lo, hi, bins: int):
    raw = F.floor((x - lo) * F.lit(float(bins)) / (hi - lo)).cast("int")
    raw = F.when(hi == lo, F.lit(0)).otherwise(raw)
    return F.when(raw >= bins, F.lit(bins - 1)).when(raw < 0, F.lit(0)).otherwise(raw)


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins between min and max (last bin closed), all bins listed, with counts."""
    vals = df.where(F.col(col).isNotNull() & ~F.isnan(col)).select(F.col(col).alias("_x"))
    rng = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    rng = rng.where(F.col("_n") > 0)
    counts = (vals.crossJoin(F.broadcast(rng))
              .groupBy(_capped_bin(F.col("_x"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("rows")))
    grid = df.sparkSession.range(0, bins).select(F.col("id").cast("int").alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    frame = grid.crossJoin(F.broadcast(rng)).select(
        "bin", (F.col("_lo") + F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1) * w).alias("upper"))
    return (frame.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def _density_on(weighted: DataFrame, stats: DataFrame, points: int) -> DataFrame:
    """Gaussian KDE on ``points`` grid points from (value, weight) rows and (lo, hi, n, h)."""
    grid = (weighted.sparkSession.range(0, points).select(F.col("id").cast("int").alias("point"))
            .crossJoin(F.broadcast(stats))
            .withColumn("x", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1.0))
            .withColumn("x", F.when(F.col("point") == points - 1, F.col("_hi")).otherwise(F.col("x"))))
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (weighted.crossJoin(F.broadcast(grid.select("point", "x", "_n", "_h")))
            .groupBy("point", "x")
            .agg((F.sum(F.col("_w") * kernel) / (F.first("_n") * F.first("_h"))).alias("density")))


def _density_stats(vals: DataFrame) -> DataFrame:
    stats = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n"),
                     F.stddev_samp("_x").alias("_s"))
    return (stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
            .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Exact Gaussian KDE with bandwidth s * n^(-1/5) on an even grid from min to max.

    Values are collapsed to (distinct value, count) first; the grid is a
    broadcast table of ``points`` rows.
    """
    vals = df.where(F.col(col).isNotNull() & ~F.isnan(col)).select(F.col(col).alias("_x"))
    stats = _density_stats(vals)
    weighted = vals.groupBy(F.col("_x").alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    return _density_on(weighted, stats, points)


def binned_kernel_density(df: DataFrame, col: str, points: int = 200, bins: int = 4096) -> DataFrame:
    """KDE from values pre-binned into ``bins`` equal bins (bin centres carry the counts).

    The error per grid point is at most about the kernel's slope times half a
    bin width, far below 1% of the peak for a few thousand bins.
    """
    vals = df.where(F.col(col).isNotNull() & ~F.isnan(col)).select(F.col(col).alias("_x"))
    stats = _density_stats(vals)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    b = _capped_bin(F.col("_x"), F.col("_lo"), F.col("_hi"), bins)
    weighted = (vals.crossJoin(F.broadcast(stats))
                .groupBy((F.col("_lo") + (b + 0.5) * width).alias("_v"))
                .agg(F.count(F.lit(1)).alias("_w")))
    return _density_on(weighted, stats, points)


def amount_vs_score(labelled: DataFrame, bins: int = 20) -> DataFrame:
    """Counts per predicted flag, amount bin (min to max) and score bin (floor(20 p), capped)."""
    rows = labelled.where(F.col("amount").isNotNull())
    rng = rows.agg(F.min("amount").alias("_lo"), F.max("amount").alias("_hi"))
    score_bin = F.floor(F.col("fraud_probability") * bins).cast("int")
    score_bin = F.when(score_bin > bins - 1, F.lit(bins - 1)).otherwise(score_bin)
    return (rows.crossJoin(F.broadcast(rng))
            .groupBy("predicted_fraud",
                     _capped_bin(F.col("amount"), F.col("_lo"), F.col("_hi"), bins).alias("amount_bin"),
                     score_bin.alias("score_bin"))
            .agg(F.count(F.lit(1)).alias("rows")))


def mean_by_weekday(labelled: DataFrame, z: float = 1.96) -> DataFrame:
    """Mean score per weekday (Monday 0) with a normal confidence interval."""
    rows = labelled.where(F.col("event_time").isNotNull())
    agg = rows.groupBy(F.weekday("event_time").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("fraud_probability").alias("mean_score"),
        F.stddev_samp("fraud_probability").alias("std_score"))
    half = F.lit(z) * F.col("std_score") / F.sqrt(F.col("rows").cast("double"))
    return agg.select("weekday", "rows", "mean_score", "std_score",
                      (F.col("mean_score") - half).alias("ci_low"),
                      (F.col("mean_score") + half).alias("ci_high"))
