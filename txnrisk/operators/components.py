"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) from rows of ``a`` and ``b``.

    Large-star and small-star steps take turns until every node hangs on the smallest one of
    its component. Each step replaces edges by at most as many new ones. Nodes without edges, and
    edges from a node to itself or to null, do not appear.
    """
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select("v", "m").distinct()
        smallest = large.groupBy("v").agg(F.min("m").alias("top"))
        small = large.join(smallest, "v").select(F.explode(F.array(
            F.struct("v", F.col("top").alias("m")), F.struct(F.col("m").alias("v"), F.col("top").alias("m")))
        ).alias("e")).select("e.v", "e.m")
        edges = cut_lineage(small.where("v != m").distinct().toDF("a", "b"))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (edges.union(edges.selectExpr("b", "b").distinct())
                    .toDF("node", "component").distinct())
        state = now
