"""Mixing sources to target weights by Sainte-Laguë apportionment.

The corpus is thought of as blocks of equally many words. Blocks are allotted to sources
by highest quotients of their targets (odd divisors), and the blocks of a source
to its shards in the same way, which gives every shard an integer quota. Within a shard the
documents stand in a seeded order and fill the quota one after the other. Documents are taken whole:
one that is longer than what is left is passed over, and shorter ones behind it fill the
gap. A quota larger than the shard goes through it again. The result depends on the rows and the seed
only, never on their layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.shingles import WORD_PATTERN, as_struct, from_struct
from txnrisk.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_DOCS = 1000
#: How often a shard is searched for documents that fit into the rest of its quota.
FILL_ROUNDS = 4


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn. The targets share the sum of
    all sizes by weight, but stop at ``max_repeats`` times a source's size; what is
    left over goes to the others by weight. There is one row per source, so the running
    sums over all of them are small.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sources.withColumn("rank", rank).withColumns({
        "weight": F.element_at(cycle, (F.col("rank") - 1) % len(weights) + 1),
        "most": F.col("source_size") * max_repeats})
    tightest = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before, onward = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(
        0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything)
                                     - F.coalesce(F.sum("most").over(before), F.lit(0)))
                           / F.sum("weight").over(onward))
    rows = rows.withColumn("full", F.col("most") <= F.col("weight") * F.col("level"))
    first_open = F.min_by(F.when(~F.col("full"), F.col("level")),
                          F.when(~F.col("full"), F.col("most") / F.col("weight"))).over(everything)
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("most").cast("double"))
                       .otherwise(F.col("weight") * first_open).alias("target"))


def apportion(parts: DataFrame, group: str | None, part: str, claim: str, seats: Column,
              out: str = "quota") -> DataFrame:
    """Add ``out``: the seats of each part among ``seats`` in its group, by highest quotients.

    The s-th seat of a part has the quotient ``claim / (2s - 1)``. Seats that a part must get in any
    outcome are granted outright; only those near its fair share are ranked, a few per part.
    """
    whole = Window.partitionBy(group) if group else Window.partitionBy()
    fair = parts.withColumns({"_seats": seats.cast("long"), "_all": F.sum(claim).over(whole),
                              "_n": F.count(F.lit(1)).over(whole)})
    share = F.when(F.col("_all") > 0, F.col(claim) / F.col("_all")).otherwise(0.0)
    slack = share * F.col("_n") / 2 + 1
    fair = fair.withColumns({
        "_sure": F.greatest(F.floor(share * F.col("_seats") - slack), F.lit(0)).cast("long"),
        "_most": F.ceil(share * F.col("_seats") + slack).cast("long")})
    fair = fair.withColumn("_open", F.col("_seats") - F.sum("_sure").over(whole))
    tried = fair.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most") + 1)))
    best = whole.orderBy((F.col(claim) / (2 * F.col("_seat") - 1)).desc(), F.col(part).asc_nulls_last())
    won = (F.row_number().over(best) <= F.col("_open")) & (F.col(claim) > 0)
    tried = tried.withColumn("_won", won.cast("long"))
    return tried.groupBy(*parts.columns).agg((F.max("_sure") + F.sum("_won")).alias(out))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17,
             max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to ``doc_id`` and ``source``.

    ``taken`` counts the words that the mix takes of a document: its size, up to ``max_repeats``
    times, or 0. Null texts and texts without words have size 0
    and nothing is taken of them. A null source is a source of its own. Rows equal in
    all columns are separate documents with places next to each other.
    """
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)),
                                       F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(sources.drop("n_docs"), weights, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    quotas = apportion(targets, None, "source", "target", blocks, "blocks")
    same = sources.source.eqNullSafe(quotas.source)
    quotas = cut_lineage(quotas.join(sources, same).select(
        quotas["*"], F.ceil(F.col("n_docs") / SHARD_DOCS).alias("n_shards"),
        F.xxhash64(F.to_json(F.struct(quotas.source))).alias("source_key")))
    placed = sized.join(quotas, sized.source.eqNullSafe(quotas.source)).select(
        sized["*"], "source_key", "source_size", "target", "blocks",
        F.xxhash64("doc_id", F.lit(seed)).alias("order"), "n_shards")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(~seed)), F.col("n_shards")))
    shards = placed.groupBy("source_key", "shard", "blocks").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, "source_key", "shard", "shard_size", F.col("blocks")).drop("blocks")
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    passes = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    drawn = placed.join(shards, ["source_key", "shard"]).withColumn("passes", passes).withColumns({
        "left": words - F.col("passes") * F.col("shard_size"), "more": F.lit(0)})
    in_order = Window.partitionBy("source_key", "shard").orderBy("order", "doc_id", "size")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    in_all = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for _ in range(FILL_ROUNDS):
        fitting = F.when((F.col("more") == 0) & (F.col("size") <= F.col("left")), F.col("size"))
        drawn = drawn.withColumn("fitting", fitting).withColumn("reached", F.sum("fitting").over(so_far))
        new = F.col("fitting").isNotNull() & (F.col("reached") <= F.col("left"))
        drawn = drawn.withColumn("new", new.cast("int")).withColumns({
            "more": F.col("more") + F.col("new"), "left": F.col("left") - F.sum(F.col("new") * F.col("size")).over(in_all)})
    return drawn.select("doc_id", "source", "size", "source_size", "target",
                        ((F.col("passes") + F.col("more")) * F.col("size")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: ``docs`` once for each pass that the mix makes over them.

    ``pass`` numbers the passes. Documents that the mix does not take are absent. ``settings`` are those of
    ``mix_plan``.
    """
    plan = (mix_plan(docs, **settings).where("taken > 0").groupBy(F.col("doc_id").alias("id"), "size")
            .agg(F.max("taken").alias("taken")))
    words = F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)).cast("long")
    sized = docs.select(as_struct(docs), "doc_id", words.alias("words"))
    passes = sized.join(plan, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("words") == F.col("size"))).withColumn(
        "pass", F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))))
    return from_struct(passes, docs.columns, **{"pass": F.col("pass")})


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", "taken")
