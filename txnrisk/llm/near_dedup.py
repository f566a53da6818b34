"""Near-duplicate documents by a signature-coordinate inverted join.

The set of word shingles of each distinct text gets a MinHash signature of 64 coordinates. Each
coordinate and value names a posting list of documents. Two texts with a similarity of 0.8
agree in at least 34 coordinates (all but one pair in a million), so

* a value that only one document has can never count, and documents with fewer than 34 shared
  values have no partner and drop out;
* of the shared values, a document keeps all but its 33 most frequent ones (prefix filtering):
  two documents with 34 in common still meet in one of the kept lists, while the
  longest lists, which passages common to many documents cause, are skipped.

Documents that meet are counted for agreeing coordinates, and survivors are confirmed on their
full shingle sets. Within a list, every document is first compared with the smallest id only,
which joins groups of copies without all their pairs. Documents that then share a list with another
group are looked up once more, now by their full shingle sets with the same prefix filter: it
is exact there, so it loses no link and leaves few pairs to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators.components import connected_components
from txnrisk.llm.shingles import mix, shingle_set, split_batches, texts_of
from txnrisk.session import cut_lineage

COORDINATES = 64
LEAST_MATCHES = 34
SIMILARITY_PERCENT = 80
_SHINGLES_AT_ONCE = 8192
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of a shingle set under each of the hash functions, as 32-bit integers."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
        part = shingles[start:start + _SHINGLES_AT_ONCE]
        np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 500):
            counts, prints, signatures = [], [], []
            for text in texts_of(batch):
                shingles = shingle_set(text.lower(), size)
                counts.append(len(shingles))
                # Two sums over differently mixed hashes tell sets apart like one 128-bit hash.
                prints.append(f"{mix(shingles).sum():x}.{mix(~shingles).sum():x}" if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(prints, pa.string()),
                 pa.array(signatures, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "print", "signature"])
    return run


def prefix_lists(posted: DataFrame) -> DataFrame:
    """The posting lists ``id``, ``key`` in which every sufficiently similar pair still meets.

    ``posted`` has ``id``, ``key``, ``n`` (keys of ``id``) and ``needed``: how many of them a partner must share.
    Keys of one document alone are skipped, and so are the ``needed - 1`` most frequent ones of each
    document. ``left`` counts the shared keys of ``id`` from this one on, in order of frequency.
    """
    lengths = posted.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    own = Window.partitionBy("id")
    ranked = posted.join(lengths, "key").withColumns({
        "n_shared": F.count(F.lit(1)).over(own),
        "rank": F.row_number().over(own.orderBy("length", "key"))})
    left = F.col("n_shared") - F.col("rank") + 1
    return ranked.withColumn("left", left).where("left >= needed").select("id", "key", "n", "left")


def _coordinates(texts: DataFrame) -> DataFrame:
    """One posting for each coordinate and its value."""
    return texts.select("id", F.posexplode("signature").alias("i", "value")).select(
        "id", ((F.col("i").cast("long") * 2**32) + F.col("value")).alias("key"),
        F.lit(COORDINATES).alias("n"), F.lit(LEAST_MATCHES).alias("needed"))


def _shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One posting for each shingle of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 100):
            sets = [shingle_set(text.lower(), size).view(np.int64) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "keys"])

    sets = docs.mapInArrow(run, "id long, keys array<long>").withColumn("n", F.size("keys"))
    return sets.select("id", "n", F.ceil(F.col("n") * percent / 100).alias("needed"), F.explode("keys").alias("key"))


def _confirm(size: int, percent: int):
    """Keep pairs whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = lru_cache(maxsize=64)(lambda text: shingle_set(text.lower(), size))
        for batch in split_batches(batches, 200):
            keep = []
            for one, other in zip(texts_of(batch, "text_a"), texts_of(batch, "text_b"), strict=True):
                x, y = sets(one), sets(other)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))
    return run


def _links(pairs: DataFrame, texts: DataFrame, full: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that agree in enough coordinates and are similar on their full sets."""
    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"),
                            F.col("signature").alias(f"s_{name}"))

    agree = F.size(F.filter(F.zip_with("s_a", "s_b", lambda x, y: x == y), lambda same: same))
    close = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    pairs = cut_lineage(pairs.join(side("a"), "a").join(side("b"), "b")
                        .where(close & (agree >= LEAST_MATCHES)).select("a", "b"))
    both = (pairs.join(full.toDF("b", "text_b"), "b").join(full.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b"))
    return cut_lineage(both.mapInArrow(_confirm(size, percent), "a long, b long"))


def _group(ids: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``component``: the group of ``id`` so far, or itself."""
    return ids.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))


def _across_groups(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of documents that share a list but no ``component``.

    The largest group of a list needs no pairs within itself, so only the others look for partners. From the
    first key that two documents have in common on, both must have enough keys left for their overlap.
    """
    lists = cut_lineage(lists)
    sizes = lists.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                    F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts")
    mixed = cut_lineage(lists.join(main, "key"))
    others = mixed.where("component != main").select(
        "key", F.col("id").alias("x"), F.col("component").alias("cx"), F.col("n").alias("nx"), F.col("left").alias("lx"))
    enough = (100 + percent) * F.least("left", "lx") >= percent * (F.col("n") + F.col("nx"))
    new = (F.col("cx") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("x") < F.col("id")))
    return mixed.join(others, "key").where(new & enough).select(
        F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of ``shingle_words``-word shingles, A-Z in lower case, have a
    Jaccard similarity of at least ``percent`` percent; a shorter text is one shingle. ``component_id`` is the smallest
    id reachable over links, and that document is kept. Texts that are null or without words
    are linked with nothing. Rows without a ``doc_id`` are linked with nothing either, and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = cut_lineage(docs.mapInArrow(
        _signatures(shingle_words), "doc_id long, n_shingles long, print string, signature array<int>"))
    texts = cut_lineage(sets.where("print is not null and doc_id is not null").groupBy("print").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")))
    lists = cut_lineage(prefix_lists(_coordinates(texts)))

    # Only documents with a possible partner are needed in full; they are picked out once.
    partnered = lists.select(F.col("id").alias("doc_id")).distinct()
    full = cut_lineage(docs.join(partnered, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text")))

    # First round: every document of a list with the smallest id of the list.
    heads = lists.groupBy("key").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("length")).where("length > 1")
    first = lists.join(heads, "key").where("id != a").select("a", F.col("id").alias("b")).distinct()
    links = _links(first, texts, full, shingle_words, percent)
    groups = connected_components(links)

    # Second round: documents that share a list with another group, by their full shingle sets.
    placed = _group(lists, groups)
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = cut_lineage(placed.join(mixed.where("low != high"), "key").select("id", "component").distinct())
    open_texts = full.join(apart.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    second = _across_groups(_group(prefix_lists(_shingles(open_texts, shingle_words, percent)), groups), percent)
    more = _links(second.join(first, ["a", "b"], "left_anti"), texts, full, shingle_words, percent)
    groups = connected_components(links.union(more))

    members = _group(texts.select("id", "print"), groups).select("print", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    return sets.join(members, "print", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Of rows with equal id and text, such as a batch that was delivered twice, one stays; rows without an id count as
    having the same one. ``settings`` are those of ``near_duplicates``.
    """
    copies = near_duplicates(docs, **settings).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    left = docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = cut_lineage(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("doc_id").alias("repeated_id")))
    if repeated.isEmpty():
        return left
    same = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    return left.join(repeated, same, "left_anti").union(
        left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=4)
