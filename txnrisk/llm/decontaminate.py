"""Benchmark decontamination: documents that hold test items are found and can be dropped.

Documents are far longer than test items, so whole-text similarity cannot find an item
inside one. The search is by containment instead: each item is represented by the shingles that
attain its minimum under several hash functions, and the share of these that a document has
estimates how much of the item it contains. Documents with enough of them are verified by exact
shingle containment.

Items are partitioned by size: those shorter than a shingle say little inside other text, so they
must be a whole line or sentence of a document, and large sets of items are split into blocks of bounded size. Every block is
broadcast and meets every document; documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.shingles import mix, split_batches, texts_of, window_hashes, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
COORDINATES = 16
LEAST_MATCHES = 4                 # of the 16; an item contained to 80% misses this once in 4 million
BLOCK_SHINGLES = 1_000_000        # of one broadcast block, about 30 MB with its index

MATCHES = "doc_id long, item_id long, item_shingles long, shared_shingles long"


def plain_words(text: str) -> str:
    """SQL for the words of a text column in lower case, letters and digits only, by single spaces."""
    return f"trim(regexp_replace(lower(cast({text} as string)), '[^\\\\p{{L}}\\\\p{{N}}]+', ' '))"


def _marked_words(text: Column) -> Column:
    """Like ``plain_words``, but with a line break behind each line and a vertical tab behind each sentence."""
    sentences = F.regexp_replace(F.lower(text.cast("string")), r"[.!?]+(?=\s|$)", "\v")
    return F.regexp_replace(sentences, r"[^\p{L}\p{N}\n\x0B]+", " ")


def short_units(text: bytes) -> dict[int, np.ndarray]:
    """Whole lines and sentences that are shorter than a shingle, hashed, by their number of words."""
    found: dict[int, set[bytes]] = defaultdict(set)
    for line in text.split(b"\n"):
        for unit in {line, *line.split(b"\v")}:
            words = unit.split(None, SHINGLE_WORDS)
            if len(words) < SHINGLE_WORDS:
                found[len(words)].add(b" ".join(words))
    return {n: np.unique([window_hashes(word_hashes(unit.split()), n)[0] for unit in units])
            for n, units in found.items() if n}


class ItemIndex:
    """Test items with shingles of one length, searchable by signature shingle."""

    def __init__(self, words: int, items: list[tuple[int, np.ndarray]]):
        self.words, self.items = words, items
        seeds = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))
        signature = [s[np.argmin(mix(s[None, :] ^ seeds[:, None]), axis=1)] for _, s in items]
        keys = np.concatenate(signature)
        owners = np.repeat(np.arange(len(items)), COORDINATES)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]

    def search(self, shingles: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
        """Id, size and shared shingles of each item contained in a sorted shingle set."""
        start, end = (np.searchsorted(self.keys, shingles, side) for side in ("left", "right"))
        hit = np.flatnonzero(end > start)
        if not len(hit):
            return
        met = np.concatenate([self.owners[start[i]:end[i]] for i in hit])
        for owner in np.flatnonzero(np.bincount(met, minlength=0) >= LEAST_MATCHES):
            item_id, wanted = self.items[owner]
            shared = len(np.intersect1d(wanted, shingles, assume_unique=True))
            if shared >= least * len(wanted):
                yield item_id, len(wanted), shared


def _index_blocks(items: DataFrame) -> Iterator[list[ItemIndex]]:
    """Indexes over blocks of items, each of bounded size, partitioned by shingle length."""
    block: dict[int, list] = defaultdict(list)
    held = 0
    rows = items.selectExpr("cast(item_id as long) item_id", f"{plain_words('text')} words")
    for item_id, words in rows.where("words != ''").distinct().toLocalIterator():
        hashes = word_hashes(words.encode().split())
        size = min(SHINGLE_WORDS, len(hashes))
        shingles = np.unique(window_hashes(hashes, size))
        if held and held + len(shingles) > BLOCK_SHINGLES:
            yield [ItemIndex(*part) for part in block.items()]
            block, held = defaultdict(list), 0
        block[size].append((item_id, shingles))
        held += len(shingles) + COORDINATES
    if held:
        yield [ItemIndex(*part) for part in block.items()]


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``item_shingles`` and ``shared_shingles`` of each item found in a document.

    Texts are compared by their lower-case letters and digits. ``items`` has ``item_id`` and ``text``; items
    without words match nothing, equal rows count once. Documents without text hold no item. Repeated
    documents are each reported.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), _marked_words(F.col("text")).alias("text"))
    found = [_search(texts, spark.sparkContext.broadcast(block), containment)
             for block in _index_blocks(items)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], MATCHES)


def _search(texts: DataFrame, block, containment: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 500):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                hashes = word_hashes(text.split())
                units = short_units(text) if any(index.words < SHINGLE_WORDS for index in block.value) else {}
                for index in block.value:
                    shingles = (np.unique(window_hashes(hashes, SHINGLE_WORDS)) if index.words == SHINGLE_WORDS
                                else units.get(index.words, hashes[:0]))
                    rows += [(doc_id, *match) for match in index.search(shingles, containment)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "item_id", "item_shingles", "shared_shingles"])

    return texts.mapInArrow(run, MATCHES)


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no test item. Documents without an id are kept."""
    return docs.join(find_items(docs, items, containment).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found inside a document, with how much of it is there."""
    found = find_items(spark.read.parquet(f"{source_dir}/documents.parquet"),
                       spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
