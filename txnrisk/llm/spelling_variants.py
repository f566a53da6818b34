"""Spelling variants: words that differ by one letter, found with a bit-sliced position index.

The index of a set of words has one bitset for each position and letter, with a bit for every word that has this letter
there. A recurrence over the letters of a word keeps three bitsets at once: words that agree so far,
words that agree but for one replaced letter, and words that agree but for one letter more, which
read the index one position further on. Each step handles 64 words in one machine word.

Two words that differ by one letter share the first or the last half of their letters. Words are dealt out by these
halves, so each task indexes small blocks only, and a very common half is split into tiles that are
compared tile by tile.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.shingles import texts_of
from txnrisk.session import cut_lineage

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A variant belongs to a near word that is at least so many times as frequent.
DOMINANCE = 10
TILE = 16_384
_WORDS_AT_ONCE = 300_000
_BLOCK = 2_048
_BITS_AT_ONCE = 1 << 19


def _counted_words(every: int, least_letters: int):
    """Partial counts of the words of whole texts, added up within a task."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def counted(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                          ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                found = Counter(runs.findall(text.lower().decode()))
                if every:
                    salt = crc32(f"{doc_id}:".encode())
                    hashes = {word: crc32(word.encode(), salt) for word in found}
                    for word in [word for word, h in hashes.items() if h % every == 0]:
                        n, at = found.pop(word), hashes[word] % len(word)
                        if len(word) > least_letters:
                            words[word[:at] + word[at + 1:]] += n
                words.update(found)
                if len(words) > _WORDS_AT_ONCE:
                    yield counted(words)
                    words.clear()
        yield counted(words)
    return run


def count_words(docs: DataFrame, every: int = 0, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: the words of all texts, A-Z in lower case, with their number of occurrences.

    A word is a run of letters a-z and of characters from U+00C0 to U+00FF. With ``every`` set, a letter is struck out of one
    in so many words of a document, chosen by a hash of document and word, to simulate typing errors.
    Null and empty texts have no words; a null ``doc_id`` counts as the text ``None``.
    """
    words = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _counted_words(every, least_letters), "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """For every position and letter, the set of words that have it, as bits."""

    def __init__(self, letters: np.ndarray) -> None:
        """``letters``: one row of code points a word, filled up with at least one 0."""
        n, width = letters.shape
        self.n, self.alphabet = n, np.unique(letters)
        codes = np.searchsorted(self.alphabet, letters)
        has = np.zeros((width, len(self.alphabet) + 1, -(-n // 64) * 64), bool)
        has[np.arange(width)[None, :], codes, np.arange(n)[:, None]] = True
        self.bits = np.packbits(has, axis=2, bitorder="little").view(np.uint64)

    def near(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``words`` and of the index that differ by one replaced letter, or by one that only the indexed word has.

        ``words`` all have ``length`` letters, indexed ones at most one more.
        """
        at = np.minimum(np.searchsorted(self.alphabet, words), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[at] == words, at, len(self.alphabet))  # An unknown letter is in no word.
        equal = np.full((len(words), self.bits.shape[2]), 2**64 - 1, np.uint64)
        replaced, longer = np.zeros_like(equal), equal.copy()
        for i in range(length):
            here = self.bits[i, codes[:, i]]
            replaced &= here
            replaced |= equal & ~here
            equal &= here
            longer &= self.bits[i + 1, codes[:, i]]
            longer |= equal
        # The filler 0 marks where a word has ended.
        ended, ended_next = self.bits[length, 0], self.bits[length + 1, 0]
        hits = (replaced & ended) | (longer & ~ended & ended_next)
        row, word = np.nonzero(hits)
        hit, bit = np.nonzero(np.unpackbits(hits[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return row[hit], word[hit] * 64 + bit


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of words, one row each, with at least one 0 behind each word."""
    return np.array(words, f"U{width + 1}").view(np.uint32).reshape(len(words), width + 1)


def _near_in_block(rows: list[tuple], length: int, by_end: bool) -> Iterator[pa.RecordBatch]:
    """Near pairs among words of ``length`` letters and one more that share a half (``key``)."""
    keys, words, counts, asks, listed = (list(column) for column in zip(*rows, strict=True))
    half = (length - 1) // 2
    letters = _letters(words, length + 1)
    block = np.unique(np.array(keys), return_inverse=True)[1]
    size = np.array([len(word) for word in words])
    asking, known = np.flatnonzero((size == length) & np.array(asks)), np.flatnonzero(listed)
    if not len(asking) or not len(known):
        return
    index, counts = PositionIndex(letters[known]), np.array(counts, np.int64)
    names = pa.array(words, pa.string())
    step = max(1, _BITS_AT_ONCE // index.bits.shape[2])
    for start in range(0, len(asking), step):
        part = asking[start:start + step]
        one, other = index.near(letters[part], length)
        one, other = part[one], known[other]
        keep = block[one] == block[other]
        if by_end:  # Pairs that share their first half too have been found by it.
            keep &= (letters[one, :half] != letters[other, :half]).any(axis=1)
        one, other = one[keep], other[keep]
        # Words of equal length find each other from both sides; longer ones don't ask.
        back = size[other] > length
        here, there = np.concatenate([one, other[back]]), np.concatenate([other, one[back]])
        yield pa.RecordBatch.from_arrays([names.take(pa.array(here)), names.take(pa.array(there)), pa.array(counts[there])],
                                         ["word", "near", "near_n"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join blocks of the same length, side and tile up to a fixed number of words, and compare within them."""
    rows, head = [], None
    last = None
    for batch in batches:
        for tile, by_end, length, key, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            same_kind = (tile, by_end, length) == head
            if rows and (not same_kind or (len(rows) >= _BLOCK and key != last)):
                yield from _near_in_block(rows, head[2], head[1])
                rows = []
            head, last = (tile, by_end, length), key
            rows.append((key, *row))
    if rows:
        yield from _near_in_block(rows, head[2], head[1])


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all pairs of ``words`` that differ by one letter, from both sides.

    ``words`` has distinct, non-null words (``word``) with at least two letters, and a number ``n`` that goes with each.
    """
    size = F.length("word")
    halves = []
    for length in (size, size - 1):  # Compared with words as long or longer, and with shorter ones.
        half = F.floor((length - 1) / 2).cast("int")
        halves += [F.struct(F.lit(False).alias("by_end"), length.alias("length"), F.substring("word", F.lit(1), half).alias("key")),
                   F.struct(F.lit(True).alias("by_end"), length.alias("length"), F.right("word", half).alias("key"))]
    posted = words.select("word", "n", F.explode(F.array(*halves)).alias("p")).select("p.*", "word", "n")
    block = ["by_end", "length", "key"]
    full = posted.groupBy(*block).agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles")).where("tiles > 1")
    own = F.pmod(F.xxhash64("word"), F.coalesce("tiles", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)).alias("other")
    dealt = posted.join(full, block, "left").withColumn("own", own.cast("int")).select("*", other)
    # Tile (i, j) compares the words of part i, which ask, with the listed ones of part j.
    tiles = dealt.select("*", F.explode(F.when(F.col("own") == F.col("other"), F.array(F.struct(
        F.col("own").alias("i"), F.col("own").alias("j"), F.lit(True).alias("asks"), F.lit(True).alias("listed"))))
        .otherwise(F.array(F.struct(F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("asks"), F.lit(False).alias("listed")),
                           F.struct(F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("asks"), F.lit(True).alias("listed"))))).alias("t"))
    tile_name = F.concat_ws(",", "t.i", "t.j").alias("tile")
    rows = tiles.select(tile_name, *block, "word", "n", "t.asks", "t.listed")
    # The number is given, since merging small partitions would leave few tasks with all comparisons.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(parts, "tile", *block).sortWithinPartitions("tile", *block)
            .mapInArrow(_near_words, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms of each word lead in the end.

    Each form is several times as frequent as the word before, so ways are short; each round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(ahead, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Group the words of a corpus (``word``, ``n``) with their likely correct form.

    Returns ``word``, ``form`` (the most frequent word that differs by one letter, the first in code-point order on ties, if
    it is at least ``dominance`` times as frequent; else null), ``root`` (where forms lead in the end), ``n``,
    ``n_near`` (words that differ by one letter) and ``form_n``. Words are distinct and not null; other columns are ignored.
    """
    words = cut_lineage(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    dominant = -F.col("best.n") >= dominance * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("best.n")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(spark: SparkSession, source_dir: str, typing_errors: int = 31) -> DataFrame:
    """Spelling variants among the words of all documents, with one letter struck out of one in 31 words of each."""
    return spelling_variants(count_words(spark.read.parquet(f"{source_dir}/documents.parquet"), typing_errors))
