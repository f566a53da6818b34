"""Alignment of two tokenizers over the same text by sparse token-byte matrices.

Tokenizer A is a byte-level BPE (a ``tokenizers`` JSON file), tokenizer B a ``sentencepiece`` model with
byte fallback. Both encode a space followed by the text. Each tokenization is a matrix of tokens by bytes;
the row products A * B^T tell how many bytes two tokens share. Tokens that share
bytes, directly or through others, form a group: the shortest stretches of text that both tokenizers
cut out alike. Matrices of tokens by groups then link all tokens of A and B in the same group.

How many documents link two ids is counted over the corpus. Every document is encoded once and keeps its distinct
linked id pairs; the most frequent pairs, whose number is bounded, go to all tasks, and the others are joined.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm.shingles import texts_of
from txnrisk.session import cut_lineage

#: Pairs that are sent to all tasks: at most this many, 17 bytes each.
SENT_PAIRS = 1 << 18
_BYTES_AT_ONCE = 1 << 19
_PRODUCTS_AT_ONCE = 1 << 20
_KNOWN_SEGMENTS = 800_000
_LOW = 0xFFFFFFFF
#: Stretches that both tokenizers encode on their own: a cut is a single space between two other characters.
_SEGMENTS = re.compile(r"\s*\S+(?:(?! \S)\s+\S+)*(?:\s+\Z)?|\s+")


class Csr(NamedTuple):
    """A sparse matrix: row ``i`` has ``values`` at ``columns`` from ``starts[i]`` up to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places ``start .. start + length - 1``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _merged(places: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the values of equal places, in order of places."""
    steps = np.diff(places)
    if len(steps) and steps.min() < 0:
        order = np.argsort(places, kind="stable")
        places, values = places[order], values[order]
        steps = np.diff(places)
    first = np.concatenate([np.zeros(min(len(places), 1), np.int64), np.flatnonzero(steps) + 1])
    return places[first], np.add.reduceat(values, first) if len(first) else values


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``left * right``, row by row: each entry of a left row adds a multiple of one right row.

    Rows are taken together up to a fixed number of multiplications.
    """
    widths = right.starts[left.columns + 1] - right.starts[left.columns]
    work = _starts(widths)[left.starts]
    parts, row, n_rows = [], 0, len(left.starts) - 1
    while row < n_rows:
        end = max(row + 1, int(np.searchsorted(work, work[row] + _PRODUCTS_AT_ONCE, "right")) - 1)
        entries = slice(left.starts[row], left.starts[end])
        width = widths[entries]
        at = _places(right.starts[left.columns[entries]], width)
        rows = np.repeat(np.repeat(np.arange(row, end), np.diff(left.starts[row:end + 1])), width)
        parts.append(_merged(rows << 32 | right.columns[at], np.repeat(left.values[entries], width) * right.values[at]))
        row = end
    places, values = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*parts) if parts else ((), ())))
    return places >> 32, places & _LOW, values


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers with the bytes that each of their tokens stands for.

    Texts are cut into segments that either tokenizer encodes alike on their own, mostly single words, and the tokens of
    frequent segments are remembered.
    """

    def __init__(self, byte_bpe: str, pieces: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core.
        self._a = Tokenizer.from_file(byte_bpe)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        alphabet = _byte_alphabet()
        self.bytes_a = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            self.bytes_a[i] = bytes(map(alphabet.__getitem__, token))
        names = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{pieces}: a piece runs over the end of a word")
        if len(self.bytes_a) > 1 << 16 or len(self.bytes_b) > 1 << 15:
            raise ValueError("vocabularies must have at most 65,536 and 32,768 ids")
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        # Each id as text with the sign behind it: within a group, and at the end of its side.
        self.signs = np.array([f"{i}{sign}".encode() for n, signs in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                               for sign in signs for i in range(n)])
        self._space = self._b.piece_to_id("▁")
        self._forget()

    def _forget(self) -> None:
        none = np.zeros(0, np.int32)
        self._numbers: dict[str, int] = {}
        self._restored = np.zeros(0, bool)
        self._tokens = [(none, none), (none, none)]

    def _learn(self, segments: set[str]) -> None:
        """Number and encode the segments that are not remembered."""
        new = list(segments - self._numbers.keys())
        if len(self._numbers) + len(new) > _KNOWN_SEGMENTS:
            self._forget()
            new = list(segments)
        if not new:
            return
        a = [found.ids for found in self._a.encode_batch_fast(new, add_special_tokens=False)]
        # The piece model puts a space before what it encodes, and each segment starts with one.
        b = [ids or [self._space] for ids in self._b.encode([segment[1:] for segment in new], num_threads=1)]
        whole = [segment.encode() for segment in new]
        same = [b"".join(map(self.bytes_a.__getitem__, x)) == text == b"".join(map(self.bytes_b.__getitem__, y))
                for x, y, text in zip(a, b, whole, strict=True)]
        self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new)), strict=True))
        self._restored = np.concatenate([self._restored, same])
        self._tokens = [(np.concatenate([lengths, np.fromiter(map(len, ids), np.int32)]),
                         np.concatenate([flat, np.fromiter(chain.from_iterable(ids), np.int32)]))
                        for (lengths, flat), ids in zip(self._tokens, (a, b), strict=True)]

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and for B: the number of tokens of each text, and all their ids in a row.

        A text that is empty or not restored by its tokens has none.
        """
        segments = [_SEGMENTS.findall(" " + text.decode()) if text else [] for text in texts]
        self._learn(set(chain.from_iterable(segments)))
        parts = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(segments)), np.int64)
        text_of = np.repeat(np.arange(len(texts)), [len(x) for x in segments])
        lost = np.zeros(len(texts), bool)
        lost[text_of[~self._restored[parts]]] = True
        parts, text_of = parts[~lost[text_of]], text_of[~lost[text_of]]
        out = []
        for lengths, flat in self._tokens:
            ids = flat[_places((np.cumsum(lengths) - lengths)[parts], lengths[parts])].astype(np.int64)
            out.append((np.bincount(text_of, lengths[parts], len(texts)).astype(np.int64), ids))
        return out


@lru_cache(maxsize=2)
def tokenizer_pair(byte_bpe: str, pieces: str) -> TokenizerPair:
    """The pair of these files, loaded once for each worker."""
    return TokenizerPair(byte_bpe, pieces)


class Alignment(NamedTuple):
    """Token ids of several texts in a row, each token's group, and each group's text."""

    n_a: np.ndarray
    n_b: np.ndarray
    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    text_of_group: np.ndarray
    n_overlaps: np.ndarray


def _byte_matrix(lengths: np.ndarray) -> Csr:
    """Tokens by bytes: each token covers the next ``length`` bytes."""
    n = int(lengths.sum())
    return Csr(_starts(lengths), np.arange(n), np.ones(n, np.int64))


def _transposed_byte_matrix(lengths: np.ndarray) -> Csr:
    """Bytes by tokens: each byte lies in one token."""
    n = int(lengths.sum())
    return Csr(np.arange(n + 1), np.repeat(np.arange(len(lengths)), lengths), np.ones(n, np.int64))


def align(texts: list[bytes], pair: TokenizerPair) -> Alignment:
    """Encode texts by both tokenizers and group the tokens that overlap."""
    (n_a, a), (n_b, b) = pair.encode(texts)
    one, other, _ = product(_byte_matrix(pair.lengths_a[a]), _transposed_byte_matrix(pair.lengths_b[b]))
    # Overlaps come in text order; where both tokens change at once, both tokenizers cut.
    cut = np.concatenate([[True], (one[1:] != one[:-1]) & (other[1:] != other[:-1])])[:len(one)]
    group = np.cumsum(cut) - 1
    group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    group_a[one], group_b[other] = group, group
    text_a = np.repeat(np.arange(len(texts)), n_a)
    return Alignment(n_a, n_b, a, b, group_a, group_b, text_a[one[cut]], np.bincount(text_a[one], minlength=len(texts)))


def _kinds(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group with their number of tokens."""
    keys, counts = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & _LOW, counts


def shared_groups(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, A id, B id and number of linked token pairs, for each distinct id pair of each text.

    Equal tokens of a group are multiplied as one entry, so long stretches without a common cut stay cheap.
    """
    group_a, a, times_a = _kinds(found.group_a, found.a)
    group_b, b, times_b = _kinds(found.group_b, found.b)
    by_group = Csr(_starts(np.bincount(group_b, minlength=len(found.text_of_group))), b, times_b)
    row, column, links = product(Csr(np.arange(len(a) + 1), group_a, times_a), by_group)
    # Text, A id and B id share one number: 31 bits for the pair, as vocabularies have less than 2^16 and 2^15 ids.
    keys, links = _merged((found.text_of_group[group_a[row]] << 16 | a[row]) << 15 | column, links)
    return keys >> 31, keys >> 15 & 0xFFFF, keys & 0x7FFF, links


def group_digests(found: Alignment, pair: TokenizerPair) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    n_groups = len(found.text_of_group)
    in_a, in_b = (np.bincount(g, minlength=n_groups) for g in (found.group_a, found.group_b))
    signs = np.empty(len(found.a) + len(found.b), pair.signs.dtype)
    last_a, last_b = (np.concatenate([g[1:] != g[:-1], [True]])[:len(g)] for g in (found.group_a, found.group_b))
    n, m = len(pair.bytes_a), len(pair.bytes_b)
    signs[np.arange(len(found.a)) + (np.cumsum(in_b) - in_b)[found.group_a]] = pair.signs[found.a + n * last_a]
    signs[np.arange(len(found.b)) + np.cumsum(in_a)[found.group_b]] = pair.signs[2 * n + found.b + m * last_b]
    ends = _starts(found.n_a + found.n_b)
    return [hashlib.sha256(signs[x:y].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if y > x else ""
            for x, y in zip(ends[:-1], ends[1:], strict=True)]


def _by_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of about equal text length, with their texts."""
    for batch in batches:
        texts = texts_of(batch)
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= _BYTES_AT_ONCE or i + 1 == len(texts):
                yield batch.slice(start, i + 1 - start), texts[start:i + 1]
                start, size = i + 1, 0


def _lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(_starts(counts), pa.int32()), pa.array(values, kind))


def _over_texts(docs: DataFrame, byte_bpe: str, pieces: str, schema: str,
                columns: Callable[[Alignment, TokenizerPair], list[pa.Array]]) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_bpe, pieces)
        for batch, texts in _by_bytes(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns(align(texts, pair), pair)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Token ids of every document under both tokenizers, with the groups in which they agree.

    Returns ``doc_id``, ``a_ids`` and ``b_ids``, and ``a_groups`` and ``b_groups``: each token's group, counted from 0.
    Texts that are null, empty or not restored by either tokenizer have empty lists. Repeated rows each
    give a row; other columns are ignored.
    """
    def columns(found: Alignment, pair: TokenizerPair) -> list[pa.Array]:
        n_groups = np.bincount(found.text_of_group, minlength=len(found.n_a))
        first = np.cumsum(n_groups) - n_groups
        return [_lists(found.n_a, found.a, pa.int32()), _lists(found.n_b, found.b, pa.int32()),
                _lists(found.n_a, found.group_a - np.repeat(first, found.n_a), pa.int32()),
                _lists(found.n_b, found.group_b - np.repeat(first, found.n_b), pa.int32())]

    return _over_texts(docs, byte_bpe, pieces, "doc_id long, a_ids array<int>, b_ids array<int>, "
                       "a_groups array<int>, b_groups array<int>", columns)


def linked_ids(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Counts of tokens, groups and overlaps of every document, a digest of its groups, and its linked id pairs.

    ``pairs`` has each distinct pair once, as ``a * 2^32 + b``, and ``links`` how many tokens it links. Odd texts are
    handled as by ``align_tokens``.
    """
    def columns(found: Alignment, pair: TokenizerPair) -> list[pa.Array]:
        text, a, b, links = shared_groups(found)
        n_pairs, n_groups = (np.bincount(x, minlength=len(found.n_a)) for x in (text, found.text_of_group))
        return [*(pa.array(x, pa.int64()) for x in (found.n_a, found.n_b, n_groups, found.n_overlaps)),
                pa.array(group_digests(found, pair), pa.string()),
                _lists(n_pairs, a << 32 | b, pa.int64()), _lists(n_pairs, links, pa.int64())]

    return _over_texts(docs, byte_bpe, pieces, "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, "
                       "groups_sha256 string, pairs array<long>, links array<long>", columns)


def _counted_in_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial document counts of pairs, added up for some batches at a time."""
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n_docs"])

    parts, size = [], 0
    for batch in batches:
        parts.append(batch.column("pairs").flatten().to_numpy(zero_copy_only=False))
        size += len(parts[-1])
        if size >= 4_000_000:
            yield counted(parts)
            parts, size = [], 0
    if size:
        yield counted(parts)


def pair_counts(linked: DataFrame) -> DataFrame:
    """``pair``, ``n_docs`` (documents that link it) and ``best``: no pair with the same A id has more."""
    counts = cut_lineage(linked.select("pairs").mapInArrow(_counted_in_tasks, "pair long, n_docs long")
                         .groupBy("pair").agg(F.sum("n_docs").alias("n_docs")))
    a_id = F.shiftright("pair", 32).alias("a_id")
    most = counts.groupBy(a_id).agg(F.max("n_docs").alias("most"))
    return cut_lineage(counts.select("*", a_id).join(most, "a_id")
                       .select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")))


def _frequent_from(counts: DataFrame, bound: int) -> int:
    """Least power of two that at most ``bound`` pairs reach with their number of documents."""
    steps = counts.groupBy(F.length(F.bin("n_docs")).alias("digits")).count().orderBy(F.desc("digits")).collect()
    total, least = 0, 2**62
    for row in steps:
        total += row["count"]
        if total > bound:
            break
        least = 2 ** (row["digits"] - 1)
    return least


def link_statistics(linked: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Add what the corpus says about each document's links to the result of ``linked_ids``.

    ``n_links`` counts linked token pairs, ``n_best`` those whose id pair is the most frequent one of its A id (ties
    included), and ``count_sum`` adds up their id pairs' document counts. ``doc_id`` may repeat.
    """
    spark = linked.sparkSession
    linked = cut_lineage(linked.withColumn("row_id", F.monotonically_increasing_id()))
    counts = pair_counts(linked)
    least = _frequent_from(counts, sent_pairs)
    frequent = counts.where(F.col("n_docs") >= least).toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast([frequent.column(c).to_numpy() for c in ("pair", "n_docs", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_docs, best = sent.value
        for batch in batches:
            pairs, links = (batch.column(c).flatten().to_numpy() for c in ("pairs", "links"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("pairs").offsets.to_numpy()))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

            def total(values: np.ndarray, row=row, hit=hit, n=batch.num_rows) -> pa.Array:
                out = np.zeros(n, np.int64)
                np.add.at(out, row[hit], values)
                return pa.array(out)

            rest = np.bincount(row[~hit], minlength=batch.num_rows)
            at, found = at[hit], links[hit]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), total(found), total(found * best[at]), total(found * n_docs[at]),
                 _lists(rest, pairs[~hit], pa.int64()), _lists(rest, links[~hit], pa.int64())],
                ["row_id", "n_links", "n_best", "count_sum", "pairs", "links"])

    sums = ["n_links", "n_best", "count_sum"]
    looked_up = linked.select("row_id", "pairs", "links").mapInArrow(
        look_up, "row_id long, n_links long, n_best long, count_sum long, pairs array<long>, links array<long>")
    if least > 1:
        looked_up = cut_lineage(looked_up)
        rest = (looked_up.select("row_id", F.explode(F.arrays_zip("pairs", "links")).alias("x"))
                .select("row_id", F.col("x.pairs").alias("pair"), "x.links")
                .join(counts.where(F.col("n_docs") < least), "pair")
                .select("row_id", F.col("links").alias("n_links"), (F.col("links") * F.col("best").cast("long")).alias("n_best"),
                        (F.col("links") * F.col("n_docs")).alias("count_sum")))
        looked_up = looked_up.select("row_id", *sums).union(rest)
        looked_up = looked_up.groupBy("row_id").agg(*[F.sum(c).alias(c) for c in sums])
    return linked.drop("pairs", "links").join(looked_up.select("row_id", *sums), "row_id").drop("row_id")


def aligned_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of every document link up between the byte-level and the piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    linked = linked_ids(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return link_statistics(linked).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
