"""Quality classifier: labelled neighbours vote by similarity in a latent-semantic space.

A text becomes counts of hashed terms: its words, three-character patterns of
character kinds, and marks for repeated words. Weighted by inverse document frequency
and reduced by a singular value decomposition of the labelled texts, each text is one
short vector. The labelled vectors are broadcast; every document is compared with all
of them in blocks, and its nearest ones vote with their similarity as weight.

Only the labelled sample is bounded (``MAX_LABELLED`` rows, chosen by a hash of the id), and
with it what is broadcast: at most about 2 MB. All documents are scored, by their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.shingles import (as_struct, from_struct, split_batches, texts_of, window_hashes,
                                   word_hashes)

MAX_LABELLED = 4000
DIMENSIONS = 64
NEIGHBOURS = 25
_PATTERNS, _WORDS, _REPEATS = 1024, 1024, 4
TERMS = _PATTERNS + _WORDS + _REPEATS
_ROWS_AT_ONCE = 256


def _character_kinds() -> np.ndarray:
    """Kind of each byte: lower, upper, digit, space, line break, non-ASCII, or the sign itself."""
    kinds = np.arange(256, dtype=np.int64)
    for low, high in (("a", "z"), ("A", "Z"), ("0", "9")):
        kinds[ord(low):ord(high) + 1] = ord(low)
    kinds[[9, 11, 12, 13, 32]] = 32
    kinds[128:] = 128
    return kinds


_KINDS = _character_kinds()


def term_counts(text: bytes) -> np.ndarray:
    """Damped counts of the hashed terms of a whole text."""
    kinds = _KINDS[np.frombuffer(text, np.uint8)]
    patterns = (kinds[:-2] * 65_537 + kinds[1:-1] * 257 + kinds[2:]) * 2_654_435_761 >> 12
    words = word_hashes(text.split())
    shingles = window_hashes(words, 3)
    repeats = [np.count_nonzero(words[k:] == words[:-k]) for k in (1, 2, 3) if k < len(words)]
    repeats += [0] * (3 - len(repeats)) + [len(shingles) - len(np.unique(shingles))]
    counts = np.concatenate([
        np.bincount(patterns % _PATTERNS, minlength=_PATTERNS),
        np.bincount((words % np.uint64(_WORDS)).astype(np.int64), minlength=_WORDS),
        repeats])
    return np.log1p(counts).astype(np.float32)


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled texts as unit vectors, and how to bring other texts beside them."""

    weights: np.ndarray      # one per term
    axes: np.ndarray         # terms x dimensions
    vectors: np.ndarray      # labelled texts x dimensions
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        placed = (counts * self.weights) @ self.axes
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled texts."""
        cosines = self.place(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, nearest, 1), 0.0) ** 4
        return (votes * self.labels[nearest]).sum(1) / np.maximum(votes.sum(1), 1e-12)


def fit_neighbours(counts: np.ndarray, labels: np.ndarray) -> NeighbourModel:
    found = np.count_nonzero(counts, axis=0)
    weights = np.log((1 + len(counts)) / (1 + found)).astype(np.float32) + 1
    weighted = counts * weights
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    model = NeighbourModel(weights, axes[:, ::-1][:, :DIMENSIONS].astype(np.float32),
                           np.empty(0), labels.astype(np.float32))
    return NeighbourModel(weights, model.axes, model.place(counts).astype(np.float32), model.labels)


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _ROWS_AT_ONCE):
        counts = [term_counts(t).tobytes() for t in texts_of(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(counts, pa.binary())],
            ["doc_id", "label", "terms"])


def train_classifier(docs: DataFrame, labels: DataFrame,
                     max_labelled: int = MAX_LABELLED) -> NeighbourModel | None:
    """Fit on at most ``max_labelled`` labelled texts; None when no text has a label.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Null labels and texts without words
    are left out.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit("labelled"))
    chosen = (labels.where("label in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(order, "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .selectExpr("doc_id", "cast(label as int) label", "cast(text as string) text")
            .mapInArrow(_labelled_terms, "doc_id long, label int, terms binary").toArrow().sort_by("doc_id"))
    if not len(rows):
        return None
    counts = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(-1, TERMS)
    return fit_neighbours(counts, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) to every row of ``docs``.

    Null texts and texts without words score 0, since no labelled text resembles them;
    without a model every other text scores 0.5. Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _ROWS_AT_ONCE):
            texts = texts_of(batch)
            worded = np.array([bool(t.strip()) for t in texts], bool)
            scores = np.where(worded, 0.5, 0.0)
            if shared.value is not None and worded.any():
                counts = np.stack([term_counts(t) for t in texts])
                scores = np.where(worded, np.clip(shared.value.score(counts), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())],
                                             ["row", "score"])

    rows = docs.select(as_struct(docs), F.col("text").cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return from_struct(rows.mapInArrow(scored, schema), docs.columns, score=F.col("score"))


def held_out(doc_id: Column) -> Column:
    """Rows kept apart from training: a third of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = train_classifier(docs, labels.where(~held_out(F.col("doc_id")))
                             .select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
