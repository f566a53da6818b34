"""Words and hashed word shingles of whole texts, shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters,
which is also what ``bytes.split()`` separates. Hashes are 64 bits wide and depend
on the words alone, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CACHED_WORDS = 500_000


class _WordHashes(dict):
    """Hash of each word, remembered for frequent words up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < _CACHED_WORDS:
            self[word] = value
        return value


_hash_of = _WordHashes().__getitem__


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hash_of, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` words, by position; empty with fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k:k + n])
    return out


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text shorter than ``size`` words is one shingle."""
    hashes = word_hashes(text.split())
    return np.unique(window_hashes(hashes, min(size, max(len(hashes), 1))))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null reads as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def split_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a step holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def as_struct(df: DataFrame) -> Column:
    """All columns of ``df`` as one, so that an operator's own names cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def from_struct(df: DataFrame, names: list[str], **new: Column) -> DataFrame:
    """Undo ``as_struct``, with columns replaced or added."""
    kept = [F.col("row").getField(c).alias(c) for c in names if c not in new]
    places = {c: i for i, c in enumerate(names)}
    columns = dict(zip([c for c in names if c not in new], kept, strict=True))
    columns |= {c: value.alias(c) for c, value in new.items()}
    return df.select(*[columns[c] for c in sorted(columns, key=lambda c: places.get(c, len(places)))])
