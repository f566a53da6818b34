"""Chat formatting: conversations become one marked-up text each, with loss spans.

A conversation is written turn by turn as

    <|im_start|>ROLE\\nTEXT<|im_end|>\\n

and the spans of assistant texts are returned beside it, as byte offsets. Control
strings inside roles and texts, also those of other common templates, are escaped by
one backslash after their first character; strings that already look escaped gain one
more. Line breaks in roles are written as ``\\n``. So ``parse`` restores every turn exactly.

Within a task the texts of many turns are assembled at once: segment lengths give
cumulative offsets, offsets give scatter indices, and all bytes are copied into one
preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.shingles import split_batches

START, END = b"<|im_start|>", b"<|im_end|>\n"
TRAINED_ROLE = "assistant"
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"                  # <|, <s>, </s>, [INST], [/INST]
_ESCAPED = re.compile(rb"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
_TURN = re.compile(rb"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
ROWS_AT_ONCE = 2000

FORMATTED = "conv_id long, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _CONTROL, r"\1\2\\\3")


def unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"\1\2", text)


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles on one line: a line break becomes a backslash and n, a backslash two."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: bytes) -> bytes:
    return re.sub(rb"\\(.)", lambda found: b"\n" if found[1] == b"n" else found[1], unescape(role))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Data bytes of a text column without nulls, and the length of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], np.diff(offsets)


def _scatter(target: np.ndarray, starts: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> None:
    """Copy consecutive segments of ``data`` to their start positions in ``target``."""
    source_starts = np.cumsum(lengths) - lengths
    target[np.arange(len(data)) + np.repeat(starts - source_starts, lengths)] = data


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer: the buffer, turn ends, and start and end of each text."""
    headers = pc.binary_join_element_wise(
        pa.array([START] * len(roles), pa.large_binary()),
        escape_role(roles).cast(pa.large_binary()),
        pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    head, head_len = _bytes_of(headers)
    body, body_len = _bytes_of(escape(texts))
    ends = np.cumsum(head_len + body_len + len(END))
    starts = ends - head_len - body_len - len(END)
    buffer = pa.allocate_buffer(int(ends[-1]) if len(ends) else 0)
    out = np.frombuffer(buffer, np.uint8)
    _scatter(out, starts, head, head_len)
    _scatter(out, starts + head_len, body, body_len)
    _scatter(out, ends - len(END), np.tile(np.frombuffer(END, np.uint8), len(roles)),
             np.full(len(roles), len(END)))
    return buffer, ends, starts + head_len, starts + head_len + body_len


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format rows that arrive ordered by conversation and turn.

    The last conversation of a batch may go on in the next one, so its finished
    pieces are carried over until another conversation begins.
    """
    conv, pieces, turns, starts, ends, size = None, [], 0, [], [], 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "conv_id": conv, "n_turns": turns, "formatted": b"".join(pieces).decode(),
            "loss_starts": starts, "loss_ends": ends}], schema=_SCHEMA)

    for batch in split_batches(batches, ROWS_AT_ONCE):
        ids = np.asarray(batch.column("conv_id"))
        buffer, turn_ends, text_starts, text_ends = assemble(batch.column("role"), batch.column("text"))
        trained = np.asarray(pc.equal(batch.column("role"), TRAINED_ROLE).cast(pa.uint8())) > 0
        firsts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        out = []
        for first, last in zip(firsts, np.r_[firsts[1:], len(ids)], strict=True):
            if conv is not None and ids[first] != conv:
                out.append(row())
                pieces, turns, starts, ends, size = [], 0, [], [], 0
            conv = int(ids[first])
            begin = int(turn_ends[first - 1]) if first else 0
            piece = buffer.slice(begin, int(turn_ends[last - 1]) - begin).to_pybytes()
            mask = trained[first:last]
            starts += (text_starts[first:last][mask] - begin + size).tolist()
            ends += (text_ends[first:last][mask] - begin + size).tolist()
            pieces.append(piece)
            turns += int(last - first)
            size += len(piece)
        yield from out
    if conv is not None:
        yield row()


_SCHEMA = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
                     ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64()))])


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: its marked-up text and the byte spans under the loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are taken by turn, equal turns by role and text, null turns first; repeated rows
    stay repeated turns. A null role or text is empty. Rows without a conversation id belong to no conversation and are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_conversations, FORMATTED)


def parse(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of each turn, as they were before formatting."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 200):
        rows = []
        for conv, text, starts, ends in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "formatted", "loss_starts", "loss_ends")), strict=True):
            data = text.encode()
            found = parse(data)
            whole, loss, loss_chars = hashlib.sha256(), hashlib.sha256(), 0
            for role, said in found:
                whole.update(role + b"\n" + said + b"\n")
            for start, end in zip(starts, ends, strict=True):
                trained = unescape(data[start:end])
                loss.update(trained)
                loss_chars += len(trained.decode())
            rows.append((conv, len(found), whole.hexdigest(), loss_chars, loss.hexdigest(), len(text)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows],
                                         schema=pa.schema([(n, pa.string() if "sha" in n else pa.int64())
                                                           for n in names]))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, and what the loss covers, as digests."""
    return formatted.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, "
                                            "loss_chars long, loss_sha256 string, formatted_chars long")
