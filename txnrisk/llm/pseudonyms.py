"""Personal data: numbers, dates and addresses are replaced by pseudonyms of the same format.

Each value found is first validated (card checksum, address and id ranges, calendar dates), then
its bare digits and letters are permuted by a keyed Feistel network over all values of the same
kind. A permutation maps equal values to equal pseudonyms and different values to
different ones, so records stay linked across documents without a table of replacements, also where a phone
number or a date is written in another way. Punctuation, letter case, country codes and card checksums are kept.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnrisk.llm.shingles import split_batches

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

_B, _E = r"(?<![\w.])", r"(?![\w]|\.\d)"
# Numbers in a fixed grouping come before cards, which may be grouped in any way.
_KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ipv4": rf"{_B}\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_E}",
    "date": rf"{_B}(?:\d{{4}}(?P<s>[-/.])\d\d(?P=s)\d\d|\d\d(?P<t>[-/.])\d\d(?P=t)\d{{4}}){_E}",
    "national_id": rf"{_B}\d{{3}}-\d\d-\d{{4}}{_E}",
    "phone": r"(?<![\w.+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
             rf"|\(\d{{3}}\)[ .-]?\d{{3}}[ .-]\d{{4}}|\d{{3}}[.-]\d{{3}}[.-]\d{{4}}){_E}",
    "card": rf"{_B}\d(?:[ -]?\d){{12,18}}{_E}",
    "key": r"(?<![A-Za-z0-9])(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{16,}(?![A-Za-z0-9])",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _KINDS.items()))
_SINGLE = {kind: re.compile(pattern) for kind, pattern in _KINDS.items()}
_SEPARATOR = re.compile(r"[ /-]")
# Hexadecimal text is mostly a checksum or version. It counts as a key where a name like these stands before it.
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_NAMED = re.compile(r"(?:key|token|secret|passw(?:or)?d|pwd|auth\w*|bearer|credentials?)[\"']?\s*[:=]?>?\s*[\"']?\Z", re.I)
# Country codes of one and of two digits; all others have three.
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
# Cards as they are usually written. They are found first, so no number beside them takes some of their digits.
_USUAL_CARD = re.compile(r"(?<![\w.+])(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}|\d{13,19})(?![\w@]|\.\w)")


def permute(values: Sequence[int], radices: Sequence[int], key: bytes, form: str) -> list[int]:
    """Keyed permutation of all value sequences below ``radices``.

    The sequence is split in two numbers that take turns in being shifted by a keyed
    hash of the other one.
    """
    half = (len(values) + 1) // 2
    parts, sizes = [0, 0], [1, 1]
    for i, (value, radix) in enumerate(zip(values, radices, strict=True)):
        side = i >= half
        parts[side] = parts[side] * radix + value
        sizes[side] *= radix
    for step in range(ROUNDS):
        side = step % 2
        drawn = hashlib.blake2b(f"{form}|{step}|{parts[1 - side]}".encode(), key=key[:64]).digest()
        parts[side] = (parts[side] + int.from_bytes(drawn, "big")) % sizes[side]
    out = []
    for i in range(len(values) - 1, -1, -1):
        parts[i >= half], digit = divmod(parts[i >= half], radices[i])
        out.append(digit)
    return out[::-1]


def _permute_text(text: str, key: bytes, kind: str) -> str:
    """Permute the ASCII digits and letters of ``text`` among all texts with the same signs in these places."""
    letters = 6 if kind == "key" and not re.search(r"[G-Zg-z]", text) else 26      # hexadecimal
    places = [(i, 48, 10) if c.isdigit() else (i, 97 if c.islower() else 65, letters)
              for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    form = f"{kind}{letters}" + "".join(c if not (c.isascii() and c.isalnum()) else "9" if c.isdigit() else
                          "a" if c.islower() else "A" for c in text)
    out = list(text)
    new = permute([ord(text[i]) - low for i, low, _ in places], [r for *_, r in places], key, form)
    for (i, low, _), value in zip(places, new, strict=True):
        out[i] = chr(low + value)
    return "".join(out)


def _checksum(digits: str) -> int:
    """Luhn check digit that belongs behind ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _checksum(digits[:-1]) != int(digits[-1]):
        return None
    new = digits[0] + _permute_text(digits[1:-1], key, f"card{digits[0]}")
    return _with_digits(text, new + str(_checksum(new)))


def _with_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), text)


def _phone(text: str, key: bytes) -> str:
    """The digits behind the country code are permuted. A number without a country code has ten digits, as in country 1."""
    digits = re.sub(r"\D", "", text)
    country = _COUNTRY.match(digits)[0] if text[0] == "+" else ""
    return _with_digits(text, country + _permute_text(digits[len(country):], key, f"phone{country or 1}"))


def _national_id(text: str, key: bytes) -> str | None:
    """Area 000, 666 and from 900, group 00 and serial 0000 are never given out; a result among them is permuted on."""
    def is_valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = text.replace("-", "")
    if not is_valid(digits):
        return None
    digits = _permute_text(digits, key, "national_id")
    while not is_valid(digits):
        digits = _permute_text(digits, key, "national_id")
    return _with_digits(text, digits)


def _ipv4(text: str, key: bytes) -> str | None:
    octets = [int(x) for x in text.split(".")]
    return ".".join(map(str, permute(octets, [256] * 4, key, "ipv4"))) if max(octets) < 256 else None


def _date(text: str, key: bytes) -> str | None:
    """Another day between the first and last day, the same one in whatever order the date is written.

    Dates like 03/04/2020 are read with the day first. Days of the month up to 12 and above stay apart, so a date with
    the month first is never taken for another one with the day first.
    """
    sign = re.search(r"\D", text)[0]
    for form in (f"%Y{sign}%m{sign}%d", f"%d{sign}%m{sign}%Y", f"%m{sign}%d{sign}%Y"):
        try:
            old = dt.datetime.strptime(text, form).date()
        except ValueError:
            continue
        day = old.toordinal() - FIRST_DAY
        if not 0 <= day <= LAST_DAY - FIRST_DAY:
            return None
        while True:
            high, low = permute(divmod(day, 512), [512, 512], key, "date")
            day = high * 512 + low
            if day <= LAST_DAY - FIRST_DAY:
                new = dt.date.fromordinal(day + FIRST_DAY)
                if (new.day > 12) == (old.day > 12):
                    return new.strftime(form)
    return None


def _email(text: str, key: bytes) -> str:
    """Keeps the registered domain, so that no address of a foreign domain arises. Letter case does not matter."""
    domain = re.search(r"[^.@]+\.[^.@]+$", text)[0]
    new = _permute_text(text[:-len(domain)].lower(), key, f"email{domain.lower()}")
    return "".join(c.upper() if old.isupper() else c for c, old in zip(new, text[:-len(domain)], strict=True)) + domain


_REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "ipv4": _ipv4, "date": _date, "card": _card, "phone": _phone,
    "national_id": _national_id,
    "key": lambda text, key: _permute_text(text, key, "key")}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """Pseudonym of one value; None if the value is not valid for its kind."""
    return _REPLACE[kind](text, key)


def _readings(text: str, match: re.Match) -> Iterator[tuple[str, str]]:
    """Kind and text of all values that may start where ``match`` does: the match itself, other
    kinds, and cards that end before a number behind them, such as an expiry date."""
    yield match.lastgroup, match[0]
    for kind, pattern in _SINGLE.items():
        other = pattern.match(text, match.start())
        if other and kind != match.lastgroup:
            yield kind, other[0]
        if other and kind == "card":
            for gap in reversed(list(_SEPARATOR.finditer(other[0]))):
                if sum(map(str.isdigit, other[0][:gap.start()])) >= 13:
                    yield kind, other[0][:gap.start()]


def _replace(text: str, key: bytes, pattern: re.Pattern, readings: Callable) -> Iterator[tuple[str, str | None]]:
    """The text in pieces: what stands before each valid value, and its pseudonym; None behind the last."""
    done = at = 0
    while match := pattern.search(text, at):
        for kind, value in readings(text, match):
            if kind == "key" and _HEX.fullmatch(value) and not _NAMED.search(text, max(0, match.start() - 40), match.start()):
                continue
            if (new := pseudonym(kind, value, key)) is not None:
                yield text[done:match.start()], new
                done = at = match.start() + len(value)
                break
        else:       # A valid value may start at a later number of the match.
            gap = _SEPARATOR.search(text, match.start(), match.end())
            at = gap.end() if gap else match.end()
    yield text[done:], None


def replace_values(text: str, key: bytes) -> tuple[str, int]:
    """The text with every valid value replaced, and how many were."""
    parts, replaced = [], 0
    for between, card in _replace(text, key, _USUAL_CARD, lambda _, match: [("card", match[0])]):
        for before, new in [*_replace(between, key, PATTERN, _readings), ("", card)]:
            parts += before, new or ""
            replaced += new is not None
    return "".join(parts), replaced


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number in ``n_replaced``.

    Texts without valid values stay as they are, byte for byte. A null text stays null with
    0 replacements. All other columns are kept; an existing ``n_replaced`` is overwritten.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 500):
            pairs = [(None, 0) if t is None else replace_values(t, secret)
                     for t in batch.column("text").to_pylist()]
            columns = {c: batch.column(c) for c in batch.schema.names}
            columns["text"] = pa.array([t for t, _ in pairs], pa.string())
            columns["n_replaced"] = pa.array([n for _, n in pairs], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    kept = docs.drop("n_replaced").withColumn("text", docs["text"].cast("string"))
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("n_replaced", T.LongType())]))


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced.

    The key is read from the setting ``spark.txnrisk.pseudonymKey``; pseudonyms of runs with
    the same key agree. Without one, the run draws a key of its own, and its pseudonyms agree among themselves only.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    key = spark.conf.get("spark.txnrisk.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymise(docs.select("doc_id", "text"), key)
