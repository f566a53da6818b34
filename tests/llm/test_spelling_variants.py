"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from txnrisk.llm.spelling_variants import count_words, near_words, spelling_variants


def one_letter_apart(x, y):
    if len(x) > len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return len(y) == len(x) + 1 and any(y[:i] + y[i + 1:] == x for i in range(len(y)))


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    base = ["".join(rng.choice("abü") for _ in range(rng.randint(7, 9))) for _ in range(150)]
    found = {}
    for word in base:
        found[word] = rng.choice([2, 3, 30, 400])
        at = rng.randrange(len(word))
        found.setdefault(word[:at] + rng.choice(["", "c", "cc"]) + word[at + 1:], rng.choice([2, 2, 40]))
    return found | {"ab": 2, "abc": 30, "a": 5, "b" * 500: 9, "b" * 501: 90}


@pytest.mark.parametrize("tile", [16_384, 5])
def test_near_words_match_all_pairs(spark, words, tile):
    two = {w: n for w, n in words.items() if len(w) > 1}
    found = [tuple(r) for r in near_words(spark.createDataFrame(list(two.items()), "word string, n long"), tile).collect()]
    assert sorted(found) == sorted((x, y, two[y]) for x in two for y in two if one_letter_apart(x, y))


def test_forms_and_roots(spark, words):
    words = {w: n for w, n in words.items() if len(w) > 1}
    words |= {"stretching": 2, "stretchings": 20, "stretchingss": 200}  # Two steps to the root.
    form = {}
    for x, n in words.items():
        near = [y for y in words if one_letter_apart(x, y)]
        best = min(near, key=lambda y: (-words[y], y), default=None)
        form[x] = (best if near and words[best] >= 10 * n else None, len(near))
    found = spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, near string"))
    rows = {r.word: r for r in found.collect()}
    assert rows.keys() == words.keys() and rows["stretching"].root == "stretchingss"
    for x, r in rows.items():
        root = x
        while form[root][0]:
            root = form[root][0]
        assert (r.form, r.n_near, r.root, r.n) == (*form[x], root, words[x])
        assert r.form_n == words.get(r.form)


def test_words_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "ÀBCDEFGH, übermorgen-Übermorgen x1"), (3, "ÀBCDEFGH, übermorgen-Übermorgen x1"),
             (4, "a" * 100_000 + " " + "Zeppelin " * 5000), (None, "zeppelin zeppelin"), (5, "abcdef abcdefg ABCDEFG÷")]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, word int")
    for every in (0, 3):
        expected = Counter()
        for doc_id, text in texts:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                run = run.translate({i: i + 32 for i in range(65, 91)})
                h = crc32(f"{doc_id}:{run}".encode())
                expected[run[:h % len(run)] + run[h % len(run) + 1:] if every and h % every == 0 else run] += 1
        found = {r.word: r.n for r in count_words(docs, every).collect()}
        assert found == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(count_words(docs)).count() == 0
