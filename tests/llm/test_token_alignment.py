"""Token alignment against a plain count of byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
import sentencepiece
from tokenizers import Tokenizer

from txnrisk.llm.token_alignment import TokenizerPair, align_tokens, link_statistics, linked_ids

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "   ", "a", "The unbelievable tokenization of überraschend words", "lolololololololol" * 40,
         "a  b\n\n   c \t d\n", "piece ▁ sign", "</s>[INST] <|endoftext|> <unk> <0x0A>", "中文  x \u0085y",
         "same text here", "same text here", "'s don't 12345 --- !!", "word " * 3000]


@lru_cache
def models():
    a_model = Tokenizer.from_file(BYTE_BPE)
    a_model.encode_special_tokens = True
    return a_model, sentencepiece.SentencePieceProcessor(model_file=PIECES), TokenizerPair(BYTE_BPE, PIECES)


@lru_cache
def plain_alignment(text):
    """Groups of A and B ids between the byte offsets where tokens of both end."""
    a_model, b_model, pair = models()
    if not text:
        return []
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    a_bytes, b_bytes = [pair.bytes_a[i] for i in a], [pair.bytes_b[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    groups, x, y, at_a, at_b = [([], [])], 0, 0, 0, 0
    while x < len(a) or y < len(b):
        if at_a <= at_b and x < len(a):
            groups[-1][0].append(a[x])
            at_a, x = at_a + len(a_bytes[x]), x + 1
        else:
            groups[-1][1].append(b[y])
            at_b, y = at_b + len(b_bytes[y]), y + 1
        if at_a == at_b and (x < len(a) or y < len(b)):
            groups.append(([], []))
    return groups


@pytest.fixture(scope="module")
def docs(spark):
    # The texts, one document twice and columns that clash with results.
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, pairs string, n_a int")


@pytest.mark.parametrize("sent_pairs", [1 << 18, 3, 0])
def test_statistics_match_plain_count(docs, sent_pairs):
    plain = {i: plain_alignment(text) for i, text in enumerate(TEXTS)}
    n_docs = Counter()
    for i in [*plain, 5]:
        n_docs.update({(a, b) for group in plain[i] for a in group[0] for b in group[1]})
    most = defaultdict(int)
    for (a, _), n in n_docs.items():
        most[a] = max(most[a], n)
    expected = []
    for i in [*plain, 5]:
        links = Counter()
        for one, other in plain[i]:
            counts = Counter(other)
            for a, n in Counter(one).items():
                links.update({(a, b): n * m for b, m in counts.items()})
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in plain[i])
        expected.append((i, sum(len(g[0]) for g in plain[i]), sum(len(g[1]) for g in plain[i]), len(plain[i]),
                         sum(links.values()), sum(n for p, n in links.items() if n_docs[p] == most[p[0]]),
                         sum(n * n_docs[p] for p, n in links.items()),
                         hashlib.sha256(written.encode()).hexdigest() if written else ""))
    found = link_statistics(linked_ids(docs, BYTE_BPE, PIECES), sent_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_aligned_tokens_keep_groups(docs):
    for row in align_tokens(docs, BYTE_BPE, PIECES).collect():
        groups = defaultdict(lambda: ([], []))
        for side, (ids, places) in enumerate(((row.a_ids, row.a_groups), (row.b_ids, row.b_groups))):
            for i, place in zip(ids, places):
                groups[place][side].append(i)
        assert [groups[k] for k in sorted(groups)] == plain_alignment(TEXTS[row.doc_id])


def test_empty_table(docs):
    assert link_statistics(linked_ids(docs.where("false"), BYTE_BPE, PIECES)).count() == 0
