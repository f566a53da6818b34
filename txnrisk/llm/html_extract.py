"""HTML extraction: main text by page markup and by differencing with the nearest page.

Markup decides where it can: menus, footers, forms, scripts, adverts, notices and comments are
known by their elements and class names, and an ``<article>`` or ``<main>`` element holds the
main text. On pages without one, what is left is compared with the page of the same host whose
path is nearest, copies of the page left aside. Lines that both have, aligned by their longest common subsequence,
belong to the site: the article runs from the first line that only this page has to the last one.

Pages are range-partitioned by host and path, so neighbours meet in one task however large a
host is, and each task holds four pages at a time.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.shingles import split_batches
from txnrisk.llm.url_reputation import host_of, path_of

COPY_SHARE = 0.8         # pages that share more of their text than this are copies

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
_ARTICLE = frozenset(("article", "main"))
# Elements, and words in class names, ids and roles, of text around an article.
_AROUND = frozenset("head nav footer aside form button select dialog menu".split())
_AROUND_NAMES = frozenset("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar
    navigation newsletter notice notices pagination popup promo related respond search share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split())
_SITE_HEADER = frozenset(("header", "masthead"))          # inside an article these hold its title
_CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
              "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


def _is_around(tag: str, attrs: str, in_article: bool) -> bool:
    if tag in _AROUND or (tag == "header" and not in_article):
        return True
    if not attrs:
        return False
    names = {w for found in _NAMES.findall(attrs) for w in re.split(r"[\s_-]+", "".join(found).lower())}
    return bool(names & _AROUND_NAMES or _HIDDEN.search(attrs)
                or (not in_article and names & _SITE_HEADER))


def text_lines(page: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the lines of the article or else of the page."""
    lines: list[tuple[bool, str]] = []
    piece: list[str] = []
    stack: list[tuple[str, bool, bool]] = []          # tag, around the article, in the article

    def end_line() -> None:
        line = " ".join(html.unescape("".join(piece)).split())
        if line:
            lines.append((bool(stack) and stack[-1][2], line))
        piece.clear()

    def close(tags: tuple[str, ...], within: frozenset[str] | None = None) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if within is not None and stack[i][0] not in within:
                return

    at = 0
    for token in _TOKEN.finditer(page):
        if not (stack and stack[-1][1]):
            piece.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            end_line()
        if token["end"]:
            close((tag,))
        elif tag not in _VOID:
            if tag not in _INLINE:
                close(("p",), _INLINE)
                close(_CLOSED_BY.get(tag, ()), _INLINE)
            around, inside = stack[-1][1:] if stack else (False, False)
            inside = inside or tag in _ARTICLE
            stack.append((tag, around or _is_around(tag, token["attrs"], inside), inside))
    if not (stack and stack[-1][1]):
        piece.append(page[at:])
    end_line()
    marked = any(inside for inside, _ in lines)
    return marked, [line for inside, line in lines if inside or not marked]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Repeated lines are matched first to first, second to second and so on, which leaves a
    longest increasing subsequence to find, in n log n steps.
    """
    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    places = {line: i for i, line in enumerate(numbered(b))}
    pairs = [(i, places[line]) for i, line in enumerate(numbered(a)) if line in places]
    tails: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (_, place) in enumerate(pairs):
        n = bisect_left(tails, place)
        before.append(last[n - 1] if n else -1)
        tails[n:n + 1], last[n:n + 1] = [place], [k]
    chain, k = set(), last[-1] if last else -1
    while k >= 0:
        chain.add(pairs[k][0])
        k = before[k]
    return chain


def are_copies(lines: list[str], shared: set[int]) -> bool:
    """Whether the ``shared`` lines are most of a page's text."""
    return sum(len(lines[i]) for i in shared) > COPY_SHARE * sum(map(len, lines))


def article_lines(lines: list[str], others: list[list[str]]) -> list[str]:
    """From the first to the last line that a page does not share with the first of ``others`` that is no copy of it.

    Shared lines in between, such as a quotation, belong to the article. A page with copies only stays whole.
    """
    for other in others:
        shared = common_lines(lines, other)
        own = [i for i in range(len(lines)) if i not in shared]
        if own and not are_copies(lines, shared):
            return lines[own[0]:own[-1] + 1]
    return lines


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 200):
        found = [text_lines(page or "") for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host", "path")), pa.array([m for m, _ in found]),
             pa.array([lines for _, lines in found], pa.list_(pa.string()))],
            ["page_id", "url", "host", "path", "marked", "lines"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages arrive ordered by host and path; each is compared with its nearest neighbour that is no copy."""
    def rows() -> Iterator[dict]:
        for batch in split_batches(batches, 200):
            yield from batch.to_pylist()
        yield {}

    before: dict = {}
    page: dict = {}
    different: dict = {}            # the last page before a run of copies
    out: list[tuple] = []
    for after in rows():
        if page:
            lines = page["lines"]
            if not page["marked"]:
                near = [p for p in (before, after, different) if p and p["host"] == page["host"]]
                near.sort(key=lambda p: len(commonprefix([p["path"], page["path"]])), reverse=True)
                lines = article_lines(lines, [p["lines"] for p in near])
            text = " ".join(lines)
            out.append((page["page_id"], page["url"], text, len(text)))
        if out and (len(out) == 200 or not after):
            ids, urls, texts, sizes = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string()),
                 pa.array(sizes, pa.int64())], ["page_id", "url", "text", "n_chars"])
            out = []
        if page and after and not (after["marked"] or are_copies(after["lines"], common_lines(after["lines"], page["lines"]))):
            different = page
        before, page = page, after


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Character references are decoded, white space inside a block becomes one space, and the blocks are
    joined in page order by one space. A null or empty page has an empty text. Pages without a
    host are compared with each other. Repeated pages are each returned.
    """
    url = F.col("url").cast("string")
    rows = pages.select(F.col("page_id").cast("long"), url.alias("url"), host_of(url).alias("host"),
                        path_of(url).alias("path"), F.col("html").cast("string").alias("html"))
    parsed = rows.mapInArrow(_parse, "page_id long, url string, host string, path string, "
                                     "marked boolean, lines array<string>")
    near = parsed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return near.mapInArrow(_difference, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
