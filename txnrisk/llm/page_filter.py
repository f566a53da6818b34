"""Pages judged by their url, with host reputations learned from the pages themselves.

Everything here is built from SQL functions. The text is a rough one, without markup: enough to tell whether a
page says anything, not to keep it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.shingles import WORD_PATTERN
from txnrisk.llm.url_reputation import judge_urls

MIN_WORDS = 50
REPEATED_SHARE = 0.5


def _rough_words(html: Column) -> Column:
    """Words of the marked article, or of the whole page without one."""
    article = F.regexp_extract(html, r"(?is)<(article|main)\b[^>]*>(.*?)</\1\s*>", 2)
    text = F.regexp_replace(F.when(article != "", article).otherwise(html),
                            r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``bad``: whether a page has hardly any text, or mostly three-word windows that it had before.

    Null and empty pages are bad. Repeated pages are each judged.
    """
    words = pages.select("page_id", _rough_words(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("w"))
    rest = [F.slice("w", k + 1, F.greatest(F.size("w") - 2, F.lit(0))) for k in range(3)]
    windows = words.select("page_id", F.size("w").alias("n"), F.transform(
        F.arrays_zip(*rest), lambda x: F.xxhash64(*[x[str(k)] for k in range(3)])).alias("windows"))
    new = F.size(F.array_distinct("windows"))
    return windows.select("page_id", ((F.col("n") < MIN_WORDS)
                                      | (new < (1 - REPEATED_SHARE) * F.size("windows"))).alias("bad"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by written rules, else by how often its host's pages have no usable text."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return judge_urls(pages, page_outcomes(pages))
