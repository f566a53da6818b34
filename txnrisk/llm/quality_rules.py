"""Quality rules: plain text rules, then robust multivariate outliers per language and source.

Every text gets five whole-text counts. Texts that are too short or mostly repeat
themselves fail the base rules. The others are judged by four transformed
statistics (word length, symbol share, repeated lines, repeated words): per language
and source, a minimum-covariance-determinant estimate describes the tightest
three quarters of the texts, and a text far from it by Mahalanobis distance is rejected.

The estimate is sought from several starts. A concentration step takes the nearest three quarters
of a group and fits them anew; steps go on until no determinant falls any more, and the start with the smallest
one wins. A step sums the statistics by group and distance bin over all rows, so it costs one
scan and moves at most one row per group, bin and task. Every estimate then leans on the texts of all groups
as if it had seen ``PRIOR_ROWS`` of them, which matters for small groups only. Statistics are
fixed-point integers, which makes the sums, and so the verdicts, repeatable.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.shingles import split_batches, texts_of, window_hashes, word_hashes
from txnrisk.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
SCALE = 1000                              # statistics are kept in thousandths
STATS = ("s_length", "s_symbols", "s_lines", "s_words")
MIN_SPREAD = (0.08, 0.35, 0.12, 0.12)     # least standard deviation taken for each statistic
CORE_SHARE = 0.75                         # share of a group that its estimate describes
CHI2_MEDIAN = 3.357                       # median of the chi-square law with 4 degrees of freedom
MAX_DISTANCE2 = 60.0                      # rejected beyond; wide, since text statistics have long tails
PRIOR_ROWS = 100                          # weight of all groups' texts in each group's estimate
BINS_PER_OCTAVE = 64
SENT_GROUPS = 50_000                      # estimates of so many groups are sent to all tasks; more are joined


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 500):
        rows = []
        for text in texts_of(batch):
            words = text.split()
            chars = sum(map(len, words))
            if not text.isascii():
                joined = np.frombuffer(text, np.uint8)
                chars -= int(np.count_nonzero((joined & 0xC0) == 0x80))
            seen: set[bytes] = set()
            lines = repeated_lines = 0
            for line in text.split(b"\n"):
                if line.strip():
                    lines += 1
                    repeated_lines += line in seen
                    seen.add(line)
            rows.append((len(words), chars, sum(text.count(c) for c in SYMBOLS), repeated_lines,
                         _repeated_words(words), lines))
        columns = np.array(rows, np.int64).reshape(-1, 6).T
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), *map(pa.array, columns)],
            [*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"])


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    windows = window_hashes(word_hashes(words), 3)
    if not len(windows):
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = times[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(starts)] |= starts
    return int(covered.sum())


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of each whole text."""
    schema = ("doc_id long, lang string, source string, n_words long, word_chars long, "
              "n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")
    picked = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                         F.col("source").cast("string"), F.col("text").cast("string"))
    return picked.mapInArrow(_counts, schema)


def base_failed() -> Column:
    """Whether a text is too short or mostly repeats itself, from its counts."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _fixed(x: Column) -> Column:
    return F.round(x * SCALE).cast("long")


def _with_stats(counts: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return counts.withColumns({
        "s_length": _fixed(F.log(F.greatest("word_chars", F.lit(1)) / words)),
        "s_symbols": _fixed(F.log1p(F.lit(100.0) * F.col("n_symbols") / words)),
        "s_lines": _fixed(F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))),
        "s_words": _fixed(F.sqrt(F.col("n_repeat_words") / words))})


def _distance2() -> Column:
    """Squared Mahalanobis distance from the columns ``centre`` and ``precision``."""
    off = [F.col(s) / SCALE - F.col("centre")[i] for i, s in enumerate(STATS)]
    return reduce(lambda a, b: a + b, [off[i] * off[j] * F.col("precision")[len(STATS) * i + j]
                                       for i in range(len(STATS)) for j in range(len(STATS))])


def _for_join(estimates: DataFrame) -> DataFrame:
    """Few estimates go to all tasks, so that no task gets all texts of a large group."""
    few = estimates.limit(SENT_GROUPS + 1).count() <= SENT_GROUPS
    return F.broadcast(estimates) if few else estimates


def _moments() -> list[Column]:
    """Number of rows, sums and sums of products of the statistics."""
    products = [F.sum(F.col(a) * F.col(b)) for a in STATS for b in STATS]
    return [F.count(F.lit(1)).alias("n"), F.array(*[F.sum(s) for s in STATS]).alias("sums"), F.array(*products).alias("products")]


def _centre_and_spread(rows: pd.DataFrame, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the statistics, from the moments of each row."""
    d, n = len(STATS), rows[f"{prefix}n"].to_numpy(float)[:, None]
    sums, products = (np.array(rows[prefix + c].tolist(), float).reshape(len(rows), -1) / n for c in ("sums", "products"))
    centre = sums.reshape(-1, d) / SCALE
    return centre, products.reshape(-1, d, d) / SCALE**2 - centre[:, :, None] * centre[:, None, :]


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        centre, spread = _centre_and_spread(rows)
        spread += np.diag(np.square(MIN_SPREAD))
        yield rows.assign(centre=list(centre), precision=list(np.linalg.inv(spread).reshape(len(rows), -1)),
                          log_det=np.linalg.slogdet(spread)[1])


def _lean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Estimates of groups, each drawn towards that of all groups the more, the fewer rows it has."""
    for rows in batches:
        own = rows.n.to_numpy(float) / (rows.n.to_numpy(float) + PRIOR_ROWS)
        (centre, spread), (all_centre, all_spread) = _centre_and_spread(rows), _centre_and_spread(rows, "all_")
        centre = own[:, None] * centre + (1 - own[:, None]) * all_centre
        spread = own[:, None, None] * spread + (1 - own[:, None, None]) * all_spread + np.diag(np.square(MIN_SPREAD))
        yield pd.DataFrame({"group": rows.group, "centre": list(centre),
                            "precision": list(np.linalg.inv(spread).reshape(len(rows), -1))})


def _fitted(moments: DataFrame) -> DataFrame:
    """Add ``centre``, ``precision`` (inverse covariance) and ``log_det``; one small row per group and start."""
    kinds = ", ".join(f"{c} {kind}" for c, kind in moments.dtypes)
    return moments.mapInPandas(_fit, f"{kinds}, centre array<double>, precision array<double>, log_det double")


def _starts(rows: DataFrame) -> DataFrame:
    """Four first estimates of each group: its three quartiles with the spread between them, and all of its rows."""
    cuts = rows.groupBy("group").agg(*[
        F.percentile_approx(s, [0.25, 0.5, 0.75], 2000).alias(s) for s in STATS])
    spread = [F.greatest((F.col(s)[2] - F.col(s)[0]) / (1.349 * SCALE), F.lit(m))
              for s, m in zip(STATS, MIN_SPREAD, strict=True)]
    diagonal = [1 / (spread[i] * spread[i]) if i == j else F.lit(0.0)
                for i in range(len(STATS)) for j in range(len(STATS))]
    centres = F.array(*[F.array(*[F.col(s)[q] / SCALE for s in STATS]) for q in range(3)])
    quartiles = cuts.select("group", F.array(*diagonal).alias("precision"), F.posexplode(centres).alias("start", "centre"))
    whole = _fitted(rows.groupBy("group").agg(*_moments())).withColumn("start", F.lit(3))
    columns = ["group", "start", "centre", "precision"]
    return quartiles.select(*columns).union(whole.select(*columns)).withColumn("log_det", F.lit(float("inf")))


def _bins(rows: DataFrame, estimates: DataFrame, *keys: str) -> DataFrame:
    """Moments of the rows by ``keys`` and distance, with the rows ``before`` each bin and in ``total``."""
    distance = F.floor(F.log2(F.greatest(_distance2(), F.lit(1e-3))) * BINS_PER_OCTAVE)
    bins = rows.join(_for_join(estimates), "group").withColumn("bin", distance).groupBy(*keys, "bin").agg(*_moments())
    everyone = Window.partitionBy(*keys)
    return bins.withColumns({"before": F.sum("n").over(everyone.orderBy("bin")) - F.col("n"),
                             "total": F.sum("n").over(everyone)})


def _total(column: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(column)[i]) for i in range(size)]).alias(column)


def _added_up() -> list[Column]:
    return [F.sum("n").alias("n"), _total("sums", len(STATS)), _total("products", len(STATS)**2)]


def smallest_determinants(rows: DataFrame) -> DataFrame:
    """For each ``group`` the moments of the three quarters of its rows with the smallest covariance determinant found."""
    found, open_fits = None, cut_lineage(_starts(rows))
    while found is None or not open_fits.isEmpty():
        bins = _bins(rows, open_fits.select("group", "start", "centre", "precision"), "group", "start")
        core = bins.where(F.col("before") < F.ceil(F.col("total") * CORE_SHARE)).groupBy("group", "start").agg(*_added_up())
        old = open_fits.select("group", "start", F.col("log_det").alias("old"))
        # Determinants fall at every step and there are finitely many sets of rows, so this ends.
        open_fits = cut_lineage(_fitted(core).join(old, ["group", "start"]).where("log_det < old - 1e-9").drop("old"))
        found = open_fits if found is None else found.union(open_fits)
    best = F.min_by(F.struct("n", "sums", "products"), F.struct("log_det", "start"))
    return found.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``group``, ``centre``, ``precision`` and ``stretch``, which brings the median
    squared distance of a group to that of normal data."""
    cores = cut_lineage(smallest_determinants(rows))
    everyone = cores.agg(*_added_up()).toDF("all_n", "all_sums", "all_products")
    estimates = cut_lineage(cores.join(F.broadcast(everyone)).mapInPandas(
        _lean, "group string, centre array<double>, precision array<double>"))
    middle = _bins(rows, estimates, "group").where(F.col("before") < F.col("total") / 2).groupBy("group").agg(
        F.max("bin").alias("middle"), F.first("total").alias("total"))
    middle = cut_lineage(middle)
    usual = middle.agg((F.sum(F.col("middle") * F.col("total")) / F.sum("total")).alias("usual"))
    leant = (F.col("middle") * F.col("total") + F.col("usual") * PRIOR_ROWS) / (F.col("total") + PRIOR_ROWS)
    stretch = middle.join(F.broadcast(usual)).select(
        "group", (F.pow(2.0, (leant + 1) / BINS_PER_OCTAVE) / CHI2_MEDIAN).alias("stretch"))
    return estimates.join(stretch, "group")


def judge_quality(docs: DataFrame, max_distance2: float = MAX_DISTANCE2) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance2`` and ``kept``.

    Null and empty texts count zero words and fail the base rules. Null languages
    and sources form groups of their own. Copies of a document get equal verdicts.
    """
    counts = text_counts(docs).withColumn("base_failed", base_failed())
    rows = _with_stats(cut_lineage(counts)).withColumn("group", F.to_json(F.struct("lang", "source")))
    sound = cut_lineage(rows.where(~F.col("base_failed")).select("group", *STATS))
    judged = rows.join(_for_join(cut_lineage(robust_estimates(sound))), "group", "left").withColumn(
        "distance2", F.when(~F.col("base_failed"),
                            _distance2() / F.greatest(F.col("stretch"), F.lit(1.0))))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "distance2",
        (~F.col("base_failed") & (F.coalesce("distance2", F.lit(0.0)) <= max_distance2)).alias("kept"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by the base rules and the outlier test of its language and source."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet"))
