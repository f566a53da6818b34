"""URL filters: written rules first, then the reputation of the host.

Pages whose outcome is known (good or bad) count for their host. Few outcomes say little, so
each host is shrunk towards its registered domain, the domain towards its suffix
and the suffix towards all pages, by beta-binomial priors. The strength of each prior follows
from how much the rates at that level differ beyond chance. A host is blocked when the
lower posterior bound of its bad share lies above a limit, so unknown hosts stay allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage

# (verdict, host and path): a rule fits its host and all subdomains, and paths that start as its own.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# Second-level names under which domains are registered, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
BAD_SHARE_LIMIT = 0.5
BOUND_SIGMAS = 1.645
_LOCATION = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _LOCATION, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _LOCATION, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _domain_of(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without its port."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    n = F.size(labels)
    second = (n > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, n - 2).isin(*SECOND_LEVEL)
    suffix_size = F.when(second, 2).otherwise(1)

    def last(size: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(n - size + 1, F.lit(1)), size), ".")

    return last(suffix_size + 1), last(suffix_size)


def _prior_strength(rows: DataFrame, bad: str, seen: str, mean: str) -> DataFrame:
    """One row: how many outcomes the parent's rate is worth, by the method of moments.

    It is worth at least two, so a single bad page never blocks a host.
    """
    spread = F.sum(F.pow(F.col(bad) - F.col(seen) * F.col(mean), 2) / F.col(seen))
    chance = F.sum(F.col(mean) * (1 - F.col(mean)))
    extra = F.sum(F.col(mean) * (1 - F.col(mean)) * (F.col(seen) - 1))
    alike = F.least(F.greatest(F.coalesce((spread - chance) / F.nullif(extra, F.lit(0.0)), F.lit(0.1)),
                               F.lit(0.01)), F.lit(1 / 3))
    return rows.where(F.col(seen) > 0).agg(((1 - alike) / alike).alias("strength"))


def _shrink(rows: DataFrame, parents: DataFrame, level: str, parent: str) -> DataFrame:
    """Add ``{level}_rate``: the parent's rate updated by the outcomes of this level."""
    rows = rows.join(parents.select(parent, f"{parent}_rate"), parent)
    rows = rows.crossJoin(F.broadcast(_prior_strength(rows, "bad", "seen", f"{parent}_rate")))  # one row
    rate = (F.col("strength") * F.col(f"{parent}_rate") + F.col("bad")) / (F.col("strength") + F.col("seen"))
    return rows.withColumn(f"{level}_rate", rate)


def host_reputation(pages: DataFrame) -> DataFrame:
    """``host``, ``host_rate`` and ``bad_bound`` from rows of ``host`` and ``bad`` (null: unknown)."""
    domain, suffix = _domain_of(F.col("host"))
    hosts = pages.groupBy("host").agg(
        F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"), F.count("bad").alias("seen"))
    hosts = cut_lineage(hosts.withColumns({"domain": domain, "suffix": suffix, "all": F.lit(0)}))
    totals = [F.sum("bad").alias("bad"), F.sum("seen").alias("seen")]
    domains = hosts.groupBy("domain", "suffix", "all").agg(*totals)
    suffixes = domains.groupBy("suffix", "all").agg(*totals)
    root = suffixes.groupBy("all").agg(((F.sum("bad") + 0.5) / (F.sum("seen") + 1)).alias("all_rate"))
    suffixes = _shrink(suffixes, root, "suffix", "all")
    domains = cut_lineage(_shrink(domains.drop("all"), suffixes, "domain", "suffix"))
    hosts = _shrink(hosts.drop("suffix", "all"), domains, "host", "domain")
    rate = F.col("host_rate")
    sigma = F.sqrt(rate * (1 - rate) / (F.col("strength") + F.col("seen") + 1))
    return hosts.select("host", "host_rate", (rate - BOUND_SIGMAS * sigma).alias("bad_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               limit: float = BAD_SHARE_LIMIT) -> DataFrame:
    """Verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_bound``.

    ``outcomes`` has ``page_id`` and ``bad`` (true, false or null) for pages already looked at; of several
    outcomes of a page the worst counts. Urls that are null or lack ``://`` have an empty host, which is
    judged like any other host. Repeated pages are each judged and each count.
    """
    url = F.col("url").cast("string")
    located = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    known = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = host_reputation(located.select("page_id", "host").join(known, "page_id", "left"))
    found = F.col("found")
    return (located.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .join(reputation, "host", "left")
            .select("page_id", "host", "path", found["rule"].alias("rule"),
                    F.coalesce(found["verdict"], F.when(F.col("bad_bound") > limit, "block")
                               .otherwise("allow")).alias("verdict"), "bad_bound"))
