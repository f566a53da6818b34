"""Repeatable pseudo-random numbers derived from row keys.

``F.rand(seed)`` depends on partitioning, so a rerun on a different cluster
layout would pick other rows. Hashing a salt with the row key gives the same
number for the same row everywhere, and the same value in DuckDB for tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(salt: str, key: Column) -> Column:
    """First 32 bits of ``md5('<salt>:<key>')`` as a non-negative bigint."""
    text = F.concat(F.lit(f"{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(salt: str, key: Column) -> Column:
    """A number in (0, 1) that is uniform over keys and fixed by ``salt`` and ``key``."""
    return (hash32(salt, key).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
