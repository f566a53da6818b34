"""Sinks and delimited-file sources.

Every sink overwrites its target folder as a whole, so a rerun after a stop
replaces partial output instead of adding to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to ``path``, replacing earlier output; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage at ``path``."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def store(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new subfolder of ``folder`` and read it back, so results of earlier runs keep their files."""
    return materialize(df, f"{folder}/{uuid.uuid4().hex}", partition_by)


# Quotes are doubled inside quoted fields, so any text survives, line breaks and backslashes included.
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with every column as text; an empty field is NULL."""
    rows = spark.read.options(**_CSV_OPTIONS, multiLine="true").csv(path)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def write_csv(df: DataFrame, path: str) -> str:
    """Write a headed CSV folder, replacing earlier output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, quoteAll="true").csv(path)
    return path
