"""A registry of saved models and tables: one Parquet table to which every save appends one row.

Whatever is saved goes to a new folder first and is then registered, so readers see all of it or nothing, and earlier
versions stay loadable. The newest entry of a name counts: putting another version into use is one more
row, written as one file.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SCHEMA = "name string, path string, saved_at timestamp, place long, info map<string,string>"


def new_path(root: str, name: str) -> str:
    """A folder below ``root`` that nothing has used yet."""
    return f"{root}/{name}/{uuid.uuid4().hex}"


def register(spark: SparkSession, root: str, name: str, path: str, **info: object) -> None:
    """Make ``path`` the newest entry of ``name``. One process registers at a time."""
    row = (name, path, dt.datetime.now(), time.time_ns(), {k: str(v) for k, v in info.items() if v is not None})
    spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/registry")


def entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entry ever registered below ``root``."""
    try:
        return spark.read.schema(SCHEMA).parquet(f"{root}/registry")
    except AnalysisException:
        return spark.createDataFrame([], SCHEMA)


def newest(spark: SparkSession, root: str, name: str) -> Row | None:
    """The entry of ``name`` that counts, if any."""
    return entries(spark, root).where(F.col("name") == name).orderBy(F.desc("place")).first()
