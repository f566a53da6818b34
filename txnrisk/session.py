"""Session settings and the shared work folder of a job.

Jobs that save models, split tables or aligned output write below one root:
the folder the cluster names in ``spark.checkpoint.dir``. Only a local session may
leave it unset.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune_session(spark: SparkSession) -> None:
    """Switch on adaptive execution and skew-join splitting for this session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Root folder for job output: the shared folder named by ``spark.checkpoint.dir``.

    A path keeps its scheme. A local session without that setting gets a new
    temporary folder, which then also holds its checkpoints; on a cluster the
    setting is required, since executors do not see each other's disks.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="txnrisk-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession) -> str:
    """A new shared folder for a table that is a step in between."""
    return f"{work_root(spark)}/tables/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later stages restart from the written table, so losing an executor never
    repeats the work behind it. Folders are new for each call and can be cleared
    once the job that made them has ended.
    """
    path = new_table_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_tag(source_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    base = os.path.basename(os.path.normpath(source_dir)) or "data"
    full = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(full.encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for one job's output on one input folder."""
    return os.path.join(work_root(spark), "txnrisk", dataset_tag(source_dir), *parts)
