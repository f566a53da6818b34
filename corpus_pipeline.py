"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate, mix.

Each stage takes the documents that the stage before it kept and returns documents with the
same columns; the last one adds the pass of the mix. Stages are written as Parquet in between, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.decontaminate import drop_contaminated
from txnrisk.llm.line_dedup import remove_repeated_lines
from txnrisk.llm.mixing import mix_documents
from txnrisk.llm.near_dedup import drop_near_duplicates
from txnrisk.llm.quality_classifier import held_out, score_quality, train_classifier
from txnrisk.session import cut_lineage

_WORD = r"[^\x20\x09-\x0D]"


def _filtered(docs: DataFrame, added: str, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` of ``docs`` without the column that it has ``added``; an input column of that name is set aside meanwhile."""
    aside = f"{added}_of_docs"
    return stage(docs.withColumnRenamed(added, aside)).drop(added).withColumnRenamed(aside, added)


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier scores 0.5 or more; empty ones score 0 and go."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train_classifier(docs, labels.selectExpr("doc_id", "quality as label"))
    return _filtered(docs, "score", lambda own: score_quality(own, model).where("score >= 0.5"))


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages seen before; those of which nothing is left go."""
    def cut(own: DataFrame) -> DataFrame:
        whole = F.col("n_lines_removed") == 0
        left = remove_repeated_lines(own).where(whole | F.col("text").rlike(_WORD))
        if "n_chars" not in own.columns:
            return left
        return left.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text"))
                               .cast(own.schema["n_chars"].dataType))

    return _filtered(docs, "n_lines_removed", cut)


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mix_documents(docs)


STAGES = [("quality classifier", keep_good), ("line dedup", cut_repeats), ("near-duplicate removal", keep_one_copy),
          ("benchmark decontamination", drop_test_items), ("source mixing", mix_sources)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
