"""The pipeline keeps clean documents and its stages return what the next one needs."""

from helpers import data_dir

import corpus_pipeline


def test_stages(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder))
        assert docs.columns == columns, name
        sizes.append(docs.count())
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] > 0.7 * sizes[0]
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*columns, "pass"]
    assert mixed.select("doc_id").distinct().exceptAll(docs.select("doc_id")).count() == 0


def test_odd_rows(spark, tmp_path):
    """Nulls, repeated rows, clashing names and a missing ``n_chars`` column."""
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").drop("n_chars")
    odd = spark.createDataFrame([(None, None, None, None), (None, "a few words without an id", "en", "src1"), (-5, "", "en", None)],
                                docs.schema)
    extra = ["n_lines_removed", "kept", "size", "score", "id"]
    docs = docs.union(docs.limit(20)).union(odd).selectExpr("*", *[f"'own' as {name}" for name in extra])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "pass"]
    rows = mixed.collect()
    assert rows and all(row[name] == "own" for row in rows for name in extra)
    assert len({(row.doc_id, row["pass"]) for row in rows}) == len(rows)
