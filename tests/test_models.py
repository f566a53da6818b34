"""Laws of the boosted models, the scoring bundle and the importances they report."""

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from helpers import data_dir
from txnrisk.operators.encoding import NUMERIC_FEATURES
from txnrisk.operators import models as ml
from txnrisk.plans import models


def brute_auc(labels, scores):
    """ROC area over all positive-negative pairs, ties counting one half."""
    pos = [s for y, s in zip(labels, scores) if y]
    neg = [s for y, s in zip(labels, scores) if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def holdout_size(spark, source):
    return models.encoded_split(spark, source)[2].count()


@pytest.mark.parametrize("query,name", [(models.train_boosted_a, "boost_a"),
                                        (models.train_boosted_b, "boost_b")])
def test_boosted_report(spark, source, holdout_size, query, name):
    (row,) = query(spark, source).collect()
    assert row["model"] == name
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == holdout_size
    assert 1 <= row["trees"] <= 100
    assert row["auc"] >= 0.85


def test_models_differ(spark, source):
    test = models.encoded_split(spark, source)[2]
    a, b = (models.boosted_model(spark, source, name).model for name in ("boost_a", "boost_b"))
    scored = b.transform(a.transform(test)).select(ml.positive_probability("a_probability"), ml.positive_probability("b_probability"))
    assert any(x != y for x, y in scored.collect())


def test_every_slot_reaches_the_models(spark, source):
    encoding, train, _ = models.encoded_split(spark, source)
    devices = train.select("device_id").distinct().count()
    assert encoding.slots.where("column_name = 'device_id'").count() == devices
    for name in ("boost_a", "boost_b"):
        assert models.boosted_model(spark, source, name).model.numFeatures == encoding.width == encoding.slots.count()


def test_early_stopping(spark, source):
    rounds = sorted(models.early_stopping(spark, source).collect(), key=lambda r: r["round"])
    assert [r["round"] for r in rounds] == list(range(1, len(rounds) + 1))
    losses = [r["log_loss"] for r in rounds]
    best = losses.index(min(losses)) + 1
    assert [r["kept"] for r in rounds] == [i <= best for i in range(1, len(rounds) + 1)]
    assert len(rounds) == 100 or len(rounds) - best == 10
    model = models.boosted_model(spark, source, "boost_a").model
    assert model.getNumTrees == best


def test_tree_importance(spark, source):
    rows = models.tree_importance(spark, source).collect()
    names = [r["feature"] for r in rows]
    assert len(names) == len(set(names))
    assert all(r["importance"] >= 0 for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    top3 = [r["feature"] for r in sorted(rows, key=lambda r: -r["importance"])[:3]]
    assert "num__amount" in top3
    slots = [r["name"] for r in models.encoded_split(spark, source)[0].slots.orderBy("slot").collect()]
    assert sorted(names) == sorted(slots) and slots[:5] == [f"num__{c}" for c in NUMERIC_FEATURES]


def test_split_counts_match_internal_nodes(spark, source):
    rows = models.split_count_importance(spark, source).collect()
    model = models.boosted_model(spark, source, "boost_b").model
    internal = sum((t.numNodes - 1) // 2 for t in model.trees)
    assert sum(r["splits"] for r in rows) == internal
    assert len(rows) == models.encoded_split(spark, source)[0].width


def test_ensemble_report(spark, source, holdout_size):
    rows = {r["model"]: r for r in models.train_ensemble(spark, source).collect()}
    assert set(rows) == {"boost_a", "boost_b", "ensemble"}
    assert {r["rows"] for r in rows.values()} == {holdout_size}
    assert len({r["frauds"] for r in rows.values()}) == 1
    for r in rows.values():
        assert r["auc"] >= 0.85
        assert 0.0 <= r["precision"] <= 1.0 and 0.0 <= r["recall"] <= 1.0 and 0.0 <= r["f1"] <= 1.0


def test_score_model_rule(spark, source):
    rows = models.score_model(spark, source).collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in rows)


def test_first_trees_equal_a_shorter_fit(spark, tmp_path):
    rows = spark.range(600).select(
        (F.col("id") % 7 < 2).cast("double").alias("label"),
        array_to_vector(F.array(*[(F.col("id") % k).cast("double") for k in (5, 7, 11)])).alias("features")).coalesce(1).persist()
    params = dict(maxDepth=2, stepSize=0.1, subsamplingRate=0.8, seed=5)
    ml.gbt(maxIter=12, **params).fit(rows).write().save(f"{tmp_path}/full")
    ml.save_first_trees(spark, f"{tmp_path}/full", 5, f"{tmp_path}/cut")
    cut, short = GBTClassificationModel.load(f"{tmp_path}/cut"), ml.gbt(maxIter=5, **params).fit(rows)
    assert cut.getNumTrees == 5 and cut.getMaxIter() == 5

    def probabilities(model):
        return [r[0] for r in model.transform(rows).select(ml.positive_probability()).collect()]
    assert probabilities(cut) == probabilities(short)


def test_fitted_rows_are_bounded(spark):
    rows = spark.range(5000).withColumnRenamed("id", "transaction_id")
    assert ml.bounded(rows, 5000).count() == 5000
    assert 800 < ml.bounded(rows, 1000).count() < 1200
