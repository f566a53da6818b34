"""The boosted-tree learner against MLlib's, on rows made up for the tests."""

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from txnrisk.operators import boosting
from txnrisk.operators import models as ml
from txnrisk.operators.boosting import fit_boosted


def test_same_trees_as_mllib(spark, tmp_path):
    """With few values everywhere, both learners see the same candidates, so they find the same trees."""
    i = F.col("id")
    rows = spark.range(3000).select(
        ((i * i % 11 < 4) != (i % 7 == 2)).cast("double").alias("label"),
        F.array((i % 11).cast("double"), (i * i % 13).cast("double")).alias("numbers"), (2 + i % 7).cast("int").alias("slot"))
    rows = rows.withColumn("codes", F.array("slot")).persist()
    ones = F.transform(F.sequence(F.lit(2), F.lit(8)), lambda s: (s == F.col("slot")).cast("double"))
    vectors = rows.withColumn("features", array_to_vector(F.concat("numbers", ones)))
    learner = ml.gbt("", maxIter=6, maxDepth=3, stepSize=0.1, seed=1)
    losses = fit_boosted(learner, rows.drop("slot"), 9, f"{tmp_path}/m", rows.drop("slot"))
    mine, theirs = GBTClassificationModel.load(f"{tmp_path}/m"), learner.fit(vectors)
    assert (mine.getNumTrees, mine.numFeatures) == (6, 9) and mine.treeWeights == theirs.treeWeights

    def probabilities(model):
        return [r[0] for r in model.transform(vectors).select(ml.positive_probability()).collect()]
    assert probabilities(mine) == pytest.approx(probabilities(theirs), abs=1e-5)
    assert mine.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray(), abs=1e-4)
    assert losses == pytest.approx([x / 2 for x in theirs.evaluateEachIteration(vectors)], abs=1e-5)


def test_rare_values_of_two_categories_are_found(spark, tmp_path):
    """Each category has thousands of values; one rare value of each decides the label."""
    i = F.col("id")
    rows = spark.range(30000).select(
        i.alias("transaction_id"), ((i % 3000 == 17) | (i % 2500 == 40)).cast("double").alias("label"), F.array(F.lit(0.0)).alias("numbers"),
        F.array((1 + i % 3000).cast("int"), (3001 + i % 2500).cast("int")).alias("codes"))
    fit_boosted(ml.gbt("", maxIter=1, maxDepth=2, seed=1), rows, 5501, f"{tmp_path}/m")
    used = GBTClassificationModel.load(f"{tmp_path}/m").featureImportances
    assert list(used.indices) == [18, 3041]


def test_equal_splits_go_to_the_lowest_slot(spark, tmp_path):
    """Three of thousands of values have frauds only, and equally many. The one found must not depend on how rows are stored."""
    i = F.col("id")
    value = i % 3000
    rows = spark.range(30000).select(i.alias("transaction_id"), value.isin(700, 1900, 2600).cast("double").alias("label"),
                                     F.array(F.lit(0.0)).alias("numbers"), F.array((3000 - value).cast("int")).alias("codes"))
    for maxed in (1, 2, 3):
        fit_boosted(ml.gbt("", maxIter=1, maxDepth=maxed, seed=1), rows, 3001, f"{tmp_path}/{maxed}")
        used = GBTClassificationModel.load(f"{tmp_path}/{maxed}").featureImportances
        assert list(used.indices) == [400, 1100, 2300][:maxed]


def test_blocks_are_small(spark):
    """Each round reads and stores all blocks, so a bin takes one byte where there are few."""
    i = F.col("id")
    rows = spark.range(20000).select((i % 2).cast("double").alias("label"), F.array(*[(i % k).cast("double") for k in range(2, 22)]).alias("numbers"),
                                     F.array().cast("array<int>").alias("codes"))
    blocks = boosting._blocks(rows, boosting.fit_bins(rows, 32), True)
    assert blocks.agg(F.sum(F.length("block"))).first()[0] < 20000 * 40


@pytest.mark.parametrize("patience", [None, 3])
def test_losses_of_all_rounds(spark, tmp_path, patience):
    """Labels of the validation rows are turned round, so the first round is the best one."""
    i = F.col("id")
    rows = spark.range(2000).select((i % 5 < 2).cast("double").alias("label"), F.array((i % 5).cast("double")).alias("numbers"),
                                    F.array().cast("array<int>").alias("codes")).persist()
    turned = rows.withColumn("label", 1 - F.col("label"))
    losses = fit_boosted(ml.gbt("", maxIter=13, maxDepth=2, seed=1), rows, 1, f"{tmp_path}/m", turned, patience)
    assert losses == sorted(losses) and len(losses) == (13 if patience is None else 10)
    assert GBTClassificationModel.load(f"{tmp_path}/m").getNumTrees == len(losses)
