"""The registry, weekly retraining and saved baseline versions, on a small made-up shop."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import models as ml
from txnrisk.operators.features import load_encoding, read_encoded
from txnrisk.plans import  models, notebooks
from txnrisk.sources import registry
from txnrisk.sources.tables import PAYMENTS_SCHEMA, PENDING_SCHEMA


def test_newest_entry_counts(spark, tmp_path):
    root = str(tmp_path)
    assert registry.newest(spark, root, "in_use") is None
    for version in ("one", "two", "one"):
        registry.register(spark, root, "in_use", f"{root}/{version}", auc=0.5, nothing=None)
        assert registry.newest(spark, root, "in_use").path == f"{root}/{version}"
    assert registry.newest(spark, root, "in_use").info == {"auc": "0.5"}
    assert registry.entries(spark, root).count() == 3


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Four weeks of payments made up for the test: small amounts are fraud. The last week has no fraud."""
    rng, folder, rows = random.Random(1), str(tmp_path_factory.mktemp("shop")), []
    for i in range(1200):
        time = dt.datetime(2025, 3, 3) + dt.timedelta(hours=i * 0.56)
        fraud = i % 6 == 0 and i < 900
        amount = rng.uniform(1, 8) if fraud else rng.uniform(5, 200)
        rows.append((i, str(time) if i % 50 else "N/A", i % 40, 1, ["card", "wallet", None][i % 3], "1 A St, B, C", "1.1.1.1", f"d_{i % 30}",
                     amount, fraud if i % 70 else None, time))
    table = spark.createDataFrame(rows, PAYMENTS_SCHEMA)
    table.write.parquet(f"{folder}/payments.parquet")
    table.limit(50).select(*[f.name for f in PENDING_SCHEMA]).write.parquet(f"{folder}/pending_payments.parquet")
    return folder


@pytest.fixture(scope="module", autouse=True)
def short_models():
    """Fewer rounds, so that the tests stay short."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ml, "BOOST_A", ml.BOOST_A | {"maxIter": 5, "maxDepth": 3})
        patch.setattr(ml, "GRADIENT_BOOSTING", ml.GRADIENT_BOOSTING | {"maxIter": 5})
        patch.setattr(ml, "FOREST", ml.FOREST | {"numTrees": 5, "maxDepth": 5})
        yield


def test_model_development(spark, shop):
    rows = notebooks.model_development(spark, shop).collect()
    assert {r.section for r in rows} == {"baseline", "best_version", "importance"}
    assert len([r for r in rows if r.section == "baseline"]) == 12
    assert max(r.value for r in rows if r.detail == "cumulative_percent") == pytest.approx(100)


def test_customer_frequency_counts_training_rows(spark):
    rows = spark.createDataFrame([(7, "train"), (7, "train"), (7, "test"), (8, "test"), (None, "train")], "customer_id long, split string")
    found = notebooks.with_customer_frequency(rows).collect()
    assert sorted(map(str, found)) == sorted(f"Row(customer_id={c}, split='{s}', user_transaction_frequency={n})" for c, s, n in [
        (7, "train", 2), (7, "train", 2), (7, "test", 2), (8, "test", None), (None, "train", None)])


def test_training_set(spark, shop):
    rows = {r.table: r for r in notebooks.prepare_training_set(spark, shop).collect()}
    assert set(rows) == {"train", "test", "oversampled_train"}
    assert rows["oversampled_train"].frauds * 2 == rows["oversampled_train"].rows == 2 * (rows["train"].rows - rows["train"].frauds)
    root = rows["train"].path.removesuffix("/encoded")
    names = [r["name"] for r in load_encoding(spark, f"{root}/encoding").slots.orderBy("slot").collect()]
    assert {"num__hour", "cat__device_id_d_3", "cat__city_B", "cat__country_C"} <= set(names)
    for r in read_encoded(spark, f"{root}/oversampled_train").collect():
        devices = [x for i, x in zip(r.features.indices, r.features.values) if names[i].startswith("cat__device_id_")]
        assert sum(devices) == pytest.approx(1) and (r.synthetic or len(devices) == 1)


def test_each_delivery_keeps_its_own_time_and_place(spark):
    at = dt.datetime(2025, 3, 5)
    rows = [(1, "2025-03-03 05:00:00", 9, 1, "card", "1 A St, Rome, Italy", None, "d", 5.0, True, at),
            (1, "2025-04-01 17:30:00", 9, 1, "card", "1 A St, Bonn, Germany", None, "d", 5.0, False, at)]
    found = notebooks.own_time_and_place(spark.createDataFrame(rows, PAYMENTS_SCHEMA))
    assert {tuple(r) for r in found.select("is_fraud", "hour", "day_of_week", "month", "city", "country").collect()} == {
        (True, 5, 0, 3, "Rome", "Italy"), (False, 17, 1, 4, "Bonn", "Germany")}
