"""Laws of queries whose output is not fixed row for row: approximations, splits, encodings."""

import math

import numpy as np
import pytest

from helpers import data_dir, run_sql
from txnrisk.plans import features, reports

SCALE = "odd"


def test_approx_auc_close(spark):
    source = data_dir(SCALE)
    exact = {r["model"]: r for r in reports.roc_auc(spark, source).collect()}
    for r in reports.approx_roc_auc(spark, source).collect():
        e = exact[r["model"]]
        assert (r["positives"], r["negatives"]) == (e["positives"], e["negatives"])
        assert abs(r["auc"] - e["auc"]) <= 0.005


def test_approx_density_close(spark):
    source = data_dir(SCALE)
    exact = {r["point"]: r for r in reports.score_density(spark, source).collect()}
    peak = max(r["density"] for r in exact.values())
    approx = reports.approx_score_density(spark, source).collect()
    assert len(approx) == len(exact) == 200
    for r in approx:
        assert r["x"] == pytest.approx(exact[r["point"]]["x"])
        assert abs(r["density"] - exact[r["point"]]["density"]) <= 0.01 * peak


def test_split_quotas_on_aligned_payments(spark):
    rows = features.stratified_split(spark, data_dir(SCALE)).toPandas()
    n = len(rows)
    test = rows[rows.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for cls, group in rows.groupby("is_fraud"):
        share = len(test[test.is_fraud == cls])
        assert abs(share - 0.2 * len(group)) <= 1
    again = features.stratified_split(spark, data_dir(SCALE)).toPandas()
    assert sorted(map(tuple, rows.values.tolist())) == sorted(map(tuple, again.values.tolist()))


def test_random_split_and_sample_sizes(spark):
    source = data_dir(SCALE)
    split = features.random_split(spark, source).toPandas()
    assert (split.split == "test").sum() == math.ceil(0.2 * len(split))
    n = run_sql(source, "SELECT count(*) AS n FROM payments")["n"][0]
    sample = features.exact_sample(spark, source).toPandas()
    k = math.floor(n * 0.05)
    assert len(sample) == k and (sample.sample_group == "a").sum() == math.floor(0.7 * k)


def test_feature_slots_consistent(spark):
    source = data_dir(SCALE)
    names = features.feature_names(spark, source).toPandas()
    assert list(names.slot) == sorted(names.slot) == list(range(len(names)))
    assert list(names.name[:5]) == ["num__amount", "num__time_since_last_transaction",
                                    "num__prev_timestamp_hour", "num__prev_timestamp_day",
                                    "num__prev_timestamp_weekday"]
    long = features.preprocess_features(spark, source).toPandas()
    assert set(long.slot) <= set(names.slot)
    per_row = long.groupby("transaction_id").slot.nunique()
    assert per_row.min() >= 5
