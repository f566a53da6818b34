"""Stored histories, the daily run, reasons for flags and calibrated scores, on payments made up for the tests."""

import datetime as dt
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import calibration, components
from txnrisk.plans import  models
from txnrisk.sources.tables import PAYMENTS_SCHEMA, PENDING_SCHEMA

START = dt.datetime(2025, 3, 3)
PLACES = "transaction_id long, customer_id long, event_time timestamp_ntz"


def made_up_times(seed, n, days):
    """Payments of few customers, many at the same time, some without a customer."""
    rng = random.Random(seed)
    return [(i, rng.choice([None, 0, 0, 0, 1, 2, 3]), START + dt.timedelta(minutes=20 * rng.randrange(days * 72))) for i in range(n)]


def expected_features(old, new):
    """Gap to the previous payment and others in the past hour, by comparing every new payment with all."""
    rows = [(t, i, False, c) for i, c, t in old if c is not None] + [(t, i, True, c) for i, c, t in new if c is not None]
    out = {i: (-1.0, 0.0) for i, c, _ in new if c is None}
    for row in rows:
        if row[2]:
            same = [r for r in rows if r[3] == row[3] and r != row]
            before = [r[0] for r in same if r[:3] < row[:3]]
            gap = (row[0] - max(before)).total_seconds() if before else -1.0
            out[row[1]] = gap, float(sum(dt.timedelta(0) <= row[0] - r[0] < dt.timedelta(hours=1) for r in same))
    return out


def features_of(rows):
    return {r.transaction_id: (r.time_since_last_transaction, r.transactions_past_1hr) for r in rows.collect()}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Payments made up for the test: small amounts are fraud."""
    rng, folder, rows = random.Random(1), str(tmp_path_factory.mktemp("shop")), []
    for i in range(900):
        time, fraud = START + dt.timedelta(hours=i * 0.5), i % 5 == 0
        rows.append((i, str(time), i % 40, 1, ["card", "wallet", None][i % 3], "1 A St, B, C", "1.1.1.1", f"d_{i % 9}",
                     rng.uniform(1, 8) if fraud else rng.uniform(9, 200), fraud, time))
    table = spark.createDataFrame(rows, PAYMENTS_SCHEMA)
    table.write.parquet(f"{folder}/payments.parquet")
    new = table.limit(200).select(*[f.name for f in PENDING_SCHEMA])
    bad = new.limit(2).withColumn("timestamp", F.lit("2025-02-30 10:00:00"))
    new.union(new.limit(20)).union(bad).write.parquet(f"{folder}/pending_payments.parquet")
    return folder


@pytest.fixture(scope="module", autouse=True)
def short_models():
    """Fewer rounds, so that the tests stay short."""
    with pytest.MonkeyPatch.context() as patch:
        short = {name: (prefix, params | {"maxIter": 5, "maxDepth": 3}) for name, (prefix, params) in models.ENSEMBLE_MODELS.items()}
        patch.setattr(models, "ENSEMBLE_MODELS", short)
        yield


def test_calibration_is_the_best_rising_fit(spark):
    rng = random.Random(3)
    known = [(i, round(s, 2), rng.random() < s) for i in range(300) for s in [rng.random()]]
    scores = [(1000 + i, i / 200, None) for i in range(201)]
    table = spark.createDataFrame(known + scores, "transaction_id long, fraud_probability double, is_fraud boolean")
    model = calibration.fit_calibration(table.where("transaction_id < 1000"))
    got = {r.transaction_id: r.calibrated_probability for r in calibration.calibrate(table, model).collect()}

    places = sorted({s for _, s, _ in known})
    counts = [[f for _, s, f in known if s == place] for place in places]

    def mean(i, j):
        labels = sum(counts[i:j + 1], [])
        return sum(labels) / len(labels)

    # The best rising fit at a place is the largest, over all starts, of the smallest mean up to any end.
    fit = {p: max(min(mean(i, j) for j in range(k, len(places))) for i in range(k + 1)) for k, p in enumerate(places)}
    for i, s, _ in known:
        assert got[i] == pytest.approx(fit[s])
    assert sum(got[i] for i, *_ in known) == pytest.approx(sum(f for *_, f in known))
    ordered = [got[1000 + i] for i in range(201)]
    assert ordered == sorted(ordered)


def test_calibration_without_labels(spark):
    none = spark.createDataFrame([], "fraud_probability double, is_fraud boolean")
    assert calibration.fit_calibration(none) is None
    scores = spark.createDataFrame([(0.1234567,)], "fraud_probability double")
    assert [tuple(r) for r in calibration.calibrate(scores, None).collect()] == [(0.123457, None)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([*pairwise(range(1, 60)), (70, 71), (5, 5), (71, 70), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 60)} | {70: 70, 71: 70}
