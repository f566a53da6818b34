"""Hand-built rows that pin the semantics of alignment, joins, metrics and sampling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import align, encoding, evaluation, ordering, sampling
from txnrisk.operators.history import add_history_features, asof_backward
from txnrisk.sources.tables import PAYMENTS_SCHEMA

T = dt.datetime


def payments(spark, rows):
    """Payments rows from (id, timestamp text, customer, amount, label) tuples; other fields blank."""
    full = [(tid, ts, cust, 1, "credit_card", None, None, "ios_1000", amt, lab,
             T(2025, 1, 1)) for tid, ts, cust, amt, lab in rows]
    return spark.createDataFrame(full, PAYMENTS_SCHEMA)


def test_window_boundaries(spark):
    rows = [(1, "2024-01-01 10:00:00", 1, 1.0, False), (2, "2024-01-01 10:30:00", 1, 1.0, False),
            (3, "2024-01-01 11:00:00", 1, 1.0, False), (4, "2024-01-01 11:00:00", 1, 1.0, False),
            (5, "2024-01-01 11:59:59.5", 1, 1.0, False), (6, "2023-12-31 23:50:00", 2, 1.0, False),
            (7, "2024-01-01 00:10:00", 2, 1.0, False)]
    out = {r["transaction_id"]: r for r in align.align_transactions(payments(spark, rows)).collect()}
    expect = {1: (-1.0, 0.0, 0, -1), 2: (1800.0, 1.0, 0, 10), 3: (1800.0, 2.0, 0, 10),
              4: (0.0, 2.0, 0, 11), 5: (3599.5, 2.0, 0, 11), 6: (-1.0, 0.0, 6, -1),
              7: (1200.0, 1.0, 0, 23)}
    for tid, (gap, vel, wd, prev_hour) in expect.items():
        r = out[tid]
        assert (r["time_since_last_transaction"], r["transactions_past_1hr"],
                r["timestamp_weekday"], r["prev_timestamp_hour"]) == (gap, vel, wd, prev_hour), tid


def test_buckets_do_not_change_features(spark):
    """A history split across many small time buckets gives the same features as one bucket."""
    rows = [(i, f"2024-01-0{1 + i // 40} {i % 24:02d}:{(7 * i) % 60:02d}:00", i % 3, 1.0, False)
            for i in range(200)]
    df = align.shop_rows(payments(spark, rows))
    a = add_history_features(df, bucket_hours=1.0).drop("event_time").collect()
    b = add_history_features(df, bucket_hours=10_000.0).drop("event_time").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_alignment_reads_its_input_twice_at_most(spark):
    """Once for payments with a customer, once for those without; steps in between are written."""
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    given = payments(spark, [(i, f"2024-01-01 10:{i:02d}:00", i % 3 or None, 1.0, False) for i in range(30)])
    counted = spark.createDataFrame(given.rdd.map(count), PAYMENTS_SCHEMA)
    assert len(align.align_transactions(counted).collect()) == 30
    assert read.value <= 60


def test_dirty_input(spark):
    rows = [(1, "junk", 5, 1.0, True), (2, None, None, float("nan"), None),
            (3, "2024-01-01 10:00:00", None, 2.0, False), (4, "2024-01-01 10:01:00", None, 2.0, False),
            (5, " 2024-01-01T10:02:00.250\t", 5, 3.0, False)]
    out = {r["transaction_id"]: r for r in
           align.align_transactions(payments(spark, rows), as_of="2025-04-07 00:00:00").collect()}
    assert out[1]["timestamp_day"] == 7 and out[1]["timestamp_hour"] == 0
    assert out[2]["amount"] is None and out[2]["is_fraud"] is None
    assert out[3]["time_since_last_transaction"] == -1.0 and out[4]["transactions_past_1hr"] == 0.0
    assert out[5]["timestamp_hour"] == 10


def test_no_rows_keeps_schema(spark):
    out = align.align_transactions(payments(spark, []))
    assert out.columns == align.ALIGNED_COLUMNS and out.count() == 0


def test_aliases(spark):
    df = spark.createDataFrame([(1, 2, 3, 4.0)], "cust_id long, user_id long, trans_id long, amt double")
    out = align.rename_aliases(df)
    assert sorted(out.columns) == ["amount", "customer_id", "transaction_id"]
    assert out.first()["customer_id"] == 1


def test_address_parts(spark):
    df = spark.createDataFrame([(1, "4 Elm Rd, Northby , Farland"), (2, "Depot"), (3, None)],
                               "transaction_id long, shipping_address string")
    df = df.withColumn("timestamp", F.lit(None).cast("string"))
    out = {r["transaction_id"]: r for r in align.calendar_address_features(df).collect()}
    assert (out[1]["city"], out[1]["country"]) == ("Northby", "Farland")
    assert (out[2]["city"], out[2]["country"]) == (None, "Depot")
    assert (out[3]["city"], out[3]["country"]) == (None, None)


def test_asof_null_payload_does_not_fall_back(spark):
    left = spark.createDataFrame([(1, 1, T(2024, 1, 1, 0, 0, 5)), (2, 1, T(2024, 1, 1, 0, 0, 10)),
                                  (3, 1, T(2024, 1, 1, 0, 0, 25)), (4, None, T(2024, 1, 1))],
                                 "transaction_id long, customer_id long, event_time timestamp_ntz")
    right = spark.createDataFrame([(10, 1, "a", T(2024, 1, 1, 0, 0, 10)), (20, 1, None, T(2024, 1, 1, 0, 0, 20))],
                                  "transaction_id long, customer_id long, tag string, event_time timestamp_ntz")
    out = {r["transaction_id"]: r["last_tag"] for r in
           asof_backward(left, right, "customer_id", ["tag"]).collect()}
    assert out == {1: None, 2: "a", 3: None, 4: None}


def scored_rows(spark):
    pairs = [(0.9, 1), (0.8, 0), (0.7, 1), (0.5, 1), (0.5, 0), (0.3, 0), (0.2, 0), (0.1, 0), (0.05, 0)]
    return spark.createDataFrame([("m", y, s) for s, y in pairs], "model string, y int, score double")


def test_metrics(spark):
    s = scored_rows(spark)
    m = evaluation.with_metrics(evaluation.confusion_counts(s)).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (3, 2, 0, 4)
    assert (m["precision"], m["recall"], m["f1"]) == pytest.approx((0.6, 1.0, 0.75))
    assert evaluation.roc_auc(s).first()["auc"] == pytest.approx(31 / 36)
    assert evaluation.average_precision(s).first()["average_precision"] == pytest.approx(34 / 45)


def test_recorded_comparison(spark):
    """Counts with 190 true negatives reproduce a recorded comparison table."""
    rows = [(4, 0, 6, 190), (1, 0, 9, 190), (9, 0, 1, 190)]
    df = spark.createDataFrame(rows, "tp long, fp long, fn long, tn long")
    got = [(round(r["accuracy"], 3), r["precision"], r["recall"], round(r["f1"], 4))
           for r in evaluation.with_metrics(df).collect()]
    assert got == [(0.97, 1.0, 0.4, 0.5714), (0.955, 1.0, 0.1, 0.1818), (0.995, 1.0, 0.9, 0.9474)]


def test_roc_curve_starts_at_origin(spark):
    pts = evaluation.roc_curve(scored_rows(spark)).orderBy("point").collect()
    assert pts[0]["threshold"] is None and (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    assert [p["point"] for p in pts] == list(range(len(pts)))


def test_scaling_and_one_hot(spark):
    fit = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    stats = encoding.fit_scaling(fit, ["x"])
    out = [r["x"] for r in encoding.apply_scaling(fit, stats, keep=()).collect()]
    assert out == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    vocab = encoding.sorted_vocabulary(spark.createDataFrame([("b",), ("a",)], "c string"), "c")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "transaction_id long, c string")
    slots = {r["transaction_id"]: r["slot"] for r in encoding.one_hot_long(rows, {"c": vocab}).collect()}
    assert slots == {1: 0, 2: 1, 3: None}


def test_stratified_split_quotas(spark):
    rows = spark.createDataFrame([(i, i < 50) for i in range(1000)], "transaction_id long, is_fraud boolean")
    out = sampling.stratified_split(rows).groupBy("is_fraud", "split").count().collect()
    counts = {(r["is_fraud"], r["split"]): r["count"] for r in out}
    assert counts == {(False, "test"): 190, (True, "test"): 10, (False, "train"): 760, (True, "train"): 40}


def test_split_orders_few_rows_and_takes_the_first(spark, monkeypatch):
    """Test rows are the first of their class in the whole order, though only rows near the border are put in order."""
    rows = spark.range(30_000).selectExpr("id % 20000 as transaction_id", "id % 10 = 0 as is_fraud")
    in_order, sizes = sampling._ordered, []
    first = in_order(rows, "transaction_id", 42, "split", ["is_fraud"]).collect()
    quotas = {False: 5400, True: 600}
    expected = {r.transaction_id: n for r in first if (n := min(r._copies, quotas[r.is_fraud] - r._before)) > 0}

    def counted(part, *args):
        sizes.append(part.count())
        return in_order(part, *args)

    monkeypatch.setattr(sampling, "_ordered", counted)
    out = sampling.stratified_split(rows)
    assert out.count() == 30_000
    assert {r.transaction_id: r["count"] for r in out.where("split = 'test'").groupBy("transaction_id").count().collect()} == expected
    assert sum(sizes) < 200


def test_split_ignores_partitioning(spark):
    rows = spark.createDataFrame([(i % 300, i % 7 == 0) for i in range(900)],
                                 "transaction_id long, is_fraud boolean")
    a = sampling.stratified_split(rows.repartition(1)).collect()
    b = sampling.stratified_split(rows.repartition(13)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_folds_balanced(spark):
    rows = spark.createDataFrame([(i, i % 9 == 0) for i in range(103)] + [(5, False)] * 4,
                                 "transaction_id long, is_fraud boolean")
    out = sampling.stratified_folds(rows)
    per = out.groupBy("is_fraud", "fold").count().collect()
    for cls in (True, False):
        sizes = [r["count"] for r in per if r["is_fraud"] == cls]
        assert max(sizes) - min(sizes) <= 1
    totals = [r["count"] for r in out.groupBy("fold").count().collect()]
    assert max(totals) - min(totals) <= 1 and sum(totals) == 107


def test_exact_sample_size(spark):
    rows = spark.createDataFrame([(i, i % 4) for i in range(1001)], "transaction_id long, customer_id long")
    out = sampling.exact_sample(rows).groupBy("sample_group").count().collect()
    assert {r["sample_group"]: r["count"] for r in out} == {"a": 35, "b": 15}


def test_running_total_across_buckets(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "x long")
    out = ordering.running_total(df, [F.col("x")], (F.col("x") / 37).cast("int"))
    assert all(r["x"] == r["_before"] for r in out.collect())


def test_saved_models_belong_to_their_data(spark, tmp_path):
    from txnrisk.plans.models import _model_dir
    table = f"{tmp_path}/payments.parquet"
    spark.range(10).write.parquet(table)
    first = _model_dir(spark, str(tmp_path), "boost_a")
    assert first == _model_dir(spark, str(tmp_path), "boost_a")
    spark.range(5).write.mode("overwrite").parquet(table)
    assert first != _model_dir(spark, str(tmp_path), "boost_a")


def test_clean_aligned_feed_zeroes_previous_times(spark):
    from helpers import data_dir
    from txnrisk.plans import align
    cleaned = align.clean_aligned_feed(spark, data_dir("sf0.001"))
    aligned = align.align_partner_feed(spark, data_dir("sf0.001"))
    zeroed = [c for c in aligned.columns if c.startswith("prev_timestamp_")]
    assert cleaned.schema.simpleString() == aligned.schema.simpleString()
    assert cleaned.select(zeroed).distinct().collect() == [(0, 0, 0)]
    assert cleaned.drop(*zeroed).exceptAll(aligned.drop(*zeroed)).count() == 0
