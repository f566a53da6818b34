"""Feed alignment, CSV files, numeric tables and drift on small rows made up for the tests."""

import pytest

from txnrisk.operators import align
from txnrisk.operators.encoding import sorted_vocabulary
from txnrisk.sources.files import read_csv, write_csv


def test_csv_keeps_text(spark, tmp_path):
    texts = ['a "quoted" word', "two\nlines", "back\\slash", " spaces ", "comma, too", "cr\r\nlf", None]
    path = write_csv(spark.createDataFrame([(t, "x") for t in texts], "a string, b string"), str(tmp_path / "csv"))
    assert {r["a"] for r in read_csv(spark, path).collect()} == set(texts)


def test_feed_with_a_misfit_keeps_the_column_as_text(spark):
    feed = spark.createDataFrame([("1", "2.5", "7", "2025-03-03 10:00:00"), ("2", "free", "7", "2025-03-03 10:01:00")],
                                 "trans_id string, price string, user_id string, date string")
    got = align.align_feed(feed).orderBy("transaction_id")
    assert dict(got.dtypes)["amount"] == "string" and dict(got.dtypes)["customer_id"] == "bigint"
    assert "is_fraud" not in got.columns
    assert [(r["amount"], r["time_since_last_transaction"]) for r in got.collect()] == [("2.5", -1.0), ("free", 60.0)]


def test_vocabulary_with_one_shared_prefix(spark):
    rows = spark.range(5000).selectExpr("format_string('device_%05d', id) as c")
    assert all(int(r["value"][-5:]) == r["code"] for r in sorted_vocabulary(rows, "c").collect())
