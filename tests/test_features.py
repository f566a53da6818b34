"""The encoded feature vector, its slots and the number of rows that reach the driver."""

from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.features import encode, fit_encoding, load_encoding, numbers_and_codes

SCHEMA = "transaction_id long, amount double, age double, payment_method string, device_id string"


def test_slots_and_vectors(spark, tmp_path):
    train = spark.createDataFrame([(1, 1.0, 5.0, "b", None), (2, 3.0, 5.0, "a", "x"), (3, None, None, "b", "y")], SCHEMA)
    fit_encoding(train, f"{tmp_path}/e", ["amount", "age"])
    encoding = load_encoding(spark, f"{tmp_path}/e")
    assert [tuple(r) for r in encoding.slots.select("slot", "name").orderBy("slot").collect()] == list(enumerate([
        "num__amount", "num__age", "cat__payment_method_a", "cat__payment_method_b", "cat__device_id_x", "cat__device_id_y",
        "cat__device_id_"]))
    new = spark.createDataFrame([(1, 3.0, 6.0, "a", None), (2, None, 5.0, "unseen", "y"), (3, 1.0, None, None, "z")], SCHEMA)
    found = {r.transaction_id: r.features for r in encode(new, encoding).collect()}
    assert found[1] == Vectors.sparse(7, {0: 1.0, 1: 1.0, 2: 1.0, 6: 1.0})
    assert found[2] == Vectors.sparse(7, {0: 0.0, 1: 0.0, 5: 1.0})
    assert found[3] == Vectors.sparse(7, {0: -1.0, 1: 0.0})
    assert encode(new.limit(0), encoding).count() == 0
    codes = {r.transaction_id: (r.numbers, r.codes) for r in numbers_and_codes(encode(new, encoding), encoding).collect()}
    assert codes == {1: ([1.0, 1.0], [2, 6]), 2: ([0.0, 0.0], [None, 5]), 3: ([-1.0, 0.0], [None, None])}


def test_large_vocabulary_stays_off_the_driver(spark, tmp_path, monkeypatch):
    n = 1_000_000
    rows = spark.range(n).select(F.col("id").alias("transaction_id"), F.rand(1).alias("amount"), F.lit(1.0).alias("age"),
                                 F.lit("card").alias("payment_method"), F.concat(F.lit("d"), "id").alias("device_id"))
    received, collect = [], type(rows).collect

    def counting(df: DataFrame) -> list:
        out = collect(df)
        received.append(len(out))
        return out

    monkeypatch.setattr(type(rows), "collect", counting)
    encoding = fit_encoding(rows, f"{tmp_path}/e", ["amount", "age"])
    encoded = encode(rows, encoding)
    assert encoding.width == n + 3
    assert encoded.where(F.col("features").isNotNull()).count() == n
    assert max(received) < 100
