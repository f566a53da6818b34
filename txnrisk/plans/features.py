"""Feature preparation jobs: frequencies, codes, scaling, one-hot encoding, splits and folds.

Fitting always uses aligned payments and applying uses aligned pending
payments, so pending rows never influence a fitted statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import encoding as enc
from txnrisk.operators import sampling
from txnrisk.plans.align import align_transactions, aligned_pending
from txnrisk.session import output_path
from txnrisk.sources.files import store
from txnrisk.sources.tables import read_payments

# Reference SQL (DuckDB) over view payments.
CUSTOMER_FREQUENCY_SQL = """
SELECT transaction_id, customer_id,
       CASE WHEN customer_id IS NOT NULL THEN count(*) OVER (PARTITION BY customer_id) END
         AS user_transaction_frequency
FROM payments
"""

CATEGORY_CODES_SQL = """
WITH m AS (SELECT payment_method AS v, CAST(row_number() OVER (ORDER BY payment_method) - 1 AS INTEGER) AS c
           FROM (SELECT DISTINCT payment_method FROM payments WHERE payment_method IS NOT NULL)),
d AS (SELECT device_id AS v, CAST(row_number() OVER (ORDER BY device_id) - 1 AS INTEGER) AS c
      FROM (SELECT DISTINCT device_id FROM payments WHERE device_id IS NOT NULL))
SELECT p.transaction_id, coalesce(m.c, -1) AS payment_method_code, coalesce(d.c, -1) AS device_id_code
FROM payments p LEFT JOIN m ON p.payment_method = m.v LEFT JOIN d ON p.device_id = d.v
"""


def customer_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment with its customer's row count over the whole table (NULL customer: NULL)."""
    payments = read_payments(spark, source_dir)
    counts = (payments.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("user_transaction_frequency")))
    return (payments.select("transaction_id", "customer_id")
            .join(counts, "customer_id", "left")
            .select("transaction_id", "customer_id", "user_transaction_frequency"))


def category_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return enc.category_codes(read_payments(spark, source_dir), enc.CATEGORICAL_FEATURES)


def _scaling_stats(spark: SparkSession, source_dir: str) -> dict:
    stats = enc.fit_scaling(align_transactions(spark, source_dir))
    rows = [(c, m, s) for c, (m, s) in stats.items()]
    table = spark.createDataFrame(rows, "column_name string, mean double, std double")
    store(table.coalesce(1), output_path(spark, source_dir, "preprocessing", "scaling"))
    return stats


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned pending payments scaled with statistics fitted (and saved) on aligned payments."""
    stats = _scaling_stats(spark, source_dir)
    return enc.apply_scaling(aligned_pending(spark, source_dir), stats)


def vocabularies(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Fitted vocabularies (NULL last when present), written once and read back."""
    payments = read_payments(spark, source_dir)
    out = {}
    for c in enc.CATEGORICAL_FEATURES:
        path = output_path(spark, source_dir, "preprocessing", f"vocabulary_{c}")
        out[c] = store(enc.sorted_vocabulary(payments, c, null_last=True), path)
    return out


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    from txnrisk.sources.tables import read_pending
    return enc.one_hot_long(read_pending(spark, source_dir), vocabularies(spark, source_dir))


def feature_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return enc.feature_slots(vocabularies(spark, source_dir))


def preprocess_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled numerics and in-vocabulary one-hot slots of each aligned pending row, long form."""
    stats = _scaling_stats(spark, source_dir)
    vocabs = vocabularies(spark, source_dir)
    names = enc.feature_slots(vocabs)
    pending = aligned_pending(spark, source_dir)
    numeric_cells = F.array(*[F.struct(F.lit(i).alias("slot"), enc.scaled(c, *stats[c]).alias("value"))
                              for i, c in enumerate(enc.NUMERIC_FEATURES)])
    numeric = pending.select("transaction_id", F.inline(numeric_cells))
    offset = len(enc.NUMERIC_FEATURES)
    cats = []
    for c in enc.CATEGORICAL_FEATURES:
        vocab = vocabs[c]
        v = vocab.select(F.col("value").alias("_value"), (F.col("code") + F.lit(offset)).alias("slot"))
        r = pending.select("transaction_id", F.col(c).alias("_x"))
        cats.append(r.join(v, r["_x"].eqNullSafe(v["_value"]))
                    .select("transaction_id", F.col("slot").cast("int").alias("slot"), F.lit(1.0).alias("value")))
        offset += vocab.count()
    longf = numeric
    for part in cats:
        longf = longf.unionByName(part)
    return longf.join(names, "slot").select("transaction_id", "slot", "name", "value")


def labelled_aligned(spark: SparkSession, source_dir: str) -> DataFrame:
    return align_transactions(spark, source_dir).where(F.col("is_fraud").isNotNull())


def split_table(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Aligned labelled payments with a stratified 80/20 ``split``, stored in a new folder, partitioned by split."""
    rows = sampling.stratified_split(labelled_aligned(spark, source_dir), seed=seed)
    path = output_path(spark, source_dir, "splits", f"stratified_seed{seed}")
    return store(rows, path, partition_by=["split"])


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_table(spark, source_dir).select("transaction_id", "is_fraud", "split")


def random_split(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = align_transactions(spark, source_dir)
    return sampling.random_split(rows).select("transaction_id", "split")


def exact_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = read_payments(spark, source_dir)
    return sampling.exact_sample(rows).select("transaction_id", "customer_id", "sample_group")


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = labelled_aligned(spark, source_dir)
    return sampling.stratified_folds(rows).select("transaction_id", "is_fraud",
                                                  F.col("fold").cast("int").alias("fold"))
