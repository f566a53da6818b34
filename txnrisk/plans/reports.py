"""Score jobs and reports: latest upstream scores, the ensemble, and its evaluation.

``latest_risk_scores`` keeps a table keyed by (transaction, scorer) that only
newer scores replace; everything after it starts from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators import distribution as dist
from txnrisk.operators import evaluation as ev
from txnrisk.operators import scores as sc
from txnrisk.operators.quantiles import box_stats
from txnrisk.session import output_path, tune_session
from txnrisk.streaming.upsert import latest_score_table
from txnrisk.sources.tables import read_payments, read_risk_scores

MODEL_ORDER = ["scorer_a", "scorer_b", "ensemble"]
MODEL_COLUMNS = {"scorer_a": "score_a", "scorer_b": "score_b", "ensemble": "fraud_probability"}

# Reference SQL (DuckDB) over views risk_scores and payments.
LATEST_RISK_SCORES_SQL = """
SELECT transaction_id, scorer, r.score, r.scored_at::TIMESTAMP AS scored_at FROM (
  SELECT transaction_id, scorer,
         arg_max({'score': CASE WHEN isnan(score) THEN NULL ELSE score END, 'scored_at': scored_at},
                 (scored_at, coalesce(CASE WHEN isnan(score) THEN NULL ELSE score END, -1e308))) AS r
  FROM risk_scores GROUP BY transaction_id, scorer)
"""

ENSEMBLE_SCORES_SQL = f"""
WITH l AS ({LATEST_RISK_SCORES_SQL}),
w AS (SELECT transaction_id, max(score) FILTER (WHERE scorer = 'scorer_a') AS score_a,
             max(score) FILTER (WHERE scorer = 'scorer_b') AS score_b FROM l GROUP BY transaction_id)
SELECT transaction_id, score_a, score_b, (score_a + score_b) / 2 AS fraud_probability,
       CASE WHEN (score_a + score_b) / 2 >= 0.5 THEN 1 WHEN (score_a + score_b) / 2 < 0.5 THEN 0 END
         AS predicted_fraud
FROM w
"""

LABELLED_SCORES_SQL = f"""
WITH e AS ({ENSEMBLE_SCORES_SQL}),
p AS (
  SELECT transaction_id, bool_or(is_fraud) AS is_fraud,
         arg_max({{'customer_id': customer_id, 'payment_method': payment_method,
                  'amount': CASE WHEN isnan(amount) THEN NULL ELSE amount END,
                  'event_time': CASE WHEN regexp_full_match(regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g'),
                   '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
                   THEN try_cast(regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g') AS TIMESTAMP) END}},
                 (ingested_at, coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, -1e308),
                  coalesce(customer_id, -9223372036854775807), coalesce(payment_method, ''),
                  coalesce(CASE WHEN regexp_full_match(regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g'),
                   '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
                   THEN try_cast(regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g') AS TIMESTAMP) END,
                   TIMESTAMP '0001-01-01'))) AS d
  FROM payments GROUP BY transaction_id HAVING bool_or(is_fraud) IS NOT NULL)
SELECT transaction_id, d.customer_id, d.payment_method, d.amount, d.event_time, is_fraud,
       fraud_probability, predicted_fraud
FROM e JOIN p USING (transaction_id) WHERE fraud_probability IS NOT NULL
"""

PREDICTION_SUMMARY_SQL = f"""
WITH e AS ({ENSEMBLE_SCORES_SQL})
SELECT count(*) AS total_rows, count(*) FILTER (WHERE predicted_fraud = 1) AS flagged_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE predicted_fraud = 1) / count(*) END
         AS flagged_percent
FROM e WHERE fraud_probability IS NOT NULL
"""

ACTUAL_VS_PREDICTED_SQL = f"""
WITH l AS ({LABELLED_SCORES_SQL})
SELECT is_fraud, predicted_fraud, count(*) AS rows FROM l GROUP BY ALL
"""

TOP_RISK_SQL = f"""
WITH l AS ({LABELLED_SCORES_SQL})
SELECT CAST(row_number() OVER (ORDER BY fraud_probability DESC, transaction_id) AS INTEGER) AS rank,
       transaction_id, customer_id, amount, fraud_probability, predicted_fraud
FROM l ORDER BY fraud_probability DESC, transaction_id LIMIT 10
"""

_LONG_SQL = f"""
WITH l AS ({LABELLED_SCORES_SQL.replace('fraud_probability, predicted_fraud',
                                         'fraud_probability, predicted_fraud, score_a, score_b')}),
s AS (SELECT 'scorer_a' AS model, CASE WHEN is_fraud THEN 1 ELSE 0 END AS y, score_a AS score FROM l
      UNION ALL SELECT 'scorer_b', CASE WHEN is_fraud THEN 1 ELSE 0 END, score_b FROM l
      UNION ALL SELECT 'ensemble', CASE WHEN is_fraud THEN 1 ELSE 0 END, fraud_probability FROM l)
"""

BINARY_METRICS_SQL = _LONG_SQL + """,
c AS (SELECT model, count(*) FILTER (WHERE score >= 0.5 AND y = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.5 AND y = 0) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND y = 1) AS fn,
             count(*) FILTER (WHERE score < 0.5 AND y = 0) AS tn FROM s GROUP BY model)
SELECT model, tp, fp, fn, tn,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c
"""

CONFUSION_MATRIX_SQL = _LONG_SQL + """
SELECT a.actual, p.predicted,
       count(s.model) AS rows
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN s ON s.model = 'ensemble' AND s.y = a.actual
           AND (CASE WHEN s.score >= 0.5 THEN 1 ELSE 0 END) = p.predicted
GROUP BY ALL
"""

ROC_AUC_SQL = _LONG_SQL + """
SELECT model, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives,
  CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN
   (sum(r) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
   / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0)) END AS auc
FROM (SELECT model, y, rank() OVER (PARTITION BY model ORDER BY score)
             + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS r FROM s)
GROUP BY model
"""

AVERAGE_PRECISION_SQL = _LONG_SQL + """,
d AS (SELECT model, score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM s GROUP BY model, score),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tps,
             sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fps,
             sum(pos) OVER (PARTITION BY model) AS p FROM d)
SELECT model, CASE WHEN max(p) > 0 THEN sum(pos * tps / (tps + fps)) / max(p) END AS average_precision
FROM c GROUP BY model
"""

THRESHOLD_SWEEP_SQL = _LONG_SQL + """
SELECT model, t / 20.0 AS threshold, tp, fp, fn, tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT model, t, count(*) FILTER (WHERE score >= t / 20.0 AND y = 1) AS tp,
             count(*) FILTER (WHERE score >= t / 20.0 AND y = 0) AS fp,
             count(*) FILTER (WHERE score < t / 20.0 AND y = 1) AS fn,
             count(*) FILTER (WHERE score < t / 20.0 AND y = 0) AS tn
      FROM s CROSS JOIN range(0, 21) g(t) GROUP BY model, t)
"""

_ENSEMBLE_STEPS_SQL = _LONG_SQL + """,
d AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM s WHERE model = 'ensemble' AND score IS NOT NULL GROUP BY score),
c AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tps, sum(neg) OVER (ORDER BY score DESC) AS fps,
             sum(pos) OVER () AS p, sum(neg) OVER () AS n,
             row_number() OVER (ORDER BY score DESC) - 1 AS k, count(*) OVER () AS cnt,
             lead(pos) OVER (ORDER BY score DESC) AS next_pos, lead(neg) OVER (ORDER BY score DESC) AS next_neg
      FROM d)"""

ROC_CURVE_SQL = _ENSEMBLE_STEPS_SQL + """,
pts AS (SELECT NULL::DOUBLE AS threshold, 0 AS tps, 0 AS fps, max(p) AS p, max(n) AS n FROM c HAVING count(*) > 0
        UNION ALL
        SELECT score, tps, fps, p, n FROM c
        WHERE NOT (k > 0 AND k < cnt - 1 AND next_pos = pos AND next_neg = neg))
SELECT CAST(row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1 AS INTEGER) AS point, threshold,
       CASE WHEN n > 0 THEN fps / n END AS fpr, CASE WHEN p > 0 THEN tps / p END AS tpr
FROM pts
"""

PR_CURVE_SQL = _ENSEMBLE_STEPS_SQL + """,
cut AS (SELECT max(score) AS cut FROM c WHERE tps = p AND p > 0)
SELECT score AS threshold, tps / (tps + fps) AS precision, tps / p AS recall
FROM c, cut WHERE p > 0 AND score >= cut.cut
UNION ALL
SELECT NULL, 1.0, 0.0 FROM cut WHERE cut.cut IS NOT NULL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH m AS ({BINARY_METRICS_SQL}),
e AS (SELECT tp, fp, fn, tn, tp + fp + fn + tn AS n,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0,
             precision AS p1, recall AS r1, f1 AS f1_1, accuracy FROM m WHERE model = 'ensemble')
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM e
UNION ALL SELECT '1', p1, r1, f1_1, tp + fn FROM e
UNION ALL SELECT 'accuracy', NULL, NULL, accuracy, n FROM e
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_1) / 2, n FROM e
UNION ALL SELECT 'weighted avg', coalesce((p0 * (tn + fp) + p1 * (tp + fn)) / nullif(n, 0), 0),
                 coalesce((r0 * (tn + fp) + r1 * (tp + fn)) / nullif(n, 0), 0),
                 coalesce((f0 * (tn + fp) + f1_1 * (tp + fn)) / nullif(n, 0), 0), n FROM e
"""

BEST_SCORER_SQL = f"""
SELECT model, f1, precision, recall FROM ({BINARY_METRICS_SQL})
ORDER BY f1 DESC, list_position(['scorer_a', 'scorer_b', 'ensemble'], model) LIMIT 1
"""

SCORE_HISTOGRAM_SQL = f"""
WITH e AS ({ENSEMBLE_SCORES_SQL}),
v AS (SELECT fraud_probability AS x FROM e WHERE fraud_probability IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((x - lo) * 30 / (hi - lo)) AS INTEGER), 29) END
             AS bin, count(*) AS rows FROM v, r GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 30 AS lower,
       CASE WHEN g.bin = 29 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 30 END AS upper,
       coalesce(b.rows, 0) AS rows
FROM range(0, 30) g(bin) CROSS JOIN r LEFT JOIN b ON b.bin = g.bin WHERE r.n > 0
"""

SCORE_DENSITY_SQL = f"""
WITH e AS ({ENSEMBLE_SCORES_SQL}),
v AS (SELECT fraud_probability AS x FROM e WHERE fraud_probability IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT CAST(p AS INTEGER) AS point,
             CASE WHEN p = 199 THEN hi ELSE lo + p * (hi - lo) / 199.0 END AS gx, n, h
      FROM range(0, 200) t(p), s)
SELECT point, gx AS x, sum(exp(-0.5 * ((gx - x) / h) ^ 2) / sqrt(2 * pi())) / (n * h) AS density
FROM g, v GROUP BY point, gx, n, h
"""

AMOUNT_VS_SCORE_SQL = f"""
WITH l AS ({LABELLED_SCORES_SQL}),
v AS (SELECT * FROM l WHERE amount IS NOT NULL),
r AS (SELECT min(amount) AS lo, max(amount) AS hi FROM v)
SELECT predicted_fraud,
       CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor(20 * (amount - lo) / (hi - lo)), 19) END AS INTEGER)
         AS amount_bin,
       CAST(least(floor(20 * fraud_probability), 19) AS INTEGER) AS score_bin, count(*) AS rows
FROM v, r GROUP BY ALL
"""

SCORE_BY_WEEKDAY_SQL = f"""
WITH l AS ({LABELLED_SCORES_SQL})
SELECT CAST(isodow(event_time) - 1 AS INTEGER) AS weekday, count(*) AS rows,
       avg(fraud_probability) AS mean_score, stddev_samp(fraud_probability) AS std_score,
       avg(fraud_probability) - 1.96 * stddev_samp(fraud_probability) / sqrt(count(*)) AS ci_low,
       avg(fraud_probability) + 1.96 * stddev_samp(fraud_probability) / sqrt(count(*)) AS ci_high
FROM l WHERE event_time IS NOT NULL GROUP BY 1
"""

SCORE_BOX_BY_PAYMENT_SQL = f"""
WITH l AS ({LABELLED_SCORES_SQL}),
v AS (SELECT payment_method, fraud_probability AS x FROM l WHERE payment_method IS NOT NULL
      AND payment_method IN (SELECT payment_method FROM l GROUP BY 1 HAVING count(*) > 1)),
q AS (SELECT payment_method, count(*) AS rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1),
w AS (SELECT q.*, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN v USING (payment_method) GROUP BY ALL)
SELECT w.payment_method, rows, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE x < lower_whisker OR x > upper_whisker) AS outliers
FROM w JOIN v USING (payment_method) GROUP BY ALL
"""


def latest_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all upstream scores into the keyed latest-score table and return it.

    The merge takes the table already saved for this input (if any) together
    with the incoming rows and keeps the newest per key, so applying the same
    input twice changes nothing, and a rerun after a stop rebuilds the same
    table.
    """
    tune_session(spark)
    incoming = read_risk_scores(spark, source_dir)
    path = output_path(spark, source_dir, "scores", "latest")
    return latest_score_table(spark, path).upsert(incoming)


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.latest_scores(read_risk_scores(spark, source_dir))


def ensemble_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.ensemble_scores(_latest(spark, source_dir))


def _labelled_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.labelled_scores(ensemble_scores(spark, source_dir), read_payments(spark, source_dir))


def labelled_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _labelled_all(spark, source_dir).drop("score_a", "score_b")


def prediction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    scored = ensemble_scores(spark, source_dir).where(F.col("fraud_probability").isNotNull())
    return scored.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count_if(F.col("predicted_fraud") == 1).alias("flagged_rows")).withColumn(
        "flagged_percent", F.try_divide(F.col("flagged_rows") * 100.0, F.col("total_rows")))


def actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    return (labelled_scores(spark, source_dir).groupBy("is_fraud", "predicted_fraud")
            .agg(F.count(F.lit(1)).alias("rows")))


def top_risk(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k highest fraud probabilities (a top-k report; Spark plans it as a bounded top-k)."""
    top = (labelled_scores(spark, source_dir)
           .orderBy(F.col("fraud_probability").desc(), F.col("transaction_id")).limit(k))
    # The window runs over the k rows left after the limit.
    order = Window.orderBy(F.col("fraud_probability").desc(), F.col("transaction_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
        "transaction_id", "customer_id", "amount", "fraud_probability", "predicted_fraud")


def _long(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.long_scores(_labelled_all(spark, source_dir), MODEL_COLUMNS)


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.with_metrics(ev.confusion_counts(_long(spark, source_dir)))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.confusion_cells(ev.confusion_totals(_long(spark, source_dir).where(F.col("model") == "ensemble")))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = ev.confusion_counts(_long(spark, source_dir).where(F.col("model") == "ensemble"))
    return ev.classification_report(counts)


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.roc_curve(_long(spark, source_dir).where(F.col("model") == "ensemble")).drop("model")


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.roc_auc(_long(spark, source_dir))


def approx_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.approx_roc_auc(_long(spark, source_dir))


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.pr_curve(_long(spark, source_dir).where(F.col("model") == "ensemble")).drop("model")


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.average_precision(_long(spark, source_dir))


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.threshold_sweep(_long(spark, source_dir))


def best_scorer(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.best_model(binary_metrics(spark, source_dir), MODEL_ORDER)


def score_box_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = labelled_scores(spark, source_dir).where(F.col("payment_method").isNotNull())
    big = (rows.groupBy("payment_method").count().where(F.col("count") > 1).select("payment_method"))
    kept = rows.join(big, "payment_method", "left_semi")
    return box_stats(kept, "fraud_probability", strata=["payment_method"])


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.histogram(ensemble_scores(spark, source_dir), "fraud_probability", bins=30)


def score_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.kernel_density(ensemble_scores(spark, source_dir), "fraud_probability", points=200)


def approx_score_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.binned_kernel_density(ensemble_scores(spark, source_dir), "fraud_probability", points=200)


def amount_vs_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.amount_vs_score(labelled_scores(spark, source_dir))


def score_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.mean_by_weekday(labelled_scores(spark, source_dir))
