"""Reports over the log of past tuning runs and over saved feature importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import tuning_log as ops
from txnrisk.session import output_path
from txnrisk.sources.files import materialize
from txnrisk.sources.tables import read_feature_importances, read_tuning_folds

# Reference SQL (DuckDB) over views tuning_folds and feature_importances.
CV_RESULTS_SQL = """
WITH f AS (
  SELECT run_id, candidate, fold, max(f1) AS f1, max(fit_seconds) AS fit_seconds, min(family) AS family,
         min(array_to_string(list_transform(list_sort(map_entries(params)),
             lambda e: e.key || '=' || coalesce(e.value, '')), ';')) AS params_text
  FROM tuning_folds GROUP BY run_id, candidate, fold),
c AS (
  SELECT run_id, candidate, min(family) AS family, min(params_text) AS params_text, count(f1) AS folds,
         avg(f1) AS mean_f1, stddev_pop(f1) AS std_f1, avg(fit_seconds) AS mean_fit_seconds
  FROM f GROUP BY run_id, candidate)
SELECT *, CAST(rank() OVER (PARTITION BY run_id ORDER BY round(mean_f1, 12) DESC NULLS LAST) AS INTEGER) AS rank FROM c
"""

PARAM_IMPACT_SQL = f"""
WITH c AS ({CV_RESULTS_SQL}),
e AS (SELECT DISTINCT run_id, candidate,
             array_to_string(list_transform(list_sort(map_entries(params)),
                 lambda x: x.key || '=' || coalesce(x.value, '')), ';') AS params_text,
             unnest(map_keys(params)) AS param, unnest(map_values(params)) AS value
      FROM tuning_folds)
SELECT c.run_id, family, param, value, count(*) AS candidates, min(mean_f1) AS min_f1,
       avg(mean_f1) AS mean_f1, max(mean_f1) AS max_f1
FROM c JOIN e ON c.run_id = e.run_id AND c.candidate = e.candidate AND c.params_text = e.params_text
GROUP BY ALL
"""

RANK_CANDIDATES_SQL = f"SELECT run_id, candidate, mean_f1, rank FROM ({CV_RESULTS_SQL})"

CUMULATIVE_IMPORTANCE_SQL = """
SELECT run_id, model_name, feature, importance,
       CAST(row_number() OVER w AS INTEGER) AS position,
       sum(importance) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
       CASE WHEN sum(importance) OVER (PARTITION BY run_id, model_name) <> 0 THEN
         100 * sum(importance) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(importance) OVER (PARTITION BY run_id, model_name) END AS cumulative_percent
FROM feature_importances
WINDOW w AS (PARTITION BY run_id, model_name ORDER BY importance DESC, feature)
"""

IMPORTANCE_COVERAGE_SQL = f"""
SELECT run_id, model_name, count(*) AS features,
       CASE WHEN count(cumulative_percent) > 0
            THEN count(*) FILTER (WHERE round(cumulative_percent, 9) <= 95) END AS n_within,
       CAST(min(position) FILTER (WHERE round(cumulative_percent, 9) >= 95) AS BIGINT) AS n_to_reach
FROM ({CUMULATIVE_IMPORTANCE_SQL}) GROUP BY run_id, model_name
"""

TOP_FEATURES_SQL = """
SELECT run_id, model_name, rank, feature, importance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, model_name
                                    ORDER BY importance DESC, feature) AS INTEGER) AS rank
  FROM feature_importances) WHERE rank <= 10
"""


def cv_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-candidate tuning results, written partitioned by run id and returned."""
    result = ops.cv_results(read_tuning_folds(spark, source_dir))
    path = output_path(spark, source_dir, "tuning", "cv_results")
    written = materialize(result, path, partition_by=["run_id"])
    return written.select(*result.columns)


def rank_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.cv_results(read_tuning_folds(spark, source_dir)).select(
        "run_id", "candidate", "mean_f1", "rank")


def param_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.param_impact(read_tuning_folds(spark, source_dir))


def cumulative_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.cumulative_importance(read_feature_importances(spark, source_dir))


def importance_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.importance_coverage(read_feature_importances(spark, source_dir))


def top_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.top_features(read_feature_importances(spark, source_dir))
