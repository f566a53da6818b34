"""Evaluation of scores against labels: confusion counts, metrics, curves and areas.

Inputs are long tables of (model, label, score). Curves and areas are built
from one row per (model, distinct score) with its positive and negative
counts; running counts over that table come from ``running_total``, so no
step sorts all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.ordering import running_totals, unit_bucket


def long_scores(df: DataFrame, models: dict[str, str], label: str = "is_fraud") -> DataFrame:
    """(model, y, score) rows from one column per model; y is 1 for a true label."""
    cells = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).cast("double").alias("score"))
                      for m, c in models.items()])
    return df.select(F.when(F.col(label), 1).otherwise(0).alias("y"), F.inline(cells))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _confusion(threshold: float) -> list[Column]:
    pred = F.col("score") >= F.lit(threshold)
    pos = F.col("y") == 1
    return [F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
            F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn")]


def confusion_counts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn per model with fraud predicted at score >= threshold."""
    return scored.groupBy("model").agg(*_confusion(threshold))


def confusion_totals(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn over all rows: always one row, zeros without input."""
    return scored.agg(*_confusion(threshold))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, fraud-class precision, recall and F1 from tp, fp, fn, tn (0 on a zero denominator)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        *counts.columns,
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def confusion_cells(counts_row: DataFrame) -> DataFrame:
    """The four (actual, predicted) cells of one model's counts, as rows."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")))
    return counts_row.select(F.inline(cells))


def classification_report(counts_row: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f1_1 = _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_0 = _ratio(2 * tn, 2 * tn + fn + fp)
    s0, s1 = tn + fp, tp + fn

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    null = F.lit(None).cast("double")
    cells = F.array(
        row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1),
        row("accuracy", null, null, _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n))
    return counts_row.select(F.inline(cells))


def score_steps(scored: DataFrame, keep_bucket: bool = False) -> DataFrame:
    """One row per (model, distinct score), descending, with the counts at and above it.

    Columns: model, score, pos, neg (rows at the score), tp_before, fp_before
    (rows strictly above), k (distinct scores above), tps, fps (rows at or above), P, N (class totals).
    Scores are expected in [0, 1]; they only steer the bucketing.
    """
    steps = (scored.where(F.col("score").isNotNull() & ~F.isnan("score"))
             .groupBy("model", "score")
             .agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")))
    steps = running_totals(steps, [F.col("score").desc()], unit_bucket(F.col("score"), descending=True),
                           {"tp_before": F.col("pos"), "fp_before": F.col("neg"), "k": F.lit(1)}, ["model"], keep_bucket)
    totals = steps.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (steps.join(F.broadcast(totals), "model")
            .withColumn("tps", F.col("tp_before") + F.col("pos"))
            .withColumn("fps", F.col("fp_before") + F.col("neg")))


def roc_auc(scored: DataFrame) -> DataFrame:
    """Per model: positives, negatives and the ROC area with half credit for ties."""
    steps = score_steps(scored)
    area = steps.groupBy("model").agg(
        F.sum(F.col("neg") * (F.col("tp_before") + F.col("pos") / 2.0)).alias("_pairs"),
        F.first("P").alias("positives"), F.first("N").alias("negatives"))
    return area.select("model", "positives", "negatives",
                       F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                              F.col("_pairs") / (F.col("positives") * F.col("negatives")))
                       .alias("auc"))


def average_precision(scored: DataFrame) -> DataFrame:
    """Per model: the sum of recall steps times precision over distinct scores, descending."""
    steps = score_steps(scored)
    ap = steps.groupBy("model").agg(
        F.sum(F.col("pos") * F.col("tps") / (F.col("tps") + F.col("fps"))).alias("_s"),
        F.first("P").alias("_P"))
    return ap.select("model", F.when(F.col("_P") > 0, F.col("_s") / F.col("_P"))
                     .alias("average_precision"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """ROC points per model from (0, 0), dropping collinear inner points.

    Point i lies on the line through its neighbours exactly when the next distinct score has the same
    positive and negative counts as score i. Within a bucket of scores that is the next row; behind the last row of a
    bucket comes the first of the next one, taken from a small table of buckets.
    """
    steps = score_steps(scored, keep_bucket=True)
    own, at = Window.partitionBy("model", "_bk").orderBy(F.desc("score")), F.struct("pos", "neg")
    firsts = steps.groupBy("model", "_bk").agg(F.max_by(at, "score").alias("first"))
    by_bucket = Window.partitionBy("model").orderBy("_bk")
    firsts = firsts.select("model", "_bk", F.lead("first").over(by_bucket).alias("first_of_next"))
    rows = steps.withColumn("next", F.lead(at).over(own)).join(F.broadcast(firsts), ["model", "_bk"])
    following = F.coalesce("next", "first_of_next")
    kept = rows.where((F.col("k") == 0) | following.isNull() | (following != at))
    kept = running_totals(kept, [F.desc("score")], F.col("_bk"), {"point": F.lit(1)}, ["model"])

    def ratio(count: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(count) / F.col(total))

    curve = kept.select("model", (F.col("point") + 1).cast("int").alias("point"), F.col("score").alias("threshold"),
                        ratio("fps", "N").alias("fpr"), ratio("tps", "P").alias("tpr"), "k", "P", "N")
    zero, start = F.lit(0.0), F.lit(None).cast("double")
    # The start point stands before the first distinct score.
    with_start = F.when(F.col("k") == 0, F.array(
        F.struct(F.lit(0).alias("point"), start.alias("threshold"), F.when(F.col("N") > 0, zero).alias("fpr"),
                 F.when(F.col("P") > 0, zero).alias("tpr")), F.struct("point", "threshold", "fpr", "tpr"))).otherwise(
        F.array(F.struct("point", "threshold", "fpr", "tpr")))
    return curve.select("model", F.inline(with_start))


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall per distinct threshold down to full recall, plus the end point."""
    steps = score_steps(scored).where(F.col("P") > 0)
    full = steps.where(F.col("tps") == F.col("P")).groupBy("model").agg(
        F.max("score").alias("_cut"))
    kept = steps.join(F.broadcast(full), "model").where(F.col("score") >= F.col("_cut"))
    rows = kept.select("model", F.col("score").alias("threshold"),
                       (F.col("tps") / (F.col("tps") + F.col("fps"))).alias("precision"),
                       (F.col("tps") / F.col("P")).alias("recall"))
    end = full.select("model", F.lit(None).cast("double").alias("threshold"),
                      F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return rows.unionByName(end)


def threshold_sweep(scored: DataFrame, steps: int = 20) -> DataFrame:
    """Counts and metrics per model at thresholds k / steps for k = 0..steps.

    Each row lands in the highest grid step at or below its score, so the
    counts at a threshold are sums over the steps at and above it.
    """
    s = F.col("score")
    k = F.floor(s * steps).cast("int")
    k = F.when(s < k / F.lit(float(steps)), k - 1).when(s >= (k + 1) / F.lit(float(steps)), k + 1).otherwise(k)
    k = F.when(k < 0, F.lit(-1)).when(k > steps, F.lit(steps)).otherwise(k)
    binned = (scored.where(s.isNotNull()).withColumn("_k", k)
              .groupBy("model", "_k").agg(F.count_if(F.col("y") == 1).alias("_p"),
                                         F.count_if(F.col("y") == 0).alias("_n")))
    grid = scored.sparkSession.range(0, steps + 1).select(F.col("id").cast("int").alias("_t"))
    models = binned.select("model").distinct()
    cells = models.crossJoin(F.broadcast(grid))
    j = cells.join(binned, "model")
    agg = j.groupBy("model", "_t").agg(
        F.sum(F.when(F.col("_k") >= F.col("_t"), F.col("_p")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("_k") >= F.col("_t"), F.col("_n")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("_k") < F.col("_t"), F.col("_p")).otherwise(0)).alias("fn"),
        F.sum(F.when(F.col("_k") < F.col("_t"), F.col("_n")).otherwise(0)).alias("tn"))
    out = with_metrics(agg.select("model", (F.col("_t") / F.lit(float(steps))).alias("threshold"),
                                  *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")]))
    return out.drop("accuracy")


def best_model(metrics: DataFrame, order: Sequence[str]) -> DataFrame:
    """The model with the greatest f1; ties go to the earliest in ``order``."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    w = Window.orderBy(F.col("f1").desc(), pos)
    return (metrics.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("model", "f1", "precision", "recall"))


def approx_roc_auc(scored: DataFrame, bins: int = 1000) -> DataFrame:
    """ROC area from scores grouped into ``bins`` equal bins of [0, 1]; ties in a bin get half credit."""
    b = F.floor(F.col("score") * bins)
    b = F.when(b >= bins, F.lit(bins - 1)).when(b < 0, F.lit(0)).otherwise(b)
    binned = scored.withColumn("score", (b + 0.5) / F.lit(float(bins)))
    return roc_auc(binned)
