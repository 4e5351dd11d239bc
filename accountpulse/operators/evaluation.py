"""Holdout evaluation of the churn model and its feature ranking.

Metrics are built as DataFrame expressions over one conditional aggregate,
so they compose lazily with the predictions and never loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accountpulse.config import DECREASES, INCREASES
from accountpulse.functions.expressions import r3, rows
from accountpulse.operators.model import ChurnModel

AUC_BUCKETS = 4096


def confusion_counts(pred: DataFrame, label: str = "is_churned") -> DataFrame:
    """One row: tn, fp, fn, tp (0 for empty cells)."""
    y, yhat = F.col(label), F.col("predicted")
    return pred.agg(
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
    )


def confusion_matrix(pred: DataFrame, label: str = "is_churned") -> DataFrame:
    """Four rows (actual, predicted, n)."""
    return confusion_counts(pred, label).select(
        rows(
            ("actual", "predicted", "n"),
            (0, 0, F.col("tn")),
            (0, 1, F.col("fp")),
            (1, 0, F.col("fn")),
            (1, 1, F.col("tp")),
        )
    )


def accuracy(pred: DataFrame, label: str = "is_churned") -> DataFrame:
    """Unweighted share of correct predictions and the holdout size."""
    return pred.agg(
        F.avg((F.col(label) == F.col("predicted")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_test"),
    )


def _div0(n: F.Column, d: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))


def report_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    ``counts`` has one row with tn, fp, fn, tp. A zero denominator gives 0;
    every double is rounded to three decimals at the end.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    s0, s1 = tn + fp, fn + tp
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    p1, r1_ = _div0(tp, tp + fp), _div0(tp, tp + fn)
    stats = counts.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1_.alias("r1"),
        s0.alias("s0"), s1.alias("s1"), n.alias("n"), _div0(tn + tp, n).alias("acc"),
    )

    def f1(p: str, r: str) -> F.Column:
        return _div0(F.lit(2) * F.col(p) * F.col(r), F.col(p) + F.col(r))

    def macro(a: str, b: str) -> F.Column:
        return (F.col(a) + F.col(b)) / 2

    def weighted(a: str, b: str) -> F.Column:
        return _div0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    stats = stats.withColumns({"f0": f1("p0", "r0"), "f1": f1("p1", "r1")})
    null = F.lit(None).cast("double")
    report = rows(
        ("row_label", "precision", "recall", "f1", "support"),
        ("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        ("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        ("accuracy", null, null, F.col("acc"), F.col("n")),
        ("macro avg", macro("p0", "p1"), macro("r0", "r1"), macro("f0", "f1"), F.col("n")),
        ("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("n")),
    )
    return stats.select(report).select(
        "row_label", r3("precision").alias("precision"), r3("recall").alias("recall"), r3("f1").alias("f1"),
        F.col("support").cast("bigint").alias("support"),
    )


def classification_report(pred: DataFrame, label: str = "is_churned") -> DataFrame:
    return report_from_counts(confusion_counts(pred, label))


def roc_auc(
    pred: DataFrame, label: str = "is_churned", score: str = "probability", by: tuple[str, ...] = ()
) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half; one row, or one per value of ``by``.

    AUC = sum over churned accounts of (retained accounts scored lower + half
    of those scored equal), over n0 * n1. Scores are first reduced to
    distinct values with their class counts. The running count of retained
    accounts is distributed by a monotone bucket of the score: a table of
    per-bucket totals (at most AUC_BUCKETS + 1 rows per value of ``by``) gives
    each bucket's offset, and the running sum inside a bucket is a window over
    that bucket only.
    """
    s = F.col(score)
    per_score = pred.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).withColumn("_b", F.least(F.floor(s * AUC_BUCKETS), F.lit(AUC_BUCKETS)).cast("int"))
    bucket_neg = per_score.groupBy(*by, "_b").agg(F.sum("neg").alias("_bneg"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_neg.withColumn("_off", F.coalesce(F.sum("_bneg").over(before), F.lit(0))).select(*by, "_b", "_off")
    within = Window.partitionBy(*by, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(F.broadcast(offsets), [*by, "_b"]).withColumn(
        "neg_below", F.col("_off") + F.coalesce(F.sum("neg").over(within), F.lit(0))
    )
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_u"),
        F.sum("pos").alias("n1"),
        F.sum("neg").alias("n0"),
    )
    return agg.select(
        *by,
        F.when((F.col("n1") > 0) & (F.col("n0") > 0), F.col("_u") / (F.col("n1").cast("double") * F.col("n0"))).alias("roc_auc"),
        (F.coalesce(F.col("n0"), F.lit(0)) + F.coalesce(F.col("n1"), F.lit(0))).cast("bigint").alias("n_test"),
        F.coalesce(F.col("n1"), F.lit(0)).cast("bigint").alias("n_churned"),
    )


def feature_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Coefficients ranked by absolute size, with the direction of effect.

    Direction follows the rounded coefficient, so one that rounds to 0
    decreases churn. Ties in size rank by feature name.
    """
    raw = spark.createDataFrame(
        [(f, float(b)) for f, b in zip(model.features, model.coefficients)], "feature string, b double"
    )
    out = raw.select(
        "feature", r3("b").alias("coefficient"), r3(F.abs(F.col("b"))).alias("abs_importance")
    ).withColumn("direction", F.when(F.col("coefficient") > 0, F.lit(INCREASES)).otherwise(F.lit(DECREASES)))
    rank = F.row_number().over(Window.orderBy(F.col("abs_importance").desc(), F.col("feature").asc()))
    return out.withColumn("rank", rank).select("rank", "feature", "coefficient", "abs_importance", "direction")
