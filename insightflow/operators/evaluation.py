"""Evaluation of scored rows: thresholds, confusion counts, metrics, reports and ROC AUC.

Input rows carry a 0/1 label and class probabilities ``p0`` (churn) and ``p1``. Every metric
is one aggregation; threshold sweeps first combine rows per distinct score, so their cost follows
the distinct scores rather than rows × thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fixed-width score buckets used to spread the exact AUC's running sums over many tasks.
AUC_BUCKETS = 4096
# Thresholds of the report sweep (0.10 to 0.85 by 0.05) and of the churn curve (0.00 to 0.99).
REPORT_THRESHOLDS = tuple(k / 100 for k in range(10, 90, 5))
CURVE_THRESHOLDS = tuple(k / 100 for k in range(100))


def _ratio(num: Column, den: Column) -> Column:
    """num/den as double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2 * p * r, p + r)


def apply_threshold(scored: DataFrame, t: float, p0: str = "p0", out: str = "prediction") -> DataFrame:
    """Predicts churn (0) when the churn probability exceeds t, else 1 (p0 = t gives 1)."""
    return scored.withColumn(out, F.when(F.col(p0) > F.lit(t), 0).otherwise(1).cast("int"))


def _cells(df: DataFrame, label: str, pred: str) -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return df.agg(*[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)])


def confusion_matrix(df: DataFrame, label: str = "y", pred: str = "prediction") -> DataFrame:
    """Exactly four rows (actual, predicted, rows), empty cells included."""
    cells = _cells(df, label, pred)
    return cells.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"c{a}{b}").alias("rows"))
        for a in (0, 1) for b in (0, 1)])))


def binary_metrics(df: DataFrame, label: str = "y", pred: str = "prediction") -> DataFrame:
    """rows, accuracy and class-1 precision, recall and F1 (0/0 gives 0)."""
    c = _cells(df, label, pred)
    tp, fp, fn, tn = F.col("c11"), F.col("c01"), F.col("c10"), F.col("c00")
    rows = tp + fp + fn + tn
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.select(rows.cast("long").alias("rows"), _ratio(tp + tn, rows).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1"))


def _report_structs(c00, c01, c10, c11) -> list[Column]:
    n = c00 + c01 + c10 + c11
    s0, s1 = c00 + c01, c10 + c11
    p0, r0 = _ratio(c00, c00 + c10), _ratio(c00, s0)
    p1, r1 = _ratio(c11, c11 + c01), _ratio(c11, s1)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    acc = _ratio(c00 + c11, n)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    return [row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", acc, acc, acc, n),
            row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
            row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n)]


def classification_report(df: DataFrame, label: str = "y", pred: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted averages."""
    c = _cells(df, label, pred)
    cols = [F.col(x) for x in ("c00", "c01", "c10", "c11")]
    return c.select(F.inline(F.array(*_report_structs(*cols))))


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    y = F.col(label)
    return df.filter(F.col(score).isNotNull() & y.isNotNull()).groupBy(F.col(score).alias("s")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def _sweep(df: DataFrame, label: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """Per threshold, label × (score > t) counts and (score >= t) counts from per-score totals."""
    counts = _score_counts(df, label, score)
    grid = F.array(*[F.lit(float(t)) for t in thresholds])
    s, pos, neg, t = F.col("s"), F.col("pos"), F.col("neg"), F.col("threshold")
    exploded = counts.select("s", "pos", "neg", F.explode(grid).alias("threshold"))
    return exploded.groupBy("threshold").agg(
        F.sum(F.when(s > t, neg).otherwise(0)).alias("neg_gt"), F.sum(F.when(s > t, pos).otherwise(0)).alias("pos_gt"),
        F.sum(F.when(s >= t, neg).otherwise(0)).alias("neg_ge"), F.sum(F.when(s >= t, pos).otherwise(0)).alias("pos_ge"),
        F.sum(neg).alias("neg"), F.sum(pos).alias("pos"))


def threshold_reports(df: DataFrame, label: str = "y", p0: str = "p0",
                      thresholds: Sequence[float] = REPORT_THRESHOLDS) -> DataFrame:
    """The classification report at each threshold, predicting 0 when p0 > t."""
    sw = _sweep(df, label, p0, thresholds)
    c00, c01 = F.col("neg_gt"), F.col("neg") - F.col("neg_gt")
    c10, c11 = F.col("pos_gt"), F.col("pos") - F.col("pos_gt")
    return sw.select(F.col("threshold").cast("double").alias("threshold"),
                     F.inline(F.array(*_report_structs(c00, c01, c10, c11))))


def threshold_curve(df: DataFrame, label: str = "y", p0: str = "p0",
                    thresholds: Sequence[float] = CURVE_THRESHOLDS, inverted: bool = False) -> DataFrame:
    """Churn-class precision, recall and F1 per threshold, predicting churn when p0 >= t.

    ``inverted=True`` scores the opposite rule (class 1 predicted when p0 >= t) under the same names.
    """
    sw = _sweep(df, label, p0, thresholds)
    if inverted:
        tp0 = F.col("neg") - F.col("neg_ge")
        pred0 = (F.col("neg") + F.col("pos")) - (F.col("neg_ge") + F.col("pos_ge"))
    else:
        tp0, pred0 = F.col("neg_ge"), F.col("neg_ge") + F.col("pos_ge")
    precision, recall = _ratio(tp0, pred0), _ratio(tp0, F.col("neg"))
    return sw.select(F.col("threshold").cast("double").alias("threshold"), precision.alias("precision_class0"),
                     recall.alias("recall_class0"), _f1(precision, recall).alias("f1_class0"))


def roc_auc(df: DataFrame, label: str = "y", score: str = "p1", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact ROC AUC with ties counting half: Σ pos·(neg below + neg equal / 2) / (P·N).

    Rows are combined per distinct score; distinct scores fall into fixed-width buckets over the
    score range, bucket totals give running offsets (a small table), and a window inside each
    bucket gives the negatives below each score. NULL when a class is absent.
    """
    counts = _score_counts(df, label, score)
    lo = counts.select(F.min("s")).scalar()
    hi = counts.select(F.max("s")).scalar()
    width = F.when(hi > lo, (hi - lo) / F.lit(buckets)).otherwise(F.lit(1.0))
    bucketed = counts.withColumn("b", F.least(F.floor((F.col("s") - lo) / width), F.lit(buckets - 1)).cast("int"))
    totals = bucketed.groupBy("b").agg(F.sum("neg").alias("bneg"))
    offsets = totals.select("b", F.coalesce(F.sum("bneg").over(
        Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"))
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(offsets, "b").withColumn(
        "below", F.col("off") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
    agg = ranked.agg(F.sum("pos").cast("long").alias("positives"), F.sum("neg").cast("long").alias("negatives"),
                     F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0)).alias("__u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__u") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(F.coalesce("positives", F.lit(0).cast("long")).alias("positives"),
                      F.coalesce("negatives", F.lit(0).cast("long")).alias("negatives"), auc.alias("auc"))


def approx_roc_auc(df: DataFrame, label: str = "y", score: str = "p1", bins: int = 1000) -> DataFrame:
    """ROC AUC with scores in [0, 1] grouped into ``bins`` equal bins; ties within a bin count half.

    The error is at most the share of positive-negative pairs that share a bin, halved; the class
    counts are exact. The running sum runs over at most ``bins`` rows.
    """
    y = F.col(label)
    s = F.col(score)
    b = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    per = df.filter(s.isNotNull() & y.isNotNull()).groupBy(b.alias("b")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    below = F.coalesce(F.sum("neg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    agg = per.withColumn("below", below).agg(
        F.sum("pos").cast("long").alias("positives"), F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0)).alias("__u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__u") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(F.coalesce("positives", F.lit(0).cast("long")).alias("positives"),
                      F.coalesce("negatives", F.lit(0).cast("long")).alias("negatives"), auc.alias("auc"))


def auc_variants(df: DataFrame, label: str = "y", p0: str = "p0", p1: str = "p1", pred: str = "prediction") -> DataFrame:
    """AUC of p1, one minus the AUC of p0, and the AUC of hard predictions (balanced accuracy)."""
    a1 = roc_auc(df, label, p1).select(F.col("auc").alias("auc_p1"))
    a0 = roc_auc(df, label, p0).select((1 - F.col("auc")).alias("one_minus_auc_p0"))
    ah = roc_auc(df.withColumn("__pred", F.col(pred).cast("double")), label, "__pred").select(F.col("auc").alias("auc_hard"))
    return a1.select("auc_p1", a0.scalar().alias("one_minus_auc_p0"), ah.scalar().alias("auc_hard"))
