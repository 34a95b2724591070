"""Evaluation of scored rows: confusion counts, rates, exact ROC AUC and ROC curve.

Counts are single-pass aggregates.  AUC and the ROC curve first aggregate
rows per distinct score (map-side combined), then take running sums over the
distinct scores with :func:`bayesrisk.operators.ordering.running_sums`, which
never orders the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayesrisk.functions import ratio_or_zero
from bayesrisk.operators.ordering import running_sums

METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def _labelled(df: DataFrame, truth: str) -> DataFrame:
    t = F.col(truth).cast("double")
    return df.filter(t.isin(0.0, 1.0)).withColumn("_y", t.cast("int"))


def confusion_counts(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: rows, tn, fp, fn, tp.  Rows whose truth is not 0 or 1 are ignored."""
    d = _labelled(df, truth)
    p = F.col(pred).cast("int")
    y = F.col("_y")
    return d.agg(
        F.count("*").alias("rows"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def rate_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> list[Column]:
    """Accuracy, precision, recall, F1 and specificity; a zero denominator gives 0."""
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return [
        ratio_or_zero(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        ratio_or_zero(tn, tn + fp).alias("specificity"),
    ]


def classification_metrics(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: rows, tn, fp, fn, tp and the five rates."""
    c = confusion_counts(df, truth, pred)
    return c.select("*", *rate_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")))


def score_histogram(df: DataFrame, truth: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct score (and per ``by`` group)."""
    d = _labelled(df, truth).filter(F.col(score).isNotNull())
    keys = (by or []) + [F.col(score).cast("double").alias("score")]
    return d.groupBy(*keys).agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg"))


def _auc_from_histogram(hist: DataFrame) -> DataFrame:
    cum = running_sums(hist, "score", ["neg"], inclusive=False)
    agg = cum.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg") + F.col("neg") / F.lit(2.0))).alias("_num"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select("positives", "negatives", auc.alias("auc"))


def roc_auc(df: DataFrame, truth: str, score: str) -> DataFrame:
    """One row: positives, negatives, auc.

    ``auc = sum_s pos_s (negatives below s + neg_s / 2) / (positives negatives)``;
    NULL when a class is absent.  The per-score histogram is small and cached.
    """
    return _auc_from_histogram(score_histogram(df, truth, score).cache())


def roc_auc_by(df: DataFrame, truth: str, score: str, by: str) -> DataFrame:
    """AUC per group ``by`` (few groups, each with few distinct scores)."""
    return auc_by(score_histogram(df, truth, score, [by]), by)


def auc_by(hist: DataFrame, by: str) -> DataFrame:
    """AUC per group from positives (``pos``) and negatives (``neg``) per group and ``score``."""
    w = Window.partitionBy(by).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("cum_neg", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = cum.groupBy(by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg") + F.col("neg") / F.lit(2.0))).alias("_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(by, auc.alias("roc_auc"))


def metrics_record(df: DataFrame, truth: str, pred: str, score: str) -> DataFrame:
    """One row: rows, tn, fp, fn, tp, the five rates and roc_auc.

    One pass over the scored rows builds a small histogram per (score,
    decision); counts, rates and the AUC are all computed from it.
    """
    d = _labelled(df, truth).filter(F.col(score).isNotNull())
    hist = d.groupBy(F.col(score).cast("double").alias("score"), F.col(pred).cast("int").alias("p")).agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")).cache()
    p = F.col("p")
    counts = hist.agg(
        F.coalesce(F.sum(F.col("pos") + F.col("neg")), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(p == 0, F.col("neg"))), F.lit(0)).cast("long").alias("tn"),
        F.coalesce(F.sum(F.when(p == 1, F.col("neg"))), F.lit(0)).cast("long").alias("fp"),
        F.coalesce(F.sum(F.when(p == 0, F.col("pos"))), F.lit(0)).cast("long").alias("fn"),
        F.coalesce(F.sum(F.when(p == 1, F.col("pos"))), F.lit(0)).cast("long").alias("tp"),
    )
    m = counts.select("*", *rate_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))).withColumn("_k", F.lit(1))
    by_score = hist.groupBy("score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    a = _auc_from_histogram(by_score).select(F.col("auc").alias("roc_auc")).withColumn("_k", F.lit(1))
    return m.join(a, "_k").drop("_k")


def roc_curve(df: DataFrame, truth: str, score: str) -> DataFrame:
    """ROC points: point, threshold, fpr, tpr, starting at (0, 0) with threshold +inf.

    Thresholds are the distinct scores in descending order.  Interior points
    collinear with both neighbours are dropped; the test uses exact integer
    cross products of the cumulative counts.
    """
    hist = score_histogram(df, truth, score).withColumn("one", F.lit(1).cast("long")).cache()
    cum = running_sums(hist, "score", ["pos", "neg", "one"], descending=True)
    totals = hist.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = cum.select(
        F.col("cum_one").alias("idx"), F.col("score").alias("threshold"),
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))
    origin = df.sparkSession.createDataFrame([(0, float("inf"), 0, 0)], "idx long, threshold double, tp long, fp long")
    pts = origin.unionByName(pts)
    prev = pts.select((F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp0"), F.col("fp").alias("fp0"))
    nxt = pts.select((F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp2"), F.col("fp").alias("fp2"))
    joined = pts.join(prev, "idx", "left").join(nxt, "idx", "left")
    dec = "decimal(38,0)"
    cross = ((F.col("fp") - F.col("fp0")).cast(dec) * (F.col("tp2") - F.col("tp")).cast(dec)) - (
        (F.col("tp") - F.col("tp0")).cast(dec) * (F.col("fp2") - F.col("fp")).cast(dec))
    interior = F.col("tp0").isNotNull() & F.col("tp2").isNotNull()
    kept = joined.filter(~(interior & (cross == 0))).select("idx", "threshold", "tp", "fp").withColumn("one", F.lit(1).cast("long"))
    numbered = running_sums(kept, "idx", ["one"], prefix="n_")
    out = numbered.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k")
    return out.select(
        (F.col("n_one") - 1).cast("int").alias("point"),
        F.col("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )


def compare_metric_rows(first: DataFrame, second: DataFrame, first_name: str = "mle",
                        second_name: str = "bayes") -> DataFrame:
    """Five metrics side by side, ``difference = second - first`` and the better model.

    Both inputs are one-row metric records with the columns of
    :data:`METRIC_NAMES`.
    """
    def longform(rec: DataFrame, name: str) -> DataFrame:
        return rec.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.lit(i).alias("_order"), F.col(m).cast("double").alias(name))
            for i, m in enumerate(METRIC_NAMES)])).alias("_e")).select("_e.metric", "_e._order", f"_e.{name}")

    a = longform(first, first_name)
    b = longform(second, second_name)
    j = a.join(b, ["metric", "_order"])
    diff = F.col(second_name) - F.col(first_name)
    better = F.when(diff > 0, F.lit(second_name)).when(diff < 0, F.lit(first_name)).when(diff == 0, F.lit("tie"))
    return j.select("metric", first_name, second_name, diff.alias("difference"), better.alias("better"), "_order")
