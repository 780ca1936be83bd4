"""Classification metrics over scored rows, per group (for example per run).

All metrics are DataFrames built from partial+final aggregations, so a run holding a large
share of the rows is combined map-side instead of landing in one task, and nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktab.operators.prefix import join_on_keys, running_sums
from sparktab.sources.workspace import materialize


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def confusion(df: DataFrame, label: str | Column = "label", pred: str | Column = "prediction",
              by: tuple[str, ...] = ()) -> DataFrame:
    """tp, fp, fn of class 1. Rows whose label or prediction is not 0/1 count nowhere."""
    return df.groupBy(*by).agg(*confusion_columns(_c(label), _c(pred)))


def confusion_columns(label: Column, pred: Column) -> list[Column]:
    """The aggregates tp, fp and fn of class 1."""
    return [F.count_if((label == 1) & (pred == 1)).alias("tp"),
            F.count_if((label == 0) & (pred == 1)).alias("fp"),
            F.count_if((label == 1) & (pred == 0)).alias("fn")]


def precision_recall_f1(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Precision, recall and F1 of class 1 from tp/fp/fn; 0.0 on a zero denominator."""
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    out = counts.select(*by, p.alias("precision"), r.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1)


def f1(df: DataFrame, label="label", pred="prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """Positive-class F1 (not the class-weighted average MLlib reports as 'f1')."""
    return precision_recall_f1(confusion(df, label, pred, by), by)


def prediction_count(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Number of scored rows, the metric recorded for unlabelled data."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_predictions"))


def score_counts(df: DataFrame, label: str | Column, score: str | Column,
                 by: tuple[str, ...] = (), more: tuple[Column, ...] = ()) -> DataFrame:
    """Positives ``p`` and negatives ``n`` per group and distinct usable score, and ``more``
    aggregates of the same rows.

    Usable rows have label 0/1 and a non-NaN score; other rows keep their group alive with a
    NULL score and zero counts, so every group appears in the result.
    """
    lab, sc = _c(label), _c(score)
    usable = lab.isin(0, 1) & sc.isNotNull() & ~F.isnan(sc)
    return df.groupBy(*by, F.when(usable, sc.cast("double")).alias("score")).agg(
        F.count_if(usable & (lab == 1)).alias("p"), F.count_if(usable & (lab == 0)).alias("n"),
        *more)


def roc_auc(df: DataFrame, label: str | Column = "label", score: str | Column = "score",
            by: tuple[str, ...] = ()) -> DataFrame:
    """Exact ROC area: P(score+ > score-) + P(tie)/2 over all positive-negative pairs.

    Built on distinct scores: each positive count is weighted by the negatives at lower
    scores plus half the tied negatives. The running count of lower negatives is computed
    per score range, so one huge group still spreads over many tasks. NULL when a group
    lacks positives or negatives.
    """
    # the distinct-score table is read by several branches: write it once
    return roc_auc_of_counts(materialize(score_counts(df, label, score, by)), by)


def roc_auc_of_counts(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``roc_auc`` from a written table of ``score_counts``."""
    counts = running_sums(counts, list(by), "score", {"neg_below": "n"})
    contrib = F.col("p") * (F.col("neg_below") + F.col("n") / 2.0)
    out = counts.groupBy(*by).agg(F.sum("p").alias("positives"),
                                  F.sum("n").alias("negatives"),
                                  F.sum(contrib).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(*by, "positives", "negatives", auc.alias("auc"))


def roc_auc_binned(df: DataFrame, label: str | Column = "label",
                   score: str | Column = "score", by: tuple[str, ...] = (),
                   num_bins: int = 1000) -> DataFrame:
    """ROC area of a curve down-sampled to about ``num_bins`` points, as MLlib's evaluator.

    Distinct scores in descending order are grouped ``D // num_bins`` at a time when a group
    has ``D >= 2 * num_bins`` distinct scores (otherwise every score is a point); the curve
    through the cumulative counts is integrated by trapezoids. The per-group curve has at most
    about ``2 * num_bins`` points, so its window is small whatever the data size.
    """
    all_counts = materialize(score_counts(df, label, score, by))
    counts = all_counts.filter(F.col("score").isNotNull())
    ranked = running_sums(counts.withColumn("one", F.lit(1)), list(by), "score",
                          {"lower": "one"})
    sizes = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("_d"))
    ranked = join_on_keys(ranked, sizes, list(by), "inner")
    grouping = F.floor(F.col("_d") / num_bins)
    desc_idx = F.col("_d") - 1 - F.col("lower")
    point = F.when(grouping < 2, desc_idx).otherwise(F.floor(desc_idx / grouping))
    points = ranked.groupBy(*by, point.alias("_pt")).agg(F.sum("p").alias("tp"),
                                                        F.sum("n").alias("fp"))
    curve = Window.partitionBy(*by).orderBy("_pt").rowsBetween(Window.unboundedPreceding, 0)
    points = points.withColumn("_cum_tp", F.sum("tp").over(curve))
    area = points.groupBy(*by).agg(
        F.sum("tp").alias("positives"), F.sum("fp").alias("negatives"),
        F.sum(F.col("fp") * (F.col("_cum_tp") - F.col("tp") / 2.0)).alias("_area"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
    binned = area.select(*by, auc.alias("auc"))
    # every group keeps a row with exact counts, even without usable scores
    totals = all_counts.groupBy(*by).agg(
        F.sum("p").alias("positives"), F.sum("n").alias("negatives"))
    joined = join_on_keys(totals, binned, list(by), "left")
    return joined \
        .select(*by, "positives", "negatives", "auc")


def best_thresholds(df: DataFrame, label: str | Column = "label",
                    score: str | Column = "probability", by: tuple[str, ...] = ()) -> DataFrame:
    """Per group the threshold with the highest F1 of class 1, that F1, and the F1 at 0.5.

    Rows scored strictly above a threshold are predicted 1. Thresholds are 0 and every usable
    score; the lowest wins among equals. All are NULL in a group without usable positives. Only
    counts per distinct score are compared, with running counts from one range sort, so a group
    that holds most of the rows is not gathered.
    """
    counts = materialize(score_counts(df, label, score, by))
    at_most = running_sums(counts, list(by), "score", {"p_upto": "p", "n_upto": "n"}, inclusive=True)
    totals = counts.groupBy(*by).agg(
        F.sum("p").alias("all_p"), F.sum("n").alias("all_n"),
        *[F.sum(F.when(F.col("score") <= t, F.col(c)).otherwise(0)).alias(f"{c}_{name}")
          for name, t in (("zero", 0.0), ("half", 0.5)) for c in "pn"])

    def f1_above(p: str, n: str) -> Column:
        tp, fp = F.col("all_p") - F.col(p), F.col("all_n") - F.col(n)
        return F.when(tp > 0, 2 * tp / (F.col("all_p") + tp + fp)).otherwise(0.0)

    better = lambda f1, threshold: F.struct(f1.alias("f1"), (-threshold).alias("low"))
    # a probability of 0 gives the same prediction as the threshold 0 itself
    scored = join_on_keys(at_most.where("score > 0"), totals, list(by)).groupBy(*by).agg(
        F.max(better(f1_above("p_upto", "n_upto"), F.col("score"))).alias("best"))
    best = F.greatest(better(f1_above("p_zero", "n_zero"), F.lit(0.0)),
                      F.coalesce("best", better(F.lit(-1.0), F.lit(0.0))))
    joined = join_on_keys(totals, scored, list(by), "left") if by else totals.join(scored)
    has = lambda c: F.when(F.col("all_p") > 0, c)
    return joined.withColumn("best", best).select(
        *by, has(F.abs(F.col("best.low"))).alias("threshold"), has(F.col("best.f1")).alias("best_f1"),
        has(f1_above("p_half", "n_half")).alias("f1_at_half"))
