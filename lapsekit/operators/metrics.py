"""Classification metrics over scored clients, as Spark aggregates.

Inputs have a boolean label column and a probability column; every function
accepts ``group_cols`` (for example ``["fold"]``) to compute one result per
group. ROC points and the AUROC come from one ordered scan over the distinct
scores (bucketed, see :mod:`lapsekit.operators.ordered`), so tied scores form
one step of the curve and count one half in the area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.lines import count_where, ratio
from lapsekit.operators.ordered import Key, running_sums


def stand_in_score(df: DataFrame, client_col: str = "client_id") -> DataFrame:
    """A deterministic score with ties, for checking the metric code without a model."""
    return df.withColumn("preds", (F.pmod(F.col(client_col) * 37, F.lit(100)).cast("double") + 0.5) / 100.0)


def flag(df: DataFrame, threshold: float, score_col: str = "preds", out_col: str = "flagged") -> DataFrame:
    """Flag rows whose probability is strictly above ``threshold``."""
    return df.withColumn(out_col, F.col(score_col) > F.lit(threshold))


def confusion_counts(df: DataFrame, threshold: float | Column, label_col: str = "churn", score_col: str = "preds",
                     group_cols: list[str] | None = None) -> DataFrame:
    """``tp, fn, fp, tn`` per group in one aggregate."""
    group_cols = list(group_cols or [])
    y = F.col(label_col)
    f = F.col(score_col) > F.lit(threshold)
    return df.groupBy(*group_cols).agg(
        count_where(y & f).alias("tp"),
        count_where(y & ~f).alias("fn"),
        count_where(~y & f).alias("fp"),
        count_where(~y & ~f).alias("tn"),
    )


def confusion_matrix(df: DataFrame, threshold: float, label_col: str = "churn", score_col: str = "preds",
                     group_cols: list[str] | None = None) -> DataFrame:
    """Always four rows per group: ``actual, flagged, clients`` (0 for empty cells)."""
    group_cols = list(group_cols or [])
    counts = confusion_counts(df, threshold, label_col, score_col, group_cols)
    cells = F.array(
        F.struct(F.lit(True).alias("actual"), F.lit(True).alias("flagged"), F.col("tp").alias("clients")),
        F.struct(F.lit(True).alias("actual"), F.lit(False).alias("flagged"), F.col("fn").alias("clients")),
        F.struct(F.lit(False).alias("actual"), F.lit(True).alias("flagged"), F.col("fp").alias("clients")),
        F.struct(F.lit(False).alias("actual"), F.lit(False).alias("flagged"), F.col("tn").alias("clients")),
    )
    if not group_cols:
        spark = df.sparkSession
        zero = spark.createDataFrame([(0, 0, 0, 0)], "tp long, fn long, fp long, tn long")
        counts = counts.unionByName(zero).agg(*[F.sum(c).cast("long").alias(c) for c in ("tp", "fn", "fp", "tn")])
    return counts.select(*group_cols, F.inline(cells)).select(
        *group_cols, "actual", "flagged", F.col("clients").cast("long").alias("clients")
    )


def balanced_accuracy_from_counts(counts: DataFrame) -> DataFrame:
    """Mean recall of the classes present among the labels; null without rows."""
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    r_pos = ratio(F.col("tp"), pos)
    r_neg = ratio(F.col("tn"), neg)
    present = (F.when(pos > 0, 1).otherwise(0) + F.when(neg > 0, 1).otherwise(0)).cast("double")
    total = F.coalesce(r_pos, F.lit(0.0)) + F.coalesce(r_neg, F.lit(0.0))
    return counts.withColumn("balanced_accuracy", F.when(present > 0, total / present))


def balanced_accuracy(df: DataFrame, threshold: float | Column, label_col: str = "churn", score_col: str = "preds",
                      group_cols: list[str] | None = None) -> DataFrame:
    counts = confusion_counts(df, threshold, label_col, score_col, group_cols)
    if not group_cols:
        zero = df.sparkSession.createDataFrame([(0, 0, 0, 0)], "tp long, fn long, fp long, tn long")
        counts = counts.unionByName(zero).agg(*[F.sum(c).cast("long").alias(c) for c in ("tp", "fn", "fp", "tn")])
    return balanced_accuracy_from_counts(counts)


def score_steps(df: DataFrame, label_col: str = "churn", score_col: str = "preds",
                group_cols: list[str] | None = None) -> DataFrame:
    """One row per distinct score (descending) with its positives and negatives and
    the cumulative counts up to and including it, and the next score's counts."""
    group_cols = list(group_cols or [])
    per_score = df.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        count_where(F.col(label_col)).alias("pos"), count_where(~F.col(label_col)).alias("neg")
    )
    return running_sums(
        per_score,
        [Key("score", descending=True)],
        {"pos": "cum_pos", "neg": "cum_neg"},
        group_cols=group_cols,
        lead_cols={"pos": "next_pos", "neg": "next_neg"},
        rank_col="step",
    )


def roc_curve(df: DataFrame, label_col: str = "churn", score_col: str = "preds",
              group_cols: list[str] | None = None, drop_intermediate: bool = True) -> DataFrame:
    """ROC points: the origin (point 0, null threshold), then one per distinct score.

    With ``drop_intermediate``, a point whose step in from the previous point
    equals its step out to the next one (in both counts) is dropped; the first
    and last score points stay. Rates are null when a class is absent.
    """
    group_cols = list(group_cols or [])
    steps = score_steps(df, label_col, score_col, group_cols)
    totals = steps.groupBy(*group_cols).agg(F.max("cum_pos").alias("P"), F.max("cum_neg").alias("N"))
    keep = F.lit(True)
    if drop_intermediate:
        keep = (
            (F.col("step") == 1)
            | F.col("next_pos").isNull()
            | (F.col("pos") != F.col("next_pos"))
            | (F.col("neg") != F.col("next_neg"))
        )
    kept = steps.where(keep).select(*group_cols, "score", "cum_pos", "cum_neg")
    numbered = running_sums(kept, [Key("score", descending=True)], {}, group_cols=group_cols,
                            rank_col="point")
    origin = totals.select(*group_cols, F.lit(None).cast("double").alias("score"),
                           F.lit(0).cast("long").alias("cum_pos"), F.lit(0).cast("long").alias("cum_neg"),
                           F.lit(0).cast("long").alias("point"))
    points = numbered.unionByName(origin)
    keys = group_cols or ["_g"]
    if not group_cols:
        points = points.withColumn("_g", F.lit(0))
        totals = totals.withColumn("_g", F.lit(0))
    # One row of class totals per group (groups are folds): a broadcast equi-join.
    joined = points.join(F.broadcast(totals), keys, "inner")
    return joined.select(
        *group_cols,
        F.col("point").cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"),
        ratio(F.col("cum_neg"), F.col("N")).alias("fpr"),
        ratio(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )


def auroc(df: DataFrame, label_col: str = "churn", score_col: str = "preds",
          group_cols: list[str] | None = None) -> DataFrame:
    """Trapezoid area under the ROC curve: ``sum(neg * (pos_above + pos / 2)) / (P * N)``."""
    group_cols = list(group_cols or [])
    steps = score_steps(df, label_col, score_col, group_cols)
    above = F.col("cum_pos") - F.col("pos")
    agg = steps.groupBy(*group_cols).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (above.cast("double") + F.col("pos").cast("double") / 2.0)).alias("_area"),
    )
    if not group_cols:
        zero = df.sparkSession.createDataFrame([(0, 0, 0.0)], "positives long, negatives long, _area double")
        agg = agg.unionByName(zero).agg(
            F.sum("positives").cast("long").alias("positives"),
            F.sum("negatives").cast("long").alias("negatives"),
            F.sum("_area").alias("_area"),
        )
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*group_cols, "positives", "negatives", F.when(pn > 0, F.col("_area") / pn).alias("auroc"))


def metric_summary(per_fold: DataFrame) -> DataFrame:
    """Number of folds with metrics, and mean and sample standard deviation of both metrics."""
    return per_fold.agg(
        count_where(F.col("balanced_accuracy").isNotNull() | F.col("auroc").isNotNull()).cast("int").alias("folds"),
        F.avg("balanced_accuracy").alias("mean_balanced_accuracy"),
        F.stddev_samp("balanced_accuracy").alias("std_balanced_accuracy"),
        F.avg("auroc").alias("mean_auroc"),
        F.stddev_samp("auroc").alias("std_auroc"),
    )


def model_summary(comparison: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each model's AUROC over folds; ``best`` marks the highest mean."""
    means = comparison.groupBy("model").agg(F.avg("auroc").alias("mean_auroc"), F.stddev_samp("auroc").alias("std_auroc"))
    first = Window.orderBy(F.desc_nulls_last("mean_auroc"), "model")  # one row per model
    return means.withColumn("best", F.row_number().over(first) == 1)


def flag_at_risk(scores: DataFrame, threshold: float = 0.2, score_col: str = "preds") -> DataFrame:
    """``at_risk``: probability strictly above the threshold."""
    return flag(scores, threshold, score_col, "at_risk")


def threshold_curve(scores: DataFrame, thresholds: list[float]) -> DataFrame:
    """Flagged rows and balanced accuracy per fold at each decision threshold."""
    each = scores.withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
    counted = balanced_accuracy(each, F.col("threshold"), group_cols=["fold", "threshold"])
    rows, flagged = F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn"), F.col("tp") + F.col("fp")
    return counted.select(
        F.col("fold").cast("int").alias("fold"), F.col("threshold").cast("decimal(3,2)").alias("threshold"),
        rows.alias("test_rows"), (F.col("tp") + F.col("fn")).alias("churned"), flagged.alias("flagged"),
        F.col("tp").alias("flagged_churned"), ratio(flagged, rows).alias("flagged_share"), "balanced_accuracy")
