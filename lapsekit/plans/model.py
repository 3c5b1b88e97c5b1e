"""Model jobs: fitting, scoring the latest clients, backtesting, and metrics.

The metric jobs without a model (confusion matrix, balanced accuracy, ROC,
AUROC) score the latest test snapshot with a deterministic stand-in score, so
that their arithmetic can be checked exactly; the backtest uses the model.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.lines import channel_columns, count_where, ratio
from lapsekit.operators import daily as D
from lapsekit.operators import drift as DR
from lapsekit.operators import folds as FO
from lapsekit.operators import metrics as ME
from lapsekit.operators import model as MO
from lapsekit.operators import segments as SE
from lapsekit.operators import snapshots as S
from lapsekit.plans.churn import build_churn_snapshots, fold_plan, latest_fold, latest_test_anchor
from lapsekit.plans.daily import client_days
from lapsekit.session import run_dir
from lapsekit.settings import DEFAULT_SETTINGS, Settings
from lapsekit.sources.files import write_results


def split_snapshots(days: DataFrame, settings: Settings = DEFAULT_SETTINGS, splits: int = 2) -> DataFrame:
    """Test snapshot of the latest fold of ``days`` and, with two ``splits``, its train snapshot."""
    anchors = FO.anchors_for([latest_fold(days, settings)], settings.horizon_days)[:splits]
    return S.snapshots(S.point_in_time_stats(days, anchors, settings.channels), settings.channels)


def latest_snapshots(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fold 0 train and test snapshots, computed in one pass (only fold 0's anchors)."""
    return split_snapshots(client_days(spark, data_dir, settings), settings)


def latest_test_snapshot(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return split_snapshots(client_days(spark, data_dir, settings), settings, 1)


def _stand_in(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Latest test labels with the stand-in score. Only days of the window and the label period are read."""
    days = client_days(spark, data_dir, settings)
    anchor = latest_test_anchor(days, settings)
    recent = D.date_range(days, anchor.window_start, anchor.label_end)
    return ME.stand_in_score(S.labels(S.point_in_time_stats(recent, [anchor], settings.channels)))


def confusion_matrix(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Actual against flagged churn on the latest test snapshot, stand-in score."""
    return ME.confusion_matrix(_stand_in(spark, data_dir, settings), settings.threshold)


def balanced_accuracy(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Balanced accuracy of the stand-in score at the decision threshold."""
    return ME.balanced_accuracy(_stand_in(spark, data_dir, settings), settings.threshold).select(
        "tp", "fn", "fp", "tn", "balanced_accuracy")


def roc_curve(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """ROC points of the stand-in score."""
    return ME.roc_curve(_stand_in(spark, data_dir, settings))


def auroc(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Area under the ROC curve of the stand-in score."""
    return ME.auroc(_stand_in(spark, data_dir, settings))


def fit_churn_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit the classifier on the latest train snapshot and save it with its feature list.

    Returns one row describing the saved model: path, training rows and churn
    rate, and the feature importances by name.
    """
    out_dir = out_dir or run_dir(spark, "churn-model")
    snaps = latest_snapshots(spark, data_dir, settings)
    features = MO.feature_columns(settings.channels)
    train = snaps.where(F.col("split") == "train")
    model = MO.fit_churn_model(train, features, settings.model)
    MO.save_model(model, out_dir, features)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    stats = train.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("churn").cast("double")).alias("rate")).collect()[0]
    return spark.createDataFrame(
        [(out_dir, int(stats["rows"]), float(stats["rate"]), f, float(v)) for f, v in zip(features, importances)],
        "model_path string, train_rows long, train_churn_rate double, feature string, importance double",
    )


def score_latest_clients(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit on the latest train split, score every client of the latest test split.

    Saves the model (with its feature list) and writes the scores under
    ``out_dir``, replacing earlier ones; returns the stored scores.
    """
    return score_latest(client_days(spark, data_dir, settings), out_dir or run_dir(spark, "latest-scores"), settings)


def score_latest(days: DataFrame, out_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Like :func:`score_latest_clients`, for any client-day table: its own last purchase day sets the dates."""
    spark = days.sparkSession
    write_results(split_snapshots(days, settings), f"{out_dir}/snapshots", partition_by=["split"])
    stored = spark.read.parquet(f"{out_dir}/snapshots")
    features = MO.feature_columns(settings.channels)
    model = MO.fit_churn_model(stored.where(F.col("split") == "train"), features, settings.model)
    MO.save_model(model, f"{out_dir}/model", features)
    scored = MO.score_clients(model, stored.where(F.col("split") == "test"), features, settings.model)
    out = scored.select("client_id", "churn", "preds", (F.col("preds") > F.lit(settings.threshold)).alias("at_risk"))
    write_results(out, f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def backtest_scores(stored: DataFrame, settings: Settings = DEFAULT_SETTINGS, parallel_folds: int = 5,
                    kind: str = MO.BOOSTED_TREES) -> DataFrame:
    """Churn probabilities of every fold's test rows, from a model of that fold's train rows.

    Folds are independent fits, so up to ``parallel_folds`` are submitted at once
    from driver threads, each a set of Spark jobs.
    """
    features = MO.feature_columns(settings.channels)

    def fit_and_score(fold: int) -> DataFrame:
        rows = stored.where(F.col("fold") == fold)
        model = MO.fit_churn_model(rows.where(F.col("split") == "train"), features, settings.model, kind)
        return MO.score_clients(model, rows.where(F.col("split") == "test"), features, settings.model)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel_folds, settings.folds))) as pool:
        scored = list(pool.map(fit_and_score, range(settings.folds)))
    return reduce(DataFrame.unionByName, scored).select("fold", "client_id", "churn", "preds")


def churn_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   settings: Settings = DEFAULT_SETTINGS, parallel_folds: int = 5) -> DataFrame:
    """Refit and evaluate on every fold; one row of counts and metrics per fold.

    Snapshots are built and stored once. Writes ``scores`` (per fold, test rows with probabilities),
    ``confusion`` (per fold) and ``summary`` (mean and sample standard
    deviation of both metrics) under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "churn-backtest")
    stored = build_churn_snapshots(spark, data_dir, f"{out_dir}/snapshots", settings)
    write_results(backtest_scores(stored, settings, parallel_folds), f"{out_dir}/scores", partition_by=["fold"])
    scores = spark.read.parquet(f"{out_dir}/scores")
    confusion = ME.confusion_matrix(scores, settings.threshold, group_cols=["fold"])
    write_results(confusion.coalesce(1), f"{out_dir}/confusion")
    per_fold = fold_metrics(scores, stored, settings)
    write_results(per_fold.coalesce(1), f"{out_dir}/metrics")
    result = spark.read.parquet(f"{out_dir}/metrics")
    write_results(ME.metric_summary(result).coalesce(1), f"{out_dir}/summary")
    return result.orderBy("fold")


def fold_metrics(scores: DataFrame, snaps: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Row counts, churn rates, balanced accuracy and AUROC per fold."""
    counts = snaps.groupBy("fold").agg(
        F.max(F.when(F.col("split") == "test", F.col("anchor_date"))).alias("test_anchor"),
        count_where(F.col("split") == "train").alias("train_rows"),
        ratio(count_where((F.col("split") == "train") & F.col("churn")), count_where(F.col("split") == "train"))
        .alias("train_churn_rate"),
        count_where(F.col("split") == "test").alias("test_rows"),
        ratio(count_where((F.col("split") == "test") & F.col("churn")), count_where(F.col("split") == "test"))
        .alias("test_churn_rate"),
    )
    bacc = ME.balanced_accuracy(scores, settings.threshold, group_cols=["fold"]).select("fold", "balanced_accuracy")
    area = ME.auroc(scores, group_cols=["fold"]).select("fold", "auroc")
    return counts.join(bacc, "fold", "left").join(area, "fold", "left").select(
        F.col("fold").cast("int").alias("fold"), "test_anchor",
        F.col("train_rows").cast("long").alias("train_rows"), "train_churn_rate",
        F.col("test_rows").cast("long").alias("test_rows"), "test_churn_rate",
        "balanced_accuracy", "auroc",
    )


def metric_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean and spread of balanced accuracy and AUROC over the backtest folds."""
    return ME.metric_summary(churn_backtest(spark, data_dir, out_dir, settings))


THRESHOLDS = [k / 100 for k in range(5, 100, 5)]


def backtest_threshold_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Balanced accuracy and flagged share per fold over a grid of decision thresholds.

    Writes the ``curve`` and ``best_threshold``, the one with the highest mean
    balanced accuracy over the folds, under ``out_dir``; returns the curve.
    """
    out_dir = out_dir or run_dir(spark, "threshold-curve")
    churn_backtest(spark, data_dir, f"{out_dir}/backtest", settings)
    scores = spark.read.parquet(f"{out_dir}/backtest/scores")
    write_results(ME.threshold_curve(scores, THRESHOLDS), f"{out_dir}/curve")
    curve = spark.read.parquet(f"{out_dir}/curve")
    means = curve.groupBy("threshold").agg(F.avg("balanced_accuracy").alias("mean_balanced_accuracy"))
    write_results(means.orderBy(F.desc_nulls_last("mean_balanced_accuracy"), "threshold").limit(1), f"{out_dir}/best_threshold")
    return curve


def _forecast_snapshots(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Clients as of today (``test``) and one horizon ago (``train``), the newest whose outcome is complete."""
    days = client_days(spark, data_dir, settings)
    horizon = dt.timedelta(days=settings.horizon_days)
    today = latest_fold(days, settings).last_purchase + dt.timedelta(days=1)
    anchors = [FO.Anchor(0, split, at, at - horizon, at, at + horizon) for split, at in (("test", today), ("train", today - horizon))]
    return S.snapshots(S.point_in_time_stats(days, anchors, settings.channels), settings.channels)


def forecast_churn(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Churn probability of every recently active client for the days after the last purchase day.

    The model learns from the newest period whose outcome is complete. Writes
    ``snapshots``, ``model`` and ``forecast`` under ``out_dir``; returns the forecast.
    """
    out_dir = out_dir or run_dir(spark, "churn-forecast")
    write_results(_forecast_snapshots(spark, data_dir, settings), f"{out_dir}/snapshots", partition_by=["split"])
    stored = spark.read.parquet(f"{out_dir}/snapshots")
    features = MO.feature_columns(settings.channels)
    model = MO.fit_churn_model(stored.where(F.col("split") == "train"), features, settings.model)
    MO.save_model(model, f"{out_dir}/model", features)
    now = stored.where(F.col("split") == "test").drop("churn")  # not known yet
    scored = now.join(MO.score_clients(model, now, features, settings.model).select("client_id", "preds"), "client_id")
    write_results(ME.flag_at_risk(scored, settings.threshold).select("client_id", "anchor_date", *features, "preds", "at_risk"), f"{out_dir}/forecast")
    return spark.read.parquet(f"{out_dir}/forecast")


def feature_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each model feature compared between the clients the forecast learns from and those it scores.

    Writes ``features`` and ``drifted`` (those further apart than the configured
    limit) under ``out_dir``; returns all features.
    """
    out_dir = out_dir or run_dir(spark, "feature-drift")
    write_results(_forecast_snapshots(spark, data_dir, settings), f"{out_dir}/snapshots", partition_by=["split"])
    stored = spark.read.parquet(f"{out_dir}/snapshots")
    base, current = (stored.where(F.col("split") == split) for split in ("train", "test"))
    write_results(DR.feature_drift(base, current, MO.feature_columns(settings.channels)), f"{out_dir}/features")
    features = spark.read.parquet(f"{out_dir}/features")
    write_results(features.where(F.col("distance") > settings.drift_limit), f"{out_dir}/drifted")
    return features


def client_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Five groups of clients that buy alike, with each client's churn label.

    Writes ``clients`` and ``segments`` (size, churn rate and mean measures of
    each group) under ``out_dir``; returns client, segment and label.
    """
    out_dir = out_dir or run_dir(spark, "client-segments")
    measures = ["sales_net", *channel_columns(settings.channels), "avg_time_purchase", "return_count"]
    snaps = latest_test_snapshot(spark, data_dir, settings).select("client_id", "churn", *measures)
    write_results(SE.segment_clients(snaps.checkpoint(), measures), f"{out_dir}/clients")
    clients = spark.read.parquet(f"{out_dir}/clients")
    write_results(SE.describe_segments(clients, measures), f"{out_dir}/segments")
    return clients.select("client_id", "segment", "churn")


def compare_churn_models(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Boosted trees, a random forest and plain ranking by idle days, on every fold.

    Both learners see the same train rows. Writes ``scores`` (per model and fold),
    ``comparison`` and ``summary`` (mean and spread of each model's AUROC, with the
    best one marked) under ``out_dir``; returns the comparison.
    """
    out_dir = out_dir or run_dir(spark, "model-comparison")
    stored = build_churn_snapshots(spark, data_dir, f"{out_dir}/snapshots", settings)
    kinds = (MO.BOOSTED_TREES, MO.RANDOM_FOREST)
    scored = [backtest_scores(stored, settings, kind=kind).withColumn("model", F.lit(kind)) for kind in kinds]
    write_results(reduce(DataFrame.unionByName, scored), f"{out_dir}/scores", partition_by=["model"])
    scores, keys = spark.read.parquet(f"{out_dir}/scores"), ["fold", "model"]
    days = client_days(spark, data_dir, settings)
    tests = [a for a in FO.anchors_for(fold_plan(days, settings), settings.horizon_days) if a.split == "test"]
    idle = stored.where(F.col("split") == "test").join(S.days_since_purchase(days, tests), ["fold", "client_id"])
    recency = ME.auroc(idle, score_col="days_idle", group_cols=["fold"]).select("fold", F.col("auroc").alias("recency_auroc"))
    result = (
        scores.groupBy(*keys).agg(F.count(F.lit(1)).alias("test_rows"))
        .join(ME.balanced_accuracy(scores, settings.threshold, group_cols=keys).select(*keys, "balanced_accuracy"), keys)
        .join(ME.auroc(scores, group_cols=keys).select(*keys, "auroc"), keys)
        .join(recency, "fold", "left")
        .select(F.col("fold").cast("int").alias("fold"), "model", "test_rows", "balanced_accuracy", "auroc", "recency_auroc"))
    write_results(result.coalesce(1), f"{out_dir}/comparison")
    result = spark.read.parquet(f"{out_dir}/comparison")
    write_results(ME.model_summary(result).coalesce(1), f"{out_dir}/summary")
    return result


def calibrate_churn(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Backtest scores turned into probabilities that agree with what clients did.

    The calibration learns from all folds but the newest, whose outcomes come
    later. Writes the fitted ``calibration`` for later scoring, the ``calibrated`` scores and
    ``errors``, the newest fold's mean squared error before and after, under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "calibration")
    churn_backtest(spark, data_dir, f"{out_dir}/backtest", settings)
    scores = spark.read.parquet(f"{out_dir}/backtest/scores")
    model = MO.fit_calibration(scores.where(F.col("fold") > 0))
    model.write().overwrite().save(f"{out_dir}/calibration")
    write_results(model.transform(scores).select(F.col("fold").cast("int").alias("fold"), "client_id", "churn", "preds", "calibrated"), f"{out_dir}/calibrated")
    result, outcome = spark.read.parquet(f"{out_dir}/calibrated"), F.col("churn").cast("double")
    errors = result.where(F.col("fold") == 0).agg(*[F.avg((F.col(c) - outcome) ** 2).alias(name) for c, name in (("preds", "before"), ("calibrated", "after"))])
    write_results(errors, f"{out_dir}/errors")
    return result
