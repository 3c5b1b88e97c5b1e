"""Churn feature jobs: each reads a folder of tables and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``order_lines``
(and, where named, other tables) as parquet. Jobs that store tables take an
``out_dir``; without one they write to a new folder under the session's store
root (see :mod:`lapsekit.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import daily as D
from lapsekit.operators import folds as FO
from lapsekit.operators import snapshots as S
from lapsekit.plans.daily import client_days
from lapsekit.session import checkpoint_dir, run_dir
from lapsekit.settings import DEFAULT_SETTINGS, Settings
from lapsekit.sources.files import write_results
from lapsekit.sources.tables import read_order_lines


def latest_fold(days: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> FO.Fold:
    """Fold 0: last purchase day of all clients and its anchors."""
    return FO.plan_folds(FO.distinct_purchase_days(days), 1, settings.horizon_days)[0]


def latest_test_anchor(days: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> FO.Anchor:
    return FO.anchors_for([latest_fold(days, settings)], settings.horizon_days)[0]


def fold_plan(days: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> list[FO.Fold]:
    return FO.plan_folds(FO.distinct_purchase_days(days), settings.folds, settings.horizon_days)


def daily_client_sales(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Purchases pre-aggregated to one row per client and day, from the stored table that other jobs share."""
    days = client_days(spark, data_dir, settings)
    return D.daily_client_sales(days, settings.channels)


def client_universe(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every client with any line, with first and last day and line count."""
    days = client_days(spark, data_dir, settings)
    return D.client_universe(days)


def line_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return lines and purchase lines per client over the whole history."""
    days = client_days(spark, data_dir, settings)
    return D.line_counts(days)


def fold_schedule(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Data-dependent dates of the backward folds."""
    plan = fold_plan(client_days(spark, data_dir, settings), settings)
    return spark.createDataFrame(
        [(f.fold, f.cutoff, f.last_purchase, f.test_anchor, f.train_anchor, f.feature_start) for f in plan],
        FO.SCHEDULE_SCHEMA,
    )


def fold_channels(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Channel spellings among each fold's purchases, with line counts."""
    plan = fold_plan(client_days(spark, data_dir, settings), settings)
    return FO.fold_channels(read_order_lines(spark, data_dir), plan)


def _latest_stats(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    days = client_days(spark, data_dir, settings)
    return S.point_in_time_stats(days, [latest_test_anchor(days, settings)], settings.channels)


def window_totals(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Window purchase totals of the latest test population.

    Only the window's days matter, so the scan is limited to them.
    """
    days = client_days(spark, data_dir, settings)
    anchor = latest_test_anchor(days, settings)
    window = D.date_range(days, anchor.window_start, anchor.anchor_date)
    return S.window_totals(S.point_in_time_stats(window, [anchor], settings.channels), settings.channels)


def history_shares(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of each latest-test client's history that falls in its window."""
    return S.history_shares(_latest_stats(spark, data_dir, settings))


def client_mean_gap(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Floored mean purchase gap before the latest test anchor."""
    return S.client_mean_gap(_latest_stats(spark, data_dir, settings))


def client_return_features(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return counts and ratios before the latest test anchor and in its window."""
    return S.client_return_features(_latest_stats(spark, data_dir, settings))


def churn_labels(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Test and train churn labels of every client of the latest fold."""
    days = client_days(spark, data_dir, settings)
    test, train = FO.anchors_for([latest_fold(days, settings)], settings.horizon_days)
    return S.churn_labels(days, test, train)


def all_fold_stats(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS):
    days = client_days(spark, data_dir, settings)
    anchors = FO.anchors_for(fold_plan(days, settings), settings.horizon_days)
    return anchors, S.point_in_time_stats(days, anchors, settings.channels)


def gap_fill_value(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per fold and split, the value that fills a missing mean gap."""
    anchors, stats = all_fold_stats(spark, data_dir, settings)
    fill = S.gap_fill_values(stats)
    return (
        FO.anchor_frame(spark, anchors)
        .select("fold", "split", "anchor_date")
        .join(fill, ["fold", "split", "anchor_date"], "left")
        .select(
            "fold", "split", "anchor_date",
            F.coalesce(F.col("repeat_buyers"), F.lit(0)).cast("long").alias("repeat_buyers"),
            "fill_value",
        )
    )


def churn_snapshots(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Labelled snapshots of every fold, not stored."""
    _, stats = all_fold_stats(spark, data_dir, settings)
    return S.snapshots(stats, settings.channels)


def snapshot_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows, churned and churn rate per fold and split."""
    anchors, stats = all_fold_stats(spark, data_dir, settings)
    snaps = S.snapshots(stats, settings.channels, store_stats=False)  # only the labels are counted
    return S.snapshot_summary(snaps, FO.anchor_frame(spark, anchors))


HORIZONS = (30, 45, 60, 90, 120)


def horizon_sensitivity(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS,
                        horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Latest test snapshot size and churn rate for several horizons."""
    days = client_days(spark, data_dir, settings)
    last = latest_fold(days, settings).last_purchase
    anchors = FO.horizon_anchors(last, horizons)
    # Windows and labels only: the scan is limited to the earliest window start onwards.
    recent = D.date_range(days, min(a.window_start for a in anchors), None)
    stats = S.point_in_time_stats(recent, anchors, settings.channels)
    per_h = S.horizon_sensitivity(stats)
    frame = spark.createDataFrame([(a.fold, a.anchor_date) for a in anchors], "horizon_days int, test_anchor date")
    return frame.join(per_h.drop("test_anchor"), "horizon_days", "left").select(
        "horizon_days",
        "test_anchor",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("long").alias("churned"),
        "churn_rate",
    )


def build_churn_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build and store labelled train and test snapshots of every fold.

    Writes, under ``out_dir``:

    * ``snapshots`` — partitioned by ``fold`` and ``split``;
    * ``summary`` — rows and churn rate per fold and split.

    Fails when history is too short for the folds or a split is empty. Returns
    the stored snapshots, read back, so later steps start from the written
    table instead of the lineage.
    """
    out_dir = out_dir or run_dir(spark, "churn-snapshots")
    days = client_days(spark, data_dir, settings)
    anchors = FO.anchors_for(fold_plan(days, settings), settings.horizon_days)
    snaps = S.snapshots(S.point_in_time_stats(days, anchors, settings.channels), settings.channels)
    checkpoint_dir(spark)
    snaps = snaps.checkpoint()
    summary = S.snapshot_summary(snaps, FO.anchor_frame(spark, anchors)).checkpoint()
    S.require_nonempty_splits(summary)  # before the last good table is replaced
    write_results(snaps, f"{out_dir}/snapshots", partition_by=["fold", "split"])
    write_results(summary.coalesce(1), f"{out_dir}/summary")
    return read_snapshots(spark, f"{out_dir}/snapshots", settings)


def read_snapshots(spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored snapshots in the published column order and types."""
    from lapsekit.functions.lines import channel_columns

    df = spark.read.parquet(path)
    return df.select(
        F.col("fold").cast("int").alias("fold"),
        F.col("split").cast("string").alias("split"),
        "anchor_date",
        "client_id",
        "sales_net",
        "quantity",
        *channel_columns(settings.channels),
        "perc_sales_net",
        "perc_quantity",
        "perc_nr_orders",
        "avg_time_purchase",
        "return_count",
        "ret_pct",
        "return_count_now",
        "ret_pct_now",
        "churn",
    )
