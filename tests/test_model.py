"""The classifier recovers a planted churn signal on a later fold."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lapsekit.operators import daily as D
from lapsekit.operators import folds as FO
from lapsekit.operators import metrics as ME
from lapsekit.operators import model as MO
from lapsekit.operators import snapshots as S
from lapsekit.settings import ModelSettings
from lapsekit.sources.tables import ORDER_LINES_SCHEMA


def planted_lines(spark, clients: int = 2000, days: int = 720, seed: int = 11):
    """Made-up order lines: each client buys at its own rate; some slow down, then stop."""
    rng = np.random.default_rng(seed)
    rate = 1 / rng.uniform(4, 40, clients)
    stops = rng.random(clients) < 0.35
    stop_day = np.where(stops, rng.integers(200, days, clients), days + 1)
    day = np.arange(days)
    p = rate[:, None] * np.where(day[None, :] >= stop_day[:, None] - 60, 0.35, 1.0)
    p = np.where(day[None, :] >= stop_day[:, None], 0.0, p)
    hit = rng.random((clients, days)) < p
    ci, di = np.nonzero(hit)
    start = dt.datetime(2024, 1, 1)
    pdf = pd.DataFrame({
        "date_order": [start + dt.timedelta(days=int(d)) for d in di],
        "date_invoice": pd.NaT,
        "product_id": rng.integers(1, 500, len(ci)),
        "client_id": 1000 + ci,
        "sales_net": np.round(rng.uniform(5, 500, len(ci)), 2),
        "quantity": rng.integers(1, 20, len(ci)),
        "order_channel": rng.choice(["at the store", "by phone", "online"], len(ci)),
        "branch_id": rng.integers(1, 30, len(ci)),
    })
    pdf["sales_net"] = pdf["sales_net"].map(lambda v: __import__("decimal").Decimal(f"{v:.2f}"))
    return spark.createDataFrame(pdf, ORDER_LINES_SCHEMA)


def test_planted_signal_is_recovered(spark):
    lines = planted_lines(spark)
    plan = FO.plan_folds(FO.purchase_dates(lines), 2, 60)
    anchors = FO.anchors_for(plan[1:], 60)
    snaps = S.snapshots(S.point_in_time_stats(D.client_days(lines), anchors)).checkpoint()
    features = MO.feature_columns()
    model = MO.fit_churn_model(snaps.where(F.col("split") == "train"), features)
    scored = MO.score_clients(model, snaps.where(F.col("split") == "test"), features)
    preds = [r["preds"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in preds)
    area = ME.auroc(scored).collect()[0]["auroc"]
    assert area > 0.65


def test_scores_ignore_row_order_and_partitioning(spark, sf0001):
    from lapsekit.plans.model import latest_snapshots

    snaps = latest_snapshots(spark, sf0001).checkpoint()
    features = MO.feature_columns()
    train = snaps.where(F.col("split") == "train")
    test = snaps.where(F.col("split") == "test")
    a = MO.score_clients(MO.fit_churn_model(train.coalesce(1), features), test, features)
    b = MO.score_clients(MO.fit_churn_model(train.repartition(7).orderBy(F.rand(3)), features), test, features)
    pa = {r["client_id"]: r["preds"] for r in a.collect()}
    pb = {r["client_id"]: r["preds"] for r in b.collect()}
    assert pa.keys() == pb.keys()
    assert all(abs(pa[k] - pb[k]) < 1e-12 for k in pa)


def test_scores_do_not_depend_on_row_order_with_several_partitions(spark, sf0001, monkeypatch):
    from lapsekit.plans.model import latest_snapshots

    monkeypatch.setattr(MO, "ROWS_PER_TRAIN_PARTITION", 5)
    snaps = latest_snapshots(spark, sf0001).checkpoint()
    features, small = MO.feature_columns(), ModelSettings(max_iter=10)
    train, test = snaps.where(F.col("split") == "train"), snaps.where(F.col("split") == "test")
    first, second = ({r["client_id"]: r["preds"] for r in MO.score_clients(MO.fit_churn_model(rows, features, small), test, features).collect()}
                     for rows in (train.coalesce(1), train.repartition(7).orderBy(F.rand(3))))
    assert first.keys() == second.keys() and all(abs(first[k] - second[k]) < 1e-9 for k in first)


def test_a_mid_sized_snapshot_is_shared_out(spark, monkeypatch):
    class CountedPartitions:
        def fit(self, rows):
            return rows.rdd.getNumPartitions()

    monkeypatch.setattr(MO, "churn_pipeline", lambda *_: CountedPartitions())
    rows = spark.range(100_000).select(F.col("id").alias("client_id"), F.col("id").alias("quantity"), (F.col("id") % 2 == 0).alias("churn"))
    assert MO.fit_churn_model(rows, ["quantity"]) == 4
    assert MO.fit_churn_model(rows.limit(100), ["quantity"]) == 1


def test_backtest_and_summary_rows(spark, sf0001, scratch):
    from lapsekit.operators.metrics import metric_summary
    from lapsekit.plans.churn import snapshot_summary
    from lapsekit.plans.model import churn_backtest

    folder = sf0001.replace("sf0.001", "sf0.01")
    folds = churn_backtest(spark, folder, f"{scratch}/bt").collect()
    assert [r["fold"] for r in folds] == [0, 1, 2, 3, 4]
    summary = {(r["fold"], r["split"]): r for r in snapshot_summary(spark, folder).collect()}
    for r in folds:
        assert r["train_rows"] == summary[(r["fold"], "train")]["rows"]
        assert r["test_rows"] == summary[(r["fold"], "test")]["rows"]
        assert abs(r["test_churn_rate"] - summary[(r["fold"], "test")]["churn_rate"]) < 1e-12
        assert r["balanced_accuracy"] is None or 0 <= r["balanced_accuracy"] <= 1
    stored = spark.read.parquet(f"{scratch}/bt/summary").collect()[0]
    assert stored["folds"] == 5
    # Guessing gives 0.5 for both.
    assert stored["mean_auroc"] > 0.6 and stored["mean_balanced_accuracy"] > 0.54
    assert spark.read.parquet(f"{scratch}/bt/confusion").count() == 20
    assert metric_summary(spark.read.parquet(f"{scratch}/bt/metrics")).collect()[0]["folds"] == 5


def test_explore_profile(spark, sf0001, scratch):
    from lapsekit.plans.profiling import explore_order_lines

    cols = explore_order_lines(spark, sf0001, f"{scratch}/explore").collect()
    assert [r["column_name"] for r in cols] == ["date_order", "date_invoice", "product_id", "client_id",
                                                "sales_net", "quantity", "order_channel", "branch_id"]
    for section in ("value_counts", "top_values", "distinct_counts", "return_share", "earliest_rows"):
        assert spark.read.parquet(f"{scratch}/explore/{section}").count() > 0


def test_saved_model_scores_the_same(spark, sf0001, scratch):
    from lapsekit.plans.model import fit_churn_model, latest_snapshots, score_latest_clients

    info = fit_churn_model(spark, sf0001, f"{scratch}/m").collect()
    assert len(info) == len(MO.feature_columns()) and abs(sum(r["importance"] for r in info) - 1) < 1e-6
    model, features = MO.load_model(f"{scratch}/m")
    assert features == MO.feature_columns()
    test = latest_snapshots(spark, sf0001).where(F.col("split") == "test")
    reloaded = {r["client_id"]: r["preds"] for r in MO.score_clients(model, test, features).collect()}
    scored = score_latest_clients(spark, sf0001, f"{scratch}/s").collect()
    assert {r["client_id"] for r in scored} == set(reloaded)
    assert all(r["at_risk"] == (r["preds"] > 0.2) for r in scored)
    assert all(abs(reloaded[r["client_id"]] - r["preds"]) < 1e-12 for r in scored)
