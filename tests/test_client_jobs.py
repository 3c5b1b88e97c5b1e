"""Jobs that end in client lists: their rows, sums and stored reports agree with each other.

The models are small here, as only the arithmetic around them is checked.
"""

import pytest
from pyspark.sql import functions as F

from lapsekit.plans import churn, model, value
from lapsekit.settings import ModelSettings, Settings

SMALL = Settings(model=ModelSettings(max_iter=2, max_depth=3, forest_trees=5, forest_depth=4))


def test_retention_plan(spark, sf0001, scratch):
    plan = sorted(value.retention_plan(spark, sf0001, scratch, SMALL).collect(), key=lambda r: r["priority"])
    valued = {r["client_id"]: r for r in value.client_value(spark, sf0001).collect()}
    cost = gain = 0.0
    for k, r in enumerate(plan, 1):
        cost, gain = cost + r["cost_intervention"], gain + r["expected_value"]
        assert r["priority"] == k and r["potential_revenue"] == pytest.approx(valued[r["client_id"]]["potential_revenue"])
        assert r["cost_sum"] == pytest.approx(cost) and r["expected_value_sum"] == pytest.approx(gain)
        assert r["selected"] == (r["cost_sum"] < SMALL.budget)
    picked = [r for r in plan if r["selected"]]
    assert picked and plan[:len(picked)] == picked
    mix = spark.read.parquet(f"{scratch}/contact_mix").collect()
    assert sum(r["clients"] for r in mix) == len(picked)
    assert spark.read.parquet(f"{scratch}/value_at_budget").count() == spark.read.parquet(f"{scratch}/optimal_budget").count() == 1


def test_value_by_branch_adds_up_to_the_risk_table(spark, sf0001, scratch):
    branches = value.client_value_by_branch(spark, sf0001, scratch, SMALL).collect()
    clients = spark.read.parquet(f"{scratch}/clients").collect()
    valued = {r["client_id"]: r for r in value.client_value(spark, sf0001).collect()}
    assert {r["client_id"] for r in clients} == set(valued) and len(clients) == len(valued)
    assert all(r["at_risk"] == (r["preds"] > 0.2) and r["quali_relation"] == valued[r["client_id"]]["quali_relation"] for r in clients)
    assert sum(r["clients"] for r in branches) == len(clients)
    assert sum(r["at_risk_clients"] for r in branches) == sum(r["at_risk"] for r in clients)
    assert sum(r["potential_revenue"] for r in branches) == pytest.approx(sum(r["potential_revenue"] or 0 for r in valued.values()))


def test_threshold_curve(spark, sf0001, scratch):
    rows = sorted(model.backtest_threshold_curve(spark, sf0001, scratch, SMALL).collect(), key=lambda r: (r["fold"], r["threshold"]))
    assert len(rows) == 5 * 19
    for a, b in zip(rows, rows[1:]):
        assert a["fold"] != b["fold"] or (a["flagged"] >= b["flagged"] and a["flagged_churned"] >= b["flagged_churned"])
    fixed = {r["fold"]: r["balanced_accuracy"] for r in spark.read.parquet(f"{scratch}/backtest/metrics").collect()}
    assert {r["fold"]: r["balanced_accuracy"] for r in rows if str(r["threshold"]) == "0.20"} == fixed
    assert spark.read.parquet(f"{scratch}/best_threshold").count() == 1


def test_forecast_covers_recent_buyers(spark, sf0001, scratch):
    rows = model.forecast_churn(spark, sf0001, scratch, SMALL).collect()
    days = churn.daily_client_sales(spark, sf0001)
    last = days.agg(F.max("date_order")).first()[0]
    recent = days.where(F.datediff(F.lit(last), "date_order") < 60).select("client_id").distinct().collect()
    assert sorted(r["client_id"] for r in rows) == sorted(r["client_id"] for r in recent)
    assert {(r["anchor_date"] - last).days for r in rows} == {1}
    assert all(0 <= r["preds"] <= 1 and r["at_risk"] == (r["preds"] > 0.2) for r in rows)


def test_segments_hold_their_nearest_clients(spark, sf0001, scratch):
    import numpy as np

    rows = model.client_segments(spark, sf0001, scratch).collect()
    clients = spark.read.parquet(f"{scratch}/clients").toPandas()
    assert len(rows) == len(clients) == model.latest_test_snapshot(spark, sf0001).count()
    x = np.log1p(clients.drop(columns=["client_id", "churn", "segment"]).astype(float).fillna(0)).to_numpy()
    spread = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)
    own = clients["segment"].to_numpy()
    assert set(own) == set(range(5))
    away = np.stack([((x - x[own == k].mean(axis=0)) ** 2).sum(axis=1) for k in range(5)])
    assert (away[own, np.arange(len(x))] > away.min(axis=0) + 1e-9).mean() <= 0.01


def test_plan_backtest(spark, sf0001, scratch):
    folds = value.plan_backtest(spark, sf0001, scratch, SMALL).orderBy("fold").collect()
    assert [(r["fold"], r["test_anchor"]) for r in folds] == [(r["fold"], r["test_anchor"]) for r in churn.fold_schedule(spark, sf0001).orderBy("fold").collect()]
    latest = value.retention_plan(spark, sf0001, f"{scratch}/latest", SMALL).collect()
    assert folds[0]["targetable"] == len(latest) and folds[0]["selected"] == sum(r["selected"] for r in latest)
    snaps = churn.churn_snapshots(spark, sf0001).where("split = 'test'").select("fold", "client_id", "churn").collect()
    left = {(r["fold"], r["client_id"]) for r in snaps if r["churn"]}
    for r in folds:
        plan = spark.read.parquet(f"{scratch}/fold={r['fold']}/curve").collect()
        chosen = [p for p in plan if p["selected"]]
        assert r["targetable_churned"] == sum((r["fold"], p["client_id"]) in left for p in plan)
        assert r["selected_churned"] == sum((r["fold"], p["client_id"]) in left for p in chosen)
        worth = sum(0.5 * p["potential_revenue"] * ((r["fold"], p["client_id"]) in left) - p["cost_intervention"] / 0.78 for p in chosen)
        assert r["realised_value"] == pytest.approx(worth) and r["spend"] == pytest.approx(sum(p["cost_intervention"] for p in chosen))
        assert r["expected_value"] == pytest.approx(sum(p["expected_value"] for p in chosen)) and r["spend"] < SMALL.budget


def test_best_contact_lists(spark, sf0001, scratch):
    rows = value.best_contact_lists(spark, sf0001, scratch, SMALL).collect()
    priced = {r["client_id"]: r for r in value.price_interventions(spark, sf0001).collect()}
    assert {r["budget"] for r in rows} <= set(value.RT.DEFAULT_BUDGETS)
    assert all(r["expected_value"] > 0 and r["expected_value"] == pytest.approx(priced[r["client_id"]]["expected_value"]) for r in rows)
    assert spark.read.parquet(f"{scratch}/model_lists").columns == ["budget", "client_id", "client_rank", "cost_intervention", "expected_value"]


def test_model_comparison(spark, sf0001, scratch):
    rows = model.compare_churn_models(spark, sf0001, scratch, SMALL).collect()
    assert {(r["fold"], r["model"]) for r in rows} == {(k, m) for k in range(5) for m in ("boosted_trees", "random_forest")}
    tests = churn.churn_snapshots(spark, sf0001).where("split = 'test'").select("fold", "anchor_date", "client_id", "churn").collect()
    last = {}
    bought = [(r["client_id"], r["date_order"]) for r in churn.daily_client_sales(spark, sf0001).collect()]
    for r in tests:
        days = [d for c, d in bought if c == r["client_id"] and d < r["anchor_date"]]
        last.setdefault(r["fold"], []).append(((r["anchor_date"] - max(days)).days, r["churn"]))
    for r in rows:
        gone, stayed = ([idle for idle, churned in last[r["fold"]] if churned == side] for side in (True, False))
        wins = sum((a > b) + (a == b) / 2 for a in gone for b in stayed)
        assert r["test_rows"] == len(last[r["fold"]])
        assert r["recency_auroc"] == (pytest.approx(wins / (len(gone) * len(stayed))) if gone and stayed else None)
    summary = spark.read.parquet(f"{scratch}/summary").collect()
    assert max(summary, key=lambda r: r["mean_auroc"])["best"] and sum(r["best"] for r in summary) == 1


def test_calibrated_probabilities(spark, sf0001, scratch):
    from pyspark.ml.regression import IsotonicRegressionModel

    rows = sorted(model.calibrate_churn(spark, sf0001, scratch, SMALL).collect(), key=lambda r: (r["preds"], r["calibrated"]))
    assert all(0 <= r["calibrated"] <= 1 for r in rows)
    assert all(a["calibrated"] <= b["calibrated"] for a, b in zip(rows, rows[1:]))
    past = [r for r in rows if r["fold"] > 0]
    assert sum(r["calibrated"] for r in past) == pytest.approx(sum(r["churn"] for r in past))
    saved = IsotonicRegressionModel.load(f"{scratch}/calibration")
    newest = [r for r in rows if r["fold"] == 0]
    assert all(saved.predict(r["preds"]) == pytest.approx(r["calibrated"]) for r in newest[:20])
    error = spark.read.parquet(f"{scratch}/errors").first()
    assert error["before"] == pytest.approx(sum((r["preds"] - r["churn"]) ** 2 for r in newest) / len(newest))
