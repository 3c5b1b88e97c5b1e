"""Hand-computed fixtures: features and labels, cadence, metrics, tiers and budget."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapsekit.operators import cadence as CA
from lapsekit.operators import daily as D
from lapsekit.operators import folds as FO
from lapsekit.operators import metrics as ME
from lapsekit.operators import retention as RT
from lapsekit.operators import snapshots as S
from lapsekit.operators import value as VA
from lapsekit.settings import Settings
from lapsekit.sources.tables import ORDER_LINES_SCHEMA

CHANNELS = ("phone", "store", "web")
SETTINGS = Settings(horizon_days=10, folds=2, channels=CHANNELS)

# date_order;client_id;sales_net;quantity;order_channel
LINES = """2023-01-01;1;100;1;store
2023-01-15;1;50;2;web
2023-01-15;1;30;1;web
2023-01-22;1;-20;1;web
2023-01-26;1;120;4;store
2023-02-10;1;60;1;store
2023-01-11;2;200;5;phone
2023-01-21;2;40;1;web
2023-02-05;2;-40;1;web
2023-01-30;3;80;2;store
2023-01-30;3;-10;1;store
2023-01-30;3;-15;1;store
2023-01-31;3;20;1;web
2023-01-05;4;10;1;phone
2023-01-20;4;90;3;phone
2023-01-25;4;0;1;phone
2023-01-23;5;-70;1;store
2023-02-03;6;25;1;web"""


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for text in LINES.splitlines():
        d, c, s, q, ch = text.split(";")
        rows.append((dt.datetime.fromisoformat(d), None, 7, int(c), Decimal(s), int(q), ch, 1))
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def test_fold_dates(lines):
    plan = FO.plan_folds(FO.purchase_dates(lines), 2, 10)
    assert [(f.last_purchase, f.test_anchor, f.train_anchor) for f in plan] == [
        (dt.date(2023, 2, 10), dt.date(2023, 1, 31), dt.date(2023, 1, 21)),
        (dt.date(2023, 1, 30), dt.date(2023, 1, 20), dt.date(2023, 1, 10)),
    ]


def test_snapshot_features_and_labels(lines):
    plan = FO.plan_folds(FO.purchase_dates(lines), 2, 10)
    anchors = FO.anchors_for(plan[:1], 10)
    days = D.client_days(lines, CHANNELS)
    snaps = S.snapshots(S.point_in_time_stats(days, anchors, CHANNELS), CHANNELS)
    got = {(r["split"], r["client_id"]): r for r in snaps.collect()}
    expected = {
        ("train", 1): (80, 3, (0, 0, 2), (4 / 9, 3 / 4, 2 / 3), 14, (0, 0), (0, 0), False),
        ("train", 2): (200, 5, (1, 0, 0), (1, 1, 1), 14.5, (0, 0), (0, 0), False),
        ("train", 4): (90, 3, (1, 0, 0), (9 / 10, 3 / 4, 1 / 2), 15, (0, 0), (0, 0), True),
        ("test", 1): (120, 4, (0, 1, 0), (2 / 5, 1 / 2, 1 / 4), 12, (1, 1 / 4), (1, 1), False),
        ("test", 2): (40, 1, (0, 0, 1), (1 / 6, 1 / 6, 1 / 2), 10, (0, 0), (0, 0), True),
        ("test", 3): (80, 2, (0, 1, 0), (1, 1, 1), 37 / 3, (2, 2), (2, 2), False),
    }
    assert set(got) == set(expected)
    for key, (sales, qty, chans, shares, gap, ret, ret_now, churn) in expected.items():
        r = got[key]
        assert float(r["sales_net"]) == sales and r["quantity"] == qty, key
        assert (r["ch_phone"], r["ch_store"], r["ch_web"]) == chans, key
        assert (r["perc_sales_net"], r["perc_quantity"], r["perc_nr_orders"]) == pytest.approx(shares), key
        assert r["avg_time_purchase"] == pytest.approx(gap), key
        assert (r["return_count"], r["ret_pct"]) == pytest.approx(ret), key
        assert (r["return_count_now"], r["ret_pct_now"]) == pytest.approx(ret_now), key
        assert r["churn"] is churn, key


def test_client_value(lines):
    plan = FO.plan_folds(FO.purchase_dates(lines), 1, 10)
    test = FO.anchors_for(plan, 10)[0]
    days = D.client_days(lines, CHANNELS)
    snap = S.snapshots(S.point_in_time_stats(days, [test], CHANNELS), CHANNELS)
    population = snap.select("client_id", "avg_time_purchase")
    cutoff = VA.value_cutoff(days, 10)
    kept = VA.kept_days(days, population, cutoff)
    last = VA.last_kept_day(kept)
    assert last == dt.date(2023, 1, 30)
    rel = lines.sparkSession.createDataFrame([], "client_id long, quali_relation string")
    got = {r["client_id"]: r for r in VA.client_value(population, kept, last, rel).collect()}
    assert {c: got[c]["nr_days_client"] for c in got} == {1: 29, 2: 19, 3: 1}
    assert {c: float(got[c]["sales_last_year"]) for c in got} == {1: 280, 2: 240, 3: 55}
    assert got[1]["potential_revenue"] == pytest.approx(271.0875, abs=1e-4)
    assert got[2]["potential_revenue"] == pytest.approx(419.1388, abs=1e-4)
    assert got[3]["potential_revenue"] == pytest.approx(1505.6250, abs=1e-4)


def test_cadence(lines):
    days = D.client_days(lines, CHANNELS)
    cad = CA.client_cadence(days)
    pooled = CA.pooled_mean_gap(cad).collect()[0]
    assert pooled["pooled_mean_gap"] == pytest.approx(11)
    share = CA.one_time_buyer_share(cad).collect()[0]
    assert share["share"] == pytest.approx(1 / 5)
    curve = {r["gap_days"]: r["cumulative_share"] for r in CA.client_gap_curve(cad).collect()}
    assert curve == pytest.approx({1: 0.25, 10: 0.5, 13: 0.75, 15: 1.0})
    gap_rev = CA.gap_revenue(cad, CA.largest_gap(cad))
    rev = {r["gap_days"]: float(r["cumulative_revenue"]) for r in CA.revenue_gap_curve(gap_rev).collect()}
    assert rev == {1: 100, 10: 340, 13: 700, 15: 825}
    beyond = CA.threshold_sweep(gap_rev, (10,)).collect()[0]
    assert beyond["clients_beyond"] == 2 and beyond["clients_beyond_estimate"] == pytest.approx(2.5)
    assert float(beyond["revenue_beyond"]) == 485


def test_return_share(lines):
    from lapsekit.operators.profiling import return_share

    assert return_share(lines).collect()[0]["return_share"] == pytest.approx(5 / 18)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(0.9, True), (0.6, False), (0.6, True), (0.3, True), (0.2, True), (0.2, False), (0.1, False), (0.05, False)]
    return spark.createDataFrame(rows, "preds double, churn boolean")


@pytest.mark.usefixtures("partitions")
def test_metrics(scored):
    cm = {(r["actual"], r["flagged"]): r["clients"] for r in ME.confusion_matrix(scored, 0.2).collect()}
    assert cm == {(True, True): 3, (True, False): 1, (False, True): 1, (False, False): 3}
    assert ME.balanced_accuracy(scored, 0.2).collect()[0]["balanced_accuracy"] == pytest.approx(0.75)
    assert ME.auroc(scored).collect()[0]["auroc"] == pytest.approx(0.8125)
    roc = sorted((r["point"], r["fpr"], r["tpr"]) for r in ME.roc_curve(scored).collect())
    assert [(f, t) for _, f, t in roc] == [(0, 0), (0, 0.25), (0.25, 0.5), (0.25, 0.75), (0.5, 1), (1, 1)]
    full = ME.roc_curve(scored, drop_intermediate=False).collect()
    assert len(full) == 7


def test_single_class_gives_null_auroc(spark):
    df = spark.createDataFrame([(0.3, True), (0.1, True)], "preds double, churn boolean")
    assert ME.auroc(df).collect()[0]["auroc"] is None
    assert ME.balanced_accuracy(df, 0.2).collect()[0]["balanced_accuracy"] == pytest.approx(0.5)


@pytest.fixture(scope="module")
def valued(spark):
    rows = [
        (1, "Agreeable client", 10000.0, 0.5), (2, "Agreeable client", 2000.0, 0.4),
        (9, "Agreeable client", 2000.0, 0.4), (4, "Demanding client", 4000.0, 0.25),
        (3, "Demanding client", 9500.0, 0.2), (5, "Difficult client", 9800.0, 0.1),
        (8, "Agreeable client", -500.0, 0.6), (6, "Difficult client", 9799.0, 0.9), (7, None, 50000.0, 0.9),
    ]
    return spark.createDataFrame(rows, "client_id long, quali_relation string, potential_revenue double, preds double")


@pytest.mark.usefixtures("partitions")
def test_tiers_and_budget(valued):
    priced = RT.price_interventions(valued)
    curve = RT.budget_curve(priced)
    rows = sorted(curve.collect(), key=lambda r: r["priority"])
    assert [r["client_id"] for r in rows] == [1, 2, 9, 4, 3, 5, 8]
    assert [r["cost_sum"] for r in rows] == [100, 125, 150, 250, 500, 900, 925]
    assert [round(r["expected_value_sum"], 4) for r in rows] == [
        2371.7949, 2739.7436, 3107.6923, 3479.4872, 4108.9744, 4086.1538, 3904.1026]
    nulls = {r["client_id"]: (r["cost_intervention"], r["client_rank"]) for r in priced.collect()}
    assert nulls[6] == (None, "") and nulls[7] == (None, "")
    def pick(budget):
        return sorted(r["client_id"] for r in RT.select_within_budget(curve, budget).collect())

    assert pick(250) == [1, 2, 9]
    assert pick(100) == []
    assert len(pick(1000)) == 7
    best = RT.optimal_budget(curve).collect()[0]
    assert best["best_budget"] == 500
    nobody = RT.value_at_budget(curve, 100).collect()[0]
    assert (nobody["clients_selected"], nobody["spend"], nobody["expected_value"]) == (0, 0.0, 0.0)
