"""Named building blocks agree with the composite operators built from them."""

import datetime as dt

from pyspark.sql import functions as F

from lapsekit.operators import cadence as CA
from lapsekit.operators import daily as D
from lapsekit.operators import folds as FO
from lapsekit.operators import metrics as ME
from lapsekit.operators import model as MO
from lapsekit.operators import retention as RT
from lapsekit.operators import snapshots as S
from lapsekit.sources.tables import read_order_lines
from tests.oracle import normalise


def test_time_filters(spark, sf0001):
    lines = read_order_lines(spark, sf0001)
    cut = dt.date(2025, 6, 1)
    assert D.as_of(lines, None).count() == lines.count()
    before = D.as_of(lines, cut)
    assert before.where(F.to_date("date_order") >= F.lit(cut)).count() == 0
    days = D.client_days(lines)
    inside = D.date_range(days, dt.date(2025, 1, 1), cut)
    assert inside.where((F.col("day") < F.lit(dt.date(2025, 1, 1))) | (F.col("day") >= F.lit(cut))).count() == 0
    m, t, tr = FO.split_dates(lines, 60)
    assert t == m - dt.timedelta(days=60) and tr == t - dt.timedelta(days=60)


def test_feature_blocks(spark, sf0001):
    lines = read_order_lines(spark, sf0001)
    anchor = FO.anchors_for([FO.plan_folds(FO.purchase_dates(lines), 1, 60)[0]], 60)[0]
    stats = S.point_in_time_stats(D.client_days(lines), [anchor])
    hist = S.return_features_history(stats)
    recent = S.return_features_recent(stats)
    both = hist.join(recent, "client_id")
    full = S.client_return_features(stats).select("client_id", "return_count", "ret_pct", "return_count_now", "ret_pct_now")
    assert normalise(both.collect()) == normalise(full.select(*both.columns).collect())
    filled = S.impute_gap(stats).where(F.col("w_lines") > 0).select("client_id", "avg_time_purchase")
    snap = S.snapshots(stats).select("client_id", "avg_time_purchase")
    assert normalise(filled.collect()) == normalise(snap.collect())
    matrix = MO.feature_matrix(S.snapshots(stats), MO.feature_columns())
    assert matrix.select("features").first()["features"].size == 15


def test_pricing_blocks(spark):
    rows = [(i, ["Agreeable client", "Demanding client", "Difficult client", None][i % 4],
             float((i * 7919) % 20000 - 500), ((i * 37) % 100 + 0.5) / 100) for i in range(200)]
    valued = spark.createDataFrame(rows, "client_id long, quali_relation string, potential_revenue double, preds double")
    priced = RT.price_interventions(valued)
    steps = RT.expected_value(RT.client_rank(RT.intervention_cost(valued))).where("cost_intervention IS NOT NULL")
    cols = ["client_id", "cost_intervention", "client_rank", "expected_gain", "expected_value", "return_per_cost"]
    assert normalise(steps.select(*cols).collect()) == normalise(RT.targetable_clients(priced).select(*cols).collect())
    ranks = RT.rank_by_return(priced).select("client_id", "priority")
    curve = RT.budget_curve(priced).select("client_id", "priority")
    assert normalise(ranks.collect()) == normalise(curve.collect())
    flagged = ME.flag_at_risk(valued).where("at_risk").count()
    assert flagged == valued.where("preds > 0.2").count()


def test_threshold_impact(spark, sf0001):
    cad = CA.client_cadence(D.client_days(read_order_lines(spark, sf0001)))
    gr = CA.gap_revenue(cad, CA.largest_gap(cad))
    one = CA.threshold_impact(gr, 60).collect()[0]
    assert one["clients_beyond"] == gr.where("avg_time_purchase > 60").count()
