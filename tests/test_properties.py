"""Properties: no feature sees rows on or after its anchor; results ignore partitioning."""


from pyspark.sql import functions as F

from lapsekit.operators import daily as D
from lapsekit.operators import folds as FO
from lapsekit.operators import snapshots as S
from lapsekit.sources.tables import read_order_lines
from tests.oracle import normalise

FEATURES = ["sales_net", "quantity", "ch_at_the_store", "ch_by_phone", "ch_online", "ch_sales_rep_visit",
            "ch_other", "perc_sales_net", "perc_quantity", "perc_nr_orders", "avg_time_purchase",
            "return_count", "ret_pct", "return_count_now", "ret_pct_now"]


def _features(lines, anchor):
    days = D.client_days(lines)
    snap = S.snapshots(S.point_in_time_stats(days, [anchor]))
    return normalise(snap.select("client_id", *FEATURES).collect())


def test_rows_on_or_after_anchor_never_change_features(spark, sf0001):
    lines = read_order_lines(spark, sf0001)
    fold = FO.plan_folds(FO.purchase_dates(lines), 1, 60)[0]
    anchor = FO.anchors_for([fold], 60)[0]
    day = F.to_date("date_order")
    # Move every later row: double its value and shift it by a week; features must not move.
    later = lines.where(day >= F.lit(anchor.anchor_date)).select(
        (F.col("date_order") + F.expr("INTERVAL 7 DAYS")).alias("date_order"), "date_invoice", "product_id",
        "client_id", (F.col("sales_net") * 2).cast("decimal(18,4)").alias("sales_net"), "quantity",
        "order_channel", "branch_id")
    changed = lines.where(day < F.lit(anchor.anchor_date)).unionByName(later)
    assert _features(lines, anchor) == _features(changed, anchor)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    lines = read_order_lines(spark, sf0001)
    fold = FO.plan_folds(FO.purchase_dates(lines), 1, 60)[0]
    anchor = FO.anchors_for([fold], 60)[0]
    one = _features(lines.coalesce(1), anchor)
    many = _features(lines.repartition(17, "product_id").orderBy(F.rand(1)), anchor)
    assert one == many


def test_history_too_short_fails_clearly(spark, sf0001):
    lines = read_order_lines(spark, sf0001)
    import pytest

    with pytest.raises(FO.HistoryTooShort):
        FO.plan_folds(FO.purchase_dates(lines), 50, 60)


def test_curve_laws(spark, sf0001):
    from lapsekit.plans import cadence, value

    shares = [r["cumulative_share"] for r in cadence.client_gap_curve(spark, sf0001).orderBy("gap_days").collect()]
    assert shares == sorted(shares) and abs(shares[-1] - 1) < 1e-12
    sweep = cadence.threshold_sweep(spark, sf0001).orderBy("threshold").collect()
    assert [r["clients_beyond"] for r in sweep] == sorted((r["clients_beyond"] for r in sweep), reverse=True)
    curve = value.budget_curve(spark, sf0001).orderBy("priority").collect()
    costs = [r["cost_sum"] for r in curve]
    assert all(a < b for a, b in zip(costs, costs[1:]))
    sel = value.select_within_budget(spark, sf0001).collect()
    assert sum(r["cost_intervention"] for r in sel) < 100000
    assert sorted(r["priority"] for r in sel) == list(range(1, len(sel) + 1))
