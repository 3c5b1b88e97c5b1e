"""Physical plans: pruned scans, no Python UDFs or pair joins, no single-task window over clients."""

from pyspark.sql import functions as F

from lapsekit.operators import daily as D
from lapsekit.operators import folds as FO
from lapsekit.operators import retention as RT
from lapsekit.operators import snapshots as S
from lapsekit.sources.tables import read_order_lines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan(spark, sf0001):
    lines = read_order_lines(spark, sf0001)
    plan = FO.plan_folds(FO.purchase_dates(lines), 5, 60)
    stats = S.point_in_time_stats(D.client_days(lines), FO.anchors_for(plan, 60))
    text = plan_text(stats)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan and all("product_id" not in s and "branch_id" not in s and "date_invoice" not in s for s in scan)
    assert "IsNotNull(client_id)" in text


def test_budget_curve_is_not_one_task(spark):
    rows = [(i, "Agreeable client", float(1000 + (i * 7919) % 20000), ((i * 37) % 100 + 0.5) / 100) for i in range(400)]
    valued = spark.createDataFrame(rows, "client_id long, quali_relation string, potential_revenue double, preds double")
    curve = RT.budget_curve(RT.price_interventions(valued))
    text = plan_text(curve)
    windows = [line for line in text.splitlines() if "Window [" in line or "Window(" in line]
    assert windows
    lines = text.splitlines()
    # Only the per-bucket totals (one row per bucket) may meet in one task.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_bucket" in lines[i + 1]
    assert "hashpartitioning(_bucket" in text
    assert curve.agg(F.max("priority")).collect()[0][0] == 400
