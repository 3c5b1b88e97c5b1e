"""The client-day table is built once per version of the order lines, and jobs read it instead of the lines."""

import shutil

import pytest
from pyspark.sql import functions as F

from lapsekit.plans import cadence, churn, daily, value
from lapsekit.settings import ModelSettings, Settings

SMALL = Settings(model=ModelSettings(max_iter=2, max_depth=3))


@pytest.fixture()
def scans(monkeypatch, spark, sf0001, scratch):
    """A copy of the tables and the times its order lines were read, by any module."""
    for name in ("order_lines", "client_relations"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    seen, read = [], daily.read_order_lines

    def counted(spark, data_dir):
        seen.append(data_dir)
        return read(spark, data_dir)

    for module in (daily, churn, value):
        monkeypatch.setattr(module, "read_order_lines", counted)
    return scratch, seen


def test_lines_are_read_once(spark, scans):
    folder, seen = scans
    assert value.retention_plan(spark, folder, f"{folder}/plan", SMALL).count() > 0
    assert len(seen) == 1
    value.budget_curve(spark, folder).count()
    churn.snapshot_summary(spark, folder).count()
    cadence.slow_buyers(spark, folder).count()
    assert len(seen) == 1


def test_changed_lines_are_read_again(spark, scans):
    folder, seen = scans
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    path = f"{folder}/growing/order_lines.parquet"
    for k, clients in enumerate((0, 1, 2)):
        # Made-up lines of clients that do not exist yet.
        more = lines.limit(3).withColumn("client_id", F.lit(-k).cast("long")) if k else lines
        more.write.mode("append").parquet(path)
        assert churn.client_universe(spark, f"{folder}/growing").where("client_id < 0").count() == clients
    assert len(seen) == 3


def test_scans_of_a_period_are_pruned(spark, sf0001):
    plan = churn.window_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(day" in plan and "LessThan(day" in plan


def test_summary_reads_only_what_labels_need(spark, sf0001):
    plan = churn.snapshot_summary(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<client_id:bigint,day:date,nr_orders:bigint>" in plan


def test_all_days_of_a_client_lie_in_one_file(spark, scans):
    folder, _ = scans
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        days = daily.client_days(spark, folder).select("client_id", F.input_file_name().alias("file"))
        assert days.select("file").distinct().count() > 1
        assert days.distinct().count() == days.select("client_id").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
