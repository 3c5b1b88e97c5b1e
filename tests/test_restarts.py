"""Loads that are stopped or restarted with new checkpoints end like one clean run."""

from pyspark.sql import functions as F

from lapsekit.operators.approx import approx_distinct_counts
from lapsekit.plans import ingest
from lapsekit.sources.tables import read_line_feed, read_order_lines
from lapsekit.streaming.jobs import ingest_stream


def test_new_checkpoint_over_an_old_store(spark, sf0001, scratch):
    feed = read_line_feed(spark, sf0001)
    names = sorted(r[0] for r in feed.select("file_name").distinct().collect())
    half = names[:len(names) // 2]
    source, store = f"{scratch}/source", f"{scratch}/store"
    feed.where(F.col("file_name").isin(half)).write.mode("append").parquet(source)
    ingest_stream(spark, source, store, f"{scratch}/first")
    feed.where(~F.col("file_name").isin(half)).write.mode("append").parquet(source)
    ingest_stream(spark, source, store, f"{scratch}/second")
    again = ingest.ingest_order_lines(spark, sf0001, store)
    clean = ingest.ingest_order_lines(spark, sf0001, f"{scratch}/clean")
    assert again.count() == clean.count() and again.exceptAll(clean).count() == 0
    stores = [ingest.feed_store(spark, p) for p in (store, f"{scratch}/clean")]
    assert ingest.read_quarantine(stores[0]).count() == ingest.read_quarantine(stores[1]).count()


def test_stop_between_commit_and_refresh(spark, sf0001, scratch, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "refresh_stale_days", stop)
        try:
            ingest.merge_late_lines(spark, sf0001, f"{scratch}/stopped")
        except KeyboardInterrupt:
            pass
    for store in ("stopped", "clean"):
        ingest.merge_late_lines(spark, sf0001, f"{scratch}/{store}")
    daily = [ingest.read_daily(spark, f"{scratch}/{store}") for store in ("stopped", "clean")]
    assert daily[0].count() == daily[1].count() > 0
    assert daily[0].exceptAll(daily[1]).count() == 0


def test_distinct_counts_within_bound_for_every_branch(spark, sf0001, odd):
    for folder in (sf0001, sf0001.replace("sf0.001", "sf0.01"), odd):
        lines = read_order_lines(spark, folder).where("branch_id IS NOT NULL")
        exact = lines.groupBy("branch_id").agg(F.countDistinct("client_id").alias("c"), F.countDistinct("product_id").alias("p"))
        both = approx_distinct_counts(lines).join(exact, "branch_id")
        assert both.where("abs(approx_clients - c) > 0.05 * c OR abs(approx_products - p) > 0.05 * p").count() == 0
