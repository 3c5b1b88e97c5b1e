"""Loads and streams: reruns, restarts and micro-batch sizes never change the result."""

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from lapsekit.operators import cadence as CA
from lapsekit.operators import daily as D
from lapsekit.operators.profiling import LoadHeldBack
from lapsekit.plans import ingest
from lapsekit.settings import Settings
from lapsekit.sources.tables import read_late_lines, read_order_lines
from lapsekit.streaming import jobs
from tests.oracle import normalise


def _split(src: str, out_dir: str, key_sql: str, order_sql: str) -> list[str]:
    """Write one parquet file per key, in order, with increasing modification times."""
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    keys = con.execute(f"SELECT DISTINCT {key_sql} AS k, {order_sql} AS o FROM read_parquet('{src}') ORDER BY o, k").fetchall()
    paths = []
    for i, (k, _) in enumerate(keys):
        path = f"{out_dir}/part-{i:05d}.parquet"
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE {key_sql} = ?) TO '{path}' (FORMAT parquet)", [k])
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_ingest_rerun_loads_nothing_twice(spark, sf0001, scratch):
    first = normalise(ingest.ingest_order_lines(spark, sf0001, f"{scratch}/store").collect())
    again = normalise(ingest.ingest_order_lines(spark, sf0001, f"{scratch}/store").collect())
    assert first == again and len(first) > 0


def test_ingest_uncommitted_load_is_invisible_and_redone(spark, sf0001, scratch):
    store = ingest.feed_store(spark, f"{scratch}/store")
    from lapsekit.operators import feed
    from lapsekit.sources.tables import read_line_feed

    # A load that stopped after writing its lines but before its record.
    store.write_lines(feed.valid_lines(feed.classify_lines(read_line_feed(spark, sf0001))), "stopped", "date_order")
    assert store.committed_lines().count() == 0
    done = normalise(ingest.ingest_order_lines(spark, sf0001, f"{scratch}/store").collect())
    fresh = normalise(ingest.ingest_order_lines(spark, sf0001, f"{scratch}/other").collect())
    assert done == fresh


def test_merge_twice_gives_the_same_store(spark, sf0001, scratch):
    once = normalise(ingest.merge_late_lines(spark, sf0001, f"{scratch}/m").collect())
    twice = normalise(ingest.merge_late_lines(spark, sf0001, f"{scratch}/m").collect())
    assert once == twice
    direct = ingest.merged_lines(read_order_lines(spark, sf0001), read_late_lines(spark, sf0001))
    assert once == normalise(direct.collect())
    daily = normalise(ingest.read_daily(spark, f"{scratch}/m").collect())
    expected = D.daily_client_sales(D.client_days(direct))
    assert daily == normalise(expected.collect())


def test_daily_stream_ignores_batching_and_restarts(spark, sf0001, scratch):
    src = f"{sf0001}/late_lines.parquet"
    files = _split(src, f"{scratch}/all", "CAST(batch_id AS VARCHAR) || '@' || CAST(received_at AS VARCHAR)", "received_at")
    expected = normalise(D.daily_client_sales(D.client_days(ingest.first_deliveries(read_late_lines(spark, sf0001)))).collect())
    whole = jobs.daily_sales_stream(spark, f"{scratch}/all", f"{scratch}/s1", f"{scratch}/c1")
    assert normalise(whole.collect()) == expected
    # Half the files, stop, then the rest arrive; small micro-batches throughout.
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    half = len(files) // 2
    for p in files[:half]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    jobs.daily_sales_stream(spark, landing, f"{scratch}/s2", f"{scratch}/c2", max_files_per_trigger=3)
    for p in files[half:]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    resumed = jobs.daily_sales_stream(spark, landing, f"{scratch}/s2", f"{scratch}/c2", max_files_per_trigger=3)
    assert normalise(resumed.collect()) == expected
    # A new checkpoint reads all files again, one at a time.
    again = jobs.daily_sales_stream(spark, landing, f"{scratch}/s2", f"{scratch}/c3", max_files_per_trigger=max(1, len(files) // 8))
    assert normalise(again.collect()) == expected


def test_late_batches_rewrite_no_stored_day(spark, sf0001, scratch):
    ingest.merge_late_lines(spark, sf0001, scratch)
    files = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{scratch}/daily/lines") for f in names}
    # A made-up late batch: lines of an old month once more.
    more = f"{scratch}/more"
    os.makedirs(more)
    shutil.copy(f"{sf0001}/order_lines.parquet", f"{more}/order_lines.parquet")
    read_late_lines(spark, sf0001).limit(50).withColumn("batch_id", F.lit(-1).cast("long")).write.parquet(f"{more}/late_lines.parquet")
    before = ingest.read_daily(spark, scratch).agg(F.sum("nr_orders")).first()[0]
    ingest.merge_late_lines(spark, more, scratch)
    assert all(os.path.getmtime(f) == t for f, t in files.items() if not f.endswith("_SUCCESS") and ".crc" not in f)
    assert ingest.read_daily(spark, scratch).agg(F.sum("nr_orders")).first()[0] > before


def test_a_load_over_its_limits_is_held_back(spark, sf0001, scratch):
    strict = Settings(load_limits={"off_list_channel": -1.0})  # no load can meet this
    for job, store in ((ingest.ingest_order_lines, ingest.feed_store), (ingest.merge_late_lines, ingest.late_store)):
        root = f"{scratch}/{job.__name__}"
        with pytest.raises(LoadHeldBack, match="off_list_channel"):
            job(spark, sf0001, root, "refused", settings=strict)
        held = store(spark, root)
        assert held.loads().where("load_id = 'refused'").count() == held.committed_lines().where("load_id = 'refused'").count() == 0
        assert spark.read.parquet(f"{root}/quality/refused").where("check = 'off_list_channel'").count() == 1
        job(spark, sf0001, root, "accepted")
        assert store(spark, root).loads().where("load_id = 'accepted'").count() > 0


def test_last_purchase_stream_ignores_order_and_batching(spark, sf0001, scratch):
    src = f"{sf0001}/order_lines.parquet"
    # One file per month, arriving newest first.
    _split(src, f"{scratch}/months", "strftime(date_order, '%Y-%m')", "-epoch(date_trunc('month', date_order))")
    got = jobs.last_purchase_stream(spark, f"{scratch}/months", f"{scratch}/s", f"{scratch}/c", max_files_per_trigger=4)
    cad = CA.client_cadence(D.client_days(read_order_lines(spark, sf0001)))
    want = cad.select("client_id", "first_purchase", "last_purchase", "purchase_days", "purchase_lines")
    assert normalise(got.collect()) == normalise(want.collect())


def test_ingest_stream_loads_each_file_once(spark, sf0001, scratch):
    src = f"{sf0001}/line_feed.parquet"
    _split(src, f"{scratch}/files", "file_name", "md5(file_name)")
    got = jobs.ingest_stream(spark, f"{scratch}/files", f"{scratch}/store", f"{scratch}/c", max_files_per_trigger=2)
    batch = ingest.ingest_order_lines(spark, sf0001, f"{scratch}/batch")
    assert normalise(got.collect()) == normalise(batch.collect())
    # A second run with a new checkpoint still loads no file twice.
    again = jobs.ingest_stream(spark, f"{scratch}/files", f"{scratch}/store", f"{scratch}/c-new")
    assert normalise(again.collect()) == normalise(batch.collect())
    counts = spark.read.parquet(f"{scratch}/store/loads").groupBy("file_name").count()
    assert counts.where(F.col("count") > 1).count() == 0


def test_last_purchase_stream_resumes_after_stop(spark, sf0001, scratch):
    src = f"{sf0001}/order_lines.parquet"
    files = _split(src, f"{scratch}/months", "strftime(date_order, '%Y-%m')", "md5(strftime(date_order, '%Y-%m'))")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    half = len(files) // 2
    for p in files[:half]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    jobs.last_purchase_stream(spark, landing, f"{scratch}/s", f"{scratch}/c", max_files_per_trigger=3)
    for p in files[half:]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    got = jobs.last_purchase_stream(spark, landing, f"{scratch}/s", f"{scratch}/c", max_files_per_trigger=5)
    cad = CA.client_cadence(D.client_days(read_order_lines(spark, sf0001)))
    want = cad.select("client_id", "first_purchase", "last_purchase", "purchase_days", "purchase_lines")
    assert normalise(got.collect()) == normalise(want.collect())
