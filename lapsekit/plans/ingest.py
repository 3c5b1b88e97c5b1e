"""Loading jobs: raw export files, the client dimension, and late line batches.

* ``ingest_order_lines`` parses the raw export lines, quarantines invalid
  ones, and appends valid ones to a line store partitioned by order day; a
  file already committed is never loaded again.
* ``merge_late_lines`` adds late batches to the stored order lines, each batch
  once (its first delivery), and adds their daily client sales to those of
  earlier loads.
* ``late_label_changes`` shows how the latest test snapshot changes once the
  late batches are merged in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.functions.lines import channel_columns
from lapsekit.operators import daily as D
from lapsekit.operators import feed as FE
from lapsekit.operators import folds as FO
from lapsekit.operators import profiling as PR
from lapsekit.operators import snapshots as S
from lapsekit.session import checkpoint_dir, run_dir
from lapsekit.settings import DEFAULT_SETTINGS, Settings
from lapsekit.sources.files import write_results
from lapsekit.sources.line_store import LineStore
from lapsekit.sources.tables import LINE_COLUMNS, read_late_lines, read_line_feed, read_order_lines

PARSED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("date_order", T.DateType()),
    T.StructField("date_invoice", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("sales_net", T.DecimalType(18, 4)),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_channel", T.StringType()),
    T.StructField("branch_id", T.LongType()),
])

FILE_UNIT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("valid_lines", T.LongType()),
    T.StructField("skipped_lines", T.LongType()),
    T.StructField("quarantined_lines", T.LongType()),
])

MERGED_LINE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + [T.StructField(c, t) for c, t in (
        ("date_order", T.TimestampNTZType()), ("date_invoice", T.TimestampNTZType()),
        ("product_id", T.LongType()), ("client_id", T.LongType()), ("sales_net", T.DecimalType(18, 4)),
        ("quantity", T.LongType()), ("order_channel", T.StringType()), ("branch_id", T.LongType()))]
)

BATCH_UNIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("lines", T.LongType()),
])

LOAD_UNIT_SCHEMA = T.StructType([T.StructField("lines_load", T.StringType())])

BASE_LOAD = "base"


def feed_store(spark: SparkSession, root: str) -> LineStore:
    return LineStore(spark, root, PARSED_LINE_SCHEMA, FILE_UNIT_SCHEMA)


def check_load(lines: DataFrame, root: str, load_id: str, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Write a load's quality report to ``root/quality`` and hold the load back if a check exceeds its limit."""
    report = PR.quality_report(lines.select(*LINE_COLUMNS), settings.channels)
    path = write_results(report.coalesce(1), f"{root}/quality/{load_id}")
    PR.enforce_limits(lines.sparkSession.read.parquet(path), settings.load_limits)


def load_feed(spark: SparkSession, feed: DataFrame, store: LineStore, load_id: str,
              settings: Settings = DEFAULT_SETTINGS) -> None:
    """Parse the lines of files not yet committed and load them as one load, unless too many fail a quality check."""
    loaded = store.loads().select("file_name").distinct()
    new = feed.join(loaded, "file_name", "left_anti")
    # Cut the lineage before writing: the plan reads the commit record, which
    # this load is about to change, so it must not be evaluated again later.
    classified = FE.classify_lines(new).checkpoint(eager=True)
    check_load(FE.valid_lines(classified), store.root, load_id, settings)
    store.write_lines(FE.valid_lines(classified), load_id, "date_order")
    quarantine = FE.quarantined_lines(classified).withColumn("load_id", F.lit(load_id))
    (quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(f"{store.root}/quarantine"))
    store.commit(FE.file_counts(classified), load_id)


def read_quarantine(store: LineStore) -> DataFrame:
    """Invalid lines of committed loads; those of stopped attempts stay out."""
    lines = store.spark.read.parquet(f"{store.root}/quarantine").withColumn("load_id", F.col("load_id").cast("string"))
    return lines.join(store.loads().select("load_id").distinct(), "load_id", "left_semi")


def ingest_order_lines(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       load_id: str | None = None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Load the raw export lines of ``data_dir``'s ``line_feed`` into a line store.

    Writes under ``store_dir``: ``lines`` (valid lines by order day),
    ``quarantine`` (invalid data lines with file, line number, text and
    reason), ``quality`` (a report per load; one over its limits is held back) and ``loads`` (per-file valid, skipped and quarantined counts, the
    commit record). Returns every committed valid line.
    """
    store = feed_store(spark, store_dir or run_dir(spark, "line-store"))
    checkpoint_dir(spark)
    load_feed(spark, read_line_feed(spark, data_dir), store, load_id or uuid.uuid4().hex, settings)
    return store.committed_lines().select(*FE.LINE_COLUMNS)


def merged_lines(order_lines: DataFrame, late_lines: DataFrame) -> DataFrame:
    """Order lines (``batch_id`` null) plus the first delivery of every late batch."""
    accepted = first_deliveries(late_lines)
    base = order_lines.select(F.lit(None).cast("long").alias("batch_id"), *LINE_COLUMNS)
    return base.unionByName(accepted.select("batch_id", *LINE_COLUMNS))


def first_deliveries(late_lines: DataFrame) -> DataFrame:
    """Rows whose ``received_at`` is the earliest of their batch.

    The earliest delivery per batch is a small table (one row per batch); the
    rows are kept with a semi join on ``(batch_id, received_at)``, so a batch
    holding many rows is never gathered in one place.
    """
    first = late_lines.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    return late_lines.join(first, ["batch_id", "received_at"], "left_semi")


def late_store(spark: SparkSession, root: str) -> LineStore:
    """The merged store is partitioned by month: late batches reach back a year,
    so they touch most months, and month partitions keep the partition count small."""
    return LineStore(spark, root, MERGED_LINE_SCHEMA, BATCH_UNIT_SCHEMA, grain="month")


def merge_late_lines(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                     load_id: str | None = None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Merge ``late_lines`` into the stored order lines; each batch counts once.

    The first run stores ``order_lines`` as the base load. Each run then loads
    the first delivery of every batch not yet in the record, as one load, unless
    its quality report (``quality``) exceeds a limit, and adds its daily client
    sales to those of earlier loads (``daily``). Returns the committed store.
    """
    root = store_dir or run_dir(spark, "merged-lines")
    checkpoint_dir(spark)
    store = late_store(spark, root)
    committed_loads = {r["load_id"] for r in store.loads().select("load_id").distinct().collect()}
    if BASE_LOAD not in committed_loads:
        base = read_order_lines(spark, data_dir).select(F.lit(None).cast("long").alias("batch_id"), *LINE_COLUMNS)
        store.write_lines(base, BASE_LOAD, "date_order")
        store.commit(spark.createDataFrame([(None, None, None)], BATCH_UNIT_SCHEMA), BASE_LOAD)
    late = read_late_lines(spark, data_dir)
    applied = store.loads().where(F.col("batch_id").isNotNull()).select("batch_id").distinct()
    # Materialised in the checkpoint folder: the plan reads the commit record,
    # which the commit below changes, so it must not be evaluated again after it.
    pending = first_deliveries(late).join(applied, "batch_id", "left_anti").checkpoint(eager=True)
    units = pending.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("lines"))
    if units.limit(1).count() > 0:
        lid = load_id or uuid.uuid4().hex
        check_load(pending, root, lid, settings)
        store.write_lines(pending.select("batch_id", *LINE_COLUMNS), lid, "date_order")
        store.commit(units, lid)
    refresh_stale_days(spark, store, root, settings)
    return store.committed_lines().select("batch_id", *LINE_COLUMNS)


def daily_store(spark: SparkSession, root: str, units: T.StructType, settings: Settings = DEFAULT_SETTINGS) -> LineStore:
    """Daily client sales of each load by itself. A load adds rows and rewrites none; readers add them up."""
    counts = ["quantity", *channel_columns(settings.channels), "nr_orders"]
    schema = T.StructType([
        T.StructField("date_order", T.DateType()), T.StructField("client_id", T.LongType()), T.StructField("sales_net", T.DecimalType(28, 4)),
        *[T.StructField(c, T.LongType()) for c in counts]])
    return LineStore(spark, f"{root}/daily", schema, units, grain="month")


def read_daily_store(store: LineStore) -> DataFrame:
    return D.add_up(store.committed_lines().select(*store.line_schema.names))


def refresh_stale_days(spark: SparkSession, store: LineStore, root: str, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Add the daily sales of every committed load that the daily table does not hold yet.

    A run that was stopped between a load's commit and this step is caught up on by the next.
    """
    daily = daily_store(spark, root, LOAD_UNIT_SCHEMA, settings)
    loads = store.loads().select(F.col("load_id").alias("lines_load")).distinct()
    pending = loads.join(daily.loads().select("lines_load"), "lines_load", "left_anti").checkpoint()
    if pending.limit(1).count():
        lines = store.committed_lines().join(pending.withColumnRenamed("lines_load", "load_id"), "load_id", "left_semi")
        load_id = uuid.uuid4().hex
        daily.write_lines(D.daily_client_sales(D.client_days(lines, settings.channels), settings.channels), load_id, "date_order")
        daily.commit(pending, load_id)


def read_daily(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The daily client sales of a merged store."""
    return read_daily_store(daily_store(spark, root, LOAD_UNIT_SCHEMA, settings))


def late_label_changes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients entering, leaving or changing label in the latest test snapshot after the merge."""
    lines = read_order_lines(spark, data_dir)
    merged = merged_lines(lines, read_late_lines(spark, data_dir))

    def latest_test(src: DataFrame):
        fold = FO.plan_folds(FO.purchase_dates(src), 1, settings.horizon_days)[0]
        anchor = FO.anchors_for([fold], settings.horizon_days)[0]
        days = D.client_days(src, settings.channels)
        snap = S.snapshots(S.point_in_time_stats(days, [anchor], settings.channels), settings.channels)
        return anchor.anchor_date, snap.select("client_id", "churn")

    a_before, before = latest_test(lines)
    a_after, after = latest_test(merged.drop("batch_id"))
    joined = before.withColumnRenamed("churn", "churn_before").join(
        after.withColumnRenamed("churn", "churn_after"), "client_id", "full")
    changed = joined.where(~F.col("churn_before").eqNullSafe(F.col("churn_after")))
    return changed.select(
        "client_id",
        F.lit(a_before).alias("anchor_before"),
        F.lit(a_after).alias("anchor_after"),
        "churn_before",
        "churn_after",
    )
