"""Structured Streaming jobs over order lines, late batches and raw export files.

Each job reads its source as a file stream (parquet), processes micro-batches
in a ``foreachBatch`` sink and keeps its progress in a streaming checkpoint,
so a stopped job resumes after the last committed micro-batch. When Spark
re-runs the last micro-batch after a failure the store ends up the same: writes
are recorded as loads, or replace the partition of their epoch.

* :func:`daily_sales_stream` keeps the daily client sales table current from
  late batches, counting only each batch's first delivery.
* :func:`last_purchase_stream` maintains first and last purchase day and
  purchase counts per client with ``applyInPandasWithState``.
* :func:`ingest_stream` parses export lines as files arrive, with the batch
  ingest's validation and quarantine, loading each file once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from lapsekit.operators import daily as D
from lapsekit.plans.ingest import daily_store, feed_store, load_feed, read_daily_store
from lapsekit.session import checkpoint_dir
from lapsekit.settings import DEFAULT_SETTINGS, Settings
from lapsekit.sources.line_store import LineStore, path_exists, path_is_file
from lapsekit.streaming.state import CHANGE_SCHEMA, STATE_SCHEMA, fold_client
from lapsekit.sources.tables import LATE_LINES_SCHEMA, LINE_FEED_SCHEMA, ORDER_LINES_SCHEMA


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _run(query_builder, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A parquet file stream over a folder; a single file is streamed from its folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# Daily client sales from late batches -------------------------------------------------


DELIVERY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())])


def _daily_batch(store: LineStore, settings: Settings):
    def process(batch: DataFrame, epoch: int) -> None:
        loads = store.loads()
        # The plan reads the commit record, which this load changes, so it is evaluated once.
        new = batch.join(loads.select("source").distinct(), "source", "left_anti").checkpoint()
        here = new.select("source", "batch_id", "received_at").distinct()
        first = here.unionByName(loads.select(here.columns)).groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
        accepted = new.join(first, ["batch_id", "received_at"], "left_semi")
        load_id = uuid.uuid4().hex
        store.write_lines(D.daily_client_sales(D.client_days(accepted, settings.channels), settings.channels), load_id, "date_order")
        store.commit(here, load_id)

    return process


def daily_sales_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the late-batch stream until caught up; return the stored daily client sales.

    ``source`` holds late-line parquet files arriving in ``received_at`` order.
    Each micro-batch adds the daily sales of its new rows to ``store`` and then
    records its files and deliveries; no earlier row is read or rewritten. A file on
    record is never counted again, also after a new checkpoint over an old store.
    """
    checkpoint_dir(spark)
    target = daily_store(spark, store, DELIVERY_SCHEMA, settings)
    stream = _stream(spark, source, LATE_LINES_SCHEMA, max_files_per_trigger).select("*", F.col("_metadata.file_path").alias("source"))
    _run(stream.writeStream.foreachBatch(_daily_batch(target, settings)), checkpoint)
    return read_daily_store(target)


# First and last purchase per client ---------------------------------------------------

def _changes_batch(store: str):
    def process(batch: DataFrame, epoch: int) -> None:
        _overwrite_partitions(batch.withColumn("epoch", F.lit(epoch)), f"{store}/changes", ["epoch"])

    return process


def last_purchase_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the order-line stream until caught up; return the current row of every client.

    Per client state holds first and last purchase day, purchase lines and the
    set of purchase days (at most one entry per calendar day). Changed client
    rows are written after each micro-batch under ``store/changes``.
    """
    stream = _stream(spark, source, ORDER_LINES_SCHEMA, max_files_per_trigger)
    purchases = stream.where((F.col("sales_net") > 0) & F.col("client_id").isNotNull()).select(
        "client_id", F.datediff(F.to_date("date_order"), F.lit("1970-01-01").cast("date")).alias("day"))
    folded = purchases.groupBy("client_id").applyInPandasWithState(
        fold_client, CHANGE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    _run(folded.writeStream.outputMode("update").foreachBatch(_changes_batch(store)), checkpoint)
    return current_clients(spark, store)


def current_clients(spark: SparkSession, store: str) -> DataFrame:
    """The latest change row of every client."""
    if not path_exists(spark, f"{store}/changes"):
        return spark.createDataFrame([], "client_id long, first_purchase date, last_purchase date, "
                                         "purchase_days long, purchase_lines long")
    changes = spark.read.parquet(f"{store}/changes")
    latest = changes.groupBy("client_id").agg(
        F.max_by(F.struct("first_day", "last_day", "purchase_days", "purchase_lines"), "epoch").alias("r"))
    epoch0 = F.lit("1970-01-01").cast("date")
    return latest.select(
        "client_id",
        F.date_add(epoch0, F.col("r.first_day")).alias("first_purchase"),
        F.date_add(epoch0, F.col("r.last_day")).alias("last_purchase"),
        F.col("r.purchase_days").cast("long").alias("purchase_days"),
        F.col("r.purchase_lines").cast("long").alias("purchase_lines"),
    )


# Raw export files ---------------------------------------------------------------------


def _ingest_batch(store_root: str):
    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        load_feed(spark, batch, feed_store(spark, store_root), uuid.uuid4().hex)

    return process


def ingest_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest export-line files as they arrive; return every committed valid line.

    ``source`` holds parquet files of ``(file_name, line_no, line)``, each
    with whole export files. The line store, quarantine and per-file counts
    are those of the batch ingest; files already committed are skipped. Every
    attempt is a load of its own, so a new checkpoint over an old store never
    replaces the record of earlier files.
    """
    checkpoint_dir(spark)
    stream = _stream(spark, source, LINE_FEED_SCHEMA, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(_ingest_batch(store)), checkpoint)
    from lapsekit.operators.feed import LINE_COLUMNS

    return feed_store(spark, store).committed_lines().select(*LINE_COLUMNS)
