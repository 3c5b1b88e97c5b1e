"""The stored client-day table that snapshot, cadence, model and value jobs share.

Order lines are aggregated and written once per version of their files, under
the session's store root. A job that finds the table reads it instead of the lines.
New, changed or removed files make a new version, and so do other channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import daily as D
from lapsekit.session import run_dir, store_dir
from lapsekit.settings import DEFAULT_SETTINGS, Settings
from lapsekit.sources.line_store import path_exists
from lapsekit.sources.tables import read_order_lines, table_path


def _version(spark: SparkSession, path: str, channels: tuple[str, ...]) -> str:
    """A name for the present state of the files under ``path``; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = files.select(F.xxhash64("path", "length", "modificationTime", F.lit("|".join(channels))).cast("decimal(38,0)").alias("h"))
    row = state.agg(F.count("h").alias("files"), F.coalesce(F.sum("h"), F.lit(0)).alias("state")).first()
    return f"{row['files']}-{row['state']}".replace("--", "-m")


def all_days(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The stored table, with a row per day for the lines that name no client."""
    record = f"{store_dir(spark)}/client-days/{_version(spark, table_path(data_dir, 'order_lines'), settings.channels)}"
    if path_exists(spark, record):
        path = spark.read.schema("path string").json(record).first()["path"]
        if path_exists(spark, path):
            return spark.read.parquet(path)
    path = run_dir(spark, "client-days")
    days = D.client_days(read_order_lines(spark, data_dir), settings.channels, unassigned=True)
    # A client's days, at most one row each, lie in one file: totals per client are then complete in the task
    # that reads it, which holds its own clients only. Ordered by day, so that scans of a period skip row groups.
    days.repartition("client_id").sortWithinPartitions("day").write.parquet(path)
    # The record comes last: a table that a stopped job left half written is never read.
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").json(record)
    return spark.read.parquet(path)


def client_days(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per client and day with any line; see :func:`lapsekit.operators.daily.client_days`."""
    return all_days(spark, data_dir, settings).where(F.col("client_id").isNotNull())
