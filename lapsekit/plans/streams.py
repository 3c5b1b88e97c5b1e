"""Streaming jobs over a folder of tables: each runs its stream until caught up.

The sources are the tables' parquet files read as file streams; store and
checkpoint folders default to a new folder under the session's store root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.session import run_dir
from lapsekit.sources.tables import table_path
from lapsekit.streaming import jobs


def stream_daily_client_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily client sales kept current from the stream of late batches."""
    root = out_dir or run_dir(spark, "stream-daily-sales")
    return jobs.daily_sales_stream(spark, table_path(data_dir, "late_lines"), f"{root}/store",
                                   f"{root}/checkpoint")


def stream_client_last_purchase(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First and last purchase day and purchase counts per client, from the order-line stream."""
    root = out_dir or run_dir(spark, "stream-last-purchase")
    return jobs.last_purchase_stream(spark, table_path(data_dir, "order_lines"), f"{root}/store",
                                     f"{root}/checkpoint")


def stream_ingest_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed order lines from the export-line stream, each file loaded once."""
    root = out_dir or run_dir(spark, "stream-ingest")
    return jobs.ingest_stream(spark, table_path(data_dir, "line_feed"), f"{root}/store", f"{root}/checkpoint")
