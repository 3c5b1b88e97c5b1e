"""Readers for the order-line tables, always with a declared schema.

Each table is read from ``<folder>/<name>.parquet`` (a file or a folder of
parquet files). Schemas are declared, never inferred, so that a file with a
changed column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_FIELDS: tuple[T.StructField, ...] = (
    T.StructField("date_order", T.TimestampNTZType()),
    T.StructField("date_invoice", T.TimestampNTZType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("sales_net", T.DecimalType(18, 4)),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_channel", T.StringType()),
    T.StructField("branch_id", T.LongType()),
)

LINE_COLUMNS: tuple[str, ...] = tuple(f.name for f in LINE_FIELDS)

ORDER_LINES_SCHEMA = T.StructType(list(LINE_FIELDS))

LATE_LINES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())]
    + list(LINE_FIELDS)
)

CLIENT_RELATIONS_SCHEMA = T.StructType(
    [T.StructField("client_id", T.LongType()), T.StructField("quali_relation", T.StringType())]
)

LINE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

NUMBERED_LINES_SCHEMA = T.StructType(
    [T.StructField("order_id", T.LongType())]
    + [f for name in ("date_order", "client_id", "order_channel", "sales_net") for f in LINE_FIELDS if f.name == name]
)

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES_SCHEMA,
    "late_lines": LATE_LINES_SCHEMA,
    "client_relations": CLIENT_RELATIONS_SCHEMA,
    "line_feed": LINE_FEED_SCHEMA,
    "numbered_lines": NUMBERED_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of parquet tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def read_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "late_lines")


def read_client_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_relations")


def read_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_feed")


def read_numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "numbered_lines")
