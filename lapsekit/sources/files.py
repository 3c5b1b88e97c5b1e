"""Delimited-file readers and the result writer.

The transaction extract arrives as a ``;``-separated file with a header and
the client dimension as a ``,``-separated one. Raw daily export files are read
line by line, keeping file name and line number, so that the ingest job can
validate each physical line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.sources.tables import CLIENT_RELATIONS_SCHEMA

# The extract's columns as typed by the CSV reader; dates are parsed later
# with an explicit format so that bad text is caught, not silently nulled.
TRANSACTIONS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("date_order", T.StringType()),
        T.StructField("date_invoice", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("sales_net", T.DecimalType(18, 4)),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_channel", T.StringType()),
        T.StructField("branch_id", T.LongType()),
    ]
)


def read_transactions_csv(spark: SparkSession, path: str, sep: str = ";",
                          date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Scan the ``;``-separated transaction extract into typed order lines.

    ``date_order`` is parsed with ``date_format``; under ANSI mode a value that
    does not parse fails the job.
    """
    raw = (
        spark.read.schema(TRANSACTIONS_CSV_SCHEMA)
        .option("header", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return parse_order_dates(raw, date_format)


def parse_order_dates(df: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Turn text order dates into timestamps without zone (midnight of the day)."""
    return df.withColumn(
        "date_order", F.to_timestamp_ntz(F.col("date_order"), F.lit(date_format))
    ).withColumn(
        "date_invoice", F.try_to_timestamp(F.col("date_invoice"), F.lit(date_format)).cast("timestamp_ntz")
    )


def read_relationships_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan the ``,``-separated client relationship export."""
    return (
        spark.read.schema(CLIENT_RELATIONS_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw export files as ``(file_name, line_no, line)``, one row per physical line.

    Each file is read whole (export files are small, a few per day) and split
    on line terminators; line numbers count from 1 as in the file.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.col("value"),
    )
    lines = files.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("value", r"(\r?\n)$", ""), r"\r?\n")).alias("pos", "line"),
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def balanced_for_write(df: DataFrame, partition_col: str, spread_col: str = "client_id") -> DataFrame:
    """Range-partition rows on ``(partition_col, spread_col)`` and their own hash before a partitioned write.

    Hash-partitioning on the partition column alone would give each output
    partition (a day, a month) to one task, and a heavy one would stall the
    write; range partitioning on the pair splits it over several tasks, and the
    hash splits a client that holds a large share of a partition. The
    range bounds are fixed once per write, so a retried task writes the same rows.
    No partition count is given, so adaptive execution sizes the write stage.
    """
    return df.repartitionByRange(F.col(partition_col), F.col(spread_col), F.xxhash64(*df.columns))


def write_results(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> str:
    """Write a result table as parquet, replacing an earlier version by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The ``;``-separated transaction extract with its header, typed."""
    return read_transactions_csv(spark, path)


def read_relationships(spark: SparkSession, path: str) -> DataFrame:
    """The ``,``-separated client relationship export with its header, typed."""
    return read_relationships_csv(spark, path)
