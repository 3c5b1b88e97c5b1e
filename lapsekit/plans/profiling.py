"""Profiling and data-quality jobs over the order lines.

Each job takes ``(spark, data_dir)``; ``explore_order_lines`` and
``order_line_quality`` also store their reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import profiling as P
from lapsekit.session import run_dir
from lapsekit.settings import DEFAULT_SETTINGS, Settings
from lapsekit.sources.files import write_results
from lapsekit.sources.tables import read_client_relations, read_order_lines


def column_profile(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Name, type and non-null count of every column, with the row count."""
    return P.column_profile(read_order_lines(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count, mean, standard deviation, min, quartiles and max of the numeric columns."""
    return P.numeric_summary(read_order_lines(spark, data_dir))


def null_share(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fraction of missing values per column."""
    return P.null_share(read_order_lines(spark, data_dir))


def return_share(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of order lines that are returns."""
    return P.return_share(read_order_lines(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Frequency of each channel spelling and each relationship value."""
    lines = read_order_lines(spark, data_dir)
    rel = read_client_relations(spark, data_dir)
    return P.value_counts(lines, "order_channel").unionByName(P.value_counts(rel, "quali_relation"))


def distinct_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Exact numbers of distinct branches, clients and products."""
    return P.distinct_counts(read_order_lines(spark, data_dir))


def earliest_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The earliest order lines, as a preview."""
    return P.earliest_rows(read_order_lines(spark, data_dir), settings.preview_rows)


def top_values(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The branches, clients and products with the most order lines."""
    return P.top_values(read_order_lines(spark, data_dir), k=settings.top_k)


def order_line_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       limits: dict[str, float] | None = None,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Lines failing each data-quality check.

    The report is written to ``out_dir/quality_report``; when ``limits`` maps a
    check to a largest acceptable share, a check above it raises
    :class:`lapsekit.operators.profiling.LoadHeldBack` after the report is written.
    """
    out_dir = out_dir or run_dir(spark, "order-line-quality")
    report = P.quality_report(read_order_lines(spark, data_dir), settings.channels)
    path = write_results(report.coalesce(1), f"{out_dir}/quality_report")
    stored = spark.read.parquet(path)
    if limits:
        P.enforce_limits(stored, limits)
    return stored


def explore_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Profile the order lines; returns one row per column and stores every section.

    Sections written under ``out_dir``: ``columns`` (the returned table),
    ``value_counts``, ``top_values``, ``distinct_counts``, ``return_share`` and
    ``earliest_rows``.
    """
    out_dir = out_dir or run_dir(spark, "explore-order-lines")
    lines = read_order_lines(spark, data_dir)
    rel = read_client_relations(spark, data_dir)
    per_column = (
        P.column_profile(lines)
        .join(P.null_share(lines), "column_name", "left")
        .join(P.numeric_summary(lines).drop("count"), "column_name", "left")
        .orderBy("position")
    )
    write_results(per_column.coalesce(1), f"{out_dir}/columns")
    write_results(P.value_counts(lines, "order_channel").unionByName(P.value_counts(rel, "quali_relation")).coalesce(1),
                  f"{out_dir}/value_counts")
    write_results(P.top_values(lines, k=settings.top_k).coalesce(1), f"{out_dir}/top_values")
    write_results(P.distinct_counts(lines), f"{out_dir}/distinct_counts")
    write_results(P.return_share(lines), f"{out_dir}/return_share")
    write_results(P.earliest_rows(lines, settings.preview_rows), f"{out_dir}/earliest_rows")
    return spark.read.parquet(f"{out_dir}/columns").select(
        F.col("position").cast("int"), "column_name", "data_type", "non_null", "rows", "null_share",
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate distinct clients and products per branch."""
    from lapsekit.operators.approx import approx_distinct_counts as approx

    return approx(read_order_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The most frequently ordered products with their line counts."""
    from lapsekit.operators.approx import frequent_products

    return frequent_products(read_order_lines(spark, data_dir))
