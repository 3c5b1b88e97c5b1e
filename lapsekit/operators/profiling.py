"""Profiling of a table of order lines: shape, types, nulls, frequencies, quality.

All measures are single aggregates over the table (one pass, partial
aggregation before the shuffle) unpivoted into one row per column. Quantiles
are exact and interpolated, computed with the distributed order-statistic
search of :func:`lapsekit.operators.ordered.exact_quantiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.functions.lines import count_where, ratio
from lapsekit.operators.ordered import exact_quantiles
from lapsekit.settings import DEFAULT_CHANNELS

NUMERIC_COLUMNS = ("product_id", "client_id", "sales_net", "quantity", "branch_id")
ID_COLUMNS = ("branch_id", "client_id", "product_id")


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of every column, with the row count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = F.inline(F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").cast("long").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]))
    return wide.select(rows, F.col("_rows").cast("long").alias("rows"))


def null_share(df: DataFrame) -> DataFrame:
    """Fraction of rows where each column is null."""
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[count_where(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)])
    long = wide.select(
        "_rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(names)])),
    )
    return long.select("column_name", ratio(F.col("nulls"), F.col("_rows")).alias("null_share"))


def numeric_summary(df: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per numeric column."""
    long = df.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ]))
    ).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], group_cols=["column_name"])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q_0").alias("q25"),
        F.col("q_1").alias("q50"),
        F.col("q_2").alias("q75"),
        "max",
    )


def return_share(df: DataFrame) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("lines"), count_where(F.col("sales_net") < 0).alias("return_lines"))
    return agg.select(
        F.col("lines").cast("long").alias("lines"),
        F.col("return_lines").cast("long").alias("return_lines"),
        ratio(F.col("return_lines"), F.col("lines")).alias("return_share"),
    )


def value_counts(df: DataFrame, column: str, source_name: str | None = None) -> DataFrame:
    """Rows per distinct non-null value, as stored."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(source_name or column).alias("source_column"), "value", "rows")
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_distinct("branch_id").cast("long").alias("branches"),
        F.count_distinct("client_id").cast("long").alias("clients"),
        F.count_distinct("product_id").cast("long").alias("products"),
    )


def earliest_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in the order of all columns, ascending with nulls first."""
    cols = df.columns
    head = df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return head.select(F.row_number().over(w).cast("int").alias("position"), *cols)


def top_values(df: DataFrame, columns: tuple[str, ...] = ID_COLUMNS, k: int = 30) -> DataFrame:
    """The ``k`` values of each column with the most rows; ties by value ascending."""
    parts = []
    for c in columns:
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("lines"))
        head = counts.orderBy(F.desc("lines"), F.asc("value")).limit(k)
        w = Window.orderBy(F.desc("lines"), F.asc("value"))
        parts.append(head.select(
            F.lit(c).alias("column_name"),
            F.row_number().over(w).cast("int").alias("rank"),
            F.col("value").cast("long").alias("value"),
            F.col("lines").cast("long").alias("lines"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUALITY_CHECKS = (
    "null_client_id",
    "null_sales_net",
    "zero_sales_net",
    "null_quantity",
    "null_channel",
    "off_list_channel",
    "time_of_day",
    "null_invoice",
    "invoice_before_order",
    "repeated_row",
)


def quality_report(df: DataFrame, channels: tuple[str, ...] = DEFAULT_CHANNELS) -> DataFrame:
    """Lines failing each data-quality check, and their share of all lines.

    ``repeated_row`` counts, per group of ``k`` identical rows, ``k - 1``
    (nulls compare equal). The table is grouped once on all columns; every
    other check is a property of the group's values, weighted by ``k``, so the
    whole report is that one grouping and no pairing of rows.
    """
    ch = F.col("order_channel")
    checks = {
        "null_client_id": F.col("client_id").isNull(),
        "null_sales_net": F.col("sales_net").isNull(),
        "zero_sales_net": F.coalesce(F.col("sales_net") == 0, F.lit(False)),
        "null_quantity": F.col("quantity").isNull(),
        "null_channel": ch.isNull(),
        "off_list_channel": ch.isNotNull() & ~ch.isin(*channels),
        "time_of_day": F.coalesce(F.to_date("date_order").cast("timestamp_ntz") != F.col("date_order"), F.lit(False)),
        "null_invoice": F.col("date_invoice").isNull(),
        "invoice_before_order": F.coalesce(F.to_date("date_invoice") < F.to_date("date_order"), F.lit(False)),
    }
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
    k = F.col("_k")
    wide = groups.agg(
        F.coalesce(F.sum(k), F.lit(0)).alias("_rows"),
        *[F.coalesce(F.sum(F.when(c, k).otherwise(F.lit(0))), F.lit(0)).alias(n) for n, c in checks.items()],
        F.coalesce(F.sum(k - 1), F.lit(0)).alias("repeated_row"),
    )
    rows = F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("failing_lines")) for n in QUALITY_CHECKS
    ]))
    return wide.select("_rows", rows).select(
        "check", "failing_lines", ratio(F.col("failing_lines"), F.col("_rows")).alias("share")
    )


class LoadHeldBack(RuntimeError):
    """A data-quality check exceeded its configured limit."""


def enforce_limits(report: DataFrame, limits: dict[str, float]) -> list[str]:
    """Raise :class:`LoadHeldBack` when a check's share exceeds its limit; returns checks seen."""
    rows = report.collect()
    failed = [f"{r['check']}={r['share']:.4f} > {limits[r['check']]}" for r in rows
              if r["check"] in limits and r["share"] is not None and r["share"] > limits[r["check"]]]
    if failed:
        raise LoadHeldBack("load held back: " + ", ".join(failed))
    return [r["check"] for r in rows]
