"""Per client and day pre-aggregation, the shared input of every client feature.

Order lines are grouped once to one row per ``(client_id, day)``. Grouping on
the day as well as the client splits a counter-sales account that holds a large
share of all lines over many groups, and Spark combines map-side before the
shuffle, so the shuffle carries at most one row per client, day and map task.
Every later per-client aggregate reads this table instead of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.lines import (
    channel_columns,
    count_where,
    is_purchase,
    is_return,
    order_day,
)
from lapsekit.settings import DEFAULT_CHANNELS

SALES_TYPE = "decimal(28,4)"


def client_days(lines: DataFrame, channels: tuple[str, ...] = DEFAULT_CHANNELS, unassigned: bool = False) -> DataFrame:
    """One row per client and day with any line.

    Columns: ``client_id, day``, purchase sums ``sales_net`` and ``quantity``
    (null quantity counts 0), one purchase-line count per channel,
    ``nr_orders`` (purchase lines), ``return_lines``, ``lines`` (all lines of
    the day, any ``sales_net``) and ``net_sales`` (all lines, returns
    subtracting, null values skipped). Lines without client are left out, unless
    ``unassigned`` keeps them under a null client; repeated rows count each time.
    """
    names = channel_columns(channels)
    buy = is_purchase()
    kept = lines if unassigned else lines.where(F.col("client_id").isNotNull())
    prepared = kept.select(
        "client_id",
        order_day().alias("day"),
        "sales_net",
        F.when(buy, F.col("sales_net")).alias("p_sales"),
        F.when(buy, F.coalesce(F.col("quantity"), F.lit(0))).alias("p_quantity"),
        buy.alias("is_purchase"),
        is_return().alias("is_return"),
        *[(buy & (F.col("order_channel") == F.lit(c))).alias(n) for c, n in zip(channels, names)],
    )
    return prepared.groupBy("client_id", "day").agg(
        F.coalesce(F.sum("p_sales"), F.lit(0).cast(SALES_TYPE)).cast(SALES_TYPE).alias("sales_net"),
        F.coalesce(F.sum("p_quantity"), F.lit(0)).cast("long").alias("quantity"),
        *[count_where(F.col(n)).alias(n) for n in names],
        count_where(F.col("is_purchase")).alias("nr_orders"),
        count_where(F.col("is_return")).alias("return_lines"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_net").cast(SALES_TYPE).alias("net_sales"),
    )


def daily_client_sales(days: DataFrame, channels: tuple[str, ...] = DEFAULT_CHANNELS) -> DataFrame:
    """Purchase days only, in the published daily-sales layout."""
    names = channel_columns(channels)
    return days.where(F.col("nr_orders") > 0).select(
        F.col("day").alias("date_order"), "client_id", "sales_net", "quantity", *names, "nr_orders"
    )


def add_up(daily: DataFrame) -> DataFrame:
    """Daily sales of several loads as one table: every measure is a sum."""
    keys, kinds = ["date_order", "client_id"], dict(daily.dtypes)
    return daily.groupBy(*keys).agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in daily.columns if c not in keys])


def client_universe(days: DataFrame) -> DataFrame:
    """Every client with any line: first and last day and number of lines."""
    return days.groupBy("client_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("lines").cast("long").alias("lines"),
    )


def line_counts(days: DataFrame) -> DataFrame:
    """Return lines and purchase lines per client with at least one of either."""
    return (
        days.groupBy("client_id")
        .agg(
            F.sum("return_lines").cast("long").alias("return_lines"),
            F.sum("nr_orders").cast("long").alias("purchase_lines"),
        )
        .where((F.col("return_lines") > 0) | (F.col("purchase_lines") > 0))
    )


def as_of(lines: DataFrame, cutoff, col: str = "date_order") -> DataFrame:
    """Lines strictly before the cutoff day; ``None`` keeps every line."""
    if cutoff is None:
        return lines
    return lines.where(F.to_date(F.col(col)) < F.lit(cutoff))


def date_range(df: DataFrame, lo=None, hi=None, col: str = "day") -> DataFrame:
    """Rows with ``lo <= day < hi``; either bound may be ``None`` (open)."""
    day = F.to_date(F.col(col))
    if lo is not None:
        df = df.where(day >= F.lit(lo))
    if hi is not None:
        df = df.where(day < F.lit(hi))
    return df


def lines_between(lines: DataFrame, lo=None, hi=None, col: str = "date_order") -> DataFrame:
    """Lines whose order day is in ``[lo, hi)``, as a filter the parquet scan can use.

    ``to_date(date_order) >= lo`` is the same as ``date_order >= lo 00:00``, and
    a bound on the raw column is pushed down to the scan, which then skips row
    groups outside the range.
    """
    if lo is not None:
        lines = lines.where(F.col(col) >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        lines = lines.where(F.col(col) < F.lit(hi).cast("timestamp_ntz"))
    return lines
