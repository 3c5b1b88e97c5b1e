"""How purchase revenue moves from one period to the next, split by what clients did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.lines import count_where
from lapsekit.operators.daily import SALES_TYPE


def revenue_bridge(days: DataFrame, first_day: dt.date, last_day: dt.date, period_days: int = 60) -> DataFrame:
    """One row per period that has an earlier one: opening and closing revenue and the parts between them.

    Periods of ``period_days`` are counted back from ``last_day``; one that
    starts before ``first_day`` is left out. Each client and period gives two
    rows, one as closing revenue and one as the next period's opening revenue,
    so no table is joined with itself.
    """
    periods = ((last_day - first_day).days + 1) // period_days - 1
    per_period = days.where(F.col("nr_orders") > 0).groupBy(
        "client_id", F.floor(F.datediff(F.lit(last_day), "day") / period_days).cast("int").alias("period")
    ).agg(F.sum("sales_net").alias("revenue"))
    newest = F.col("period") == F.max("period").over(Window.partitionBy("client_id"))

    def side(period: Column, closing: Column, opening: Column, is_first: Column) -> Column:
        return F.struct(period.alias("period"), closing.cast(SALES_TYPE).alias("closing"), opening.cast(SALES_TYPE).alias("opening"), is_first.alias("is_first"))

    period, revenue, none = F.col("period"), F.col("revenue"), F.lit(None)
    sides = per_period.withColumn("is_first", newest).select("client_id", F.inline(F.array(
        side(period, revenue, none, F.col("is_first")), side(period - 1, none, revenue, F.lit(False)))))
    moves = sides.groupBy("period", "client_id").agg(
        F.max("opening").alias("opening"), F.max("closing").alias("closing"), F.max("is_first").alias("is_first"))
    opening, closing = F.col("opening"), F.col("closing")
    parts = {
        "opening": (opening.isNotNull(), opening),
        "lost": (opening.isNotNull() & closing.isNull(), opening),
        "reduced": (closing < opening, opening - closing),
        "increased": (closing > opening, closing - opening),
        "new": (closing.isNotNull() & F.col("is_first"), closing),
        "regained": (closing.isNotNull() & opening.isNull() & ~F.col("is_first"), closing),
        "closing": (closing.isNotNull(), closing),
    }
    totals = moves.groupBy("period").agg(
        *(F.sum(F.when(when, amount)).alias(f"{name}_revenue") for name, (when, amount) in parts.items()),
        *(count_where(when).alias(f"{name}_clients") for name, (when, _) in parts.items()))
    frame = days.sparkSession.range(max(0, periods)).select(F.col("id").cast("int").alias("period"))
    end = F.date_sub(F.lit(last_day), F.col("period") * period_days)
    return frame.join(totals, "period", "left").select(
        "period", F.date_sub(end, period_days - 1).alias("period_start"), end.alias("period_end"),
        *(F.coalesce(F.col(f"{name}_revenue"), F.lit(0)).cast(SALES_TYPE).alias(f"{name}_revenue") for name in parts),
        *(F.coalesce(F.col(f"{name}_clients"), F.lit(0)).cast("long").alias(f"{name}_clients") for name in parts))
