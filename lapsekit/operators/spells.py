"""Bursts of buying, the idle time between them, and how long idle clients stay away.

All measures start from distinct purchase days per client. A client has at most
one row per calendar day, so windows over a client are bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.operators.daily import SALES_TYPE


def last_purchase_day(days: DataFrame) -> dt.date | None:
    """Last purchase day of all clients (a single driver value)."""
    return days.where(F.col("nr_orders") > 0).agg(F.max("day")).first()[0]


def activity_spells(days: DataFrame, last_day: dt.date | None, idle_days: int = 60) -> DataFrame:
    """Each client's purchase days as spells, separated by more than ``idle_days`` without a purchase.

    A spell ended in a return of the client, in a lapse, or is still active on ``last_day``.
    """
    client = Window.partitionBy("client_id").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(client))
    bought = days.where(F.col("nr_orders") > 0).withColumn("starts", F.coalesce(gap > idle_days, F.lit(True)).cast("int"))
    spells = bought.withColumn("spell", F.sum("starts").over(client)).groupBy("client_id", "spell").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("purchase_days"),
        F.sum("nr_orders").alias("purchase_lines"), F.sum("sales_net").cast(SALES_TYPE).alias("revenue"))
    after = F.lead("first_day").over(Window.partitionBy("client_id").orderBy("spell"))
    idle = F.datediff(F.coalesce("after", F.lit(last_day).cast("date")), "last_day")
    outcome = F.when(F.col("after").isNotNull(), "returned").when(idle > idle_days, "lapsed").otherwise("active")
    return spells.withColumn("after", after).select(
        "client_id", F.col("spell").cast("int").alias("spell"), "first_day", "last_day", "purchase_days", "purchase_lines", "revenue",
        idle.alias("idle_days"), outcome.alias("outcome"))


def inactivity_survival(days: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Chance of still being idle so many days after a purchase, where waits without an end yet count as long as they are known.

    There is one row per length of a finished wait, so the running product spans
    no more rows than history has days.
    """
    client = Window.partitionBy("client_id").orderBy("day")
    waits = days.where(F.col("nr_orders") > 0).select("day", F.lead("day").over(client).alias("next"))
    length = F.datediff(F.coalesce("next", F.lit(last_day).cast("date")), "day")
    counts = waits.groupBy(length.alias("idle_days")).agg(F.count(F.lit(1)).alias("waits"), F.count("next").alias("bought_again"))
    longer = Window.orderBy(F.desc("idle_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("idle_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = counts.withColumn("waiting", F.sum("waits").over(longer)).where("bought_again > 0")
    return ended.select("idle_days", "waiting", "bought_again", F.product(1 - F.col("bought_again") / F.col("waiting")).over(shorter).alias("still_idle"))
