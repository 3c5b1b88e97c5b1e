"""Purchase cadence: how often clients buy, and what a churn threshold would cover.

Everything starts from distinct purchase days per client (the day table with
``nr_orders > 0``). The floored mean gap uses the closed form
``floor((last - first) / (days - 1))``: consecutive gaps telescope, so no
sort or lag is needed. The pooled mean gap, the mean of all individual gaps, is
``sum(last - first) / sum(days - 1)`` for the same reason.

Curves have one row per distinct gap value. A gap is a whole number of days
no larger than the span of history, so these tables stay small however many
clients there are, and plain windows over them are fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.lines import count_where, ratio
from lapsekit.operators.daily import SALES_TYPE
from lapsekit.operators.snapshots import floored_mean_gap

DEFAULT_THRESHOLDS = (7, 14, 30, 45, 60, 90, 120, 180, 240, 365)


def purchase_gaps(days: DataFrame) -> DataFrame:
    """Days since the same client's previous purchase day; null on the first.

    The window is partitioned by client; a client has at most one row per
    calendar day, so even the busiest account is a bounded partition.
    """
    pd = days.where(F.col("nr_orders") > 0).select("client_id", F.col("day").alias("purchase_day"))
    w = Window.partitionBy("client_id").orderBy("purchase_day")
    return pd.select(
        "client_id",
        "purchase_day",
        F.datediff("purchase_day", F.lag("purchase_day").over(w)).cast("int").alias("gap_days"),
    )


def client_cadence(days: DataFrame) -> DataFrame:
    """Per purchasing client: first and last purchase day, purchase days, floored mean gap, revenue."""
    buys = days.where(F.col("nr_orders") > 0)
    per_client = buys.groupBy("client_id").agg(
        F.min("day").alias("first_purchase"),
        F.max("day").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchase_days"),
        F.sum("nr_orders").cast("long").alias("purchase_lines"),
        F.sum("sales_net").cast(SALES_TYPE).alias("revenue"),
    )
    return per_client.withColumn(
        "avg_time_purchase",
        floored_mean_gap(F.col("first_purchase"), F.col("last_purchase"), F.col("purchase_days")),
    )


def largest_gap(cadence: DataFrame):
    """The largest floored mean gap of any client, or None; a single driver value."""
    return cadence.agg(F.max("avg_time_purchase").alias("g")).collect()[0]["g"]


def gap_revenue(cadence: DataFrame, max_gap) -> DataFrame:
    """Mean gap and revenue per purchasing client; one-time buyers placed at ``max_gap``."""
    fill = F.lit(max_gap).cast("long") if max_gap is not None else F.lit(None).cast("long")
    return cadence.select(
        "client_id",
        "avg_time_purchase",
        F.coalesce(F.col("avg_time_purchase"), fill).alias("gap_for_revenue"),
        "revenue",
    )


def pooled_mean_gap(cadence: DataFrame) -> DataFrame:
    """Number of gaps and their plain mean, over all clients."""
    return cadence.agg(
        F.sum(F.col("purchase_days") - 1).cast("long").alias("gaps"),
        F.sum(F.datediff("last_purchase", "first_purchase")).alias("_span"),
    ).select(
        F.coalesce(F.col("gaps"), F.lit(0)).cast("long").alias("gaps"),
        ratio(F.col("_span"), F.col("gaps")).alias("pooled_mean_gap"),
    )


def one_time_buyer_share(cadence: DataFrame) -> DataFrame:
    return cadence.agg(
        F.count(F.lit(1)).alias("purchasing_clients"),
        count_where(F.col("purchase_days") == 1).alias("one_time_buyers"),
    ).select(
        F.col("purchasing_clients").cast("long").alias("purchasing_clients"),
        F.col("one_time_buyers").cast("long").alias("one_time_buyers"),
        ratio(F.col("one_time_buyers"), F.col("purchasing_clients")).alias("share"),
    )


def gap_bounds(cadence: DataFrame) -> tuple | None:
    """Minimum and maximum floored mean gap of repeat buyers (driver values), or None."""
    row = cadence.agg(F.min("avg_time_purchase").alias("lo"), F.max("avg_time_purchase").alias("hi")).collect()[0]
    if row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def gap_histogram(cadence: DataFrame, bins: int = 100, bounds: tuple | None = None) -> DataFrame:
    """Equal-width histogram of repeat buyers' mean gaps; empty bins included.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` and the last bin also holds
    ``hi``. The bin from ``floor((v - lo) / w)`` is corrected by one when
    rounding puts a value on the wrong side of an edge.
    """
    spark = cadence.sparkSession
    bounds = bounds if bounds is not None else gap_bounds(cadence)
    if bounds is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, clients long")
    lo, hi = float(bounds[0]), float(bounds[1])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    v = F.col("avg_time_purchase").cast("double")
    raw = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int")

    def edge(b: F.Column) -> F.Column:
        return F.lit(lo) + b.cast("double") * F.lit(w)

    fixed = (
        F.when(v >= edge(raw + 1), raw + 1).when(v < edge(raw), raw - 1).otherwise(raw)
    )
    clamped = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
    counts = (
        cadence.where(F.col("avg_time_purchase").isNotNull())
        .groupBy(clamped.alias("bin"))
        .agg(F.count(F.lit(1)).alias("clients"))
    )
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("clients"), F.lit(0)).cast("long").alias("clients"),
    )


def client_gap_curve(cadence: DataFrame) -> DataFrame:
    """Cumulative share of repeat buyers with mean gap at or below each value."""
    per_gap = (
        cadence.where(F.col("avg_time_purchase").isNotNull())
        .groupBy(F.col("avg_time_purchase").alias("gap_days"))
        .agg(F.count(F.lit(1)).alias("clients"))
    )
    running = Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    return per_gap.select(
        F.col("gap_days").cast("long").alias("gap_days"),
        F.col("clients").cast("long").alias("clients"),
        ratio(F.sum("clients").over(running), F.sum("clients").over(whole)).alias("cumulative_share"),
    )


def revenue_gap_curve(gap_rev: DataFrame) -> DataFrame:
    """Cumulative revenue and its share by mean gap (one-time buyers at the largest gap)."""
    per_gap = (
        gap_rev.where(F.col("gap_for_revenue").isNotNull())
        .groupBy(F.col("gap_for_revenue").alias("gap_days"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    running = Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    total = F.sum("revenue").over(whole)
    cum = F.sum("revenue").over(running)
    return per_gap.select(
        F.col("gap_days").cast("long").alias("gap_days"),
        F.col("revenue").cast(SALES_TYPE).alias("revenue"),
        cum.cast(SALES_TYPE).alias("cumulative_revenue"),
        F.when(total != 0, ratio(cum, total)).alias("cumulative_share"),
    )


def slow_buyers(gap_rev: DataFrame, days: int = 60) -> DataFrame:
    """Repeat buyers whose floored mean gap is strictly above ``days``."""
    return gap_rev.where(F.col("avg_time_purchase") > days).select("client_id", "avg_time_purchase", "revenue")


def threshold_sweep(gap_rev: DataFrame, thresholds: tuple[int, ...] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Clients and revenue beyond each threshold, in one pass over the clients.

    ``clients_beyond_estimate`` multiplies the repeat-buyer share by all
    purchasing clients, as the threshold study reports it.
    """
    gap = F.col("avg_time_purchase")
    rgap = F.col("gap_for_revenue")
    aggs = [
        F.count(F.lit(1)).alias("purchasing_clients"),
        count_where(gap.isNotNull()).alias("repeat_buyers"),
        F.sum("revenue").alias("total_revenue"),
    ]
    for t in thresholds:
        aggs.append(count_where(gap > t).alias(f"cb_{t}"))
        aggs.append(F.coalesce(F.sum(F.when(rgap > t, F.col("revenue"))), F.lit(0)).alias(f"rb_{t}"))
    wide = gap_rev.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(t).cast("int").alias("threshold"),
            F.col(f"cb_{t}").cast("long").alias("clients_beyond"),
            F.col(f"rb_{t}").cast(SALES_TYPE).alias("revenue_beyond"),
        )
        for t in thresholds
    ])
    long = wide.select("purchasing_clients", "repeat_buyers", "total_revenue", F.inline(rows))
    share = ratio(F.col("clients_beyond"), F.col("repeat_buyers"))
    return long.select(
        "threshold",
        F.col("purchasing_clients").cast("long").alias("purchasing_clients"),
        F.col("repeat_buyers").cast("long").alias("repeat_buyers"),
        "clients_beyond",
        share.alias("client_share_beyond"),
        (share * F.col("purchasing_clients").cast("double")).alias("clients_beyond_estimate"),
        "revenue_beyond",
        F.when(F.col("total_revenue") != 0, ratio(F.col("revenue_beyond"), F.col("total_revenue")))
        .alias("revenue_share_beyond"),
    )


def at_risk_roster(cadence: DataFrame, last_day, idle_days: int = 60) -> DataFrame:
    """Days idle at ``last_day`` against each client's usual cadence."""
    idle = F.datediff(F.lit(last_day), F.col("last_purchase"))
    return cadence.select(
        "client_id",
        "last_purchase",
        idle.cast("int").alias("days_idle"),
        "avg_time_purchase",
        (idle > idle_days).alias("idle_over_60"),
        (idle > F.col("avg_time_purchase")).alias("overdue"),
    )


def cohort_retention(days: DataFrame) -> DataFrame:
    """Clients by month of first purchase, and how many still buy in each later month.

    ``months_since`` counts calendar months from the cohort month (0 is the
    cohort month itself); ``retention`` is active clients over cohort size.
    Client months and first months are both keyed by client, so the join
    reuses one partitioning.
    """
    months = (
        days.where(F.col("nr_orders") > 0)
        .groupBy("client_id", F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("_days"))
    )
    first = months.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    tagged = months.join(first, "client_id").withColumn(
        "months_since", F.floor(F.months_between("month", "cohort_month")).cast("int"))
    active = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_clients"))
    size = Window.partitionBy("cohort_month")
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_clients"))).over(size)
    return active.select(
        "cohort_month",
        "months_since",
        cohort.cast("long").alias("cohort_clients"),
        F.col("active_clients").cast("long").alias("active_clients"),
        ratio(F.col("active_clients"), cohort).alias("retention"),
    )


def threshold_impact(gap_rev: DataFrame, days: int = 60) -> DataFrame:
    """Clients and revenue beyond one gap threshold (one row)."""
    return threshold_sweep(gap_rev, (days,))
