"""Client value: tenure, trailing sales and yearly revenue potential.

Value is measured as of a cutoff ``C`` (by default the last day of any line
minus the horizon). Kept lines are the population's lines of any sign before
``C``; ``L`` is the last day among them, one value for all clients:

* ``nr_days_client`` = ``L`` minus the client's first kept day, capped at a
  year and raised from 0 to 1;
* ``sales_last_year`` = net sales (returns subtract) over ``[L - 365, L]``;
* ``potential_revenue`` = ``sales_last_year / nr_days_client * 365 / (avg_time_purchase + 1)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.lines import count_where
from lapsekit.operators.daily import SALES_TYPE
from lapsekit.operators.ordered import exact_quantiles


def value_cutoff(days: DataFrame, horizon_days: int) -> dt.date | None:
    """Last day of any line minus the horizon (a driver value)."""
    last = days.agg(F.max("day").alias("d")).collect()[0]["d"]
    return None if last is None else last - dt.timedelta(days=horizon_days)


def kept_days(days: DataFrame, population: DataFrame, cutoff: dt.date) -> DataFrame:
    """The population's day rows before the cutoff (a semi join on client)."""
    return days.where(F.col("day") < F.lit(cutoff)).join(population.select("client_id"), "client_id", "left_semi")


def last_kept_day(kept: DataFrame) -> dt.date | None:
    return kept.agg(F.max("day").alias("d")).collect()[0]["d"]


def client_tenure(kept: DataFrame, last_day: dt.date, cap_days: int = 365) -> DataFrame:
    """First kept day and tenure in days, between 1 and ``cap_days``."""
    first = kept.groupBy("client_id").agg(F.min("day").alias("first_day"))
    span = F.datediff(F.lit(last_day), F.col("first_day"))
    return first.select(
        "client_id",
        "first_day",
        F.greatest(F.lit(1), F.least(F.lit(cap_days), span)).cast("long").alias("nr_days_client"),
    )


def trailing_sales(kept: DataFrame, last_day: dt.date, lookback_days: int = 365) -> DataFrame:
    """Net sales and line count over ``[last_day - lookback, last_day]`` per client with such a line."""
    start = last_day - dt.timedelta(days=lookback_days)
    recent = kept.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(last_day)))
    return recent.groupBy("client_id").agg(
        F.sum("net_sales").cast(SALES_TYPE).alias("sales_last_year"),
        F.sum("lines").cast("long").alias("lines_last_year"),
    )


def client_value(population: DataFrame, kept: DataFrame, last_day: dt.date, relations: DataFrame,
                 cap_days: int = 365, lookback_days: int = 365) -> DataFrame:
    """Tenure, trailing sales, potential revenue and relationship per population client.

    ``population`` has ``client_id`` and ``avg_time_purchase``; ``relations``
    one row per client. Tenure and trailing sales come from one grouping of
    the kept day rows.
    """
    start = last_day - dt.timedelta(days=lookback_days)
    in_year = (F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(last_day))
    per_client = kept.groupBy("client_id").agg(
        F.min("day").alias("first_day"),
        F.sum(F.when(in_year, F.col("net_sales"))).cast(SALES_TYPE).alias("sales_last_year"),
        count_where(in_year).alias("_days_in_year"),
    )
    span = F.datediff(F.lit(last_day), F.col("first_day"))
    tenure = F.greatest(F.lit(1), F.least(F.lit(cap_days), span)).cast("long")
    joined = per_client.join(population.select("client_id", "avg_time_purchase"), "client_id", "inner").join(
        relations.select("client_id", "quali_relation"), "client_id", "left"
    )
    return joined.select(
        "client_id",
        F.col("avg_time_purchase").cast("double").alias("avg_time_purchase"),
        "quali_relation",
        tenure.alias("nr_days_client"),
        "sales_last_year",
    ).withColumn("potential_revenue", potential_revenue())


def segment_quantile(valued: DataFrame, q: float = 0.8) -> DataFrame:
    """Interpolated ``q`` quantile of potential revenue per relationship value, as stored."""
    rows = valued.where(F.col("quali_relation").isNotNull() & F.col("potential_revenue").isNotNull())
    out = exact_quantiles(rows, "potential_revenue", [q], group_cols=["quali_relation"])
    return out.select("quali_relation", F.col("n").alias("clients"), F.col("q_0").alias("q80"))


def potential_revenue(sales_last_year: str = "sales_last_year", nr_days_client: str = "nr_days_client",
                      avg_time_purchase: str = "avg_time_purchase") -> F.Column:
    """``(sales_last_year / nr_days_client) * (365 / (avg_time_purchase + 1))`` in double."""
    return (F.col(sales_last_year).cast("double") / F.col(nr_days_client).cast("double")) * (
        F.lit(365.0) / (F.col(avg_time_purchase).cast("double") + 1.0))


def main_branch(lines: DataFrame) -> DataFrame:
    """The branch with most of each client's purchase lines; the smallest id on a tie."""
    counts = lines.where((F.col("sales_net") > 0) & F.col("client_id").isNotNull() & F.col("branch_id").isNotNull()).groupBy(
        "client_id", "branch_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("client_id").agg(F.max_by("branch_id", F.struct("n", -F.col("branch_id"))).alias("branch_id"))


def value_by_branch(clients: DataFrame) -> DataFrame:
    """Number and potential revenue of each branch's clients, and of those at risk."""
    revenue = F.coalesce(F.col("potential_revenue"), F.lit(0.0))
    return clients.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("clients"), F.sum(revenue).alias("potential_revenue"),
        count_where(F.col("at_risk")).alias("at_risk_clients"),
        F.sum(F.when(F.col("at_risk"), revenue).otherwise(0.0)).alias("at_risk_revenue"))
