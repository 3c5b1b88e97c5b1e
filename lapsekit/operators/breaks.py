"""Lasting changes in the level of a branch's weekly revenue.

Revenue is summed per branch and week by Spark. What is left of a branch is one
number per week of history, and cutting that series is a small task of its own.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.lines import order_day

PIECES = "branch_id long, piece int, first_day date, last_day date, weeks int, mean_revenue double, change double"


def cut_levels(series: np.ndarray, least: int = 8) -> list[int]:
    """Where the pieces of a series begin that best trade their number for closeness to their means.

    Pieces have at least ``least`` values. Among equally good cuts, fewer win, then earlier ones.
    """
    n = len(series)
    if n < 2 * least:
        return [0]
    total, squares = np.append(0, np.cumsum(series)), np.append(0, np.cumsum(series * series))

    def error(a: int, b: np.ndarray | int) -> np.ndarray | float:
        return squares[b] - squares[a] - (total[b] - total[a]) ** 2 / (b - a)

    whole = error(0, n)
    price, slack = 2 * whole / n * math.log(n), 1e-9 * squares[n]
    # Least error of the values from each place on, in a given number of pieces, and where the next begins.
    rest = [error(a, n) if n - a >= least else math.inf for a in range(n)]
    best, cuts, nexts = rest[0] + price, [0], []
    for pieces in range(2, n // least + 1):
        longer, chosen = [math.inf] * n, [0] * n
        for a in range(n - pieces * least + 1):
            ends = np.arange(a + least, n - (pieces - 1) * least + 1)
            errors = error(a, ends) + np.array([rest[b] for b in ends])
            first = int(np.flatnonzero(errors <= errors.min() + slack)[0])
            longer[a], chosen[a] = errors[first], int(ends[first])
        rest, nexts = longer, [chosen, *nexts]
        if rest[0] + pieces * price < best - slack:
            best, cuts = rest[0] + pieces * price, [0]
            for step in nexts:
                cuts.append(step[cuts[-1]])
    return cuts


def branch_revenue_breaks(lines: DataFrame) -> DataFrame:
    """Pieces of each branch's history with their mean weekly revenue and the change from the piece before."""
    spark = lines.sparkSession
    bought = lines.where((F.col("sales_net") > 0) & F.col("branch_id").isNotNull()).select("branch_id", order_day().alias("day"), "sales_net")
    first, last = bought.agg(F.min("day"), F.max("day")).first()
    weeks = 0 if last is None else ((last - first).days + 1) // 7
    if not weeks:
        return spark.createDataFrame([], PIECES)
    week = F.lit(weeks - 1) - F.floor(F.datediff(F.lit(last), "day") / 7)
    weekly = bought.groupBy("branch_id", week.cast("int").alias("week")).agg(F.sum("sales_net").cast("double").alias("revenue")).where("week >= 0")

    def pieces(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(weeks)
        series[rows["week"]] = rows["revenue"]
        starts = cut_levels(series)
        ends = [*starts[1:], weeks]
        means = [float(series[a:b].mean()) for a, b in zip(starts, ends)]
        begin = last - dt.timedelta(days=7 * weeks - 1)
        return pd.DataFrame({
            "branch_id": rows["branch_id"].iloc[0], "piece": range(1, len(starts) + 1),
            "first_day": [begin + dt.timedelta(days=7 * a) for a in starts], "last_day": [begin + dt.timedelta(days=7 * b - 1) for b in ends],
            "weeks": [b - a for a, b in zip(starts, ends)], "mean_revenue": means,
            "change": [None, *(b - a for a, b in zip(means, means[1:]))]})

    return weekly.groupBy("branch_id").applyInPandas(pieces, PIECES)
