"""The most valuable set of clients to contact under a budget.

Contacts have few different costs, so a best set holds the most valuable clients
of each cost, and only their numbers are open. More clients of one cost than
the budget pays for can never be chosen: these leading clients are all the driver
sees, however many there are in total. The best numbers for every amount of
spending follow from adding one cost after another.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.session import checkpoint_dir

LISTED = "budget double, client_id long, client_rank string, cost_intervention double, expected_value double"


def best_numbers(values: dict[int, np.ndarray], spend: int) -> np.ndarray:
    """How many to take of each cost for every amount from 0 to ``spend`` (spent exactly), with their total in the last column.

    ``values`` maps a cost to its clients' values, highest first. Amounts
    that no set adds up to have a total of minus infinity.
    """
    best = np.full(spend + 1, -np.inf)
    best[0] = 0
    taken = []
    for cost, own in values.items():
        total, number = best.copy(), np.zeros(spend + 1)
        for k, worth in enumerate(np.cumsum(own[:spend // cost]), 1):
            more = best[:spend + 1 - k * cost] + worth
            better = more > total[k * cost:]
            total[k * cost:][better] = more[better]
            number[k * cost:][better] = k
        best = total
        taken.append(number)
    # Walk back from the last cost: what is left after it was spent on those before.
    numbers, left = np.zeros((spend + 1, len(taken) + 1)), np.arange(spend + 1)
    for column, cost in reversed(list(enumerate(values))):
        numbers[:, column] = taken[column][left]
        left = left - (numbers[:, column] * cost).astype(int)
    numbers[:, -1] = best
    return numbers


def choose_contacts(priced: DataFrame, budgets: tuple[float, ...]) -> DataFrame:
    """For each budget, the clients with the largest total expected value that together cost less.

    Among equal totals the cheapest set is taken, among equal clients the
    smaller id. Clients without a cost or a positive expected value are never chosen.
    """
    spark, most = priced.sparkSession, max(budgets)
    wanted = priced.where("cost_intervention > 0 AND expected_value > 0").select("client_id", "client_rank", "cost_intervention", "expected_value")
    checkpoint_dir(spark)
    costs = sorted(r[0] for r in wanted.select("cost_intervention").distinct().collect())
    if not costs:
        return spark.createDataFrame([], LISTED)
    order = [F.desc("expected_value"), F.asc("client_id")]
    leading = [wanted.where(F.col("cost_intervention") == c).orderBy(*order).limit(math.ceil(most / c)) for c in costs]
    first = leading[0]
    for other in leading[1:]:
        first = first.union(other)
    ranked = first.withColumn("place", F.row_number().over(Window.partitionBy("cost_intervention").orderBy(*order))).checkpoint()
    rows = ranked.select("cost_intervention", "place", "expected_value").toPandas().sort_values(["cost_intervention", "place"])
    unit = math.gcd(*(round(c * 100) for c in costs))
    values = {round(c * 100) // unit: rows.loc[rows["cost_intervention"] == c, "expected_value"].to_numpy() for c in costs}
    enough = sum(cost * len(own) for cost, own in values.items())
    numbers = best_numbers(values, min(math.ceil(most * 100 / unit) - 1, enough))
    chosen = []
    for budget in budgets:
        below = numbers[:math.ceil(round(budget * 100) / unit)]
        if len(below):
            chosen += [(float(budget), c, int(n)) for c, n in zip(costs, below[np.argmax(below[:, -1])])]
    picked = spark.createDataFrame(chosen, "budget double, cost_intervention double, number int")
    return ranked.join(F.broadcast(picked), "cost_intervention").where("place <= number").select(*(c.split()[0] for c in LISTED.split(", ")))
