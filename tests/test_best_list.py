"""Chosen contact lists equal the best of all sets, and obey the laws of a budget."""

import random
from itertools import combinations

import pytest

from lapsekit.operators import retention as RT
from lapsekit.operators.best_list import choose_contacts

COLUMNS = "client_id long, client_rank string, cost_intervention double, expected_value double"


def lists(spark, rows, budgets):
    out = {b: set() for b in budgets}
    for r in choose_contacts(spark.createDataFrame(rows, COLUMNS), budgets).collect():
        out[r["budget"]].add(r["client_id"])
    return out


@pytest.mark.parametrize("seed", range(3))
def test_best_of_all_sets(spark, seed):
    pick = random.Random(seed)
    rows = [(k, "x", pick.choice([25.0, 100.0, 250.0, 400.0]), float(pick.randrange(1, 60))) for k in range(11)]
    rows += [(90, "x", None, None), (91, "x", 25.0, 0.0), (92, "x", 25.0, -4.0)]
    budgets = (25.0, 26.0, 130.0, 500.0, 777.5, 5000.0)
    got = lists(spark, rows, budgets)
    for budget in budgets:
        best = max(((sum(r[3] for r in s), -sum(r[2] for r in s)) for n in range(12) for s in combinations(rows[:11], n)
                    if sum(r[2] for r in s) < budget), default=(0, 0))
        own = [r for r in rows if r[0] in got[budget]]
        assert (sum(r[3] for r in own), -sum(r[2] for r in own)) == pytest.approx(best)
    assert got[5000.0] == set(range(11))


def test_equal_clients_go_by_id(spark):
    rows = [(k, "x", 25.0, 7.0) for k in range(9, 0, -1)]
    assert lists(spark, rows, (101.0,))[101.0] == {1, 2, 3, 4}
    assert lists(spark, [(1, "x", None, None)], (100.0,)) == {100.0: set()}


def test_never_worse_than_the_priority_order(spark):
    pick = random.Random(8)
    rows = [(k, ["Agreeable client", "Demanding client", "Difficult client", None][k % 4], pick.uniform(-500, 30_000), pick.random()) for k in range(3000)]
    priced = RT.price_interventions(spark.createDataFrame(rows, "client_id long, quali_relation string, potential_revenue double, preds double")).checkpoint()
    greedy = {r["budget"]: r["expected_value"] for r in RT.budget_sweep(RT.budget_curve(priced)).collect()}
    best = {r[0]: (r[1], r[2]) for r in choose_contacts(priced, RT.DEFAULT_BUDGETS).groupBy("budget").agg(
        {"expected_value": "sum", "cost_intervention": "sum"}).select("budget", "sum(expected_value)", "sum(cost_intervention)").collect()}
    values = [best[b][0] for b in sorted(best)]
    assert values == sorted(values) and best.keys() == greedy.keys()
    assert all(best[b][1] < b and best[b][0] >= greedy[b] - 1e-6 for b in best)
