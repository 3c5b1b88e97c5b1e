"""Pattern jobs against plain versions on the small tables, and the cut of a series against trying every cut."""
from itertools import combinations
from math import log

import numpy as np
import pytest

from lapsekit.operators.breaks import cut_levels
from lapsekit.sources.tables import read_order_lines


def purchases(spark, folder):
    rows = read_order_lines(spark, folder).where("sales_net > 0").select("client_id", "date_order", "product_id", "branch_id", "sales_net").collect()
    return [(r[0], r[1].date(), *r[2:]) for r in rows]


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def brute_cuts(series, least):
    n = len(series)
    whole = ((series - series.mean()) ** 2).sum()
    best = None
    for k in range(1, n // least + 1 if n >= 2 * least else 2):
        for inner in combinations(range(1, n), k - 1):
            edges = [0, *inner, n]
            if k == 1 or min(np.diff(edges)) >= least:
                score = sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + 2 * k * whole / n * log(n)
                if best is None or score < best[0] - 1e-9 * (series ** 2).sum():
                    best = score, edges[:-1]
    return best[1]


def test_cuts_equal_those_of_trying_all():
    rng = np.random.default_rng(1)
    for n in (1, 5, 6, 14, 17):
        for _ in range(12):
            levels = np.repeat(rng.integers(0, 4, 6) * 10.0, 3)[:n]
            for series in (levels, levels + rng.normal(size=len(levels)), np.full(n, 7.3)):
                assert cut_levels(series, 3) == brute_cuts(series, 3)
