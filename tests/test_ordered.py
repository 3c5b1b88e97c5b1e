"""Bucketed running sums and exact quantiles agree with single-task windows and numpy."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsekit.operators.ordered import Key, exact_quantiles, running_sums


@pytest.fixture(scope="module")
def scores(spark):
    rng = np.random.default_rng(3)
    n = 3000
    # Many ties in the score, a heavy value held by a third of the rows, and groups.
    score = np.where(rng.random(n) < 0.33, 0.5, np.round(rng.random(n), 2))
    rows = [(int(i), int(i % 3), float(s), int(rng.integers(0, 5))) for i, s in enumerate(score)]
    return spark.createDataFrame(rows, "id long, grp int, score double, w long")


@pytest.mark.usefixtures("partitions")
def test_running_sum_matches_plain_window(scores):
    got = running_sums(scores, [Key("score", descending=True), Key("id")], {"w": "w_sum"},
                       group_cols=["grp"], lead_cols={"w": "w_next"}, rank_col="pos")
    order = [F.col("score").desc(), F.col("id").asc()]
    w = Window.partitionBy("grp").orderBy(*order)
    want = scores.select(
        "id",
        F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("w_sum"),
        F.lead("w").over(w).alias("w_next"),
        F.row_number().over(w).alias("pos"),
    )
    a = sorted(tuple(r) for r in got.select("id", "w_sum", "w_next", "pos").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


@pytest.mark.usefixtures("partitions")
def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.integers(0, 40, 500), np.full(300, 7), rng.normal(100, 30, 200).round(3)])
    groups = rng.integers(0, 2, len(values))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)] + [(0, None)], "g int, v double")
    qs = [0.0, 0.25, 0.5, 0.8, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", qs, group_cols=["g"]).collect()}
    for g in (0, 1):
        vals = values[groups == g]
        assert got[g]["n"] == len(vals)
        for i, q in enumerate(qs):
            assert got[g][f"q_{i}"] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-9)
