"""Feature distances equal those found by trying every value."""

import pytest
from pyspark.sql import functions as F

from lapsekit.operators.drift import feature_drift
from lapsekit.plans import model


def brute_force(base, current):
    base, current = ([v for v in side if v is not None] for side in (base, current))
    means = [sum(side) / len(side) if side else None for side in (base, current)]
    gaps = [abs(sum(b <= v for b in base) / len(base) - sum(c <= v for c in current) / len(current))
            for v in base + current] if base and current else [None]
    return len(base), len(current), *means, gaps[0] if gaps == [None] else max(gaps)


def test_small_rows(spark):
    base = [(1, 5.0, None, 2), (2, 5.0, None, 2), (2, None, None, 2), (9, -1.0, None, 2)]
    current = [(2, 7.0, 1.0, 2), (3, 5.0, None, 2)]
    names = ["a", "b", "c", "d"]
    kind = "a long, b double, c double, d int"
    left, right = spark.createDataFrame(base, kind), spark.createDataFrame(current, kind)
    rows = {r["feature"]: tuple(r)[1:] for r in feature_drift(left, right, names).collect()}
    for k, name in enumerate(names):
        assert rows[name] == pytest.approx(brute_force([r[k] for r in base], [r[k] for r in current])), name
    nothing = feature_drift(left.limit(0), right.limit(0), names).collect()
    assert sorted(tuple(r) for r in nothing) == [(n, 0, 0, None, None, None) for n in names]


def test_job_over_the_tables(spark, sf0001, scratch):
    rows = {r["feature"]: r for r in model.feature_drift(spark, sf0001, scratch).collect()}
    snapshots = spark.read.parquet(f"{scratch}/snapshots")
    sides = {s: snapshots.where(F.col("split") == s).collect() for s in ("train", "test")}
    assert len(rows) == 15
    for name, row in rows.items():
        expected = brute_force(*([None if r[name] is None else float(r[name]) for r in sides[s]] for s in ("train", "test")))
        assert tuple(row)[1:] == pytest.approx(expected), name
    drifted = {r["feature"] for r in spark.read.parquet(f"{scratch}/drifted").collect()}
    assert drifted == {n for n, r in rows.items() if r["distance"] is not None and r["distance"] > 0.1}
