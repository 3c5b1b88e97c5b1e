"""Approximate statistics stay inside their stated error bounds (checked by brute force)."""

import numpy as np
from pyspark.sql import functions as F

from lapsekit.plans import cadence, profiling, value
from lapsekit.sources.tables import read_order_lines
from lapsekit.operators import cadence as CA, daily as D


def test_distinct_counts_within_five_percent(spark, sf0001):
    got = {r["branch_id"]: r for r in profiling.approx_distinct_counts(spark, sf0001).collect()}
    lines = read_order_lines(spark, sf0001).where(F.col("branch_id").isNotNull())
    exact = lines.groupBy("branch_id").agg(F.count_distinct("client_id").alias("c"), F.count_distinct("product_id").alias("p"))
    for r in exact.collect():
        assert abs(got[r["branch_id"]]["approx_clients"] - r["c"]) <= 0.05 * r["c"]
        assert abs(got[r["branch_id"]]["approx_products"] - r["p"]) <= 0.05 * r["p"]


def test_top_products_bounds(spark, sf0001):
    got = {r["product_id"]: r["approx_lines"] for r in profiling.approx_top_products(spark, sf0001).collect()}
    lines = read_order_lines(spark, sf0001).where(F.col("product_id").isNotNull())
    n = lines.count()
    exact = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n


def _rank_ok(values: np.ndarray, q: float, v: float) -> bool:
    n = len(values)
    lo, hi = np.searchsorted(np.sort(values), v, "left"), np.searchsorted(np.sort(values), v, "right")
    # Some occurrence of v has a rank within 1% of q * n.
    return v in values and (lo - 0.01 * n <= q * n <= hi + 0.01 * n)


def test_gap_quantiles_rank_error(spark, sf0001):
    cad = CA.client_cadence(D.client_days(read_order_lines(spark, sf0001)))
    vals = np.array([r[0] for r in cad.where("avg_time_purchase IS NOT NULL").select("avg_time_purchase").collect()], float)
    for r in cadence.approx_gap_quantiles(spark, sf0001).collect():
        assert _rank_ok(vals, r["quantile"], r["gap_days"])


def test_segment_quantile_rank_error(spark, sf0001):
    rows = value.client_value(spark, sf0001).where("quali_relation IS NOT NULL AND potential_revenue IS NOT NULL").collect()
    for r in value.approx_segment_quantile(spark, sf0001).collect():
        vals = np.array([x["potential_revenue"] for x in rows if x["quali_relation"] == r["quali_relation"]])
        assert r["clients"] == len(vals)
        assert _rank_ok(vals, 0.8, r["approx_q80"])
