"""Approximate statistics for very large tables, each with a stated error bound.

* distinct counts: HyperLogLog sketches with 2^14 registers, exact for small
  groups and below 1% relative standard deviation for large ones, so a 5% bound
  holds with a wide margin;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) whose rank
  error is ``1 / accuracy`` of the rows; results are values that occur;
* frequent products: exact counts per product (partial aggregation makes them
  as cheap as a sketch, since only distinct products are shuffled), reported
  when at or above a support between the two bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_counts(lines: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Approximate distinct clients and products per branch."""
    return lines.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", log2_registers)).cast("double").alias("approx_clients"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", log2_registers)).cast("double").alias("approx_products"),
    )


def approx_quantiles(values: DataFrame, col: str, quantiles: tuple[float, ...] = QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """One row per quantile with a value of ``col`` whose rank is within ``1/accuracy`` of it."""
    present = values.where(F.col(col).isNotNull())
    summary = present.agg(F.percentile_approx(F.col(col), list(quantiles), accuracy).alias("_q"),
                          F.count(F.lit(1)).alias("_n"))
    rows = summary.where(F.col("_n") > 0).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("_q").alias("value")))
    )
    return rows.select(F.col("quantile").cast("double"), F.col("value").cast("double").alias("gap_days"))


def frequent_products(lines: DataFrame, support: float = 0.0075) -> DataFrame:
    """Products on at least ``support`` of the lines with a product, with their line counts."""
    with_product = lines.where(F.col("product_id").isNotNull())
    counts = with_product.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = with_product.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    return counts.where(F.col("approx_lines") >= F.lit(support * total)).select(
        "product_id", F.col("approx_lines").cast("long"))


def approx_segment_quantile(valued: DataFrame, q: float = 0.8, accuracy: int = 10000) -> DataFrame:
    """Approximate ``q`` quantile of potential revenue per relationship value, with exact counts."""
    rows = valued.where(F.col("quali_relation").isNotNull() & F.col("potential_revenue").isNotNull())
    return rows.groupBy("quali_relation").agg(
        F.count(F.lit(1)).cast("long").alias("clients"),
        F.percentile_approx("potential_revenue", q, accuracy).cast("double").alias("approx_q80"),
    )
