"""How far the values of model features moved between two groups of clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.ordered import Key, running_sums


def feature_drift(base: DataFrame, current: DataFrame, features: list[str]) -> DataFrame:
    """Rows, mean and distance of each feature between ``base`` and ``current``.

    ``distance`` is the largest difference, over all numbers, between the shares
    of values up to that number (0: same distribution, 1: no overlap). Nulls are
    left out. A mean is null without values, and the distance if either side has none.
    """
    columns = [F.col(c).cast("double").alias(c) for c in features]
    both = base.select(F.lit(True).alias("is_base"), *columns).union(current.select(F.lit(False), *columns))
    values = both.unpivot("is_base", features, "feature", "value").where("value IS NOT NULL")
    counts = values.groupBy("feature", "value").agg(F.count_if("is_base").alias("base"), F.count_if(~F.col("is_base")).alias("current"))
    upto = running_sums(counts, [Key("value")], {"base": "base_upto", "current": "current_upto"}, group_cols=["feature"])
    totals = upto.groupBy("feature").agg(
        F.sum("base").alias("base_rows"), F.sum("current").alias("current_rows"),
        F.try_divide(F.sum(F.col("value") * F.col("base")), F.sum("base")).alias("base_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("current")), F.sum("current")).alias("current_mean"))
    apart = F.abs(F.try_divide("base_upto", "base_rows") - F.try_divide("current_upto", "current_rows"))
    distances = upto.join(totals, "feature").groupBy("feature").agg(F.max(apart).alias("distance"))
    names = base.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("base_rows", "current_rows")],
        "base_mean", "current_mean", "distance")
