"""Group clients by how they buy: k-means over logged and standardised measures."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_clients(snaps: DataFrame, measures: list[str], segments: int = 5, seed: int = 0) -> DataFrame:
    """Add ``segment``; labels play no part. Null measures count as 0, constant ones as equal."""
    logged = [f"log_{m}" for m in measures]
    data = snaps.select("*", *(F.log1p(F.coalesce(F.col(m).cast("double"), F.lit(0.0))).alias(c) for m, c in zip(measures, logged, strict=True)))
    steps = Pipeline(stages=[
        VectorAssembler(inputCols=logged, outputCol="logged"),
        StandardScaler(inputCol="logged", outputCol="scaled", withMean=True),
        KMeans(featuresCol="scaled", predictionCol="segment", k=segments, maxIter=300, tol=1e-6, seed=seed),
    ])
    return steps.fit(data).transform(data).drop(*logged, "logged", "scaled")


def describe_segments(clients: DataFrame, measures: list[str]) -> DataFrame:
    """Size, churn rate and mean of each measure per segment."""
    return clients.groupBy("segment").agg(
        F.count("client_id").alias("clients"), F.avg(F.col("churn").cast("double")).alias("churn_rate"),
        *(F.avg(F.coalesce(F.col(m).cast("double"), F.lit(0.0))).alias(f"mean_{m}") for m in measures))
