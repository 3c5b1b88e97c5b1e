"""Connected components of a table of links, by alternating large and small stars.

Each round points every node at the smallest neighbour it can see, so chains
shorten quickly and each component ends as a star around its smallest member.
Links are compared as a table; no node list reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of them all (or the node itself)."""
    near = links.union(links.select("b", "a")).toDF("u", "v")
    near = near.withColumn("m", F.least(F.min("v").over(Window.partitionBy("u")), "u"))
    return near.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    near = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    near = near.withColumn("m", F.min("v").over(Window.partitionBy("u")))
    # The link to the smallest neighbour stays and stands for the node itself.
    return near.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) of every ``node`` in links ``(a, b)``, but for that node itself."""
    checkpoint_dir(links.sparkSession)
    links, before = links.toDF("a", "b").where("a <> b").distinct().checkpoint(), None
    while True:
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "component")
        links, before = _small_star(_large_star(links)).checkpoint(), now
