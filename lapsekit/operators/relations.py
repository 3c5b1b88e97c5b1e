"""The client relationship dimension: one row per client, contradictions quarantined.

Exact repeats count once. A client left with one row keeps its value exactly
as stored (off-list text, other spacing and null included); a client with two
or more different rows (null differs from every text) is quarantined rather
than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.lines import count_where
from lapsekit.settings import KNOWN_RELATIONS


def _distinct_per_client(relations: DataFrame) -> DataFrame:
    distinct = relations.where(F.col("client_id").isNotNull()).dropDuplicates(["client_id", "quali_relation"])
    return distinct.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.first("quali_relation", ignorenulls=False).alias("quali_relation"),
        F.sort_array(F.collect_list(F.coalesce(F.col("quali_relation"), F.lit("<null>")))).alias("values"),
    )


def client_dimension(relations: DataFrame) -> DataFrame:
    """One row per client without contradicting rows."""
    per_client = _distinct_per_client(relations)
    return per_client.where(F.col("variants") == 1).select("client_id", "quali_relation")


def contradicting_clients(relations: DataFrame) -> DataFrame:
    """Clients with two or more different relationship rows, with the values seen."""
    per_client = _distinct_per_client(relations)
    return per_client.where(F.col("variants") > 1).select(
        "client_id", "variants", F.concat_ws(" | ", "values").alias("values")
    )


def off_list_count(relations: DataFrame, known: tuple[str, ...] = KNOWN_RELATIONS) -> DataFrame:
    """Rows whose value is not exactly one of the known relations (null included)."""
    value = F.col("quali_relation")
    return relations.agg(
        count_where(value.isNull() | ~value.isin(*known)).alias("off_list_rows"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )
