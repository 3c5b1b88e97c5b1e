"""Link documents whose word shingles overlap, with a grouped prefix join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Shingles are put in one order, rare ones first. Documents that link
share a shingle among the first few of both (their prefixes), so only those are
joined:

1. documents with equal sets are one from here on, and those with equal size and
   prefix form one group;
2. groups of similar size that share a prefix shingle are candidates. Where few
   groups do, pairs are listed, and dropped when sizes and the number of shared
   prefix shingles rule a link out. Where many do, they are compared as one
   cluster around one member, without listing their pairs;
3. candidates are expanded to their members, and the members' whole sets are
   compared as far as needed to connect them, not in all pairs.

Rarity comes from a table of counts of fixed size over all documents. Several
shingles share a cell, which only affects the order and thus the speed.

* Texts without words have an empty set and link with nothing, not even each other.
* A text of fewer words than a shingle is one shingle of all its words.
* Repeated rows and copies have the same component: the smallest id among them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.llm.batches import stored
from lapsekit.llm.packing import pack, unpack
from lapsekit.llm.verified_links import connect_similar, distinct_sets, name_families, set_digest
from lapsekit.llm.words import hash_shingles, mix

CELL_BITS = 20
CHUNK = 1024
FEW_GROUPS = 8


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _loads(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How many shingles of all documents fall in each cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, shingles, _ in hash_shingles(batch.column(0), size):
                total += np.bincount(_cells(shingles), minlength=len(total))
        parts = total.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(parts))), pa.array([pack(p) for p in parts]), pa.array([pack(p >> 31) for p in parts])],
            names=["chunk", "low", "high"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, low, high in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                whole = (unpack(low, CHUNK).astype(np.int64) & 0x7FFFFFFF) + (unpack(high, CHUNK).astype(np.int64) << 31)
                total[chunk] = total.get(chunk, 0) + whole
        for chunk, whole in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([whole.tobytes()])], names=["chunk", "counts"])

    rows = docs.select(text).mapInArrow(count, "chunk long, low binary, high binary")
    table = np.zeros((1 << CELL_BITS) // CHUNK * CHUNK, np.int64).reshape(-1, CHUNK)
    for r in rows.repartition("chunk").mapInArrow(add, "chunk long, counts binary").collect():
        table[r["chunk"]] = np.frombuffer(r["counts"], np.int64)
    return table.ravel()


def _least(n, percent: int):
    """Shingles that a set of ``n`` must share with any partner."""
    return (percent * n + 99) // 100


def _signatures(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """Size, digest and ordered prefix of every document's shingle set."""
    loads = docs.sparkSession.sparkContext.broadcast((np.log2(_loads(docs, text, size) + 1) * 512).astype(np.int64))
    kind = T.StructType([
        T.StructField("doc", docs.schema[doc_id].dataType), T.StructField("n", T.LongType()),
        T.StructField("digest", T.BinaryType()), T.StructField("prefix", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, prefixes = [], [], []
            for _, shingles, ends in hash_shingles(batch.column(1), size):
                mixed = mix(shingles)
                keys = (loads.value[_cells(shingles)] << 48) | (mixed >> np.uint64(16)).astype(np.int64)
                for a, b in zip(ends[:-1], ends[1:], strict=True):
                    own, at = np.unique(mixed[a:b], return_index=True)
                    n.append(len(own))
                    digests.append(set_digest(own))
                    prefixes.append(np.sort(keys[a:b][at])[:len(own) - _least(len(own), percent) + 1])
            flat = np.concatenate([np.zeros(0, np.int64), *prefixes])
            ends = np.append(0, np.cumsum([len(p) for p in prefixes])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, flat)], names=kind.names)

    return docs.select(doc_id, text).mapInArrow(run, kind)


def _candidates(groups: DataFrame, percent: int) -> DataFrame:
    """Clusters of groups to compare: (hub, gid). ``groups`` has gid, n and prefix.

    Sizes fall into bands so wide that partners are at most one band apart. Each
    group is listed at its own band's level and at the next, where it meets larger ones.
    """
    width = math.log(100 / percent) + 1e-9
    listed = groups.select(F.explode("prefix").alias("token"), "gid", F.floor(F.log("n") / width).alias("band")).repartition("token")
    # Counting both columns keeps the two sides alike, so the prefixes are shuffled once.
    known = listed.join(listed.groupBy("token").agg(F.expr("count(gid, band)").alias("k")).where("k > 1").select("token"), "token")
    levels = known.select("token", "gid", "band", F.explode(F.array(F.lit(False), F.lit(True))).alias("above"))
    levels = levels.select("token", (F.col("band") + F.col("above").cast("long")).alias("level"), "above", "gid")
    shared = levels.groupBy("token", "level").agg(F.count("gid").alias("k"), F.min("gid").alias("hub"), F.every("above").alias("met")).where("k > 1 AND NOT met")
    shared = stored(levels.join(shared, ["token", "level"]).drop("met"), "shared-prefixes")
    sizes = groups.select("gid", "n", F.element_at("prefix", -1).alias("last"))
    few = shared.where(F.col("k") <= FEW_GROUPS)
    left, right = (few.select("token", "level", F.col("gid").alias(side), F.col("above").alias(f"above_{side}")) for side in "ab")
    # Two groups of one band meet at two levels, and count at the first.
    pairs = (left.join(right, ["token", "level"]).where("a < b AND NOT (above_a AND above_b)")
             .groupBy("a", "b").agg(F.count("token").alias("both")))
    pairs = pairs.join(sizes.toDF("a", "n_a", "last_a"), "a").join(sizes.toDF("b", "n_b", "last_b"), "b")

    def least(n: Column) -> Column:
        return F.floor((n * percent + 99) / 100)

    # Beyond the prefix that ends first, at most the rest of that set is shared.
    rest = F.when(F.col("last_a") <= F.col("last_b"), least(F.col("n_a"))).otherwise(least(F.col("n_b"))) - 1
    needed = (F.col("n_a") + F.col("n_b")) * percent / (100 + percent)
    pairs = pairs.where((F.col("both") + rest >= needed - 1e-6)
                        & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))
    many = shared.where(F.col("k") > FEW_GROUPS).select("hub", "gid")
    return pairs.select("a", "a").union(pairs.select("a", "b")).union(many).toDF("hub", "gid").distinct()


def link_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its integer id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents link when their sets of ``size``-word shingles have at least
    ``percent`` percent of their union in common.
    """
    signed = stored(_signatures(docs, doc_id, text, size, percent).withColumn("group", F.xxhash64("n", "prefix")), "shingle-signatures")
    distinct = distinct_sets(signed, "group")
    members = distinct.select(F.col("group").alias("gid"), "doc")
    groups = signed.where("n > 0").groupBy(F.col("group").alias("gid")).agg(F.any_value("n").alias("n"), F.any_value("prefix").alias("prefix"))
    alone = members.groupBy("gid").agg(F.count("doc").alias("members")).where("members > 1").select("gid", "gid")
    clusters = _candidates(stored(groups, "prefix-groups"), percent).union(alone).distinct()
    clusters = clusters.join(members, "gid").select(F.col("hub").alias("key"), "doc")
    families = connect_similar(clusters, distinct, docs, doc_id, text, size, percent)
    return name_families(signed, distinct, families).select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), "component_id")
