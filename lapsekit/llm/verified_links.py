"""Confirm candidate documents on their whole shingle sets and keep the links that connect them.

Candidates arrive as keys that documents share. Not all their pairs are compared:

1. each document is compared with one other, the smallest that shares a key with it.
   A family of near copies mostly falls together here, at one comparison each;
2. where the documents of a key still lie in different families, those outside
   the family of the smallest are compared with another of its members, a few times over;
3. what is still outside is compared with all documents of the key. They are
   dealt in blocks, so no task holds more than two blocks of sets.

A link is only left out where others already connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.llm.batches import split_by_keys, stored, stored_in_buckets
from lapsekit.llm.components import connected_components
from lapsekit.llm.words import hash_shingles, mix

BLOCK_DOCS = 1000
PASSES = 2
COLUMNS = 4096
LINKS = "a long, b long"


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Sorted shingle hashes of texts as (doc, shingles), from (doc, digest, text).

    Rows whose set does not have the given digest are another text with the same id, and go.
    """
    kind = T.StructType([T.StructField("doc", T.LongType()), T.StructField("shingles", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (np.unique(mix(s[a:b])) for _, s, ends in hash_shingles(batch.column(2), size) for a, b in zip(ends[:-1], ends[1:], strict=True))
            rows = [(doc, own.tobytes()) for doc, digest, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), sets, strict=True)
                    if set_digest(own) == digest]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=kind.names)

    return docs.select("doc", "digest", "text").mapInArrow(run, kind).dropDuplicates(["doc"])


def set_digest(shingles: np.ndarray) -> bytes:
    """Equal for equal sets only, but for a chance of one in 2**128."""
    return shingles.sum().tobytes() + mix(shingles).sum().tobytes()


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _rows(batch: pa.RecordBatch, key: int) -> Iterator[tuple]:
    """Key, mark, document and set of each row."""
    *columns, sets = batch.columns
    for *head, shingles in zip(*(c.to_pylist() for c in columns), sets, strict=True):
        yield tuple(head[:key]), *head[key:], np.frombuffer(shingles.as_buffer(), np.uint64)


def _with_hub(work: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents and the one chosen for each to be compared with, from (hub, doc)."""
    parts = work.groupBy("hub").agg(F.ceil(F.count("doc") / BLOCK_DOCS).alias("parts"))
    own = work.join(parts, "hub").select("hub", F.pmod(F.xxhash64("doc"), F.col("parts")).alias("part"), F.lit(True).alias("member"), "doc")
    hubs = parts.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), F.lit(False), "hub")
    dealt = own.union(hubs).hint("merge").join(sets, "doc").select("hub", "part", "member", "doc", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = shingles = None
        for batch in batches:
            found = []
            for _, member, doc, own in _rows(batch, 2):
                if not member:
                    hub, shingles = doc, own
                    continue
                both = np.count_nonzero(shingles[np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)] == own)
                if 100 * both >= percent * (len(shingles) + len(own) - both):
                    found.append((hub, doc))
            yield _links(found)

    return dealt.repartition("hub", "part").sortWithinPartitions("hub", "part", "member").mapInArrow(compare, LINKS)


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    known, flat = np.unique(np.concatenate(left), return_inverse=True)
    rows = np.repeat(np.arange(len(left)), list(map(len, left)))
    other = np.concatenate(right)
    at = np.minimum(np.searchsorted(known, other), len(known) - 1)
    columns = np.repeat(np.arange(len(right)), list(map(len, right)))[known[at] == other]
    at = at[known[at] == other]
    # Shingles of one side only say nothing: number the others.
    both = np.bincount(at, minlength=len(known)) > 0
    number = np.cumsum(both) - 1
    rows, flat, at = rows[both[flat]], number[flat[both[flat]]], number[at]
    by_left, by_right = np.argsort(flat, kind="stable"), np.argsort(at, kind="stable")
    (rows, flat), (columns, at) = (rows[by_left], flat[by_left]), (columns[by_right], at[by_right])
    total = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, int(both.sum()), COLUMNS):
        a, b = (slice(*np.searchsorted(x, [begin, begin + COLUMNS])) for x in (flat, at))
        has_left, has_right = np.zeros((len(left), COLUMNS), np.float32), np.zeros((len(right), COLUMNS), np.float32)
        has_left[rows[a], flat[a] - begin] = 1
        has_right[columns[b], at[b] - begin] = 1
        total += has_left @ has_right.T
    return total


def spanning_links(similar: np.ndarray, left: list[int], right: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect what a table of similar pairs connects, at most one per row and column."""
    free_left, free_right = np.ones(len(left), bool), np.ones(len(right), bool)
    for k in range(len(left)):
        edge = np.array([k]) if free_left[k] else np.zeros(0, np.int64)
        free_left[k] = False
        while len(edge):
            reached = np.flatnonzero(similar[edge].any(axis=0) & free_right)
            free_right[reached] = False
            edge = np.flatnonzero(similar[:, reached].any(axis=1) & free_left)
            free_left[edge] = False
            yield from ((left[k], right[r]) for r in reached)
            yield from ((left[k], left[r]) for r in edge)


def _with_all(work: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the documents outside the first family of a group, from (family, doc, outside)."""
    count = work.groupBy("family").agg(F.ceil(F.count("doc") / BLOCK_DOCS).alias("right"), F.ceil(F.count_if("outside") / BLOCK_DOCS).alias("left"))

    def blocks(n: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def own(n: str) -> F.Column:
        return F.pmod(F.xxhash64("doc"), F.col(n))

    sized = work.join(count, "family")
    dealt = sized.where("outside").select("family", own("left").alias("i"), blocks("right").alias("j"), F.lit(True).alias("seeks"), "doc").union(
        sized.select("family", blocks("left"), own("right"), F.lit(False), "doc"))
    dealt = dealt.hint("merge").join(sets, "doc").select("family", "i", "j", "seeks", "doc", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sides = None, {}

        def close() -> pa.RecordBatch:
            if len(sides) < 2:
                return _links([])
            (left, a), (right, b) = (list(zip(*sides[k], strict=True)) for k in (True, False))
            both = shared_shingles(a, b)
            sizes = np.add.outer(np.fromiter(map(len, a), np.int64), np.fromiter(map(len, b), np.int64))
            return _links(list(spanning_links(100 * both >= percent * (sizes - both), left, right)))

        for batch in batches:
            for cell, seeks, doc, own_set in _rows(batch, 3):
                if cell != now:
                    yield close()
                    now, sides = cell, {}
                sides.setdefault(seeks, []).append((doc, own_set))
        yield close()

    return dealt.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(compare, LINKS)


def connect_similar(keys: DataFrame, distinct: DataFrame, docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """Smallest document (``component``) that links lead to, for each ``node`` but that document itself.

    ``keys`` has rows (key, doc) with documents of ``distinct`` (see :func:`distinct_sets`),
    whose texts are in ``docs``. Documents that share a key link when their sets of ``size``-word
    shingles have at least ``percent`` percent of their union in common.
    """
    hubs = keys.groupBy("key").agg(F.min("doc").alias("hub"), F.count("doc").alias("n")).where("n > 1").select("key", "hub")
    shared = stored(keys.join(hubs, "key"), "shared-keys")
    first = stored(shared.groupBy("doc").agg(F.min("hub").alias("hub")), "smallest-partners")
    wanted = stored(distinct.select("id", "doc", "digest").join(first, "doc", "left_semi"), "candidates")
    texts, _ = split_by_keys(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), wanted, "id")
    # Dealt by document once, as every comparison looks sets up by it.
    sets = stored_in_buckets(shingle_sets(texts.join(wanted, "id"), size), "shingle_sets", "doc")
    links = stored(_with_hub(first.where("doc <> hub"), sets, percent), "first-links")
    for again in range(PASSES):
        families = connected_components(links).toDF("doc", "family")
        placed = stored(shared.join(families, "doc", "left").select("key", "doc", F.coalesce("family", "doc").alias("family")), "placed-documents")
        torn = placed.groupBy("key").agg(F.min("family").alias("first"), F.max("family").alias("last")).where("first < last")
        rest = stored(placed.join(torn, "key").select("key", "doc", F.col("first").alias("family"), (F.col("family") != F.col("first")).alias("outside")), "torn-families")
        if again == PASSES - 1 or not rest.limit(1).count():
            break
        hubs = rest.where("NOT outside").groupBy("key").agg(F.max_by("doc", F.xxhash64("doc", F.lit(again))).alias("hub"))
        other = rest.where("outside").join(hubs, "key").groupBy("doc").agg(F.max_by("hub", F.xxhash64("hub", F.lit(again))).alias("hub"))
        links = links.union(stored(_with_hub(other, sets, percent), "more-links"))
    return connected_components(links.union(_with_all(rest.drop("key").distinct(), sets, percent)))


def distinct_sets(signed: DataFrame, *columns: str) -> DataFrame:
    """Each set of (doc, n, digest) rows once: smallest ``id`` and a number ``doc``. Empty sets go.

    Numbers tell sets apart even where ids repeat with different texts.
    """
    distinct = signed.where("n > 0").groupBy("n", "digest").agg(F.min("doc").alias("id"), *[F.any_value(c).alias(c) for c in columns])
    return stored(distinct.withColumn("doc", F.monotonically_increasing_id()), "distinct-sets")


def name_families(signed: DataFrame, distinct: DataFrame, families: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id of its family, to all signed documents."""
    placed = distinct.join(families.toDF("doc", "family"), "doc", "left").select("digest", "id", F.coalesce("family", "doc").alias("family"))
    named = placed.join(placed.groupBy("family").agg(F.min("id").alias("component_id")), "family").select("digest", "component_id")
    return signed.join(named, "digest", "left").withColumn("component_id", F.coalesce("component_id", "doc"))
