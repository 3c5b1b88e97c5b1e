"""Exact membership in a list of keys through a cascade of Bloom filters.

The first filter holds the listed keys. Keys of the corpus that it lets through
by mistake are held by the second, listed keys that this one catches by mistake
by the third, and so on until no mistake is left. As the corpus's keys are all
known when the cascade is built, its answers about them are exact, and no table
is joined: a key is judged by the first filter that does not hold it.

Filters are built as bitmaps in Spark and sent to every task; their size, about
ten bits per listed key, is checked first.

* Null keys count as the empty key. Repeated keys count once.
* With no listed keys, nothing is a member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.llm.batches import annotate, stored
from lapsekit.llm.words import hash_words, mix, slices

CHUNK_BYTES = 4096  # of Spark's bitmap functions
BITS_PER_KEY, PROBES = 10, 5
_NO_SEPARATOR = np.zeros(256, bool)


def hash_keys(keys: pa.Array) -> np.ndarray:
    """64-bit hash of each whole key; upper and lower case A-Z are alike."""
    out = [np.zeros(0, np.uint64)]
    for _, data, offsets in slices(pc.fill_null(keys, "")):
        hashes, _ = hash_words(data, offsets, _NO_SEPARATOR)
        whole = np.zeros(len(offsets) - 1, np.uint64)
        whole[np.diff(offsets) > 0] = hashes
        out.append(whole)
    return np.concatenate(out)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[np.ndarray, ...] = ()

    @staticmethod
    def spots(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
        """The bits of each key in a filter: one row per probe."""
        salts = np.arange(PROBES, dtype=np.uint64)[:, None] + np.uint64(PROBES * level + 1)
        return (mix(hashes[None, :] ^ mix(salts)) % np.uint64(bits)).astype(np.int64)

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        """How many filters in a row hold each key."""
        count, alive = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        for level, filled in enumerate(self.levels):
            spots = self.spots(hashes[alive], level, 8 * len(filled))
            alive = alive[((filled[spots >> 3] >> (spots & 7)) & 1).all(axis=0)]
            count[alive] += 1
        return count

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self.passed(hashes) % 2 == 1


def _next_level(keys: DataFrame, cascade: Cascade, max_bytes: int) -> Cascade | None:
    """Add a filter of the keys that the cascade so far gets wrong, if there are any."""
    level = len(cascade.levels)
    shared = keys.sparkSession.sparkContext.broadcast(cascade)

    def wrong(batch: pa.RecordBatch) -> np.ndarray:
        hashes = batch.column(0).to_numpy().view(np.uint64)
        listed = batch.column(1).to_numpy(zero_copy_only=False)
        return hashes[(shared.value.passed(hashes) == level) & (listed == (level % 2 == 0))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(wrong(batch))])], names=["n"])

    n = keys.mapInArrow(count, "n long").agg(F.sum("n")).first()[0]
    if not n:
        return None
    chunks = 1 + n * BITS_PER_KEY // (8 * CHUNK_BYTES)
    if chunks * CHUNK_BYTES + sum(map(len, cascade.levels)) > max_bytes:
        raise ValueError(f"filters of {n} keys are too large to send to every task; split the list")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((chunks, CHUNK_BYTES), np.uint8)
        for batch in batches:
            spots = Cascade.spots(wrong(batch), level, 8 * bits.size).ravel()
            np.bitwise_or.at(bits.ravel(), spots >> 3, (1 << (spots & 7)).astype(np.uint8))
        used = np.flatnonzero(bits.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([bits[k].tobytes() for k in used], pa.binary())], names=["chunk", "bits"])

    filled = np.zeros((chunks, CHUNK_BYTES), np.uint8)
    for r in keys.mapInArrow(fill, "chunk long, bits binary").groupBy("chunk").agg(F.bitmap_or_agg("bits").alias("bits")).collect():
        filled[r["chunk"]] = np.frombuffer(r["bits"], np.uint8)
    return Cascade((*cascade.levels, filled.ravel()))


def build(universe: DataFrame, listed: DataFrame, max_bytes: int = 256_000_000) -> Cascade:
    """A cascade that is exact for all keys in the first columns of ``universe`` and ``listed``."""
    def hashed(keys: DataFrame, flag: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(hash_keys(batch.column(0)).view(np.int64))], names=["key"])
        return keys.select(keys[keys.columns[0]].cast("string")).distinct().mapInArrow(run, "key long").withColumn("listed", F.lit(flag))

    keys = stored(hashed(universe, False).union(hashed(listed, True)).groupBy("key").agg(F.max("listed").alias("listed")), "filter-keys")
    cascade = Cascade()
    while longer := _next_level(keys, cascade, max_bytes):
        cascade = longer
    return cascade


def judge(rows: DataFrame, key: str, cascade: Cascade, result: str) -> DataFrame:
    """Add the struct ``result`` whose ``listed`` tells whether the key is on the list."""
    shared = rows.sparkSession.sparkContext.broadcast(cascade)
    return annotate(rows, key, result, T.StructType([T.StructField("listed", T.BooleanType())]), lambda keys: pa.StructArray.from_arrays(
        [pa.array(shared.value.holds(hash_keys(keys)))], names=["listed"]))
