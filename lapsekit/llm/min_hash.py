"""Drop near copies of documents with SuperMinHash signatures over their word shingles.

A signature has a fixed number of slots. Every shingle ranks all slots by a
permutation of its own and offers each slot its rank plus a random fraction; a
slot keeps its lowest offer. As a shingle gives no two slots the same rank, slots
vary less together than independent hashes would. Offers are made rank by rank
and stop as soon as no slot is empty, since later ones are higher.

1. Documents with equal sets are one from here on.
2. The slots are cut into bands. Two documents that agree on a band are
   candidates: with the default bands, three in a million pairs right at a similarity of
   0.8 are missed, and fewer above.
3. Candidates are confirmed on their whole sets, and links are joined to families.

* Texts without words have an empty set, link with nothing and are kept.
* A text of fewer words than a shingle is one shingle of all its words.
* Rows with equal sets, repeated rows among them, belong to one family; its smallest id names it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.llm.batches import stored
from lapsekit.llm.verified_links import connect_similar, distinct_sets, name_families, set_digest
from lapsekit.llm.words import hash_shingles, mix

SLOTS = 256
BAND_SLOTS = 6
BANDS = SLOTS // BAND_SLOTS
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEEDS = np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _slot(shingles: np.ndarray, rank: int) -> np.ndarray:
    """The slot to which each shingle gives ``rank``: a permutation of 0 to 255 drawn by the shingle's bits."""
    keys = shingles.view(np.uint8).reshape(-1, 8)
    at = np.uint8(rank) + keys[:, 0]
    for k in (1, 3, 5):
        at = at * (keys[:, k] | np.uint8(1)) + keys[:, k + 1]
        at ^= at >> np.uint8(4)
        at = (at << np.uint8(3)) | (at >> np.uint8(5))
    return at * np.uint8(0x9D) ^ keys[:, 7]


def signatures(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of slots per set; ``ends`` has where each set begins, and the end. Empty sets have empty slots."""
    slots = np.full((len(ends) - 1, SLOTS), EMPTY)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    for rank in range(SLOTS):
        if not len(owner):
            break
        offer = np.uint64(rank << 56) | mix(shingles + _SEEDS[rank]) >> np.uint64(8)
        np.minimum.at(slots.reshape(-1), owner * SLOTS + _slot(shingles, rank), offer)
        unfilled = (slots == EMPTY).any(axis=1)[owner]
        shingles, owner = shingles[unfilled], owner[unfilled]
    return slots


def bands(slots: np.ndarray) -> np.ndarray:
    """One hash per band of slots and row."""
    parts = slots[:, :BANDS * BAND_SLOTS].reshape(len(slots), BANDS, BAND_SLOTS)
    joined = np.broadcast_to(_SEEDS[:BANDS], parts.shape[:2])
    for k in range(BAND_SLOTS):
        joined = mix(joined ^ parts[:, :, k])
    return joined.view(np.int64)


def _signed(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Size, digest and bands of every document's shingle set."""
    kind = T.StructType([T.StructField("doc", docs.schema[doc_id].dataType), T.StructField("n", T.LongType()),
                         T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, ends in hash_shingles(batch.column(1), size):
                sets = [np.unique(mix(shingles[a:b])) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                found = bands(signatures(np.concatenate(sets), np.append(0, np.cumsum(sizes))))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)), pa.array(sizes), pa.array([set_digest(s) for s in sets]),
                    pa.ListArray.from_arrays(np.arange(0, found.size + 1, BANDS, dtype=np.int32), found.ravel())], names=kind.names)

    return docs.select(doc_id, text).mapInArrow(run, kind)


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its integer id, ``n_shingles``, ``component_id`` (the family's smallest id) and ``kept``.

    Documents link when their sets of ``size``-word shingles have at least
    ``percent`` percent of their union in common, 80 or more. Only the first of a family is kept.
    """
    if percent < 80:
        raise ValueError("the bands are made for a similarity of 80 percent or more")
    signed = stored(_signed(docs, doc_id, text, size), "signatures")
    distinct = distinct_sets(signed, "bands")
    families = connect_similar(distinct.select(F.explode("bands").alias("key"), "doc"), distinct, docs, doc_id, text, size, percent)
    component = F.col("component_id")
    return name_families(signed, distinct, families).select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), component, (component == F.col("doc")).alias("kept"))
