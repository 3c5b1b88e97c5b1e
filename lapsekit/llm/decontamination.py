"""Find benchmark passages inside documents with a prefix-filtered containment join.

A window is a run of ``window`` consecutive words of a benchmark item, or the
whole item if it is shorter. A document contains a window only if it contains
the window's rarest word, so one prefix word per window is joined (windows of
the benchmark are ordered by how few items hold their words). A match fixes
where the window would begin; it must lie inside the document, and its words
are then compared one by one.

The index holds one entry per window. Items are dealt into as many passes as
keep each index below ``max_index_words``; the passes follow each other on the
same stream of documents, so the documents are read once and never shuffled.

* Null or empty documents and items have no words: nothing is found in them.
* Repeated items count once, by their id; items without an id mark words only.
* Repeated documents are judged one by one; other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.llm.batches import annotate
from lapsekit.llm.words import NOT_ALPHANUMERIC, hash_words, slices

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


@dataclass(frozen=True)
class WindowIndex:
    """Windows sorted by prefix word: its hash, its place in the window, the window's words and item."""

    key: np.ndarray
    place: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    words: np.ndarray
    names: list[str | None]
    sieve: np.ndarray

    SIEVE_BITS = 20

    @staticmethod
    def build(names: list[str | None], texts: list[str | None], window: int) -> WindowIndex:
        column = pa.array([t or "" for t in texts], pa.string())
        parts = [hash_words(d, o, NOT_ALPHANUMERIC) for _, d, o in slices(column)]
        words = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in parts)])
        counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(b) for _, b in parts)])
        ends = np.append(0, np.cumsum(counts))
        owner = np.repeat(np.arange(len(texts)), counts)
        # In how many items each word occurs, for every position.
        _, code = np.unique(words, return_inverse=True)
        pairs = np.unique(np.stack([code, owner]), axis=1) if len(words) else np.zeros((2, 0), np.int64)
        rarity = np.bincount(pairs[0])[code] if len(words) else np.zeros(0, np.int64)
        length = np.minimum(counts, window)
        n_windows = np.where(counts > 0, counts - length + 1, 0)
        item = np.repeat(np.arange(len(texts)), n_windows)
        start = ends[item] + np.arange(len(item)) - np.repeat(np.append(0, np.cumsum(n_windows))[:-1], n_windows)
        length = length[item]
        place, least = np.zeros(len(item), np.int64), np.full(len(item), np.iinfo(np.int64).max)
        for k in range(window):
            inside = np.flatnonzero(length > k)
            rarer = inside[rarity[start[inside] + k] < least[inside]]
            place[rarer], least[rarer] = k, rarity[start[rarer] + k]
        key = words[start + place]
        order = np.argsort(key, kind="stable")
        sieve = np.zeros(1 << WindowIndex.SIEVE_BITS, bool)
        sieve[(key >> np.uint64(64 - WindowIndex.SIEVE_BITS)).astype(np.int64)] = True
        return WindowIndex(key[order], place[order], start[order], length[order], item[order], words, list(names), sieve)

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window number, first word and text number of every occurrence."""
        at = np.flatnonzero(self.sieve[(words >> np.uint64(64 - self.SIEVE_BITS)).astype(np.int64)])
        low, high = np.searchsorted(self.key, words[at], "left"), np.searchsorted(self.key, words[at], "right")
        found = [np.zeros((3, 0), np.int64)]
        # The windows of one word are tried one after another, all positions at once.
        while len(at := at[low < high]):
            low, high = low[low < high], high[low < high]
            begin = words_from = at - self.place[low]
            text = np.searchsorted(bounds, at, "right") - 1
            ok = np.flatnonzero((begin >= bounds[text]) & (begin + self.length[low] <= bounds[text + 1]))
            for k in range(int(self.length[low].max())):
                same = (self.length[low[ok]] <= k) | (
                    words[np.minimum(words_from[ok] + k, len(words) - 1)]
                    == self.words[np.minimum(self.start[low[ok]] + k, len(self.words) - 1)])
                ok = ok[same]
                if not len(ok):
                    break
            found.append(np.stack([low[ok], begin[ok], text[ok]]))
            low = low + 1
        return tuple(np.concatenate(found, axis=1))


def _judge(index: WindowIndex, texts: pa.Array) -> pa.StructArray:
    n_words, spans, items = [], [], []
    for _, data, offsets in slices(texts):
        words, bounds = hash_words(data, offsets, NOT_ALPHANUMERIC)
        n_words.append(np.diff(bounds))
        rows: list[list] = [[] for _ in range(len(offsets) - 1)]
        names: list[set] = [set() for _ in rows]
        window, begin, text = index.occurrences(words, bounds)
        for k in np.argsort(begin, kind="stable"):
            row = text[k]
            first = int(begin[k] - bounds[row])
            last = first + int(index.length[window[k]])
            if rows[row] and first <= rows[row][-1]["stop"]:
                rows[row][-1]["stop"] = max(last, rows[row][-1]["stop"])
            else:
                rows[row].append({"start": first, "stop": last})
            if (name := index.names[index.item[window[k]]]) is not None:
                names[row].add(name)
        spans += rows
        items += [sorted(x) for x in names]
    kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.list_(pa.string())]
    columns = [np.concatenate([np.zeros(0, np.int64), *n_words]), spans, items]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=FOUND.names)


def find_passages(docs: DataFrame, benchmark: DataFrame, result: str, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 13,
                  max_index_words: int = 5_000_000) -> DataFrame:
    """Add the struct ``result``: word count, merged hit spans (in words) and the items found."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // (2 * max_index_words)  # a word and its separator take two bytes at least
    out = docs
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == k).collect()
        shared = spark.sparkContext.broadcast(WindowIndex.build([r["name"] for r in part], [r["text"] for r in part], window))
        step = result if passes == 1 else f"{result}_{k}"
        out = annotate(out, text, step, FOUND, lambda texts, shared=shared: _judge(shared.value, texts))
    if passes > 1:
        steps = [F.col(f"{result}_{k}") for k in range(passes)]
        merged = F.struct(steps[0]["n_words"].alias("n_words"), F.concat(*(s["spans"] for s in steps)).alias("spans"),
                          F.array_distinct(F.concat(*(s["items"] for s in steps))).alias("items"))
        out = out.select(*docs.columns, merged.alias(result))
    return out


def hit_words(found: Column) -> Column:
    """Number of words inside any span of a ``find_passages`` result."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(found["spans"]), start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0).cast("long"), s["stop"] - F.greatest(s["start"], a["upto"]))).alias("n"),
        F.greatest(a["upto"], s["stop"]).alias("upto")))["n"]


def is_contaminated(found: Column, one_in: int = 20) -> Column:
    """Some words are hit, and they are at least one in ``one_in`` of all."""
    hits = hit_words(found)
    return (hits > 0) & (hits * one_in >= found["n_words"])
