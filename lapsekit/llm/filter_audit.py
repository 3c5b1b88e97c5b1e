"""What each document filter removes, in every order the filters could run in.

A filter drops documents that meet its failure condition. What a filter adds
depends on those before it, so its effect is counted for all orders at once:

1. each document becomes a mask with one bit per filter that it fails, and
   documents are counted per part of the corpus, mask and label;
2. a mask stands for one big integer. It has a field for every step of every
   order, which is 1 where a document with that mask is removed. The integers are
   summed per part, and the sum's fields are the counts. A field has 64 bits,
   more than any number of documents needs, so none runs into the next.

One condition compares texts: a document also fails if a document with a smaller
id has the same text, removed or not. Equal texts fail the same other filters,
so they are counted once per text, part and label before the smallest id is found.

* A null text is empty, a null part is the part named by the empty string.
* Of rows that repeat an id and its text, all but one count as copies.
* Labels that repeat for a document count once; documents without one are neither good nor toxic.
* A corpus without documents has no parts and gives no rows.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def quality_checks(text: str = "text") -> dict[str, Column]:
    """Failure conditions: few words, repetitive, many capitals, or symbols of markup and code."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(value, F.lit("([^\\x20\\x09-\\x0D]+)"))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": F.regexp_count(value, F.lit("[A-Z]")) * 100 > F.length(value) * 10,
        "D": value.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame, checks: dict[str, Column], doc_id: str = "doc_id",
             text: str = "text", part: str = "lang") -> DataFrame:
    """Documents (``n``) by part, mask of failed filters and labels; the bit after the last check marks copies."""
    mask = sum((F.when(c, F.lit(1 << k)).otherwise(F.lit(0)) for k, c in enumerate(checks.values())), F.lit(0))
    rows = docs.select(
        F.col(doc_id).alias("doc"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").alias("doc")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    # Labels grow with the corpus, so they are not broadcast.
    marked = rows.join(marks.hint("merge"), "doc", "left").fillna(False, ["good", "toxic"])
    alike = marked.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first"))
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic")
    original = (F.row_number().over(order) == 1).cast("long")
    split = alike.withColumn("original", original).select("part", "good", "toxic", F.inline(F.array(
        F.struct("mask", F.col("original").alias("n")),
        F.struct((F.col("mask") + F.lit(1 << len(checks))).alias("mask"), (F.col("n") - F.col("original")).alias("n")))))
    return split.where("n > 0").groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


class PackedSteps:
    """One big integer per mask, with a 64-bit field for every step of every order."""

    def __init__(self, filters: int):
        self.orders = np.array(list(permutations(range(filters))))
        self.removed, self.late = [], []
        for mask in range(1 << filters):
            fails = mask >> self.orders & 1
            earlier = np.cumsum(fails, axis=1) - fails > 0
            self.removed.append(self.pack(fails * ~earlier))
            self.late.append(self.pack(fails * earlier))

    @staticmethod
    def pack(fields: np.ndarray) -> int:
        return int.from_bytes(fields.astype("<u8").tobytes(), "little")

    def unpack(self, total: int) -> np.ndarray:
        """The counts in a sum of integers, one row per order and one column per step."""
        return np.frombuffer(total.to_bytes(8 * self.orders.size, "little"), "<i8").reshape(self.orders.shape)


def audit(docs: DataFrame, labels: DataFrame, checks: dict[str, Column], copies: str = "E", doc_id: str = "doc_id",
          text: str = "text", part: str = "lang") -> DataFrame:
    """Effect of every filter at every step of every order, per part of the corpus.

    ``checks`` maps one-letter names to failure conditions over ``docs``; the
    filter ``copies`` fails repeated texts. ``labels`` has doc_id, quality and
    toxic. ``redundant`` counts documents that fail the step's filter but were
    removed before, ``unique_fails`` those that fail no other filter, and
    ``shapley`` what the filter removes, summed over all orders.
    """
    names = [*checks, copies]

    def steps(rows: pa.Table) -> pa.Table:
        packed = PackedSteps(len(names))
        counted = list(zip(*(rows.column(c).to_pylist() for c in ("mask", "good", "toxic", "n")), strict=True))
        total = sum(n for *_, n in counted)
        removed = packed.unpack(sum(n * packed.removed[m] for m, *_, n in counted))
        late = packed.unpack(sum(n * packed.late[m] for m, *_, n in counted))
        good = packed.unpack(sum(n * packed.removed[m] for m, is_good, _, n in counted if is_good))
        toxic = packed.unpack(sum(n * packed.removed[m] for m, _, is_toxic, n in counted if is_toxic))
        orders = packed.orders
        alone = np.array([sum(n for m, *_, n in counted if m == 1 << k) for k in range(len(names))])
        over_all = np.array([removed[orders == k].sum() for k in range(len(names))])
        columns = [
            np.full(orders.size, rows.column("part")[0].as_py(), object),
            np.repeat(["".join(names[k] for k in order) for order in orders], len(names)),
            np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
            total - np.cumsum(removed, axis=1), removed, late, alone[orders], good, toxic, over_all[orders],
        ]
        return pa.table([pa.array(c.ravel()) for c in columns], names=[c.split()[0] for c in RESULT.split(", ")])

    # A part has at most four rows per mask here, whatever the number of its documents.
    return failures(docs, labels, checks, doc_id, text, part).groupBy("part").applyInArrow(steps, RESULT)
