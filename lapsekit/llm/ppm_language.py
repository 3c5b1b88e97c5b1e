"""Identify languages by prediction by partial matching over bytes.

For each language, counts of all labelled texts give the probability of a byte
after its preceding bytes. A context predicts the bytes it was seen with and
keeps, as the escape probability, one part per kind of byte seen for the others,
which the next shorter context shares out. The counts are frozen after learning,
so the code length of a text in each language is a sum over its bytes; the
language with the shortest code wins.

Bytes are folded first: A-Z to a-z, and white space, digits and other ASCII
characters to one symbol each. Folding costs the same in every language.

* A null text, and one without any letter, has the language ``und`` and score 0.
* Rows without a label or text teach nothing; with no labels at all, all is ``und``.
* Of languages with equal code lengths, the first by name wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.llm.batches import annotate
from lapsekit.llm.words import slices

UNKNOWN = "und"
SPACE, DIGIT, OTHER = 26, 27, 28
LANGUAGE = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def _symbol(byte: int) -> int:
    character = chr(byte).lower()
    if byte >= 0x80:
        return OTHER + 1 + byte - 0x80
    if character.isalpha():
        return ord(character) - ord("a")
    return SPACE if character.isspace() else DIGIT if character.isdigit() else OTHER


SYMBOLS = np.array([_symbol(b) for b in range(256)], np.int64)
KINDS = int(SYMBOLS.max()) + 1


def _contexts(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Number of each byte together with the ``order`` bytes before it; spaces precede a text."""
    symbols = SYMBOLS[data]
    starts = offsets[:-1]
    code, shifted = symbols.copy(), symbols
    for k in range(1, order + 1):
        shifted = np.append(SPACE, shifted[:-1])
        shifted[starts[starts < len(data)]] = SPACE
        code += shifted * KINDS**k
    return code


def _share_out(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after each context, given those after the next shorter one."""
    shorter = np.broadcast_to(shorter, counts.shape)
    seen = counts > 0
    total, kinds = counts.sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
    rest = np.where(seen, 0, shorter).sum(-1, keepdims=True)
    kinds = np.where(rest > 0, kinds, 0)  # nothing is left to escape to
    whole = np.maximum(total + kinds, 1)
    escaped = shorter * (kinds / whole / np.where(rest > 0, rest, 1))
    return np.where(total == 0, shorter, np.where(seen, counts / whole, escaped))


@dataclass(frozen=True)
class LanguageModel:
    """Bits that each byte costs after its context, per language."""

    languages: list[str]
    bits: list[np.ndarray]
    order: int

    @staticmethod
    def build(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int) -> LanguageModel:
        languages, bits = sorted(counts), []
        for language in languages:
            code, n = counts[language]
            full = np.bincount(code, weights=n, minlength=KINDS ** (order + 1)).reshape([KINDS] * (order + 1))
            p = np.full(KINDS, 1 / KINDS)
            for k in range(order + 1):
                p = _share_out(full.sum(axis=tuple(range(order - k))), p)
            bits.append(-np.log2(p).ravel().astype(np.float32))
        return LanguageModel(languages, bits, order)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        names, scores = [], []
        for row, data, offsets in slices(texts):
            letters = np.append(0, np.cumsum(SYMBOLS[data] < SPACE))[offsets]
            code = _contexts(data, offsets, self.order)
            cost = np.array([np.append(0, np.cumsum(b[code], dtype=np.float64))[offsets] for b in self.bits])
            cost = np.diff(cost, axis=1) if self.bits else np.zeros((1, len(offsets) - 1))
            best = cost.argmin(axis=0)
            share = 1 / np.exp2(np.maximum(cost.min(axis=0) - cost, -1000)).sum(axis=0)
            for k, some in enumerate(np.diff(letters) > 0):
                if self.bits and (some or any(map(str.isalpha, texts[row + k].as_py()))):
                    names.append(self.languages[best[k]])
                    scores.append(float(share[k]))
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=LANGUAGE.names)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", order: int = 2,
          max_bytes: int = 1 << 30) -> LanguageModel:
    """Learn from every row of ``labelled`` that has a text and a language.

    Tasks send one count per context and language; their number is bounded by
    the contexts, not the rows. A model takes 15 MB per language with two bytes
    of context; if it would pass ``max_bytes``, shorten the context.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1)
            for language in languages.unique().to_pylist():
                own = batch.column(0).filter(pa.compute.equal(languages, language))
                total = totals.setdefault(language, np.zeros(KINDS ** (order + 1), np.int64))
                for _, data, offsets in slices(own):
                    code, n = np.unique(_contexts(data, offsets, order), return_counts=True)
                    total[code] += n
        for language, total in totals.items():
            code = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(code), pa.string()), pa.array(code), pa.array(total[code])], names=["lang", "code", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    found = {}
    for language in counts.column("lang").unique().to_pylist():
        own = counts.filter(pa.compute.equal(counts.column("lang"), language))
        found[language] = (own.column("code").to_numpy(), own.column("n").to_numpy())
    if len(found) * 4 * KINDS ** (order + 1) > max_bytes:
        raise ValueError(f"a model of {len(found)} languages is too large; use fewer than {order} bytes of context")
    return LanguageModel.build(found, order)


def identify(docs: DataFrame, model: LanguageModel, result: str, text: str = "text") -> DataFrame:
    """Add the struct ``result`` with ``lang`` and ``score``, the language's share of the texts' probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, text, result, LANGUAGE, lambda texts: shared.value.judge(texts))
