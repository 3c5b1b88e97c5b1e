"""Count a text's sentence-piece tokens without tokenizing the whole text.

When no vocabulary piece has a space mark after another character, a merge never
crosses the start of a word, so a text has as many tokens as its words alone.
The vocabulary strings that encode alone as one token are found once, up front;
words among them count as one. Only the other words are merged, each distinct
one once per worker as long as the worker's table has room.

A null or empty text has no tokens. Spaces, special strings and repeated rows
need no care: the count always equals the library's for the whole text.
"""

from __future__ import annotations

import re
from functools import cached_property

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lapsekit.llm.batches import annotate

MARK = "▁"  # stands for a space in sentence-piece vocabularies
WORD = re.compile(f"{MARK}+[^{MARK}]*")


class WordCosts(dict):
    """Tokens per word, a word being what follows one space."""

    def __init__(self, model: bytes, room: int = 1_000_000):
        super().__init__()
        self.model, self.room = model, room
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("this vocabulary has pieces that run over the start of a word")
        alone = [p[1:] for p in pieces if p[0] == MARK and len(p) > 1]
        self.update((w, 1) for w, ids in zip(alone, self.library.encode(alone), strict=True) if len(ids) == 1)

    def __reduce__(self):
        return WordCosts, (self.model, self.room)

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def __missing__(self, word: str) -> int:
        n = len(self.library.encode(word)) if word else 1
        if len(self) < self.room:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(MARK, " ").split(" ")
        if "" in words:  # several spaces in a row merge with each other
            words = [w[1:].replace(MARK, " ") for w in WORD.findall(MARK + text.replace(" ", MARK))]
        return sum(map(self.__getitem__, words))


def count_tokens(docs: DataFrame, model: bytes, result: str, text: str = "text") -> DataFrame:
    """Add the struct ``result`` with ``n_tokens``; ``model`` is the content of a sentence-piece model file."""
    costs = docs.sparkSession.sparkContext.broadcast(WordCosts(model))

    def judge(texts: pa.Array) -> pa.StructArray:
        counts = pa.array(map(costs.value.count, texts.to_pylist()), pa.int64())
        return pa.StructArray.from_arrays([counts], names=["n_tokens"])

    return annotate(docs, text, result, T.StructType([T.StructField("n_tokens", T.LongType())]), judge)
