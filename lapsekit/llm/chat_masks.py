"""Format conversations for training, with a mask of the tokens to learn from.

A whole conversation is rendered as one text and encoded once. Each turn's text
takes a known span of characters and each token another; both are sorted, so a
binary search finds the tokens of every assistant turn. Control strings are
tokens of their own, so no token reaches over the edge of a turn.

Control strings inside roles and texts are escaped by a backslash after their
``<``; strings that look escaped get one more, so reading back is exact.

* Null roles and texts count as empty; null turns come first; equal turns are
  ordered by role and text, and repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation, and first and last character of each text."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        out += [head, body, END]
        spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(out), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(text)) for role, text in TURNS.findall(formatted)]


def read_learned(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """All text under the mask, read from the spans of its tokens."""
    parts, last = [], -1
    for a, b in zip(starts[mask], ends[mask], strict=True):
        if a > last:
            parts.append([a, b])
        parts[-1][1] = last = max(b, parts[-1][1])
    return "".join(unescape(formatted[a:b]) for a, b in parts)


def format_conversations(turns: DataFrame, tokenizer: str, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text, token ``ids`` with ``starts`` and ``ends``, and the loss ``mask``.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file.
    """
    parts = F.struct(F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(k) for k, c in (("role", role), ("text", text))))
    grouped = turns.groupBy(conv_id).agg(F.sort_array(F.collect_list(parts)).alias("turns")).select(conv_id, "turns.role", "turns.text")
    numbers = T.ArrayType(T.IntegerType())
    kind = T.StructType([T.StructField(conv_id, turns.schema[conv_id].dataType), T.StructField("formatted", T.StringType()),
                         *(T.StructField(c, numbers) for c in ("ids", "starts", "ends")), T.StructField("mask", T.ArrayType(T.BooleanType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_str(tokenizer)
        library.post_processor = processors.ByteLevel(trim_offsets=False)
        library.add_special_tokens([TURN, TEXT, END])
        for batch in batches:
            rows = [[] for _ in range(5)]
            for roles, texts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                formatted, spans = render(list(zip(roles, texts, strict=True)))
                encoded = library.encode(formatted, add_special_tokens=False)
                starts, ends = np.array(encoded.offsets, np.int32).reshape(-1, 2).T
                mask = np.zeros(len(starts), bool)
                for a, b in spans[[r == learn for r in roles]]:
                    mask[np.searchsorted(starts, a, "left"):np.searchsorted(starts, b, "left")] = True
                for values, value in zip(rows, (formatted, encoded.ids, starts, ends, mask), strict=True):
                    values.append(value)
            kinds = [pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, k) for v, k in zip(rows, kinds, strict=True))], names=kind.names)

    return grouped.mapInArrow(run, kind)


def digests(formatted: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Turns and learned text of each conversation, read back from the output of ``format_conversations``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends, mask in zip(*(batch.column(k) for k in range(1, 5)), strict=True):
                text = text.as_py()
                turns = read_turns(text)
                starts, ends, mask = (x.values.to_numpy(zero_copy_only=False) for x in (starts, ends, mask))
                learned = read_learned(text, starts, ends, mask)
                digest = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in turns), learned)]
                rows.append((len(turns), digest[0], len(learned), digest[1], len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows]) for k in range(5))], names=[conv_id, *names])

    kind = formatted.schema[conv_id].dataType.simpleString()
    return formatted.select(conv_id, "formatted", "starts", "ends", "mask").mapInArrow(
        run, f"{conv_id} {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
