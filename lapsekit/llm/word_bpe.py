"""Encode and decode texts with a word-level byte-pair vocabulary through a table of distinct words.

Byte-pair merges never cross the words that the tokenizer's pre-tokenizer cuts,
so each distinct word of the corpus is encoded once:

1. documents are cut into words and packed into blocks: one row holds the
   distinct words of some documents and, per document, the places of its words;
2. the blocks' word lists are brought together by word, and each distinct word
   is encoded once;
3. the ids go back to their blocks, packed, and are put in place.

Decoding joins ids to vocabulary pieces. A vocabulary is small (its size is
checked), so that join is done inside each batch.

* A null or empty text has no ids and decodes to the empty string.
* Strings of special tokens inside a text become those tokens, as in the library.
* Rows are kept apart by position, so repeated documents and ids give repeated rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lapsekit.llm.batches import stored_in_buckets
from lapsekit.llm.packing import pack, stretch, unpack

# Latin-1 members of the character classes that split patterns use.
LATIN_CLASSES = {r"\p{L}": "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe", r"\s": "\t-\r \x85\xa0"}
MAX_VOCABULARY = 5_000_000
BLOCK_WORDS = 3_000_000
PACKED_WORDS = 100_000


@cache
def splitter_of(tokenizer: str) -> WordSplitter:
    """One per worker process: reading a vocabulary leaves much memory behind."""
    return WordSplitter(tokenizer)


@cache
def decoder_of(tokenizer: str) -> Decoder:
    return Decoder(tokenizer)


class WordSplitter:
    """Cut a text into the words that a tokenizer encodes one by one."""

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        spec = json.loads(tokenizer)
        steps = [(s["type"], s.get("pattern", {}).get("Regex")) for s in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if steps != [("NFC", None), ("Replace", r"\s+"), ("Lowercase", None)] or not split.get("invert"):
            raise ValueError("only lower-casing tokenizers with a pattern of words are supported")
        pattern = split["pattern"]["Regex"]
        for name, members in LATIN_CLASSES.items():
            pattern = pattern.replace(name, members)
        self.latin = re.compile(pattern)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def words(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            text = self.library.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return self.latin.findall(text.lower())


def _blocks(docs: DataFrame, doc_id: str, text: str, tokenizer: str) -> DataFrame:
    """One row per block: document ids, words per document, place of each word, distinct words."""
    kind = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(docs.schema[doc_id].dataType)),
        T.StructField("n", T.LongType()), T.StructField("lengths", T.BinaryType()),
        T.StructField("places", T.BinaryType()), T.StructField("words", T.ArrayType(T.StringType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = splitter_of(tokenizer)
        number = TaskContext.get().partitionId() << 12
        ids, lengths, places, seen = [], [], [], {}

        def row() -> pa.RecordBatch:
            flat = np.concatenate([np.zeros(0, np.int32), *places])
            values = [[number], [pa.concat_arrays(ids)], [len(flat)], [pack(np.array(lengths))], [pack(flat)], [list(seen)]]
            kinds = [pa.int64(), pa.list_(ids[0].type), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string())]
            values[1] = pa.ListArray.from_arrays([0, len(values[1][0])], values[1][0])
            return pa.RecordBatch.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=kind.names)

        total = 0
        for batch in batches:
            begin = 0
            for k, value in enumerate(batch.column(1)):
                words = splitter.words(value.as_py() or "")
                for w in words:
                    if w not in seen:
                        seen[w] = len(seen)
                places.append(np.fromiter(map(seen.__getitem__, words), np.int32, len(words)))
                lengths.append(len(words))
                total += len(words)
                if total >= BLOCK_WORDS:
                    ids.append(batch.column(0)[begin:k + 1])
                    yield row()
                    ids, lengths, places, seen, total, begin, number = [], [], [], {}, 0, k + 1, number + 1
                    pa.default_memory_pool().release_unused()
            if begin < len(batch):
                ids.append(batch.column(0)[begin:])
        if lengths:
            yield row()

    return docs.select(doc_id, text).mapInArrow(run, kind)


def _encode_words(listed: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each word of (word, spot) rows sorted by word once; pack the ids by the block they belong to."""
    kind = "block long, n long, n_ids long, places binary, lengths binary, ids binary"

    def encoded(words: list[pa.Array], spots: list[np.ndarray], library: Tokenizer) -> Iterator[pa.RecordBatch]:
        coded = pa.concat_arrays(words).dictionary_encode()
        parts = (coded.dictionary[k:k + 5000].to_pylist() for k in range(0, len(coded.dictionary), 5000))
        found = [e.ids for part in parts for e in library.encode_batch_fast(part, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int64, int(length.sum()))
        start = np.cumsum(length) - length
        spot, word = np.concatenate(spots), coded.indices.to_numpy()
        order = np.argsort(spot)
        spot, word = spot[order], word[order]
        for part in np.split(np.arange(len(spot)), np.flatnonzero(np.diff(spot >> 32)) + 1):
            own = word[part]
            ids = flat[stretch(start[own], length[own])]
            row = [int(spot[part[0]] >> 32), len(part), len(ids), pack(spot[part] & 0xFFFFFFFF), pack(length[own]), pack(ids)]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=[x.split()[0] for x in kind.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = splitter_of(tokenizer).library
        words, spots = [], []
        for batch in batches:
            words.append(batch.column(0))
            spots.append(batch.column(1).to_numpy())
            if sum(map(len, words)) >= PACKED_WORDS:
                yield from encoded(words, spots, library)
                words, spots = [], []
        if words:
            yield from encoded(words, spots, library)

    return listed.mapInArrow(run, kind)


class Placer:
    """Turn joined rows of blocks and encoded words into one list of ids per document."""

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        for batch in batches:
            for k in range(len(batch)):
                yield from self.block({name: batch.column(i)[k] for i, name in enumerate(batch.schema.names)})
                pa.default_memory_pool().release_unused()

    def block(self, at: dict[str, pa.Scalar]) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        owners = at["docs"].values
        ends = np.append(0, np.cumsum(unpack(at["lengths"].as_py(), len(owners)), dtype=np.int64))
        places = unpack(at["places"].as_py(), at["n"].as_py())
        parts = at["table"].as_py() or []
        length = np.zeros(sum(p["n"] for p in parts), np.int32)
        start, flat = np.zeros(len(length), np.int64), np.zeros(sum(p["n_ids"] for p in parts), np.int32)
        total = 0
        for p in parts:
            own, own_length = unpack(p["places"], p["n"]), unpack(p["lengths"], p["n"])
            length[own], start[own] = own_length, total + np.cumsum(own_length) - own_length
            flat[total:total + p["n_ids"]] = unpack(p["ids"], p["n_ids"])
            total += p["n_ids"]
        for a in range(0, len(owners), 1000):
            b = min(a + 1000, len(owners))
            own = places[ends[a]:ends[b]]
            where = np.append(0, np.cumsum(length[own]))[ends[a:b + 1] - ends[a]]
            yield owners[a:b], pa.ListArray.from_arrays(where.astype(np.int32), flat[stretch(start[own], length[own])])


class Decoder:
    """The text that lists of ids stand for: their pieces, joined by single spaces."""

    def __init__(self, tokenizer: str):
        if json.loads(tokenizer)["decoder"] is not None:
            raise ValueError("only tokenizers without a decoder are supported")
        library = Tokenizer.from_str(tokenizer)
        size = library.get_vocab_size()
        if size > MAX_VOCABULARY:
            raise ValueError(f"a vocabulary of {size} pieces is too large to hold in every task")
        self.pieces = pa.array([library.id_to_token(i) for i in range(size)], pa.string())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
        return pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), self.pieces.take(ids.flatten())), " ")


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Columns ``doc_id`` and ``ids``, one row per document; ``tokenizer`` is the content of a tokenizer's JSON file.

    With ``decoded``, a column of that name holds the text that the ids decode
    to, made in the same pass.
    """
    blocks = stored_in_buckets(_blocks(docs, doc_id, text, tokenizer), "word_blocks", "block")
    listed = blocks.select("block", F.posexplode("words").alias("place", "word")).select(
        "word", (F.shiftleft("block", 32) + F.col("place")).alias("spot"))
    encoded = _encode_words(listed.repartition("word").sortWithinPartitions("word"), tokenizer)
    tables = encoded.groupBy("block").agg(F.collect_list(F.struct("n", "n_ids", "places", "lengths", "ids")).alias("table"))
    kind = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if decoded:
        kind = kind.add("decoded", T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = decoder_of(tokenizer) if decoded else None
        for owners, ids in Placer()(batches):
            yield pa.RecordBatch.from_arrays([owners, ids, *([text_of(ids)] if decoded else [])], names=kind.names)

    return blocks.select("block", "docs", "n", "lengths", "places").join(tables, "block", "left").mapInArrow(run, kind)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", result: str = "decoded") -> DataFrame:
    """Add the text that a column of ids stands for."""
    at = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = decoder_of(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, text_of(batch.column(at))], names=[*batch.schema.names, result])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(result, T.StringType())]))
