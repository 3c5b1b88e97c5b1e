"""Score texts with a class-based word model.

Every training word belongs to one class. A word's probability is that of its
class after the class before, times its share of its class's words:

1. texts are packed into blocks: one row holds the distinct words of some texts
   and, per text, the places of its words, so later steps never move a word twice;
2. for a start, the ``head_words`` most frequent words are clustered by exchange:
   each in turn moves to the class that most raises the likelihood of all pairs of
   neighbouring head words. All other words are dealt to classes by their hash;
3. then rounds run over every training word. Blocks count the classes of its
   neighbours, the counts are summed over all blocks, and the word moves to the
   class that its neighbours favour most. Rounds end when the likelihood of all
   pairs of neighbouring words no longer rises by ``LEAST_GAIN``;
4. every text is scored with the class pairs of the best round.

After each class, the share of words that the corpus has only once is kept for
unseen words and spread over as many of them as there are known ones. An unseen
word leaves the class before it in force.

* A null or empty text has one token, the end mark.
* With no training texts every token is unseen.
* Repeated rows count and are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.llm.batches import stored_in_buckets
from lapsekit.llm.packing import pack, unpack
from lapsekit.llm.words import WHITE_SPACE, hash_words, slices

END = np.uint64(1)  # closes every text and precedes the first word
BLOCK_WORDS = 2_000_000
GROUP_WORDS = 400_000  # words that blocks send to one group of words
LEAST_GAIN = 0.002  # of log likelihood per training token, for another round
MESSAGE = "group long, block long, sizes array<long>, data array<binary>"


def _blocks(docs: DataFrame, doc_id: str, text: str, train: Column) -> DataFrame:
    """Blocks of texts: ids, training flags, lengths, places of words; distinct words and their training counts."""
    kind = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(docs.schema[doc_id].dataType)),
        T.StructField("train", T.ArrayType(T.BooleanType())), T.StructField("n", T.LongType()),
        T.StructField("lengths", T.BinaryType()), T.StructField("places", T.BinaryType()),
        T.StructField("words", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, flags, lengths, tokens = [], [], [], []

        def row() -> pa.RecordBatch:
            owners, length, flat = pa.concat_arrays(ids), np.concatenate(lengths), np.concatenate(tokens)
            trained = pa.concat_arrays(flags)
            words, places = np.unique(flat, return_inverse=True)
            # Frequent words get small numbers, which pack well.
            order = np.argsort(-np.bincount(places), kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            words, places = words[order], rank[places]
            counts = np.bincount(places[np.repeat(trained.to_numpy(zero_copy_only=False), length)], minlength=len(words))
            one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
            return pa.RecordBatch.from_arrays([
                pa.array([number]), one(owners), one(trained), pa.array([len(flat)]), pa.array([pack(length)]),
                pa.array([pack(places)]), one(pa.array(words.view(np.int64))), one(pa.array(counts))], names=kind.names)

        for batch in batches:
            for first, data, offsets in slices(pc.fill_null(batch.column(1), "")):
                words, bounds = hash_words(data, offsets, WHITE_SPACE)
                tokens.append(np.insert(words, bounds[1:], END))
                lengths.append(np.diff(bounds) + 1)
                ids.append(batch.column(0).slice(first, len(offsets) - 1))
                flags.append(batch.column(2).slice(first, len(offsets) - 1))
                if sum(map(len, tokens)) >= BLOCK_WORDS:
                    yield row()
                    ids, flags, lengths, tokens, number = [], [], [], [], number + 1
        if ids:
            yield row()

    return docs.select(doc_id, text, F.coalesce(train, F.lit(False)).alias("train")).mapInArrow(run, kind)


class Block:
    """One row of a block table, unpacked."""

    def __init__(self, batch: pa.RecordBatch, k: int):
        at = {name: batch.column(i)[k] for i, name in enumerate(batch.schema.names)}
        self.number = at["block"].as_py()
        self.docs = at["docs"].values
        self.train_docs = at["train"].values.to_numpy(zero_copy_only=False)
        self.lengths = unpack(at["lengths"].as_py(), len(self.docs)).astype(np.int64)
        self.places = unpack(at["places"].as_py(), at["n"].as_py())
        self.train = np.repeat(self.train_docs, self.lengths)
        self.words = at["words"].values.to_numpy().view(np.uint64)
        self.counts = at["counts"].values.to_numpy()
        self.answers = {name: at[name].as_py() for name in ("numbers", "classes") if name in at}
        self.by_group = cache(self._by_group)

    def _by_group(self, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' order by group and hash, the groups they are in, and where each begins (one more entry)."""
        group = (self.words % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((self.words, group))
        used, starts = np.unique(group[order], return_index=True)
        return order, used, np.append(starts, len(order))

    def answer(self, name: str, part: int, groups: int) -> np.ndarray:
        """What the groups answered for each word."""
        out = np.empty(len(self.words), np.int64)
        out[self.by_group(groups)[0]] = np.concatenate([unpack(x["data"][part], x["sizes"][part]) for x in self.answers[name]])
        return out


def _messages(rows: list[tuple[int, int, list[np.ndarray]]]) -> pa.RecordBatch:
    """Rows of (group, block, integer arrays) in packed form."""
    return pa.RecordBatch.from_arrays([
        pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
        pa.array([[len(x) for x in r[2]] for r in rows], pa.list_(pa.int64())),
        pa.array([[pack(x) for x in r[2]] for r in rows], pa.list_(pa.binary()))], names=["group", "block", "sizes", "data"])


def _ask_groups(blocks: DataFrame, ask, answer, name: str) -> DataFrame:
    """Ask all blocks about their words, by group of words, and bring the answers back: (block, ``name``).

    ``ask(block)`` lists (group, arrays). ``answer`` gets the arrays of all blocks
    that have words of a group and returns arrays for each of these blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                block = Block(batch, k)
                yield _messages([(group, block.number, arrays) for group, arrays in ask(block)])

    def reply(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        asked = [[unpack(d, n) for d, n in zip(r["data"], r["sizes"], strict=True)] for r in rows]
        return pa.Table.from_batches([_messages([(r["group"], r["block"], x) for r, x in zip(rows, answer(asked), strict=True)])])

    answers = blocks.mapInArrow(run, MESSAGE).groupBy("group").applyInArrow(reply, MESSAGE)
    listed = F.sort_array(F.collect_list(F.struct("group", "sizes", "data")))
    return stored_in_buckets(answers.groupBy("block").agg(listed.alias(name)), f"word_{name}", "block")


def _each_block(blocks: DataFrame, work, kind: str) -> DataFrame:
    """Apply ``work(block) -> dict of arrays`` to every block."""
    names = [x.split()[0] for x in kind.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in work(Block(batch, k))], names=names)

    return blocks.mapInArrow(run, kind)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, n_classes: int, rounds: int = 10) -> np.ndarray:
    """Cluster words by exchange; ``pairs[a, b]`` counts b after a, frequent words first.

    The likelihood of a clustering is the sum of n log n over class pairs, less
    that over first and over second classes. Stops when no word moves.
    """
    size = len(pairs)
    own = np.arange(size) % n_classes
    member = np.eye(n_classes)[own]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for w in range(size):
            old, itself = own[w], pairs[w, w]
            into = np.bincount(own, weights=pairs[:, w], minlength=n_classes)
            out = np.bincount(own, weights=pairs[w], minlength=n_classes)
            into[old] -= itself
            out[old] -= itself
            table[:, old] -= into
            table[old, :] -= out
            table[old, old] -= itself
            now, kinds = _xlogx(table), np.arange(n_classes)
            columns, rows = _xlogx(table + into[:, None]) - now, _xlogx(table + out[None, :]) - now
            both = _xlogx(table[kinds, kinds] + into + out + itself) - now[kinds, kinds]
            gain = columns.sum(0) - columns[kinds, kinds] + rows.sum(1) - rows[kinds, kinds] + both
            first, second = table.sum(1), table.sum(0)
            gain -= _xlogx(first + out.sum() + itself) - _xlogx(first) + _xlogx(second + into.sum() + itself) - _xlogx(second)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            own[w] = new
            moved += new != old
            table[:, new] += into
            table[new, :] += out
            table[new, new] += itself
        if not moved:
            break
    return own


@dataclass(frozen=True)
class Head:
    """The words clustered first, in order of their hashes, and their classes."""

    words: np.ndarray
    classes: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the head words, or -1."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)


def _count(codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes below ``limit`` that occur, and how often."""
    times = np.bincount(codes, minlength=limit)
    found = np.flatnonzero(times)
    return found, times[found]


def _before(values: np.ndarray, first) -> np.ndarray:
    return np.append(first, values[:-1]).astype(values.dtype)


def _attraction(table: np.ndarray) -> np.ndarray:
    """How much more often than by chance one class follows another, as a logarithm."""
    table = table + 0.5
    return np.log(table * table.sum() / table.sum(1, keepdims=True) / table.sum(0, keepdims=True))


def _number_words(blocks: DataFrame, groups: int) -> DataFrame:
    """Per word of a block: its number in its group, its training count, and 1 in one of the blocks that have it."""
    def ask(block: Block):
        order, used, starts = block.by_group(groups)
        words, counts = block.words[order], block.counts[order]
        return [(g, [words[a:b].view(np.int32), counts[a:b]]) for g, a, b in zip(used, starts, starts[1:])]

    def answer(asked):
        words = np.concatenate([x[0].view(np.uint64) for x in asked])
        _, first, number = np.unique(words, return_index=True, return_inverse=True)
        counts = np.bincount(number, weights=np.concatenate([x[1] for x in asked])).astype(np.int64)
        once = np.zeros(len(words), np.int64)
        once[first] = 1
        ends = np.cumsum([len(x[1]) for x in asked])[:-1]
        # Numbers rise within a block, so their steps pack well.
        return [[np.diff(n, prepend=0), counts[n], o] for n, o in zip(np.split(number, ends), np.split(once, ends), strict=True)]

    return _ask_groups(blocks, ask, answer, "numbers")


def _cluster_head(known: DataFrame, groups: int, head_words: int, n_classes: int) -> Head:
    def frequent(block: Block):
        count = block.answer("numbers", 1, groups)
        top = np.lexsort((block.words.view(np.int64), -count))[:head_words]
        top = top[count[top] > 0]
        return block.words[top].view(np.int64), count[top]

    top = _each_block(known, frequent, "word long, c long").distinct().orderBy(F.desc("c"), "word").limit(head_words).toArrow()
    ranked = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(ranked)
    size, plain = len(ranked), Head(ranked[order], np.zeros(0))
    end = plain.find(np.array([END]))[0]
    shared = known.sparkSession.sparkContext.broadcast(plain)

    def pairs(block: Block):
        here = shared.value.find(block.words)[block.places]
        before = _before(here, end)
        ok = block.train & (here >= 0) & (before >= 0)
        return _count(before[ok] * size + here[ok], size * size)

    found = _each_block(known, pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(found.column("pair").to_numpy(), weights=found.column("n").to_numpy(), minlength=size * size).reshape(size, size)
    by_rank = np.argsort(order)
    return Head(plain.words, exchange(counts[np.ix_(by_rank, by_rank)], n_classes)[order])


def _move_words(known: DataFrame, classes_of, attraction: np.ndarray, groups: int) -> DataFrame:
    """Put every word in the class that its neighbours favour; ``classes_of(block)`` gives the present ones."""
    n = len(attraction)

    def ask(block: Block):
        kind = classes_of(block)
        order, used, starts = block.by_group(groups)
        # Short integers sort faster and take half the memory.
        short = np.int32 if 2 * n * len(order) < 1 << 31 else np.int64
        rank, kind = np.argsort(order).astype(short), kind.astype(short)
        end = int(np.flatnonzero(block.words == END)[0])
        first, second = _before(block.places, end)[block.train], block.places[block.train]
        left, right = kind[first], kind[second]
        near, times = np.unique(np.concatenate([rank[second] * 2 * n + left, rank[first] * 2 * n + n + right]), return_counts=True)
        each = np.bincount(near // (2 * n), minlength=len(order))
        cuts = np.append(0, np.cumsum(each))[starts]
        step = block.answer("numbers", 0, groups)[order]
        return [(g, [step[a:b], each[a:b], near[c:d] % (2 * n), times[c:d]])
                for g, a, b, c, d in zip(used, starts, starts[1:], cuts, cuts[1:])]

    def answer(asked):
        numbers = [np.cumsum(x[0]) for x in asked]
        word = np.concatenate([np.repeat(m, x[1]) for m, x in zip(numbers, asked, strict=True)])
        near, times = (np.concatenate([x[i] for x in asked]) for i in (2, 3))
        order = np.argsort(word, kind="stable")
        word, near, times = word[order], near[order], times[order]
        best = np.zeros(max(int(m[-1]) for m in numbers) + 1, np.int64)
        pull = np.concatenate([attraction, attraction.T])
        for low in range(0, len(best), 20_000):
            some = slice(*np.searchsorted(word, [low, low + 20_000]))
            size = min(20_000, len(best) - low)
            counts = np.bincount((word[some] - low) * 2 * n + near[some], weights=times[some], minlength=size * 2 * n).reshape(size, 2 * n)
            best[low:low + size] = (counts @ pull).argmax(1)
        return [[best[m]] for m in numbers]

    return _ask_groups(known, ask, answer, "classes")


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text",
                head_words: int = 1000, n_classes: int = 64) -> DataFrame:
    """Learn from the rows where ``train`` holds and score all rows.

    Returns one row per document: ``doc_id, train, n_tokens, n_known,
    train_tokens, base_score, score``. The scores are log10 probabilities of the
    whole text, the base score that of single words with add-one counts.
    """
    spark = docs.sparkSession
    blocks = stored_in_buckets(_blocks(docs, doc_id, text, train), "text_blocks", "block")
    listed = blocks.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), listed // GROUP_WORDS)
    known = blocks.join(_number_words(blocks, groups), "block")

    def sizes(block: Block):
        return [block.counts.sum()], [(block.answer("numbers", 2, groups) * (block.answer("numbers", 1, groups) > 0)).sum()]

    total, distinct = _each_block(known, sizes, "c long, words long").agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("c", "words"))).first()

    def classes_of(block: Block) -> np.ndarray:
        if "classes" in block.answers:
            return block.answer("classes", 0, groups)
        at = shared.value.find(block.words)
        return np.where(at >= 0, shared.value.classes[at], (block.words % np.uint64(n_classes)).astype(np.int64))

    def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count, class and preceding class of every token."""
        count = block.answer("numbers", 1, groups)
        kind = classes_of(block) if total else np.zeros_like(count)
        end = kind[block.words == END][0]
        count, kind = count[block.places], kind[block.places]
        last = np.maximum.accumulate(np.where(count > 0, np.arange(len(count)), -1))
        return count, kind, _before(np.where(last >= 0, kind[last], end), end)

    def transitions(block: Block):
        count, kind, before = tokens(block)
        single = (count == 1).astype(np.int64)
        return _count(((before * n_classes + kind) * 2 + single)[block.train], 2 * n_classes * n_classes)

    follow, once = np.zeros((n_classes, n_classes)), np.zeros(n_classes)
    if total:
        shared = spark.sparkContext.broadcast(_cluster_head(known, groups, head_words, n_classes))
        best, classed = -np.inf, known
        while True:
            table, single = np.zeros((n_classes, n_classes)), np.zeros(n_classes)
            for code, n in _each_block(classed, transitions, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
                table[code // 2 // n_classes, code // 2 % n_classes] += n
                single[code // 2 // n_classes] += n * (code % 2)
            likelihood = _xlogx(table).sum() - _xlogx(table.sum(0)).sum() - _xlogx(table.sum(1)).sum()
            gain = likelihood - best
            if gain > 0:
                best, words, follow, once = likelihood, classed, table, single
            if gain < LEAST_GAIN * total:
                break
            classed = known.join(_move_words(classed, classes_of, _attraction(table), groups), "block")
        known = words
    unseen = (once + 1) / (follow.sum(1) + 2)
    step = (follow + 0.5) / (follow + 0.5).sum(1, keepdims=True) * (1 - unseen[:, None]) / np.maximum(follow.sum(0), 1)
    log_step, log_unseen = np.log10(step), np.log10(unseen / (distinct + 1))

    def score(block: Block):
        count, kind, before = tokens(block)
        value = np.where(count > 0, log_step[before, kind] + np.log10(np.maximum(count, 1)), log_unseen[before])
        base = np.log10(count + 1) - np.log10(total + distinct + 1)
        starts = np.cumsum(block.lengths) - block.lengths
        return (block.docs, block.train_docs, block.lengths, np.add.reduceat((count > 0).astype(np.int64), starts),
                np.add.reduceat(base, starts), np.add.reduceat(value, starts))

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    scored = _each_block(known, score, f"{doc_id} {kind}, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(doc_id, "train", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
