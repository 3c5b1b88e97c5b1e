"""Group spelling variants: words of a corpus that are one letter apart, led by the most frequent.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. They then share their first or their last half, so a search matches
one half exactly and allows the error only in the other. It runs on an FM-index
over words between delimiters: all words with a given ending are one interval of
suffix ranks, and each further letter narrows it. The index has two directions,
the second over the words read backwards, where beginnings are endings.

Words meet by the halves they share. A word of ``k`` letters looks for words of
``k`` or ``k + 1`` letters with the same half, in an index of the words of some
halves. Work grows with the number of words, not of pairs, and a half that
very many words share is split over several indexes.

* Repeated rows count each time; a null text has no words.
* Of near words with equal frequency, the first in code-point order leads.
* A word that no near word leads is its own root.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.batches import stored
from lapsekit.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHELF_WORDS = 20_000
INDEX_WORDS = 400_000
LOOKUPS = 5_000


def letter_runs(docs: DataFrame, text: str = "text", least: int = 5) -> DataFrame:
    """``docs`` with a row per run of at least ``least`` Latin letters, in column ``run``; A-Z become a-z."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"([A-Za-zÀ-ÿ]{{{least},}})"))
    return docs.withColumn("run", F.explode(runs))


def count_words(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Distinct values of column ``word`` with their frequency ``n``, without short and rare ones."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= least_count)


class WordIndex:
    """FM-index of sorted, distinct words in one text, with a delimiter before and after each.

    ``keys`` holds the letter before each suffix with the suffix's rank, sorted.
    A binary search there turns an interval of suffixes into that of the
    suffixes one letter longer.
    """

    def __init__(self, words: list[str]):
        points = np.frombuffer(("\0" + "".join(w + "\0" for w in words)).encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(points, return_inverse=True)
        self.words, self.length = len(words), len(text)
        before = text[self._suffixes(text) - 1]
        row = np.argsort(before, kind="stable")
        self.keys = before[row] * self.length + row

    def _suffixes(self, text: np.ndarray) -> np.ndarray:
        """Suffixes in order, found by doubling the compared length. Sorted words have sorted delimiters."""
        rank = text + self.words + 1
        rank[text == 0] = np.append(np.arange(1, self.words + 1), 0)
        step = 1
        while True:
            key = rank * (2 * self.length + 2)
            key[:-step] += rank[step:]
            order = np.argsort(key)
            new = np.append(0, np.cumsum(np.diff(key[order]) > 0))
            if new[-1] == self.length - 1:
                return order
            rank[order] = new
            step *= 2

    def longer(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that put ``letter`` before those from ``low`` to ``high``."""
        at = letter * self.length
        return np.searchsorted(self.keys, at + low), np.searchsorted(self.keys, at + high)

    def near(self, sought: list[str], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a sought word and an indexed one that has a letter replaced or added before the shared second half.

        ``known`` tells which sought words are in the index themselves.
        """
        points = np.frombuffer(("\0" + "\0".join(sought)).encode("utf-32-le"), np.uint32)
        text = np.searchsorted(self.letters, points)
        text[self.letters[np.minimum(text, len(self.letters) - 1)] != points] = len(self.letters)
        end = np.append(np.flatnonzero(points == 0)[1:], len(points)) - 1
        size = np.fromiter(map(len, sought), np.int64, len(sought))
        low, high = np.zeros(len(sought), np.int64), np.full(len(sought), self.words + 1)
        exact, others = np.arange(len(sought)), np.arange(1, len(self.letters))
        # Searches past their error: sought word, letters matched, interval.
        late, found = np.zeros((4, 0), np.int64), []
        for done in count():
            who, matched, a, b = late
            # The delimiter before a word follows its first letter, and ends the search.
            a, b = self.longer(text[end[who] - matched], a, b)
            whole, some = matched == size[who], a < b
            found.append(np.stack([who, a - 1])[:, whole & some])
            late = np.stack([who, matched + 1, a, b])[:, ~whole & some]
            branch = exact[size[exact] // 2 <= done]
            who, letter = np.repeat(branch, len(others)), np.tile(others, len(branch))
            a, b = self.longer(letter, low[who], high[who])
            own, some = text[end[who] - done], a < b
            added = np.stack([who, np.full(len(who), done), a, b])[:, some]
            replaced = np.stack([who, np.full(len(who), done + 1), a, b])[:, some & (own != 0) & (own != letter)]
            late = np.concatenate([late, added, replaced], axis=1)
            exact = exact[size[exact] > done]
            low[exact], high[exact] = self.longer(text[end[exact] - done], low[exact], high[exact])
            exact = exact[high[exact] - low[exact] > known[exact]]
            if not len(exact) and not late.shape[1]:
                return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each index; its own words come before those only looked up in it."""
    now, index, held = None, None, {}

    def look_up(words: dict[str, int], asks: set[str], back: bool, known: bool) -> Iterator[pa.RecordBatch]:
        names, step = [w for w in words if w in asks], -1 if back else 1
        for at in range(0, len(names), LOOKUPS):
            part = names[at:at + LOOKUPS]
            pairs = [(part[a], index[1][b]) for a, b in zip(*(x.tolist() for x in index[0].near(part, np.full(len(part), known))), strict=True)]
            rows = [(x[::step], y[::step], held[y]) for x, y in pairs]
            # Shorter words alone look for longer ones, so these are told as well.
            rows += [(y[::step], x[::step], words[x]) for x, y in pairs if len(x) < len(y)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])

    def finish() -> Iterator[pa.RecordBatch]:
        nonlocal index
        if held and index is None:
            names = sorted(held)
            index = WordIndex(names), names
            yield from look_up(held, asking, now[0], True)

    asking: set[str] = set()
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True))
        reads, counts, asks = (batch.column(k).to_pylist() for k in (4, 5, 6))
        cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            *group, guest = keys[a]
            if group != now:
                yield from finish()
                now, index, held, asking = group, None, {}, set()
            own = dict(zip(reads[a:b], counts[a:b], strict=True))
            wanted = {w for w, ask in zip(reads[a:b], asks[a:b], strict=True) if ask}
            if guest:
                yield from finish()
                if index:
                    yield from look_up(own, wanted, now[0], False)
            else:
                held.update(own)
                asking |= wanted
    yield from finish()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All near words of every word, as (word, near, near_n). ``vocabulary`` has distinct words and their ``n``."""
    shelves = vocabulary.count() // SHELF_WORDS + 1
    sides = F.array(*[F.struct(F.lit(back).alias("back"), (F.reverse("word") if back else F.col("word")).alias("read"), F.lit(less).alias("less"))
                      for back in (False, True) for less in (0, 1)])
    listed = vocabulary.select("n", F.inline(sides)).withColumn("k", F.length("read") - F.col("less"))
    listed = listed.withColumn("shelf", F.pmod(F.xxhash64("k", F.expr("right(read, k div 2)")), F.lit(shelves)))
    crowd = listed.groupBy("back", "shelf").agg(F.floor(F.count("read") / INDEX_WORDS).alias("last"))
    home = F.pmod(F.xxhash64("read"), F.col("last") + 1)
    dealt = listed.join(crowd, ["back", "shelf"]).withColumn("index", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    dealt = dealt.select("back", "shelf", "index", (home != F.col("index")).alias("guest"), "read", "n", (F.col("less") == 0).alias("asks"))
    return (dealt.repartition("back", "shelf", "index").sortWithinPartitions("back", "shelf", "index", "guest")
            .mapInArrow(_search, "word string, near string, near_n long"))


def follow(links: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that forms lead to. Each round doubles the steps taken."""
    checkpoint_dir(links.sparkSession)
    links, left = links.toDF("word", "root").checkpoint(), True
    while left:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        left = bool(links.where("moved").limit(1).count())
        links = links.drop("moved")
    return links


def group_variants(vocabulary: DataFrame, lead: int = 2) -> DataFrame:
    """Each word's number of near words, its form (the most frequent of them, if ``lead`` times as frequent) and its root.

    ``vocabulary`` has distinct words and their frequency ``n``.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    # Both searches may find a pair. Dealt by word once, pairs need no second shuffle.
    pairs = near_words(vocabulary).repartition("word").groupBy("word", "near").agg(F.max("near_n").alias("near_n"))
    best = pairs.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    leads = -F.col("best.n") >= lead * F.col("n")
    formed = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(leads, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = follow(formed.where("form IS NOT NULL").select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
