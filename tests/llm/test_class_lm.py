"""The class-based word model: counts by brute force, proper probabilities and held-out likelihood."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsekit.llm import class_lm, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def expect(rows):
    """Token counts and base scores of (id, text, train) rows."""
    counts = Counter(t for _, text, train in rows if train for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for key, text, _ in rows:
        own = tokens(text)
        yield key, len(own), sum(counts[t] > 0 for t in own), total, sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)


def check(got, rows):
    got = sorted(got, key=lambda r: (r["doc_id"], r["n_tokens"]))
    for r, (key, n, known, total, base) in zip(got, sorted(expect(rows), key=lambda x: x[:2]), strict=True):
        assert (r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (key, n, known, total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0


def test_small_rows(spark):
    rows = [(1, "A b c a", True), (2, None, True), (3, "", False), (4, "new words b", False), (5, "a\x0bb\x0cc", True),
            (5, "a\x0bb\x0cc", True), (6, "long " * 50000, False), (7, "a\xa0b é", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, words boolean").repartition(3)
    check(class_lm.score_texts(frame, F.col("words")).collect(), rows)
    untrained = class_lm.score_texts(frame, F.lit(False)).collect()
    check(untrained, [(k, t, False) for k, t, _ in rows])
    assert class_lm.score_texts(frame.limit(0), F.col("words")).count() == 0


def test_exchange_finds_alternating_words():
    # Words 0, 2 and 4 are always followed by one of 1, 3 and 5, and the other way round.
    pairs = np.array([[0 if a % 2 == b % 2 else 10 + a + b for b in range(6)] for a in range(6)], float)
    own = class_lm.exchange(pairs, 2)
    assert len({*own[::2]}) == 1 and len({*own[1::2]}) == 1 and own[0] != own[1]


def test_probabilities_of_one_word_sum_to_one_at_most(spark):
    train = [(i, t, True) for i, t in enumerate(["a b a c", "b c a", "c c b a", "a"])]
    words = [(100 + k, w, False) for k, w in enumerate(["a", "b", "c", ""])]
    got = class_lm.score_texts(spark.createDataFrame(train + words, "doc_id long, text string, t boolean"), F.col("t"), n_classes=2).collect()
    assert sum(10 ** r["score"] for r in got if r["doc_id"] >= 100) < 1


def alternating(texts, seed=0):
    """Made-up texts in which a word of one kind follows one of the other; either kind may come first or last."""
    draw = np.random.default_rng(seed)
    return [(i, " ".join(f"{'ab'[(k + i) % 2]}{draw.integers(40)}" for k in range(20 + i // 2 % 2)), i % 5 > 0) for i in range(texts)]


def test_words_outside_the_start_are_clustered(spark):
    frame = spark.createDataFrame(alternating(1000), "doc_id long, text string, t boolean")
    got = class_lm.score_texts(frame, F.col("t"), head_words=2, n_classes=8).where("not train").collect()
    # Knowing the kind of the next word halves the choice.
    gain = sum(r["score"] - r["base_score"] for r in got) / sum(r["n_tokens"] for r in got)
    assert gain > 0.8 * math.log10(2)


def test_scores_do_not_depend_on_how_rows_are_dealt(spark):
    frame = spark.createDataFrame(alternating(300, 1), "doc_id long, text string, t boolean")
    one, many = ({r["doc_id"]: r["score"] for r in class_lm.score_texts(frame.repartition(n), F.col("t"), head_words=20, n_classes=8).collect()}
                 for n in (1, 7))
    assert one == pytest.approx(many)


def test_better_than_single_words_on_held_out_texts(spark, sf001):
    rows = jobs.document_scores(spark, sf001).collect()
    texts = [(r["doc_id"], r["text"], None) for r in jobs.documents(spark, sf001).collect()]
    flags = {r["doc_id"]: not r["held_out"] for r in rows}
    check(rows, [(k, t, flags[k]) for k, t, _ in texts])
    own = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in own) > sum(r["base_score"] for r in own)
    print(sum(r["score"] for r in own) / sum(r["n_tokens"] for r in own), sum(r["base_score"] for r in own) / sum(r["n_tokens"] for r in own))
