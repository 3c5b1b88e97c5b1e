"""Near words, forms and roots equal those of trying every edit of every word."""

import random
import re
from collections import Counter

import pytest

from lapsekit.llm import spelling_variants

LETTERS = "abcé"


def edits(word, letters):
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in letters)
        if k < len(word):
            yield word[:k] + word[k + 1:]
            yield from (word[:k] + c + word[k + 1:] for c in letters)


def brute_force(counts):
    letters = set("".join(counts))
    near = {w: {e for e in edits(w, letters) if e in counts and e != w} for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("crowded", [False, True])
def test_every_edit(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(spelling_variants, "INDEX_WORDS", 150)
    monkeypatch.setattr(spelling_variants, "SHELF_WORDS", 400)
    monkeypatch.setattr(spelling_variants, "LOOKUPS", 100)
    pick = random.Random(3)
    words = {"".join(pick.choices(LETTERS, k=pick.randrange(5, 9))) for _ in range(900)} | {"aaaaa" + "b" * k for k in range(40)}
    words |= {"a" * 3000, "a" * 2999, "zzzzz", "日本語の本", "日本語の木"}
    counts = {w: pick.choice([3, 3, 4, 6, 9, 20, 50, 200]) for w in words}
    found = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()
    assert {tuple(r) for r in found} == brute_force(counts) and len(found) == len(counts)


def test_words_of_texts(spark):
    texts = [None, "", "Éclair éclair, ECLAIR x÷×yzab", "under_score under-score UNDER", "eclair word7words", "eclair"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 2)], "doc_id long, text string, word string")
    runs = spelling_variants.letter_runs(docs)
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts * 2]
    want = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 5)
    assert {r["run"]: r["count"] for r in runs.groupBy("run").count().collect()} == want
    counted = spelling_variants.count_words(runs.select(runs["run"].alias("word"))).collect()
    assert {r["word"]: r["n"] for r in counted} == {w: n for w, n in want.items() if n >= 3}


def test_no_words(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
