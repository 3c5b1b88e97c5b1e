"""Linked documents equal the components of a comparison of all pairs."""

import random
import re

import pytest

from lapsekit.llm import jobs, prefix_join, verified_links
from lapsekit.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def brute_force(docs, size, percent):
    sets, holders = {}, {}
    for key, text in docs:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        for s in sets[key]:
            holders.setdefault(s, []).append(key)
    shared = {}
    for keys in holders.values():
        for i, a in enumerate(keys):
            for b in keys[:i]:
                shared[a, b] = shared.get((a, b), 0) + 1
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    found = components(links, sets)
    return {k: (len(s), found[k]) for k, s in sets.items()}


@pytest.mark.parametrize("few", [1, 8])
def test_families_of_edited_copies(spark, monkeypatch, few):
    monkeypatch.setattr(prefix_join, "FEW_GROUPS", few)
    monkeypatch.setattr(verified_links, "BLOCK_DOCS", 20)
    pick = random.Random(5)
    docs = [(1000, None), (1001, ""), (1002, " \t"), (1003, "one two"), (1004, "ONE two"), (1005, "two one"), (1006, "w " * 9000)]
    common = [f"c{i}" for i in range(30)]
    for family in range(6):
        base = [f"w{pick.randrange(400)}" for _ in range(60)] + (common if family % 2 else [])
        for copy in range(40):
            words = list(base)
            for _ in range(pick.randrange(4)):
                words[pick.randrange(len(words))] = f"x{pick.randrange(1000)}"
            docs.append((family * 40 + copy, " ".join(words[pick.randrange(3):])))
    pick.shuffle(docs)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, n string").repartition(4)
    for size, percent in ((4, 85), (5, 80)):
        got = {r[0]: (r[1], r[2]) for r in prefix_join.link_similar(frame, size=size, percent=percent).collect()}
        assert got == brute_force(docs, size, percent)


@pytest.mark.parametrize("few", [1, 8])
def test_texts_cut_to_the_threshold(spark, monkeypatch, few):
    """Four fifths of a text link with the whole of it; one word less does not."""
    monkeypatch.setattr(prefix_join, "FEW_GROUPS", few)
    docs = []
    for k in range(1, 60):
        words = [f"t{k}n{n}" for n in range(5 * k + 4)]
        docs += [(10 * k + i, " ".join(words[:n])) for i, n in enumerate([5 * k + 4, 4 * k + 4, 4 * k + 3])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in prefix_join.link_similar(frame).collect()}
    assert got == brute_force(docs, 5, 80)


def test_empty_table(spark):
    assert prefix_join.link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, 99), (98, 100), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in components(links, {x for e in links for x in e}).items() if n != c}


def test_job_over_the_tables(spark, odd):
    docs = [(r["doc_id"], r["text"]) for r in jobs.documents(spark, odd).collect()]
    rows = jobs.similar_documents(spark, odd).collect()
    assert len(rows) == len(docs)
    assert {r[0]: (r[1], r[2]) for r in rows} == brute_force(docs, 4, 85)
