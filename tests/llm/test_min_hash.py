"""Families equal those of comparing all pairs; signatures agree as often as sets do."""

import random

import numpy as np
import pytest

from lapsekit.llm import jobs, min_hash, verified_links
from lapsekit.llm.words import mix
from tests.llm.test_prefix_join import brute_force


def made_up_documents():
    """Families of edited copies, some of which link only through others, and odd rows."""
    pick = random.Random(5)
    docs = [(1000, None), (1001, ""), (1002, " \t"), (1003, "one two"), (1004, "ONE two"), (1005, "two one"), (1006, "w " * 9000)]
    common = [f"c{i}" for i in range(30)]
    for family in range(6):
        base = [f"w{pick.randrange(400)}" for _ in range(60)] + (common if family % 2 else [])
        for copy in range(60):
            words = list(base)
            for _ in range(pick.randrange(5)):
                words[pick.randrange(len(words))] = f"x{pick.randrange(1000)}"
            docs.append((family * 60 + copy, " ".join(words[pick.randrange(3):])))
    pick.shuffle(docs)
    return docs


def check(rows, docs, size, percent):
    assert len(rows) == len(docs)
    assert {r[0]: (r[1], r[2]) for r in rows} == brute_force(docs, size, percent)
    assert all(r[3] == (r[0] == r[2]) for r in rows)


@pytest.mark.parametrize("block", [7, 500])
def test_families_of_edited_copies(spark, monkeypatch, block):
    monkeypatch.setattr(verified_links, "BLOCK_DOCS", block)
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, n string").repartition(4)
    for size, percent in ((4, 80), (5, 85)):
        check(min_hash.near_copies(frame, size=size, percent=percent).collect(), docs, size, percent)


def test_repeated_ids_lose_no_link(spark):
    words = [f"w{k}" for k in range(40)]
    docs = [(1, " ".join(words)), (1, "another text with the same id"), (2, " ".join(words[1:])), (2, " ".join(words[1:])), (3, "Another text with the same ID")]
    found = min_hash.near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r[0], r[2]) for r in found) == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 1)]


def test_empty_table_and_low_similarity(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert min_hash.near_copies(empty).count() == 0
    with pytest.raises(ValueError):
        min_hash.near_copies(empty, percent=70)


@pytest.mark.parametrize("size", [2, 20, 300, 3000])
def test_slots_agree_as_often_as_sets_do(size):
    rng = np.random.default_rng(size)
    share, errors = size // 2, []
    for _ in range(150):
        both, a, b = (mix(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in (share, size - share, size - share))
        slots = min_hash.signatures(np.concatenate([both, a, both, b]), np.array([0, size, 2 * size]))
        errors.append((slots[0] == slots[1]).mean() - share / (2 * size - share))
    # Independent hashes would have this spread around the true similarity of a third.
    independent = (2 / 9 / min_hash.SLOTS) ** 0.5
    assert abs(np.mean(errors)) < 4 * independent / len(errors) ** 0.5
    assert np.std(errors) < independent * (0.8 if size < min_hash.SLOTS else 1.15)


def test_job_over_the_tables(spark, odd, sf001):
    for folder in (odd, sf001):
        docs = [(r["doc_id"], r["text"]) for r in jobs.documents(spark, folder).collect()]
        check(jobs.kept_documents(spark, folder).collect(), docs, 4, 80)
