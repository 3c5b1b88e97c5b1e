"""Fingerprints agree as often as the generalised Jaccard similarity says."""

import math
from collections import Counter

from pyspark.sql import functions as F

from lapsekit.llm.weighted_fingerprints import fingerprints, likeness


def test_collision_rate_follows_similarity(spark):
    rows, true = [], {}
    for k in range(200):
        a = [f"w{k}_{i % 150}" for i in range(300)]
        b = a[:100 + k] + [f"v{k}_{i}" for i in range(200 - k)]
        ca, cb = ({w: 1 + math.log(n) for w, n in Counter(x).items()} for x in (a, b))
        pairs = [(ca.get(w, 0), cb.get(w, 0)) for w in {*a, *b}]
        true[k] = sum(map(min, pairs)) / sum(map(max, pairs))
        rows.append((k, " ".join(a), " ".join(b)))
    out = fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string"), "doc_id", {"a": "x", "b": "y"})
    got = {r["doc_id"]: r["s"] for r in out.select("doc_id", likeness(F.col("x"), F.col("y")).alias("s")).collect()}
    errors = [got[k] - true[k] for k in true]
    assert abs(sum(errors)) / len(errors) < 0.02 and max(map(abs, errors)) < 0.25


def test_odd_rows(spark):
    texts = [None, "", " \t", "one", "ONE", "one one", "long " * 100000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, word string").repartition(3)
    got = {r["doc_id"]: r["p"] for r in fingerprints(frame, "doc_id", {"word": "p"}).collect()}
    assert len(got) == 7 and got[0] == got[1] == got[2] == "----" * 128 and got[3] == got[4] != got[0]
    assert fingerprints(frame.limit(0), "doc_id", {"word": "p"}).count() == 0
