"""Benchmark passages found by the join equal those of a search for every window."""

import hashlib
import re

from lapsekit.llm import decontamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def brute_force(docs, items, window=13):
    """Word count, hit words and item ids of each document, by trying every window everywhere."""
    windows = {}
    for name, text in items:
        words = WORD.findall(lower(text))
        n = min(window, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(name)
    sizes = {len(w) for w in windows}
    out = {}
    for key, text in docs:
        words = WORD.findall(lower(text))
        hit, names = set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    names |= found
        out[key] = (len(words), len(hit), sorted(str(x) for x in names if x is not None))
    return out


def test_small_rows(spark):
    # Made-up passages: overlapping, at the ends, split over two documents, short items and common words.
    passage = " ".join(f"w{i}" for i in range(30))
    docs = [
        (1, passage), (2, "X, " + passage.upper() + "! tail"), (3, "w1 w2 w3"), (4, None), (5, ""), (6, "the the the " * 50),
        (7, " ".join(f"w{i}" for i in range(12))), (8, "short item here short item"), (9, " ".join(f"w{i}" for i in range(12, 30)) + " short item"),
        (10, "Été d'été"), (10, passage + " " + passage),
    ]
    items = [("b", passage), ("a", passage), ("a", passage), (None, "short item"), ("t", "the " * 20), ("e", None), ("f", "..."), ("g", "d été")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, items int").coalesce(1)
    bench = spark.createDataFrame(items, "item_id string, text string")
    for limit in (5_000_000, 100):
        found = decontamination.find_passages(frame, bench, "found", max_index_words=limit)
        assert found.columns == ["doc_id", "text", "items", "found"]
        rows = found.select("doc_id", "text", "found", decontamination.hit_words(found["found"]).alias("hit")).collect()
        for r in rows:
            expected = brute_force([(0, r["text"])], items)[0]
            assert (r["found"]["n_words"], r["hit"], sorted(r["found"]["items"])) == expected, r["doc_id"]
        assert len(rows) == len(docs)
    assert decontamination.find_passages(frame.limit(0), bench.limit(0), "found").count() == 0


def test_job_over_the_tables(spark, odd):
    rows = jobs.benchmark_overlap(spark, odd).collect()
    docs = [(r["doc_id"], r["text"]) for r in jobs.documents(spark, odd).collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    expected = brute_force(docs, items)
    assert len(rows) == len(docs) and any(r["contaminated"] for r in rows)
    for r in rows:
        n, hit, names = expected[r["doc_id"]]
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert tuple(r)[1:] == (n, hit, len(names), digest, hit > 0 and 20 * hit >= n)
