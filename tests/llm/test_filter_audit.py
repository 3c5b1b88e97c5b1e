"""The audit's counts equal those of running the filters one after another, in every order."""

import re
from collections import Counter
from itertools import permutations

from lapsekit.llm import filter_audit, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, part string"
LABELS = "doc_id long, quality int, toxic int"


def failing(text):
    words = WORD.findall(text)
    return {k for k, bad in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text))}.items() if bad}


def brute_force(docs, labels):
    marks = {r[0]: r for r in labels}
    first = {}
    for doc, text, *_ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    parts = {}
    for doc, text, lang, *_ in docs:
        fails = failing(text or "") | ({"E"} if first[text or ""] < doc else set())
        parts.setdefault(lang or "", []).append((fails, *(marks.get(doc, (0, 0, 0))[1:])))
    rows = {}
    for part, members in parts.items():
        removed_ever = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                late = sum(name in m[0] for m in members) - len(gone)
                left = [m for m in left if name not in m[0]]
                removed_ever[name] += len(gone)
                rows[part, order, step] = [len(left), len(gone), late, sum(m[0] == {name} for m in members),
                                           sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed_ever[order[step - 1]])
    return rows


def check(found, docs, labels):
    got = [(tuple(r[:3]), list(r[3:])) for r in found.collect()]
    assert dict(got) == brute_force(docs, labels) and len(got) == len(dict(got))


def test_made_up_documents(spark):
    plain = " ".join(f"word{k}" for k in range(120))
    texts = [None, "", " \t\n", plain, plain, plain + " #", "same " * 150, "SHOUT " * 150, "A b", "a $ b", "a\x0bb\x1cc", plain.upper(),
             "é" * 50_000 + " end", plain + " A", "same " * 150, "# " + "X y " * 80]
    docs = [(k * 7 % 37, t, lang, "x") for lang, far in (("en", 0), (None, 100), ("", 200), ("de", 300))
            for k, t in ((far + i, t) for i, t in enumerate(texts)) if far or t]
    docs = [(i, *d[1:]) for i, d in enumerate(sorted(docs, key=lambda d: d[0]))]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 80, 2)] + [(1, None, 1), (3, 1, None), (999, 1, 1)]
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    check(filter_audit.audit(frame, spark.createDataFrame(labels, LABELS), filter_audit.quality_checks()), docs, labels)


def test_repeated_rows_and_labels_count_once(spark):
    docs = spark.createDataFrame([(1, "a b", "en", None)] * 3 + [(None, "c", "en", None)], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 1, 1)], LABELS)
    rows = filter_audit.audit(docs, labels, filter_audit.quality_checks()).where("filter_order = 'EABCD'").collect()
    assert {r["step"]: (r["removed"], r["kept"], r["good_lost"]) for r in rows}[1] == (2, 2, 2)


def test_no_documents(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.audit(docs, labels, filter_audit.quality_checks()).count() == 0


def test_fields_hold_more_than_any_corpus():
    packed = filter_audit.PackedSteps(5)
    assert (packed.unpack(packed.removed[31] * (1 << 62)) == [1 << 62, 0, 0, 0, 0]).all()


def test_job_over_the_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = [tuple(r) for r in jobs.documents(spark, folder).select("doc_id", "text", "lang").collect()]
        labels = [tuple(r) for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
        check(jobs.filter_interactions(spark, folder), docs, labels)
