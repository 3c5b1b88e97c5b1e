"""Language identification against a per-byte computation, held-out accuracy and odd rows."""

import math
from collections import defaultdict

import pytest

from lapsekit.llm import jobs, ppm_language
from lapsekit.llm.ppm_language import KINDS, SPACE, SYMBOLS


def code_length(text, training, order=2):
    """Bits of a text, byte by byte, from dictionaries of counts."""
    seen = defaultdict(lambda: defaultdict(int))
    for t in training:
        s = [SPACE] * order + [int(SYMBOLS[b]) for b in t.encode()]
        for i in range(order, len(s)):
            for k in range(order + 1):
                seen[tuple(s[i - k:i])][s[i]] += 1

    def chance(context, symbol):
        shorter = (lambda x: chance(context[1:], x)) if context else (lambda x: 1 / KINDS)
        counts = seen.get(context)
        if not counts:
            return shorter(symbol)
        total = sum(counts.values()) + len(counts)
        if symbol in counts:
            return counts[symbol] / total
        return len(counts) / total * shorter(symbol) / sum(shorter(x) for x in range(KINDS) if x not in counts)

    s = [SPACE] * order + [int(SYMBOLS[b]) for b in text.encode()]
    return -sum(math.log2(chance(tuple(s[i - order:i]), s[i])) for i in range(order, len(s)))


def test_bits_equal_a_plain_computation(spark):
    training = {"aa": ["the cat sat", "on the mat 12"], "bb": ["le chat été", "sûr"]}
    rows = [(t, lang) for lang, texts in training.items() for t in texts] + [(None, "aa"), ("nothing", None)]
    model = ppm_language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb"]
    text = "thé cat!"
    data = ppm_language.np.frombuffer(text.encode(), ppm_language.np.uint8)
    code = ppm_language._contexts(data, ppm_language.np.array([0, len(data)]), 2)
    for k, lang in enumerate(model.languages):
        assert float(model.bits[k][code].sum()) == pytest.approx(code_length(text, training[lang]), rel=1e-4)


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("hello there", "en"), ("bonjour monde", "fr")], "text string, lang string")
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "123 ... 456"), (4, "hello"), (4, "hello"), (5, "你好"), (6, "bonjour " * 100000)],
        "doc_id long, text string").withColumn("lang", ppm_language.F.lit("xx")).coalesce(1)
    out = ppm_language.identify(docs, ppm_language.learn(labelled), "found").collect()
    assert [r["found"]["lang"] for r in out][:5] == ["und", "und", "und", "en", "en"]
    assert out[5]["found"]["lang"] in ("en", "fr") and out[6]["found"]["lang"] == "fr"
    assert all(0 <= r["found"]["score"] <= 1 and r["lang"] == "xx" for r in out)
    empty = ppm_language.learn(labelled.limit(0))
    assert {r["found"]["lang"] for r in ppm_language.identify(docs, empty, "found").collect()} == {"und"}


def test_held_out_accuracy(spark, sf001):
    labels = {r["doc_id"]: r["lang"] for r in jobs.documents(spark, sf001).collect()}
    rows = [r for r in jobs.document_languages(spark, sf001).collect() if r["held_out"]]
    right = sum(labels[r["doc_id"]] == r["lang_pred"] for r in rows)
    assert len(rows) > 100 and right >= 0.97 * len(rows)
