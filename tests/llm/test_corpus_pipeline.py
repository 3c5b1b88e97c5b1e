"""Each stage drops what it is meant to drop, keeps the rest, and passes all columns on."""

import random

import pytest

import corpus_pipeline
from lapsekit.llm import jobs

KIND = "doc_id long, text string, lang string, language string, row long, passages string"
ENGLISH = "the house that we saw when they were there with the other people from this town".split()
GERMAN = "das haus ist nicht mehr dort und die leute aus der stadt haben auch keine zeit für uns".split()


def sentence(words: list[str], seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice(["", "", f" {pick.choice(words)}er"]) for _ in range(n))


@pytest.fixture
def corpus(spark, tmp_path):
    """Invented documents with odd rows, and a benchmark of one item that document 50 repeats."""
    item = sentence(ENGLISH, 999, 15)
    texts = {k: (sentence(GERMAN if k % 2 else ENGLISH, k), "de" if k % 2 else "en") for k in range(40)}
    texts[50] = (sentence(ENGLISH, 50, 20) + " " + item, "en")
    texts[60] = (texts[4][0] + " the end", None)  # nearly a copy
    texts |= {70: (None, "en"), 71: ("", None), 72: ("12 34 !?", "de"), 73: (sentence(ENGLISH, 73, 60_000), None)}
    rows = [(k, text, lang, "x", 0, None) for k, (text, lang) in texts.items()]
    rows += [rows[6]] * 3 + [(7, sentence(GERMAN, 700), "de", "y", 1, "z")]  # repeated rows, and an id with two texts
    spark.createDataFrame([("b1", item), (None, None), ("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(rows, KIND).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def ids(df) -> list[int]:
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_stages_drop_their_rows_only(spark, corpus):
    docs = jobs.documents(spark, corpus)
    before = ids(docs)
    kept = corpus_pipeline.keep_languages(spark, docs, corpus)
    assert kept.columns == docs.columns and ids(kept) == [k for k in before if k not in (70, 71, 72)]

    single = corpus_pipeline.drop_near_copies(spark, docs, corpus)
    left = ids(single)
    assert single.columns == docs.columns and left.count(6) == 1 and left.count(7) == 2
    assert len({4, 60} & set(left)) == 1 and set(before) - set(left) < {4, 60}

    clean = corpus_pipeline.drop_benchmark_text(spark, docs, corpus)
    assert clean.columns == docs.columns and ids(clean) == [k for k in before if k != 50]


def test_whole_run(spark, corpus):
    done = corpus_pipeline.run(spark, corpus)
    left = ids(done)
    assert not {50, 70, 71, 72} & set(left) and left.count(6) == 1 and len(left) == 42
    assert done.where("size(ids) = 0 or decoded = ''").count() == 0


def test_empty_table(spark, corpus):
    docs = jobs.documents(spark, corpus).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
