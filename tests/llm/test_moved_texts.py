"""Jobs on near copies shuffle the texts of candidates only, and splitting by keys loses no row."""

import os
import random

import pytest

import corpus_pipeline
from lapsekit.llm import batches, min_hash, prefix_join
from lapsekit.llm.components import connected_components
from tests.llm.test_prefix_join import components

JOBS = {
    "prefix join": lambda spark, docs: prefix_join.link_similar(docs),
    "signatures": lambda spark, docs: min_hash.near_copies(docs),
    "pipeline": lambda spark, docs: corpus_pipeline.drop_near_copies(spark, docs, ""),
}


def shuffled_bytes(spark) -> int:
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = [os.path.join(d, f) for top in manager.localDirs() for d, _, names in os.walk(top.getPath()) for f in names if f.startswith("shuffle_")]
    return sum(os.path.getsize(f) for f in files)


@pytest.mark.parametrize("job", JOBS)
def test_only_candidates_texts_are_shuffled(spark, tmp_path, job):
    # Made-up texts of 50 very long words, so that texts outweigh all that is derived from them.
    pick = random.Random(3)
    texts = [" ".join(f"{pick.getrandbits(800):0200x}" for _ in range(50)) for _ in range(1000)]
    rows = [(k, text) for k, text in enumerate([*texts, texts[0] + " end"])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as on tables too large to broadcast
    try:
        before = shuffled_bytes(spark)
        JOBS[job](spark, spark.read.parquet(f"{tmp_path}/docs")).write.parquet(f"{tmp_path}/out")
        assert shuffled_bytes(spark) - before < sum(map(len, texts)) / 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("marks", [64, 1 << 25])
def test_split_by_keys(spark, monkeypatch, marks):
    monkeypatch.setattr(batches, "KEY_MARKS", marks)
    rows = spark.range(-500, 500).union(spark.range(20)).selectExpr("id", "id AS word")
    suspects, others = ([r["id"] for r in part.collect()] for part in batches.split_by_keys(rows, spark.range(0, 500, 50), "id"))
    assert sorted(suspects + others) == sorted([*range(-500, 500), *range(20)])
    assert set(range(0, 500, 50)) <= set(suspects) and not set(suspects) & set(others) and others


def test_components_of_random_links(spark):
    pick = random.Random(1)
    links = [(pick.randrange(400), pick.randrange(400)) for _ in range(230)] * 2
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in components(links, {x for e in links for x in e}).items() if n != c}
