"""Prepare a corpus for training: drop what no language claims, near copies and benchmark text, then tokenize.

Each stage takes ``(spark, docs, data_dir)``; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm import decontamination, jobs, ppm_language, prefix_join, word_bpe
from lapsekit.llm.batches import free_name, split_by_keys, stored
from lapsekit.sources.tables import table_path


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters, or torn between languages, go."""
    name = free_name(docs, "language")
    found = ppm_language.identify(docs, ppm_language.learn(docs), name)
    return found.where((F.col(name)["lang"] != ppm_language.UNKNOWN) & (F.col(name)["score"] >= 0.5)).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each family that shares four fifths of its five-word shingles: the first in the table.

    Documents are told apart by row and not by id, so of repeated rows one stays
    as well. Texts without words have no copies, and all stay.
    """
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    copies = stored(prefix_join.link_similar(numbered, doc_id=row).where(F.col("component_id") != F.col(row)).select(row), "near-copies")
    suspects, others = split_by_keys(numbered, copies, row)
    return others.union(suspects.join(copies, row, "left_anti").select(numbered.columns)).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty repeats a benchmark passage."""
    name = free_name(docs, "passages")
    found = decontamination.find_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")), name)
    return found.where(~decontamination.is_contaminated(F.col(name))).drop(name)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return word_bpe.encode(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER).decode(), decoded=True)


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
