"""Jobs of the text operators over a folder of parquet tables: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm import class_lm, decontamination, filter_audit, line_blocks, min_hash, ppm_language, prefix_join, token_counts, word_bpe
from lapsekit.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether that spoils it for training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = decontamination.find_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")), "found")
    at = F.col("found")
    return found.select(
        "doc_id", at["n_words"].alias("n_words"), decontamination.hit_words(at).alias("n_hit"),
        F.size(at["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(at["items"])), 256).alias("items_sha256"),
        decontamination.is_contaminated(at).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of each document in bytes and tokens, flagging those longer than a context of ``limit`` tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file(PIECE_TOKENIZER, tokenizer_dir), "found")
    n_tokens = F.col("found.n_tokens")
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to, to compare tokenized corpora."""
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir).decode()
    tokens = word_bpe.encode(documents(spark, data_dir), tokenizer, decoded=True)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def held_out(one_in: int, remainder: int) -> Column:
    """A stable part of the documents, by the checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % one_in == remainder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labels of four fifths of them."""
    docs = documents(spark, data_dir)
    model = ppm_language.learn(docs.where(~held_out(5, 0)))
    return ppm_language.identify(docs.select("doc_id", "text"), model, "found").select(
        "doc_id", held_out(5, 0).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a class-based word model of six sevenths of the corpus."""
    scored = class_lm.score_texts(documents(spark, data_dir), ~held_out(7, 2))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of documents that share most of their four-word passages."""
    return prefix_join.link_similar(documents(spark, data_dir), size=4, percent=85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page, without menus, adverts and other page furniture."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    text = F.col("found.text")
    return line_blocks.extract(pages, "found").select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per language in every order, and what of that was good or toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return filter_audit.audit(documents(spark, data_dir), labels, filter_audit.quality_checks())


def kept_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when only the first of each family of near copies is kept."""
    return min_hash.near_copies(documents(spark, data_dir), size=4, percent=80)
