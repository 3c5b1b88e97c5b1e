"""Token counts, encoding and decoding equal the libraries' results for whole texts."""

import hashlib
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsekit.llm import jobs, token_counts, word_bpe

# Made up to hit special strings, white space and characters outside Latin-1.
TEXTS = [
    None, "", " ", "  two  spaces ", "Plain words, don't they'll 123 4.5!", "a▁b", "tab\tline\r\nfeed\x1c\x85\xa0end",
    "<|endoftext|>inside<|startoftext|> <|ENDOFTEXT|>", "<s>not special</s> <unk>", "Été ½² ßµ ª",
    "ΣΑΣ İstanbul é ﬁ 你好 \U0001f600", "x" * 5000, "word " * 20000, "Plain words, don't they'll 123 4.5!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_counts_equal_the_library(docs):
    model = jobs.tokenizer_file(jobs.PIECE_TOKENIZER)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r["doc_id"]: r["n"]["n_tokens"] for r in token_counts.count_tokens(docs, model, "n").collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_ids_and_text_equal_the_library(docs):
    tokenizer = jobs.tokenizer_file(jobs.WORD_TOKENIZER).decode()
    library = Tokenizer.from_str(tokenizer)
    got = {r["doc_id"]: r for r in word_bpe.decode(word_bpe.encode(docs, tokenizer), tokenizer).collect()}
    assert len(got) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids, t
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False), t


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    tokenizer = jobs.tokenizer_file(jobs.WORD_TOKENIZER).decode()
    assert word_bpe.decode(word_bpe.encode(none, tokenizer), tokenizer).count() == 0
    assert token_counts.count_tokens(none, jobs.tokenizer_file(jobs.PIECE_TOKENIZER), "n").count() == 0


def test_jobs_over_the_tables(spark, odd):
    counts = {r["doc_id"]: r for r in jobs.document_token_counts(spark, odd).collect()}
    digests = {r["doc_id"]: r for r in jobs.document_token_ids(spark, odd).collect()}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_TOKENIZER))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER))
    rows = jobs.documents(spark, odd).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    assert len(counts) == len(digests) == len(rows)
    for r in rows:
        text = r["text"]
        n = len(pieces.encode(text))
        assert counts[r["doc_id"]][1:] == (len(text.encode()), n, n > 4096)
        ids = library.encode(text, add_special_tokens=False).ids
        assert digests[r["doc_id"]][1:] == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())
