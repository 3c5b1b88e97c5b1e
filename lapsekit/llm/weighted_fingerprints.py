"""Fingerprint texts by consistent weighted sampling, with DataFrame functions only.

A word's weight is one plus the logarithm of how often a text has it. Each word draws gamma-distributed
numbers from its own hash; together with the weight they give it a value, and
the word with the least value in its bin is the bin's sample, along with its
quantised weight. Two texts have equal samples in a bin with the probability of
their generalised Jaccard similarity (sum of smaller over sum of larger weights).

A word belongs to one of ``BINS`` bins, and each bin is sampled ``ROUNDS`` times, so
a word costs one draw per round and not one per sample. Few and full bins keep the
rate true to the weights. Four hexadecimal digits of each sample's hash make up the
fingerprint; ``----`` marks the samples of empty bins.

* Null and empty texts have only empty bins, and are alike.
* Upper and lower case are alike; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.batches import stored

ROUNDS, BINS = 4, 32
EMPTY = "----"


def _uniforms(word: Column, draw: int) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 that depend on the word and the draw only."""
    drawn = F.xxhash64(word, F.lit(draw))
    return tuple((half + 0.5) / float(1 << 32) for half in (F.shiftrightunsigned(drawn, 32), drawn.bitwiseAND(0xFFFFFFFF)))


def _gamma(word: Column, draw: int) -> Column:
    first, second = _uniforms(word, draw)
    return -F.log(first * second)


def _draw(word: Column, log_weight: Column, number: int) -> tuple[Column, Column]:
    """A word's sample, which names its quantised weight too, and the value by which samples compete."""
    r, c, b = _gamma(word, 3 * number), _gamma(word, 3 * number + 1), _uniforms(word, 3 * number + 2)[0]
    level = F.floor(log_weight / r + b)
    return F.xxhash64(word, level), F.log(c) - r * (level - b + 1)


def fingerprints(rows: DataFrame, key: str, texts: dict[str, str]) -> DataFrame:
    """One row per ``key``: for each text column, its fingerprint under the given name.

    Keys must be unique. Where ``rows`` is already distributed by ``key``, as
    after a join on it, no row is shuffled again.
    """
    each = rows.select(key, F.explode(F.array(*(
        F.struct(F.lit(k).alias("k"), F.coalesce(F.col(c), F.lit("")).alias("text")) for k, c in enumerate(texts)))).alias("t"))
    words = each.select(key, "t.k", F.explode(F.split(F.lower("t.text"), r"[\x20\x09-\x0D]+")).alias("word"))
    # From here on words are their hashes, which group and draw faster. The empty
    # word, zero, stands for texts without any; it is never sampled.
    words = words.select(key, "k", F.when(F.col("word") == "", F.lit(0)).otherwise(F.xxhash64("word")).alias("word"))
    counted = words.groupBy(key, "k", "word").agg(F.count("word").alias("weight"))
    word = F.col("word")
    own_bin = F.when(word != 0, F.pmod(F.xxhash64(F.lit("bin"), word), F.lit(BINS)).cast("int")).otherwise(-1)
    weighed = counted.select(key, "k", "word", own_bin.alias("bin"), F.log(F.log("weight") + 1).alias("log_weight"))
    draws = [_draw(word, F.col("log_weight"), number) for number in range(ROUNDS)]
    sampled = weighed.groupBy(key, "k", "bin").agg(*(F.min_by(*draw).alias(f"sample_{number}") for number, draw in enumerate(draws)))
    code = F.concat(*(F.lower(F.lpad(F.hex(F.col(f"sample_{number}").bitwiseAND(0xFFFF)), 4, "0")) for number in range(ROUNDS)))
    gathered = sampled.groupBy(key, "k").agg(F.map_from_entries(F.collect_list(F.struct("bin", code))).alias("codes"))
    text = F.concat_ws("", F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.coalesce(F.try_element_at("codes", i), F.lit(EMPTY * ROUNDS))))
    printed = gathered.select(key, "k", text.alias("print"))
    return printed.groupBy(key).agg(*(F.max(F.when(F.col("k") == k, F.col("print"))).alias(name) for k, name in enumerate(texts.values())))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples among the bins that either fingerprint fills; 1 for equal fingerprints."""
    def cut(text: Column, i: Column) -> Column:
        return F.substring(text.cast("binary"), i * 4 + 1, F.lit(4))

    bins, empty = F.sequence(F.lit(0), F.lit(ROUNDS * BINS - 1)), F.lit(EMPTY).cast("binary")
    equal = F.size(F.filter(bins, lambda i: (cut(a, i) == cut(b, i)) & (cut(a, i) != empty)))
    used = F.size(F.filter(bins, lambda i: (cut(a, i) != empty) | (cut(b, i) != empty)))
    return F.when(a == b, F.lit(1.0)).otherwise(equal / used)


def compare_edited(rows: DataFrame) -> DataFrame:
    """Fingerprints of documents and their edited texts, and how alike the document is to that and to the next one.

    ``rows`` has ``doc_id, next_id, size, text, edited``.
    """
    prints = fingerprints(rows, "doc_id", {"text": "fingerprint", "edited": "edited_fingerprint"})
    facts = rows.select("doc_id", "next_id", F.col("size").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    done = stored(facts.hint("merge").join(prints, "doc_id"), "fingerprints")
    other = done.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return done.join(other, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
