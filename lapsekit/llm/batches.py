"""Helpers shared by the text operators: per-batch annotation and stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.session import run_dir

KEY_MARKS = 1 << 25


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def annotate(df: DataFrame, column: str, result: str, kind: T.StructType,
             judge: Callable[[pa.Array], pa.StructArray]) -> DataFrame:
    """Add the struct column ``result`` that ``judge`` computes from a text column.

    All other columns pass through unchanged, so nothing is shuffled. ``judge``
    gets one Arrow array per batch with nulls replaced by the empty string.
    """
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = judge(pc.fill_null(batch.column(at), ""))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, result])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(result, kind)]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, with the rows dealt by ``key``: a join on it need not shuffle them again."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    (df.write.option("path", run_dir(spark, name)).option("compression", "zstd")
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table))
    out = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog forgets the name; the files stay
    return out


def split_by_keys(df: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``column`` may be among that of ``keys``, and rows where it is not.

    A join with the keys then shuffles the first part only, not every text. Keys are
    marked by hash in a table of at most ``KEY_MARKS`` bits, which is broadcast. With
    very many keys more other rows come along in the first part; none is ever missing.
    """
    word, marks = free_name(df, "word"), free_name(df, "marks")
    mark = f"pmod(xxhash64(`{column}`), {KEY_MARKS}L)"
    marked = keys.groupBy(F.expr(f"{mark} div 64").alias(word)).agg(F.expr(f"bit_or(shiftleft(1L, int({mark} % 64)))").alias(marks))
    found = F.expr(f"{mark} div 64 = {word} AND getbit({marks}, int({mark} % 64)) = 1")
    return tuple(df.join(F.broadcast(marked), found, how) for how in ("left_semi", "left_anti"))
