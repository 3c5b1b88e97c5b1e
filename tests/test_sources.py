"""Readers and gates: file round trips, the quality gate, the relationship dimension."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lapsekit.operators import profiling as P
from lapsekit.operators import relations as RE
from lapsekit.plans import profiling as plans_profiling
from lapsekit.sources.files import read_export_files, read_relationships, read_transactions
from lapsekit.sources.tables import read_client_relations, read_line_feed, read_order_lines
from tests.oracle import normalise


def test_transactions_csv_round_trip(spark, sf0001, scratch):
    path = f"{scratch}/transactions.csv"
    duckdb.execute(f"""COPY (SELECT strftime(date_order, '%Y-%m-%d') AS date_order,
                              strftime(date_invoice, '%Y-%m-%d') AS date_invoice, product_id, client_id,
                              sales_net, quantity, order_channel, branch_id
                       FROM read_parquet('{sf0001}/order_lines.parquet'))
                       TO '{path}' (HEADER, DELIMITER ';')""")
    got = read_transactions(spark, path)
    want = read_order_lines(spark, sf0001).select(
        F.to_date("date_order").cast("timestamp_ntz").alias("date_order"),
        F.to_date("date_invoice").cast("timestamp_ntz").alias("date_invoice"),
        "product_id", "client_id", "sales_net", "quantity", "order_channel", "branch_id")
    assert got.schema == want.schema
    assert normalise(got.collect()) == normalise(want.collect())


def test_relationships_csv_round_trip(spark, sf0001, scratch):
    path = f"{scratch}/relationships.csv"
    duckdb.execute(f"COPY (SELECT * FROM read_parquet('{sf0001}/client_relations.parquet')) TO '{path}' (HEADER)")
    got = read_relationships(spark, path).where(F.col("quali_relation").isNotNull() & (F.col("quali_relation") != ""))
    want = read_client_relations(spark, sf0001).where(F.col("quali_relation").isNotNull() & (F.col("quali_relation") != ""))
    assert normalise(got.collect()) == normalise(want.collect())


def test_export_files_round_trip(spark, sf0001, scratch):
    feed = read_line_feed(spark, sf0001).collect()
    by_file: dict[str, list] = {}
    for r in feed:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    os.makedirs(f"{scratch}/exports")
    for name, rows in by_file.items():
        with open(f"{scratch}/exports/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(rows)))
    got = read_export_files(spark, f"{scratch}/exports")
    assert normalise(got.collect()) == normalise(feed)


def test_quality_gate_holds_back_a_load(spark, sf0001, scratch):
    report = plans_profiling.order_line_quality(spark, sf0001, f"{scratch}/q")
    assert os.path.isdir(f"{scratch}/q/quality_report")
    shares = {r["check"]: r["share"] for r in report.collect()}
    assert set(shares) == set(P.QUALITY_CHECKS)
    with pytest.raises(P.LoadHeldBack):
        plans_profiling.order_line_quality(spark, sf0001, f"{scratch}/q2", limits={"repeated_row": 0.0})
    plans_profiling.order_line_quality(spark, sf0001, f"{scratch}/q3", limits={"repeated_row": 1.0})


def test_relationship_dimension_laws(spark, odd):
    rel = read_client_relations(spark, odd)
    dim = RE.client_dimension(rel)
    quarantine = RE.contradicting_clients(rel)
    assert dim.groupBy("client_id").count().where("count > 1").count() == 0
    assert dim.join(quarantine, "client_id").count() == 0
    kept_or_quarantined = dim.select("client_id").union(quarantine.select("client_id"))
    assert kept_or_quarantined.distinct().count() == rel.where("client_id IS NOT NULL").select("client_id").distinct().count()
