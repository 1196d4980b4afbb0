"""Manifests from landed files and the landing write (files made up in the test folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from skyledger.functions.rules import FLIGHT_SOURCE_COLUMNS
from skyledger.operators import landing
from skyledger.plans import jobs
from skyledger.sources import manifests, tables


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_manifests_from_files(spark, scratch):
    header = ",".join(FLIGHT_SOURCE_COLUMNS)
    row = ",".join(["2025", "1"] + ["1"] * (len(FLIGHT_SOURCE_COLUMNS) - 2))
    _write(f"{scratch}/landing/2025-01/a.csv", header + "\n" + row + "\n" + row + "\n")
    _write(f"{scratch}/landing/2025-01/b.csv", header + "\n")
    _write(f"{scratch}/landing/2025-02/c.csv", header + "\n" + row + "\n")
    got = {r.file_name: r for r in manifests.flight_file_manifests(spark, f"{scratch}/landing/*/*.csv").collect()}
    assert {k: v.row_count for k, v in got.items()} == {"a.csv": 2, "b.csv": 0, "c.csv": 1}
    assert got["a.csv"].files_in_period == 2 and got["c.csv"].files_in_period == 1
    with open(f"{scratch}/landing/2025-01/a.csv", "rb") as f:
        assert got["a.csv"].sha256 == hashlib.sha256(f.read()).hexdigest()
    assert got["a.csv"].size_bytes == os.path.getsize(f"{scratch}/landing/2025-01/a.csv")
    assert (got["c.csv"].file_year, got["c.csv"].file_month) == (2025, 2)


def test_landing_writes_new_files_only_and_reruns_idempotently(spark, small, scratch):
    decisions = landing.flight_file_landing(tables.landed_files(spark, small), tables.file_manifests(spark, small),
                                            tables.flight_rows(spark, small))
    raw = tables.flight_rows(spark, small)
    landed = jobs.land_flight_files(spark, decisions, raw, scratch)
    files = {r.file_path for r in landed.collect()}
    want = {r.file_path for r in decisions.where(F.col("status").isin("ingested", "recovered")).collect()}
    assert files == want
    stored = spark.read.parquet(f"{scratch}/bronze/flights")
    expected = raw.where(F.col("source_file").isin(*files)).count() if files else 0
    assert stored.count() == expected
    recorded = spark.read.parquet(f"{scratch}/manifests").count()
    assert jobs.land_flight_files(spark, decisions, raw, scratch).count() == 0
    assert spark.read.parquet(f"{scratch}/bronze/flights").count() == expected
    assert spark.read.parquet(f"{scratch}/manifests").count() == recorded == len(files)
    conflicts = {r.file_path for r in decisions.where(F.col("status") == "conflict").collect()}
    assert not (conflicts & files)


def test_a_later_file_with_equal_content_keeps_the_first(spark, small, scratch):
    raw = tables.flight_rows(spark, small)
    first = raw.select("source_file", "file_year", "file_month").first()
    rows = raw.where(F.col("source_file") == first.source_file).limit(3).cache()
    for path in ("a.csv", "b.csv"):
        decision = spark.createDataFrame([(path, first.file_year, first.file_month, "same", 1, 3, "ingested")],
                                         "file_path string, file_year int, file_month int, sha256 string, "
                                         "size_bytes bigint, row_count bigint, status string")
        jobs.land_flight_files(spark, decision, rows.withColumn("source_file", F.lit(path)), scratch)
    stored = spark.read.parquet(f"{scratch}/bronze/flights").groupBy("source_file").count().collect()
    assert {r.source_file: r["count"] for r in stored} == {"a.csv": 3, "b.csv": 3}
