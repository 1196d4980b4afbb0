"""Served documents: ids, replaced periods and checks (rows made up for the test)."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from skyledger.operators import serving
from skyledger.plans import gold, jobs, operations
from skyledger.sources import tables


def _id(collection, **keys):
    text = json.dumps({"collection": collection, "keys": keys}, sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("code", ["AAA", " é\"\\", "漢\U0001F6EB x", "a/b\n\t", None])
def test_ids_escape_as_json_does(spark, code):
    df = spark.createDataFrame([(2025, 1, code)], "report_year int, report_month int, airport string")
    got = df.select(serving.document_id("airport_score", serving.TABLE_KEYS["airport_score"]).alias("i")).first().i
    assert got == _id("airport_score", report_year=2025, report_month=1, airport=code)


def test_bundle_holds_every_row_of_every_table(spark, small):
    docs = operations.served_bundle_load(spark, small).cache()
    rows = {r.collection: r["count"] for r in docs.groupBy("collection").count().collect()}
    want = {r.table_name: r.rows for r in gold.analytics_gold_build(spark, small).collect()}
    want = {{"route_scores": "route_score", "airport_scores": "airport_score"}.get(n, n): c for n, c in want.items()}
    assert rows == want | {"carrier_summary": gold.carrier_gold_build(spark, small).count()}
    assert docs.select("document_id").distinct().count() == docs.count()
    season = docs.where("collection = 'season_summary'").first()
    row = json.loads(season.document)
    assert season.report_month is None and season.document_id == _id("season_summary", report_year=row["report_year"], season=row["season"])


def test_publishing_replaces_loaded_periods_only(spark, scratch):
    schema = "report_year int, report_month int, cancellation_code string"
    months = "report_year int, report_month int"
    season = spark.createDataFrame([(2025, "winter")], "report_year int, season string")
    sources = spark.createDataFrame([(2025, 1, "f1", "a"), (2025, 2, "f2", "a")], months + ", flight_source_sha256 string, airport_source_sha256 string")

    def publish(codes, periods):
        docs = serving.served_documents({"month_summary": spark.createDataFrame(periods, months), "season_summary": season,
                                         "cancellation_summary": spark.createDataFrame(codes, schema)})
        jobs.publish_documents(spark, scratch, docs, sources)
        return {(r.collection, r.report_month, json.loads(r.document).get("cancellation_code")): r.flight_source_sha256
                for r in spark.read.parquet(scratch).collect()}

    first = publish([(2025, 1, "A"), (2025, 2, "B")], [(2025, 1), (2025, 2)])
    assert set(first) == {("month_summary", 1, None), ("month_summary", 2, None), ("season_summary", None, None),
                          ("cancellation_summary", 1, "A"), ("cancellation_summary", 2, "B")}
    assert first["month_summary", 2, None] == "f2" and len(first["season_summary", None, None]) == 64
    # February has no cancellation any more; January is not loaded again and stays.
    assert set(publish([], [(2025, 2)])) == set(first) - {("cancellation_summary", 2, "B")}
    with pytest.raises(jobs.CheckFailed, match="repeated table keys"):
        publish([], [(2025, 2), (2025, 2)])
    assert spark.read.parquet(scratch).count() == 4


def test_unknown_tables_are_refused(spark):
    with pytest.raises(ValueError, match="other"):
        serving.served_documents({"other": spark.range(1)})


def test_each_month_names_its_own_sources(spark, small):
    landed = tables.landed_files(spark, small).where("source_kind = 'flights'")
    counts = {(r.file_year, r.file_month): r["count"] for r in landed.join(
        tables.flight_rows(spark, small).select(F.col("source_file").alias("file_path")).distinct(), "file_path").groupBy("file_year", "file_month").count().collect()}
    sums = {(r.file_year, r.file_month): r.sha256 for r in landed.collect()}
    loaded = operations.served_gold_load(spark, small).join(spark.createDataFrame(list(counts), "report_year int, report_month int"), ["report_year", "report_month"])
    lineage = {(r.report_year, r.report_month): r.f for r in loaded.select("report_year", "report_month", F.col("lineage.flight_source_sha256").alias("f")).distinct().collect()}
    assert len(set(lineage.values())) == len(lineage)
    assert all(lineage[p] == sums[p] for p, n in counts.items() if n == 1 and landed.where(f"file_year = {p[0]} and file_month = {p[1]}").count() == 1)
