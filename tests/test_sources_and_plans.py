"""Raw CSV sources (files written by the test, made up) and the shape of physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyledger.functions.rules import FLIGHT_SOURCE_COLUMNS
from skyledger.operators import validation
from skyledger.plans import delivery, gold, reports, silver
from skyledger.sources import csv


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_flight_csv_scan_takes_period_from_folder(spark, scratch):
    header = ",".join(FLIGHT_SOURCE_COLUMNS + ["Extra"])
    row = ",".join(["2024", "12", "31", "2", "2024-12-31", "XA", "1", "2", "3", "AAA", "\"Town, ST\"", "ST", "4",
                    "BBB", "City, ST".replace(",", ""), "ST", "0005", "0001-0559", "1", "0", "20", "20", "1", "0.00",
                    "", "0.00", "1.00", "100.00", "x"])
    _write(f"{scratch}/landing/2025-01/f.csv", header + "\n" + row + "\n")
    df = csv.read_flight_csv(spark, f"{scratch}/landing/*/*.csv")
    r = df.collect()[0]
    assert (r.file_year, r.file_month) == (2025, 1) and r.OriginCityName == "Town, ST" and r.CRSDepTime == "0005"
    reasons = validation.classify_flights(df).collect()[0].rejection_reasons
    assert reasons == ["unexpected_year", "unexpected_month"]


def test_airport_csv_and_field_audit(spark, scratch):
    good = "1,\"Field, North\",Town,Testland,AAA,KAAA,40.0,-75.0,10,-5,A,America/New_York,airport,test\n"
    _write(f"{scratch}/a/good.dat", good * 3)
    a = csv.read_airport_csv(spark, f"{scratch}/a/good.dat").collect()
    assert len(a) == 3 and a[0].Name == "Field, North" and a[0].IATA == "AAA"
    assert csv.audit_field_counts(spark, f"{scratch}/a/good.dat").first().passed
    _write(f"{scratch}/b/bad.dat", good + "1,2,3\n")
    r = csv.audit_field_counts(spark, f"{scratch}/b/bad.dat").first()
    assert not r.passed and r.wrong_field_records == 1 and r.min_fields == 3
    _write(f"{scratch}/c/empty.dat", "")
    assert not csv.audit_field_counts(spark, f"{scratch}/c/empty.dat").first().passed


def test_header_keeps_repeated_names(spark, scratch):
    _write(f"{scratch}/h/f.csv", "A,B,A\n1,2,3\n")
    found = delivery.inspected(csv.read_whole_files(spark, f"{scratch}/h/f.csv", "flights")).first()
    assert found.first_record == ["A", "B", "A"] and found.repeated_columns == ["A"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_the_airport_dimension(spark, small):
    plan = _plan(silver.enriched_flights_build(spark, small))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_period_filter_reaches_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(reports.period_kpis(spark, small, year=2025, month=3))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.splitlines() if "FileScan parquet" in line][0].split("PushedFilters: ")[1]
    assert "EqualTo(file_year,2025)" in pushed and "EqualTo(file_month,3)" in pushed


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(gold.departure_block_delays(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Tail_Number" not in scan and "OriginCityName" not in scan


@pytest.mark.parametrize("fn", [gold.carrier_gold_build, gold.airport_scores, gold.route_scores,
                                reports.filter_domains, silver.enriched_flights_build])
def test_no_python_in_plans(spark, small, fn):
    plan = _plan(fn(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_many_months_equal_union_of_single_months(spark, small):
    whole = gold.carrier_gold_build(spark, small)
    parts = None
    for y, m in [(r.report_year, r.report_month) for r in whole.select("report_year", "report_month")
                 .distinct().collect()]:
        from skyledger.operators import summaries
        from skyledger.plans.inputs import StageInputs
        one = summaries.carrier_summary(StageInputs(spark, small).accepted_flights
                                        .where((F.col("report_year") == y) & (F.col("report_month") == m)))
        parts = one if parts is None else parts.unionByName(one)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


@pytest.mark.parametrize("query", [gold.season_summary, gold.airport_summary, gold.route_scores, gold.airport_scores], ids=lambda f: f.__name__)
def test_flights_are_read_at_most_once(spark, small, query):
    plan = query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "FlightDate" in line for line in plan.splitlines()) <= 1
