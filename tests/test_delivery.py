"""Delivered files as texts: parsing, problems, landing and refreshed months (files made up for the test)."""

from __future__ import annotations

import csv
import hashlib
import io
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger.functions.rules import FLIGHT_SOURCE_COLUMNS
from skyledger.operators import delivery, summaries, validation
from skyledger.plans import delivery as plans
from skyledger.plans import gold, jobs
from skyledger.sources import delimited, tables
from tests.builders import flight, flights_df

HEADER = [*FLIGHT_SOURCE_COLUMNS, *[f"Unused{i}" for i in range(110 - len(FLIGHT_SOURCE_COLUMNS))]]


def _text(rows, header=HEADER, end="\n", quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO()
    csv.writer(out, lineterminator=end, quoting=quoting).writerows([header, *[[r.get(h) or "" for h in header] for r in rows]])
    return out.getvalue()


def _files(spark, files):
    schema = "file_path string, source_kind string, content string, delivered_at timestamp"
    return spark.createDataFrame([(p, "airports" if "airport" in p else "flights", c, datetime(2025, 5, 1)) for p, c in files.items()], schema)


@pytest.mark.parametrize("text,records", [
    (None, []), ("", []), ("﻿", []), ("a", [["a"]]), ("a\n", [["a"]]), ("a,b\r\nc", [["a", "b"], ["c"]]), (",\n", [["", ""]]),
    ('"a\r\nb","c,""d"""\n"",x', [["a\r\nb", 'c,"d"'], ["", "x"]]), ('﻿"x"\n""', [["x"], [""]]), ('""""', [['"']]),
    ("\x1c\x1e,\x1f\x1cA", [["\x1c\x1e", "\x1f\x1cA"]]), ('1,"' + 'é,""\n' * 50_000 + '"\n2', [["1", 'é,"\n' * 50_000], ["2"]]),
])
def test_texts_are_split_into_records_and_fields(spark, text, records):
    df = spark.createDataFrame([(text,)], "t string").select(F.explode(delimited.records(F.col("t"))).alias("r"))
    rows = df.select(delimited.fields(F.col("r")).alias("f"), delimited.field_count(F.col("r")).alias("n")).collect()
    assert [r.f for r in rows] == records and [r.n for r in rows] == [len(r) for r in records]


def test_each_problem_is_found(spark):
    airport = ",".join("a" * 14)
    files = {"in/2025-01/empty.csv": "", "in/2025-01/header.csv": _text([]), "in/2025-01/good.csv": _text([flight(), flight()]),
             "in/2025-01/twice.csv": _text([], [*HEADER[1:], "Month"]), "in/2025-01/lacks.csv": _text([], [h.replace("Dest", "dest") for h in HEADER]),
             "in/2025-01/short.csv": _text([], HEADER[:-1]), "in/airports_1": airport + "\n" + airport, "in/airports_2": airport + "\na,b\n", "in/airports_3": ""}
    got = {r.file_path.split("/")[-1]: r for r in plans.inspected(_files(spark, files)).collect()}
    assert {n: r.problem for n, r in got.items()} == {
        "empty.csv": "empty", "header.csv": None, "good.csv": None, "twice.csv": "repeated_columns", "lacks.csv": "missing_columns",
        "short.csv": "column_count", "airports_1": None, "airports_2": "field_count", "airports_3": "empty"}
    assert got["twice.csv"].repeated_columns == ["Month"] and got["twice.csv"].missing_columns == ["Year"]
    assert got["lacks.csv"].missing_columns == ["Dest", "DestAirportID", "DestCityName", "DestState"]
    assert got["empty.csv"].missing_columns == sorted(FLIGHT_SOURCE_COLUMNS) and got["empty.csv"].column_count == 0
    assert [got[n].row_count for n in ("empty.csv", "header.csv", "good.csv", "airports_1")] == [0, 0, 2, 2]
    text = files["in/2025-01/good.csv"]
    assert (got["good.csv"].sha256, got["good.csv"].size_bytes) == (hashlib.sha256(text.encode()).hexdigest(), len(text))


def test_fields_follow_each_files_own_header(spark):
    city = 'São "X"\r\nCity, ' + "y" * 200_000
    rows = [flight(OriginCityName=city, Origin=" aaa"), flight("XB", year=2024, month=12)]
    turned = _text(rows, HEADER[::-1], "\r\n", csv.QUOTE_ALL).removesuffix("\r\n")
    short = _text(rows[:1]) + "2025,1\n" + ",".join("z" * 115) + "\n"
    got = delivery.flight_rows(plans.inspected(_files(spark, {"in/2025-01/a b.csv": "﻿" + turned, "in/2024-12/c.csv": short}))).collect()
    by = {f: [r for r in got if r.source_file.endswith(f)] for f in ("a b.csv", "c.csv")}
    for r, want in zip(sorted(by["a b.csv"], key=lambda r: r.Reporting_Airline), rows):
        assert {c: r[c] for c in FLIGHT_SOURCE_COLUMNS} == {c: want[c] for c in FLIGHT_SOURCE_COLUMNS} and (r.file_year, r.file_month) == (2025, 1)
    assert len(by["c.csv"]) == 3 and {r.Distance for r in by["c.csv"]} == {"500.00", None, "z"}


def test_delivery_is_landed_and_refreshes_only_its_months(spark, scratch):
    jan, feb = "in/2025-01/a.csv", "in/2025-02/b.csv"
    first = {jan: _text([flight(), flight("XB", arr="40")]), feb: _text([flight(month=2)]), "in/2025-01/bad.csv": "x,y\n1,2\n",
             "in/airports": ",".join(["1", '"A, ""B"""', *["\\N"] * 12])}
    # A later file with the content of an earlier one counts again.
    second = {**first, "in/2025-01/late.csv": first[jan], "in/2025-01/rejects.csv": _text([flight(Year="x")])}

    def run(files):
        landed, problems = plans.land_delivered_files(spark, _files(spark, files), scratch, "registry", "open licence")
        months = plans.refresh_delivered_months(spark, scratch).select("report_month").distinct().collect()
        return {r.file_path for r in landed.collect()}, {r.file_path for r in problems.collect()}, {r.report_month for r in months}

    def stored():
        return {(r.report_month, r.reporting_airline): r.scheduled_flights for r in spark.read.parquet(f"{scratch}/carrier_months").collect()}

    assert run(first) == ({jan, feb, "in/airports"}, {"in/2025-01/bad.csv"}, {1, 2})
    assert stored() == {(1, "XA"): 1, (1, "XB"): 1, (2, "XA"): 1}
    assert run(second) == ({"in/2025-01/late.csv", "in/2025-01/rejects.csv"}, {"in/2025-01/bad.csv"}, {1})
    assert stored() == {(1, "XA"): 2, (1, "XB"): 2, (2, "XA"): 1}
    counts = [jobs.ledger(spark, scratch).count(), jobs.read_manifests(spark, scratch).count(), spark.read.json(f"{scratch}/records/quality").count()]
    assert run(second) == (set(), {"in/2025-01/bad.csv"}, set())
    assert counts == [jobs.ledger(spark, scratch).count(), jobs.read_manifests(spark, scratch).count(), spark.read.json(f"{scratch}/records/quality").count()]
    everything = flights_df(spark, [flight(), flight("XB", arr="40")] * 2 + [flight(month=2)])
    want = summaries.carrier_summary(validation.accepted_flights(everything))
    assert spark.read.parquet(f"{scratch}/carrier_months").select(*want.columns).exceptAll(want).count() == 0
    name = spark.read.parquet(f"{scratch}/bronze/airports").first()
    assert (name.Name, name.City) == ('A, "B"', None)


def test_refresh_equals_a_build_over_all_flights(spark, small, scratch):
    new = plans.delivered_flight_rows(spark, small)
    both = tables.flight_rows(spark, small).select(*new.columns).unionByName(new)
    both.write.parquet(f"{scratch}/flight_rows.parquet")
    months = new.select(F.col("file_year").alias("report_year"), F.col("file_month").alias("report_month")).distinct()
    want = gold.carrier_gold_build(spark, scratch).join(months, ["report_year", "report_month"], "left_semi").drop("average_arrival_delay_minutes")
    got = plans.delivered_month_refresh(spark, small).drop("average_arrival_delay_minutes")
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
