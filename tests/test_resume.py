"""Resumed stage runs in a store, with flights and files made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger.operators import summaries, validation, versions
from skyledger.plans import builds, gold, jobs
from tests.builders import airport, airports_df, flight, flights_df

LISTING = ("file_path string, file_name string, source_kind string, file_year int, file_month int, size_bytes bigint, sha256 string, "
           "modified_at timestamp")
MANIFESTS = ("file_path string, file_name string, source_kind string, file_year int, file_month int, size_bytes bigint, sha256 string, "
             "row_count bigint, ingested_at timestamp, manifest_state string")
FLIGHTS = {
    "in/2025-01/a.csv": ("same", [flight("XA", source="in/2025-01/a.csv")] * 2),
    "in/2025-01/b.csv": ("same", [flight("XB", source="in/2025-01/b.csv", arr="30")]),
    "in/2025-02/c.csv": ("c", [flight("XA", month=2, source="in/2025-02/c.csv"), flight("XA", month=2, source="in/2025-02/c.csv", Year="x")]),
    "in/2025-02/bad.csv": ("bad", [flight("XC", month=2, source="in/2025-02/bad.csv", Origin=" ")]),
    "in/2025-03/empty.csv": ("none", []),
}


def _folder(spark, folder, names, manifests=(), codes=("AAA", "BBB")):
    """Write a folder of input tables with the named flight files."""
    rows = [r for n in names for r in FLIGHTS[n][1]]
    flights_df(spark, rows).write.mode("overwrite").parquet(f"{folder}/flight_rows.parquet")
    airports_df(spark, [airport(c) for c in codes]).write.mode("overwrite").parquet(f"{folder}/airport_rows.parquet")
    now = datetime(2025, 4, 1)
    files = [(n, n.split("/")[-1], "flights", 2025, int(n.split("/")[1][-2:]), 1, FLIGHTS[n][0], now) for n in names]
    spark.createDataFrame([*files, ("in/airports.dat", "airports.dat", "airports", None, None, 1, "air", now)], LISTING).write.mode(
        "overwrite").parquet(f"{folder}/landed_files.parquet")
    spark.createDataFrame([(n, n, "flights", 2025, 1, 1, "other", 1, now, "complete") for n in manifests], MANIFESTS).write.mode(
        "overwrite").parquet(f"{folder}/file_manifests.parquet")
    return folder


def _actions(df):
    return {(r.source_file.split("/")[-1], r.stage): (r.action, r.input_rows) for r in df.collect()}


def _scheduled(spark, store):
    rows = jobs.current_gold(spark, store, "carrier_gold", stage="carrier_gold").collect()
    return {(r.report_month, r.reporting_airline): r.scheduled_flights for r in rows}


def test_a_second_run_builds_nothing_and_a_later_equal_file_is_added(spark, scratch):
    store = f"{scratch}/store"
    first = [n for n in FLIGHTS if n != "in/2025-01/b.csv"]
    got = _actions(builds.resume(spark, _folder(spark, f"{scratch}/1", first), store))
    assert got["a.csv", "silver"] == ("built", 2) and got["c.csv", "silver"] == ("built", 2) and got["c.csv", "enriched"] == ("built", 1)
    assert got["bad.csv", "enriched"] == ("built", 0) and got["bad.csv", "carrier_gold"] == ("failed", None)
    assert got["empty.csv", "analytics_gold"] == ("built", 0)
    assert _scheduled(spark, store) == {(1, "XA"): 2, (2, "XA"): 1}
    records = jobs.ledger(spark, store).count()
    again = _actions(builds.resume(spark, f"{scratch}/1", store))
    assert {a for (_, stage), (a, _) in again.items() if stage != "carrier_gold"} == {"reused"}
    assert again["bad.csv", "carrier_gold"][0] == "failed" and jobs.ledger(spark, store).count() == records
    # The later file has the content of an earlier one and still counts, and only it is built.
    later = _actions(builds.resume(spark, _folder(spark, f"{scratch}/2", list(FLIGHTS)), store))
    assert later["b.csv", "analytics_gold"] == ("built", 1) and later["a.csv", "carrier_gold"] == ("reused", None)
    assert _scheduled(spark, store) == {(1, "XA"): 2, (1, "XB"): 1, (2, "XA"): 1}
    months = jobs.current_gold(spark, store, "gold/month_summary").select("report_month", "scheduled_flights").collect()
    assert sorted(tuple(r) for r in months) == [(1, 3), (2, 1)]
    assert all(r.passed for r in jobs.gold_readback(spark, store).unionByName(jobs.analytics_readback(spark, store)).collect())


def test_a_conflict_or_an_unexpected_count_stops_its_own_file_only(spark, scratch):
    store, names = f"{scratch}/store", ["in/2025-01/a.csv", "in/2025-01/b.csv", "in/2025-02/c.csv"]
    folder = _folder(spark, f"{scratch}/in", names, manifests=["in/2025-01/b.csv"])
    expected = spark.createDataFrame([("in/2025-02/c.csv", 9), ("in/2025-01/a.csv", 2)], "source_file string, expected_rows bigint")
    got = _actions(builds.resume(spark, folder, store, expected=expected))
    assert {f: a for (f, _), (a, _) in got.items()} == {"a.csv": "built", "b.csv": "stopped", "c.csv": "stopped"}
    for table in ("bronze/flights", "silver/accepted", "enriched"):
        assert {r.source_file for r in spark.read.parquet(f"{store}/{table}").select("source_file").distinct().collect()} == {"in/2025-01/a.csv"}
    assert _scheduled(spark, store) == {(1, "XA"): 2}


def test_repeated_airport_codes_fail_what_needs_airports(spark, scratch):
    folder = _folder(spark, f"{scratch}/in", ["in/2025-01/a.csv"], codes=("AAA", "AAA"))
    got = _actions(builds.resume(spark, folder, f"{scratch}/store"))
    assert got == {("a.csv", "silver"): ("built", 2), **{("a.csv", s): ("failed", None) for s in versions.STAGES[1:]}}


def test_rows_of_unlisted_files_stop_the_run_before_it_writes(spark, scratch):
    raw = flights_df(spark, [flight(source="in/2025-01/a.csv"), flight(source="in/2025-01/unlisted.csv")])
    listed = spark.createDataFrame([("in/2025-01/a.csv", "a")], "source_file string, sha256 string")
    with pytest.raises(jobs.CheckFailed, match="unlisted.csv"):
        jobs.build_flight_silver(spark, raw, listed, f"{scratch}/store")
    assert jobs.ledger(spark, f"{scratch}/store") is None


def test_month_records_add_up_to_the_tables(spark, small, scratch):
    flights = flights_df(spark, [r for _, rows in FLIGHTS.values() for r in rows])
    cells = summaries.flight_cells(validation.accepted_flights(flights))
    got = {r.report_month: r for r in gold.month_records(cells).collect()}
    assert {m: (r.input_flight_rows, r.output_carrier_rows, r.delayed_flights) for m, r in got.items()} == {1: (3, 2, 1), 2: (1, 1, 0)}
    assert got[2].table_rows == {"month_summary": 1, "season_summary": 1, "airport_summary": 2, "airport_connectivity": 1, "route_summary": 1,
                                 "cancellation_summary": 0, "route_scores": 1, "airport_scores": 2}
    tables = {r.table_name: r.rows for r in gold.analytics_gold_build(spark, small).collect()}
    entries = gold.gold_run_records(spark, small).select(F.explode("table_rows")).groupBy("key").agg(F.sum("value").alias("rows")).collect()
    assert {r.key: r.rows for r in entries if r.key != "season_summary"} == {k: v for k, v in tables.items() if k != "season_summary"}


def test_airport_lists_are_landed_once_with_their_origin(spark, scratch):
    raw = airports_df(spark, [airport("AAA"), airport(" b", lat="x")])
    decision = "file_path string, sha256 string, size_bytes bigint, row_count bigint, column_count int, status string"
    new = spark.createDataFrame([("in/airports.dat", "air", 9, 2, 14, "ingested")], decision)
    for landed in (1, 0):
        assert jobs.land_airport_list(spark, new, raw, scratch, "registry", "open licence").count() == landed
        assert spark.read.parquet(f"{scratch}/bronze/airports").select(*raw.columns).exceptAll(raw).count() == 0
    m = jobs.read_manifests(spark, scratch).collect()
    assert [(r.source_name, r.licence, r.column_count, r.row_count, r.manifest_state) for r in m] == [("registry", "open licence", 14, 2, "complete")]
    for bad in (("in/x.dat", "x", 9, 0, 14, "ingested"), ("in/x.dat", "x", 9, 2, 13, "ingested"), ("in/x.dat", "x", 9, 2, 14, "conflict")):
        with pytest.raises(jobs.CheckFailed, match="cannot be landed"):
            jobs.land_airport_list(spark, spark.createDataFrame([bad], decision), raw, scratch, "registry", "open licence")
