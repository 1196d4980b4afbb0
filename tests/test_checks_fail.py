"""Each check reports a failure on a corrupted input, and jobs stop on it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators import quality, summaries, validation
from skyledger.plans import jobs, silver
from tests.builders import airport, airports_df, golden_flights


def _failed(checks):
    return {r.check for r in checks.where(~F.col("passed")).collect()}


def test_carrier_invariants_pass_then_fail_on_corruption(spark):
    flights = validation.accepted_flights(golden_flights(spark))
    summary = summaries.carrier_summary(flights)
    assert _failed(quality.carrier_invariant_violations(flights, summary)) == set()
    bad = summary.withColumn("operated_flights", F.col("operated_flights") + 1)
    assert "operated_plus_cancelled" in _failed(quality.carrier_invariant_violations(flights, bad))
    bad = summary.withColumn("arrival_delay_rate", F.lit(1.5))
    assert "rate_range" in _failed(quality.carrier_invariant_violations(flights, bad))
    bad = summary.where(F.col("reporting_airline") != "XC")
    assert {"summary_rows", "scheduled_total", "cancelled_total"} <= _failed(
        quality.carrier_invariant_violations(flights, bad))


def test_gold_reconciliation_fails_on_missing_rows(spark):
    from skyledger.operators import enrichment, scores
    flights = validation.accepted_flights(golden_flights(spark))
    dims = validation.accepted_airports(airports_df(spark, [airport("AAA")]))
    e = enrichment.enrich_flights(flights, dims)
    attrs = summaries.airport_attributes(dims)
    months = summaries.month_summary(e)
    routes = summaries.route_summary(e, attrs)
    a, c = summaries.airport_summary(e, attrs), summaries.airport_connectivity(e, attrs)
    tables = {"month_summary": months, "season_summary": summaries.season_summary(months), "airport_summary": a,
              "airport_connectivity": c, "route_summary": routes,
              "cancellation_summary": summaries.cancellation_summary(e), "route_scores": scores.route_scores(routes),
              "airport_scores": scores.airport_scores(a, c)}
    assert _failed(quality.gold_reconciliation(flights, tables)) == set()
    tables["route_summary"] = routes.limit(1)
    assert {"route_scheduled", "route_score_rows"} <= _failed(quality.gold_reconciliation(flights, tables))


def test_repeated_iata_stops_the_airport_build(spark, scratch):
    raw = airports_df(spark, [airport("AAA"), airport("AAA", airport_id="2"), airport("BBB")])
    assert {r.iata: r.rows for r in validation.duplicate_iata_codes(validation.accepted_airports(raw)).collect()} \
        == {"AAA": 2}
    with pytest.raises(jobs.CheckFailed, match="AAA"):
        jobs.build_airport_silver(spark, raw, "sha-a", scratch)


def test_dimension_guard_raises_inside_a_plan(spark):
    raw = airports_df(spark, [airport("AAA"), airport("AAA", airport_id="2")])
    with pytest.raises(Exception, match="repeated accepted IATA code"):
        validation.unique_airports(validation.accepted_airports(raw)).collect()


def test_missing_required_column_stops_before_reading(spark):
    df = golden_flights(spark).drop("Dest")
    with pytest.raises(jobs.CheckFailed, match="Dest"):
        jobs.require_flight_columns(df)


def test_schema_check_counts_repeated_names():
    rows = {c: (p, n) for c, p, n in quality.schema_check_rows(["Year", "Year", "Month"])}
    assert rows["Year"] == (True, 2) and rows["Month"] == (True, 1) and rows["Dest"] == (False, 0)


def test_repeated_airport_codes_stop_every_query_that_uses_airports(spark, scratch):
    raw = airports_df(spark, [airport("AAA"), airport("AAA", airport_id="2"), airport("BBB")])
    raw.write.parquet(f"{scratch}/airport_rows.parquet")
    with pytest.raises(ValueError, match="repeated accepted IATA codes: AAA$"):
        silver.airport_silver_build(spark, scratch)
