"""Features of the delay and cancellation models."""

from __future__ import annotations

from skyledger.operators.models import schedule_features
from skyledger.plans import models as plans


def test_distances_without_a_usable_value_count_as_zero(spark):
    distances = [None, float("nan"), -5.0, 0.0]
    flights = spark.createDataFrame(
        [(2025, 1, "AA", "JFK", "LAX", "0915", 3, d) for d in distances],
        "report_year int, report_month int, Reporting_Airline string, Origin string, Dest string, CRSDepTime string, "
        "DayOfWeek int, Distance double")
    assert [r.f_log_distance for r in schedule_features(flights).select("f_log_distance").collect()] == [0.0] * 4


def test_a_fit_reads_flights_that_were_validated_once(spark, small):
    files = plans._flights(spark, small).inputFiles()
    assert files and all("/model-flights-" in f for f in files)
