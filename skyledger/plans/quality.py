"""Data-quality queries over one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import quality, summaries
from skyledger.operators.validation import PERIOD
from skyledger.plans.gold import analytics_tables
from skyledger.plans.inputs import StageInputs
from skyledger.plans.storage import materialize
from skyledger.sources import tables


def flight_quality_record(spark: SparkSession, folder: str) -> DataFrame:
    return quality.flight_quality_record(StageInputs(spark, folder).classified_flights)


def flight_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.flight_reason_counts(StageInputs(spark, folder).classified_flights)


def airport_quality_record(spark: SparkSession, folder: str) -> DataFrame:
    return quality.airport_quality_record(StageInputs(spark, folder).classified_airports)


def airport_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.airport_source_profile(tables.airport_rows(spark, folder))


def flight_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.flight_source_profile(tables.landed_files(spark, folder), tables.flight_rows(spark, folder))


def flight_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required flight columns: present, and how many input columns carry each name."""
    rows = quality.schema_check_rows(tables.flight_rows(spark, folder).columns)
    return spark.createDataFrame(rows, "column_name string, present boolean, occurrences int")


def duplicate_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_flight_rows(tables.flight_rows(spark, folder))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = StageInputs(spark, folder)
    return quality.enrichment_coverage(s.enriched_flights, s.airport_dimension.count())


def unmatched_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_airport_codes(StageInputs(spark, folder).enriched_flights)


def carrier_invariant_violations(spark: SparkSession, folder: str) -> DataFrame:
    flights = StageInputs(spark, folder).accepted_flights
    flights = materialize(flights.select(*PERIOD, "Reporting_Airline", "Cancelled", "ArrDelay"), "carrier-flights")
    return quality.carrier_invariant_violations(flights, summaries.carrier_summary(flights))


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = StageInputs(spark, folder)
    return quality.gold_reconciliation(s.accepted_flights, analytics_tables(s))


def rollup_equals_detail_check(spark: SparkSession, folder: str) -> DataFrame:
    s = StageInputs(spark, folder)
    return quality.rollup_equals_detail(summaries.carrier_summary(s.accepted_flights), s.accepted_flights)


def late_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight file: rows reported for an earlier month than the file's own."""
    return quality.late_flight_rows(tables.flight_rows(spark, folder))
