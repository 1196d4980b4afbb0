"""Validated detail: typed flights, rejects, airports and enriched flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import validation
from skyledger.plans.inputs import StageInputs


def flight_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw flight row as the 28 typed source columns; unreadable values become NULL."""
    return validation.typed_flights(StageInputs(spark, folder).raw_flights)


def flight_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight rows that break a rule, with all reasons in rule order."""
    s = StageInputs(spark, folder)
    return validation.flight_rejects(s.raw_flights, s.classified_flights)


def flight_silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted flights, typed, without Year and Month; repeats kept."""
    return StageInputs(spark, folder).accepted_flights


def airport_rejects(spark: SparkSession, folder: str) -> DataFrame:
    s = StageInputs(spark, folder)
    return validation.airport_rejects(s.raw_airports, s.classified_airports)


def airport_silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted airports, trimmed and typed, one per IATA code (fails on a repeated code)."""
    return StageInputs(spark, folder).airport_dimension


def duplicate_iata_codes(spark: SparkSession, folder: str) -> DataFrame:
    return validation.duplicate_iata_codes(StageInputs(spark, folder).accepted_airports)


def enriched_flights_build(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted flights with airport name, country, coordinates and time zone at both ends."""
    return StageInputs(spark, folder).enriched_flights
