"""Analyses of delay patterns over one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import patterns
from skyledger.plans.inputs import StageInputs
from skyledger.plans.storage import materialize


def aircraft_turn_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How often an aircraft's late arrival is followed by its own late next departure."""
    # Two aggregates read the legs: write these few columns once rather than validate the flights twice.
    return patterns.aircraft_turn_delays(materialize(patterns.aircraft_legs(StageInputs(spark, folder).classified_flights), "aircraft-legs"))


def carrier_mix_delay_index(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed flights of each carrier against those expected at its airports and hours."""
    return patterns.carrier_mix_delay_index(StageInputs(spark, folder).accepted_flights)


def route_on_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of volume and on-time rate of each route from one month to the next."""
    return patterns.route_on_time_trend(StageInputs(spark, folder).accepted_flights)


def carrier_threshold_sweep(spark: SparkSession, folder: str, thresholds: tuple[int, ...] = (15, 30, 60, 180)) -> DataFrame:
    """Share of each carrier's flights that arrive late, at several thresholds."""
    return patterns.carrier_threshold_sweep(StageInputs(spark, folder).accepted_flights, list(thresholds))


def airport_hour_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and late ones at each airport and hour."""
    return patterns.airport_hour_congestion(StageInputs(spark, folder).accepted_flights)


def cancelled_flight_rebooking(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights that had a later flight on the same route that day."""
    return patterns.cancelled_flight_rebooking(StageInputs(spark, folder).accepted_flights)
