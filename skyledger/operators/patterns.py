"""Analyses of how delays arise and spread: turns of aircraft, mix of airports and hours, trends of routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.casts import is_blank, try_double
from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD, safe_rate
from skyledger.operators.summaries import period_index
from skyledger.operators.validation import PERIOD, accepted_raw


def _carrier() -> Column:
    return F.col("Reporting_Airline").alias("reporting_airline")


def aircraft_legs(classified: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Flown legs with a known aircraft and departure time, as text, with whether they left and arrived late."""
    late = [F.coalesce(try_double(c) >= F.lit(float(threshold)), F.lit(False)).alias(n) for c, n in (("DepDelay", "left_late"), ("ArrDelay", "arrived_late"))]
    flown = accepted_raw(classified).where((try_double("Cancelled") == 0) & ~is_blank("Tail_Number") & ~is_blank("CRSDepTime"))
    return flown.select(F.col("file_year").cast("int").alias("report_year"), F.col("file_month").cast("int").alias("report_month"),
                        "Tail_Number", "FlightDate", "CRSDepTime", _carrier(), "Origin", "Dest", *late)


def aircraft_turn_delays(legs: DataFrame) -> DataFrame:
    """Per period and carrier: legs that follow another of their aircraft's day, and how lateness carries over.

    The legs before are those at the aircraft's latest earlier departure time of the day; legs at equal times all count.
    Each time keeps only the airports that its legs reached, so finding the time before needs no pairs of legs.
    """
    day = [*PERIOD, "Tail_Number", "FlightDate"]
    times = legs.groupBy(*day, "CRSDepTime").agg(F.collect_set("Dest").alias("reached"),
                                                 F.collect_set(F.when(F.col("arrived_late"), F.col("Dest"))).alias("reached_late"))
    before = Window.partitionBy(*day).orderBy("CRSDepTime")
    times = times.select(*day, "CRSDepTime", F.lag("reached").over(before).alias("reached"), F.lag("reached_late").over(before).alias("reached_late"))
    same = legs.groupBy(*day, "CRSDepTime", "reporting_airline", "Origin").agg(
        F.count(F.lit(1)).alias("legs"), F.count_if("left_late").alias("late_legs"))
    turns = same.join(times.where("reached is not null"), [*day, "CRSDepTime"])
    connected, late = F.array_contains("reached", F.col("Origin")), F.array_contains("reached_late", F.col("Origin"))
    total = lambda legs, when, name: F.coalesce(F.sum(F.when(when, F.col(legs))), F.lit(0)).cast("bigint").alias(name)
    return turns.groupBy(*PERIOD, "reporting_airline").agg(
        F.sum("legs").cast("bigint").alias("turns"), total("legs", connected, "connected_turns"), total("legs", late, "late_inbound_turns"),
        total("late_legs", late, "carried_over_turns")).withColumn(
        "carry_over_rate", safe_rate(F.col("carried_over_turns"), F.col("late_inbound_turns")))


def _results(flights: DataFrame, threshold: float) -> DataFrame:
    """Flights with an arrival result, and whether they were late."""
    return flights.where(~F.col("Cancelled") & F.col("ArrDelay").isNotNull()).withColumn("late", F.col("ArrDelay") >= F.lit(float(threshold)))


def carrier_mix_delay_index(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per period and carrier: delayed flights against those expected from where and when it departs.

    What is expected of a flight is the delay rate of all carriers at its airport and hour block in that month.
    """
    cell = [*PERIOD, "Origin", "DepTimeBlk"]
    own = _results(flights, threshold).groupBy(*cell, _carrier()).agg(F.count(F.lit(1)).alias("flights"), F.count_if("late").alias("late"))
    everyone = Window.partitionBy(*cell)  # one row for each carrier
    rate = F.sum("late").over(everyone) / F.sum("flights").over(everyone)
    return (own.withColumn("expected", F.col("flights") * rate).groupBy(*PERIOD, "reporting_airline").agg(
        F.sum("flights").cast("bigint").alias("arrival_result_flights"), F.sum("late").cast("bigint").alias("delayed_flights"),
        F.sum("expected").alias("expected_delayed_flights"))
        .withColumn("delay_index", safe_rate(F.col("delayed_flights"), F.col("expected_delayed_flights"))))


def route_on_time_trend(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per directed route and month: volume and on-time rate beside those of the calendar month before.

    Only months that follow another with flights on the route have a row.
    """
    result = ~F.col("Cancelled") & F.col("ArrDelay").isNotNull()
    months = flights.groupBy(*PERIOD, F.col("Origin").alias("origin"), F.col("Dest").alias("destination")).agg(
        F.count(F.lit(1)).alias("scheduled_flights"), F.count_if(result).alias("results"),
        F.count_if(result & (F.col("ArrDelay") >= F.lit(float(threshold)))).alias("late"))
    months = months.withColumn("on_time_rate", F.lit(1.0) - safe_rate(F.col("late"), F.col("results"))).withColumn("at", period_index())
    route = Window.partitionBy("origin", "destination").orderBy("at")
    before = F.lag(F.struct("at", "scheduled_flights", "on_time_rate")).over(route)
    pairs = months.withColumn("before", before).where(F.col("before.at") == F.col("at") - 1)
    return pairs.select(*PERIOD, "origin", "destination", "scheduled_flights", F.col("before.scheduled_flights").alias("previous_scheduled_flights"),
                        (F.col("scheduled_flights") - F.col("before.scheduled_flights")).alias("flights_change"), "on_time_rate",
                        F.col("before.on_time_rate").alias("previous_on_time_rate"),
                        (F.col("on_time_rate") - F.col("before.on_time_rate")).alias("on_time_rate_change"))


def carrier_threshold_sweep(flights: DataFrame, thresholds: list[int]) -> DataFrame:
    """Per period, carrier and delay threshold (whole minutes): arrival results, late ones among them and their share, in one pass."""
    if len(set(thresholds)) != len(thresholds) or not all(isinstance(t, int) and t > 0 for t in thresholds):
        raise ValueError(f"thresholds must be distinct positive whole minutes, got {thresholds}")
    result = ~F.col("Cancelled") & F.col("ArrDelay").isNotNull()
    counts = flights.groupBy(*PERIOD, _carrier()).agg(
        F.count_if(result).cast("bigint").alias("arrival_result_flights"),
        *[F.count_if(result & (F.col("ArrDelay") >= F.lit(float(t)))).cast("bigint").alias(f"late{t}") for t in thresholds])
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("threshold_minutes"), F.col(f"late{t}").alias("delayed_flights")) for t in thresholds]))
    return counts.select(*PERIOD, "reporting_airline", "arrival_result_flights", each.alias("x")).select(
        *PERIOD, "reporting_airline", "x.threshold_minutes", "arrival_result_flights", "x.delayed_flights",
        safe_rate(F.col("x.delayed_flights"), F.col("arrival_result_flights")).alias("arrival_delay_rate"))


def airport_hour_congestion(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per period, origin and departure hour block: scheduled departures, those with a result, late ones and their share."""
    result = ~F.col("Cancelled") & F.col("DepDelay").isNotNull()
    return flights.groupBy(*PERIOD, F.col("Origin").alias("airport"), F.col("DepTimeBlk").alias("dep_time_block")).agg(
        F.count(F.lit(1)).alias("scheduled_departures"), F.count_if(result).cast("bigint").alias("departure_result_flights"),
        F.count_if(result & (F.col("DepDelay") >= F.lit(float(threshold)))).cast("bigint").alias("delayed_departures")).withColumn(
        "departure_delay_rate", safe_rate(F.col("delayed_departures"), F.col("departure_result_flights")))


def cancelled_flight_rebooking(flights: DataFrame) -> DataFrame:
    """Per period and carrier: cancelled flights, those with a later flight on the route that day, and the wait for the next one.

    Each carrier's flights at one time become one row, and a running minimum from the end of the day finds the next departure,
    so a busy route makes no pairs of flights.
    """
    time = F.col("CRSDepTime")
    minute = F.substr(time, F.lit(1), F.lit(2)).cast("int") * 60 + F.substr(time, F.lit(3), F.lit(2)).cast("int")
    timed = flights.where(time.rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]\z")).withColumn("minute", minute)
    day = ["FlightDate", "Origin", "Dest"]
    slots = timed.groupBy(*PERIOD, *day, _carrier(), "minute").agg(
        F.count_if("Cancelled").alias("cancelled"), F.max(F.when(~F.col("Cancelled"), F.col("minute"))).alias("flown"))
    later = lambda keys: F.min("flown").over(Window.partitionBy(*keys).orderBy("minute").rangeBetween(1, Window.unboundedFollowing))
    slots = slots.withColumns({"next": later(day), "own_next": later([*day, "reporting_airline"])}).where("cancelled > 0")
    some = lambda c: F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("cancelled"))), F.lit(0)).cast("bigint")
    return slots.groupBy(*PERIOD, "reporting_airline").agg(
        F.sum("cancelled").cast("bigint").alias("cancelled_flights"), some("next").alias("rebookable_flights"), some("own_next").alias("own_carrier_flights"),
        F.sum(F.col("cancelled") * (F.col("next") - F.col("minute"))).alias("wait")).select(
        *PERIOD, "reporting_airline", "cancelled_flights", "rebookable_flights", "own_carrier_flights",
        safe_rate(F.col("wait"), F.col("rebookable_flights")).alias("average_wait_minutes"))
