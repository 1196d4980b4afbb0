"""Monthly summary tables of flight outcomes.

All summaries group by the period, so one job covers any number of months.
Inputs are accepted (typed) flights, or enriched flights where airport
attributes are needed.  Repeated flights are counted every time they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    COUNT_COLUMNS,
    DEFAULT_DELAY_THRESHOLD,
    MEASURE_COLUMNS,
    measures,
    outcome_aggs,
    rollup_measures,
    safe_rate,
    season_of,
    with_rates,
)
from skyledger.operators.validation import PERIOD


def carrier_summary(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per period and carrier (``Reporting_Airline`` as given): the eight measures."""
    return measures(flights, PERIOD + [F.col("Reporting_Airline").alias("reporting_airline")], threshold)


def month_summary(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """One row per period with accepted flights: its season and the eight measures."""
    m = measures(flights, PERIOD, threshold)
    return m.select(*PERIOD, season_of("report_month").alias("season"), *MEASURE_COLUMNS)


def season_summary(months: DataFrame) -> DataFrame:
    """Per year and season, from month_summary rows: months included, summed counts, re-derived rates.

    The mean is weighted by each month's arrival results.  Winter of a year
    holds its January, February and December.
    """
    return rollup_measures(months, ["report_year", "season"], [F.count(F.lit(1)).cast("int").alias("included_months")])


_DEPARTURE_NAMES = {
    "scheduled_flights": "scheduled_departures",
    "operated_flights": "operated_departures",
    "arrival_result_flights": "departure_result_flights",
    "delayed_flights": "delayed_departures",
    "cancelled_flights": "cancelled_departures",
    "average_arrival_delay_minutes": "average_departure_delay_minutes",
}
_ARRIVAL_NAMES = {
    "scheduled_flights": "scheduled_arrivals",
    "operated_flights": "operated_arrivals",
    "arrival_result_flights": "arrival_result_flights",
    "delayed_flights": "delayed_arrivals",
    "cancelled_flights": "cancelled_arrivals",
    "average_arrival_delay_minutes": "average_arrival_delay_minutes",
}
_AIRPORT_COUNTS = ["scheduled_departures", "operated_departures", "departure_result_flights",
                   "delayed_departures", "cancelled_departures", "scheduled_arrivals",
                   "operated_arrivals", "arrival_result_flights", "delayed_arrivals",
                   "cancelled_arrivals"]

AIRPORT_SUMMARY_COLUMNS = (PERIOD + ["airport", "airport_name", "latitude", "longitude"]
                           + _AIRPORT_COUNTS
                           + ["average_departure_delay_minutes", "average_arrival_delay_minutes",
                              "departure_delay_rate", "arrival_delay_rate",
                              "departure_cancellation_rate", "arrival_cancellation_rate"])


def _merge_airport_sides(dep: DataFrame, arr: DataFrame, attributes: DataFrame) -> DataFrame:
    """Full outer join of departure and arrival sides per (period, airport); a missing side counts zero."""
    return _airport_rows(dep.join(arr, PERIOD + ["airport"], "full"), attributes)


def _airport_rows(both: DataFrame, attributes: DataFrame) -> DataFrame:
    """Airport summary rows from the counts and means of both sides."""
    out = both.select(
        *PERIOD, "airport",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _AIRPORT_COUNTS],
        "average_departure_delay_minutes", "average_arrival_delay_minutes")
    out = attach_attributes(out, attributes, "airport", ("airport_name", "latitude", "longitude"))
    return out.select(
        *AIRPORT_SUMMARY_COLUMNS[:-4],
        safe_rate(F.col("delayed_departures"), F.col("departure_result_flights")).alias("departure_delay_rate"),
        safe_rate(F.col("delayed_arrivals"), F.col("arrival_result_flights")).alias("arrival_delay_rate"),
        safe_rate(F.col("cancelled_departures"), F.col("scheduled_departures")).alias("departure_cancellation_rate"),
        safe_rate(F.col("cancelled_arrivals"), F.col("scheduled_arrivals")).alias("arrival_cancellation_rate"),
    )


def airport_attributes(airports: DataFrame) -> DataFrame:
    """Per IATA code: name, latitude and longitude, for labelling aggregated rows."""
    return airports.select(F.col("IATA").alias("code"), F.col("Name").alias("name"),
                           F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"))


def attach_attributes(df: DataFrame, attributes: DataFrame, code_col: str, names: tuple[str, str, str]) -> DataFrame:
    """Left-join airport name and coordinates onto aggregated rows by exact code.

    Attributes depend only on the airport code, so they are joined after
    aggregating: the join sees one row per airport and period, not one per
    flight, and no text is carried through the aggregation buffers.
    """
    key = f"_{code_col}_code"
    a = attributes.select(F.col("code").alias(key), F.col("name").alias(names[0]),
                          F.col("latitude").alias(names[1]), F.col("longitude").alias(names[2]))
    return df.join(a, F.col(code_col) == F.col(key), "left").drop(key)


def airport_summary(flights: DataFrame, attributes: DataFrame,
                    threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Departure measures by Origin (on DepDelay) and arrival measures by Dest, merged per airport.

    A cancelled flight counts at both of its ends.  A side without flights has
    zero counts and NULL means and rates.  Name and coordinates are those of
    the accepted airport with exactly this code (NULL when none matches).
    """
    # One row for each end of a flight, so that flights are read and shuffled once.
    ends = flights.select(*PERIOD, "Cancelled", F.explode(F.array(
        F.struct(F.col("Origin").alias("airport"), F.lit(True).alias("departs"), F.col("DepDelay").alias("delay")),
        F.struct(F.col("Dest").alias("airport"), F.lit(False).alias("departs"), F.col("ArrDelay").alias("delay")))).alias("end"))
    sides = ends.select(*PERIOD, "Cancelled", "end.*").groupBy(*PERIOD, "airport", "departs").agg(*outcome_aggs("delay", threshold))
    side = lambda departs, names: [F.max(F.when(F.col("departs") == departs, F.col(c))).alias(n) for c, n in names.items()]
    both = sides.groupBy(*PERIOD, "airport").agg(*side(True, _DEPARTURE_NAMES), *side(False, _ARRIVAL_NAMES))
    return _airport_rows(both, attributes)


def airport_connectivity(flights: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per period and origin: scheduled and operated departures, exact distinct destinations and carriers.

    Flights are first reduced to one row per (period, origin, destination,
    carrier); the two distinct counts then run over that much smaller set.
    Cancelled flights are included.
    """
    cells = flights.groupBy(*PERIOD, "Origin", "Dest", "Reporting_Airline").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("Cancelled")).alias("operated"))
    return _connectivity(cells, attributes)


def _connectivity(cells: DataFrame, attributes: DataFrame) -> DataFrame:
    g = cells.groupBy(*PERIOD, F.col("Origin").alias("airport")).agg(
        F.sum("n").cast("bigint").alias("scheduled_departures"),
        F.sum("operated").cast("bigint").alias("operated_departures"),
        F.count_distinct("Dest").cast("bigint").alias("unique_destinations"),
        F.count_distinct("Reporting_Airline").cast("bigint").alias("unique_carriers"))
    g = attach_attributes(g, attributes, "airport", ("airport_name", "latitude", "longitude"))
    return g.select(*PERIOD, "airport", "airport_name", "latitude", "longitude", "scheduled_departures",
                    "operated_departures", "unique_destinations", "unique_carriers")


ROUTE_SUMMARY_COLUMNS = (PERIOD + ["origin", "destination", "origin_airport_name",
                                   "destination_airport_name", "origin_latitude", "origin_longitude",
                                   "destination_latitude", "destination_longitude"]
                         + COUNT_COLUMNS
                         + ["average_arrival_delay_minutes", "average_distance_miles",
                            "arrival_delay_rate", "cancellation_rate"])


def _route_attributes(df: DataFrame, attributes: DataFrame) -> DataFrame:
    df = attach_attributes(df, attributes, "origin", ("origin_airport_name", "origin_latitude", "origin_longitude"))
    df = attach_attributes(df, attributes, "destination",
                           ("destination_airport_name", "destination_latitude", "destination_longitude"))
    return df.select(*ROUTE_SUMMARY_COLUMNS)


def route_summary(flights: DataFrame, attributes: DataFrame,
                  threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per period and directed route: measures, mean distance (cancelled included), endpoint attributes."""
    m = measures(flights, PERIOD + [F.col("Origin").alias("origin"), F.col("Dest").alias("destination")],
                 threshold, extra=[F.avg("Distance").alias("average_distance_miles")])
    return _route_attributes(m, attributes)


def cancellation_summary(flights: DataFrame) -> DataFrame:
    """Per period and trimmed cancellation code: cancelled flights, the period total and the share.

    A NULL or blank code becomes ``UNKNOWN``; case is kept.  Shares are taken
    over the already aggregated rows, a handful per period.
    """
    code = F.coalesce(F.nullif(F.trim(F.col("CancellationCode")), F.lit("")), F.lit("UNKNOWN"))
    per_code = (flights.where(F.col("Cancelled"))
                .groupBy(*PERIOD, code.alias("cancellation_code"))
                .agg(F.count(F.lit(1)).alias("cancelled_flights")))
    total = F.sum("cancelled_flights").over(Window.partitionBy(*PERIOD)).cast("bigint")
    return (per_code.withColumn("all_cancelled_flights", total)
            .withColumn("cancellation_share",
                        safe_rate(F.col("cancelled_flights"), F.col("all_cancelled_flights"))))


# ------------------------------------------------------------ other groupings

def carrier_season_summary(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per year, season and carrier: distinct months with flights and the measures over them."""
    f = flights.withColumn("season", season_of("report_month"))
    return measures(f, ["report_year", "season", F.col("Reporting_Airline").alias("reporting_airline")],
                    threshold,
                    extra=[F.count_distinct("report_month").cast("int").alias("included_months")])


def carrier_airport_measures(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per period, carrier and origin airport: the measures."""
    return measures(flights, PERIOD + [F.col("Reporting_Airline").alias("reporting_airline"),
                                       F.col("Origin").alias("origin")], threshold)


def departure_block_delays(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per scheduled departure hour block (text as given, NULL its own group), over all periods."""
    return measures(flights, [F.col("DepTimeBlk").alias("dep_time_block")], threshold)


def weekday_delays(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per period and day of week (1 Monday .. 7 Sunday, other values their own groups)."""
    return measures(flights, PERIOD + [F.col("DayOfWeek").alias("day_of_week")], threshold)


def period_index(year: str = "report_year", month: str = "report_month"):
    return F.col(year) * 12 + F.col(month) - 1


def carrier_range_rollup(flights: DataFrame, first: tuple[int, int] | None = None,
                         last: tuple[int, int] | None = None,
                         threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per carrier: measures over every accepted flight whose period lies in [first, last]."""
    f = flights
    if first is not None:
        f = f.where(period_index() >= first[0] * 12 + first[1] - 1)
    if last is not None:
        f = f.where(period_index() <= last[0] * 12 + last[1] - 1)
    return measures(f, [F.col("Reporting_Airline").alias("reporting_airline")], threshold)


# ------------------------------------------------------------ shared cells
#
# A job that builds several monthly tables reads the flights once: it first
# aggregates them into cells keyed by (period, origin, destination, carrier,
# cancellation code) holding additive sums, and rolls every table up from
# the cells.  Cells are bounded by routes x carriers x codes per month, far
# fewer than flights, and Spark combines them inside each task before the
# shuffle, so a hub airport or a large carrier adds partial rows, not skew.

CELL_KEYS = PERIOD + ["Origin", "Dest", "Reporting_Airline", "cancellation_code"]


def cancellation_code():
    """Trimmed cancellation code; NULL or blank becomes UNKNOWN, case is kept."""
    return F.coalesce(F.nullif(F.trim(F.col("CancellationCode")), F.lit("")), F.lit("UNKNOWN"))


def flight_cells(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Additive per-cell sums from which every monthly table is rolled up (numeric buffers only)."""
    t = F.lit(float(threshold))
    cancelled, arr, dep = F.col("Cancelled"), F.col("ArrDelay"), F.col("DepDelay")
    arr_res, dep_res = ~cancelled & arr.isNotNull(), ~cancelled & dep.isNotNull()
    return flights.groupBy(*PERIOD, "Origin", "Dest", "Reporting_Airline",
                           F.when(cancelled, cancellation_code()).alias("cancellation_code")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~cancelled).alias("operated"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(arr_res).alias("arr_results"),
        F.count_if(arr_res & (arr >= t)).alias("arr_delayed"),
        F.sum(F.when(arr_res, arr)).alias("arr_delay_sum"),
        F.count_if(dep_res).alias("dep_results"),
        F.count_if(dep_res & (dep >= t)).alias("dep_delayed"),
        F.sum(F.when(dep_res, dep)).alias("dep_delay_sum"),
        F.sum("Distance").alias("distance_sum"),
        F.count("Distance").alias("distance_n"))


def _cell_sums(side: str = "arr") -> list:
    return [F.sum("n").cast("bigint").alias("scheduled_flights"),
            F.sum("operated").cast("bigint").alias("operated_flights"),
            F.sum(f"{side}_results").cast("bigint").alias("arrival_result_flights"),
            F.sum(f"{side}_delayed").cast("bigint").alias("delayed_flights"),
            F.sum("cancelled").cast("bigint").alias("cancelled_flights"),
            F.sum(f"{side}_delay_sum").alias("_delay_sum")]


def _cell_measures(agg: DataFrame, keys: list[str]) -> DataFrame:
    mean = F.when(F.col("arrival_result_flights") > 0, F.col("_delay_sum") / F.col("arrival_result_flights"))
    return with_rates(agg.withColumn("average_arrival_delay_minutes", mean)).select(*keys, *MEASURE_COLUMNS)


def carrier_summary_from_cells(cells: DataFrame) -> DataFrame:
    keys = PERIOD + ["reporting_airline"]
    agg = cells.groupBy(*PERIOD, F.col("Reporting_Airline").alias("reporting_airline")).agg(*_cell_sums())
    return _cell_measures(agg, keys)


def month_summary_from_cells(cells: DataFrame) -> DataFrame:
    m = _cell_measures(cells.groupBy(*PERIOD).agg(*_cell_sums()), PERIOD)
    return m.select(*PERIOD, season_of("report_month").alias("season"), *MEASURE_COLUMNS)


def airport_summary_from_cells(cells: DataFrame, attributes: DataFrame) -> DataFrame:
    dep = cells.groupBy(*PERIOD, F.col("Origin").alias("airport")).agg(
        F.sum("n").alias("scheduled_departures"), F.sum("operated").alias("operated_departures"),
        F.sum("dep_results").alias("departure_result_flights"), F.sum("dep_delayed").alias("delayed_departures"),
        F.sum("cancelled").alias("cancelled_departures"), F.sum("dep_delay_sum").alias("_dep_sum"))
    arr = cells.groupBy(*PERIOD, F.col("Dest").alias("airport")).agg(
        F.sum("n").alias("scheduled_arrivals"), F.sum("operated").alias("operated_arrivals"),
        F.sum("arr_results").alias("arrival_result_flights"), F.sum("arr_delayed").alias("delayed_arrivals"),
        F.sum("cancelled").alias("cancelled_arrivals"), F.sum("arr_delay_sum").alias("_arr_sum"))
    dep = dep.withColumn("average_departure_delay_minutes",
                         F.when(F.col("departure_result_flights") > 0,
                                F.col("_dep_sum") / F.col("departure_result_flights"))).drop("_dep_sum")
    arr = arr.withColumn("average_arrival_delay_minutes",
                         F.when(F.col("arrival_result_flights") > 0,
                                F.col("_arr_sum") / F.col("arrival_result_flights"))).drop("_arr_sum")
    return _merge_airport_sides(dep, arr, attributes)


def airport_connectivity_from_cells(cells: DataFrame, attributes: DataFrame) -> DataFrame:
    return _connectivity(cells, attributes)


def route_summary_from_cells(cells: DataFrame, attributes: DataFrame) -> DataFrame:
    keys = PERIOD + ["origin", "destination"]
    agg = cells.groupBy(*PERIOD, F.col("Origin").alias("origin"), F.col("Dest").alias("destination")).agg(
        (F.sum("distance_sum") / F.sum("distance_n")).alias("average_distance_miles"), *_cell_sums())
    return _route_attributes(_cell_measures(agg, keys + ["average_distance_miles"]), attributes)


def cancellation_summary_from_cells(cells: DataFrame) -> DataFrame:
    per_code = (cells.where(F.col("cancellation_code").isNotNull())
                .groupBy(*PERIOD, "cancellation_code").agg(F.sum("cancelled").cast("bigint").alias("cancelled_flights")))
    total = F.sum("cancelled_flights").over(Window.partitionBy(*PERIOD)).cast("bigint")
    return (per_code.withColumn("all_cancelled_flights", total)
            .withColumn("cancellation_share",
                        safe_rate(F.col("cancelled_flights"), F.col("all_cancelled_flights"))))


def diversion_summary(flights: DataFrame) -> DataFrame:
    """Per period and carrier: operated flights, diverted flights and the diversion rate (diverted / operated)."""
    g = flights.groupBy(*PERIOD, F.col("Reporting_Airline").alias("reporting_airline")).agg(
        F.count_if(~F.col("Cancelled")).cast("bigint").alias("operated_flights"),
        F.count_if(~F.col("Cancelled") & F.col("Diverted")).cast("bigint").alias("diverted_flights"))
    return g.withColumn("diversion_rate", safe_rate(F.col("diverted_flights"), F.col("operated_flights")))
