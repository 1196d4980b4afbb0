"""Validation rules for raw flight and airport records.

A rule is a ``(code, condition)`` pair; the condition is a Column that is true
when the record breaks the rule.  ``reasons`` turns an ordered rule list into
an ``array<string>`` of every broken rule, in rule order, so one pass over the
data classifies every record and keeps all of its reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.casts import is_blank, try_date, try_double, try_int

# The 28 source columns every flight file must carry, in file order.
FLIGHT_SOURCE_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "FlightDate",
    "Reporting_Airline", "DOT_ID_Reporting_Airline", "Flight_Number_Reporting_Airline",
    "OriginAirportID", "Origin", "OriginCityName", "OriginState",
    "DestAirportID", "Dest", "DestCityName", "DestState",
    "CRSDepTime", "DepTimeBlk", "DepDelay", "DepDel15",
    "ArrDelay", "ArrDelayMinutes", "ArrDel15", "Cancelled",
    "CancellationCode", "Diverted", "Flights", "Distance",
]

FLIGHT_INT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DOT_ID_Reporting_Airline",
    "Flight_Number_Reporting_Airline", "OriginAirportID", "DestAirportID",
]
FLIGHT_DOUBLE_COLUMNS = [
    "DepDelay", "DepDel15", "ArrDelay", "ArrDelayMinutes", "ArrDel15", "Flights", "Distance",
]
FLIGHT_DATE_COLUMNS = ["FlightDate"]
FLIGHT_FLAG_COLUMNS = ["Cancelled", "Diverted"]

# The 14 fields of a raw airport record, in file order.
AIRPORT_COLUMNS = [
    "AirportID", "Name", "City", "Country", "IATA", "ICAO", "Latitude", "Longitude",
    "Altitude", "Timezone", "DST", "TzDatabaseTimezone", "Type", "Source",
]
AIRPORT_INT_COLUMNS = ["AirportID", "Altitude"]
AIRPORT_DOUBLE_COLUMNS = ["Latitude", "Longitude", "Timezone"]


def reasons(rules: list[tuple[str, Column]]) -> Column:
    """array of the codes whose condition is true, in rule order (never NULL).

    Built as a concatenation of one- or zero-element arrays, which keeps the
    whole classification inside whole-stage code generation (a lambda-based
    array function would force row-by-row interpretation of the stage).
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(code))).otherwise(empty)
                      for code, cond in rules])


def breaks_any(rules: list[tuple[str, Column]]) -> Column:
    """True when at least one rule is broken (never NULL)."""
    out = None
    for _, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        out = c if out is None else out | c
    return out


def flight_rules(year_col: str = "file_year", month_col: str = "file_month") -> list[tuple[str, Column]]:
    """The 23 flight rules, in order.  The expected period comes from the file, not the row."""
    year, month = try_int("Year"), try_int("Month")

    def bad_flag(c: str) -> Column:
        d = try_double(c)
        return d.isNull() | ~d.isin(0.0, 1.0)

    def bad_optional_double(c: str) -> Column:
        return ~is_blank(c) & try_double(c).isNull()

    flights, distance = try_double("Flights"), try_double("Distance")
    return [
        ("invalid_year", year.isNull()),
        ("unexpected_year", year.isNotNull() & (year != F.col(year_col))),
        ("invalid_month", month.isNull()),
        ("unexpected_month", month.isNotNull() & (month != F.col(month_col))),
        ("invalid_day_of_month", try_int("DayofMonth").isNull()),
        ("invalid_day_of_week", try_int("DayOfWeek").isNull()),
        ("invalid_flight_date", try_date("FlightDate").isNull()),
        ("missing_reporting_airline", is_blank("Reporting_Airline")),
        ("missing_origin", is_blank("Origin")),
        ("missing_destination", is_blank("Dest")),
        ("invalid_dot_id_reporting_airline", try_int("DOT_ID_Reporting_Airline").isNull()),
        ("invalid_flight_number_reporting_airline", try_int("Flight_Number_Reporting_Airline").isNull()),
        ("invalid_originairportid", try_int("OriginAirportID").isNull()),
        ("invalid_destairportid", try_int("DestAirportID").isNull()),
        ("invalid_cancelled", bad_flag("Cancelled")),
        ("invalid_diverted", bad_flag("Diverted")),
        ("invalid_depdelay", bad_optional_double("DepDelay")),
        ("invalid_depdel15", bad_optional_double("DepDel15")),
        ("invalid_arrdelay", bad_optional_double("ArrDelay")),
        ("invalid_arrdelayminutes", bad_optional_double("ArrDelayMinutes")),
        ("invalid_arrdel15", bad_optional_double("ArrDel15")),
        ("invalid_flights", flights.isNull() | (flights <= 0)),
        ("invalid_distance", distance.isNull() | (distance < 0)),
    ]


# Flight rejection codes, in rule order.
FLIGHT_REASON_CODES = [
    "invalid_year", "unexpected_year", "invalid_month", "unexpected_month",
    "invalid_day_of_month", "invalid_day_of_week", "invalid_flight_date",
    "missing_reporting_airline", "missing_origin", "missing_destination",
    "invalid_dot_id_reporting_airline", "invalid_flight_number_reporting_airline",
    "invalid_originairportid", "invalid_destairportid",
    "invalid_cancelled", "invalid_diverted",
    "invalid_depdelay", "invalid_depdel15", "invalid_arrdelay", "invalid_arrdelayminutes",
    "invalid_arrdel15", "invalid_flights", "invalid_distance",
]


def airport_rules() -> list[tuple[str, Column]]:
    """The 13 airport rules, in order.  Casts apply to trimmed text."""
    def t(c: str) -> Column:
        return F.trim(F.col(c))

    airport_id = try_int(t("AirportID"))
    iata = t("IATA")
    lat, lon = try_double(t("Latitude")), try_double(t("Longitude"))
    return [
        ("invalid_airport_id", airport_id.isNull() | (airport_id <= 0)),
        ("missing_name", is_blank("Name")),
        ("missing_iata", is_blank("IATA")),
        ("invalid_iata", ~is_blank("IATA") & ~iata.rlike("^[A-Z]{3}$")),
        ("missing_latitude", is_blank("Latitude")),
        ("invalid_latitude", ~is_blank("Latitude") & lat.isNull()),
        ("latitude_out_of_range", lat.isNotNull() & ((lat < -90.0) | (lat > 90.0))),
        ("missing_longitude", is_blank("Longitude")),
        ("invalid_longitude", ~is_blank("Longitude") & lon.isNull()),
        ("longitude_out_of_range", lon.isNotNull() & ((lon < -180.0) | (lon > 180.0))),
        ("invalid_altitude", ~is_blank("Altitude") & try_int(t("Altitude")).isNull()),
        ("invalid_timezone", ~is_blank("Timezone") & try_double(t("Timezone")).isNull()),
        ("invalid_type", is_blank("Type") | (F.lower(t("Type")) != "airport")),
    ]


# Airport rejection codes, in rule order.
AIRPORT_REASON_CODES = [
    "invalid_airport_id", "missing_name", "missing_iata", "invalid_iata",
    "missing_latitude", "invalid_latitude", "latitude_out_of_range",
    "missing_longitude", "invalid_longitude", "longitude_out_of_range",
    "invalid_altitude", "invalid_timezone", "invalid_type",
]
