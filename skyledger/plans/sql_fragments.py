"""DuckDB SQL fragments that restate the validation rules and measures.

They back the reference SQL of each query (``*_sql.py`` beside the query
modules), which the test suite runs in DuckDB over the same Parquet tables
to check the Spark results.  Casts follow Spark's ``try_cast`` on the data's
forms: an int is an optional sign and digits, a double any number or NaN,
a date a real ``yyyy-MM-dd`` day; surrounding spaces are allowed.
"""

from __future__ import annotations

from skyledger.functions.rules import (
    AIRPORT_COLUMNS,
    FLIGHT_DATE_COLUMNS,
    FLIGHT_DOUBLE_COLUMNS,
    FLIGHT_FLAG_COLUMNS,
    FLIGHT_INT_COLUMNS,
    FLIGHT_SOURCE_COLUMNS,
)


def sql_int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def sql_double(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def sql_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN TRY_CAST(trim({c}) AS DATE) END)")


def sql_blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def sql_flag(c: str) -> str:
    return f"(CASE WHEN {sql_double(c)} = 1 THEN true WHEN {sql_double(c)} = 0 THEN false END)"


def _reasons(pairs: list[tuple[str, str]]) -> str:
    items = ",\n    ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in pairs)
    return f"list_filter([\n    {items}\n  ], lambda x: x IS NOT NULL)"


def _flight_reason_pairs() -> list[tuple[str, str]]:
    def bad_flag(c):
        return f"({sql_double(c)} IS NULL OR {sql_double(c)} NOT IN (0, 1))"

    def opt(c):
        return f"(NOT {sql_blank(c)} AND {sql_double(c)} IS NULL)"

    y, m = sql_int("Year"), sql_int("Month")
    return [
        ("invalid_year", f"{y} IS NULL"),
        ("unexpected_year", f"{y} IS NOT NULL AND {y} <> file_year"),
        ("invalid_month", f"{m} IS NULL"),
        ("unexpected_month", f"{m} IS NOT NULL AND {m} <> file_month"),
        ("invalid_day_of_month", f"{sql_int('DayofMonth')} IS NULL"),
        ("invalid_day_of_week", f"{sql_int('DayOfWeek')} IS NULL"),
        ("invalid_flight_date", f"{sql_date('FlightDate')} IS NULL"),
        ("missing_reporting_airline", sql_blank("Reporting_Airline")),
        ("missing_origin", sql_blank("Origin")),
        ("missing_destination", sql_blank("Dest")),
        ("invalid_dot_id_reporting_airline", f"{sql_int('DOT_ID_Reporting_Airline')} IS NULL"),
        ("invalid_flight_number_reporting_airline", f"{sql_int('Flight_Number_Reporting_Airline')} IS NULL"),
        ("invalid_originairportid", f"{sql_int('OriginAirportID')} IS NULL"),
        ("invalid_destairportid", f"{sql_int('DestAirportID')} IS NULL"),
        ("invalid_cancelled", bad_flag("Cancelled")),
        ("invalid_diverted", bad_flag("Diverted")),
        ("invalid_depdelay", opt("DepDelay")),
        ("invalid_depdel15", opt("DepDel15")),
        ("invalid_arrdelay", opt("ArrDelay")),
        ("invalid_arrdelayminutes", opt("ArrDelayMinutes")),
        ("invalid_arrdel15", opt("ArrDel15")),
        ("invalid_flights", f"({sql_double('Flights')} IS NULL OR {sql_double('Flights')} <= 0)"),
        ("invalid_distance", f"({sql_double('Distance')} IS NULL OR {sql_double('Distance')} < 0)"),
    ]


def _airport_reason_pairs() -> list[tuple[str, str]]:
    def t(c):
        return f"trim({c})"
    aid = sql_int(t("AirportID"))
    lat, lon = sql_double(t("Latitude")), sql_double(t("Longitude"))
    return [
        ("invalid_airport_id", f"({aid} IS NULL OR {aid} <= 0)"),
        ("missing_name", sql_blank("Name")),
        ("missing_iata", sql_blank("IATA")),
        ("invalid_iata", f"(NOT {sql_blank('IATA')} AND NOT regexp_full_match(trim(IATA), '[A-Z]{{3}}'))"),
        ("missing_latitude", sql_blank("Latitude")),
        ("invalid_latitude", f"(NOT {sql_blank('Latitude')} AND {lat} IS NULL)"),
        ("latitude_out_of_range", f"({lat} IS NOT NULL AND ({lat} < -90 OR {lat} > 90))"),
        ("missing_longitude", sql_blank("Longitude")),
        ("invalid_longitude", f"(NOT {sql_blank('Longitude')} AND {lon} IS NULL)"),
        ("longitude_out_of_range", f"({lon} IS NOT NULL AND ({lon} < -180 OR {lon} > 180))"),
        ("invalid_altitude", f"(NOT {sql_blank('Altitude')} AND {sql_int(t('Altitude'))} IS NULL)"),
        ("invalid_timezone", f"(NOT {sql_blank('Timezone')} AND {sql_double(t('Timezone'))} IS NULL)"),
        ("invalid_type", f"({sql_blank('Type')} OR lower(trim(Type)) <> 'airport')"),
    ]


def _typed(c: str) -> str:
    if c in FLIGHT_INT_COLUMNS:
        return f"{sql_int(c)} AS {c}"
    if c in FLIGHT_DOUBLE_COLUMNS:
        return f"{sql_double(c)} AS {c}"
    if c in FLIGHT_DATE_COLUMNS:
        return f"{sql_date(c)} AS {c}"
    if c in FLIGHT_FLAG_COLUMNS:
        return f"{sql_flag(c)} AS {c}"
    return c


ACCEPTED_SOURCE_COLUMNS = [c for c in FLIGHT_SOURCE_COLUMNS if c not in ("Year", "Month")]

CLASSIFIED_FLIGHTS_CTE = (
    "classified AS (SELECT *, " + _reasons(_flight_reason_pairs()) + " AS rejection_reasons FROM flight_rows)")

ACCEPTED_FLIGHTS_CTE = (
    "accepted AS (SELECT CAST(file_year AS INTEGER) AS report_year, CAST(file_month AS INTEGER) AS report_month, "
    "source_file, " + ", ".join(_typed(c) for c in ACCEPTED_SOURCE_COLUMNS)
    + " FROM classified WHERE len(rejection_reasons) = 0)")

CLASSIFIED_AIRPORTS_CTE = (
    "airports_classified AS (SELECT " + ", ".join(AIRPORT_COLUMNS) + ", "
    + _reasons(_airport_reason_pairs()) + " AS rejection_reasons FROM airport_rows)")

ACCEPTED_AIRPORTS_CTE = (
    "airports AS (SELECT "
    + ", ".join(
        f"{sql_int('trim(' + c + ')')} AS {c}" if c in ("AirportID", "Altitude")
        else f"{sql_double('trim(' + c + ')')} AS {c}" if c in ("Latitude", "Longitude", "Timezone")
        else f"trim({c}) AS {c}" for c in AIRPORT_COLUMNS)
    + " FROM airports_classified WHERE len(rejection_reasons) = 0 AND NOT EXISTS (SELECT 1 FROM airports_classified "
    "WHERE len(rejection_reasons) = 0 GROUP BY trim(IATA) HAVING count(*) > 1))")

ENRICHED_CTE = (
    "enriched AS (SELECT a.*, o.Name AS OriginAirportName, o.Country AS OriginAirportCountry, "
    "o.Latitude AS OriginLatitude, o.Longitude AS OriginLongitude, o.TzDatabaseTimezone AS OriginTzDatabaseTimezone, "
    "d.Name AS DestAirportName, d.Country AS DestAirportCountry, d.Latitude AS DestLatitude, "
    "d.Longitude AS DestLongitude, d.TzDatabaseTimezone AS DestTzDatabaseTimezone, "
    "o.IATA IS NOT NULL AS OriginAirportMatched, d.IATA IS NOT NULL AS DestAirportMatched "
    "FROM accepted a LEFT JOIN airports o ON a.Origin = o.IATA LEFT JOIN airports d ON a.Dest = d.IATA)")

WITH_ACCEPTED = f"WITH {CLASSIFIED_FLIGHTS_CTE},\n{ACCEPTED_FLIGHTS_CTE}"
WITH_ENRICHED = (f"WITH {CLASSIFIED_FLIGHTS_CTE},\n{ACCEPTED_FLIGHTS_CTE},\n{CLASSIFIED_AIRPORTS_CTE},\n"
                 f"{ACCEPTED_AIRPORTS_CTE},\n{ENRICHED_CTE}")


def measure_aggs(delay: str = "ArrDelay", threshold: int = 15) -> str:
    """The five counts and the mean delay, as DuckDB aggregates."""
    res = f"(NOT Cancelled AND {delay} IS NOT NULL)"
    return (f"count(*) AS scheduled_flights, CAST(count_if(NOT Cancelled) AS BIGINT) AS operated_flights, "
            f"CAST(count_if({res}) AS BIGINT) AS arrival_result_flights, "
            f"CAST(count_if({res} AND {delay} >= {threshold}) AS BIGINT) AS delayed_flights, "
            f"CAST(count_if(Cancelled) AS BIGINT) AS cancelled_flights, "
            f"avg(CASE WHEN {res} THEN {delay} END) AS average_arrival_delay_minutes")


RATES = ("CASE WHEN arrival_result_flights > 0 THEN delayed_flights / arrival_result_flights END "
         "AS arrival_delay_rate, "
         "CASE WHEN scheduled_flights > 0 THEN cancelled_flights / scheduled_flights END AS cancellation_rate")

MEASURES = ("scheduled_flights, operated_flights, arrival_result_flights, delayed_flights, cancelled_flights, "
            "average_arrival_delay_minutes, " + RATES)

SEASON = ("CASE WHEN report_month IN (12, 1, 2) THEN 'winter' WHEN report_month IN (3, 4, 5) THEN 'spring' "
          "WHEN report_month IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END")


def round2(x: str) -> str:
    """Round half up to 2 places on the shortest decimal form of a double, as Spark does."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"
