"""Casts, blank handling and every validation rule, on rows built here (made up for the tests)."""

from __future__ import annotations

import pytest

from skyledger.functions.rules import AIRPORT_REASON_CODES, FLIGHT_REASON_CODES
from skyledger.operators import validation
from tests.builders import airport, airports_df, flight, flights_df


def _reasons(spark, **over):
    df = validation.classify_flights(flights_df(spark, [flight(**over)]))
    return df.collect()[0].rejection_reasons


@pytest.mark.parametrize("text,expected", [("1.0", None), ("1e2", None), ("0x10", None), (" 7 ", 7), ("-3", -3)])
def test_int_cast(spark, text, expected):
    df = validation.typed_flights(flights_df(spark, [flight(DayofMonth=text)]))
    assert df.collect()[0].DayofMonth == expected


@pytest.mark.parametrize("text,ok", [("NaN", True), ("1e2", True), ("x", False), (" 5.5 ", True)])
def test_double_cast(spark, text, ok):
    df = validation.typed_flights(flights_df(spark, [flight(dep=text)]))
    assert (df.collect()[0].DepDelay is not None) == ok


@pytest.mark.parametrize("text,ok", [("2025-01-05", True), ("2025", True), ("2025/01/05", False),
                                     ("2025-02-30", False), ("01/15/2025", False)])
def test_date_cast(spark, text, ok):
    df = validation.typed_flights(flights_df(spark, [flight(FlightDate=text)]))
    assert (df.collect()[0].FlightDate is not None) == ok


def test_flags_only_zero_or_one(spark):
    rows = [flight(cancelled=v) for v in ["1.00", "0", "2", "x"]]
    got = [r.Cancelled for r in validation.typed_flights(flights_df(spark, rows)).collect()]
    assert got == [True, False, None, None]


@pytest.mark.parametrize("over,code", [
    ({"Year": "x"}, "invalid_year"), ({"Year": "1999"}, "unexpected_year"),
    ({"Month": "x"}, "invalid_month"), ({"Month": "13"}, "unexpected_month"),
    ({"DayofMonth": "x"}, "invalid_day_of_month"), ({"DayOfWeek": None}, "invalid_day_of_week"),
    ({"FlightDate": "2025-02-30"}, "invalid_flight_date"), ({"Reporting_Airline": " "}, "missing_reporting_airline"),
    ({"Origin": None}, "missing_origin"), ({"Dest": ""}, "missing_destination"),
    ({"DOT_ID_Reporting_Airline": "x"}, "invalid_dot_id_reporting_airline"),
    ({"Flight_Number_Reporting_Airline": "1.5"}, "invalid_flight_number_reporting_airline"),
    ({"OriginAirportID": "x"}, "invalid_originairportid"), ({"DestAirportID": "x"}, "invalid_destairportid"),
    ({"cancelled": "2"}, "invalid_cancelled"), ({"diverted": "x"}, "invalid_diverted"),
    ({"dep": "x"}, "invalid_depdelay"), ({"DepDel15": "x"}, "invalid_depdel15"), ({"arr": "x"}, "invalid_arrdelay"),
    ({"ArrDelayMinutes": "x"}, "invalid_arrdelayminutes"), ({"ArrDel15": "x"}, "invalid_arrdel15"),
    ({"Flights": "0"}, "invalid_flights"), ({"Distance": "-1"}, "invalid_distance"),
])
def test_each_flight_rule(spark, over, code):
    assert _reasons(spark, **over) == [code]


def test_reasons_keep_rule_order(spark):
    got = _reasons(spark, Distance="-1", Year="x", Origin=None)
    assert got == ["invalid_year", "missing_origin", "invalid_distance"]
    assert [c for c in FLIGHT_REASON_CODES if c in got] == got


def test_blank_delay_is_allowed_and_null(spark):
    df = validation.accepted_flights(flights_df(spark, [flight(dep=" ", arr=None)]))
    r = df.collect()[0]
    assert r.DepDelay is None and r.ArrDelay is None


def test_untrimmed_codes_are_kept(spark):
    df = validation.accepted_flights(flights_df(spark, [flight(origin=" AAA", CRSDepTime="0005")]))
    r = df.collect()[0]
    assert r.Origin == " AAA" and r.CRSDepTime == "0005"


def test_repeated_rows_are_kept(spark):
    df = validation.accepted_flights(flights_df(spark, [flight(), flight()]))
    assert df.count() == 2


@pytest.mark.parametrize("over,code", [
    ({"AirportID": "0"}, "invalid_airport_id"), ({"Name": " "}, "missing_name"), ({"IATA": None}, "missing_iata"),
    ({"IATA": "ab1"}, "invalid_iata"), ({"Latitude": None}, "missing_latitude"),
    ({"Latitude": "x"}, "invalid_latitude"), ({"Latitude": "90.5"}, "latitude_out_of_range"),
    ({"Longitude": ""}, "missing_longitude"), ({"Longitude": "west"}, "invalid_longitude"),
    ({"Longitude": "-180.5"}, "longitude_out_of_range"), ({"Altitude": "1,204"}, "invalid_altitude"),
    ({"Timezone": "UTC-5"}, "invalid_timezone"), ({"type_": "heliport"}, "invalid_type"),
])
def test_each_airport_rule(spark, over, code):
    row = airport("AAA", **over)
    got = validation.classify_airports(airports_df(spark, [row])).collect()[0].rejection_reasons
    assert got == [code]
    assert code in AIRPORT_REASON_CODES


def test_airport_trimming_and_type_case(spark):
    df = validation.accepted_airports(airports_df(spark, [airport(" MXX ", type_=" Airport ", name=" X Field ")]))
    r = df.collect()[0]
    assert r.IATA == "MXX" and r.Name == "X Field" and r.Latitude == 40.0


def test_odd_tables_fire_every_rule(spark, odd):
    from skyledger.plans.inputs import StageInputs
    s = StageInputs(spark, odd)
    from pyspark.sql import functions as F
    seen = {r.r for r in s.classified_flights.select(F.explode("rejection_reasons").alias("r")).distinct().collect()}
    assert seen == set(FLIGHT_REASON_CODES)
