"""Small raw inputs built inside tests.

All flights and airports here are made up for the tests; codes like AAA,
BBB, CCC and ZZZ are not real airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.rules import AIRPORT_COLUMNS, FLIGHT_SOURCE_COLUMNS

FLIGHT_SCHEMA = ", ".join(f"{c} string" for c in FLIGHT_SOURCE_COLUMNS) + \
    ", source_file string, file_year int, file_month int"
AIRPORT_SCHEMA = ", ".join(f"{c} string" for c in AIRPORT_COLUMNS)


def flight(carrier="XA", origin="AAA", dest="BBB", dep="0", arr="0", cancelled="0.00", code=None,
           diverted="0.00", year=2025, month=1, day=15, source=None, **over) -> dict:
    row = {
        "Year": str(year), "Month": str(month), "DayofMonth": str(day), "DayOfWeek": "3",
        "FlightDate": f"{year}-{month:02d}-{day:02d}", "Reporting_Airline": carrier,
        "DOT_ID_Reporting_Airline": "19000", "Flight_Number_Reporting_Airline": "100",
        "OriginAirportID": "10001", "Origin": origin, "OriginCityName": "Springfield, ST", "OriginState": "ST",
        "DestAirportID": "10002", "Dest": dest, "DestCityName": "Shelbyville, ST", "DestState": "ST",
        "CRSDepTime": "0905", "DepTimeBlk": "0900-0959", "DepDelay": dep, "DepDel15": None,
        "ArrDelay": arr, "ArrDelayMinutes": None, "ArrDel15": None, "Cancelled": cancelled,
        "CancellationCode": code, "Diverted": diverted, "Flights": "1.00", "Distance": "500.00",
        "source_file": source or f"landing/flights/{year}-{month:02d}/test_{year}{month:02d}.csv",
        "file_year": year, "file_month": month,
    }
    row.update(over)
    return row


def flights_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = FLIGHT_SOURCE_COLUMNS + ["source_file", "file_year", "file_month"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], FLIGHT_SCHEMA)


def airport(iata, name=None, lat="40.0", lon="-75.0", type_="airport", airport_id="1", **over) -> dict:
    row = {"AirportID": airport_id, "Name": name or f"{iata} Field", "City": "Springfield", "Country": "Testland",
           "IATA": iata, "ICAO": f"K{iata}", "Latitude": lat, "Longitude": lon, "Altitude": "100",
           "Timezone": "-5", "DST": "A", "TzDatabaseTimezone": "America/New_York", "Type": type_,
           "Source": "test"}
    row.update(over)
    return row


def airports_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in AIRPORT_COLUMNS) for r in rows], AIRPORT_SCHEMA)


def golden_flights(spark: SparkSession) -> DataFrame:
    """Eight hand-checkable flights of January 2025 (threshold 15)."""
    return flights_df(spark, [
        flight("XA", "AAA", "BBB", dep="20", arr="15"),
        flight("XA", "AAA", "BBB", dep="0", arr="14"),
        flight("XA", "AAA", "BBB", dep=None, arr=None, cancelled="1.00", code="B"),
        flight("XA", "BBB", "AAA", dep="-5", arr="-11"),
        flight("XB", "AAA", "CCC", dep="30", arr=None, diverted="1.00"),
        flight("XB", "BBB", "ZZZ", dep="15", arr="42"),
        flight("XB", "BBB", "AAA", dep=None, arr="99", cancelled="1.00"),
        flight("XC", "CCC", "AAA", dep=None, arr=None, cancelled="1.00", code="B"),
    ])


def golden_airports(spark: SparkSession) -> DataFrame:
    return airports_df(spark, [airport("AAA", airport_id="1"), airport("BBB", airport_id="2", lat="41.0"),
                               airport("CCC", airport_id="3", lat="42.0")])
