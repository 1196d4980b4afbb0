"""Attach airport details to both ends of each accepted flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sizing import DEFAULT_BROADCAST_ROW_LIMIT, checked_broadcast
from skyledger.operators.validation import ACCEPTED_COLUMNS, PERIOD

ENDPOINT_ATTRIBUTES = [
    ("Name", "AirportName"),
    ("Country", "AirportCountry"),
    ("Latitude", "Latitude"),
    ("Longitude", "Longitude"),
    ("TzDatabaseTimezone", "TzDatabaseTimezone"),
]

FLIGHT_COLUMNS = PERIOD + ["source_file"] + ACCEPTED_COLUMNS
ENRICHMENT_COLUMNS = ([f"Origin{o}" for _, o in ENDPOINT_ATTRIBUTES]
                      + [f"Dest{o}" for _, o in ENDPOINT_ATTRIBUTES]
                      + ["OriginAirportMatched", "DestAirportMatched"])
ENRICHED_COLUMNS = FLIGHT_COLUMNS + ENRICHMENT_COLUMNS


def _endpoint(airports: DataFrame, side: str) -> DataFrame:
    return airports.select(F.col("IATA").alias(f"_{side}_iata"),
                           *[F.col(src).alias(f"{side}{dst}") for src, dst in ENDPOINT_ATTRIBUTES])


def enrich_flights(flights: DataFrame, airports: DataFrame,
                   broadcast_row_limit: int = DEFAULT_BROADCAST_ROW_LIMIT,
                   airport_rows: int | None = None) -> DataFrame:
    """Left-join the airport dimension on ``Origin = IATA`` and on ``Dest = IATA``.

    Flight columns pass through unchanged, followed by both ends' attributes
    and match flags.
    Codes match exactly: a flight code with a stray space or in lower case
    matches nothing, its attributes stay NULL and its match flag is false.
    ``airports`` must hold each IATA code once (see ``unique_airports``), so
    the output has exactly one row per input flight.  The dimension is
    broadcast when its row count (``airport_rows`` if already known, else
    counted) is within ``broadcast_row_limit``; the flight side is then never
    shuffled, whatever the skew of its airport codes.
    """
    dim = airports.select("IATA", *[s for s, _ in ENDPOINT_ATTRIBUTES])
    if airport_rows is None:
        dim = checked_broadcast(dim, broadcast_row_limit)
    elif airport_rows <= broadcast_row_limit:
        dim = F.broadcast(dim)
    o, d = _endpoint(dim, "Origin"), _endpoint(dim, "Dest")
    joined = (flights.join(o, F.col("Origin") == F.col("_Origin_iata"), "left")
              .join(d, F.col("Dest") == F.col("_Dest_iata"), "left"))
    return joined.select(
        *flights.columns,
        *ENRICHMENT_COLUMNS[:-2],
        F.col("_Origin_iata").isNotNull().alias("OriginAirportMatched"),
        F.col("_Dest_iata").isNotNull().alias("DestAirportMatched"),
    )
