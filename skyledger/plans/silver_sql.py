"""Reference SQL (DuckDB) for the validated-detail queries, over tables registered under their names."""

from skyledger.functions.rules import AIRPORT_COLUMNS, FLIGHT_SOURCE_COLUMNS
from skyledger.plans.sql_fragments import (
    ACCEPTED_SOURCE_COLUMNS,
    CLASSIFIED_AIRPORTS_CTE,
    CLASSIFIED_FLIGHTS_CTE,
    WITH_ACCEPTED,
    WITH_ENRICHED,
    _typed,
)

# Every raw flight row projected to the typed source columns.
TYPED_FLIGHT_ROWS_SQL = (
    "SELECT CAST(file_year AS INTEGER) AS report_year, CAST(file_month AS INTEGER) AS report_month, source_file, "
    + ", ".join(_typed(c) for c in FLIGHT_SOURCE_COLUMNS) + " FROM flight_rows")

# Raw flight rows with at least one broken rule and all their reasons.
REJECTED_FLIGHT_ROWS_SQL = (
    f"WITH {CLASSIFIED_FLIGHTS_CTE} SELECT CAST(file_year AS INTEGER) AS report_year, "
    "CAST(file_month AS INTEGER) AS report_month, source_file, Year AS SourceYear, Month AS SourceMonth, "
    + ", ".join(c for c in ACCEPTED_SOURCE_COLUMNS)
    + ", rejection_reasons FROM classified WHERE len(rejection_reasons) > 0")

# Accepted flights, typed.
ACCEPTED_FLIGHT_ROWS_SQL = f"{WITH_ACCEPTED} SELECT * FROM accepted"

# Raw airport rows that break a rule, with reasons.
REJECTED_AIRPORT_ROWS_SQL = (
    f"WITH {CLASSIFIED_AIRPORTS_CTE} SELECT * FROM airports_classified WHERE len(rejection_reasons) > 0")

# Accepted airports, trimmed and typed.
ACCEPTED_AIRPORT_ROWS_SQL = (
    f"WITH {CLASSIFIED_AIRPORTS_CTE} SELECT "
    + ", ".join(
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END AS {c}"
        if c in ("AirportID", "Altitude")
        else f"TRY_CAST(trim({c}) AS DOUBLE) AS {c}" if c in ("Latitude", "Longitude", "Timezone")
        else f"trim({c}) AS {c}" for c in AIRPORT_COLUMNS)
    + " FROM airports_classified WHERE len(rejection_reasons) = 0 AND NOT EXISTS (SELECT 1 FROM airports_classified "
    "WHERE len(rejection_reasons) = 0 GROUP BY trim(IATA) HAVING count(*) > 1)")

# Accepted IATA codes held by more than one accepted airport row.
REPEATED_IATA_CODES_SQL = (
    f"WITH {CLASSIFIED_AIRPORTS_CTE} SELECT trim(IATA) AS iata, count(*) AS rows FROM airports_classified "
    "WHERE len(rejection_reasons) = 0 GROUP BY 1 HAVING count(*) > 1")

# Accepted flights with both endpoints' airport attributes.
ENRICHED_FLIGHT_ROWS_SQL = f"{WITH_ENRICHED} SELECT * FROM enriched"
