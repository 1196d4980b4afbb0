"""Reference SQL (DuckDB) for the summary and score tables."""

from skyledger.plans.sql_fragments import MEASURES, SEASON, WITH_ACCEPTED, WITH_ENRICHED, measure_aggs, round2

# Per period and carrier: the eight measures.
CARRIER_MONTH_MEASURES_SQL = (
    f"{WITH_ACCEPTED}, g AS (SELECT report_year, report_month, Reporting_Airline AS reporting_airline, "
    f"{measure_aggs()} FROM accepted GROUP BY ALL) SELECT report_year, report_month, reporting_airline, {MEASURES} "
    "FROM g")

_MONTHS = (f"months AS (SELECT report_year, report_month, {SEASON} AS season, {MEASURES} FROM "
           f"(SELECT report_year, report_month, {measure_aggs()} FROM accepted GROUP BY ALL))")

# Whole-month measures with the season.
MONTH_MEASURES_SQL = f"{WITH_ACCEPTED}, {_MONTHS} SELECT * FROM months"

_SEASONS = (
    "seasons AS (SELECT report_year, season, CAST(count(*) AS INTEGER) AS included_months, "
    "CAST(sum(scheduled_flights) AS BIGINT) AS scheduled_flights, "
    "CAST(sum(operated_flights) AS BIGINT) AS operated_flights, "
    "CAST(sum(arrival_result_flights) AS BIGINT) AS arrival_result_flights, "
    "CAST(sum(delayed_flights) AS BIGINT) AS delayed_flights, "
    "CAST(sum(cancelled_flights) AS BIGINT) AS cancelled_flights, "
    "sum(CASE WHEN arrival_result_flights > 0 AND average_arrival_delay_minutes IS NOT NULL "
    "THEN average_arrival_delay_minutes * arrival_result_flights END) / "
    "sum(CASE WHEN arrival_result_flights > 0 AND average_arrival_delay_minutes IS NOT NULL "
    "THEN arrival_result_flights END) AS average_arrival_delay_minutes FROM months GROUP BY ALL)")

# Per year and season, rolled up from the month rows.
SEASON_ROLLUP_SQL = (
    f"{WITH_ACCEPTED}, {_MONTHS}, {_SEASONS} SELECT report_year, season, included_months, "
    "scheduled_flights, operated_flights, arrival_result_flights, delayed_flights, cancelled_flights, "
    "average_arrival_delay_minutes, "
    "CASE WHEN arrival_result_flights > 0 THEN delayed_flights / arrival_result_flights END AS arrival_delay_rate, "
    "CASE WHEN scheduled_flights > 0 THEN cancelled_flights / scheduled_flights END AS cancellation_rate "
    "FROM seasons")

_AIRPORTS = (
    "dep AS (SELECT report_year, report_month, Origin AS airport, max(OriginAirportName) AS dn, "
    "max(OriginLatitude) AS dla, max(OriginLongitude) AS dlo, count(*) AS scheduled_departures, "
    "count_if(NOT Cancelled) AS operated_departures, "
    "count_if(NOT Cancelled AND DepDelay IS NOT NULL) AS departure_result_flights, "
    "count_if(NOT Cancelled AND DepDelay IS NOT NULL AND DepDelay >= 15) AS delayed_departures, "
    "count_if(Cancelled) AS cancelled_departures, "
    "avg(CASE WHEN NOT Cancelled AND DepDelay IS NOT NULL THEN DepDelay END) AS average_departure_delay_minutes "
    "FROM enriched GROUP BY ALL), "
    "arr AS (SELECT report_year, report_month, Dest AS airport, max(DestAirportName) AS an, "
    "max(DestLatitude) AS ala, max(DestLongitude) AS alo, count(*) AS scheduled_arrivals, "
    "count_if(NOT Cancelled) AS operated_arrivals, "
    "count_if(NOT Cancelled AND ArrDelay IS NOT NULL) AS arrival_result_flights, "
    "count_if(NOT Cancelled AND ArrDelay IS NOT NULL AND ArrDelay >= 15) AS delayed_arrivals, "
    "count_if(Cancelled) AS cancelled_arrivals, "
    "avg(CASE WHEN NOT Cancelled AND ArrDelay IS NOT NULL THEN ArrDelay END) AS average_arrival_delay_minutes "
    "FROM enriched GROUP BY ALL), "
    "ap AS (SELECT coalesce(dep.report_year, arr.report_year) AS report_year, "
    "coalesce(dep.report_month, arr.report_month) AS report_month, coalesce(dep.airport, arr.airport) AS airport, "
    "CASE WHEN dep.airport IS NOT NULL THEN dn ELSE an END AS airport_name, "
    "CASE WHEN dep.airport IS NOT NULL THEN dla ELSE ala END AS latitude, "
    "CASE WHEN dep.airport IS NOT NULL THEN dlo ELSE alo END AS longitude, "
    + ", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in [
        "scheduled_departures", "operated_departures", "departure_result_flights", "delayed_departures",
        "cancelled_departures", "scheduled_arrivals", "operated_arrivals", "arrival_result_flights",
        "delayed_arrivals", "cancelled_arrivals"])
    + ", average_departure_delay_minutes, average_arrival_delay_minutes "
    "FROM dep FULL JOIN arr ON dep.report_year = arr.report_year AND dep.report_month = arr.report_month "
    "AND dep.airport = arr.airport), "
    "airport_summary AS (SELECT *, "
    "CASE WHEN departure_result_flights > 0 THEN delayed_departures / departure_result_flights END "
    "AS departure_delay_rate, "
    "CASE WHEN arrival_result_flights > 0 THEN delayed_arrivals / arrival_result_flights END AS arrival_delay_rate, "
    "CASE WHEN scheduled_departures > 0 THEN cancelled_departures / scheduled_departures END "
    "AS departure_cancellation_rate, "
    "CASE WHEN scheduled_arrivals > 0 THEN cancelled_arrivals / scheduled_arrivals END "
    "AS arrival_cancellation_rate FROM ap)")

# Per period and airport: departure and arrival measures merged.
AIRPORT_MONTH_MEASURES_SQL = f"{WITH_ENRICHED}, {_AIRPORTS} SELECT * FROM airport_summary"

_CONNECTIVITY = (
    "connectivity AS (SELECT report_year, report_month, Origin AS airport, max(OriginAirportName) AS airport_name, "
    "max(OriginLatitude) AS latitude, max(OriginLongitude) AS longitude, count(*) AS scheduled_departures, "
    "CAST(count_if(NOT Cancelled) AS BIGINT) AS operated_departures, "
    "count(DISTINCT Dest) AS unique_destinations, count(DISTINCT Reporting_Airline) AS unique_carriers "
    "FROM enriched GROUP BY ALL)")

# Per period and origin: departures and exact distinct destinations and carriers.
AIRPORT_CONNECTIVITY_SQL = f"{WITH_ENRICHED}, {_CONNECTIVITY} SELECT * FROM connectivity"

_ROUTES = (
    "routes AS (SELECT report_year, report_month, origin, destination, origin_airport_name, "
    "destination_airport_name, origin_latitude, origin_longitude, destination_latitude, destination_longitude, "
    "scheduled_flights, operated_flights, arrival_result_flights, delayed_flights, cancelled_flights, "
    "average_arrival_delay_minutes, average_distance_miles, "
    "CASE WHEN arrival_result_flights > 0 THEN delayed_flights / arrival_result_flights END AS arrival_delay_rate, "
    "CASE WHEN scheduled_flights > 0 THEN cancelled_flights / scheduled_flights END AS cancellation_rate FROM "
    "(SELECT report_year, report_month, Origin AS origin, Dest AS destination, "
    "max(OriginAirportName) AS origin_airport_name, max(DestAirportName) AS destination_airport_name, "
    "max(OriginLatitude) AS origin_latitude, max(OriginLongitude) AS origin_longitude, "
    "max(DestLatitude) AS destination_latitude, max(DestLongitude) AS destination_longitude, "
    f"avg(Distance) AS average_distance_miles, {measure_aggs()} FROM enriched GROUP BY report_year, report_month, "
    "Origin, Dest))")

# Per period and directed route: measures, mean distance and endpoint attributes.
ROUTE_MONTH_MEASURES_SQL = f"{WITH_ENRICHED}, {_ROUTES} SELECT * FROM routes"

_CANCELLATIONS = (
    "cancellations AS (SELECT report_year, report_month, cancellation_code, cancelled_flights, "
    "CAST(sum(cancelled_flights) OVER (PARTITION BY report_year, report_month) AS BIGINT) AS all_cancelled_flights, "
    "cancelled_flights / sum(cancelled_flights) OVER (PARTITION BY report_year, report_month) "
    "AS cancellation_share FROM (SELECT report_year, report_month, "
    "coalesce(nullif(trim(CancellationCode), ''), 'UNKNOWN') AS cancellation_code, count(*) AS cancelled_flights "
    "FROM accepted WHERE Cancelled GROUP BY ALL))")

# Per period and cancellation code: count, period total and share.
CANCELLATION_CODE_SHARES_SQL = f"{WITH_ACCEPTED}, {_CANCELLATIONS} SELECT * FROM cancellations"

_ROUTE_SCORES = (
    "route_scores AS (SELECT report_year, report_month, origin, destination, scheduled_flights, "
    "arrival_result_flights, 1 - arrival_delay_rate AS on_time_rate, 1 - cancellation_rate AS completion_rate, "
    "percent_rank() OVER (PARTITION BY report_year, report_month ORDER BY scheduled_flights) AS volume_percentile "
    "FROM routes)")

# Route scores from on-time rate, completion rate and volume percentile.
ROUTE_SCORES_SQL = (
    f"{WITH_ENRICHED}, {_ROUTES}, {_ROUTE_SCORES} SELECT report_year, report_month, origin, destination, "
    "scheduled_flights, arrival_result_flights, on_time_rate, completion_rate, volume_percentile, "
    "CASE WHEN arrival_result_flights > 0 THEN "
    + round2("100 * (0.45e0 * on_time_rate + 0.35e0 * completion_rate + 0.20e0 * volume_percentile)")
    + " END AS route_score FROM route_scores")

_AIRPORT_SCORES = (
    "airport_base AS (SELECT a.report_year, a.report_month, a.airport, a.airport_name, a.latitude, a.longitude, "
    "a.scheduled_departures + a.scheduled_arrivals AS scheduled_flights, "
    "a.departure_result_flights + a.arrival_result_flights AS delay_result_flights, "
    "CAST(coalesce(c.unique_destinations, 0) AS BIGINT) AS unique_destinations, "
    "CASE WHEN a.departure_result_flights + a.arrival_result_flights > 0 THEN 1 - "
    "(a.delayed_departures + a.delayed_arrivals) / (a.departure_result_flights + a.arrival_result_flights) END "
    "AS on_time_rate, CASE WHEN a.scheduled_departures + a.scheduled_arrivals > 0 THEN 1 - "
    "(a.cancelled_departures + a.cancelled_arrivals) / (a.scheduled_departures + a.scheduled_arrivals) END "
    "AS completion_rate FROM airport_summary a LEFT JOIN connectivity c ON a.report_year = c.report_year "
    "AND a.report_month = c.report_month AND a.airport = c.airport), "
    "airport_ranked AS (SELECT *, percent_rank() OVER (PARTITION BY report_year, report_month "
    "ORDER BY unique_destinations) AS connectivity_percentile, percent_rank() OVER (PARTITION BY report_year, "
    "report_month ORDER BY scheduled_flights) AS volume_percentile FROM airport_base)")

# Airport scores from punctuality, completion, connectivity and volume.
AIRPORT_SCORES_SQL = (
    f"{WITH_ENRICHED}, {_AIRPORTS}, {_CONNECTIVITY}, {_AIRPORT_SCORES} SELECT report_year, report_month, airport, "
    "airport_name, latitude, longitude, CAST(scheduled_flights AS BIGINT) AS scheduled_flights, "
    "CAST(delay_result_flights AS BIGINT) AS delay_result_flights, unique_destinations, on_time_rate, "
    "completion_rate, connectivity_percentile, volume_percentile, CASE WHEN delay_result_flights > 0 THEN "
    + round2("100 * (0.35e0 * on_time_rate + 0.30e0 * completion_rate + 0.20e0 * connectivity_percentile "
             "+ 0.15e0 * volume_percentile)")
    + " END AS airport_score FROM airport_ranked")

# Row counts of the eight analytics tables.
ANALYTICS_TABLE_ROWS_SQL = (
    f"{WITH_ENRICHED}, {_MONTHS}, {_SEASONS}, {_AIRPORTS}, {_CONNECTIVITY}, {_ROUTES}, {_CANCELLATIONS} "
    "SELECT 'month_summary' AS table_name, count(*) AS rows FROM months UNION ALL "
    "SELECT 'season_summary', count(*) FROM seasons UNION ALL "
    "SELECT 'airport_summary', count(*) FROM airport_summary UNION ALL "
    "SELECT 'airport_connectivity', count(*) FROM connectivity UNION ALL "
    "SELECT 'route_summary', count(*) FROM routes UNION ALL "
    "SELECT 'cancellation_summary', count(*) FROM cancellations UNION ALL "
    "SELECT 'route_scores', count(*) FROM routes UNION ALL "
    "SELECT 'airport_scores', count(*) FROM airport_summary")


def _grouped(keys: str, extra: str = "") -> str:
    return (f"{WITH_ACCEPTED}, g AS (SELECT {keys}{extra}, {measure_aggs()} FROM accepted GROUP BY ALL) "
            f"SELECT * EXCLUDE (scheduled_flights, operated_flights, arrival_result_flights, delayed_flights, "
            f"cancelled_flights, average_arrival_delay_minutes), {MEASURES} FROM g")


# Per year, season and carrier.
CARRIER_SEASON_MEASURES_SQL = (
    f"{WITH_ACCEPTED}, g AS (SELECT report_year, {SEASON} AS season, Reporting_Airline AS reporting_airline, "
    f"CAST(count(DISTINCT report_month) AS INTEGER) AS included_months, {measure_aggs()} FROM accepted GROUP BY ALL) "
    f"SELECT report_year, season, reporting_airline, included_months, {MEASURES} FROM g")

# Per period, carrier and origin.
CARRIER_ORIGIN_MEASURES_SQL = _grouped("report_year, report_month, Reporting_Airline AS reporting_airline, "
                                       "Origin AS origin")

# Per scheduled departure hour block over all periods.
DEPARTURE_BLOCK_MEASURES_SQL = _grouped("DepTimeBlk AS dep_time_block")

# Per period and day of week.
WEEKDAY_MEASURES_SQL = _grouped("report_year, report_month, DayOfWeek AS day_of_week")

# Per carrier over all periods.
CARRIER_ALL_PERIODS_MEASURES_SQL = _grouped("Reporting_Airline AS reporting_airline")

# Per period and carrier: diverted among operated flights.
DIVERSION_SUMMARY_SQL = (
    f"{WITH_ACCEPTED} SELECT report_year, report_month, Reporting_Airline AS reporting_airline, "
    "CAST(count_if(NOT Cancelled) AS BIGINT) AS operated_flights, "
    "CAST(count_if(NOT Cancelled AND Diverted) AS BIGINT) AS diverted_flights, "
    "CASE WHEN count_if(NOT Cancelled) > 0 THEN count_if(NOT Cancelled AND Diverted) / count_if(NOT Cancelled) END "
    "AS diversion_rate FROM accepted GROUP BY ALL")
