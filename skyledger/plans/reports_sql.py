"""Reference SQL (DuckDB) for the report queries with their default filters (all periods)."""

from skyledger.plans.gold_sql import _AIRPORTS, _CANCELLATIONS, _MONTHS, _ROUTES, _SEASONS
from skyledger.plans.sql_fragments import MEASURES, WITH_ACCEPTED, WITH_ENRICHED, measure_aggs

_CARRIERS = (f"carriers AS (SELECT report_year, report_month, Reporting_Airline AS reporting_airline, {MEASURES} "
             f"FROM (SELECT report_year, report_month, Reporting_Airline, {measure_aggs()} FROM accepted "
             "GROUP BY ALL))")

_KPI = ("CAST(coalesce(sum(scheduled_flights), 0) AS BIGINT) AS scheduled_flights, "
        "CAST(coalesce(sum(arrival_result_flights), 0) AS BIGINT) AS arrival_result_flights, "
        "CAST(coalesce(sum(delayed_flights), 0) AS BIGINT) AS delayed_flights, "
        "CAST(coalesce(sum(cancelled_flights), 0) AS BIGINT) AS cancelled_flights, "
        "CASE WHEN sum(arrival_result_flights) > 0 THEN sum(delayed_flights) / sum(arrival_result_flights) END "
        "AS arrival_delay_rate, "
        "CASE WHEN sum(scheduled_flights) > 0 THEN sum(cancelled_flights) / sum(scheduled_flights) END "
        "AS cancellation_rate, "
        "sum(CASE WHEN arrival_result_flights > 0 AND average_arrival_delay_minutes IS NOT NULL "
        "THEN average_arrival_delay_minutes * arrival_result_flights END) / "
        "sum(CASE WHEN arrival_result_flights > 0 AND average_arrival_delay_minutes IS NOT NULL "
        "THEN arrival_result_flights END) AS average_arrival_delay_minutes")

_MONTH_NAMES = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"

# Headline KPIs over every loaded month.
PERIOD_KPIS_SQL = f"{WITH_ACCEPTED}, {_MONTHS} SELECT {_KPI} FROM months"

# Loaded calendar months, their count and names.
MONTH_COVERAGE_SQL = (
    f"{WITH_ACCEPTED}, {_MONTHS}, m AS (SELECT list_sort(list(DISTINCT report_month)) AS loaded_months FROM months) "
    "SELECT loaded_months, CAST(len(loaded_months) AS INTEGER) AS loaded_count, "
    f"CASE WHEN len(loaded_months) > 0 THEN array_to_string(list_transform(loaded_months, lambda x: "
    f"{_MONTH_NAMES}[x]), ', ') ELSE 'none' END AS month_names FROM m")

# Per carrier KPIs over every loaded month.
CARRIER_PERFORMANCE_SQL = (f"{WITH_ACCEPTED}, {_CARRIERS} SELECT reporting_airline, {_KPI} FROM carriers "
                           "GROUP BY reporting_airline")

# Arrival delay rate per loaded month.
MONTHLY_DELAY_TREND_SQL = (f"{WITH_ACCEPTED}, {_MONTHS} SELECT report_year, report_month, "
                           f"{_MONTH_NAMES}[report_month] AS month_name, arrival_delay_rate FROM months")

_REASON = ("CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' "
           "WHEN 'C' THEN 'National air system' WHEN 'D' THEN 'Security' WHEN 'UNKNOWN' THEN 'Unknown' "
           "ELSE 'Other / undocumented' END")

# Cancelled flights per code with labels and shares.
CANCELLATION_REASONS_SQL = (
    f"{WITH_ACCEPTED}, {_CANCELLATIONS}, c AS (SELECT cancellation_code, CAST(sum(cancelled_flights) AS BIGINT) "
    "AS cancelled_flights FROM cancellations GROUP BY ALL) "
    f"SELECT cancellation_code, cancelled_flights, {_REASON} AS reason, "
    f"{_REASON} || ' (' || cancellation_code || ')' AS label, "
    "cancelled_flights / sum(cancelled_flights) OVER () AS share FROM c")

_RELIABILITY = (
    "reliability AS (SELECT airport, coalesce(arg_min(airport_name, report_year * 12 + report_month) "
    "FILTER (WHERE airport_name IS NOT NULL), airport) AS airport_name, "
    "CAST(sum(scheduled_arrivals) AS BIGINT) AS scheduled_arrivals, "
    "CASE WHEN sum(arrival_result_flights) > 0 THEN sum(delayed_arrivals) / sum(arrival_result_flights) END "
    "AS arrival_delay_rate, CASE WHEN sum(scheduled_arrivals) > 0 THEN sum(cancelled_arrivals) / "
    "sum(scheduled_arrivals) END AS arrival_cancellation_rate FROM airport_summary GROUP BY airport)")

# Arrival reliability per airport over every loaded month.
AIRPORT_RELIABILITY_SQL = f"{WITH_ENRICHED}, {_AIRPORTS}, {_RELIABILITY} SELECT * FROM reliability"

# Delay and cancellation rates per year, as long rows.
YEARLY_COMPARISON_SQL = (
    f"{WITH_ACCEPTED}, {_MONTHS}, y AS (SELECT CAST(report_year AS VARCHAR) AS year, "
    "CASE WHEN sum(arrival_result_flights) > 0 THEN sum(delayed_flights) / sum(arrival_result_flights) END AS d, "
    "CASE WHEN sum(scheduled_flights) > 0 THEN sum(cancelled_flights) / sum(scheduled_flights) END AS c "
    "FROM months GROUP BY report_year) "
    "SELECT year, 'Arrival delay' AS measure, d AS rate FROM y UNION ALL SELECT year, 'Cancellation', c FROM y")


def _earliest(c: str) -> str:
    return f"arg_min({c}, report_year * 12 + report_month) FILTER (WHERE {c} IS NOT NULL) AS {c}"


_TRAFFIC = (
    "traffic AS (SELECT origin, destination, CAST(sum(scheduled_flights) AS BIGINT) AS scheduled_flights, "
    + ", ".join(_earliest(c) for c in ["origin_latitude", "origin_longitude", "destination_latitude",
                                       "destination_longitude"])
    + " FROM routes GROUP BY origin, destination)")

# Flights per directed route with endpoint coordinates.
ROUTE_TRAFFIC_SQL = f"{WITH_ENRICHED}, {_ROUTES}, {_TRAFFIC} SELECT * FROM traffic"

# The 40 airports with the most scheduled arrivals.
BUSIEST_AIRPORTS_SQL = (
    f"{WITH_ENRICHED}, {_AIRPORTS}, {_RELIABILITY} SELECT CAST(row_number() OVER "
    "(ORDER BY scheduled_arrivals DESC, airport) AS INTEGER) AS rank, airport, airport_name, scheduled_arrivals, "
    "arrival_delay_rate, arrival_cancellation_rate FROM reliability ORDER BY scheduled_arrivals DESC, airport "
    "LIMIT 40")

# The 100 busiest routes that can be drawn, with line weights.
BUSIEST_ROUTES_SQL = (
    f"{WITH_ENRICHED}, {_ROUTES}, {_TRAFFIC}, top AS (SELECT CAST(row_number() OVER (ORDER BY scheduled_flights "
    "DESC, origin, destination) AS INTEGER) AS rank, * FROM traffic ORDER BY scheduled_flights DESC, origin, "
    "destination LIMIT 100) SELECT rank, origin, destination, scheduled_flights, origin_latitude, "
    "origin_longitude, destination_latitude, destination_longitude, "
    "1 + least(scheduled_flights / 500, 4e0) AS line_weight FROM top WHERE origin_latitude IS NOT NULL AND "
    "origin_longitude IS NOT NULL AND destination_latitude IS NOT NULL AND destination_longitude IS NOT NULL")

# Sorted choices for report filters and the default year.
FILTER_DOMAINS_SQL = (
    f"{WITH_ENRICHED}, {_MONTHS}, {_SEASONS}, {_CARRIERS}, {_AIRPORTS}, {_ROUTES} SELECT "
    "(SELECT list_sort(list(DISTINCT CAST(report_year AS INTEGER))) FROM months) AS years, "
    "(SELECT list_sort(list(DISTINCT CAST(report_month AS INTEGER))) FROM months) AS months, "
    "(SELECT list_sort(list(DISTINCT season)) FROM seasons) AS seasons, "
    "(SELECT list_sort(list(DISTINCT reporting_airline)) FROM carriers WHERE reporting_airline IS NOT NULL) "
    "AS carriers, "
    "(SELECT list_sort(list(DISTINCT airport)) FROM airport_summary WHERE airport IS NOT NULL) AS airports, "
    "(SELECT list_sort(list(DISTINCT origin || '|' || destination)) FROM routes "
    "WHERE origin IS NOT NULL AND destination IS NOT NULL) AS routes, "
    "(SELECT CAST(max(report_year) AS INTEGER) FROM months) AS default_year")

# Served carrier rows without serving metadata, first 10,000 by key.
SERVED_TABLE_QUERY_SQL = (
    "SELECT * EXCLUDE (lineage, loaded_at) FROM served_carrier_rows "
    "ORDER BY report_year, report_month, reporting_airline LIMIT 10000")
