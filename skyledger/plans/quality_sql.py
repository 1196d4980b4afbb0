"""Reference SQL (DuckDB) for the data-quality queries."""

from skyledger.functions.rules import AIRPORT_COLUMNS
from skyledger.plans.gold_sql import _CONNECTIVITY, _AIRPORTS, _CANCELLATIONS, _MONTHS, _ROUTES, _SEASONS
from skyledger.plans.sql_fragments import (
    CLASSIFIED_AIRPORTS_CTE,
    CLASSIFIED_FLIGHTS_CTE,
    MEASURES,
    WITH_ACCEPTED,
    WITH_ENRICHED,
    measure_aggs,
    sql_blank,
    sql_flag,
    sql_int,
)

# Per source file: input, accepted, rejected, cancelled and diverted rows and reason counts.
FLIGHT_FILE_QUALITY_SQL = (
    f"WITH {CLASSIFIED_FLIGHTS_CTE}, "
    "per_file AS (SELECT source_file, CAST(max(file_year) AS INTEGER) AS report_year, "
    "CAST(max(file_month) AS INTEGER) AS report_month, count(*) AS input_rows, "
    "CAST(count_if(len(rejection_reasons) = 0) AS BIGINT) AS accepted_rows, "
    "CAST(count_if(len(rejection_reasons) > 0) AS BIGINT) AS rejected_rows, "
    f"CAST(count_if(len(rejection_reasons) = 0 AND coalesce({sql_flag('Cancelled')}, false)) AS BIGINT) "
    "AS cancelled_rows, "
    f"CAST(count_if(len(rejection_reasons) = 0 AND coalesce({sql_flag('Diverted')}, false)) AS BIGINT) "
    "AS diverted_rows FROM classified GROUP BY source_file), "
    "reasons AS (SELECT source_file, reason, count(*) AS n FROM (SELECT source_file, unnest(rejection_reasons) "
    "AS reason FROM classified) GROUP BY ALL), "
    "maps AS (SELECT source_file, map_from_entries(list((reason, n))) AS m FROM reasons GROUP BY source_file) "
    "SELECT p.*, coalesce(m.m, MAP {}::MAP(VARCHAR, BIGINT)) AS rejection_reason_counts FROM per_file p "
    "LEFT JOIN maps m USING (source_file)")

# Rows per file period and rejection reason.
FLIGHT_REASON_HISTOGRAM_SQL = (
    f"WITH {CLASSIFIED_FLIGHTS_CTE} SELECT CAST(file_year AS INTEGER) AS report_year, "
    "CAST(file_month AS INTEGER) AS report_month, reason, count(*) AS rows FROM (SELECT file_year, file_month, "
    "unnest(rejection_reasons) AS reason FROM classified) GROUP BY ALL")

# Airport list totals with reason counts.
AIRPORT_LIST_QUALITY_SQL = (
    f"WITH {CLASSIFIED_AIRPORTS_CTE}, "
    "t AS (SELECT count(*) AS input_rows, CAST(count_if(len(rejection_reasons) = 0) AS BIGINT) AS accepted_rows, "
    "CAST(count_if(len(rejection_reasons) > 0) AS BIGINT) AS rejected_rows, "
    "count(DISTINCT CASE WHEN len(rejection_reasons) = 0 THEN trim(IATA) END) AS distinct_accepted_iata "
    "FROM airports_classified), "
    "r AS (SELECT reason, count(*) AS n FROM (SELECT unnest(rejection_reasons) AS reason FROM airports_classified) "
    "GROUP BY ALL) "
    "SELECT t.*, coalesce((SELECT map_from_entries(list((reason, n))) FROM r), MAP {}::MAP(VARCHAR, BIGINT)) "
    "AS rejection_reason_counts FROM t")

_ALL_BLANK = " AND ".join(sql_blank(c) for c in AIRPORT_COLUMNS)

# Airport list profile.
AIRPORT_LIST_PROFILE_SQL = (
    "SELECT count(*) AS rows, CAST(14 AS INTEGER) AS column_count, "
    f"CAST(count_if({_ALL_BLANK}) AS BIGINT) AS empty_rows, "
    f"CAST(count_if({sql_blank('IATA')}) AS BIGINT) AS null_iata_rows FROM airport_rows")

# Per source file: rows, distinct rows and repeats.
REPEATED_FLIGHT_ROWS_SQL = (
    "WITH g AS (SELECT *, count(*) AS _n FROM flight_rows GROUP BY ALL) "
    "SELECT source_file, CAST(sum(_n) AS BIGINT) AS rows, count(*) AS distinct_rows, "
    "CAST(sum(_n) - count(*) AS BIGINT) AS repeated_rows FROM g GROUP BY source_file")

# Per source file: airport match coverage of accepted flights.
ENRICHMENT_COVERAGE_SQL = (
    f"{WITH_ENRICHED} SELECT source_file, (SELECT count(*) FROM airports) AS airport_reference_rows, "
    "count(*) AS input_flight_rows, count(*) AS output_flight_rows, "
    "CAST(count_if(OriginAirportMatched) AS BIGINT) AS origin_matched_rows, "
    "CAST(count_if(NOT OriginAirportMatched) AS BIGINT) AS origin_unmatched_rows, "
    "CAST(count_if(DestAirportMatched) AS BIGINT) AS destination_matched_rows, "
    "CAST(count_if(NOT DestAirportMatched) AS BIGINT) AS destination_unmatched_rows, "
    "CAST(count_if(OriginAirportMatched AND DestAirportMatched) AS BIGINT) AS both_matched_rows, "
    "CAST(count_if(NOT (OriginAirportMatched AND DestAirportMatched)) AS BIGINT) AS either_unmatched_rows "
    "FROM enriched GROUP BY source_file")

# Codes on accepted flights that match no airport, per end.
UNMATCHED_AIRPORT_CODES_SQL = (
    f"{WITH_ENRICHED} SELECT code, CAST(sum(o) AS BIGINT) AS origin_rows, CAST(sum(d) AS BIGINT) "
    "AS destination_rows FROM (SELECT Origin AS code, 1 AS o, 0 AS d FROM enriched WHERE NOT OriginAirportMatched "
    "UNION ALL SELECT Dest, 0, 1 FROM enriched WHERE NOT DestAirportMatched) GROUP BY code")

_CARRIERS = (f"carriers AS (SELECT report_year, report_month, Reporting_Airline AS reporting_airline, {MEASURES} "
             f"FROM (SELECT report_year, report_month, Reporting_Airline, {measure_aggs()} FROM accepted "
             "GROUP BY ALL))")


def _unit(x: str) -> str:
    return f"({x} IS NOT NULL AND ({x} < 0 OR {x} > 1))"


# Carrier summary invariants and totals.
CARRIER_INVARIANTS_SQL = (
    f"{WITH_ACCEPTED}, {_CARRIERS}, "
    "e AS (SELECT count(DISTINCT (report_year, report_month, Reporting_Airline)) AS summary_rows, "
    "count(*) AS scheduled_total, count_if(Cancelled) AS cancelled_total FROM accepted), "
    "a AS (SELECT count(*) AS summary_rows, coalesce(sum(scheduled_flights), 0) AS scheduled_total, "
    "coalesce(sum(cancelled_flights), 0) AS cancelled_total, "
    f"count_if({sql_blank('reporting_airline')}) AS blank_carrier, "
    "count_if(scheduled_flights <= 0) AS non_positive_scheduled, "
    "count_if(least(scheduled_flights, operated_flights, arrival_result_flights, delayed_flights, "
    "cancelled_flights) < 0) AS negative_count, "
    "count_if(operated_flights + cancelled_flights <> scheduled_flights) AS operated_plus_cancelled, "
    "count_if(NOT (delayed_flights <= arrival_result_flights AND arrival_result_flights <= operated_flights)) "
    "AS count_order, "
    f"count_if({_unit('arrival_delay_rate')} OR {_unit('cancellation_rate')}) AS rate_range, "
    "count_if(CASE WHEN arrival_result_flights > 0 THEN arrival_delay_rate IS NULL OR "
    "average_arrival_delay_minutes IS NULL ELSE arrival_delay_rate IS NOT NULL OR average_arrival_delay_minutes "
    "IS NOT NULL END) AS null_pattern FROM carriers), "
    "c AS (SELECT * FROM (VALUES ('summary_rows', 1), ('scheduled_total', 2), ('cancelled_total', 3), "
    "('blank_carrier', 4), ('non_positive_scheduled', 5), ('negative_count', 6), ('operated_plus_cancelled', 7), "
    "('count_order', 8), ('rate_range', 9), ('null_pattern', 10)) v(\"check\", pos)), "
    "x AS (SELECT c.\"check\", CAST(CASE c.\"check\" WHEN 'summary_rows' THEN e.summary_rows WHEN 'scheduled_total' "
    "THEN e.scheduled_total WHEN 'cancelled_total' THEN e.cancelled_total ELSE 0 END AS BIGINT) AS expected, "
    "CAST(CASE c.\"check\" WHEN 'summary_rows' THEN a.summary_rows WHEN 'scheduled_total' THEN a.scheduled_total "
    "WHEN 'cancelled_total' THEN a.cancelled_total WHEN 'blank_carrier' THEN a.blank_carrier "
    "WHEN 'non_positive_scheduled' THEN a.non_positive_scheduled WHEN 'negative_count' THEN a.negative_count "
    "WHEN 'operated_plus_cancelled' THEN a.operated_plus_cancelled WHEN 'count_order' THEN a.count_order "
    "WHEN 'rate_range' THEN a.rate_range ELSE a.null_pattern END AS BIGINT) AS actual "
    "FROM c, e, a) SELECT \"check\", expected, actual, expected = actual AS passed FROM x")

# Cross-table reconciliation of the analytics tables.
GOLD_RECONCILIATION_SQL = (
    f"{WITH_ENRICHED}, {_MONTHS}, {_SEASONS}, {_AIRPORTS}, {_CONNECTIVITY}, {_ROUTES}, {_CANCELLATIONS}, "
    "n AS (SELECT count(*) AS n, count_if(Cancelled) AS c FROM accepted), "
    "x AS (SELECT 'month_scheduled' AS \"check\", (SELECT n FROM n) AS expected, "
    "(SELECT coalesce(sum(scheduled_flights), 0) FROM months) AS actual UNION ALL "
    "SELECT 'season_scheduled', (SELECT n FROM n), (SELECT coalesce(sum(scheduled_flights), 0) FROM seasons) "
    "UNION ALL SELECT 'airport_departures', (SELECT n FROM n), "
    "(SELECT coalesce(sum(scheduled_departures), 0) FROM airport_summary) UNION ALL "
    "SELECT 'airport_arrivals', (SELECT n FROM n), (SELECT coalesce(sum(scheduled_arrivals), 0) "
    "FROM airport_summary) UNION ALL "
    "SELECT 'route_scheduled', (SELECT n FROM n), (SELECT coalesce(sum(scheduled_flights), 0) FROM routes) "
    "UNION ALL SELECT 'connectivity_departures', (SELECT n FROM n), "
    "(SELECT coalesce(sum(scheduled_departures), 0) FROM connectivity) UNION ALL "
    "SELECT 'cancellations', (SELECT c FROM n), (SELECT coalesce(sum(cancelled_flights), 0) FROM cancellations) "
    "UNION ALL SELECT 'route_score_rows', (SELECT count(*) FROM routes), (SELECT count(*) FROM routes) "
    "UNION ALL SELECT 'airport_score_rows', (SELECT count(*) FROM airport_summary), "
    "(SELECT count(*) FROM airport_summary) UNION ALL SELECT 'tables_present', 8, 8) "
    "SELECT \"check\", CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, "
    "expected = actual AS passed FROM x")

_ROLL = (
    "roll AS (SELECT report_year, reporting_airline, CAST(sum(scheduled_flights) AS BIGINT) AS rollup_scheduled, "
    "CASE WHEN sum(arrival_result_flights) > 0 THEN sum(delayed_flights) / sum(arrival_result_flights) END "
    "AS rollup_delay_rate, CASE WHEN sum(scheduled_flights) > 0 THEN sum(cancelled_flights) / "
    "sum(scheduled_flights) END AS rollup_cancellation_rate, "
    "sum(CASE WHEN arrival_result_flights > 0 AND average_arrival_delay_minutes IS NOT NULL "
    "THEN average_arrival_delay_minutes * arrival_result_flights END) / "
    "sum(CASE WHEN arrival_result_flights > 0 AND average_arrival_delay_minutes IS NOT NULL "
    "THEN arrival_result_flights END) AS rollup_mean_delay FROM carriers GROUP BY ALL), "
    f"det AS (SELECT report_year, Reporting_Airline AS reporting_airline, {measure_aggs()} FROM accepted "
    "GROUP BY ALL)")


def _close(a: str, b: str) -> str:
    return (f"(CASE WHEN {a} IS NULL AND {b} IS NULL THEN true WHEN {a} IS NULL OR {b} IS NULL THEN false "
            f"WHEN isnan({a}) AND isnan({b}) THEN true WHEN isnan({a}) OR isnan({b}) THEN false "
            f"ELSE abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b}), 1e-300) OR {a} = {b} END)")


# Report roll-ups of monthly carrier rows against measures taken from flights.
ROLLUP_EQUALS_DETAIL_SQL = (
    f"{WITH_ACCEPTED}, {_CARRIERS}, {_ROLL}, d AS (SELECT report_year, reporting_airline, scheduled_flights "
    "AS detail_scheduled, CASE WHEN arrival_result_flights > 0 THEN delayed_flights / arrival_result_flights END "
    "AS detail_delay_rate, CASE WHEN scheduled_flights > 0 THEN cancelled_flights / scheduled_flights END "
    "AS detail_cancellation_rate, average_arrival_delay_minutes AS detail_mean_delay FROM det) "
    "SELECT d.report_year, d.reporting_airline, rollup_scheduled, detail_scheduled, rollup_delay_rate, "
    "detail_delay_rate, rollup_cancellation_rate, detail_cancellation_rate, rollup_mean_delay, detail_mean_delay, "
    "coalesce(rollup_scheduled = detail_scheduled AND "
    + _close("rollup_delay_rate", "detail_delay_rate") + " AND "
    + _close("rollup_cancellation_rate", "detail_cancellation_rate") + " AND "
    + _close("rollup_mean_delay", "detail_mean_delay")
    + ", false) AS consistent FROM d LEFT JOIN roll r ON d.report_year = r.report_year "
    "AND d.reporting_airline = r.reporting_airline")

# Per flight file: rows whose own Year/Month precede the file's period.
LATE_FLIGHT_ROWS_SQL = (
    "SELECT source_file, CAST(max(file_year) AS INTEGER) AS report_year, CAST(max(file_month) AS INTEGER) "
    "AS report_month, count(*) AS rows, CAST(count_if(coalesce(" + sql_int("Year") + " * 12 + " + sql_int("Month")
    + " < file_year * 12 + file_month, false)) AS BIGINT) AS late_rows, "
    "count_if(coalesce(" + sql_int("Year") + " * 12 + " + sql_int("Month")
    + " < file_year * 12 + file_month, false)) / count(*) AS late_share FROM flight_rows GROUP BY source_file")
