"""Each query against its DuckDB reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyledger.plans import (
    gold,
    gold_sql,
    operations,
    operations_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    silver,
    silver_sql,
)
from tests.compare import TABLES, diff, duck
from tests.conftest import data_dir

PAIRS = [
    (silver.flight_typed_rows, silver_sql.TYPED_FLIGHT_ROWS_SQL),
    (silver.flight_rejects, silver_sql.REJECTED_FLIGHT_ROWS_SQL),
    (silver.flight_silver_build, silver_sql.ACCEPTED_FLIGHT_ROWS_SQL),
    (silver.airport_rejects, silver_sql.REJECTED_AIRPORT_ROWS_SQL),
    (silver.airport_silver_build, silver_sql.ACCEPTED_AIRPORT_ROWS_SQL),
    (silver.duplicate_iata_codes, silver_sql.REPEATED_IATA_CODES_SQL),
    (silver.enriched_flights_build, silver_sql.ENRICHED_FLIGHT_ROWS_SQL),
    (gold.carrier_gold_build, gold_sql.CARRIER_MONTH_MEASURES_SQL),
    (gold.month_summary, gold_sql.MONTH_MEASURES_SQL),
    (gold.season_summary, gold_sql.SEASON_ROLLUP_SQL),
    (gold.airport_summary, gold_sql.AIRPORT_MONTH_MEASURES_SQL),
    (gold.airport_connectivity, gold_sql.AIRPORT_CONNECTIVITY_SQL),
    (gold.route_summary, gold_sql.ROUTE_MONTH_MEASURES_SQL),
    (gold.cancellation_summary, gold_sql.CANCELLATION_CODE_SHARES_SQL),
    (gold.route_scores, gold_sql.ROUTE_SCORES_SQL),
    (gold.airport_scores, gold_sql.AIRPORT_SCORES_SQL),
    (gold.analytics_gold_build, gold_sql.ANALYTICS_TABLE_ROWS_SQL),
    (gold.carrier_season_summary, gold_sql.CARRIER_SEASON_MEASURES_SQL),
    (gold.carrier_airport_measures, gold_sql.CARRIER_ORIGIN_MEASURES_SQL),
    (gold.departure_block_delays, gold_sql.DEPARTURE_BLOCK_MEASURES_SQL),
    (gold.weekday_delays, gold_sql.WEEKDAY_MEASURES_SQL),
    (gold.multi_month_carrier_rollup, gold_sql.CARRIER_ALL_PERIODS_MEASURES_SQL),
    (reports.period_kpis, reports_sql.PERIOD_KPIS_SQL),
    (reports.month_coverage, reports_sql.MONTH_COVERAGE_SQL),
    (reports.carrier_performance, reports_sql.CARRIER_PERFORMANCE_SQL),
    (reports.monthly_delay_trend, reports_sql.MONTHLY_DELAY_TREND_SQL),
    (reports.cancellation_reasons, reports_sql.CANCELLATION_REASONS_SQL),
    (reports.airport_reliability, reports_sql.AIRPORT_RELIABILITY_SQL),
    (reports.yearly_comparison, reports_sql.YEARLY_COMPARISON_SQL),
    (reports.route_traffic, reports_sql.ROUTE_TRAFFIC_SQL),
    (reports.busiest_airports, reports_sql.BUSIEST_AIRPORTS_SQL),
    (reports.busiest_routes, reports_sql.BUSIEST_ROUTES_SQL),
    (reports.filter_domains, reports_sql.FILTER_DOMAINS_SQL),
    (reports.served_table_query, reports_sql.SERVED_TABLE_QUERY_SQL),
    (quality.flight_quality_record, quality_sql.FLIGHT_FILE_QUALITY_SQL),
    (quality.flight_reason_counts, quality_sql.FLIGHT_REASON_HISTOGRAM_SQL),
    (quality.airport_quality_record, quality_sql.AIRPORT_LIST_QUALITY_SQL),
    (quality.airport_source_profile, quality_sql.AIRPORT_LIST_PROFILE_SQL),
    (quality.duplicate_flight_rows, quality_sql.REPEATED_FLIGHT_ROWS_SQL),
    (quality.enrichment_coverage, quality_sql.ENRICHMENT_COVERAGE_SQL),
    (quality.unmatched_airport_codes, quality_sql.UNMATCHED_AIRPORT_CODES_SQL),
    (quality.carrier_invariant_violations, quality_sql.CARRIER_INVARIANTS_SQL),
    (quality.gold_reconciliation, quality_sql.GOLD_RECONCILIATION_SQL),
    (quality.rollup_equals_detail_check, quality_sql.ROLLUP_EQUALS_DETAIL_SQL),
    (operations.flight_file_landing, operations_sql.FLIGHT_FILE_LANDING_SQL),
    (operations.airport_list_landing, operations_sql.AIRPORT_LIST_LANDING_SQL),
    (operations.manifest_row_check, operations_sql.MANIFEST_ROW_CHECK_SQL),
    (operations.ledger_latest_records, operations_sql.LEDGER_LATEST_RECORDS_SQL),
    (operations.current_versions, operations_sql.CURRENT_VERSIONS_SQL),
    (operations.stage_resume_plan, operations_sql.STAGE_RESUME_PLAN_SQL),
    (operations.served_document_ids, operations_sql.SERVED_DOCUMENT_IDS_SQL),
    (quality.late_flight_rows, quality_sql.LATE_FLIGHT_ROWS_SQL),
    (gold.diversion_summary, gold_sql.DIVERSION_SUMMARY_SQL),
]


#: Queries that join flights with airports or return them; they refuse a list in which an accepted code repeats.
NEED_UNIQUE_CODES = {
    silver.airport_silver_build, silver.enriched_flights_build, gold.airport_summary, gold.airport_connectivity, gold.route_summary,
    gold.route_scores, gold.airport_scores, gold.analytics_gold_build, reports.airport_reliability, reports.route_traffic,
    reports.busiest_airports, reports.busiest_routes, reports.filter_domains, quality.enrichment_coverage, quality.unmatched_airport_codes,
    quality.gold_reconciliation,
}


@pytest.fixture(scope="module")
def odd_unique(spark, odd, tmp_path_factory):
    """The odd tables with one of each repeated airport row."""
    folder = tmp_path_factory.mktemp("odd-unique")
    for name in TABLES:
        if name != "airport_rows":
            os.symlink(f"{odd}/{name}.parquet", folder / f"{name}.parquet")
    rows = spark.read.parquet(f"{odd}/airport_rows.parquet")
    code = F.coalesce(F.trim("IATA"), F.monotonically_increasing_id().cast("string"))
    rows.withColumn("code", code).dropDuplicates(["code"]).drop("code").coalesce(1).write.parquet(f"{folder}/rows")
    part, = (folder / "rows").glob("part-*.parquet")
    os.symlink(part, folder / "airport_rows.parquet")
    return str(folder)


@pytest.mark.parametrize("fn", sorted(NEED_UNIQUE_CODES, key=lambda f: f.__name__), ids=lambda f: f.__name__)
def test_repeated_codes_are_refused_by_name(spark, odd, fn):
    codes = [r.iata for r in silver.duplicate_iata_codes(spark, odd).orderBy("iata").collect()]
    assert codes
    with pytest.raises(ValueError, match=", ".join(codes)):
        fn(spark, odd)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_matches_reference_sql(spark, folder_name, fn, sql, odd_unique):
    folder = odd_unique if folder_name == "odd" and fn in NEED_UNIQUE_CODES else f"{data_dir()}/{folder_name}"
    n, only_spark, only_duck = diff(fn(spark, folder), duck(folder), sql)
    assert not only_spark and not only_duck, (only_spark, only_duck)
