"""Report queries for one filter set, built on the summary tables of a folder.

Filter parameters: ``year`` (default none), ``month`` (1-12 or 'all'),
``season`` ('winter', 'spring', 'summer', 'autumn' or 'all'); a month wins over
the season.  Carrier, airport and route filters apply only where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import reports, summaries
from skyledger.plans.inputs import StageInputs
from skyledger.sources import tables


def _months(s: StageInputs) -> DataFrame:
    return summaries.month_summary(s.accepted_flights, s.threshold)


def period_kpis(spark: SparkSession, folder: str, year=None, month="all", season="all") -> DataFrame:
    return reports.period_kpis(_months(StageInputs(spark, folder)), year, month, season)


def month_coverage(spark: SparkSession, folder: str, year=None, month="all", season="all") -> DataFrame:
    return reports.month_coverage(_months(StageInputs(spark, folder)), year, month, season)


def carrier_performance(spark: SparkSession, folder: str, year=None, month="all", season="all",
                        carrier: str | None = None) -> DataFrame:
    s = StageInputs(spark, folder)
    return reports.carrier_performance(summaries.carrier_summary(s.accepted_flights), year, month, season, carrier)


def monthly_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_delay_trend(_months(StageInputs(spark, folder)))


def cancellation_reasons(spark: SparkSession, folder: str, year=None, month="all", season="all") -> DataFrame:
    s = StageInputs(spark, folder)
    return reports.cancellation_reasons(summaries.cancellation_summary(s.accepted_flights), year, month, season)


def airport_reliability(spark: SparkSession, folder: str, year=None, month="all", season="all",
                        airport: str | None = None) -> DataFrame:
    s = StageInputs(spark, folder)
    return reports.airport_reliability(summaries.airport_summary(s.accepted_flights, s.airport_attributes),
                                       year, month, season, airport)


def yearly_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_comparison(_months(StageInputs(spark, folder)))


def route_traffic(spark: SparkSession, folder: str, year=None, month="all", season="all",
                  route: str | None = None, airport: str | None = None) -> DataFrame:
    s = StageInputs(spark, folder)
    return reports.route_traffic(summaries.route_summary(s.accepted_flights, s.airport_attributes),
                                 year, month, season, route, airport)


def busiest_airports(spark: SparkSession, folder: str, year=None, month="all", season="all",
                     airport: str | None = None) -> DataFrame:
    return reports.busiest_airports(airport_reliability(spark, folder, year, month, season, airport))


def busiest_routes(spark: SparkSession, folder: str, year=None, month="all", season="all",
                   route: str | None = None, airport: str | None = None) -> DataFrame:
    return reports.busiest_routes(route_traffic(spark, folder, year, month, season, route, airport))


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    s = StageInputs(spark, folder)
    cells, attrs = s.cells, s.airport_attributes
    months = summaries.month_summary_from_cells(cells)
    return reports.filter_domains(months, summaries.season_summary(months),
                                  summaries.carrier_summary_from_cells(cells),
                                  summaries.airport_summary_from_cells(cells, attrs),
                                  summaries.route_summary_from_cells(cells, attrs))


def dashboard_bundle(spark: SparkSession, folder: str, year=None, month="all", season="all",
                     carrier: str | None = None, airport: str | None = None,
                     route: str | None = None) -> dict[str, DataFrame]:
    """Every report section for one filter set, by section name, from one pass over the flights."""
    s = StageInputs(spark, folder)
    cells, attrs = s.cells, s.airport_attributes
    months = summaries.month_summary_from_cells(cells)
    reliability = reports.airport_reliability(summaries.airport_summary_from_cells(cells, attrs),
                                              year, month, season, airport)
    traffic = reports.route_traffic(summaries.route_summary_from_cells(cells, attrs), year, month, season,
                                    route, airport)
    return {
        "kpis": reports.period_kpis(months, year, month, season),
        "coverage": reports.month_coverage(months, year, month, season),
        "carriers": reports.carrier_performance(summaries.carrier_summary_from_cells(cells),
                                                year, month, season, carrier),
        "trend": reports.monthly_delay_trend(months),
        "cancellation_reasons": reports.cancellation_reasons(
            summaries.cancellation_summary_from_cells(cells), year, month, season),
        "airports": reliability,
        "yearly_comparison": reports.yearly_comparison(months),
        "routes": traffic,
        "busiest_airports": reports.busiest_airports(reliability),
        "busiest_routes": reports.busiest_routes(traffic),
    }


def dashboard_view(spark: SparkSession, folder: str, year=None, month="all", season="all",
                   carrier: str | None = None, airport: str | None = None,
                   route: str | None = None) -> DataFrame:
    """The report bundle as one table of (section, row) with each row as JSON text."""
    bundle = dashboard_bundle(spark, folder, year, month, season, carrier, airport, route)
    out = None
    for name, df in bundle.items():
        part = df.select(F.lit(name).alias("section"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def served_table_query(spark: SparkSession, folder: str, year=None, month="all", season="all",
                       k: int = reports.SERVED_QUERY_LIMIT) -> DataFrame:
    return reports.served_table_query(tables.served_carrier_rows(spark, folder), year, month, season, k)
