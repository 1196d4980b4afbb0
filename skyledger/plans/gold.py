"""Summary and score tables over all periods of a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import COUNT_COLUMNS, DEFAULT_DELAY_THRESHOLD
from skyledger.operators import scores, summaries
from skyledger.operators.validation import PERIOD
from skyledger.plans.inputs import StageInputs
from skyledger.plans.storage import materialize

ANALYTICS_TABLES = ["month_summary", "season_summary", "airport_summary", "airport_connectivity",
                    "route_summary", "cancellation_summary", "route_scores", "airport_scores"]


def tables_from_cells(cells: DataFrame, attributes: DataFrame,
                      keep: Callable[[DataFrame, str], DataFrame] = lambda table, name: table) -> dict[str, DataFrame]:
    """The eight month-level tables, all rolled up from one set of flight cells.

    Each table goes through ``keep`` with its name before others use it; ``materialize`` there computes every table only once.
    """
    months = keep(summaries.month_summary_from_cells(cells), "month_summary")
    airports = keep(summaries.airport_summary_from_cells(cells, attributes), "airport_summary")
    connectivity = keep(summaries.airport_connectivity_from_cells(cells, attributes), "airport_connectivity")
    routes = keep(summaries.route_summary_from_cells(cells, attributes), "route_summary")
    return {
        "month_summary": months,
        "season_summary": keep(summaries.season_summary(months), "season_summary"),
        "airport_summary": airports,
        "airport_connectivity": connectivity,
        "route_summary": routes,
        "cancellation_summary": keep(summaries.cancellation_summary_from_cells(cells), "cancellation_summary"),
        "route_scores": keep(scores.route_scores(routes), "route_scores"),
        "airport_scores": keep(scores.airport_scores(airports, connectivity), "airport_scores"),
    }


def month_records(cells: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD, built: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per period: input flights, carrier totals, rows of each summary table, the threshold and the score formulas.

    ``cells`` are the flight cells that the tables are rolled up from.  Each table's rows are counted from the table
    itself, which ``built`` has if it is there already; a season row counts once for every month that it includes.
    """
    if built is None:
        no_airports = cells.sparkSession.createDataFrame([], "code string, name string, latitude double, longitude double")
        built = tables_from_cells(cells, no_airports)
    tables = {n: t for n, t in built.items() if n != "season_summary"}
    rows = None
    for name, table in tables.items():
        counted = table.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("rows")).select(*PERIOD, F.lit(name).alias("name"), "rows")
        rows = counted if rows is None else rows.unionByName(counted)
    counts = rows.groupBy(*PERIOD).agg(*[F.coalesce(F.max(F.when(F.col("name") == n, F.col("rows"))), F.lit(0)).cast("bigint").alias(n) for n in tables])
    entries = [x for n in ANALYTICS_TABLES for x in (F.lit(n), F.lit(1).cast("bigint") if n == "season_summary" else F.col(n))]
    carriers = summaries.carrier_summary_from_cells(cells).groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("output_carrier_rows"), *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    flights = cells.groupBy(*PERIOD).agg(F.sum("n").cast("bigint").alias("input_flight_rows"))
    return flights.join(carriers, PERIOD).join(counts, PERIOD).select(
        *PERIOD, "input_flight_rows", "output_carrier_rows", *COUNT_COLUMNS, F.lit(int(threshold)).alias("delay_threshold_minutes"),
        F.create_map(*entries).alias("table_rows"), F.lit(scores.ROUTE_SCORE_FORMULA).alias("route_score_formula"),
        F.lit(scores.AIRPORT_SCORE_FORMULA).alias("airport_score_formula"))


def analytics_tables(s: StageInputs) -> dict[str, DataFrame]:
    """The eight month-level tables from one pass over the enriched flights."""
    return tables_from_cells(s.cells, s.airport_attributes)


def carrier_gold_build(spark: SparkSession, folder: str, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per period and carrier: the delay and cancellation measures."""
    s = StageInputs(spark, folder, threshold)
    return summaries.carrier_summary(s.accepted_flights, s.threshold)


def month_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.month_summary(StageInputs(spark, folder).accepted_flights)


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.season_summary(month_summary(spark, folder))


def airport_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = StageInputs(spark, folder)
    return summaries.airport_summary(s.accepted_flights, s.airport_attributes)


def airport_connectivity(spark: SparkSession, folder: str) -> DataFrame:
    s = StageInputs(spark, folder)
    return summaries.airport_connectivity(s.accepted_flights, s.airport_attributes)


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = StageInputs(spark, folder)
    return summaries.route_summary(s.accepted_flights, s.airport_attributes)


def cancellation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.cancellation_summary(StageInputs(spark, folder).accepted_flights)


def route_scores(spark: SparkSession, folder: str) -> DataFrame:
    # Ranking reads the summary twice: write these few columns once.
    routes = route_summary(spark, folder).select(*PERIOD, "origin", "destination", "scheduled_flights", "arrival_result_flights",
                                                 "arrival_delay_rate", "cancellation_rate")
    return scores.route_scores(materialize(routes, "routes-to-score"))


def airport_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = StageInputs(spark, folder)
    # Both tables come from one set of cells, and ranking reads them several times.
    airports = materialize(summaries.airport_summary_from_cells(s.cells, s.airport_attributes), "airports-to-score")
    return scores.airport_scores(airports, materialize(summaries.airport_connectivity_from_cells(s.cells, s.airport_attributes), "connectivity"))


def analytics_gold_build(spark: SparkSession, folder: str,
                         threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """One row per analytics table: its name and row count.

    The eight counts are one union of global aggregates; each branch's plan
    reuses the same enriched-flight scan through Spark's exchange reuse.
    """
    built = analytics_tables(StageInputs(spark, folder, threshold))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in built.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def carrier_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.carrier_season_summary(StageInputs(spark, folder).accepted_flights)


def carrier_airport_measures(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.carrier_airport_measures(StageInputs(spark, folder).accepted_flights)


def departure_block_delays(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.departure_block_delays(StageInputs(spark, folder).accepted_flights)


def weekday_delays(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.weekday_delays(StageInputs(spark, folder).accepted_flights)


def multi_month_carrier_rollup(spark: SparkSession, folder: str, first: tuple[int, int] | None = None,
                               last: tuple[int, int] | None = None) -> DataFrame:
    """Per carrier over the periods [first, last] (default: all), straight from flights."""
    return summaries.carrier_range_rollup(StageInputs(spark, folder).accepted_flights, first, last)


def diversion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and carrier: diverted flights among operated flights."""
    return summaries.diversion_summary(StageInputs(spark, folder).accepted_flights)


def gold_run_records(spark: SparkSession, folder: str, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """The full build record of each month: inputs, carrier totals, rows of each table, threshold and formulas."""
    return month_records(StageInputs(spark, folder, threshold).cells, threshold)
