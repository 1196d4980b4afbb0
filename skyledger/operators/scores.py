"""Route and airport reliability scores, ranked within each period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.validation import PERIOD

# Score weights, as published with the score tables.
ROUTE_SCORE_WEIGHTS = {"on_time_rate": 0.45, "completion_rate": 0.35, "volume_percentile": 0.20}
AIRPORT_SCORE_WEIGHTS = {"on_time_rate": 0.35, "completion_rate": 0.30,
                         "connectivity_percentile": 0.20, "volume_percentile": 0.15}

# The same weights as run records state them.
ROUTE_SCORE_FORMULA = "45% on-time + 35% completion + 20% volume percentile"
AIRPORT_SCORE_FORMULA = "35% on-time + 30% completion + 20% connectivity percentile + 15% volume percentile"


def percent_rank_within(df: DataFrame, partition: list[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = percent rank of ``value`` within ``partition`` (ascending, ties share the lowest).

    ``(r - 1) / (n - 1)`` with ``r`` the rank and ``n`` the partition's rows;
    0 for a partition of one row.  Equal to ``percent_rank()`` over a window,
    but the window runs over the distinct values of each partition, not its
    rows: for counts summing to N there are at most sqrt(2N) distinct values,
    so no task has to hold a whole period's rows.  ``value`` must not be NULL.
    """
    hist = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n"))
    below = F.sum("_n").over(Window.partitionBy(*partition).orderBy(value)
                             .rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("_n").over(Window.partitionBy(*partition))
    hist = (hist.withColumn("_below", F.coalesce(below, F.lit(0)))
            .withColumn("_total", total)
            .select(*partition, value,
                    F.when(F.col("_total") > 1, F.col("_below") / (F.col("_total") - 1))
                    .otherwise(F.lit(0.0)).alias(out)))
    return df.join(hist, partition + [value], "left")


def _weighted_score(weights: dict[str, float]):
    total = None
    for name, w in weights.items():
        term = F.lit(w) * F.col(name)
        total = term if total is None else total + term
    return F.round(F.lit(100.0) * total, 2)


def route_scores(routes: DataFrame) -> DataFrame:
    """Score route_summary rows on on-time rate, completion rate and relative volume.

    NULL score for a route without arrival results.
    """
    r = routes.select(*PERIOD, "origin", "destination", "scheduled_flights", "arrival_result_flights",
                      (F.lit(1.0) - F.col("arrival_delay_rate")).alias("on_time_rate"),
                      (F.lit(1.0) - F.col("cancellation_rate")).alias("completion_rate"))
    r = percent_rank_within(r, PERIOD, "scheduled_flights", "volume_percentile")
    score = F.when(F.col("arrival_result_flights") > 0, _weighted_score(ROUTE_SCORE_WEIGHTS))
    return r.select(*PERIOD, "origin", "destination", "scheduled_flights", "arrival_result_flights",
                    "on_time_rate", "completion_rate", "volume_percentile", score.alias("route_score"))


def airport_scores(airports: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Score airport_summary rows on punctuality, completion, connectivity and volume.

    Departure and arrival counts are added; an airport without departures has
    0 destinations.  NULL score without delay results.
    """
    conn = connectivity.select(*PERIOD, "airport", "unique_destinations")
    a = airports.join(conn, PERIOD + ["airport"], "left")
    sched = F.col("scheduled_departures") + F.col("scheduled_arrivals")
    results = F.col("departure_result_flights") + F.col("arrival_result_flights")
    delayed = F.col("delayed_departures") + F.col("delayed_arrivals")
    cancelled = F.col("cancelled_departures") + F.col("cancelled_arrivals")
    a = a.select(*PERIOD, "airport", "airport_name", "latitude", "longitude",
                 sched.cast("bigint").alias("scheduled_flights"),
                 results.cast("bigint").alias("delay_result_flights"),
                 F.coalesce(F.col("unique_destinations"), F.lit(0)).cast("bigint").alias("unique_destinations"),
                 F.when(results > 0, F.lit(1.0) - delayed / results).alias("on_time_rate"),
                 F.when(sched > 0, F.lit(1.0) - cancelled / sched).alias("completion_rate"))
    a = percent_rank_within(a, PERIOD, "unique_destinations", "connectivity_percentile")
    a = percent_rank_within(a, PERIOD, "scheduled_flights", "volume_percentile")
    score = F.when(F.col("delay_result_flights") > 0, _weighted_score(AIRPORT_SCORE_WEIGHTS))
    return a.select(*PERIOD, "airport", "airport_name", "latitude", "longitude", "scheduled_flights",
                    "delay_result_flights", "unique_destinations", "on_time_rate", "completion_rate",
                    "connectivity_percentile", "volume_percentile", score.alias("airport_score"))
