"""Route-network and estimation queries over one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import approx, network
from skyledger.operators.reports import filter_period
from skyledger.plans.inputs import StageInputs


def hub_reachability(spark: SparkSession, folder: str, hub: str | None = None, year=None, month="all",
                     season="all") -> DataFrame:
    """Fewest legs from the hub (default: the busiest origin) over operated routes of the chosen periods."""
    flights = filter_period(StageInputs(spark, folder).accepted_flights, year, month, season)
    hub = hub if hub is not None else network.busiest_origin(flights)
    if hub is None:
        return spark.createDataFrame([], "airport string, hops int")
    return network.reachability(network.operated_edges(flights), hub)


def airport_network_components(spark: SparkSession, folder: str) -> DataFrame:
    return network.components(StageInputs(spark, folder).accepted_flights)


def airport_hub_rank(spark: SparkSession, folder: str) -> DataFrame:
    return network.hub_rank(StageInputs(spark, folder).accepted_flights)


def approx_airport_distinct_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_destinations(StageInputs(spark, folder).accepted_flights)


def approx_carrier_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_delay_quantiles(StageInputs(spark, folder).accepted_flights)


def approx_route_heavy_hitters(spark: SparkSession, folder: str,
                               share: float = approx.HEAVY_HITTER_SHARE) -> DataFrame:
    return approx.route_heavy_hitters(StageInputs(spark, folder).accepted_flights, share)


def sampled_period_kpis(spark: SparkSession, folder: str, fraction: float = approx.DEFAULT_SAMPLE_FRACTION,
                        seed: int = 17) -> DataFrame:
    return approx.sampled_period_kpis(StageInputs(spark, folder).accepted_flights, fraction, seed)
