"""Fast estimates over very large inputs: sketches, approximate quantiles, heavy hitters, samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD, safe_rate
from skyledger.operators.validation import PERIOD

# HyperLogLog++ relative standard deviation; 0.01 keeps estimates within a
# few percent and small counts exact.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
HEAVY_HITTER_SHARE = 0.005
TRACKED_ROUTES = 10_000
DEFAULT_SAMPLE_FRACTION = 0.01


def approx_distinct_destinations(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per period and origin: exact departures, sketched distinct destinations and carriers."""
    return flights.groupBy(*PERIOD, F.col("Origin").alias("airport")).agg(
        F.count(F.lit(1)).alias("scheduled_departures"),
        F.approx_count_distinct("Dest", rsd).cast("bigint").alias("approx_unique_destinations"),
        F.approx_count_distinct("Reporting_Airline", rsd).cast("bigint").alias("approx_unique_carriers"))


def approx_delay_quantiles(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per period and carrier: arrival results and approximate p50, p90, p99 of arrival delay (NaN excluded)."""
    delay = F.col("ArrDelay")
    results = flights.where(~F.col("Cancelled") & delay.isNotNull() & ~F.isnan(delay))
    q = F.percentile_approx(delay, QUANTILES, accuracy)
    return (results.groupBy(*PERIOD, F.col("Reporting_Airline").alias("reporting_airline"))
            .agg(F.count(F.lit(1)).alias("arrival_results"), q.alias("_q"))
            .select(*PERIOD, "reporting_airline", "arrival_results",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def route_heavy_hitters(flights: DataFrame, share: float = HEAVY_HITTER_SHARE, tracked: int = TRACKED_ROUTES) -> DataFrame:
    """Directed routes that carry at least ``share`` of all flights, with estimated flights, in one pass.

    Each task keeps a sketch of at most ``tracked`` routes, whatever their number, and sketches merge.  An estimate is off by at
    most 3.5 / ``tracked`` of all flights.  Routes are returned from nine tenths of ``share`` on, so none above it is missed,
    and none below eight tenths is returned while a tenth of ``share`` is more than that error.
    """
    if share / 10 <= 3.5 / tracked:
        raise ValueError(f"a share of {share} needs more than {35 / share:.0f} tracked routes")
    # One text for both codes, which can hold any character: the first one's length, then both.
    route = F.concat(F.length("Origin").cast("string"), F.lit(":"), "Origin", "Dest")
    most = math.ceil(1 / (0.8 * share))
    found = (flights.select(route.alias("route")).agg(F.expr(f"approx_top_k(route, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
             .select("n", F.explode("top").alias("x")).where(F.col("x.count") >= F.lit(0.9 * share) * F.col("n")))
    length = F.substring_index("x.item", ":", 1)
    codes = F.substr("x.item", F.length(length) + 2)
    return found.select(F.substr(codes, F.lit(1), length.cast("int")).alias("origin"), F.substr(codes, length.cast("int") + 1).alias("destination"),
                        F.col("x.count").cast("bigint").alias("approx_flights"))


def sampled_period_kpis(flights: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = 17,
                        threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per period: delay and cancellation rates estimated from a Bernoulli sample of flights.

    Every period with flights is returned; rates are null where none was sampled.
    """
    s = flights.withColumn("_kept", F.rand(seed) < F.lit(float(fraction)))
    kept = F.col("_kept")
    delay, cancelled = F.col("ArrDelay"), F.col("Cancelled")
    result = ~cancelled & delay.isNotNull()
    g = s.groupBy(*PERIOD).agg(
        F.count_if(kept).cast("bigint").alias("sampled_flights"),
        F.count_if(kept & result).alias("_r"),
        F.count_if(kept & result & (delay >= F.lit(float(threshold)))).alias("_d"),
        F.count_if(kept & cancelled).alias("_c"))
    return g.select(*PERIOD, "sampled_flights",
                    safe_rate(F.col("_d"), F.col("_r")).alias("est_arrival_delay_rate"),
                    safe_rate(F.col("_c"), F.col("sampled_flights")).alias("est_cancellation_rate"))
