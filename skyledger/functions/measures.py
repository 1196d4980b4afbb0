"""The delay and cancellation measures, defined once for every summary.

For a set of flights and a delay threshold ``T`` (minutes):

* scheduled  - every row; the ``Flights`` column is not a weight
* cancelled  - ``Cancelled`` is true
* operated   - not cancelled (diverted flights count as operated)
* result     - operated and the delay is not NULL
* delayed    - a result whose delay is ``>= T`` (a NaN delay counts as delayed)
* mean delay - average delay over results; NaN if any result is NaN
* rates      - delayed / results and cancelled / scheduled, NULL for a zero
  denominator

Summaries keep the counts, so any roll-up over months sums counts first and
divides afterwards; means are re-weighted by their result counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DELAY_THRESHOLD = 15

COUNT_COLUMNS = [
    "scheduled_flights",
    "operated_flights",
    "arrival_result_flights",
    "delayed_flights",
    "cancelled_flights",
]

MEASURE_COLUMNS = COUNT_COLUMNS + [
    "average_arrival_delay_minutes",
    "arrival_delay_rate",
    "cancellation_rate",
]

# Calendar month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Meteorological seasons by calendar month; December belongs to the winter of
# its own calendar year.
SEASON_MONTHS = {
    "winter": [12, 1, 2],
    "spring": [3, 4, 5],
    "summer": [6, 7, 8],
    "autumn": [9, 10, 11],
}


def check_threshold(threshold: float) -> float:
    if threshold is None or threshold <= 0:
        raise ValueError(f"delay threshold must be positive, got {threshold!r}")
    return threshold


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL unless the denominator is positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator)


def season_of(month: str | Column) -> Column:
    m = F.col(month) if isinstance(month, str) else month
    return (F.when(m.isin(*SEASON_MONTHS["winter"]), F.lit("winter"))
            .when(m.isin(*SEASON_MONTHS["spring"]), F.lit("spring"))
            .when(m.isin(*SEASON_MONTHS["summer"]), F.lit("summer"))
            .otherwise(F.lit("autumn")))


def month_name(month: str | Column) -> Column:
    m = F.col(month) if isinstance(month, str) else month
    return F.try_element_at(F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS]), m)


def outcome_aggs(delay_col: str = "ArrDelay", threshold: float = DEFAULT_DELAY_THRESHOLD,
                 names: dict[str, str] | None = None) -> list[Column]:
    """Aggregate expressions for the five counts and the mean delay.

    Works on typed flights (``Cancelled`` boolean, delay double).  ``names``
    renames the outputs, e.g. for departure measures.
    """
    check_threshold(threshold)
    n = {
        "scheduled_flights": "scheduled_flights",
        "operated_flights": "operated_flights",
        "arrival_result_flights": "arrival_result_flights",
        "delayed_flights": "delayed_flights",
        "cancelled_flights": "cancelled_flights",
        "average_arrival_delay_minutes": "average_arrival_delay_minutes",
    }
    n.update(names or {})
    cancelled = F.col("Cancelled")
    delay = F.col(delay_col)
    operated = ~cancelled
    result = operated & delay.isNotNull()
    return [
        F.count(F.lit(1)).alias(n["scheduled_flights"]),
        F.count_if(operated).cast("bigint").alias(n["operated_flights"]),
        F.count_if(result).cast("bigint").alias(n["arrival_result_flights"]),
        F.count_if(result & (delay >= F.lit(float(threshold)))).cast("bigint").alias(n["delayed_flights"]),
        F.count_if(cancelled).cast("bigint").alias(n["cancelled_flights"]),
        F.avg(F.when(result, delay)).alias(n["average_arrival_delay_minutes"]),
    ]


def with_rates(df):
    """Add arrival_delay_rate and cancellation_rate from the count columns."""
    return (df
            .withColumn("arrival_delay_rate",
                        safe_rate(F.col("delayed_flights"), F.col("arrival_result_flights")))
            .withColumn("cancellation_rate",
                        safe_rate(F.col("cancelled_flights"), F.col("scheduled_flights"))))


def measures(df, keys: list, threshold: float = DEFAULT_DELAY_THRESHOLD, extra: list | None = None):
    """Group typed flights by ``keys`` and return keys, ``extra`` aggregates and the eight measures.

    ``keys`` are column names or aliased Columns.  Spark combines each
    partition's rows before the shuffle, so a hot key (one airport or carrier
    holding a large share of the rows) ships one partial row per task.
    """
    extra = extra or []
    agg = df.groupBy(*keys).agg(*extra, *outcome_aggs("ArrDelay", threshold))
    names = [k if isinstance(k, str) else agg.columns[i] for i, k in enumerate(keys)]
    extra_names = agg.columns[len(keys):len(keys) + len(extra)]
    return with_rates(agg).select(*names, *extra_names, *MEASURE_COLUMNS)


def weighted_mean_parts(mean_col: str = "average_arrival_delay_minutes",
                        weight_col: str = "arrival_result_flights") -> tuple[Column, Column]:
    """Sum of mean x weight and sum of weight over rows with a positive weight and a mean."""
    ok = (F.col(weight_col) > 0) & F.col(mean_col).isNotNull()
    num = F.sum(F.when(ok, F.col(mean_col) * F.col(weight_col)))
    den = F.sum(F.when(ok, F.col(weight_col)))
    return num, den


def rollup_measures(df, keys: list[str], extra: list | None = None):
    """Roll summary rows (counts plus mean) up to ``keys``: sum counts, then divide.

    The mean is the result-weighted mean of the input means.  ``extra``
    aggregates come between the keys and the measures.
    """
    extra = extra or []
    num, den = weighted_mean_parts()
    agg = df.groupBy(*keys).agg(
        *extra, *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        num.alias("_wsum"), den.alias("_wden"))
    agg = agg.withColumn("average_arrival_delay_minutes",
                         F.when(F.col("_wden") > 0, F.col("_wsum") / F.col("_wden")))
    return with_rates(agg).select(*agg.columns[:len(keys) + len(extra)], *MEASURE_COLUMNS)
