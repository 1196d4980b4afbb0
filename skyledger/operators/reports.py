"""Report queries over the summary tables.

Reports read the monthly summaries, never raw flights: the summaries keep
counts, so any period selection is a sum of counts followed by a division,
and a mean is re-weighted by its result counts.  Every filter is a plain
``where`` on period or key columns, which Spark pushes into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import MONTH_ABBREVIATIONS, SEASON_MONTHS, month_name, safe_rate, weighted_mean_parts

# Documented cancellation reasons by code.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National air system",
    "D": "Security",
    "UNKNOWN": "Unknown",
}
UNDOCUMENTED_REASON = "Other / undocumented"

BUSIEST_AIRPORTS_K = 40
BUSIEST_ROUTES_K = 100
SERVED_QUERY_LIMIT = 10_000


def _month_number(month) -> int | None:
    if month is None:
        return None
    if isinstance(month, str):
        if month.strip().lower() == "all" or not month.strip().lstrip("+-").isdigit():
            return None
        month = int(month)
    return month if 1 <= int(month) <= 12 else None


def filter_period(df: DataFrame, year: int | None = None, month="all", season: str | None = "all") -> DataFrame:
    """Keep rows of ``year`` if given; a month 1-12 wins over the season; season 'all' keeps every month."""
    if year is not None:
        df = df.where(F.col("report_year") == int(year))
    m = _month_number(month)
    if m is not None:
        return df.where(F.col("report_month") == m)
    if season is not None and season != "all":
        if season not in SEASON_MONTHS:
            raise ValueError(f"unknown season {season!r}")
        df = df.where(F.col("report_month").isin(*SEASON_MONTHS[season]))
    return df


def _kpi_aggs() -> list[Column]:
    num, den = weighted_mean_parts()
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["scheduled_flights", "arrival_result_flights", "delayed_flights", "cancelled_flights"]] + [
        num.alias("_wsum"), den.alias("_wden")]


def _kpi_select(*keys: str) -> list[Column]:
    return [*keys, "scheduled_flights", "arrival_result_flights", "delayed_flights", "cancelled_flights",
            safe_rate(F.col("delayed_flights"), F.col("arrival_result_flights")).alias("arrival_delay_rate"),
            safe_rate(F.col("cancelled_flights"), F.col("scheduled_flights")).alias("cancellation_rate"),
            F.when(F.col("_wden") > 0, F.col("_wsum") / F.col("_wden")).alias("average_arrival_delay_minutes")]


def kpi_rollup(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Summary rows rolled up to ``keys``: summed counts, re-derived rates, result-weighted mean.

    With no keys the result is one row even for no input (zero counts, NULL rates).
    """
    g = rows.groupBy(*keys) if keys else rows
    return g.agg(*_kpi_aggs()).select(*_kpi_select(*keys))


def period_kpis(months: DataFrame, year=None, month="all", season="all") -> DataFrame:
    """One row of headline counts, rates and weighted mean delay for the chosen period."""
    return kpi_rollup(filter_period(months, year, month, season), [])


def month_coverage(months: DataFrame, year=None, month="all", season="all") -> DataFrame:
    """Sorted distinct loaded calendar months, their count and their names (or 'none')."""
    names = F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS])
    got = filter_period(months, year, month, season).agg(
        F.sort_array(F.collect_set(F.col("report_month").cast("int"))).alias("loaded_months"))
    joined = F.array_join(F.transform("loaded_months", lambda m: F.element_at(names, m)), ", ")
    return got.select(
        "loaded_months",
        F.size("loaded_months").cast("int").alias("loaded_count"),
        F.when(F.size("loaded_months") > 0, joined).otherwise(F.lit("none")).alias("month_names"))


def carrier_performance(carriers: DataFrame, year=None, month="all", season="all",
                        carrier: str | None = None) -> DataFrame:
    """Per carrier KPIs for the chosen period, rolled up from carrier month rows."""
    df = filter_period(carriers, year, month, season)
    if carrier is not None:
        df = df.where(F.col("reporting_airline") == carrier)
    return kpi_rollup(df, ["reporting_airline"])


def monthly_delay_trend(months: DataFrame) -> DataFrame:
    """Arrival delay rate for every loaded year and month (filters never apply)."""
    return months.select("report_year", "report_month", month_name("report_month").alias("month_name"),
                         "arrival_delay_rate")


def reason_of(code: Column) -> Column:
    out = None
    for k, v in CANCELLATION_REASONS.items():
        out = (F.when(code == k, F.lit(v)) if out is None else out.when(code == k, F.lit(v)))
    return out.otherwise(F.lit(UNDOCUMENTED_REASON))


def cancellation_reasons(cancellations: DataFrame, year=None, month="all", season="all") -> DataFrame:
    """Cancelled flights per code for the chosen period, with reason, label and share of the total."""
    per_code = (filter_period(cancellations, year, month, season)
                .groupBy("cancellation_code")
                .agg(F.sum("cancelled_flights").cast("bigint").alias("cancelled_flights")))
    code = F.col("cancellation_code")
    total = F.sum("cancelled_flights").over(Window.partitionBy())
    return per_code.select(
        "cancellation_code", "cancelled_flights",
        reason_of(code).alias("reason"),
        F.concat(reason_of(code), F.lit(" ("), code, F.lit(")")).alias("label"),
        safe_rate(F.col("cancelled_flights"), total).alias("share"))


def _earliest_non_null(value: str) -> Column:
    """The non-NULL ``value`` of the earliest period in the group, or NULL."""
    key = F.col("report_year") * 12 + F.col("report_month")
    return F.min(F.when(F.col(value).isNotNull(), F.struct(key.alias("k"), F.col(value).alias("v"))))["v"]


def airport_reliability(airports: DataFrame, year=None, month="all", season="all",
                        airport: str | None = None) -> DataFrame:
    """Per airport arrival reliability; airports with departures only appear with 0 arrivals."""
    df = filter_period(airports, year, month, season)
    if airport is not None:
        df = df.where(F.col("airport") == airport)
    g = df.groupBy("airport").agg(
        F.sum("scheduled_arrivals").cast("bigint").alias("scheduled_arrivals"),
        F.sum("delayed_arrivals").alias("_delayed"),
        F.sum("arrival_result_flights").alias("_results"),
        F.sum("cancelled_arrivals").alias("_cancelled"),
        _earliest_non_null("airport_name").alias("_name"))
    return g.select(
        "airport",
        F.coalesce(F.col("_name"), F.col("airport")).alias("airport_name"),
        "scheduled_arrivals",
        safe_rate(F.col("_delayed"), F.col("_results")).alias("arrival_delay_rate"),
        safe_rate(F.col("_cancelled"), F.col("scheduled_arrivals")).alias("arrival_cancellation_rate"))


def yearly_comparison(months: DataFrame) -> DataFrame:
    """Arrival delay and cancellation rate per year, as long rows (filters never apply)."""
    per_year = months.groupBy("report_year").agg(
        F.sum("delayed_flights").alias("d"), F.sum("arrival_result_flights").alias("r"),
        F.sum("cancelled_flights").alias("c"), F.sum("scheduled_flights").alias("s"))
    wide = per_year.select(F.col("report_year").cast("string").alias("year"),
                           safe_rate(F.col("d"), F.col("r")).alias("Arrival delay"),
                           safe_rate(F.col("c"), F.col("s")).alias("Cancellation"))
    return wide.unpivot("year", ["Arrival delay", "Cancellation"], "measure", "rate")


def route_traffic(routes: DataFrame, year=None, month="all", season="all",
                  route: str | None = None, airport: str | None = None) -> DataFrame:
    """Scheduled flights per directed route with endpoint coordinates for a map.

    A route ``'O|D'`` selects one directed route; otherwise an airport keeps
    routes with that code at either end.  Each coordinate is the non-NULL
    value of the earliest period that has one.
    """
    df = filter_period(routes, year, month, season)
    if route is not None:
        o, _, d = route.partition("|")
        df = df.where((F.col("origin") == o) & (F.col("destination") == d))
    elif airport is not None:
        df = df.where((F.col("origin") == airport) | (F.col("destination") == airport))
    coords = ["origin_latitude", "origin_longitude", "destination_latitude", "destination_longitude"]
    return df.groupBy("origin", "destination").agg(
        F.sum("scheduled_flights").cast("bigint").alias("scheduled_flights"),
        *[_earliest_non_null(c).alias(c) for c in coords])


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with rank 1..k.

    ``limit`` after ``orderBy`` plans a per-task top-k and merges k rows per
    task, so the numbering window only ever sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_airports(reliability: DataFrame, k: int = BUSIEST_AIRPORTS_K) -> DataFrame:
    top = _ranked_top(reliability, [F.col("scheduled_arrivals").desc(), F.col("airport").asc()], k)
    return top.select("rank", "airport", "airport_name", "scheduled_arrivals", "arrival_delay_rate",
                      "arrival_cancellation_rate")


def busiest_routes(traffic: DataFrame, k: int = BUSIEST_ROUTES_K) -> DataFrame:
    """Top ``k`` routes by flights, then those without full coordinates are dropped (rank kept)."""
    top = _ranked_top(traffic, [F.col("scheduled_flights").desc(), F.col("origin").asc(),
                                F.col("destination").asc()], k)
    coords = ["origin_latitude", "origin_longitude", "destination_latitude", "destination_longitude"]
    weight = F.lit(1.0) + F.least(F.col("scheduled_flights") / F.lit(500.0), F.lit(4.0))
    return (top.dropna(subset=coords)
            .select("rank", "origin", "destination", "scheduled_flights", *coords, weight.alias("line_weight")))


def filter_domains(months: DataFrame, seasons: DataFrame, carriers: DataFrame,
                   airports: DataFrame, routes: DataFrame) -> DataFrame:
    """One row of sorted distinct choices for report filters, and the default (latest) year.

    All choices are stacked as (kind, value) rows and made distinct before
    one global aggregate gathers them, so the output row holds each choice once.
    """
    def part(df: DataFrame, kind: str, value: Column, numeric: bool) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"),
                         (value.cast("int") if numeric else F.lit(None).cast("int")).alias("n"),
                         (F.lit(None).cast("string") if numeric else value.cast("string")).alias("s"))

    stacked = (part(months, "years", F.col("report_year"), True)
               .unionByName(part(months, "months", F.col("report_month"), True))
               .unionByName(part(seasons, "seasons", F.col("season"), False))
               .unionByName(part(carriers, "carriers", F.col("reporting_airline"), False))
               .unionByName(part(airports, "airports", F.col("airport"), False))
               .unionByName(part(routes, "routes",
                                 F.concat(F.col("origin"), F.lit("|"), F.col("destination")), False))
               .distinct())

    def gather(kind: str, field: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.col(field)))).alias(kind)

    return stacked.agg(gather("years", "n"), gather("months", "n"), gather("seasons", "s"),
                       gather("carriers", "s"), gather("airports", "s"), gather("routes", "s"),
                       F.max(F.when(F.col("kind") == "years", F.col("n"))).alias("default_year"))


def served_table_query(served: DataFrame, year=None, month="all", season="all",
                       k: int = SERVED_QUERY_LIMIT) -> DataFrame:
    """Served rows for a period filter, by period and carrier, cut to ``k``, without serving metadata."""
    df = filter_period(served, year, month, season).drop("lineage", "loaded_at")
    return df.orderBy("report_year", "report_month", "reporting_airline").limit(k)
