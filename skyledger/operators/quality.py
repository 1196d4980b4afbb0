"""Data-quality operators: reconciliations, invariants, profiles and duplicate reports.

Each returns a DataFrame of counts or check rows; jobs raise on a failed
check before they write.  Check tables have the shape
``(check, expected, actual, passed)`` and are built from one-row aggregates
stacked as long rows, never by joining single rows to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.casts import flag_to_bool, is_blank
from skyledger.functions.measures import COUNT_COLUMNS, DEFAULT_DELAY_THRESHOLD, measures
from skyledger.functions.rules import AIRPORT_COLUMNS, AIRPORT_REASON_CODES, FLIGHT_REASON_CODES, FLIGHT_SOURCE_COLUMNS
from skyledger.operators.reports import kpi_rollup
from skyledger.operators.validation import PERIOD, REASONS



def _reason_count_aggs(codes: list[str]) -> list[Column]:
    return [F.count_if(F.array_contains(F.col(REASONS), c)).cast("bigint").alias(f"_r_{c}") for c in codes]


def _reason_map(codes: list[str]) -> Column:
    """map of code -> rows for the codes that occur, from the ``_r_<code>`` counts, in rule order."""
    entries = F.array(*[F.struct(F.lit(c).alias("key"), F.col(f"_r_{c}").alias("value")) for c in codes])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"] > 0))


def flight_quality_record(classified: DataFrame) -> DataFrame:
    """Per source file: input, accepted and rejected rows, accepted cancelled and diverted rows, reason counts."""
    ok = F.size(REASONS) == 0
    g = classified.groupBy("source_file").agg(
        F.max("file_year").cast("int").alias("report_year"),
        F.max("file_month").cast("int").alias("report_month"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~ok).cast("bigint").alias("rejected_rows"),
        F.count_if(ok & F.coalesce(flag_to_bool("Cancelled"), F.lit(False))).cast("bigint").alias("cancelled_rows"),
        F.count_if(ok & F.coalesce(flag_to_bool("Diverted"), F.lit(False))).cast("bigint").alias("diverted_rows"),
        *_reason_count_aggs(FLIGHT_REASON_CODES))
    return g.select("source_file", "report_year", "report_month", "input_rows",
                    (F.col("input_rows") - F.col("rejected_rows")).alias("accepted_rows"),
                    "rejected_rows", "cancelled_rows", "diverted_rows",
                    _reason_map(FLIGHT_REASON_CODES).alias("rejection_reason_counts"))


def flight_reason_counts(classified: DataFrame) -> DataFrame:
    """Rejection histogram per file period and reason; a row counts once under each of its reasons."""
    return (classified.where(F.size(REASONS) > 0)
            .select(F.col("file_year").cast("int").alias("report_year"),
                    F.col("file_month").cast("int").alias("report_month"),
                    F.explode(REASONS).alias("reason"))
            .groupBy("report_year", "report_month", "reason").agg(F.count(F.lit(1)).alias("rows")))


def airport_quality_record(classified: DataFrame) -> DataFrame:
    """One row: input, accepted, rejected rows, distinct accepted codes and reason counts."""
    ok = F.size(REASONS) == 0
    g = classified.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~ok).cast("bigint").alias("rejected_rows"),
        F.count_distinct(F.when(ok, F.trim(F.col("IATA")))).cast("bigint").alias("distinct_accepted_iata"),
        *_reason_count_aggs(AIRPORT_REASON_CODES))
    return g.select("input_rows", (F.col("input_rows") - F.col("rejected_rows")).alias("accepted_rows"),
                    "rejected_rows", "distinct_accepted_iata",
                    _reason_map(AIRPORT_REASON_CODES).alias("rejection_reason_counts"))


def airport_source_profile(raw: DataFrame) -> DataFrame:
    """One row: rows, fields per row (14), rows with every field blank, rows without a code."""
    all_blank = None
    for c in AIRPORT_COLUMNS:
        all_blank = is_blank(c) if all_blank is None else all_blank & is_blank(c)
    return raw.agg(F.count(F.lit(1)).alias("rows"),
                   F.lit(len(AIRPORT_COLUMNS)).cast("int").alias("column_count"),
                   F.count_if(all_blank).cast("bigint").alias("empty_rows"),
                   F.count_if(is_blank("IATA")).cast("bigint").alias("null_iata_rows"))


def flight_source_profile(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per landed flight file: data rows, column count and missing required columns.

    Column facts come from the raw table's schema; row counts are one
    aggregate over the raw rows joined to the listing.
    """
    meta = {"source_file", "file_year", "file_month"}
    data_columns = [c for c in raw.columns if c not in meta]
    missing = [c for c in FLIGHT_SOURCE_COLUMNS if c not in data_columns]
    counts = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    files = landed.where(F.col("source_kind") == "flights").select("file_path")
    return (files.join(counts, files["file_path"] == counts["source_file"], "left")
            .select("file_path",
                    F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
                    F.lit(len(data_columns)).cast("int").alias("column_count"),
                    F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_required")))


def schema_check_rows(columns: list[str]) -> list[tuple[str, bool, int]]:
    """(name, present, occurrences) for each required flight column, from a header's names."""
    return [(c, c in columns, sum(1 for x in columns if x == c)) for c in FLIGHT_SOURCE_COLUMNS]


def duplicate_flight_rows(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows over all columns (NULLs equal) and the repeats.

    Rows are told apart by the SHA-256 of all their values, each with its
    length, so only 32 bytes of a row are shuffled.  Identical rows are first
    counted as one group each; Spark combines them in every task before the
    shuffle, so a heavily repeated row costs one partial row per task.
    """
    values = [F.col(c).cast("string") for c in raw.columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    rows = raw.select("source_file", F.unhex(F.sha2(F.concat(*fields), 256)).alias("_row"))
    groups = rows.groupBy("source_file", "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_file = groups.groupBy("source_file").agg(F.sum("_n").cast("bigint").alias("rows"),
                                                 F.count(F.lit(1)).alias("distinct_rows"))
    return per_file.select("source_file", "rows", "distinct_rows",
                           (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def enrichment_coverage(enriched: DataFrame, airport_reference_rows: int) -> DataFrame:
    """Per source file: matched and unmatched rows at each end, both matched, either unmatched."""
    g = enriched.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("input_flight_rows"),
        F.count_if("OriginAirportMatched").cast("bigint").alias("origin_matched_rows"),
        F.count_if("DestAirportMatched").cast("bigint").alias("destination_matched_rows"),
        F.count_if(F.col("OriginAirportMatched") & F.col("DestAirportMatched")).cast("bigint").alias("both_matched_rows"))
    n = F.col("input_flight_rows")
    return g.select("source_file", F.lit(airport_reference_rows).cast("bigint").alias("airport_reference_rows"),
                    "input_flight_rows", n.alias("output_flight_rows"),
                    "origin_matched_rows", (n - F.col("origin_matched_rows")).alias("origin_unmatched_rows"),
                    "destination_matched_rows",
                    (n - F.col("destination_matched_rows")).alias("destination_unmatched_rows"),
                    "both_matched_rows", (n - F.col("both_matched_rows")).alias("either_unmatched_rows"))


def unmatched_airport_codes(enriched: DataFrame) -> DataFrame:
    """Codes on accepted flights that match no airport, with the rows using them at each end."""
    ends = F.array(F.struct(F.col("Origin").alias("code"), F.col("OriginAirportMatched").alias("matched"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                   F.struct(F.col("Dest").alias("code"), F.col("DestAirportMatched").alias("matched"), F.lit(0).alias("o"), F.lit(1).alias("d")))
    return enriched.select(F.explode(ends).alias("end")).where(~F.col("end.matched")).select("end.*").groupBy("code").agg(F.sum("o").cast("bigint").alias("origin_rows"),
                                                F.sum("d").cast("bigint").alias("destination_rows"))


# ------------------------------------------------------------- check tables

def _long(df: DataFrame, side: str, names: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate into (check, side, value) rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.lit(side).alias("side"), F.col(n).cast("bigint").alias("value"))
        for n in names])).alias("x")).select("x.*")


def _checks(parts: list[DataFrame], order: list[str]) -> DataFrame:
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    out = stacked.groupBy("check").agg(
        F.max(F.when(F.col("side") == "expected", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("side") == "actual", F.col("value"))).alias("actual"))
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("check"))
    return (out.select("check", "expected", "actual",
                       F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("passed"))
            .orderBy(pos))


CARRIER_RULE_CHECKS = ["blank_carrier", "non_positive_scheduled", "negative_count",
                       "operated_plus_cancelled", "count_order", "rate_range", "null_pattern"]


def carrier_invariant_violations(flights: DataFrame, summary: DataFrame) -> DataFrame:
    """Totals against the accepted flights, and the number of summary rows breaking each invariant."""
    c = {k: F.col(k) for k in COUNT_COLUMNS + ["arrival_delay_rate", "cancellation_rate",
                                              "average_arrival_delay_minutes", "reporting_airline"]}

    def out_of_unit(x: Column) -> Column:
        return x.isNotNull() & ((x < 0) | (x > 1))

    rules = {
        "blank_carrier": is_blank(c["reporting_airline"]),
        "non_positive_scheduled": c["scheduled_flights"] <= 0,
        "negative_count": F.greatest(*[F.col(x) < 0 for x in COUNT_COLUMNS]),
        "operated_plus_cancelled": c["operated_flights"] + c["cancelled_flights"] != c["scheduled_flights"],
        "count_order": ~((c["delayed_flights"] <= c["arrival_result_flights"])
                         & (c["arrival_result_flights"] <= c["operated_flights"])),
        "rate_range": out_of_unit(c["arrival_delay_rate"]) | out_of_unit(c["cancellation_rate"]),
        "null_pattern": F.when(c["arrival_result_flights"] > 0,
                               c["arrival_delay_rate"].isNull() | c["average_arrival_delay_minutes"].isNull())
                         .otherwise(c["arrival_delay_rate"].isNotNull()
                                    | c["average_arrival_delay_minutes"].isNotNull()),
    }
    expected = flights.agg(
        F.count_distinct(F.struct(*PERIOD, "Reporting_Airline")).alias("summary_rows"),
        F.count(F.lit(1)).alias("scheduled_total"),
        F.count_if("Cancelled").alias("cancelled_total"),
        *[F.lit(0).alias(k) for k in rules])
    actual = summary.agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.coalesce(F.sum("scheduled_flights"), F.lit(0)).alias("scheduled_total"),
        F.coalesce(F.sum("cancelled_flights"), F.lit(0)).alias("cancelled_total"),
        *[F.count_if(F.coalesce(cond, F.lit(True))).alias(k) for k, cond in rules.items()])
    names = ["summary_rows", "scheduled_total", "cancelled_total"] + CARRIER_RULE_CHECKS
    return _checks([_long(expected, "expected", names), _long(actual, "actual", names)], names)


GOLD_CHECKS = ["month_scheduled", "season_scheduled", "airport_departures", "airport_arrivals",
               "route_scheduled", "connectivity_departures", "cancellations", "route_score_rows",
               "airport_score_rows", "tables_present"]
ANALYTICS_TABLE_NAMES = ["month_summary", "season_summary", "airport_summary", "airport_connectivity",
                         "route_summary", "cancellation_summary", "route_scores", "airport_scores"]


def gold_reconciliation(flights: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Reconcile the eight analytics tables with each other and with the accepted flights.

    A table that is missing counts as 0 in its checks, and ``tables_present`` fails.
    """
    present = sum(1 for n in ANALYTICS_TABLE_NAMES if n in tables)
    f = flights.agg(F.count(F.lit(1)).alias("n"), F.count_if("Cancelled").alias("c"))
    exp = f.select(*[F.col("n").alias(k) for k in GOLD_CHECKS[:6]], F.col("c").alias("cancellations"))

    def total(name: str, col: str, alias: str) -> DataFrame:
        if name not in tables:
            return _long(f.select(F.lit(0).alias(alias)), "actual", [alias])
        return _long(tables[name].agg(F.coalesce(F.sum(col), F.lit(0)).alias(alias)), "actual", [alias])

    def rows(name: str, alias: str, side: str) -> DataFrame:
        if name not in tables:
            return _long(f.select(F.lit(0).alias(alias)), side, [alias])
        return _long(tables[name].agg(F.count(F.lit(1)).alias(alias)), side, [alias])

    parts = [
        _long(exp, "expected", GOLD_CHECKS[:7]),
        total("month_summary", "scheduled_flights", "month_scheduled"),
        total("season_summary", "scheduled_flights", "season_scheduled"),
        total("airport_summary", "scheduled_departures", "airport_departures"),
        total("airport_summary", "scheduled_arrivals", "airport_arrivals"),
        total("route_summary", "scheduled_flights", "route_scheduled"),
        total("airport_connectivity", "scheduled_departures", "connectivity_departures"),
        total("cancellation_summary", "cancelled_flights", "cancellations"),
        rows("route_summary", "route_score_rows", "expected"),
        rows("route_scores", "route_score_rows", "actual"),
        rows("airport_summary", "airport_score_rows", "expected"),
        rows("airport_scores", "airport_score_rows", "actual"),
        _long(f.select(F.lit(len(ANALYTICS_TABLE_NAMES)).alias("tables_present")), "expected", ["tables_present"]),
        _long(f.select(F.lit(present).alias("tables_present")), "actual", ["tables_present"]),
    ]
    return _checks(parts, GOLD_CHECKS)


def _close(a: Column, b: Column, rel: float = 1e-9) -> Column:
    both_nan = F.isnan(a) & F.isnan(b)
    return (F.when(a.isNull() & b.isNull(), F.lit(True))
            .when(a.isNull() | b.isNull(), F.lit(False))
            .when(both_nan, F.lit(True))
            .when(F.isnan(a) | F.isnan(b), F.lit(False))
            .otherwise((F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300)))
                       | (a == b)))


def rollup_equals_detail(carrier_rows: DataFrame, flights: DataFrame,
                         threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Per year and carrier: the report roll-up of monthly carrier rows against measures from flights.

    ``consistent`` is true when the scheduled counts are equal and each pair
    of doubles agrees within 1e-9 relative (NULLs equal, NaN equals NaN).
    """
    roll = kpi_rollup(carrier_rows, ["report_year", "reporting_airline"]).select(
        "report_year", "reporting_airline",
        F.col("scheduled_flights").alias("rollup_scheduled"),
        F.col("arrival_delay_rate").alias("rollup_delay_rate"),
        F.col("cancellation_rate").alias("rollup_cancellation_rate"),
        F.col("average_arrival_delay_minutes").alias("rollup_mean_delay"))
    detail = measures(flights, ["report_year", F.col("Reporting_Airline").alias("reporting_airline")], threshold)
    detail = detail.select("report_year", "reporting_airline",
                           F.col("scheduled_flights").alias("detail_scheduled"),
                           F.col("arrival_delay_rate").alias("detail_delay_rate"),
                           F.col("cancellation_rate").alias("detail_cancellation_rate"),
                           F.col("average_arrival_delay_minutes").alias("detail_mean_delay"))
    j = detail.join(roll, ["report_year", "reporting_airline"], "left")
    consistent = ((F.col("rollup_scheduled") == F.col("detail_scheduled"))
                  & _close(F.col("rollup_delay_rate"), F.col("detail_delay_rate"))
                  & _close(F.col("rollup_cancellation_rate"), F.col("detail_cancellation_rate"))
                  & _close(F.col("rollup_mean_delay"), F.col("detail_mean_delay")))
    return j.select("report_year", "reporting_airline", "rollup_scheduled", "detail_scheduled",
                    "rollup_delay_rate", "detail_delay_rate", "rollup_cancellation_rate",
                    "detail_cancellation_rate", "rollup_mean_delay", "detail_mean_delay",
                    F.coalesce(consistent, F.lit(False)).alias("consistent"))


def late_flight_rows(raw: DataFrame) -> DataFrame:
    """Per source file: rows, rows whose own Year and Month fall before the file's period, and their share.

    Late rows are reported by the carrier after their month closed; the
    validation rules reject them as unexpected year or month, so this report
    is the place to see how many there are.  Rows whose Year or Month cannot
    be read are not counted as late.
    """
    from skyledger.functions.casts import try_int

    own = try_int("Year").cast("bigint") * 12 + try_int("Month")
    late = own < F.col("file_year") * 12 + F.col("file_month")
    g = raw.groupBy("source_file").agg(
        F.max("file_year").cast("int").alias("report_year"), F.max("file_month").cast("int").alias("report_month"),
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_rows"))
    return g.withColumn("late_share", F.col("late_rows") / F.col("rows"))
