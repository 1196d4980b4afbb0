"""Validation of raw flight and airport records into typed rows and rejects.

Every raw record is classified in one pass: the ordered rule list yields an
array of reasons, an empty array means the record is accepted.  Accepted rows
are cast to their typed schema; rejected rows keep their raw text and all of
their reasons.  Nothing is deduplicated: repeated records stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.casts import flag_to_bool, try_date, try_double, try_int
from skyledger.functions.rules import (
    AIRPORT_COLUMNS,
    AIRPORT_DOUBLE_COLUMNS,
    AIRPORT_INT_COLUMNS,
    FLIGHT_DATE_COLUMNS,
    FLIGHT_DOUBLE_COLUMNS,
    FLIGHT_FLAG_COLUMNS,
    FLIGHT_INT_COLUMNS,
    FLIGHT_SOURCE_COLUMNS,
    airport_rules,
    breaks_any,
    flight_rules,
    reasons,
)

PERIOD = ["report_year", "report_month"]
REASONS = "rejection_reasons"


def _typed(c: str) -> Column:
    if c in FLIGHT_INT_COLUMNS:
        return try_int(c).alias(c)
    if c in FLIGHT_DOUBLE_COLUMNS:
        return try_double(c).alias(c)
    if c in FLIGHT_DATE_COLUMNS:
        return try_date(c).alias(c)
    if c in FLIGHT_FLAG_COLUMNS:
        return flag_to_bool(c).alias(c)
    return F.col(c)


def _period() -> list[Column]:
    return [F.col("file_year").cast("int").alias("report_year"),
            F.col("file_month").cast("int").alias("report_month"),
            F.col("source_file")]


def typed_flights(raw: DataFrame) -> DataFrame:
    """Every raw flight row projected to the 28 typed source columns; nothing is rejected.

    ``raw`` carries the 28 source columns as text plus ``source_file``,
    ``file_year`` and ``file_month`` (the period of the file the row came in).
    """
    return raw.select(*_period(), *[_typed(c) for c in FLIGHT_SOURCE_COLUMNS])


ACCEPTED_FLAG = "_accepted"


def classify_flights(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``rejection_reasons`` (every broken rule, in rule order) and an accepted flag."""
    rules = flight_rules()
    return raw.withColumn(REASONS, reasons(rules)).withColumn(ACCEPTED_FLAG, ~breaks_any(rules))


def flight_rejects(raw: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Rows that break at least one rule, raw text kept; Year and Month renamed SourceYear, SourceMonth."""
    c = classified if classified is not None else classify_flights(raw)
    rest = [x for x in FLIGHT_SOURCE_COLUMNS if x not in ("Year", "Month")]
    return (c.where(~F.col(ACCEPTED_FLAG))
            .select(*_period(), F.col("Year").alias("SourceYear"), F.col("Month").alias("SourceMonth"),
                    *rest, REASONS))


ACCEPTED_COLUMNS = [c for c in FLIGHT_SOURCE_COLUMNS if c not in ("Year", "Month")]


def accepted_raw(classified: DataFrame) -> DataFrame:
    """Classified rows that break no rule, still as raw text."""
    return classified.where(F.col(ACCEPTED_FLAG)).drop(REASONS, ACCEPTED_FLAG)


def type_accepted(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Accepted raw rows cast to their typed schema, then any ``extra`` columns unchanged.

    Apply this last, above any join: the casts also occur inside the rule
    expressions, and Catalyst derives one extra constraint per aliased cast
    for every join above them, which grows exponentially with the columns.
    """
    return rows.select(*_period(), *[_typed(x) for x in ACCEPTED_COLUMNS], *(extra or []))


def accepted_flights(raw: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Typed rows of the records that break no rule, without Year and Month.

    The period columns come from the file: ``report_year``, ``report_month``.
    """
    c = classified if classified is not None else classify_flights(raw)
    return type_accepted(accepted_raw(c))


# ---------------------------------------------------------------- airports

def classify_airports(raw: DataFrame) -> DataFrame:
    """The 14 raw airport fields plus ``rejection_reasons`` in rule order."""
    return raw.select(*AIRPORT_COLUMNS).withColumn(REASONS, reasons(airport_rules()))



def airport_rejects(raw: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    c = classified if classified is not None else classify_airports(raw)
    return c.where(F.size(REASONS) > 0).select(*AIRPORT_COLUMNS, REASONS)


def _typed_airport(c: str) -> Column:
    t = F.trim(F.col(c))
    if c in AIRPORT_INT_COLUMNS:
        return try_int(t).alias(c)
    if c in AIRPORT_DOUBLE_COLUMNS:
        return try_double(t).alias(c)
    return t.alias(c)


def accepted_airports(raw: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Accepted airports, every text field trimmed and the numeric fields cast."""
    c = classified if classified is not None else classify_airports(raw)
    return c.where(F.size(REASONS) == 0).select(*[_typed_airport(x) for x in AIRPORT_COLUMNS])


def duplicate_iata_codes(accepted: DataFrame) -> DataFrame:
    """Codes held by more than one accepted airport, with how many rows hold each."""
    return (accepted.groupBy(F.col("IATA").alias("iata")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def unique_airports(accepted: DataFrame) -> DataFrame:
    """Accepted airports keyed by IATA; evaluating it fails if a code repeats.

    The check is part of the plan (``raise_error`` on the join key), so any
    job that uses the airport dimension stops instead of joining a flight to
    two airports.  Duplicates are never dropped.
    """
    w = Window.partitionBy("IATA")
    guarded = F.when(F.count(F.lit(1)).over(w) > 1,
                     F.raise_error(F.concat(F.lit("repeated accepted IATA code: "), F.col("IATA"))))
    return accepted.withColumn("IATA", F.coalesce(guarded.cast("string"), F.col("IATA")))
