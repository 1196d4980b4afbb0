"""Served tables: stable document ids, keyed upserts by period, and count checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.validation import PERIOD

CARRIER_KEY = ["report_year", "report_month", "reporting_airline"]
#: Key columns of each served table.
TABLE_KEYS = {
    "carrier_summary": CARRIER_KEY,
    "month_summary": PERIOD,
    "season_summary": ["report_year", "season"],
    "airport_summary": [*PERIOD, "airport"],
    "route_summary": [*PERIOD, "origin", "destination"],
    "cancellation_summary": [*PERIOD, "cancellation_code"],
    "airport_connectivity": [*PERIOD, "airport"],
    "airport_score": [*PERIOD, "airport"],
    "route_score": [*PERIOD, "origin", "destination"],
}
SERVED_CARRIER_COLUMNS = ["report_year", "report_month", "reporting_airline", "scheduled_flights",
                          "operated_flights", "arrival_result_flights", "delayed_flights", "cancelled_flights",
                          "average_arrival_delay_minutes", "arrival_delay_rate", "cancellation_rate",
                          "lineage", "loaded_at"]


def _ascii_json(text: Column) -> Column:
    """JSON text with every non-ASCII character written as ``\\uXXXX``, in two parts beyond the basic plane."""
    code = lambda c: F.regexp_replace(F.lower(F.hex(F.encode(c, "UTF-16BE"))), "(.{4})", r"\\u$1")
    escaped = F.transform(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)), lambda c: F.when(F.octet_length(c) > 1, code(c)).otherwise(c))
    return F.when(F.octet_length(text) > F.length(text), F.array_join(escaped, "")).otherwise(text)


def document_id(collection: str, key_columns: list[str]) -> Column:
    """Lower-case hex SHA-256 of ``{"collection":...,"keys":{...}}`` as compact JSON with sorted keys.

    Equal keys give equal ids in every load.  Key names are sorted; a NULL
    key value is written as ``null``, a non-ASCII character as ``\\uXXXX``.
    """
    keys = F.struct(*[F.col(c) for c in sorted(key_columns)])
    doc = F.struct(F.lit(collection).alias("collection"), keys.alias("keys"))
    return F.sha2(_ascii_json(F.to_json(doc, {"ignoreNullFields": "false"})), 256)


def served_document_ids(served: DataFrame, collection: str = "carrier_summary") -> DataFrame:
    return served.select(*CARRIER_KEY, document_id(collection, CARRIER_KEY).alias("document_id"))


def guard_unique_key(batch: DataFrame, key: list[str]) -> DataFrame:
    """The batch unchanged; evaluating it fails if a key occurs twice."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    bad = F.when(n > 1, F.raise_error(F.concat(F.lit("repeated key in batch: "),
                                               F.to_json(F.struct(*key)))))
    first = key[0]
    return batch.withColumn(first, F.coalesce(bad.cast(batch.schema[first].dataType), F.col(first)))


def served_batch(summary: DataFrame, sources: DataFrame, loaded_at: datetime) -> DataFrame:
    """Carrier summary rows stamped with their load time and their own period's sources.

    ``sources`` has one row for each period: ``flight_source_sha256`` and ``airport_source_sha256``.
    """
    lineage = F.struct("flight_source_sha256", "airport_source_sha256")
    return guard_unique_key(summary, CARRIER_KEY).join(sources, PERIOD, "left").select(
        *SERVED_CARRIER_COLUMNS[:-2], lineage.alias("lineage"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


def upsert_by_period(served: DataFrame, batch: DataFrame) -> DataFrame:
    """The served table after loading ``batch``: each batch period replaced wholesale, others kept.

    Rows of a batch period whose key is not in the batch are gone.  Loading
    the same batch twice gives the same table.
    """
    periods = batch.select(*PERIOD).distinct()
    kept = served.join(periods, PERIOD, "left_anti")
    return kept.select(*SERVED_CARRIER_COLUMNS).unionByName(batch.select(*SERVED_CARRIER_COLUMNS))


def served_count_check(served: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch period: served rows against batch rows."""
    expected = batch.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("expected_rows"))
    got = served.join(expected.select(*PERIOD), PERIOD, "left_semi").groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("served_rows"))
    j = expected.join(got, PERIOD, "left")
    served_rows = F.coalesce(F.col("served_rows"), F.lit(0)).cast("bigint")
    return j.select(*PERIOD, served_rows.alias("served_rows"), "expected_rows",
                    (served_rows == F.col("expected_rows")).alias("consistent"))


def served_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all tables as documents of one shape, each with the stable id of its table and key.

    ``tables`` are named as in ``TABLE_KEYS``; an unknown name is an error.  A season row has no ``report_month``.
    """
    unknown = sorted(set(tables) - set(TABLE_KEYS))
    if unknown:
        raise ValueError(f"no served tables: {unknown}")
    out = None
    for name, table in tables.items():
        month = F.col("report_month") if "report_month" in table.columns else F.lit(None)
        rows = table.select(F.lit(name).alias("collection"), document_id(name, TABLE_KEYS[name]).alias("document_id"), "report_year",
                            month.cast("int").alias("report_month"), F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("document"))
        out = rows if out is None else out.unionByName(rows)
    return out


def season_sources(sources: DataFrame) -> DataFrame:
    """The sources of periods and, without a month, those of each year together."""
    joined = lambda c: F.sha2(F.array_join(F.array_sort(F.collect_set(c)), ","), 256).alias(c)
    years = sources.groupBy("report_year").agg(joined("flight_source_sha256"), F.max("airport_source_sha256").alias("airport_source_sha256"))
    return sources.unionByName(years.withColumn("report_month", F.lit(None).cast("int")))
