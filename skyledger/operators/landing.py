"""Landing decisions for raw files: new, already landed, recovered or in conflict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.rules import AIRPORT_COLUMNS


def _status(conflict, complete, pending):
    return (F.when(conflict, F.lit("conflict")).when(complete, F.lit("already_ingested"))
            .when(pending, F.lit("recovered")).otherwise(F.lit("ingested")))


def _manifest_flags(files: DataFrame, manifests: DataFrame, identity: list[str]) -> DataFrame:
    """Per listed file: any manifest of its path with another identity, any complete, any pending."""
    m = manifests.select("file_path", *[F.col(c).alias(f"_m_{c}") for c in identity], "manifest_state").distinct()
    j = files.join(m, "file_path", "left")
    has = F.col("manifest_state").isNotNull()
    same = None
    for c in identity:
        eq = F.col(c).eqNullSafe(F.col(f"_m_{c}"))
        same = eq if same is None else same & eq
    return j.groupBy(*files.columns).agg(
        F.coalesce(F.max(has & ~same), F.lit(False)).alias("_conflict"),
        F.coalesce(F.max(has & (F.col("manifest_state") == "complete")), F.lit(False)).alias("_complete"),
        F.coalesce(F.max(has & (F.col("manifest_state") == "pending")), F.lit(False)).alias("_pending"))


def flight_file_landing(landed: DataFrame, manifests: DataFrame, raw: DataFrame) -> DataFrame:
    """Per listed flight file: its identity (checksum, size, data rows) and landing status.

    Timestamps never matter; repeated manifests count once; paths compare exactly.
    """
    counts = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    files = (landed.where(F.col("source_kind") == "flights")
             .join(counts, F.col("file_path") == F.col("source_file"), "left")
             .select("file_path", "file_year", "file_month", "sha256", "size_bytes",
                     F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("row_count")))
    f = _manifest_flags(files, manifests, ["sha256", "size_bytes", "row_count"])
    return f.select("file_path", "file_year", "file_month", "sha256", "size_bytes", "row_count",
                    _status(F.col("_conflict"), F.col("_complete"), F.col("_pending")).alias("status"))


def airport_list_landing(landed: DataFrame, manifests: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Per listed airport file: checksum, size, record count, 14 fields, and landing status."""
    counts = raw_airports.agg(F.count(F.lit(1)).alias("row_count")).withColumn("source_kind", F.lit("airports"))
    files = (landed.where(F.col("source_kind") == "airports")
             .join(counts, "source_kind", "left")
             .select("file_path", "sha256", "size_bytes",
                     F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))
    f = _manifest_flags(files, manifests, ["sha256", "size_bytes"])
    return f.select("file_path", "sha256", "size_bytes", "row_count",
                    F.lit(len(AIRPORT_COLUMNS)).cast("int").alias("column_count"),
                    _status(F.col("_conflict"), F.col("_complete"), F.col("_pending")).alias("status"))


def manifest_row_check(landed: DataFrame, manifests: DataFrame, raw: DataFrame) -> DataFrame:
    """Recorded manifest row count against rows parsed from the same landed flight file."""
    files = landed.where(F.col("source_kind") == "flights").select("file_path", "sha256")
    m = (manifests.where(F.col("manifest_state") == "complete")
         .select("file_path", "sha256", F.col("row_count").alias("manifest_row_count")))
    pairs = files.join(m, ["file_path", "sha256"]).select("file_path", "manifest_row_count").distinct()
    counts = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    j = pairs.join(counts, F.col("file_path") == F.col("source_file"), "left")
    parsed = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return j.select("file_path", "manifest_row_count", parsed.alias("parsed_rows"),
                    F.coalesce(F.col("manifest_row_count") == parsed, F.lit(False)).alias("consistent"))
