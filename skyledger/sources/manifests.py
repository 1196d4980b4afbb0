"""Manifests of landed files computed from the files themselves.

A manifest identifies one source file: path, name, size, SHA-256 of its
bytes and, for flight files, the number of data rows.  Checksums come from
Spark's ``binaryFile`` source, one file per row, so the work spreads over
files; a single file is hashed by one task (files are limited to 2 GiB by
that source).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.csv import PERIOD_FOLDER_PATTERN, read_flight_csv


def file_identities(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Per file: path, name, size in bytes, SHA-256 of the bytes and modification time."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(
        F.col("path").alias("file_path"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.col("modificationTime").alias("modified_at"))


def flight_file_manifests(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Manifests of monthly flight files: identity, the folder's period and the parsed data-row count.

    A header-only file has 0 rows.  ``files_in_period`` counts the files that
    share the period, so callers can refuse a second file for a month.
    """
    ids = file_identities(spark, paths).withColumn(
        "file_year", F.regexp_extract("file_path", PERIOD_FOLDER_PATTERN, 1).cast("int")).withColumn(
        "file_month", F.regexp_extract("file_path", PERIOD_FOLDER_PATTERN, 2).cast("int"))
    rows = (read_flight_csv(spark, paths).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("row_count")))
    # Rows name their file by its URI, where a space is %20; identities by its path.
    uris = spark.read.format("binaryFile").load(paths).select("path", F.col("_metadata.file_path").alias("uri"))
    rows = rows.join(uris, rows["source_file"] == uris["uri"]).select("path", "row_count")
    m = ids.join(rows, ids["file_path"] == rows["path"], "left").drop("path")
    per_period = m.groupBy("file_year", "file_month").agg(F.count(F.lit(1)).alias("files_in_period"))
    return (m.join(per_period, ["file_year", "file_month"])
            .select("file_path", "file_name", "file_year", "file_month", "size_bytes", "sha256",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                    "modified_at", "files_in_period"))
