"""Raw CSV sources: monthly flight files and the headerless airport list.

Every field is read as text; typing is the validation stage's job.  The
period of a flight row comes from its file's folder (``.../YYYY-MM/...``),
never from the row itself, so a late row can be recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.rules import AIRPORT_COLUMNS
from skyledger.sources.delimited import field_count, records

AIRPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in AIRPORT_COLUMNS])
# Folder naming of monthly flight files: .../YYYY-MM/<file>.csv
PERIOD_FOLDER_PATTERN = r"/(\d{4})-(\d{2})/[^/]+$"


def read_flight_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Flight rows with a header, all text, plus source_file and the folder's period.

    Files read together must have the same header; another name or order fails the read.
    """
    df = (spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
          .option("enforceSchema", False).option("escape", '"').csv(paths))
    path = F.col("_metadata.file_path")
    return df.select("*", path.alias("source_file"),
                     F.regexp_extract(path, PERIOD_FOLDER_PATTERN, 1).cast("int").alias("file_year"),
                     F.regexp_extract(path, PERIOD_FOLDER_PATTERN, 2).cast("int").alias("file_month"))


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 14 named text fields of the airport list; ``\\N`` is NULL and a malformed record fails the read."""
    return (spark.read.schema(AIRPORT_SCHEMA).option("header", False).option("mode", "FAILFAST")
            .option("encoding", "UTF-8").option("nullValue", "\\N").option("escape", '"').csv(path))


def read_whole_files(spark: SparkSession, paths: str | list[str], source_kind: str) -> DataFrame:
    """Each file as one text, in the form in which deliveries are inspected: ``file_path``, ``source_kind`` and ``content``."""
    return spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), F.lit(source_kind).alias("source_kind"),
                                                         F.col("value").alias("content"))


def field_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per record of a CSV file: its number of ``fields``.  Quoted commas and line breaks separate nothing."""
    record = F.explode(records(F.col("content"))).alias("record")
    return read_whole_files(spark, path, "airports").select(record).select(field_count(F.col("record")).cast("int").alias("fields"))


def audit_field_counts(spark: SparkSession, path: str, expected: int = len(AIRPORT_COLUMNS)) -> DataFrame:
    """One row: records, records with another field count, min and max fields, and whether the file passes.

    Passing needs at least one record and every record with ``expected`` fields.
    """
    c = field_counts(spark, path)
    return c.agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("fields") != expected).cast("bigint").alias("wrong_field_records"),
                 F.min("fields").alias("min_fields"), F.max("fields").alias("max_fields")).select(
        "records", "wrong_field_records", "min_fields", "max_fields",
        F.lit(expected).cast("int").alias("expected_fields"),
        ((F.col("records") > 0) & (F.col("wrong_field_records") == 0)).alias("passed"))
