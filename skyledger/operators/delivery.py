"""Delivered raw files, given as whole texts: what is in them, whether they are sound, and their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.rules import AIRPORT_COLUMNS, FLIGHT_SOURCE_COLUMNS
from skyledger.sources.csv import PERIOD_FOLDER_PATTERN
from skyledger.sources.delimited import field_count, fields, records

#: Fields of a flight file's header.
FLIGHT_FILE_COLUMNS = 110
#: What an airport list writes for a missing value.
MISSING = "\\N"

INTAKE_COLUMNS = ["file_path", "source_kind", "size_bytes", "sha256", "row_count", "column_count", "missing_columns",
                  "repeated_columns", "problem"]


def _repeated(names: Column) -> Column:
    """Names that occur more than once, each once and sorted."""
    ordered = F.array_sort(names)
    return F.array_distinct(F.filter(ordered, lambda x, i: (i > 0) & (x == F.get(ordered, i - 1))))


def parsed_files(files: DataFrame) -> DataFrame:
    """Size and checksum of every delivered text, its ``records``, and the fields of the first one.

    Write the result before use: what follows refers to the records many times.
    """
    none = F.array().cast("array<string>")
    parsed = files.select("file_path", "source_kind", F.octet_length("content").cast("bigint").alias("size_bytes"),
                          F.sha2("content", 256).alias("sha256"), records(F.col("content")).alias("records"))
    return parsed.withColumn("first_record", F.coalesce(fields(F.get("records", F.lit(0))), none))


def inspected_files(parsed: DataFrame) -> DataFrame:
    """The parsed files with the facts of ``INTAKE_COLUMNS``.

    ``problem`` is the first that applies: ``empty`` (no record), for flight files ``repeated_columns``,
    ``missing_columns`` or ``column_count``, and for airport lists ``field_count``.
    """
    flights, none = F.col("source_kind") == "flights", F.array().cast("array<string>")
    required = F.array(*[F.lit(c) for c in sorted(FLIGHT_SOURCE_COLUMNS)])
    facts = parsed.select(
        "*", F.size("first_record").alias("column_count"),
        (F.size("records") - F.when(flights & (F.size("records") > 0), 1).otherwise(0)).cast("bigint").alias("row_count"),
        F.when(flights, F.array_except(required, "first_record")).otherwise(none).alias("missing_columns"),
        F.when(flights, _repeated(F.col("first_record"))).otherwise(none).alias("repeated_columns"))
    problem = (F.when(F.size("records") == 0, "empty")
               .when(flights & (F.size("repeated_columns") > 0), "repeated_columns")
               .when(flights & (F.size("missing_columns") > 0), "missing_columns")
               .when(flights & (F.col("column_count") != FLIGHT_FILE_COLUMNS), "column_count")
               .when(~flights & F.exists("records", lambda r: field_count(r) != len(AIRPORT_COLUMNS)), "field_count"))
    return facts.withColumn("problem", problem)


def flight_rows(inspected: DataFrame) -> DataFrame:
    """The records of sound flight files as text rows, each field found by its name in the file's own header.

    An empty field, or one that a short record lacks, is null.  ``source_file`` is the file's path, and its folder
    gives the period.
    """
    places = F.array(*[F.array_position("first_record", F.lit(c)).cast("int") for c in FLIGHT_SOURCE_COLUMNS])
    rows = (inspected.where((F.col("source_kind") == "flights") & F.col("problem").isNull())
            .select(F.col("file_path").alias("source_file"), places.alias("places"), F.slice("records", 2, F.size("records")).alias("records"))
            .select("source_file", "places", F.explode("records").alias("record"))
            .select("source_file", "places", fields(F.col("record")).alias("fields")))
    return rows.select(*[F.nullif(F.get("fields", F.get("places", F.lit(i)) - 1), F.lit("")).alias(c) for i, c in enumerate(FLIGHT_SOURCE_COLUMNS)],
                       "source_file", *[F.regexp_extract("source_file", PERIOD_FOLDER_PATTERN, g).cast("int").alias(c)
                                        for g, c in ((1, "file_year"), (2, "file_month"))])


def airport_rows(inspected: DataFrame) -> DataFrame:
    """The records of sound airport lists as text rows with their ``source_file``; a field ``\\N`` is null."""
    rows = (inspected.where((F.col("source_kind") == "airports") & F.col("problem").isNull())
            .select(F.col("file_path").alias("source_file"), F.explode("records").alias("record"))
            .select("source_file", fields(F.col("record")).alias("fields")))
    return rows.select("source_file", *[F.nullif(F.get("fields", F.lit(i)), F.lit(MISSING)).alias(c) for i, c in enumerate(AIRPORT_COLUMNS)])
