"""Named Parquet tables in one folder.

The batch system's inputs arrive as tables ``<folder>/<name>.parquet``:

* ``flight_rows``         raw flight records, every field as text, with
                          ``source_file`` and the file's period (``file_year``, ``file_month``)
* ``airport_rows``        the raw 14-field airport list, as text
* ``landed_files``        listing of the landing area with sizes and checksums
* ``file_manifests``      manifests recorded by earlier landings
* ``stage_runs``          the run ledger: one record per finished stage run
* ``stored_versions``     stage outputs found in storage
* ``delivered_files``     raw files that were delivered and not landed yet, as whole texts
* ``served_carrier_rows`` carrier summaries currently served to reports
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_rows")


def airport_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airport_rows")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def file_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_manifests")


def stage_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stage_runs")


def stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_versions")


def served_carrier_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "served_carrier_rows")


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivered_files")
