"""Newly delivered raw files: from whole texts to landed rows and refreshed carrier summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD
from skyledger.operators import delivery, quality, summaries, validation
from skyledger.operators.sizing import checked_broadcast
from skyledger.operators.validation import PERIOD
from skyledger.plans import jobs
from skyledger.plans.storage import materialize, shared_dir
from skyledger.sources import tables
from skyledger.sources.csv import PERIOD_FOLDER_PATTERN


def inspected(files: DataFrame) -> DataFrame:
    """Every delivered file with its records and facts.  Texts are parsed once and the records written."""
    shared_dir(files.sparkSession)
    return delivery.inspected_files(materialize(delivery.parsed_files(files), "delivered-records"))


def delivered_file_intake(spark: SparkSession, folder: str) -> DataFrame:
    """What is in each delivered file, and the first problem that keeps it from being landed."""
    return inspected(tables.delivered_files(spark, folder)).select(*delivery.INTAKE_COLUMNS)


def delivered_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the sound delivered flight files as a text row."""
    return delivery.flight_rows(inspected(tables.delivered_files(spark, folder)))


def delivered_month_refresh(spark: SparkSession, folder: str, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Carrier summaries of the months that delivered flights touch, over landed and delivered flights together."""
    new = delivery.flight_rows(inspected(tables.delivered_files(spark, folder)))
    months = checked_broadcast(materialize(new.select("file_year", "file_month").distinct(), "touched-months"))
    old = tables.flight_rows(spark, folder).select(*new.columns).join(months, ["file_year", "file_month"], "left_semi")
    return summaries.carrier_summary(validation.accepted_flights(old.unionByName(new)), threshold)


def land_delivered_files(spark: SparkSession, files: DataFrame, store: str, source_name: str, licence: str,
                         landed_at: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Land the sound files of a delivery and tell about the others.

    Rows of flight files and airport lists are stored as text, each file's manifest after its rows.  ``source_name`` and
    ``licence`` are those of the airport lists.  Nothing of a file with a problem is stored.  Returns the manifest facts of the
    files landed in this run and all files with a problem.
    """
    found = inspected(files)
    sound = found.where(F.col("problem").isNull()).withColumns(
        {"status": F.lit("ingested"), **{c: F.regexp_extract("file_path", PERIOD_FOLDER_PATTERN, g).try_cast("int") for g, c in ((1, "file_year"), (2, "file_month"))}})
    facts = ["file_path", "file_year", "file_month", "sha256", "size_bytes", "row_count", "status"]
    flights = jobs.land_flight_files(spark, sound.where(F.col("source_kind") == "flights").select(*facts), delivery.flight_rows(found), store,
                                     landed_at, delivery.FLIGHT_FILE_COLUMNS)
    lists = sound.where(F.col("source_kind") == "airports").select("file_path", "sha256", "size_bytes", "row_count", "column_count", "status")
    airports = jobs.land_airport_list(spark, lists, delivery.airport_rows(found), store, source_name, licence, landed_at)
    common = ["file_path", "sha256", "size_bytes", "row_count"]
    return flights.select(*common).unionByName(airports.select(*common)), found.where(F.col("problem").isNotNull()).select(*delivery.INTAKE_COLUMNS)


REFRESHED = "carrier_refresh"


def refresh_delivered_months(spark: SparkSession, store: str, threshold: int = DEFAULT_DELAY_THRESHOLD, now: datetime | None = None) -> DataFrame:
    """Bring the stored carrier table up to date with the flight files that were landed since it was last refreshed.

    Landed rows become accepted and rejected rows with a quality record for each file.  Then each month that gained a file is summed
    up again from all its accepted flights and replaced in ``carrier_months``; other months stay as they are.  A record for each file
    follows its months, so a run that stopped is caught up by the next, and one without new files writes nothing.  Returns
    the refreshed rows.
    """
    landed = jobs.read_manifests(spark, store).where(F.col("source_kind") == "flights").select(
        F.col("file_path").alias("source_file"), "sha256", "file_year", "file_month").distinct()
    led = jobs.ledger(spark, store)
    key = ["source_file", "flight_source_sha256"]
    files = landed.withColumnRenamed("sha256", "flight_source_sha256")
    known = {s: files.limit(0).select(*key) if led is None else led.where(F.col("stage") == s).select(*key) for s in ("silver", REFRESHED)}
    raw = materialize(files.join(known["silver"], key, "left_anti"), "files-to-validate")
    if not raw.isEmpty():
        chosen = checked_broadcast(raw.select("source_file", F.col("flight_source_sha256").alias("source_sha256")))
        rows = spark.read.parquet(f"{store}/bronze/flights").join(chosen, ["source_file", "source_sha256"], "left_semi").drop("source_sha256")
        jobs.build_flight_silver(spark, rows, raw.withColumnRenamed("flight_source_sha256", "sha256"), store, now)
        classified = validation.classify_flights(rows)
        (quality.flight_quality_record(classified).withColumn("processed_at", F.lit(jobs.utc_now(now)).cast("timestamp"))
         .write.mode("append").json(f"{store}/records/quality"))
    stale = materialize(files.join(known[REFRESHED], key, "left_anti"), "files-to-refresh")
    months = checked_broadcast(stale.select(F.col("file_year").alias("report_year"), F.col("file_month").alias("report_month")).distinct())
    accepted = jobs.current_rows(spark, store, "silver", f"{store}/silver/accepted", tuple(key)).join(months, PERIOD, "left_semi")
    summary = materialize(summaries.carrier_summary(accepted, threshold), "refreshed-months")
    if not stale.isEmpty():
        (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD).parquet(f"{store}/carrier_months"))
        jobs.append_file_records(stale, REFRESHED, store, threshold, now)
    return summary
