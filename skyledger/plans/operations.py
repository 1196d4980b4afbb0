"""Landing, ledger, version and serving decisions over one folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD
from skyledger.operators import landing, serving, summaries, validation, versions
from skyledger.plans.gold import analytics_tables
from skyledger.plans.inputs import StageInputs
from skyledger.plans.storage import materialize
from skyledger.sources import tables


def flight_file_landing(spark: SparkSession, folder: str) -> DataFrame:
    return landing.flight_file_landing(tables.landed_files(spark, folder), tables.file_manifests(spark, folder),
                                       tables.flight_rows(spark, folder))


def airport_list_landing(spark: SparkSession, folder: str) -> DataFrame:
    return landing.airport_list_landing(tables.landed_files(spark, folder), tables.file_manifests(spark, folder),
                                        tables.airport_rows(spark, folder))


def manifest_row_check(spark: SparkSession, folder: str) -> DataFrame:
    return landing.manifest_row_check(tables.landed_files(spark, folder), tables.file_manifests(spark, folder),
                                      tables.flight_rows(spark, folder))


def ledger_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_records(tables.stage_runs(spark, folder))


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_versions(tables.stored_versions(spark, folder), tables.stage_runs(spark, folder))


def airport_list_checksum(landed: DataFrame) -> str | None:
    """Checksum of the listed airport file (one small metadata row)."""
    row = landed.where(F.col("source_kind") == "airports").agg(F.max("sha256").alias("s")).first()
    return row["s"] if row else None


def stage_resume_plan(spark: SparkSession, folder: str, threshold: int = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    landed = tables.landed_files(spark, folder)
    flights = landed.where(F.col("source_kind") == "flights").select(F.col("file_path").alias("source_file"),
                                                                     "sha256")
    return versions.resume_plan(flights, airport_list_checksum(landed), tables.stage_runs(spark, folder),
                                tables.stored_versions(spark, folder), threshold)


def flight_file_counts(classified: DataFrame) -> DataFrame:
    """Rows and accepted rows of each flight file."""
    return classified.groupBy("source_file").agg(F.count(F.lit(1)).alias("input_rows"),
                                                 F.count_if(validation.ACCEPTED_FLAG).cast("bigint").alias("accepted_rows"))


def resumed_stage_run(spark: SparkSession, folder: str, threshold: int = DEFAULT_DELAY_THRESHOLD, expected: DataFrame | None = None) -> DataFrame:
    """What a run over the landed files does with each stage of each file; ``builds.resume`` does it in a store."""
    s = StageInputs(spark, folder)
    repeated = not validation.duplicate_iata_codes(s.accepted_airports).isEmpty()
    return versions.stage_actions(stage_resume_plan(spark, folder, threshold), flight_file_landing(spark, folder),
                                  flight_file_counts(s.classified_flights), repeated, expected)


def served_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    return serving.served_document_ids(tables.served_carrier_rows(spark, folder))


def period_sources(landed: DataFrame, files_with_rows: DataFrame) -> DataFrame:
    """Per period: one checksum of its flight files with rows, and that of the listed airport file.

    A single file gives its own checksum; several give the SHA-256 of theirs, sorted and joined by commas.
    ``files_with_rows`` has ``source_file``.
    """
    flights = (landed.where(F.col("source_kind") == "flights")
               .join(files_with_rows.select(F.col("source_file").alias("file_path")).distinct(), "file_path", "left_semi")
               .groupBy(F.col("file_year").alias("report_year"), F.col("file_month").alias("report_month"))
               .agg(F.array_sort(F.collect_list("sha256")).alias("sums")))
    return flights.select(*validation.PERIOD, F.when(F.size("sums") == 1, F.get("sums", F.lit(0)))
                          .otherwise(F.sha2(F.array_join("sums", ","), 256)).alias("flight_source_sha256"),
                          F.lit(airport_list_checksum(landed)).alias("airport_source_sha256"))


def _served_batch(spark: SparkSession, folder: str, loaded_at: datetime | None) -> DataFrame:
    landed = tables.landed_files(spark, folder)
    loaded_at = loaded_at or landed.agg(F.max("modified_at").alias("l")).first()["l"]
    carriers = summaries.carrier_summary(StageInputs(spark, folder).accepted_flights)
    sources = period_sources(landed, tables.flight_rows(spark, folder))
    # A few rows for each month, used more than once by the load and its check.
    return materialize(serving.served_batch(carriers, sources, loaded_at), "served-batch")


def served_gold_load(spark: SparkSession, folder: str, loaded_at: datetime | None = None) -> DataFrame:
    """The served carrier table after upserting the freshly built carrier summaries.

    The load time is by default that of the latest landed file.
    """
    batch = _served_batch(spark, folder, loaded_at)
    return serving.upsert_by_period(tables.served_carrier_rows(spark, folder), batch)


def served_count_check(spark: SparkSession, folder: str) -> DataFrame:
    batch = _served_batch(spark, folder, None)
    after = serving.upsert_by_period(tables.served_carrier_rows(spark, folder), batch)
    return serving.served_count_check(after, batch)


def served_bundle_load(spark: SparkSession, folder: str) -> DataFrame:
    """All nine summary and score tables as served documents; ``jobs.publish_documents`` stores them."""
    s = StageInputs(spark, folder)
    built = analytics_tables(s)
    renamed = {"route_scores": "route_score", "airport_scores": "airport_score"}
    return serving.served_documents({"carrier_summary": summaries.carrier_summary_from_cells(s.cells),
                                     **{renamed.get(n, n): t for n, t in built.items()}})
