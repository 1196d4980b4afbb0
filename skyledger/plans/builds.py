"""End-to-end stage runs from one folder of raw tables into a fresh store, with read-back checks.

The store lives under the session's shared checkpoint folder unless a store
folder is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD
from skyledger.operators import landing, validation, versions
from skyledger.operators.sizing import checked_broadcast
from skyledger.operators.validation import PERIOD
from skyledger.plans import jobs
from skyledger.plans.operations import airport_list_checksum, flight_file_counts
from skyledger.plans.storage import materialize, shared_dir
from skyledger.sources import tables
from skyledger.sources.ledger import empty_ledger


def new_store(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/store-{uuid.uuid4().hex}"


def run_all(spark: SparkSession, folder: str, store: str, threshold: int = DEFAULT_DELAY_THRESHOLD,
            through: str = "analytics_gold") -> dict[str, DataFrame]:
    """Run the stages in order up to ``through``; return each stage's result."""
    landed = tables.landed_files(spark, folder)
    checksums = landed.where(F.col("source_kind") == "flights").select(F.col("file_path").alias("source_file"),
                                                                       "sha256", "file_year", "file_month")
    airport_sha = airport_list_checksum(landed)
    out = {"airports": jobs.build_airport_silver(spark, tables.airport_rows(spark, folder), airport_sha, store),
           "airport_sha256": airport_sha}
    if through == "airports":
        return out
    out["silver"] = jobs.build_flight_silver(spark, tables.flight_rows(spark, folder), checksums, store)
    out["enriched"] = jobs.build_enriched(spark, store, airport_sha)
    if through == "enriched":
        return out
    out["carrier_gold"] = jobs.build_carrier_gold(spark, store, threshold)
    if through == "carrier_gold":
        return out
    out["analytics_gold"] = jobs.build_analytics_gold(spark, store, threshold)
    return out


def airport_readback_check(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Build airports into a store, re-read them and compare with the quality record."""
    store = store or new_store(spark)
    out = run_all(spark, folder, store, through="airports")
    return jobs.airport_readback(spark, store, out["airport_sha256"])


def enrichment_readback_check(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    store = store or new_store(spark)
    run_all(spark, folder, store, through="enriched")
    return jobs.enrichment_readback(spark, store)


def gold_readback_check(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Build through analytics Gold, then compare stored carrier and analytics tables with the records."""
    store = store or new_store(spark)
    run_all(spark, folder, store)
    carrier = jobs.gold_readback(spark, store)
    recorded = jobs.ledger(spark, store).where(F.col("stage") == "analytics_gold").agg(
        F.sum("input_rows").alias("n")).first()["n"]
    month_total = jobs.current_gold(spark, store, "gold/month_summary").agg(
        F.sum("scheduled_flights").alias("s")).first()["s"]
    extra = spark.createDataFrame(
        [("analytics_scheduled_total", int(recorded or 0), int(month_total or 0), (recorded or 0) == (month_total or 0))],
        "check string, expected bigint, actual bigint, passed boolean")
    return carrier.unionByName(extra).unionByName(jobs.analytics_readback(spark, store))


FILE_VERSION = ["source_file", "flight_source_sha256", "airport_source_sha256"]


def stored_stages(spark: SparkSession, store: str, threshold: int) -> DataFrame:
    """Stage outputs that lie in a store, in the form that ``resume_plan`` compares: one row for each file and stage.

    A month's Gold version belongs to all current files of the month.
    """
    empty = spark.createDataFrame([], "stage string, source_file string, flight_source_sha256 string, airport_source_sha256 string, "
                                      "delay_threshold_minutes int")
    runs = jobs.ledger(spark, store)
    # Where there were no rows, there is nothing to store.
    found = empty if runs is None else empty.unionByName(runs.where(F.col("input_rows") == 0).select(*empty.columns))
    for stage, path in (("silver", "silver/accepted"), ("silver", "silver/rejected"), ("enriched", "enriched")):
        if jobs.has_partitions(spark, f"{store}/{path}"):
            t = spark.read.parquet(f"{store}/{path}")
            airport = F.col("airport_source_sha256") if stage == "enriched" else F.lit(None).cast("string")
            found = found.unionByName(t.select(F.lit(stage).alias("stage"), "source_file", "flight_source_sha256", airport.alias("airport_source_sha256"),
                                               F.lit(None).cast("int").alias("delay_threshold_minutes")).distinct())
    for stage, path in (("carrier_gold", "carrier_gold"), ("analytics_gold", "gold/month_summary")):
        if jobs.has_partitions(spark, f"{store}/{path}"):
            files = runs.where((F.col("stage") == "enriched") & (F.col("input_rows") > 0)).select(*PERIOD, *FILE_VERSION).distinct()
            # A recorded file lies in some version of its month; one that the month's current version has without a record was stopped.
            recorded = runs.where((F.col("stage") == stage) & (F.col("delay_threshold_minutes") == int(threshold))).select(*FILE_VERSION).distinct()
            written = spark.read.parquet(f"{store}/{path}").where(F.col("delay_threshold_minutes") == int(threshold)).select(*PERIOD).distinct()
            current = jobs.current_gold(spark, store, path, threshold, stage).select(*PERIOD).distinct()
            lying = files.join(recorded, FILE_VERSION, "left_semi").join(written, PERIOD, "left_semi").union(files.join(current, PERIOD, "left_semi"))
            found = found.unionByName(lying.select(F.lit(stage).alias("stage"), *FILE_VERSION, F.lit(int(threshold)).alias("delay_threshold_minutes")))
    return found


def resume(spark: SparkSession, folder: str, store: str, threshold: int = DEFAULT_DELAY_THRESHOLD,
           expected: DataFrame | None = None) -> DataFrame:
    """Run all unfinished stages of every landed flight file in a store, and tell what was done with each.

    New files are landed first.  A file in an unsafe state is left alone altogether, and others are built without it.
    A second run finds everything complete and writes nothing.
    """
    landed, manifests = tables.landed_files(spark, folder), tables.file_manifests(spark, folder)
    raw, airports = tables.flight_rows(spark, folder), tables.airport_rows(spark, folder)
    files = landed.where(F.col("source_kind") == "flights")
    airport_sha = airport_list_checksum(landed)
    decisions = materialize(landing.flight_file_landing(landed, manifests, raw), "landing-decisions")
    classified = validation.classify_flights(raw)
    repeated = not validation.duplicate_iata_codes(validation.accepted_airports(airports)).isEmpty()
    runs = jobs.ledger(spark, store)
    runs = empty_ledger(spark) if runs is None else runs
    plan = versions.resume_plan(files.select(F.col("file_path").alias("source_file"), "sha256"), airport_sha, runs,
                                stored_stages(spark, store, threshold), threshold)
    actions = materialize(versions.stage_actions(plan, decisions, flight_file_counts(classified), repeated, expected), "stage-actions")

    def built(stage: str) -> DataFrame:
        return actions.where((F.col("stage") == stage) & (F.col("action") == "built")).select("source_file")

    new = built("silver")
    if not new.isEmpty():
        chosen = checked_broadcast(new)
        jobs.land_flight_files(spark, decisions.join(chosen, F.col("file_path") == F.col("source_file"), "left_semi"), raw, store)
        jobs.build_flight_silver(spark, raw.join(chosen, "source_file", "left_semi"),
                                 files.select(F.col("file_path").alias("source_file"), "sha256", "file_year", "file_month").join(chosen, "source_file", "left_semi"), store)
    if not built("enriched").isEmpty():
        jobs.build_airport_silver(spark, airports, airport_sha, store)
        jobs.build_enriched(spark, store, airport_sha, files=built("enriched"))
    if not built("carrier_gold").isEmpty():
        jobs.build_carrier_gold(spark, store, threshold, files=built("carrier_gold"))
    if not built("analytics_gold").isEmpty():
        jobs.build_analytics_gold(spark, store, threshold, files=built("analytics_gold"))
    return actions
