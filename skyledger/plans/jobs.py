"""Stage jobs that write: Silver, airports, enriched flights, carrier Gold, analytics Gold, serving.

Storage layout under a store folder (any Hadoop URI):

* ``silver/accepted`` and ``silver/rejected`` - by report_year, report_month,
  flight_source_sha256
* ``airports/accepted`` and ``airports/rejected`` - by source_sha256
* ``bronze/flights`` and ``bronze/airports`` - landed records as text, with ``manifests``
* ``enriched`` - by period, both source checksums and source file
* ``carrier_gold`` and ``gold/<table>`` - by period, both checksums and threshold
* ``records/gold`` - rows that each version of a Gold table was written with
* ``records/months`` - the full record of each month's build
* ``ledger`` - JSON run records, written after the data they describe

Outputs are versioned by their inputs' checksums, so a rerun over the same
sources finds its version recorded and writes nothing, and a new source
writes a new version beside the old one.  Data already stored for a version
without a ledger record means an earlier run stopped mid-way; the job stops
rather than add to it.  Checks run before any write and raise on failure.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD
from skyledger.functions.rules import AIRPORT_COLUMNS, FLIGHT_SOURCE_COLUMNS
from skyledger.operators import enrichment, quality, serving, summaries, validation
from skyledger.operators.validation import PERIOD
from skyledger.operators.sizing import checked_broadcast
from skyledger.operators.versions import latest_records
from skyledger.plans.storage import materialize, unsorted_partitions
from skyledger.sources.ledger import append_records, read_ledger


class CheckFailed(RuntimeError):
    """A data-quality check failed; nothing was written by the failing stage."""


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table has any data; a write without rows leaves an empty folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any("=" in s.getPath().getName() for s in fs.listStatus(p))


def ledger(spark: SparkSession, store: str) -> DataFrame | None:
    path = f"{store}/ledger"
    return read_ledger(spark, path) if _path_exists(spark, path) else None


def _raise_on_failed(checks: DataFrame, what: str) -> None:
    bad = checks.where(~F.col("passed")).collect()
    if bad:
        raise CheckFailed(f"{what} failed: " + ", ".join(f"{r['check']} expected {r['expected']} got {r['actual']}"
                                                         for r in bad))


def require_flight_columns(raw: DataFrame) -> None:
    """Stop before reading data when a required column is missing or repeated."""
    bad = [(c, p, n) for c, p, n in quality.schema_check_rows(raw.columns) if not p or n > 1]
    if bad:
        raise CheckFailed(f"flight input header: {bad}")


def utc_now(now: datetime | None) -> datetime:
    return now or datetime.now(timezone.utc)


# ----------------------------------------------------------------- landing

LANDED_STATUSES = ["ingested", "recovered"]
MANIFEST_SCHEMA = ("file_path string, file_year int, file_month int, sha256 string, size_bytes bigint, row_count bigint, file_name string, "
                   "source_kind string, manifest_state string, ingested_at timestamp, column_count int, source_name string, licence string")


def read_manifests(spark: SparkSession, store: str) -> DataFrame:
    """Manifests of the files that the store has landed; none before the first landing."""
    path = f"{store}/manifests"
    return (spark.read.schema(MANIFEST_SCHEMA).parquet(path) if _path_exists(spark, path)
            else spark.createDataFrame([], MANIFEST_SCHEMA))


def _append_manifests(files: DataFrame, store: str, kind: str, columns: int, landed_at: datetime | None,
                      source_name: str | None = None, licence: str | None = None) -> None:
    fixed = {"file_name": F.element_at(F.split("file_path", "/"), -1), "source_kind": F.lit(kind), "manifest_state": F.lit("complete"),
             "ingested_at": F.lit(utc_now(landed_at)).cast("timestamp"), "column_count": F.lit(columns),
             "source_name": F.lit(source_name).cast("string"), "licence": F.lit(licence).cast("string")}
    names = [c.split()[0] for c in MANIFEST_SCHEMA.split(", ")]
    (files.withColumns({k: v for k, v in fixed.items() if k not in files.columns}).select(*names)
     .write.mode("append").parquet(f"{store}/manifests"))


def _not_landed(spark: SparkSession, decisions: DataFrame, store: str) -> DataFrame:
    todo = decisions.where(F.col("status").isin(*LANDED_STATUSES))
    known = read_manifests(spark, store).select("file_path", "sha256").distinct()
    return materialize(todo.join(known, ["file_path", "sha256"], "left_anti").select(*decisions.columns), "landing")


def land_flight_files(spark: SparkSession, decisions: DataFrame, raw: DataFrame, store: str,
                      landed_at: datetime | None = None, columns: int = len(FLIGHT_SOURCE_COLUMNS)) -> DataFrame:
    """Land the raw rows of new and recovered flight files, then record their manifests.

    ``decisions`` are landing decisions (``flight_file_landing``): files with
    status 'ingested' or 'recovered' are landed, 'already_ingested' files are
    skipped and 'conflict' files are never landed.  Rows are stored unchanged
    as text, by file period, checksum and path, so files with equal content
    stay apart.  Manifests are appended after the rows; a file whose manifest
    the store has is complete and not landed again, and a run that stopped
    before its manifests rewrites the same partitions.  ``columns`` is the
    number of columns of the files.  Returns the files landed in this run (an
    empty result means nothing new).
    """
    todo = _not_landed(spark, decisions.select("file_path", "file_year", "file_month", "sha256", "size_bytes", "row_count", "status"), store)
    if todo.isEmpty():
        return todo
    keyed = todo.select(F.col("file_path").alias("source_file"), F.col("sha256").alias("source_sha256"))
    rows = raw.join(checked_broadcast(keyed), "source_file")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_year", "file_month", "source_sha256", "source_file").parquet(f"{store}/bronze/flights"))
    _append_manifests(todo, store, "flights", columns, landed_at)
    return todo


def land_airport_list(spark: SparkSession, decisions: DataFrame, raw: DataFrame, store: str, source_name: str, licence: str,
                      landed_at: datetime | None = None) -> DataFrame:
    """Land airport lists that are new or recovered, unchanged as text, then record their manifests.

    ``decisions`` are those of ``airport_list_landing``.  ``raw`` has the 14 fields, and ``source_file`` if it holds several
    lists.  An empty list, or one in conflict with what was landed before, stops the job.  Returns the lists landed in this run.
    """
    bad = decisions.where((F.col("status") == "conflict") | (F.col("row_count") == 0) | (F.col("column_count") != len(AIRPORT_COLUMNS))).collect()
    if bad:
        raise CheckFailed(f"airport lists cannot be landed: {[(r['file_path'], r['status'], r['row_count'], r['column_count']) for r in bad]}")
    todo = _not_landed(spark, decisions, store)
    if todo.isEmpty():
        return todo
    keyed = checked_broadcast(todo.select(F.col("file_path").alias("source_file"), F.col("sha256").alias("source_sha256")))
    rows = raw.join(keyed, "source_file") if "source_file" in raw.columns else raw.join(keyed)
    (rows.select(*AIRPORT_COLUMNS, "source_sha256", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_sha256", "source_file").parquet(f"{store}/bronze/airports"))
    _append_manifests(todo.withColumns({"file_year": F.lit(None).cast("int"), "file_month": F.lit(None).cast("int")}), store, "airports",
                      len(AIRPORT_COLUMNS), landed_at, source_name, licence)
    return todo


# ------------------------------------------------------------------ Silver

def _check_written(spark: SparkSession, store: str, records: DataFrame, files: DataFrame) -> None:
    """Fail unless each file's stored accepted and rejected rows add up to the rows that were read from it."""
    # A run without rejected rows leaves no file to take a schema from.
    keys = "source_file string, flight_source_sha256 string"
    stored = [spark.read.schema(keys).parquet(f"{store}/silver/{name}").select("source_file", "flight_source_sha256")
              for name in ("accepted", "rejected")]
    stored = (stored[0].union(stored[1]).join(files, ["source_file", "flight_source_sha256"], "left_semi")
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("stored_rows")))
    bad = (records.select("source_file", "input_rows").join(stored, "source_file", "left")
           .where(F.col("input_rows") != F.coalesce("stored_rows", F.lit(0))).limit(5).collect())
    if bad:
        raise CheckFailed(f"stored accepted and rejected rows differ from input rows: {bad}")


def _fail_on_unlisted(raw: DataFrame, checksums: DataFrame) -> None:
    unlisted = raw.select("source_file").distinct().join(checksums, "source_file", "left_anti").orderBy("source_file").collect()
    if unlisted:
        raise CheckFailed(f"flight files with rows that are not in the listing: {[r['source_file'] for r in unlisted]}")


def build_flight_silver(spark: SparkSession, raw: DataFrame, checksums: DataFrame, store: str,
                        now: datetime | None = None) -> DataFrame:
    """Validate raw flights into accepted and rejected rows, by period and file checksum.

    ``checksums`` maps ``source_file`` to its ``sha256``; rows of any other
    file stop the job before it writes.  Partitions written
    by this run are replaced (dynamic overwrite), other periods are kept.  One
    record per file is appended to the ledger after the data, also for a file
    without rows, whose period ``checksums`` can give (``file_year``, ``file_month``).
    Returns the per-file quality records.
    """
    require_flight_columns(raw)
    _fail_on_unlisted(raw, checksums)
    period = [F.col(c).cast("int").alias(c) if c in checksums.columns else F.lit(None).cast("int").alias(c) for c in ("file_year", "file_month")]
    sums = checksums.select("source_file", F.col("sha256").alias("flight_source_sha256"), *period)
    led = ledger(spark, store)
    if led is not None:
        done = led.where(F.col("stage") == "silver").select("source_file", "flight_source_sha256")
        sums = sums.join(done, ["source_file", "flight_source_sha256"], "left_anti")
    sums = checked_broadcast(sums)
    files, sums = sums, sums.drop("file_year", "file_month")
    raw = raw.join(sums.select("source_file"), "source_file", "left_semi")
    # Written once: the records and both tables read the outcome instead of validating every row again.
    classified = materialize(validation.classify_flights(raw), "classified")
    records = materialize(quality.flight_quality_record(classified), "quality-records")
    bad = records.where(F.col("input_rows") != F.col("accepted_rows") + F.col("rejected_rows")).count()
    if bad:
        raise CheckFailed("input rows differ from accepted plus rejected rows")
    # Files with equal content keep partitions of their own.
    parts = PERIOD + ["flight_source_sha256", "source_file"]
    # Join the checksums before casting (see validation.type_accepted).
    accepted = validation.type_accepted(validation.accepted_raw(classified).join(sums, "source_file"),
                                        ["flight_source_sha256"])
    rejected = validation.flight_rejects(raw, classified).join(sums, "source_file")
    with unsorted_partitions(spark):
        for name, df in (("accepted", accepted), ("rejected", rejected)):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
             .parquet(f"{store}/silver/{name}"))
    _check_written(spark, store, records, sums)
    rec = (files.join(records, "source_file", "left")
           .select(F.lit(None).cast("bigint").alias("run_id"), F.lit("silver").alias("stage"), "source_file",
                   F.coalesce("report_year", "file_year").alias("report_year"),
                   F.coalesce("report_month", "file_month").alias("report_month"), "flight_source_sha256",
                   F.lit(None).cast("string").alias("airport_source_sha256"),
                   F.lit(None).cast("int").alias("delay_threshold_minutes"),
                   F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
                   F.lit(utc_now(now)).cast("timestamp").alias("processed_at"))
           .withColumn("run_id", F.xxhash64("stage", "source_file", "flight_source_sha256", "processed_at")))
    append_records(rec, f"{store}/ledger")
    return records


# ---------------------------------------------------------------- airports

def build_airport_silver(spark: SparkSession, raw: DataFrame, source_sha256: str, store: str) -> DataFrame:
    """Accepted (trimmed, typed, unique IATA) and rejected airports under the snapshot's checksum.

    Fails listing the codes if an accepted IATA code repeats, and never writes
    over an existing snapshot version.  Returns the quality record.
    """
    records = f"{store}/airports/records/source_sha256={source_sha256}"
    if _path_exists(spark, records):
        return spark.read.json(records)
    classified = validation.classify_airports(raw)
    accepted = validation.accepted_airports(raw, classified)
    dups = validation.duplicate_iata_codes(accepted).orderBy("iata").collect()
    if dups:
        raise CheckFailed("repeated accepted IATA codes: " + ", ".join(f"{r['iata']} x{r['rows']}" for r in dups))
    record = quality.airport_quality_record(classified).withColumn("source_sha256", F.lit(source_sha256))
    for name, df in (("accepted", accepted), ("rejected", validation.airport_rejects(raw, classified))):
        df.write.mode("errorifexists").parquet(f"{store}/airports/{name}/source_sha256={source_sha256}")
    record.write.mode("errorifexists").json(f"{store}/airports/records/source_sha256={source_sha256}")
    return spark.read.json(f"{store}/airports/records/source_sha256={source_sha256}")


def airport_readback(spark: SparkSession, store: str, source_sha256: str) -> DataFrame:
    """Stored airports against their quality record: counts, five column types, unique codes."""
    acc = spark.read.parquet(f"{store}/airports/accepted/source_sha256={source_sha256}")
    rej = spark.read.parquet(f"{store}/airports/rejected/source_sha256={source_sha256}")
    rec = spark.read.json(f"{store}/airports/records/source_sha256={source_sha256}").first()
    types = dict(acc.dtypes)
    want = {"AirportID": "int", "Latitude": "double", "Longitude": "double", "Altitude": "int", "Timezone": "double"}
    a = acc.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("IATA").alias("codes")).first()
    rows = [("accepted_rows", rec["accepted_rows"], a["n"]),
            ("rejected_rows", rec["rejected_rows"], rej.count()),
            ("distinct_iata", a["n"], a["codes"]),
            ("column_types", len(want), sum(1 for k, v in want.items() if types.get(k) == v)),
            ("reasons_column", 1, int("rejection_reasons" in rej.columns))]
    return _check_frame(spark, rows)


def _check_frame(spark: SparkSession, rows: list[tuple[str, int, int]]) -> DataFrame:
    return spark.createDataFrame([(c, int(e), int(a), int(e) == int(a)) for c, e, a in rows],
                                 "check string, expected bigint, actual bigint, passed boolean")


# ---------------------------------------------------------------- enriched

# Files with equal content are files of their own.
ENRICHED_KEYS = PERIOD + ["flight_source_sha256", "airport_source_sha256", "source_file"]


def _check_unwritten(spark: SparkSession, path: str, versions: DataFrame, keys: list[str]) -> None:
    """Fail if data of a version that has no run record is stored already: an earlier run stopped half-way."""
    if has_partitions(spark, path):
        stored = spark.read.parquet(path).select(*keys).distinct()
        clash = stored.join(checked_broadcast(versions.select(*keys)), keys, "left_semi").limit(5).collect()
        if clash:
            raise CheckFailed(f"{path}: stored data without a run record for {clash}; resolve before rerunning")


def _only(files: DataFrame, chosen: DataFrame | None) -> DataFrame:
    return files if chosen is None else files.join(chosen.select("source_file").distinct(), "source_file", "left_semi")


def build_enriched(spark: SparkSession, store: str, airport_sha256: str, now: datetime | None = None,
                   files: DataFrame | None = None) -> DataFrame:
    """Enrich every stored accepted flight file not yet enriched with this airport snapshot.

    ``files`` limits the run to its ``source_file`` values.  Fails if output rows differ from input rows.  Appends one
    ledger record per source file after the data, also for files without accepted flights.  Returns coverage rows.
    """
    led = ledger(spark, store)
    key = ["source_file", "flight_source_sha256"]
    done = led.where((F.col("stage") == "enriched") & (F.col("airport_source_sha256") == airport_sha256)).select(*key).distinct()
    todo = latest_records(led.where(F.col("stage") == "silver")).select(*PERIOD, *key).join(done, key, "left_anti")
    todo = materialize(_only(todo, files).withColumn("airport_source_sha256", F.lit(airport_sha256)), "files-to-enrich")
    _check_unwritten(spark, f"{store}/enriched", todo, ENRICHED_KEYS)
    flights = spark.read.parquet(f"{store}/silver/accepted").join(checked_broadcast(todo.select(*key)), key, "left_semi")
    airports = validation.unique_airports(
        spark.read.parquet(f"{store}/airports/accepted/source_sha256={airport_sha256}"))
    enriched = enrichment.enrich_flights(flights, airports).withColumn("airport_source_sha256", F.lit(airport_sha256))
    with unsorted_partitions(spark):
        enriched.write.mode("append").partitionBy(*ENRICHED_KEYS).parquet(f"{store}/enriched")
    written = spark.read.schema(enriched.schema).parquet(f"{store}/enriched").join(checked_broadcast(todo.select(*ENRICHED_KEYS)), ENRICHED_KEYS, "left_semi")
    coverage = materialize(quality.enrichment_coverage(written, airports.count()), "coverage")
    before = flights.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_before"))
    if before.join(coverage, "source_file", "full").where(~F.col("rows_before").eqNullSafe(F.col("output_flight_rows"))).count():
        raise CheckFailed("enrichment changed the number of rows")
    (coverage.join(todo.select("source_file", "flight_source_sha256", "airport_source_sha256"), "source_file")
     .write.mode("append").json(f"{store}/records/enriched"))
    rec = (todo.join(coverage, "source_file", "left")
           .select(F.lit("enriched").alias("stage"), "source_file", *PERIOD, "flight_source_sha256",
                   "airport_source_sha256", F.lit(None).cast("int").alias("delay_threshold_minutes"),
                   F.coalesce("input_flight_rows", F.lit(0)).cast("bigint").alias("input_rows"),
                   F.lit(utc_now(now)).cast("timestamp").alias("processed_at"))
           .withColumn("run_id", F.xxhash64("stage", "source_file", "airport_source_sha256", "processed_at")))
    append_records(rec, f"{store}/ledger")
    return coverage


def enrichment_readback(spark: SparkSession, store: str) -> DataFrame:
    """Current stored enriched flights against their join records: counts and six column types."""
    e = current_rows(spark, store, "enriched", f"{store}/enriched")
    keys = ["source_file", "flight_source_sha256", "airport_source_sha256"]
    recs = spark.read.json(f"{store}/records/enriched").join(e.select(*keys).distinct(), keys, "left_semi")
    exp = recs.agg(F.sum("output_flight_rows").alias("n"), F.sum("origin_matched_rows").alias("o"),
                   F.sum("destination_matched_rows").alias("d"), F.sum("both_matched_rows").alias("b")).first()
    got = e.agg(F.count(F.lit(1)).alias("n"), F.count_if("OriginAirportMatched").alias("o"),
                F.count_if("DestAirportMatched").alias("d"),
                F.count_if(F.col("OriginAirportMatched") & F.col("DestAirportMatched")).alias("b")).first()
    types = dict(e.dtypes)
    want = {"FlightDate": "date", "DepDelay": "double", "ArrDelay": "double", "Cancelled": "boolean",
            "OriginAirportMatched": "boolean", "DestAirportMatched": "boolean"}
    return _check_frame(spark, [
        ("rows", exp["n"] or 0, got["n"]), ("origin_matched_rows", exp["o"] or 0, got["o"]),
        ("destination_matched_rows", exp["d"] or 0, got["d"]), ("both_matched_rows", exp["b"] or 0, got["b"]),
        ("column_types", len(want), sum(1 for k, v in want.items() if types.get(k) == v))])


# -------------------------------------------------------------------- Gold
#
# A month may arrive in several files, and Gold rows describe whole months.
# Gold is therefore versioned per period: version_sha256 is the SHA-256 of the
# period's current files with their (flight, airport) checksum pairs, and the threshold is part
# of every version.  A period is rebuilt when one of its current files has no
# record for the stage with these checksums and this threshold.

GOLD_PARTITIONS = PERIOD + ["version_sha256", "delay_threshold_minutes"]
GOLD_RECORD_SCHEMA = ("table_name string, report_year int, report_month int, version_sha256 string, "
                      "delay_threshold_minutes int, rows bigint, written_at timestamp")


def current_rows(spark: SparkSession, store: str, stage: str, path: str,
                 keys: tuple[str, ...] = ("source_file", "flight_source_sha256", "airport_source_sha256")) -> DataFrame:
    """Rows of a per-file versioned table that belong to each file's latest recorded version.

    The ledger holds one record per file and stage run, so it grows with the
    number of files, not rows; it is broadcast only within the checked limit.
    """
    led = ledger(spark, store)
    recs = latest_records(led.where(F.col("stage") == stage)).select(*keys)
    return spark.read.parquet(path).join(checked_broadcast(recs), list(keys), "left_semi")


def _gold_input(spark: SparkSession, store: str, stage: str, threshold: int,
                only: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Enriched flights of the periods to rebuild with their version, the files to record, and the periods."""
    led = ledger(spark, store)
    keys = ["source_file", "flight_source_sha256", "airport_source_sha256", "delay_threshold_minutes"]
    files = latest_records(led.where(F.col("stage") == "enriched")).withColumn("delay_threshold_minutes", F.lit(int(threshold)))
    done = led.where(F.col("stage") == stage).select(*keys)
    todo = _only(files.select(*PERIOD, *keys, "input_rows").join(done, keys, "left_anti"), only)
    # One row per file or month; writing them once keeps later plans from reading the ledger again.
    todo = materialize(todo, "pending-files")
    periods = todo.where(F.col("input_rows") > 0).select(*PERIOD).distinct().join(_current_versions(spark, store), PERIOD)
    periods = materialize(periods.withColumn("delay_threshold_minutes", F.lit(int(threshold))), "pending-periods")
    flights = current_rows(spark, store, "enriched", f"{store}/enriched").join(checked_broadcast(periods), PERIOD)
    return flights, todo, periods


def append_file_records(files: DataFrame, stage: str, store: str, threshold: int, now: datetime | None) -> None:
    """Record a stage that uses no airports as done for ``files`` (``source_file``, its checksum and period)."""
    rec = files.select(F.lit(stage).alias("stage"), "source_file", F.col("file_year").alias("report_year"), F.col("file_month").alias("report_month"),
                       "flight_source_sha256", F.lit(None).cast("string").alias("airport_source_sha256"), F.lit(int(threshold)).alias("delay_threshold_minutes"),
                       F.lit(None).cast("bigint").alias("input_rows"), F.lit(utc_now(now)).cast("timestamp").alias("processed_at"))
    append_records(rec.withColumn("run_id", F.xxhash64("stage", "source_file", "flight_source_sha256", "processed_at")), f"{store}/ledger")


def _gold_records(stage: str, todo: DataFrame, now: datetime | None) -> DataFrame:
    return (todo.select(F.lit(stage).alias("stage"), "source_file", *PERIOD, "flight_source_sha256",
                        "airport_source_sha256", "delay_threshold_minutes", "input_rows",
                        F.lit(utc_now(now)).cast("timestamp").alias("processed_at"))
            .withColumn("run_id", F.xxhash64("stage", "source_file", "airport_source_sha256",
                                             "delay_threshold_minutes", "processed_at")))


def _current_versions(spark: SparkSession, store: str) -> DataFrame:
    """The version of each period that its current files make, from their latest run records."""
    files = latest_records(ledger(spark, store).where(F.col("stage") == "enriched")).where(F.col("input_rows") > 0)
    return files.groupBy(*PERIOD).agg(F.sha2(F.array_join(F.sort_array(F.collect_set(
        F.concat_ws(":", "source_file", "flight_source_sha256", "airport_source_sha256"))), ","), 256).alias("version_sha256"))


def _read_gold(spark: SparkSession, path: str, threshold: int) -> DataFrame:
    """All versions of a stored Gold table; one that never had a row, such as cancellations, has only its keys."""
    table = (spark.read.parquet(path) if has_partitions(spark, path) else
             spark.createDataFrame([], "report_year int, report_month int, version_sha256 string, delay_threshold_minutes int"))
    return table.where(F.col("delay_threshold_minutes") == int(threshold))


def current_gold(spark: SparkSession, store: str, table: str, threshold: int = DEFAULT_DELAY_THRESHOLD,
                 stage: str = "analytics_gold") -> DataFrame:
    """A stored Gold table at its current version per period, so no month counts twice."""
    df = _read_gold(spark, f"{store}/{table}", threshold)
    return df.join(_current_versions(spark, store), PERIOD + ["version_sha256"], "left_semi")


def _version_rows(table: DataFrame, name: str) -> DataFrame:
    """``rows`` of each version of a Gold table; season rows are by year and have no month and no version."""
    keys = [k for k in GOLD_PARTITIONS if k in table.columns]
    kinds = {"version_sha256": "string"}
    return (table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"),
                    *[(F.col(k) if k in keys else F.lit(None)).cast(kinds.get(k, "int")).alias(k) for k in GOLD_PARTITIONS],
                    "rows"))


def _record_rows(table: DataFrame, name: str, store: str, now: datetime | None) -> None:
    """Record how many rows of ``table`` were given to the store, counted before they are read back."""
    (_version_rows(table, name).withColumn("written_at", F.lit(utc_now(now)).cast("timestamp"))
     .write.mode("append").json(f"{store}/records/gold"))


def _store_gold(table: DataFrame, path: str) -> None:
    """Append a Gold table by version, with the rows of a month in few files however many tasks made them."""
    table.hint("rebalance", *[F.col(c) for c in PERIOD]).write.mode("append").partitionBy(*GOLD_PARTITIONS).parquet(path)


def build_carrier_gold(spark: SparkSession, store: str, threshold: int = DEFAULT_DELAY_THRESHOLD,
                       now: datetime | None = None, files: DataFrame | None = None) -> DataFrame:
    """Carrier summary of the periods to rebuild: invariants first, then write, record, read back.

    ``files`` limits the run to periods that its ``source_file`` values make stale.
    """
    flights, todo, periods = _gold_input(spark, store, "carrier_gold", threshold, files)
    summary = materialize(summaries.carrier_summary(flights, threshold), "carrier-summary")
    if not periods.isEmpty():
        _raise_on_failed(quality.carrier_invariant_violations(flights, summary), "carrier invariants")
    _check_unwritten(spark, f"{store}/carrier_gold", periods, GOLD_PARTITIONS)
    table = summary.join(checked_broadcast(periods), PERIOD)
    _store_gold(table, f"{store}/carrier_gold")
    _record_rows(table, "carrier_summary", store, now)
    # A file without accepted flights has no carriers to sum up, so its stage is not recorded as done.
    append_records(_gold_records("carrier_gold", todo.where(F.col("input_rows") > 0), now), f"{store}/ledger")
    return gold_readback(spark, store, threshold)


def _stored_attributes(enriched: DataFrame) -> DataFrame:
    """Code, name and coordinates of the airports matched in stored enriched flights."""
    o = enriched.where("OriginAirportMatched").select(
        F.col("Origin").alias("code"), F.col("OriginAirportName").alias("name"),
        F.col("OriginLatitude").alias("latitude"), F.col("OriginLongitude").alias("longitude"))
    d = enriched.where("DestAirportMatched").select(
        F.col("Dest").alias("code"), F.col("DestAirportName").alias("name"),
        F.col("DestLatitude").alias("latitude"), F.col("DestLongitude").alias("longitude"))
    return o.unionByName(d).distinct()


def build_analytics_gold(spark: SparkSession, store: str, threshold: int = DEFAULT_DELAY_THRESHOLD,
                         now: datetime | None = None, files: DataFrame | None = None) -> DataFrame:
    """The eight analytics tables for the periods to rebuild; returns (table_name, rows) stored.

    Month-level tables are reconciled before writing, written per period
    version, and recorded.  Season rows are then re-derived for every year
    that gained a month, from the stored current month rows of that year, and
    replace that year's season partition.  ``files`` limits the run as in
    ``build_carrier_gold``.  A full record of each month follows its tables.
    """
    from skyledger.plans.gold import month_records, tables_from_cells

    flights, todo, periods = _gold_input(spark, store, "analytics_gold", threshold, files)
    cells = materialize(summaries.flight_cells(flights, threshold), "cells")
    # Each table is computed once: scores, checks, the store and the records read what was written.
    built = tables_from_cells(cells, checked_broadcast(materialize(_stored_attributes(flights), "airports")), materialize)
    _raise_on_failed(quality.gold_reconciliation(flights.select("Cancelled"), built), "analytics reconciliation")
    for name, df in built.items():
        if name == "season_summary":
            continue
        _check_unwritten(spark, f"{store}/gold/{name}", periods, GOLD_PARTITIONS)
        table = df.join(checked_broadcast(periods), PERIOD)
        _store_gold(table, f"{store}/gold/{name}")
        _record_rows(table, name, store, now)
    sources = (latest_records(ledger(spark, store).where(F.col("stage") == "enriched")).where(F.col("input_rows") > 0)
               .groupBy(*PERIOD).agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in ("flight_source_sha256", "airport_source_sha256")]))
    (month_records(cells, threshold, built).join(checked_broadcast(periods.select(*PERIOD, "version_sha256")), PERIOD).join(sources, PERIOD)
     .withColumn("processed_at", F.lit(utc_now(now)).cast("timestamp")).write.mode("append").json(f"{store}/records/months"))
    append_records(_gold_records("analytics_gold", todo, now), f"{store}/ledger")
    years = periods.select("report_year").distinct()
    stored_months = current_gold(spark, store, "gold/month_summary", threshold).join(years, "report_year")
    seasons = summaries.season_summary(stored_months).withColumn("delay_threshold_minutes", F.lit(int(threshold)))
    seasons = materialize(seasons, "seasons")
    (seasons.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_year", "delay_threshold_minutes").parquet(f"{store}/gold/season_summary"))
    _record_rows(seasons, "season_summary", store, now)
    stored = []
    for n in built:
        df = (_read_gold(spark, f"{store}/gold/season_summary", threshold) if n == "season_summary"
              else current_gold(spark, store, f"gold/{n}", threshold))
        stored.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows"))
    out = stored[0]
    for x in stored[1:]:
        out = out.unionByName(x)
    return out


def gold_readback(spark: SparkSession, store: str, threshold: int = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Current carrier Gold against the ledger and enriched input: rows, totals, key uniqueness, types."""
    g = current_gold(spark, store, "carrier_gold", threshold, "carrier_gold")
    led = ledger(spark, store).where((F.col("stage") == "carrier_gold")
                                     & (F.col("delay_threshold_minutes") == int(threshold)))
    recorded = latest_records(led).agg(F.sum("input_rows").alias("n")).first()["n"]
    got = g.agg(F.count(F.lit(1)).alias("rows"), F.sum("scheduled_flights").alias("s"),
                F.sum("cancelled_flights").alias("c"),
                F.count_distinct(F.struct(*PERIOD, "reporting_airline")).alias("k")).first()
    exp = current_rows(spark, store, "enriched", f"{store}/enriched").agg(
        F.count_if("Cancelled").alias("c")).first()
    rows = _recorded_rows(spark, store, threshold).where(F.col("table_name") == "carrier_summary").join(
        _current_versions(spark, store), PERIOD + ["version_sha256"], "left_semi").agg(F.sum("expected").alias("n")).first()["n"]
    types = dict(g.dtypes)
    want = {"scheduled_flights": "bigint", "delayed_flights": "bigint", "cancelled_flights": "bigint",
            "average_arrival_delay_minutes": "double", "arrival_delay_rate": "double", "cancellation_rate": "double"}
    return _check_frame(spark, [
        ("carrier_rows", rows or 0, got["rows"]),
        ("scheduled_total", recorded or 0, got["s"] or 0), ("cancelled_total", exp["c"], got["c"] or 0),
        ("unique_keys", got["rows"], got["k"]),
        ("column_types", len(want), sum(1 for k, v in want.items() if types.get(k) == v))])


def _recorded_rows(spark: SparkSession, store: str, threshold: int) -> DataFrame:
    """``expected`` rows of each version of a Gold table, as recorded when it was written."""
    path = f"{store}/records/gold"
    records = (spark.read.schema(GOLD_RECORD_SCHEMA).json(path) if _path_exists(spark, path)
               else spark.createDataFrame([], GOLD_RECORD_SCHEMA))
    # Season rows of a year are replaced when it gains a month: the latest record holds.
    return (records.where(F.col("delay_threshold_minutes") == int(threshold)).groupBy("table_name", *GOLD_PARTITIONS)
            .agg(F.max(F.struct("written_at", "rows"))["rows"].alias("expected")))


def analytics_readback(spark: SparkSession, store: str, threshold: int = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Rows of the stored analytics tables, read afresh, against the rows recorded when they were written.

    A table passes only if every current version agrees, so a loss in one month
    is not made up for by repeated rows in another.
    """
    keys = ["table_name", *GOLD_PARTITIONS]
    latest = _recorded_rows(spark, store, threshold).where(F.col("table_name").isin(quality.ANALYTICS_TABLE_NAMES))
    # One row per period, written once for all tables.
    versions = checked_broadcast(materialize(_current_versions(spark, store), "current-versions"))
    version = PERIOD + ["version_sha256"]
    both = (latest.where(F.col("version_sha256").isNull()).unionByName(latest.join(versions, version, "left_semi"))
            .withColumn("actual", F.lit(0).cast("bigint")))
    for name in quality.ANALYTICS_TABLE_NAMES:
        table = _read_gold(spark, f"{store}/gold/{name}", threshold)
        if name != "season_summary":
            table = table.join(versions, version, "left_semi")
        both = both.unionByName(_version_rows(table, name).withColumnRenamed("rows", "actual")
                                .withColumn("expected", F.lit(0).cast("bigint")))
    found = {r["table_name"]: r for r in both.groupBy(*keys).agg(F.sum("expected").alias("e"), F.sum("actual").alias("a"))
             .groupBy("table_name").agg(F.sum("e").alias("e"), F.sum("a").alias("a"), F.every(F.col("e") == F.col("a")).alias("ok"))
             .collect()}
    return spark.createDataFrame(
        [(f"{n}_rows_stored", *((found[n]["e"], found[n]["a"], found[n]["ok"]) if n in found else (0, 0, True)))
         for n in quality.ANALYTICS_TABLE_NAMES], "check string, expected bigint, actual bigint, passed boolean")


# ----------------------------------------------------------------- serving

def load_served(spark: SparkSession, served_path: str, batch: DataFrame) -> DataFrame:
    """Upsert a carrier batch into the served table stored at ``served_path`` (partitioned by period).

    Only the batch's periods are rewritten (dynamic partition overwrite); a
    batch period always has rows, so every period in scope is replaced
    wholesale.  Returns per-period served and expected counts; raises if
    they differ.
    """
    batch = serving.guard_unique_key(batch, serving.CARRIER_KEY).persist()
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD)
     .parquet(served_path))
    check = serving.served_count_check(spark.read.parquet(served_path), batch)
    bad = check.where(~F.col("consistent")).collect()
    batch.unpersist()
    if bad:
        raise CheckFailed(f"served counts differ for {bad}")
    return check


def publish_documents(spark: SparkSession, path: str, documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Replace what is served for the documents' periods, all tables at once, and keep other periods.

    A period's documents of all tables lie in one partition, so one that is no longer built goes, also where its table has none left.
    ``sources`` are the periods' checksums.  Fails on a repeated table key before writing, and if served and built rows
    of a table differ afterwards.  Returns ``collection`` and ``rows``.
    """
    lineage = checked_broadcast(serving.season_sources(sources).withColumnsRenamed({"report_year": "year", "report_month": "month"}))
    batch = documents.join(lineage, (F.col("report_year") == F.col("year")) & F.col("report_month").eqNullSafe(F.col("month")), "left").drop("year", "month")
    batch = materialize(batch, "documents")
    repeated = batch.groupBy("collection", "document_id").count().where("count > 1").limit(5).collect()
    if repeated:
        raise CheckFailed(f"repeated table keys: {[(r['collection'], r['document_id']) for r in repeated]}")
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD).parquet(path)
    built = batch.groupBy("collection").agg(F.count(F.lit(1)).alias("rows"))
    periods = batch.select(F.col("report_year").alias("year"), F.col("report_month").alias("month")).distinct()
    served = spark.read.schema(batch.schema).parquet(path).join(
        checked_broadcast(periods), (F.col("report_year") == F.col("year")) & F.col("report_month").eqNullSafe(F.col("month")), "left_semi")
    counts = served.groupBy("collection").agg(F.count(F.lit(1)).alias("served")).join(built, "collection", "full")
    bad = counts.where(~F.col("served").eqNullSafe(F.col("rows"))).collect()
    if bad:
        raise CheckFailed(f"served rows differ from built rows: {bad}")
    return built


__all__ = ["land_flight_files", "build_flight_silver", "build_airport_silver", "build_enriched", "build_carrier_gold",
           "build_analytics_gold", "load_served", "publish_documents", "airport_readback", "enrichment_readback", "gold_readback",
           "analytics_readback",
           "CheckFailed"]
