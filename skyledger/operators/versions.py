"""Run ledger and stored-version decisions: what is finished, what a reader should use, what to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD

LEDGER_COLUMNS = ["run_id", "stage", "source_file", "report_year", "report_month", "flight_source_sha256",
                  "airport_source_sha256", "delay_threshold_minutes", "input_rows", "processed_at"]
STAGES = ["silver", "enriched", "carrier_gold", "analytics_gold"]
GOLD_STAGES = ["carrier_gold", "analytics_gold"]


def require_ledger_fields(runs: DataFrame) -> DataFrame:
    """Fail unless the ledger has exactly the record fields, none missing and none extra."""
    got = set(runs.columns)
    missing = [c for c in LEDGER_COLUMNS if c not in got]
    extra = sorted(got - set(LEDGER_COLUMNS))
    if missing or extra:
        raise ValueError(f"run ledger fields differ: missing {missing}, extra {extra}")
    return runs.select(*LEDGER_COLUMNS)


def latest_records(runs: DataFrame) -> DataFrame:
    """Per (stage, source_file): the record with the latest processed_at, ties to the greater run_id.

    One aggregate of ``max(struct(processed_at, run_id, ...))`` per key: no
    sort of a key's records is needed.
    """
    r = require_ledger_fields(runs)
    rest = [c for c in LEDGER_COLUMNS if c not in ("stage", "source_file", "run_id", "processed_at")]
    best = F.max(F.struct("processed_at", "run_id", *rest)).alias("b")
    return (r.groupBy("stage", "source_file").agg(best)
            .select("stage", "source_file", "b.run_id", *[f"b.{c}" for c in rest], "b.processed_at"))


def _version_key_match(stored: DataFrame, runs: DataFrame):
    return ((stored["stage"] == runs["stage"]) & (stored["source_file"] == runs["source_file"])
            & (stored["flight_source_sha256"] == runs["flight_source_sha256"])
            & stored["airport_source_sha256"].eqNullSafe(runs["airport_source_sha256"])
            & stored["delay_threshold_minutes"].eqNullSafe(runs["delay_threshold_minutes"]))


def current_versions(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (stage, source_file): the trusted stored version with the latest write (ties: smallest path).

    A version is trusted when the ledger holds a record with the same stage,
    file, checksums and threshold; untrusted versions are never chosen, so a
    reader that follows this table counts each month once.
    """
    keys = runs.select("stage", "source_file", "flight_source_sha256", "airport_source_sha256",
                       "delay_threshold_minutes").distinct()
    trusted = stored.join(keys, _version_key_match(stored, keys), "left_semi")
    w = Window.partitionBy("stage", "source_file").orderBy(F.col("written_at").desc(), F.col("version_path").asc())
    return (trusted.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("stage", "source_file", "version_path", "flight_source_sha256", "airport_source_sha256",
                    "delay_threshold_minutes"))


def resume_plan(flight_files: DataFrame, airport_sha256: str | None, runs: DataFrame, stored: DataFrame,
                threshold: int = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Status of every (flight file, stage): complete, pending, incomplete or conflict.

    ``flight_files`` has ``source_file`` and its current ``sha256``.  A ledger
    record or stored version matches when its flight checksum is current, its
    airport checksum is current (not for silver) and its threshold is the
    run's (gold stages only).  Complete needs a matching record and matching
    data; any non-matching one is a conflict; nothing at all is pending; one
    without the other is incomplete, except silver data without a record,
    which is rebuilt (pending).
    """
    cur = flight_files.select("source_file", F.col("sha256").alias("_cur"))

    def flags(df: DataFrame, prefix: str) -> DataFrame:
        j = df.select("stage", "source_file", "flight_source_sha256", "airport_source_sha256",
                      "delay_threshold_minutes").join(cur, "source_file")
        stage = F.col("stage")
        match = ((F.col("flight_source_sha256") == F.col("_cur"))
                 & ((stage == "silver") | (F.col("airport_source_sha256") == F.lit(airport_sha256)))
                 & (~stage.isin(*GOLD_STAGES) | (F.col("delay_threshold_minutes") == F.lit(int(threshold)))))
        match = F.coalesce(match, F.lit(False))
        return j.groupBy("source_file", "stage").agg(F.max(match).alias(f"{prefix}_match"),
                                                     F.max(~match).alias(f"{prefix}_other"))

    grid = cur.select("source_file", F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage"))
    j = (grid.join(flags(runs, "rec"), ["source_file", "stage"], "left")
         .join(flags(stored, "dat"), ["source_file", "stage"], "left"))
    rm, ro = F.coalesce(F.col("rec_match"), F.lit(False)), F.coalesce(F.col("rec_other"), F.lit(False))
    dm, do = F.coalesce(F.col("dat_match"), F.lit(False)), F.coalesce(F.col("dat_other"), F.lit(False))
    status = (F.when(rm & dm, F.lit("complete"))
              .when(ro | do, F.lit("conflict"))
              .when(~rm & ~dm, F.lit("pending"))
              .when((F.col("stage") == "silver") & dm & ~rm, F.lit("pending"))
              .otherwise(F.lit("incomplete")))
    return j.select("source_file", "stage", status.alias("status"))


def stage_actions(plan: DataFrame, landing: DataFrame, counts: DataFrame, repeated_codes: bool, expected: DataFrame | None = None) -> DataFrame:
    """What a run does with every (flight file, stage) of a ``resume_plan``.

    ``landing`` are the files' landing decisions and ``counts`` has ``source_file``, ``input_rows`` and ``accepted_rows`` of files with rows.
    A file is ``stopped`` altogether if a stage or its landing is in an unsafe state, or if its rows differ from ``expected_rows`` in
    ``expected`` (``source_file``, ``expected_rows``).  Other complete stages are ``reused`` and pending ones ``built``, unless they must
    have ``failed``: enriched flights if accepted airport codes repeat, carrier Gold without accepted flights, and what builds on a failure.
    """
    files = counts.select("source_file", "input_rows", "accepted_rows")
    unsafe = landing.where(F.col("status") == "conflict").select(F.col("file_path").alias("source_file"), F.lit(True).alias("landing_conflict"))
    rows = plan.join(files, "source_file", "left").join(unsafe.distinct(), "source_file", "left")
    stop = F.coalesce(F.col("landing_conflict"), F.lit(False)) | F.max(F.col("status").isin("conflict", "incomplete")).over(Window.partitionBy("source_file"))
    if expected is not None:
        rows = rows.join(expected.select("source_file", "expected_rows"), "source_file", "left")
        stop = stop | F.coalesce(F.col("expected_rows") != F.coalesce("input_rows", F.lit(0)), F.lit(False))
    own = Window.partitionBy("source_file")
    no_enriched = F.lit(repeated_codes) & F.max((F.col("stage") == "enriched") & (F.col("status") == "pending")).over(own)
    accepted = F.coalesce(F.col("accepted_rows"), F.lit(0)).cast("bigint")
    fails = (F.when(F.col("stage") == "silver", False).when(no_enriched, True)
             .otherwise((F.col("stage") == "carrier_gold") & (accepted == 0)))
    action = F.when(stop, "stopped").when(F.col("status") == "complete", "reused").when(fails, "failed").otherwise("built")
    read = F.when(F.col("stage") == "silver", F.coalesce(F.col("input_rows"), F.lit(0)).cast("bigint")).otherwise(accepted)
    return (rows.withColumn("action", action)
            .select("source_file", "stage", "status", "action", F.when(F.col("action") == "built", read).alias("input_rows")))
