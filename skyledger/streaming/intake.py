"""Continuous validation and summaries of flight files as they land.

Flight rows are read with Spark's file stream source, oldest file first; each
micro-batch is bounded by a number of files, or by their size, so that a
backlog of many small files takes few batches.  Progress lives in the
checkpoint folder, so a restarted query resumes with the next unprocessed
file and processes each file exactly once.

Sinks use ``foreachBatch`` and write every micro-batch into its own
``batch_id=<n>`` folder with overwrite.  If a batch is replayed after a
failure it rewrites the same folder, so outputs never double count.
Readers take, per key, the row of the greatest batch id.

Summaries keep running totals, one small table for each batch: those of the
batch before, with the sums of the new rows added.  So a batch reads its own
flights once and no older ones, whatever came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.casts import flag_to_bool
from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD, MEASURE_COLUMNS, safe_rate, season_of
from skyledger.operators import quality, summaries, validation
from skyledger.operators.validation import PERIOD


def flight_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int = 1,
                  max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Raw flight rows of the Parquet files landing under ``source``, oldest first.

    A micro-batch takes up to ``max_files_per_trigger`` files or, if given,
    whole files of up to ``max_bytes_per_trigger`` together, and at least one.
    """
    bound = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*bound).option("latestFirst", "false").parquet(source)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")


def _add_to_totals(sums: DataFrame, path: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Totals after a batch: its ``sums`` added to those of the batch before; ``changed`` marks keys that it touched.

    A replayed batch starts from the same earlier totals, so nothing counts twice.
    """
    totals = sums.withColumn("changed", F.lit(True))
    schema = totals.schema
    spark = sums.sparkSession
    if batch_id > 0:
        before = spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id - 1}")
        values = [c for c in sums.columns if c not in keys]
        totals = (totals.unionByName(before.withColumn("changed", F.lit(False))).groupBy(*keys)
                  .agg(*[F.sum(c).alias(c) for c in values], F.max("changed").alias("changed")))
    # A row for each carrier and month or for each file: one file holds them all.
    _write_batch(totals.repartition(1), path, batch_id)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id}")


def latest_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the greatest batch id."""
    best = F.max(F.struct("batch_id", *[c for c in df.columns if c not in keys and c != "batch_id"]))
    agg = df.groupBy(*keys).agg(best.alias("b"))
    return agg.select(*keys, *[f"b.{c}" for c in df.columns if c not in keys and c != "batch_id"])


# --------------------------------------------------------------- intake

INTAKE_COLUMNS = ["source_file", "report_year", "report_month", "input_rows", "accepted_rows", "rejected_rows",
                  "cancelled_rows", "diverted_rows"]


def start_flight_intake(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate each arriving batch: accepted and rejected rows by batch, and per-file intake counts."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = validation.classify_flights(batch).persist()
        _write_batch(validation.accepted_flights(classified, classified), f"{out}/accepted", batch_id)
        _write_batch(validation.flight_rejects(classified, classified), f"{out}/rejected", batch_id)
        _write_batch(quality.flight_quality_record(classified).select(*INTAKE_COLUMNS), f"{out}/intake", batch_id)
        classified.unpersist()

    return _start(stream, sink, checkpoint, available_now)


def intake_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per source file: intake counts over every batch that carried its rows."""
    return spark.read.parquet(f"{out}/intake").groupBy("source_file").agg(
        F.max("report_year").alias("report_year"), F.max("report_month").alias("report_month"),
        *[F.sum(c).cast("bigint").alias(c) for c in INTAKE_COLUMNS[3:]])


# --------------------------------------------------------- carrier months

def _partial_aggs(threshold: float) -> list:
    """Additive per-group sums from which the measures are derived."""
    cancelled, delay = F.col("Cancelled"), F.col("ArrDelay")
    result = ~cancelled & delay.isNotNull()
    return [F.count(F.lit(1)).alias("scheduled_flights"),
            F.count_if(~cancelled).alias("operated_flights"),
            F.count_if(result).alias("arrival_result_flights"),
            F.count_if(result & (delay >= F.lit(float(threshold)))).alias("delayed_flights"),
            F.count_if(cancelled).alias("cancelled_flights"),
            F.sum(F.when(result, delay)).alias("arrival_delay_sum")]


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    out = df.select(*keys, *[F.col(c).cast("bigint").alias(c) for c in MEASURE_COLUMNS[:5]],
                    F.when(F.col("arrival_result_flights") > 0,
                           F.col("arrival_delay_sum") / F.col("arrival_result_flights"))
                    .alias("average_arrival_delay_minutes"))
    return out.select(*keys, *MEASURE_COLUMNS[:6],
                      safe_rate(F.col("delayed_flights"), F.col("arrival_result_flights")).alias("arrival_delay_rate"),
                      safe_rate(F.col("cancelled_flights"), F.col("scheduled_flights")).alias("cancellation_rate"))


def _accepted(stream: DataFrame) -> DataFrame:
    return validation.accepted_flights(stream)


def start_carrier_months(stream: DataFrame, out: str, checkpoint: str, threshold: float = DEFAULT_DELAY_THRESHOLD,
                         available_now: bool = True) -> StreamingQuery:
    """Running carrier-month sums; each batch emits only the (period, carrier) rows it changed.

    A late file updates its own period's rows.  No watermark: a file may land
    months after its period, so totals are kept per period and carrier, a
    bounded key space (carriers x months).
    """
    keys = PERIOD + ["reporting_airline"]
    flights = _accepted(stream).select(*PERIOD, F.col("Reporting_Airline").alias("reporting_airline"), "Cancelled", "ArrDelay")

    def sink(batch: DataFrame, batch_id: int) -> None:
        totals = _add_to_totals(batch.groupBy(*keys).agg(*_partial_aggs(threshold)), f"{out}/carrier_totals", batch_id, keys)
        _write_batch(totals.where("changed").drop("changed"), f"{out}/carrier_updates", batch_id)

    return _start(flights, sink, checkpoint, available_now)


def carrier_months(spark: SparkSession, out: str) -> DataFrame:
    keys = PERIOD + ["reporting_airline"]
    return _finish(latest_by_key(spark.read.parquet(f"{out}/carrier_updates"), keys), keys)


# ----------------------------------------------------------- whole months

def start_month_summaries(stream: DataFrame, out: str, checkpoint: str, threshold: float = DEFAULT_DELAY_THRESHOLD,
                          available_now: bool = True) -> StreamingQuery:
    """Running sums per period and file; each batch restates its months and their years' seasons.

    A file's rows all belong to its own period, so a batch touches only the
    periods of the files it carried.  Month rows are re-derived from the
    totals of every file of those periods, and season rows from the month
    rows of their years.
    """
    classified = validation.classify_flights(stream)
    ok = F.size(validation.REASONS) == 0
    typed = classified.select(
        F.col("file_year").cast("int").alias("report_year"), F.col("file_month").cast("int").alias("report_month"),
        "source_file", ok.alias("_ok"),
        F.when(ok, flag_to_bool("Cancelled")).alias("Cancelled"),
        F.when(ok, F.col("ArrDelay").try_cast("double")).alias("ArrDelay"))
    accepted = F.col("_ok")
    cancelled, delay = F.col("Cancelled"), F.col("ArrDelay")
    result = accepted & ~cancelled & delay.isNotNull()
    keys = PERIOD + ["source_file"]
    sums = [F.count_if(accepted).alias("scheduled_flights"),
            F.count_if(accepted & ~cancelled).alias("operated_flights"),
            F.count_if(result).alias("arrival_result_flights"),
            F.count_if(result & (delay >= F.lit(float(threshold)))).alias("delayed_flights"),
            F.count_if(accepted & cancelled).alias("cancelled_flights"),
            F.sum(F.when(result, delay)).alias("arrival_delay_sum")]
    names = ["scheduled_flights", "operated_flights", "arrival_result_flights", "delayed_flights", "cancelled_flights",
             "arrival_delay_sum"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        files = _add_to_totals(batch.groupBy(*keys).agg(*sums), f"{out}/file_totals", batch_id, keys)
        months = files.groupBy(*PERIOD).agg(*[F.sum(c).alias(c) for c in names], F.count(F.lit(1)).alias("files_with_rows"),
                                            F.max("changed").alias("changed"))
        _write_batch(months.where("changed").drop("changed"), f"{out}/month_rows", batch_id)
        years = files.where("changed").select("report_year").distinct()
        current = _current_months(months.join(years, "report_year", "left_semi"))
        _write_batch(summaries.season_summary(current.drop("restatements")), f"{out}/season_rows", batch_id)

    return _start(typed, sink, checkpoint, available_now)


def _current_months(latest: DataFrame) -> DataFrame:
    rows = latest.where(F.col("scheduled_flights") > 0)
    m = _finish(rows.withColumn("season", season_of("report_month")), PERIOD + ["season"])
    r = rows.select(*PERIOD, (F.col("files_with_rows") - 1).cast("bigint").alias("restatements"))
    return m.join(r, PERIOD)


def month_summaries(spark: SparkSession, out: str) -> DataFrame:
    """Current month rows with their season and how many later files restated them."""
    return _current_months(latest_by_key(spark.read.parquet(f"{out}/month_rows"), PERIOD))


def season_summaries(spark: SparkSession, out: str) -> DataFrame:
    return latest_by_key(spark.read.parquet(f"{out}/season_rows"), ["report_year", "season"])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


