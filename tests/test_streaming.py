"""Streaming intake and summaries over files landed in a test folder, including a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyledger.operators import quality, summaries
from skyledger.plans.inputs import StageInputs
from skyledger.streaming import intake


def _land(spark, small, landing, files, start):
    rows = spark.read.parquet(f"{small}/flight_rows.parquet")
    for i, f in enumerate(files):
        folder = f"{landing}/{start + i:05d}"
        rows.where(F.col("source_file") == f).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def test_intake_resumes_after_a_stop_without_double_counting(spark, small, scratch):
    schema = spark.read.parquet(f"{small}/flight_rows.parquet").schema
    files = sorted(r.source_file for r in spark.read.parquet(f"{small}/flight_rows.parquet")
                   .select("source_file").distinct().collect())
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, small, landing, files[:10], 0)
    intake.run_to_end(intake.start_flight_intake(intake.flight_stream(spark, f"{landing}/*", schema), out, ckpt))
    first = intake.intake_counts(spark, out).count()
    assert first == 10
    _land(spark, small, landing, files[10:], 10)
    intake.run_to_end(intake.start_flight_intake(intake.flight_stream(spark, f"{landing}/*", schema), out, ckpt))
    got = intake.intake_counts(spark, out)
    want = quality.flight_quality_record(StageInputs(spark, small).classified_flights).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_carrier_and_month_streams_equal_the_batch_tables(spark, small, scratch):
    schema = spark.read.parquet(f"{small}/flight_rows.parquet").schema
    files = sorted(r.source_file for r in spark.read.parquet(f"{small}/flight_rows.parquet")
                   .select("source_file").distinct().collect())
    landing = f"{scratch}/landing"
    _land(spark, small, landing, list(reversed(files)), 0)
    stream = intake.flight_stream(spark, f"{landing}/*", schema, max_files_per_trigger=3)
    intake.run_to_end(intake.start_carrier_months(stream, f"{scratch}/c", f"{scratch}/ck1"))
    s = StageInputs(spark, small)
    got = intake.carrier_months(spark, f"{scratch}/c")
    want = summaries.carrier_summary(s.accepted_flights)
    keys = ["report_year", "report_month", "reporting_airline"]
    assert got.count() == want.count()
    g = {tuple(r[k] for k in keys): r for r in got.collect()}
    for r in want.collect():
        x = g[tuple(r[k] for k in keys)]
        assert (x.scheduled_flights, x.delayed_flights, x.cancelled_flights) == \
            (r.scheduled_flights, r.delayed_flights, r.cancelled_flights)
        a, b = x.average_arrival_delay_minutes, r.average_arrival_delay_minutes
        assert (a is None and b is None) or (a != a and b != b) or abs(a - b) <= 1e-9 * max(1, abs(b))
    stream = intake.flight_stream(spark, f"{landing}/*", schema)
    intake.run_to_end(intake.start_month_summaries(stream, f"{scratch}/m", f"{scratch}/ck2"))
    months = intake.month_summaries(spark, f"{scratch}/m")
    want_m = summaries.month_summary(s.accepted_flights)
    assert months.count() == want_m.count()
    assert months.agg(F.sum("scheduled_flights")).first()[0] == want_m.agg(F.sum("scheduled_flights")).first()[0]
    assert intake.season_summaries(spark, f"{scratch}/m").count() == summaries.season_summary(want_m).count()


def test_a_batch_of_a_summary_stream_reads_its_flights_once(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/flight_rows.parquet")
    files = sorted(r.source_file for r in rows.select("source_file").distinct().collect())[:4]
    _land(spark, small, f"{scratch}/landing", files, 0)
    for name, start in (("months", intake.start_month_summaries), ("carriers", intake.start_carrier_months)):
        stream = intake.flight_stream(spark, f"{scratch}/landing/*", rows.schema, max_files_per_trigger=2)
        query = start(stream, f"{scratch}/{name}", f"{scratch}/{name}-progress")
        intake.run_to_end(query)
        assert sum(p["numInputRows"] for p in query.recentProgress) == rows.where(F.col("source_file").isin(files)).count()
        # Progress is kept in small totals, not in a state store for each shuffle partition.
        assert all(not p["stateOperators"] for p in query.recentProgress)


def test_a_backlog_is_taken_in_batches_by_size(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/flight_rows.parquet")
    files = sorted(r.source_file for r in rows.select("source_file").distinct().collect())[:6]
    _land(spark, small, f"{scratch}/landing", files, 0)
    for size, batches in ((1_000_000_000, 1), (1, 6)):
        stream = intake.flight_stream(spark, f"{scratch}/landing/*", rows.schema, max_bytes_per_trigger=size)
        query = intake.start_flight_intake(stream, f"{scratch}/{size}", f"{scratch}/{size}-progress")
        intake.run_to_end(query)
        assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == batches
        assert {r.source_file for r in intake.intake_counts(spark, f"{scratch}/{size}").collect()} == set(files)
