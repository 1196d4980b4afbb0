"""Stage jobs on disk: write, record, read back, rerun and serve (folders made per test)."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from skyledger.operators import serving, summaries
from skyledger.plans import builds, jobs, operations
from skyledger.plans.inputs import StageInputs
from skyledger.sources import tables


def test_full_run_reads_back_and_reruns_write_nothing(spark, small, scratch):
    out = builds.run_all(spark, small, scratch)
    counts = {r.table_name: r.rows for r in out["analytics_gold"].collect()}
    from skyledger.plans import gold
    want = {r.table_name: r.rows for r in gold.analytics_gold_build(spark, small).collect()}
    assert counts == want
    assert all(r.passed for r in jobs.gold_readback(spark, scratch).collect())
    assert all(r.passed for r in jobs.enrichment_readback(spark, scratch).collect())
    assert all(r.passed for r in jobs.airport_readback(spark, scratch, out["airport_sha256"]).collect())
    ledger_rows = jobs.ledger(spark, scratch).count()
    stored = spark.read.parquet(f"{scratch}/enriched").count()
    builds.run_all(spark, small, scratch)
    assert jobs.ledger(spark, scratch).count() == ledger_rows
    assert spark.read.parquet(f"{scratch}/enriched").count() == stored


def test_gold_readback_reports_lost_and_doubled_rows(spark, small, scratch):
    assert all(r.passed for r in builds.gold_readback_check(spark, small, scratch).collect())
    months = f"{scratch}/gold/month_summary"
    (spark.read.parquet(months).limit(1).write.mode("append").partitionBy(*jobs.GOLD_PARTITIONS).parquet(months))
    lost = spark.read.parquet(f"{scratch}/gold/route_summary").where("report_month = 3").limit(1)
    (lost.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*jobs.GOLD_PARTITIONS)
     .parquet(f"{scratch}/gold/route_summary"))
    checks = {r.check: r for r in jobs.analytics_readback(spark, scratch).collect()}
    assert {c for c, r in checks.items() if not r.passed} == {
        "month_summary_rows_stored", "route_summary_rows_stored"}
    assert checks["month_summary_rows_stored"].actual == checks["month_summary_rows_stored"].expected + 1
    assert checks["route_summary_rows_stored"].actual < checks["route_summary_rows_stored"].expected


def test_stored_carrier_gold_equals_the_query(spark, small, scratch):
    builds.run_all(spark, small, scratch, through="carrier_gold")
    stored = jobs.current_gold(spark, scratch, "carrier_gold", stage="carrier_gold").drop(
        "version_sha256", "delay_threshold_minutes")
    want = summaries.carrier_summary(StageInputs(spark, small).accepted_flights)
    assert stored.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(stored.select(*want.columns)).count() == 0


def test_changed_threshold_writes_a_new_version(spark, small, scratch):
    builds.run_all(spark, small, scratch, through="carrier_gold")
    jobs.build_carrier_gold(spark, scratch, threshold=30)
    g = spark.read.parquet(f"{scratch}/carrier_gold")
    assert {r.delay_threshold_minutes for r in g.select("delay_threshold_minutes").distinct().collect()} == {15, 30}
    t30 = jobs.current_gold(spark, scratch, "carrier_gold", 30, "carrier_gold").agg(F.sum("delayed_flights")).first()[0]
    t15 = jobs.current_gold(spark, scratch, "carrier_gold", 15, "carrier_gold").agg(F.sum("delayed_flights")).first()[0]
    assert t30 < t15


def test_data_without_a_record_stops_the_stage(spark, small, scratch):
    builds.run_all(spark, small, scratch, through="enriched")
    # Simulate a stop after the write: carrier rows stored but no ledger record.
    inputs = jobs.current_rows(spark, scratch, "enriched", f"{scratch}/enriched")
    files = inputs.select("report_year", "report_month").distinct()
    version = files.withColumn("version_sha256", F.lit("x")).withColumn("delay_threshold_minutes", F.lit(15))
    jobs._check_unwritten(spark, f"{scratch}/none", version, jobs.GOLD_PARTITIONS)
    (summaries.carrier_summary(StageInputs(spark, small).accepted_flights).limit(1)
     .join(version, ["report_year", "report_month"]).write.partitionBy(*jobs.GOLD_PARTITIONS)
     .parquet(f"{scratch}/probe_gold"))
    with pytest.raises(jobs.CheckFailed):
        jobs._check_unwritten(spark, f"{scratch}/probe_gold", version, jobs.GOLD_PARTITIONS)


def test_served_load_replaces_periods_and_is_idempotent(spark, small, scratch):
    served = tables.served_carrier_rows(spark, small)
    carriers = summaries.carrier_summary(StageInputs(spark, small).accepted_flights)
    sources = operations.period_sources(tables.landed_files(spark, small), tables.flight_rows(spark, small))
    batch = serving.served_batch(carriers, sources, datetime(2026, 1, 1))
    after = serving.upsert_by_period(served, batch)
    keys = ["report_year", "report_month", "reporting_airline"]
    assert after.groupBy(*keys).count().where("count > 1").count() == 0
    batch_periods = batch.select("report_year", "report_month").distinct()
    kept = served.join(batch_periods, ["report_year", "report_month"], "left_anti")
    assert after.join(batch_periods, ["report_year", "report_month"], "left_anti").exceptAll(kept).count() == 0
    assert after.join(batch_periods, ["report_year", "report_month"]).count() == batch.count()
    again = serving.upsert_by_period(after, batch)
    assert again.exceptAll(after).count() == 0 and after.exceptAll(again).count() == 0
    check = jobs.load_served(spark, f"{scratch}/served", batch)
    assert all(r.consistent for r in check.collect())
    jobs.load_served(spark, f"{scratch}/served", batch)
    assert spark.read.parquet(f"{scratch}/served").count() == batch.count()


def test_repeated_batch_key_fails(spark, small):
    one = summaries.carrier_summary(StageInputs(spark, small).accepted_flights).limit(1)
    with pytest.raises(Exception, match="repeated key"):
        serving.guard_unique_key(one.unionByName(one), serving.CARRIER_KEY).collect()


def test_document_id_is_the_hash_of_sorted_compact_json(spark, small):
    import hashlib
    import json
    r = serving.served_document_ids(tables.served_carrier_rows(spark, small)).first()
    text = json.dumps({"collection": "carrier_summary", "keys": {
        "report_year": r.report_year, "report_month": r.report_month, "reporting_airline": r.reporting_airline}},
        sort_keys=True, separators=(",", ":"))
    assert r.document_id == hashlib.sha256(text.encode()).hexdigest()


def test_ledger_read_fails_on_extra_field(spark, scratch):
    from skyledger.sources.ledger import read_ledger
    path = f"{scratch}/ledger"
    spark.createDataFrame([("{\"run_id\": 1, \"extra\": 2}",)], "value string").write.text(path)
    with pytest.raises(Exception, match="wrong fields"):
        read_ledger(spark, path).collect()


def test_flights_are_not_sorted_to_be_written_by_file(spark, small, scratch, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        seen[path.removeprefix(scratch)] = int(spark.conf.get(setting, "0"))
        return write(self, path, *args, **kwargs)

    before = spark.conf.get(setting, "0")
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    builds.run_all(spark, small, scratch, through="enriched")
    assert all(seen[path] > 1 for path in ("/silver/accepted", "/silver/rejected", "/enriched"))
    assert spark.conf.get(setting, "0") == before
    assert all(r.passed for r in jobs.enrichment_readback(spark, scratch).collect())


def test_months_of_stored_tables_are_not_scattered_over_files(spark, scratch):
    rows = spark.range(0, 240, 1, 12).selectExpr("2024 AS report_year", "CAST(id % 6 AS int) AS report_month", "'v' AS version_sha256",
                                                 "15 AS delay_threshold_minutes", "id")
    jobs._store_gold(rows, f"{scratch}/table")
    stored = spark.read.parquet(f"{scratch}/table")
    assert stored.select(F.input_file_name()).distinct().count() == 6
    assert sorted(r.id for r in stored.collect()) == list(range(240))


def test_each_analytics_table_is_computed_once(spark, small):
    from skyledger.plans import gold
    inputs, kept = StageInputs(spark, small), {}

    def keep(table, name):
        assert name not in kept
        kept[name] = spark.createDataFrame([], table.schema)
        return kept[name]

    built = gold.tables_from_cells(inputs.cells, inputs.airport_attributes, keep)
    assert built == kept and set(kept) == set(gold.ANALYTICS_TABLES)
