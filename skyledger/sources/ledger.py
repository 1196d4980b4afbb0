"""The run ledger: one JSON record per finished stage run, appended after the stage's data.

A record is read strictly: every line must carry exactly the ledger fields,
none missing and none extra, or the read fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.versions import LEDGER_COLUMNS

LEDGER_SCHEMA = ("run_id bigint, stage string, source_file string, report_year int, report_month int, "
                 "flight_source_sha256 string, airport_source_sha256 string, delay_threshold_minutes int, "
                 "input_rows bigint, processed_at timestamp")


def append_records(records: DataFrame, ledger_path: str) -> None:
    """Append ledger records (one JSON line each); NULL fields are written as null."""
    (records.select(*LEDGER_COLUMNS).write.mode("append").option("ignoreNullFields", "false")
     .json(ledger_path))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Ledger records, failing on a line whose field names differ from the ledger's."""
    text = spark.read.text(ledger_path)
    keys = F.array_sort(F.map_keys(F.from_json(F.col("value"), "map<string,string>")))
    expected = F.array(*[F.lit(c) for c in sorted(LEDGER_COLUMNS)])
    checked = text.select(F.when(keys == expected, F.col("value"))
                          .otherwise(F.raise_error(F.concat(F.lit("ledger record with wrong fields: "),
                                                            F.col("value")))).alias("value"))
    return checked.select(F.from_json("value", LEDGER_SCHEMA, {"mode": "FAILFAST"}).alias("r")).select("r.*")


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)
