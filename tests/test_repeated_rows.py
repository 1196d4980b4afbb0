"""Repeated raw rows are told apart by a hash of all their values."""

from __future__ import annotations

from skyledger.operators.quality import duplicate_flight_rows


def test_only_rows_with_equal_values_in_equal_places_repeat(spark):
    # Made up for the test: values that would be equal if they were only strung together.
    rows = [("f", "ab", "c"), ("f", "a", "bc"), ("f", None, "-"), ("f", "-", None), ("f", None, "-"), ("f", "", "1:"), ("g", "ab", "c")]
    found = duplicate_flight_rows(spark.createDataFrame(rows, "source_file string, Origin string, Dest string"))
    assert sorted(map(tuple, found.collect())) == [("f", 6, 5, 1), ("g", 1, 1, 0)]
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("Origin" in line for line in shuffles)
