"""Raw files with unusual headers, quotes and names."""

from __future__ import annotations

import os

import pytest

from skyledger.functions.rules import FLIGHT_SOURCE_COLUMNS
from skyledger.plans import delivery
from skyledger.sources import csv, manifests


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(f"{folder}/2025-01", exist_ok=True)
    path = f"{folder}/2025-01/{name}"
    with open(path, "w") as f:
        f.write(text)
    return path


def test_files_with_another_column_order_are_refused(spark, scratch):
    paths = [_write(scratch, "a.csv", "A,B\n1,2\n"), _write(scratch, "b.csv", "B,A\n2,1\n")]
    with pytest.raises(Exception, match="header"):
        csv.read_flight_csv(spark, paths).collect()


def test_long_quoted_field_is_counted(spark, scratch):
    path = _write(scratch, "long.csv", '1,"' + 'x,""' * 20000 + '",3\n')
    assert csv.audit_field_counts(spark, path, 3).first()["passed"]


def test_rows_of_a_file_with_a_blank_in_its_name(spark, scratch):
    path = _write(scratch, "a b.csv", "A,B\n1,2\n")
    assert manifests.flight_file_manifests(spark, path).first()["row_count"] == 1


def test_a_quoted_line_break_ends_no_record(spark, scratch):
    path = _write(scratch, "lines.csv", '1,"a\r\nb, c",3\r\n4,5,6')
    r = csv.audit_field_counts(spark, path, 3).first()
    assert (r.records, r.wrong_field_records, r.passed) == (2, 0, True)
    assert not csv.audit_field_counts(spark, _write(scratch, "none.csv", ""), 3).first()["passed"]


def test_headers_of_raw_files_are_checked(spark, scratch):
    names = [*FLIGHT_SOURCE_COLUMNS, *[f"Unused{i}" for i in range(110 - len(FLIGHT_SOURCE_COLUMNS))]]
    headers = {"good.csv": names, "twice.csv": [*names[:-1], "Year"], "short.csv": names[:-1], "lacks.csv": names[1:]}
    for name, header in headers.items():
        _write(scratch, name, ",".join(header) + "\n")
    found = delivery.inspected(csv.read_whole_files(spark, f"{scratch}/2025-01/*.csv", "flights")).collect()
    assert {r.file_path.split("/")[-1]: r.problem for r in found} == {
        "good.csv": None, "twice.csv": "repeated_columns", "short.csv": "column_count", "lacks.csv": "missing_columns"}
