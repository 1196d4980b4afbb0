"""Lenient casts of raw text columns.

Raw files deliver every field as text.  A value that cannot be read becomes
NULL instead of failing the job; validation rules then decide whether the NULL
is an error.  Spark's ``try_cast`` is the definition of "readable": surrounding
whitespace is allowed, an int is an optional sign and digits, a double also
takes decimals, exponents and ``NaN``, and a date is a real ``yyyy-MM-dd`` day
(``yyyy`` and ``yyyy-MM`` alone also cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_int(c: str | Column) -> Column:
    return col_of(c).try_cast("int")


def try_double(c: str | Column) -> Column:
    return col_of(c).try_cast("double")


def try_date(c: str | Column) -> Column:
    return col_of(c).try_cast("date")


def flag_to_bool(c: str | Column) -> Column:
    """Numeric 0/1 flag text to boolean: 1 is true, 0 false, anything else NULL."""
    d = try_double(c)
    return F.when(d == 1.0, F.lit(True)).when(d == 0.0, F.lit(False))


def is_blank(c: str | Column) -> Column:
    """NULL, or empty once surrounding spaces are trimmed."""
    x = col_of(c)
    return x.isNull() | (F.trim(x) == "")
