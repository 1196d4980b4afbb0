"""Whole comma-separated texts as records and fields, with built-in column functions.

A record ends in LF or CRLF; the last end may be missing.  A field in double quotes may hold
commas, line breaks and doubled quotes.  A byte-order mark at the start belongs to no field.

Splitting a text at its quotes leaves pieces that lie outside and inside quoted fields by turns.
Only outside are commas and line breaks separators, so there they are replaced by control
characters, and the joined text can be split at those.  No step works field by field with a
pattern, so a quoted field can have any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"
_ESCAPE, _RECORD, _FIELD = "\x1c", "\x1e", "\x1f"
#: How these characters are written where they are part of the text.
_WRITTEN = {_ESCAPE: _ESCAPE + "A", _RECORD: _ESCAPE + "B", _FIELD: _ESCAPE + "C"}


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _separate(text: Column) -> Column:
    """The text with its separators as control characters and without the quotes around fields."""

    def piece(p: Column, i: Column) -> Column:
        outside = _replace(_replace(_replace(p, "\r\n", _RECORD), "\n", _RECORD), ",", _FIELD)
        # Nothing between two quotes, behind the start: a doubled quote.  The text ends in a line break, never there.
        return F.when(i % 2 == 1, p).when((p == "") & (i > 0), '"').otherwise(outside)

    return F.array_join(F.transform(F.split(text, '"'), piece), "")


def records(content: Column) -> Column:
    """Every record of a text, to be split by ``fields``; a null or empty text has none."""
    text = F.regexp_replace(content, f"^{BYTE_ORDER_MARK}", "")
    for char, written in _WRITTEN.items():
        text = _replace(text, char, written)
    text = F.regexp_replace(text, r"(?<=[^\n])\z", "\n")
    # Each record ends in a separator now; the last one would only add an empty record.
    ended = F.regexp_replace(_separate(text), _RECORD + r"\z", "")
    return F.when(F.coalesce(content, F.lit("")).isin("", BYTE_ORDER_MARK), F.array().cast("array<string>")).otherwise(F.split(ended, _RECORD))


def fields(record: Column) -> Column:
    """The fields of one of the ``records``."""

    def plain(field: Column) -> Column:
        for char, written in reversed(_WRITTEN.items()):
            field = _replace(field, written, char)
        return field

    split = F.split(record, _FIELD)
    return F.when(F.contains(record, F.lit(_ESCAPE)), F.transform(split, plain)).otherwise(split)


def field_count(record: Column) -> Column:
    return F.length(record) - F.length(_replace(record, _FIELD, "")) + 1
