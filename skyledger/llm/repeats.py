"""Find and remove every byte string of a given length that occurs more than once in a corpus.

Suffixes are ordered only as far as the wanted length, by radix passes from the most
significant part on.  A group of suffixes that are equal so far goes on to the next
pass; a suffix alone in its group is unique and leaves.  What is equal after the last
pass are exactly the repeated strings.

Not every suffix takes part on its own.  Each string is led by an anchor, its position
with the lowest hash among the first ``ANCHOR_REACH``.  Equal strings have the same
anchor, so neighbours that share one are sorted together:

1. by the bytes behind the anchor that all of these strings contain,
2. by all bytes that any of them contains: groups equal here are repeated as a whole.

Where groups are equal after pass 1 but not after pass 2, the neighbours are parted into
fewer at a time (``PARTS``) and sorted again, down to single strings.

Matches never cross documents.  A null text is empty.  Rows may repeat: a row that
occurs twice is repeated text like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import SpanHashes, text_slices
from skyledger.plans.storage import materialize

WIDTH = 400
PARTS = (8, 1)
_GRAM = 16
#: Places in texts are sent to every task up to this many; more are joined by a shuffle of the texts.
SENT_PLACES = 1_000_000


def _reach(width: int) -> int:
    """Anchors are looked for among this many first positions of a string."""
    return max(1, min(width // 2, width - _GRAM))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``values[i:i + width]`` for every full window."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings that share an ``anchor``: ``text``, ``first`` and ``last`` start, ``core`` and ``hull``.

    ``core`` is the hash of what pass 1 sorts by, ``hull`` of what pass 2 adds.
    Starts count from the beginning of the text.
    """
    reach, gram = _reach(width), min(_GRAM, width)
    none = np.zeros(0, np.int64)
    if len(data) < width:
        return dict.fromkeys(("text", "first", "last", "anchor", "core", "hull"), none)
    hashes = SpanHashes(data)
    place = np.arange(len(data) - gram + 1)
    bits = np.uint64(max(1, len(data).bit_length()))
    # The lowest hash wins, and the first position among equal ones.
    order = hashes.of(place, place + gram) >> bits << bits | place.astype(np.uint64)
    anchor = (_sliding_minimum(order, reach)[:len(data) - width + 1] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.searchsorted(offsets, start, "right") - 1
    inside = start + width <= offsets[text + 1]
    start, anchor, text = start[inside], anchor[inside], text[inside]
    if not len(start):
        return dict.fromkeys(("text", "first", "last", "anchor", "core", "hull"), none)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    first, last, anchor, text = start[new], start[np.append(new[1:], len(start)) - 1], anchor[new], text[new]
    core = hashes.of(anchor, anchor + width - reach + 1)
    hull = hashes.of(first, last + width) + (anchor - first).astype(np.uint64)
    return {"text": text, "first": first - offsets[text], "last": last - offsets[text], "anchor": anchor - offsets[text],
            "core": core.view(np.int64), "hull": hull.view(np.int64)}


def _runs(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for a, b, data, offsets in text_slices(batch.column(1)):
                found = anchored_runs(data, offsets, width)
                yield pa.record_batch([pa.array(rows[a:b][found["text"]])] +
                                      [pa.array(found[c].astype(t)) for c, t in _PLACES], ["row", *[c for c, _ in _PLACES]])

    return find


_PLACES = (("first", np.int32), ("last", np.int32), ("anchor", np.int32), ("core", np.int64), ("hull", np.int64))
_PIECE = "first: int, last: int, anchor: int, core: bigint, hull: bigint"


def _parts(width: int, size: int):
    """Runs cut into parts of ``size`` neighbours, counted from the anchor, with ``core`` and ``hull`` of their own."""

    def part(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out, ends = [], [0]
        for text, mine in zip(texts, runs):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            first, last, anchor = (mine.values.field(c).to_numpy().astype(np.int64) for c in ("first", "last", "anchor"))
            near, far = (anchor - last) // size, (anchor - first) // size
            run = np.repeat(np.arange(len(first)), far - near + 1)
            block = np.arange(len(run)) - np.repeat(np.cumsum(far - near + 1) - (far - near + 1), far - near + 1) + near[run]
            begin = np.maximum(first[run], anchor[run] - block * size - size + 1)
            end = np.minimum(last[run], anchor[run] - block * size)
            hashes, other = SpanHashes(data), SpanHashes(data, 1)
            core = hashes.of(anchor[run] - block * size, anchor[run] - block * size - size + 1 + width) + block.astype(np.uint64)
            hull = other.of(begin, end + width) + (anchor[run] - begin).astype(np.uint64)
            out.append([begin, end, anchor[run], core.view(np.int64), hull.view(np.int64)])
            ends.append(ends[-1] + len(run))
        columns = [pa.array(np.concatenate([o[i] for o in out] or [np.zeros(0)]).astype(t)) for i, (_, t) in enumerate(_PLACES)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, [c for c, _ in _PLACES]))

    return part


def _by_row(places: DataFrame, *columns: str) -> DataFrame:
    """All places of a text in one row; small enough ones are marked to be sent to every task."""
    grouped = places.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("places"))
    return F.broadcast(grouped) if places.count() <= SENT_PLACES else grouped


def repeated_ranges(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(row, first, last)`` for ``rows`` of ``(row, text)``: strings that start from first to last occur again."""
    kind = "row bigint, " + _PIECE.replace(":", "")
    runs = materialize(rows.mapInArrow(_runs(width), kind), "suffix-runs")

    def sort_in_groups(runs: DataFrame) -> DataFrame:
        groups = (runs.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("hull").alias("_low"), F.max("hull").alias("_high"))
                  .filter("n > 1").select("core", (F.col("_low") == F.col("_high")).alias("whole")))
        return materialize(runs.join(groups, "core"), "shared-runs")

    shared = sort_in_groups(runs)
    found = [shared.filter("whole")]
    # Of runs that are equal as a whole, one stands for all in what follows.
    parted = shared.filter("not whole").drop("whole")
    hulls = parted.groupBy("core", "hull").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first")).alias("one"))
    judged = materialize(parted.join(hulls, ["core", "hull"]).select(
        "row", "first", "last", "anchor", (F.col("n") > 1).alias("whole"),
        (F.col("one") == F.struct("row", "first")).alias("stands_for_all")), "parted-runs")
    found.append(judged.filter("whole"))
    left = judged.filter("stands_for_all")
    for size in PARTS:
        parts = materialize(rows.join(_by_row(left, "first", "last", "anchor"), "row")
                            .select("row", F.explode(F.arrow_udf(_parts(width, size), f"array<struct<{_PIECE}>>")("text", "places")).alias("p"))
                            .select("row", "p.*"), "run-parts")
        if size > 1:
            shared = sort_in_groups(parts)
            found.append(shared.filter("whole"))
            left = shared.filter("not whole")
        else:
            again = parts.groupBy("core", "hull").count().filter("count > 1").drop("count")
            found.append(parts.join(again, ["core", "hull"]))
    ranges = found[0].select("row", "first", "last")
    for more in found[1:]:
        ranges = ranges.union(more.select("row", "first", "last"))
    return ranges


def _merged(width: int):
    """Runs of removed bytes of each text, in order, from the starts of its repeated strings."""

    def merge(ranges: pa.Array) -> pa.Array:
        out, ends = [], [0]
        for mine in ranges:
            first, last = (mine.values.field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
            order = np.argsort(first)
            first, reach = first[order], np.maximum.accumulate(last[order] + width)
            new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))
            out.append((first[new], reach[np.append(new[1:], len(first)) - 1]))
            ends.append(ends[-1] + len(new))
        columns = [pa.array(np.concatenate([o[i] for o in out] or [np.zeros(0)]).astype(np.int32)) for i in range(2)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "end"]))

    return merge


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, mine in zip(texts, spans.to_pylist()):
        data, kept, at, removed = (text.as_py() or "").encode(), hashlib.sha256(), 0, 0
        for span in mine or []:
            kept.update(data[at:span["start"]])
            at = span["end"]
            removed += at - span["start"]
        kept.update(data[at:])
        rows.append((len(data), removed, len(mine or []), kept.hexdigest()))
    columns = list(zip(*rows)) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(row, start, end)``: the longest runs of bytes of each text that repeated strings cover."""
    ranges = repeated_ranges(rows, width).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    merged = F.arrow_udf(_merged(width), "array<struct<start: int, end: int>>")("ranges")
    return materialize(ranges.select("row", F.explode(merged).alias("s")).select("row", "s.*"), "repeated-spans")


def remove_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte that lies in a string of ``width`` bytes that starts anywhere else too is
    removed, in all its places; ``n_spans`` are the runs of removed bytes and the digest
    covers the bytes that stay.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = _by_row(repeated_spans(rows.select("row", "text"), width), "start", "end").withColumn("places", F.sort_array("places"))
    kind = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>"
    return (rows.join(spans, "row", "left").select("doc_id", F.arrow_udf(_cut, kind)("text", "places").alias("kept"))
            .select("doc_id", "kept.*"))
