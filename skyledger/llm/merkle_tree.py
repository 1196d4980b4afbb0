"""Document fingerprints that are Merkle trees over sections, paragraphs and pieces.

A text is cut into paragraphs at line feeds and each paragraph into pieces at
punctuation.  A paragraph's digest covers its pieces, a section (a run of
paragraphs that ends where a digest says so, so an insertion does not move later
sections) covers its paragraphs, and the root covers the sections.

A fingerprint is written as ``root:section/section``, with paragraphs joined by
``.`` and four characters for each piece.  Equal texts have equal fingerprints and
different texts different roots.  Two fingerprints alone tell how alike their texts
are and which branches differ.  A null text is empty.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PIECE = re.compile(r"[^.!?,;:]{1,64}[.!?,;:]*|[.!?,;:]+")
_SECTION_PARAGRAPHS = 8
_ROWS = 512


def fingerprint(text: str) -> str:
    """The Merkle tree of a text in its written form."""
    root, sections, section = blake2b(digest_size=16), [], []
    inner = blake2b(digest_size=16)
    for line in text.split("\n"):
        leaves = [blake2b(p.encode(), digest_size=12).digest() for p in _PIECE.findall(line)]
        paragraph = blake2b(b"".join(leaves), digest_size=16).digest()
        inner.update(paragraph)
        section.append(base64.b64encode(b"".join([x[:3] for x in leaves]), b"-_").decode())
        if paragraph[0] % _SECTION_PARAGRAPHS == 0:
            root.update(inner.digest())
            sections.append(".".join(section))
            section, inner = [], blake2b(digest_size=16)
    root.update(inner.digest())
    sections.append(".".join(section))
    return f"{root.hexdigest()}:{'/'.join(sections)}"


def _pieces(written: str) -> list[str]:
    codes = written.partition(":")[2].replace("/", "").replace(".", "")
    return [codes[i:i + 4] for i in range(0, len(codes), 4)]


def likeness(one: str, other: str) -> float:
    """Twice the shared pieces over all pieces of two fingerprints: 1 for equal texts, else below 1."""
    if one[:32] == other[:32]:
        return 1.0
    a, b = _pieces(one), _pieces(other)
    shared = sum((Counter(a) & Counter(b)).values())
    return min(2 * shared / max(1, len(a) + len(b)), 0.9999)


def differing_branches(one: str, other: str) -> list[tuple[int, int]]:
    """``(section, paragraph)`` of each paragraph of ``one`` that ``other`` lacks; equal sections are skipped whole."""
    if one[:32] == other[:32]:
        return []
    there = other.partition(":")[2].split("/")
    sections, paragraphs = set(there), {p for s in there for p in s.split(".")}
    return [(i, j) for i, s in enumerate(one.partition(":")[2].split("/")) if s not in sections
            for j, p in enumerate(s.split(".")) if p not in paragraphs]


def with_borrowed_end(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``following``, or all it has."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


_FIELDS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
           "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(), "n_edited_paragraphs": pa.int64()}
_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, n_edited_paragraphs bigint")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``(range, doc_id, text, borrowed)`` in order; each is compared with the one behind it in its range."""
    rows: list[tuple] = []
    held = None
    for batch in batches:
        for part, doc, text, borrowed in zip(*[batch.column(i) for i in range(4)]):
            part, text = part.as_py(), text.as_py() or ""
            own = fingerprint(text)
            if held and held[0] == part:
                _, held_id, held_text, held_print = held
                edited = with_borrowed_end(held_text, text)
                edited_print = fingerprint(edited)
                rows.append((held_id, len(held_text), sha256(edited.encode()).hexdigest(), held_print, edited_print,
                             likeness(held_print, edited_print), likeness(held_print, own),
                             len(differing_branches(edited_print, held_print))))
            held = None if borrowed.as_py() else (part, doc.as_py(), text, own)
            if len(rows) >= _ROWS:
                yield _batch(rows)
                rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _FIELDS.values())], list(_FIELDS))


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited copy, and compare both and the next document.

    The next document is the one with the next smaller ``doc_id``; after the smallest
    comes the largest.  The edited copy ends with the next document's start.  A null
    ``doc_id`` comes last; documents that share one are ordered by a hash of their text.

    Documents are dealt out in ranges of ``doc_id``, and each range also gets the first
    document of the range behind it, so no order over all documents is needed.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    shares = np.linspace(0, 1, 4 * partitions + 1)[1:-1].tolist()
    bounds = np.unique(np.array(rows.approxQuantile("doc_id", shares, 0.1 / len(shares)), np.float64))

    def ranges(ids: pa.Array) -> pa.Array:
        place = len(bounds) - np.searchsorted(bounds, ids.fill_null(0).to_numpy(), "left")
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), len(bounds) + 1, place), pa.int32())

    placed = rows.withColumn("range", F.arrow_udf(ranges, "int")("doc_id"))
    # One row per range: its first document goes to the range before it, and the very first one to the last range.
    firsts = placed.select("range", "doc_id").groupBy("range").agg(F.max("doc_id").alias("first"))
    everything = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(everything), F.max("range").over(Window.partitionBy()))
    heads = F.broadcast(firsts.select(F.col("first"), before.alias("before")))
    order = F.xxhash64("text")
    borrowed = (rows.join(heads, F.col("doc_id").eqNullSafe(F.col("first")))
                .groupBy("before").agg(F.max(F.struct(order.alias("order"), "doc_id", "text")).alias("x"))
                .select(F.col("before").alias("range"), "x.doc_id", "x.text", F.lit(True).alias("borrowed")))
    return (placed.select("range", "doc_id", "text", F.lit(False).alias("borrowed")).unionByName(borrowed)
            .repartition(partitions, "range")
            .sortWithinPartitions("range", "borrowed", F.col("doc_id").desc_nulls_last(), order.desc())
            .select("range", "doc_id", "text", "borrowed")
            .mapInArrow(_compare_neighbours, _SCHEMA))
