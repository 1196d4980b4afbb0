"""Exact Jaccard similarity join of documents on word shingles, and the groups that its links form.

Each document is a set of shingle keys in one global order, the more frequent the later.
Two sets at the wanted similarity share a key among the first few of each (their
prefixes), so only documents that meet in an index list of prefix keys can link.

Relations between sets keep the work near the size of the index:

* Equal sets are one entry, whatever the number of copies.
* Lists with equal members are one list, so documents that share a passage meet once, not once a shingle.
* Members are first compared with leaders only: with one in each list, then, where a list
  still has several groups, with about as many as the square root of its members.  Members
  linked to a leader are known to be connected and are never compared, so a large group
  of near copies costs few pairs.
* Lists whose members have one leader are skipped as blocks.  In the others each pair from
  different groups is looked at, unless sizes or positions in the list already rule it out.
* A set carries the parity of its keys in ``MARKS`` cells.  Two sets differ in at least as
  many keys as cells, so most pairs end where they meet, before they become rows.
* Only pairs that their marks leave open have their whole sets compared.

No list is cut short, so no link between different groups is lost.

Rows are told apart by a key that is stored with their sets, as a ``doc_id`` can be null or repeat.
Texts are found again by their digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import LOWER, SpanHashes, mix, owners, text_slices, word_spans
from skyledger.plans.storage import materialize

SHINGLE = 5
#: Shingles counted this often are frequent.  An input partition reports those that it has more than once.
FREQUENT = 8
#: At most this many frequent shingles are sent to the tasks, the most frequent first.  They only order the keys.
FREQUENT_SENT = 500_000
#: Keys keep this many bits below the logarithm of their frequency.
KEY_BITS = 57
#: Cells of a set's parity marks, 64 to a number; lists carry them folded to fewer.
MARKS, FOLDED = 4096, 1024
#: Wanted rows are told from most others by a table of so many bits, whatever their number.
SLOTS = 1 << 20


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys (63 bits) of each text of a slice, sorted by text and key, and where each text's begin.

    A text with fewer words is one shingle of all its words; one without words has none.
    """
    data = LOWER[data]
    start, end, first = word_spans(data, offsets)
    hashes = SpanHashes(data).of(start, end)
    count = np.diff(first)
    text = owners(first)
    place = np.arange(len(hashes)) - first[text]
    begin = np.flatnonzero((place + words <= count[text]) | (place == 0))
    size = np.minimum(words, count[text[begin]])
    key = size.astype(np.uint64)
    for k in range(words):
        inside = size > k
        key[inside] = mix(key[inside] * np.uint64(31) + hashes[begin[inside] + k])
    key = (key >> np.uint64(1)).astype(np.int64)
    order = np.lexsort((key, text[begin]))
    key, text = key[order], text[begin][order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    key, text = key[fresh], text[fresh]
    return key, np.searchsorted(text, np.arange(len(offsets)))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []

    def merge() -> None:
        nonlocal known, counts
        keys, n = np.unique(np.concatenate([*waiting, known[:0]]), return_counts=True)
        keys, n = keys[n > 1], n[n > 1]
        known, at = np.unique(np.concatenate([known, keys]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, n]), len(known)).astype(np.int64)
        waiting.clear()

    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            waiting.append(shingles(data, offsets)[0])
            if sum(map(len, waiting)) > 1_500_000:
                merge()
    merge()
    yield pa.record_batch([pa.array(known), pa.array(counts)], ["key", "n"])


def _frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of frequent shingles, and the logarithm of how often each was counted."""
    counted = (documents.select("text").mapInArrow(_repeated, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
               .filter(F.col("n") >= FREQUENT).select("key", F.floor(F.log2("n")).cast("tinyint").alias("level")))
    counted = materialize(counted, "frequent-shingles")
    lowest, sent = 64, 0
    for level, n in sorted(counted.groupBy("level").count().collect(), reverse=True):
        sent += n
        if sent > FREQUENT_SENT:
            break
        lowest = level
    found = counted.filter(F.col("level") >= lowest).toPandas().sort_values("key")
    return found["key"].to_numpy(np.int64), found["level"].to_numpy(np.int64)


def _prefix_size(n: Column | np.ndarray, percent: int):
    """How many of its first keys a set of ``n`` needs so that it meets every set at ``percent`` similarity."""
    return n - -(-n * percent // 100) + (n > 0)


def _set_numbers(key: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each text's set of keys, equal for equal sets."""
    total = np.zeros(len(key) + 1, np.uint64)
    np.cumsum(mix(key.astype(np.uint64)), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + mix(np.diff(first).astype(np.uint64))).view(np.int64)


def document_sets(documents: DataFrame, percent: int) -> DataFrame:
    """The set of each row's text: its ``n_shingles``, ``set`` (equal for equal sets), ``marks`` and ``prefix``, its first keys in order.

    ``_row`` and ``doc_id`` are kept, and ``text_key`` is the text's digest.
    """
    frequent, levels = _frequent_shingles(documents)

    def sets(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[], [], [], [], []]
        for _, _, data, offsets in text_slices(texts):
            key, first = shingles(data, offsets)
            n = np.diff(first)
            ordered = key >> (63 - KEY_BITS)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, key), len(frequent) - 1)
                ordered |= np.where(frequent[at] == key, levels[at], 0) << KEY_BITS
            text = owners(first)
            cells = np.zeros(len(n) * MARKS, np.uint8)
            np.add.at(cells, text * MARKS + key % MARKS, np.uint8(1))
            marks = np.packbits(cells & 1).view(np.int64)
            ordered = ordered[np.lexsort((ordered, text))]
            kept = np.arange(len(key)) - first[text] < _prefix_size(n, percent)[text]
            for column, values in zip(columns, (n, _set_numbers(key, first), marks, ordered[kept], _prefix_size(n, percent))):
                column.append(values)
        n, digest, marks, prefix, size = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns]
        offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
        cells = pa.array(np.arange(len(n) + 1, dtype=np.int32) * (MARKS // 64))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(digest), pa.ListArray.from_arrays(cells, pa.array(marks)),
                                           pa.ListArray.from_arrays(offsets, pa.array(prefix))], ["n_shingles", "set", "marks", "prefix"])

    kind = "struct<n_shingles: bigint, set: bigint, marks: array<bigint>, prefix: array<bigint>>"
    return (documents.select("_row", "doc_id", F.md5("text").alias("text_key"), F.arrow_udf(sets, kind)("text").alias("s"))
            .select("_row", "doc_id", "text_key", "s.*"))


def _folded_marks() -> Column:
    """Parity marks in ``FOLDED`` cells, each the parity of several."""
    n = FOLDED // 64
    return F.array(*(reduce(Column.bitwiseXOR, (F.col("marks")[i] for i in range(first, MARKS // 64, n))) for first in range(n)))


def _near_marks(x: str, y: str, cells: int, percent: int) -> Column:
    """Whether the sets of rows ``x`` and ``y`` can reach the similarity, given their sizes and marks."""
    apart = sum(F.bit_count(F.col(f"{x}.marks")[i].bitwiseXOR(F.col(f"{y}.marks")[i])) for i in range(cells // 64))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles"))


def _near_places(percent: int) -> Column:
    """Whether the sets of rows ``x`` and ``y`` can reach the similarity, given where the first key of a shared list is in each.

    They have in common at most what lies before it in one and behind it in one.
    """
    behind = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    return (100 + percent) * (behind + F.least("x.place", "y.place")) >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))


def _among(column: str, wanted: DataFrame) -> Column:
    """True for every value that ``wanted`` has in ``column`` and for few others, so that fewer rows reach a join."""
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS))
    taken = np.zeros(SLOTS, bool)
    taken[wanted.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    packed = np.packbits(taken)
    return F.arrow_udf(lambda slots: pa.array(np.unpackbits(packed).astype(bool)[slots.to_numpy()]), "boolean")(slot)


def _whole_sets(texts: pa.Array) -> pa.Array:
    """The sorted shingle keys of each text."""
    parts = [shingles(data, offsets) for _, _, data, offsets in text_slices(texts)]
    size, keys = (np.concatenate([np.zeros(0, np.int64), *column]) for column in (
        [np.diff(first) for _, first in parts], [key for key, _ in parts]))
    offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(keys))


def _linked(percent: int) -> Column:
    """Whether the whole sets ``keys_a`` and ``keys_b`` reach the similarity."""
    both = F.size(F.array_intersect("keys_a", "keys_b"))
    return (both > 0) & (100 * both >= percent * (F.size("keys_a") + F.size("keys_b") - both))


def _verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Those ``(a, b)`` of set numbers whose documents link."""
    ends = lambda found: found.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    near = (pairs.join(sets.alias("x"), F.col("a") == F.col("x.set")).join(sets.alias("y"), F.col("b") == F.col("y.set"))
            .filter(_near_marks("x", "y", MARKS, percent))
            .select("a", "b"))
    near = materialize(near, "near-pairs")
    owner = materialize(sets.join(ends(near), "set", "left_semi").select("set", "text_key"), "near-owners")
    # Copies of a text are put together before they are sent.
    texts = (documents.select(F.md5("text").alias("text_key"), "text").filter(_among("text_key", owner))
             .groupBy("text_key").agg(F.first("text").alias("text")))
    whole = materialize(texts.join(owner, "text_key").select("set", F.arrow_udf(_whole_sets, "array<bigint>")("text").alias("keys")), "near-sets")
    return (near.join(whole.select(F.col("set").alias("a"), F.col("keys").alias("keys_a")), "a")
            .join(whole.select(F.col("set").alias("b"), F.col("keys").alias("keys_b")), "b")
            .filter(_linked(percent)).select("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``): the smallest node that it can reach.

    Each round takes the smallest label among neighbours and then that label's own
    label, so the number of rounds grows with the logarithm of the longest path.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        seen = (edges.join(labels, edges["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
                .union(labels.select("node", "component")).groupBy("node").agg(F.min("component").alias("component")))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = seen.join(further, "component", "left").select("node", F.least("component", "further").alias("component"))
        step = materialize(step, "labels")
        old = labels.select("node", F.col("component").alias("old"))
        settled = step.join(old, "node").filter("component <> old").isEmpty()
        labels = step
        if settled:
            return labels


def _open_entries(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Entries with the ``group`` that ``links`` put their set in and the ``size`` of their list, of lists where more than one group meets."""
    group = components(links).select(F.col("node").alias("set"), F.col("component").alias("group"))
    grouped = entries.join(group, "set", "left").withColumn("group", F.coalesce("group", "set"))
    mixed = (grouped.groupBy("key").agg(F.min("group").alias("_a"), F.max("group").alias("_b"), F.count(F.lit(1)).alias("size"))
             .filter("_a <> _b").select("key", "size"))
    return grouped.join(mixed, "key")


def _leads() -> Column:
    """Whether an entry's set is a leader of its list, as about the square root of ``size`` members are.

    A leader of one list also leads the smaller lists that it is in.
    """
    return F.pmod(F.xxhash64("set"), F.lit(1 << 20)) * F.sqrt("size") < (1 << 20)


def _meeting(one: DataFrame, other: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets from different groups that share a list and can reach the similarity."""
    once = F.col("x.set") < F.col("y.set") if one is other else F.lit(True)
    return (one.alias("x").join(other.alias("y"), (F.col("x.key") == F.col("y.key")) & once & (F.col("x.group") != F.col("y.group"))
                                & _near_places(percent) & _near_marks("x", "y", FOLDED, percent))
            .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach.

    Texts link if their sets of five-word shingles (A-Z lower-cased) have a Jaccard
    similarity of at least ``percent``.  Null texts and texts without words link with
    nothing.  A null ``doc_id`` is no group's smallest; alone, its group is null.
    """
    rows = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    return _grouped(rows, percent).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest ``doc_id``, null last, and of its repetitions any one."""
    rows = materialize(documents.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    kept = _grouped(rows, percent).filter("_row = first._row").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*documents.columns)


def _grouped(documents: DataFrame, percent: int) -> DataFrame:
    """Per row of ``documents`` with a key ``_row``: ``_row``, ``doc_id``, ``n_shingles`` and ``first``, which names the first row of its group."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    rows = materialize(document_sets(documents, percent), "document-sets")
    # One row stands for all copies of a set.  Rows whose set has no copies stay where they are.
    filled = rows.filter("n_shingles > 0")
    first = filled.groupBy("set").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).select("set", "first._row", "copies")
    first = materialize(first, "first-rows")
    copied = _among("set", first.filter("copies > 1"))
    distinct = materialize(filled.filter(~copied).unionByName(filled.filter(copied).join(first.select("_row"), "_row", "left_semi")),
                           "distinct-sets")
    sets = distinct.drop("prefix")
    verified = lambda pairs: _verified(pairs, sets, documents, percent)

    # Most keys are in one set only, so entries are sent once, with nothing counted ahead.
    members = Window.partitionBy("key")
    shared = (distinct.select("set", "n_shingles", F.posexplode("prefix").alias("place", "key"))
              .withColumns({"_first": F.min("set").over(members), "_last": F.max("set").over(members), "list": F.bit_xor("set").over(members)})
              .filter("_first <> _last"))
    # All sets have their keys in one order, so the first key of equal lists is the same one in each member.
    entries = materialize(shared.groupBy(F.col("list").alias("key"), "set", "n_shingles").agg(F.min("place").alias("place")), "shared-entries")

    # The more is known to be connected, the fewer pairs are left: members meet their leaders first.
    head = entries.groupBy("key").agg(F.min(F.struct(F.xxhash64("set").alias("order"), "set", "n_shingles", "place")).alias("y"))
    pairs = (entries.alias("x").join(head, "key").filter((F.col("x.set") != F.col("y.set")) & _near_places(percent))
             .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct())
    led = materialize(verified(pairs), "leader-links")
    open_ = _open_entries(entries, led).join(sets.select("set", _folded_marks().alias("marks")), "set")
    open_ = materialize(open_, "open-entries")
    led = led.union(materialize(verified(_meeting(open_.filter(_leads()), open_, percent)), "leader-links"))
    # Groups only grow, so lists of one group stay out.
    open_ = materialize(_open_entries(open_.drop("group", "size"), led), "open-entries")
    # Leaders have met all members.
    left = open_.filter(~_leads())
    links = led.union(verified(_meeting(left, left, percent)))

    name = lambda c: sets.select(F.col("set").alias(c), place.alias(f"row_{c}"))
    found = components(links.join(name("a"), "a").join(name("b"), "b").select(F.col("row_a").alias("a"), F.col("row_b").alias("b")))
    found = found.select(F.col("node._row").alias("_node"), "component")
    joined = sets.join(found, F.col("_row") == F.col("_node"), "left").select(F.col("set").alias("_set"), F.coalesce("component", place).alias("first"))
    return (rows.join(joined, (F.col("set") == F.col("_set")) & (F.col("n_shingles") > 0), "left")
            .select("_row", "doc_id", "n_shingles", F.coalesce("first", place).alias("first")))
