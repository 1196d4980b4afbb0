"""Score texts by context-tree weighting over bytes.

The tree's contexts are the last ``DEPTH`` bytes, the most recent first.  Each byte is
eight binary decisions, and every context of every length keeps counts for each decision.
A context's Krichevsky-Trofimov estimate is weighted against the mix of its longer
contexts by how well each explains the training texts, so all depths share in every
prediction.  The model is trained on some of the documents and then fixed; a text's
score is the log10 probability of its bytes and its end.

Neither the model nor the words of the corpus are ever sent to every task.  Documents
lie in chunks; a chunk asks only for the contexts and words that occur in it.  Its request
is one row per bucket of keys, with the sorted keys packed into a few bytes each, so a
shuffle moves far less than the texts have places.  The answer holds values alone, in the
order of the keys, which the chunk finds in its texts again.

A-Z is lower-cased.  A null text is empty: it has one token, its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import LOWER, SpanHashes, text_slices, word_spans
from skyledger.plans.storage import materialize

DEPTH = 6
#: Documents per chunk.
CHUNK_ROWS = 4_096
#: Contexts that share their two last bytes are in one bucket; words have as many buckets of their own, below 0.
BUCKETS = 251
#: So many chunks' requests meet in one task at most.
FAN = 32
#: Ends a text and stands before it; no UTF-8 text holds this byte.
END = 0xFF
_END_WORD = np.int64(-1)


def context_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: context (most recent byte highest) and byte in one number; and text starts."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    start = offsets[:-1] + np.arange(n) * (DEPTH + 1) + DEPTH
    padded = np.full(len(data) + n * (DEPTH + 1), END, np.uint8)
    text = np.repeat(np.arange(n), size)
    padded[np.arange(len(data)) + (text + 1) * DEPTH + text] = LOWER[data]
    place = np.repeat(start - np.concatenate([[0], np.cumsum(size + 1)[:-1]]), size + 1) + np.arange(len(data) + n)
    key = padded[place].astype(np.int64)
    for back in range(1, DEPTH + 1):
        key |= padded[place - back].astype(np.int64) << (8 * (DEPTH + 1 - back))
    return key, np.concatenate([[0], np.cumsum(size + 1)])


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A negative number for every word, and each text's first word."""
    data = LOWER[data]
    start, end, first = word_spans(data, offsets)
    return -2 - (SpanHashes(data).of(start, end) >> np.uint64(2)).astype(np.int64), first


def pack(values: np.ndarray) -> bytes:
    """Compress an array with its first bytes first, then all second bytes, and so on."""
    width = values.dtype.itemsize
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T).tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int, kind: type = np.int64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    data = pa.decompress(packed, size * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, size).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Pack sorted keys as the steps between them."""
    return pack(np.diff(keys, prepend=np.int64(0)))


def unpack_keys(packed: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(packed, size))


def _value_kind(bucket: int) -> type:
    """Words are answered with their counts, contexts with log probabilities."""
    return np.int64 if bucket < 0 else np.float32


def _sum_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)


def _by_bucket(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted keys into their buckets, words first, and each key's bucket in that order."""
    bucket = np.where(key < 0, -1 - (-key) % BUCKETS, (key >> (8 * (DEPTH - 1))) % BUCKETS)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - np.log(shift)


#: Logarithms of the gamma function at n + 1/2 and n + 1 for small n, which most counts are.
_HALVES, _WHOLES = _log_gamma(np.arange(4096) + 0.5), _log_gamma(np.arange(4096) + 1.0)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    total = zeros + ones
    small = np.where(total < len(_WHOLES), total, 0).astype(np.int64)
    out = _HALVES[np.minimum(zeros, small).astype(np.int64)] + _HALVES[np.minimum(ones, small).astype(np.int64)] - _WHOLES[small]
    large = np.flatnonzero(total >= len(_WHOLES))
    out[large] = _log_gamma(zeros[large] + 0.5) + _log_gamma(ones[large] + 0.5) - _log_gamma(total[large] + 1.0)
    return out - np.log(np.pi)


class Decisions:
    """The nodes of one depth for the decision on bit ``bit``: counts, where each key falls, and one key of each node.

    ``order`` sorts the keys by their last ``depth`` context bytes and then by their byte.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, bit: int, order: np.ndarray):
        byte = keys & 0xFF
        ids = (keys >> (8 * (DEPTH + 1 - depth)) << 8 | byte >> (8 - bit))[order]
        fresh = np.diff(ids, prepend=-1) != 0
        self.ids, self.first = ids[fresh], order[fresh]
        self.at = np.empty(len(keys), np.int64)
        self.at[order] = np.cumsum(fresh) - 1
        one = byte >> (7 - bit) & 1
        total = np.bincount(self.at, counts, len(self.ids))
        self.ones = np.bincount(self.at, counts * one, len(self.ids))
        self.zeros = total - self.ones
        self.chance = np.where(one, self.ones[self.at] + 0.5, self.zeros[self.at] + 0.5) / (total[self.at] + 1)


def weigh(keys: np.ndarray, counts: np.ndarray, lowest: int, above: dict | None = None) -> tuple[np.ndarray | None, list]:
    """Weigh the contexts of ``lowest`` to ``DEPTH`` bytes that ``keys`` hold.

    Returns each key's log10 probability (only with ``above``: what shorter contexts give
    each decision) and the log weighted probability of the nodes at the lowest depth.
    """
    chance, bottom = np.zeros(len(keys)), []
    depths = range(lowest, DEPTH + 1)
    orders = [np.argsort(keys >> (8 * (DEPTH + 1 - d)) << 8 | keys & 0xFF, kind="stable") for d in depths]
    for bit in range(8):
        levels = [Decisions(keys, counts, d, bit, order) for d, order in zip(depths, orders)]
        longer, stops = None, []
        for i in range(len(levels) - 1, -1, -1):
            own = _log_estimate(levels[i].zeros, levels[i].ones)
            if longer is None:
                weighted, stop = own, np.ones(len(own))
            else:
                below = np.bincount(levels[i].at[levels[i + 1].first], longer, len(own))
                weighted = np.logaddexp(own, below) - np.log(2)
                stop = np.exp(own - np.log(2) - weighted)
            longer = weighted
            stops.insert(0, stop)
        bottom.append((levels[0].ids, levels[0].zeros, levels[0].ones, longer))
        if above is not None:
            byte = keys & 0xFF
            mixed, left = above[bit](keys >> (8 * DEPTH), byte)
            for level, stop in zip(levels, stops):
                mixed = mixed + left * stop[level.at] * level.chance
                left = left * (1 - stop[level.at])
            chance += np.log10(mixed)
    return chance if above is not None else None, bottom


class ShortContexts:
    """What contexts of no byte and one byte give the decision on one bit, from the nodes of two bytes."""

    def __init__(self, bit: int, ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray):
        self.bit = bit
        size = 256 * 256
        one = (ids >> 16) * 256 + (ids & 0xFF)
        self.counts, self.stop = [], []
        for at, n in ((one, size), (None, 256)):
            if at is None:
                at = np.arange(size) & 0xFF
                zeros, ones, weighted = self.counts[0][0], self.counts[0][1], self._weighted
            z, o = np.bincount(at, zeros, n), np.bincount(at, ones, n)
            own, below = _log_estimate(z, o), np.bincount(at, weighted, n)
            self._weighted = np.logaddexp(own, below) - np.log(2)
            self.counts.append((z, o))
            self.stop.append(np.exp(own - np.log(2) - self._weighted))

    def __call__(self, recent: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix, one = byte >> (8 - self.bit), byte >> (7 - self.bit) & 1
        mixed, left = np.zeros(len(byte)), np.ones(len(byte))
        for at, (zeros, ones), stop in zip((prefix, recent * 256 + prefix), self.counts[::-1], self.stop[::-1]):
            chance = np.where(one, ones[at] + 0.5, zeros[at] + 0.5) / (zeros[at] + ones[at] + 1)
            mixed += left * stop[at] * chance
            left *= 1 - stop[at]
        return mixed, left


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed, numbered slices of each chunk's documents, so that texts take as little room in a shuffle as in their table."""
    chunk, number = None, 0
    for batch in batches:
        chunks = batch.column(0).to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], chunks[1:] != chunks[:-1], [True]])) if len(chunks) else []
        for a, b in zip(edges[:-1], edges[1:]):
            if chunks[a] != chunk:
                chunk, number = chunks[a], 0
            for x, y, _, _ in text_slices(batch.column("text").slice(a, b - a)):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(a + x, y - x))
                yield pa.record_batch([pa.array([chunk]), pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "slice", "documents"])
                number += 1


def _unpack_texts(column: pa.Array) -> Iterator[pa.Table]:
    for packed in column:
        yield pa.ipc.open_stream(packed.as_buffer()).read_all()


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct context and word keys of each chunk by bucket, with how often training texts have them.

    A chunk that is read in several pieces makes a request for each, named by its first slice.
    """
    chunk, start, following, keys, counts = None, 0, 0, [], []

    def request() -> pa.RecordBatch:
        key, n = _sum_counts(keys, counts)
        order, bucket = _by_bucket(key)
        edges = np.flatnonzero(np.diff(bucket, prepend=-BUCKETS - 1, append=BUCKETS))
        parts = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
        return pa.record_batch([pa.array(np.full(len(parts), chunk)), pa.array(np.full(len(parts), start)), pa.array(bucket[edges[:-1]]), pa.array([len(x) for x in parts], pa.int64()),
                                pa.array([pack_keys(key[x]) for x in parts], pa.binary()), pa.array([pack(n[x]) for x in parts], pa.binary())],
                               ["chunk", "start", "bucket", "size", "keys", "counts"])

    merged = 0
    for batch in batches:
        for at_chunk, number, texts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _unpack_texts(batch.column(2))):
            if (at_chunk, number) != (chunk, following):
                if keys:
                    yield request()
                chunk, start, keys, counts, merged = at_chunk, number, [], [], 0
            following = number + 1
            training = ~texts.column("held_out").to_numpy()
            for x, y, data, offsets in text_slices(texts.column("text")):
                learn = training[x:y]
                for found, first in (context_keys(data, offsets), word_keys(data, offsets)):
                    found, at = np.unique(found, return_inverse=True)
                    keys.append(found)
                    counts.append(np.bincount(at, np.repeat(learn, np.diff(first)), len(found)).astype(np.int64))
                keys.append(np.array([_END_WORD]))
                counts.append(np.array([learn.sum()]))
            if sum(map(len, keys)) > 1.5 * merged + 1_000_000:
                key, n = _sum_counts(keys, counts)
                keys, counts, merged = [key], [n], len(key)
    if keys:
        yield request()


def _add_up(part: pa.Table) -> pa.Table:
    """One row with the counts of a bucket's rows added up, and for how many tokens and different keys they stand."""
    rows = part.select(["size", "keys", "counts"]).to_pylist()
    key, n = _sum_counts([unpack_keys(r["keys"], r["size"]) for r in rows], [unpack(r["counts"], r["size"]) for r in rows])
    return pa.table({"bucket": part.column("bucket")[:1], "part": part.column("part")[:1], "size": [len(key)], "keys": [pack_keys(key)],
                     "counts": [pack(n)], "total": [int(n.sum())], "seen": [int((n > 0).sum())]})


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """For the requests of some chunks for one bucket, the values of their keys, in the order of the keys."""
    bucket, size, keys, values = (known.column(c)[0].as_py() for c in ("bucket", "size", "keys", "values"))
    keys, values = unpack_keys(keys, size), unpack(values, size, _value_kind(bucket))
    found = [pack(values[np.searchsorted(keys, unpack_keys(k.as_py(), n.as_py()))]) for k, n in zip(asked.column("keys"), asked.column("size"))]
    return asked.select(["chunk", "start", "bucket", "size"]).append_column("values", pa.array(found, pa.binary()))


def _distinct(keys: list[np.ndarray]) -> np.ndarray:
    """Distinct keys in order; sorting them is several times faster than NumPy's hashing where most keys differ."""
    keys = np.sort(np.concatenate(keys))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


def _distinct_keys(slices: pa.ChunkedArray) -> np.ndarray:
    """The context and word keys that these slices have asked for, in order."""
    known, fresh = np.array([_END_WORD]), []
    for texts in _unpack_texts(slices):
        for _, _, data, offsets in text_slices(texts.column("text")):
            fresh.append(_distinct([context_keys(data, offsets)[0], word_keys(data, offsets)[0]]))
            if sum(map(len, fresh)) > 0.5 * len(known) + 1_000_000:
                known, fresh = _distinct([known, *fresh]), []
    return _distinct([known, *fresh])


def _values_of(keys: np.ndarray, answers: list[dict]) -> np.ndarray:
    """The values of sorted keys, all of them words or all contexts, from the answers for their buckets."""
    order, _ = _by_bucket(keys)
    found = [unpack(r["values"], r["size"], _value_kind(r["bucket"])) for r in sorted(answers, key=lambda r: r["bucket"])]
    values = np.empty(len(keys), found[0].dtype if found else np.int64)
    values[order] = np.concatenate(found) if found else values
    return values


def _score_chunk(slices: pa.Table, answers: pa.Table, unseen: float) -> pa.Table:
    """Score a chunk's texts with the answers to its requests; ``unseen`` is the log10 probability of a word that training texts lack."""
    number, start = slices.column("slice").to_numpy(), answers.column("start").to_numpy()
    starts = np.unique(start)
    request = np.searchsorted(starts, number, "right") - 1
    return pa.concat_tables([_score_slices(slices.column("documents").filter(pa.array(request == i)), answers.filter(pa.array(start == first)).to_pylist(), unseen)
                             for i, first in enumerate(starts)])


def _score_slices(slices: pa.ChunkedArray, answers: list[dict], unseen: float) -> pa.Table:
    """Score the texts that made one request."""
    keys = _distinct_keys(slices)
    words, keys = np.split(keys, [np.searchsorted(keys, 0)])
    chance = _values_of(keys, [r for r in answers if r["bucket"] >= 0])
    count = _values_of(words, [r for r in answers if r["bucket"] < 0])
    value, end = np.log10(count + 1) + unseen, np.searchsorted(words, _END_WORD)
    scored = []
    for texts in _unpack_texts(slices):
        columns: list[list] = [[] for _ in range(4)]
        for _, _, data, offsets in text_slices(texts.column("text")):
            contexts, first = context_keys(data, offsets)
            contexts, at = np.unique(contexts, return_inverse=True)
            logs = chance[np.searchsorted(keys, contexts)][at]
            columns[3].append(np.add.reduceat(logs, first[:-1], dtype=np.float64))
            found, first = word_keys(data, offsets)
            at = np.searchsorted(words, found)
            total = np.concatenate([[0], np.cumsum(value[at])])
            seen = np.concatenate([[0], np.cumsum(count[at] > 0)])
            columns[0].append(np.diff(first) + 1)
            columns[1].append(seen[first[1:]] - seen[first[:-1]] + int(count[end] > 0))
            columns[2].append(total[first[1:]] - total[first[:-1]] + value[end])
        n, n_known, base, score = (np.concatenate(c) for c in columns)
        scored.append(pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": pa.array(n.astype(np.int64)),
            "n_known": pa.array(n_known.astype(np.int64)), "base_score": base, "score": score,
            "bits_per_byte": -score / np.log10(2) / np.maximum(1, texts.column("n_bytes").to_numpy() + 1)}))
    return pa.concat_tables(scored)


def score_documents(documents: DataFrame, held_out_fold: int = 2, folds: int = 7) -> DataFrame:
    """Train on all folds but one and score every document.

    A row's fold is ``crc32`` of its ``doc_id`` as text, modulo ``folds``; a null ``doc_id`` is an
    empty text.  Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability of the tokens by their counts plus one),
    ``score`` (log10 probability of the text under the context tree) and its code length in ``bits_per_byte``.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    texts = materialize(documents.select(
        F.floor(F.monotonically_increasing_id() / CHUNK_ROWS).cast("bigint").alias("chunk"), "doc_id", "text",
        (fold == held_out_fold).alias("held_out"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
        .mapInArrow(_pack_texts, "chunk bigint, slice bigint, documents binary"), "chunks")
    asked = materialize(texts.mapInArrow(_requests, "chunk bigint, start bigint, bucket bigint, size bigint, keys binary, counts binary"), "requests")
    groups = parts = max(1, -(-asked.select("chunk").distinct().count() // FAN))
    part = F.pmod(F.xxhash64("chunk"), F.lit(groups)).alias("part")
    counts = asked.select("bucket", part, "size", "keys", "counts")
    while True:
        counts = counts.groupBy("bucket", "part").applyInArrow(
            _add_up, "bucket bigint, part bigint, size bigint, keys binary, counts binary, total bigint, seen bigint")
        if parts == 1:
            break
        parts = -(-parts // FAN)
        counts = counts.withColumn("part", F.pmod("part", F.lit(parts)))
    counts = materialize(counts, "key-counts")
    total = counts.filter("bucket < 0").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n"), F.coalesce(F.sum("seen"), F.lit(0)).alias("distinct")).first()
    unseen = -float(np.log10(total["n"] + total["distinct"] + 1))

    # Each pair of last bytes is a subtree of its own; at most 256 * 256 of them report to the two levels above.
    # Buckets take few bytes but long work, so they are dealt out to a fixed number of tasks.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    contexts = counts.filter("bucket >= 0").select("bucket", "size", "keys", "counts").repartition(tasks, "bucket")

    def bucket_keys(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        size, keys, n = (part.column(c)[0].as_py() for c in ("size", "keys", "counts"))
        return unpack_keys(keys, size), unpack(n, size)

    def roots(part: pa.Table) -> pa.Table:
        nodes = weigh(*bucket_keys(part), 2)[1]
        return pa.table({"bit": np.repeat(np.arange(8), [len(x[0]) for x in nodes]),
                         **{name: np.concatenate([x[i] for x in nodes]) for i, name in enumerate(("id", "zeros", "ones", "weighted"))}})

    top = contexts.groupBy("bucket").applyInArrow(roots, "bit bigint, id bigint, zeros double, ones double, weighted double").toPandas()
    above = {bit: ShortContexts(bit, *(top.loc[top["bit"] == bit, c].to_numpy() for c in ("id", "zeros", "ones", "weighted"))) for bit in range(8)}

    def chances(part: pa.Table) -> pa.Table:
        value = weigh(*bucket_keys(part), 2, above)[0]
        return part.select(["bucket", "size", "keys"]).append_column("values", pa.array([pack(value.astype(np.float32))], pa.binary()))

    values = (contexts.groupBy("bucket").applyInArrow(chances, "bucket bigint, size bigint, keys binary, values binary")
              .union(counts.filter("bucket < 0").select("bucket", "size", "keys", F.col("counts").alias("values")))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>"))))
    answers = (asked.select("chunk", "start", "bucket", part, "size", "keys").groupBy("bucket", "part").cogroup(values.groupBy("bucket", "part"))
               .applyInArrow(_answer, "chunk bigint, start bigint, bucket bigint, size bigint, values binary"))
    kind = "doc_id {}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double".format(
        documents.schema["doc_id"].dataType.simpleString())
    scored = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda a, b: _score_chunk(a, b, unseen), kind)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total["n"]).cast("bigint").alias("train_tokens"),
                         "base_score", "score", "bits_per_byte")
