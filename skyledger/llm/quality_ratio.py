"""Quality rules for documents: plain counts and a hashed n-gram likelihood ratio.

Tokens are runs of letters and digits or runs of punctuation.  Single tokens and
pairs of neighbours are hashed into ``BUCKETS`` buckets.  Two multinomials over the
buckets are estimated, one from a trusted target (labelled documents of good
quality that are not toxic) and one from the raw corpus (every document).  A
document's score is the mean log ratio of the two over its n-grams, so long and
short texts compare.  Documents whose score reaches the threshold stay.

A few words make a text toxic, which that mean hardly shows.  So a second score
counts only n-grams that are clearly more frequent in documents labelled toxic than in
trusted ones: ``toxicity`` is the sum of their log ratios over the number of n-grams.
Documents above its own threshold are rejected, however good they are otherwise.

Null texts are empty: no words, so they fail the plain rules.  Repeated rows are
judged alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import BLANK, LOWER, SpanHashes, mix, owners, runs, sums_by_text, text_slices, word_spans

BUCKETS = 1 << 16
#: Toxic words are rare, so they have finer buckets, where few of them meet frequent n-grams.
TOXIC_BUCKETS = 1 << 20
#: A bucket tells toxic from trusted documents if its shares in both differ by so many standard errors of each.
SURE = 2
#: Labelled documents that fit the target and the threshold: at most this many, those with the lowest hashes.
LABELLED_SAMPLE = 20_000
MIN_WORDS = 50

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LETTER = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """For each key, how often it occurs."""
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[at]


def text_facts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The plain counts of each text of a slice."""
    start, end, first = word_spans(data, offsets)
    hashes = SpanHashes(data)
    text = owners(first).astype(np.uint64)
    words = hashes.of(start, end)
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        same = np.flatnonzero(text[:-2] == text[2:])
        window = mix(words[same] * np.uint64(3) + mix(words[same + 1] * np.uint64(5) + mix(words[same + 2] + text[same])))
        again = same[_repeats(window) > 1]
        for k in range(3):
            repeated[again + k] = True
    line_start, line_end = runs(data != 0x0A, offsets)
    filled = np.concatenate([[0], np.cumsum(~BLANK[data])])
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    full = filled[line_end] > filled[line_start]
    lines = mix(hashes.of(line_start[full], line_end[full]) + line_text[full].astype(np.uint64))
    _, kept = np.unique(lines, return_index=True)
    duplicate = np.ones(len(lines), np.int64)
    duplicate[kept] = 0
    return {
        "n_words": np.diff(first),
        "word_chars": sums_by_text(~BLANK[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums_by_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text[full], duplicate, len(offsets) - 1).astype(np.int64),
        "n_repeat_words": sums_by_text(repeated, first),
    }


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every single token and token pair, and the text that each belongs to."""
    data = LOWER[data]
    hashes = SpanHashes(data)
    spans = [runs(_LETTER[data], offsets), runs(~_LETTER[data] & ~BLANK[data], offsets)]
    start, end = np.concatenate([s[0] for s in spans]), np.concatenate([s[1] for s in spans])
    order = np.argsort(start)
    tokens = hashes.of(start[order], end[order])
    text = np.searchsorted(offsets, start[order], "right") - 1
    pair = np.flatnonzero(text[:-1] == text[1:])
    pairs = mix(tokens[pair] * np.uint64(3) + tokens[pair + 1])
    return np.concatenate([tokens, pairs]), np.concatenate([text, text[pair]])


def in_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, given by its first bits; ``buckets`` is a power of two."""
    return (hashes >> np.uint64(65 - buckets.bit_length())).astype(np.int64)


def mean_ratios(data: np.ndarray, offsets: np.ndarray, *ratios: np.ndarray) -> list[np.ndarray]:
    """For each table of log ratios by bucket, the mean over the n-grams of each text; 0 without any."""
    hashes, text = ngrams(data, offsets)
    n = len(offsets) - 1
    count = np.maximum(1, np.bincount(text, minlength=n))
    return [np.bincount(text, ratio[in_buckets(hashes, len(ratio))], n) / count for ratio in ratios]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        trusted = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last, data, offsets in text_slices(batch.column(0)):
            hashes, text = ngrams(data, offsets)
            bucket = in_buckets(hashes, BUCKETS)
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[trusted[first:last][text]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.record_batch([pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many trusted documents have each fine bucket."""
    counts = np.zeros((2, TOXIC_BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last, data, offsets in text_slices(batch.column(0)):
            hashes, text = ngrams(data, offsets)
            text, bucket = np.divmod(np.unique(text * TOXIC_BUCKETS + in_buckets(hashes, TOXIC_BUCKETS)), TOXIC_BUCKETS)
            of_toxic = toxic[first:last][text]
            np.add.at(counts[0], bucket[of_toxic], 1)
            np.add.at(counts[1], bucket[~of_toxic], 1)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "toxic", "trusted"])


@dataclass(frozen=True)
class QualityModel:
    """Log ratios of each bucket, the lowest mean ratio that a kept document has, and its highest toxicity."""

    ratio: np.ndarray
    threshold: float
    toxic_ratio: np.ndarray
    toxic_threshold: float


def best_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The score that best parts good from bad documents, halfway between its neighbours; without either, none."""
    if not len(good) or not len(bad):
        return -np.inf
    cuts = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[cuts[0] - 1], (cuts[1:] + cuts[:-1]) / 2])
    kept = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    dropped = np.searchsorted(np.sort(bad), cuts) / len(bad)
    return float(cuts[np.argmax(kept + dropped)])


def toxic_ratios(texts: DataFrame) -> np.ndarray:
    """Log ratio of toxic to trusted documents by fine bucket, from ``text`` and ``toxic``; 0 where it is not clearly above 0."""
    ratio = np.zeros(TOXIC_BUCKETS, np.float32)
    n_toxic, n_trusted = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_trusted:
        return ratio
    # Rarer buckets have no share that is surely above 0.
    counts = (texts.select("text", "toxic").mapInArrow(_count_documents, "bucket bigint, toxic bigint, trusted bigint")
              .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("trusted").alias("trusted"))
              .filter(F.col("toxic") > SURE ** 2).toPandas())
    toxic, trusted = counts["toxic"].to_numpy(float), counts["trusted"].to_numpy(float)
    least, most = (toxic - SURE * np.sqrt(toxic)) / n_toxic, (trusted + 1 + SURE * np.sqrt(trusted)) / n_trusted
    ratio[counts["bucket"]] = np.maximum(0, np.log(least / most))
    return ratio


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> QualityModel:
    """Estimate the ratios from all ``documents`` and a bounded sample of ``labels`` (``doc_id``, ``quality``, ``toxic``).

    Half of the sample makes the target and the toxic ratios, the other half sets the thresholds.
    Without labelled documents there is no target and every document scores 0 and stays.
    """
    # At most `sample` small rows, so they can be sent to every task.
    known = F.broadcast(labels.filter("doc_id is not null and (quality is not null or toxic > 0)")
                        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
                        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
                        .select(F.col("doc_id").alias("_id"), F.coalesce(F.col("quality") > 0, F.lit(False)).alias("_good"),
                                (F.col("toxic") > 0).alias("_toxic"), (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("_fits")))
    texts = documents.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_id"), "left")
    counts = (texts.select("text", F.coalesce(F.col("_good") & ~F.col("_toxic") & F.col("_fits"), F.lit(False)).alias("trusted"))
              .mapInArrow(_count_buckets, "bucket bigint, raw bigint, target bigint")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    toxic_ratio = toxic_ratios(texts.filter("_fits and (_good or _toxic)").select("text", F.col("_toxic").alias("toxic")))
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    if not target.sum():
        return QualityModel(np.zeros(BUCKETS), -np.inf, toxic_ratio, np.inf)
    # One n-gram is spread over the target's buckets as the raw corpus has them, so unseen ones stay finite.
    raw = (raw + 1) / (raw.sum() + BUCKETS)
    weight = min(target.sum(), BUCKETS)
    ratio = np.log((target + weight * raw) / (target.sum() + weight)) - np.log(raw)
    # The thresholds are for what the plain rules let through, and come from documents that the ratios have not seen.
    scored = (judge(texts.filter("not _fits"), QualityModel(ratio, -np.inf, toxic_ratio, np.inf)).filter("not quality_facts.base_failed")
              .select("_good", "_toxic", F.col("quality_facts.ratio").alias("score"), "quality_facts.toxicity").toPandas())
    good, toxic = scored["_good"].to_numpy(bool), scored["_toxic"].to_numpy(bool)
    score, toxicity = scored["score"].to_numpy(float), scored["toxicity"].to_numpy(float)
    # Good toxic documents say nothing about the quality score: the toxicity score is there to reject them.
    return QualityModel(ratio, best_threshold(score[good & ~toxic], score[~good & ~toxic]),
                        toxic_ratio, -best_threshold(-toxicity[good & ~toxic], -toxicity[toxic]))


def judge(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a struct ``quality_facts``: the plain counts, ``ratio``, ``toxicity``, ``base_failed`` and ``kept``."""
    scores = ("ratio", "toxicity")

    def facts(texts: pa.Array) -> pa.Array:
        parts: dict[str, list] = {name: [] for name in (*FACTS, *scores)}
        for _, _, data, offsets in text_slices(texts):
            for name, values in text_facts(data, offsets).items():
                parts[name].append(values)
            for name, values in zip(scores, mean_ratios(data, offsets, model.ratio, model.toxic_ratio)):
                parts[name].append(values)
        found = {k: np.concatenate(v) if v else np.zeros(0, float if k in scores else np.int64) for k, v in parts.items()}
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
        found |= {"base_failed": failed, "kept": ~failed & (found["ratio"] >= model.threshold) & (found["toxicity"] <= model.toxic_threshold)}
        return pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found))

    fields = ", ".join(f"{n}: bigint" for n in FACTS)
    return documents.withColumn("quality_facts", F.arrow_udf(facts, f"struct<{fields}, ratio: double, toxicity: double, base_failed: boolean, kept: boolean>")("text"))
