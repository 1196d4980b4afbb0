"""URL filters by a cascade of Bloom filters.

A rule has a host and the start of a path, written together as in ``example.org/es/``.  It
fits URLs on its host and all subdomains whose path starts that way.  So a URL can only be
listed under one of a few keys: a suffix of its host with the start of its path.

``fit_cascade`` encodes which keys of a corpus are listed.  Level 1 is a Bloom filter of the
listed keys, level 2 one of those other keys of the corpus that pass level 1 by mistake,
level 3 one of the listed keys that pass level 2, and so on until nothing passes by
mistake.  For keys of that corpus, membership is exact: the first level that a key fails
tells.  The filters are a few bits for each rule, so URLs are judged where they lie,
without a join.

A null URL, or one without ``://``, has an empty host and path and fits no rule.  Repeated
rows are judged alike.  Repeated rules count once; rules that differ only in their verdict
are an error.  Everything here is built-in column functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: A filter may take so many 64-bit words (64 MB), enough for some 30 million rules.
MAX_WORDS = 1 << 23
#: Share of wrong passes on every level behind the first.
INNER_RATE = 0.5


@dataclass(frozen=True)
class Level:
    """A Bloom filter: its bits in 64-bit words, and how many places each key sets."""

    number: int
    hashes: int
    words: tuple[int, ...]

    def passes(self, key: Column) -> Column:
        # One text that the optimizer turns into an array once, not an expression for each word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), (p.bitwiseAND(F.lit(63))).cast("int")) == 1
                 for p in _places(key, self.number, self.hashes, len(self.words))]
        return reduce(Column.__and__, tests)


def _places(key: Column, number: int, hashes: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(number), F.lit(i)), F.lit(64 * words)) for i in range(hashes)]


def _fit_level(keys: DataFrame, number: int, count: int, rate: float) -> Level:
    """A filter of the column ``key`` of ``count`` rows that others pass at ``rate``."""
    words = math.ceil(count * -math.log(rate) / math.log(2) ** 2 / 64)
    if words > MAX_WORDS:
        raise ValueError(f"{count} keys need a filter of {words} words; at most {MAX_WORDS} are sent to tasks")
    hashes = max(1, round(-math.log2(rate)))
    places = keys.select(F.explode(F.array(*_places(F.col("key"), number, hashes, words))).alias("place"))
    found = (places.groupBy(F.shiftright("place", 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).collect())
    bits = [0] * words
    for r in found:
        bits[r["word"]] = r["bits"]
    return Level(number, hashes, tuple(bits))


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus is listed."""
        out = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            out = F.when(~level.passes(key), F.lit(level.number % 2 == 0)).otherwise(out)
        return out


def fit_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade that tells the keys of ``listed`` from all others in ``universe`` (both: column ``key``).

    The first level is sized so that about as many other keys pass it as there are listed ones.
    Only those are made distinct and compared with the list, so the universe is read but
    never shuffled.  Keys may repeat; null keys are ignored.
    """
    listed = listed.select("key").dropna().distinct()
    count = listed.count()
    if not count:
        return Cascade(())
    size = universe.agg(F.approx_count_distinct("key").alias("n")).first()["n"]
    rate = min(INNER_RATE, count / max(1, size))
    levels = [_fit_level(listed, 1, count, rate)]
    inside = listed
    outside = universe.select("key").dropna().filter(levels[0].passes(F.col("key"))).distinct().join(listed, "key", "left_anti")
    # Each level holds the keys of one side that pass the level before; the sides take turns.
    while count := outside.count():
        levels.append(_fit_level(outside, len(levels) + 1, count, INNER_RATE))
        inside, outside = outside, inside.filter(levels[-1].passes(F.col("key")))
    return Cascade(tuple(levels))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL: what follows the first ``://``, up to a query or fragment."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.substr(rest, F.length(host) + 1))


def _keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Every key under which a rule of at most ``labels`` host labels and one of the path ``lengths`` could fit."""
    parts = F.slice(F.reverse(F.split(host, r"\.")), 1, labels)
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.reverse(F.slice(parts, 1, n)), "."))
    starts = F.transform(F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path)),
                         lambda n: F.substr(path, F.lit(1), n))
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: F.concat(h, s))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``, allow or block.  The
    longest rule that fits a URL decides, of equally long ones that with the longer host.  URLs
    that no rule fits are on no list and allowed.  Columns of ``pages`` with these four names are replaced.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), "host", "path", "verdict").distinct()
    facts = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths"),
                      F.count(F.lit(1)).alias("rules"), F.count_distinct("key").alias("keys"),
                      F.count_if(~F.coalesce(F.col("path").startswith("/") & F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))).alias("bad")).first()
    if facts["bad"] or facts["rules"] != facts["keys"]:
        raise ValueError("a rule needs a host, a path that starts with / and one verdict, allow or block")
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    if not facts["rules"]:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    keys = _keys(F.col("host"), F.col("path"), facts["labels"], sorted(facts["lengths"]))
    listed = fit_cascade(rules, pages.select(F.explode(keys).alias("key")))
    # Of the listed keys, those that block.
    blocked = fit_cascade(rules.filter(F.col("verdict") == BLOCK), rules)
    fitting = F.transform(F.filter(keys, listed.contains),
                          lambda k: F.struct(F.length(k).alias("length"), F.instr(k, F.lit("/")).alias("host_end"), k.alias("key")))
    pages = pages.withColumn("rule", F.array_max(fitting)["key"])
    return pages.withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.contains(F.col("rule")), BLOCK).otherwise(ALLOW))
