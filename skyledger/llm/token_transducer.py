"""Count BPE tokens with finite-state machines instead of building the tokens.

Two deterministic transducers run one after the other:

* The *splitter* reads characters and emits a mark wherever a new piece (a word,
  number, run of punctuation or white space) begins.  It has a handful of states,
  so a chunk of text is a map from entry state to exit state.  All chunks of a
  slice are mapped together, the maps are composed by a parallel prefix scan,
  and with its true entry state each chunk then emits its marks.
* The *piece transducer* walks a piece's bytes; its state is the hash of the bytes
  read, and the transition that ends the piece emits that piece's number of
  tokens.  These transitions are compiled from the merge ranks when a piece is
  first met.

A null text is empty and has 0 tokens.  Special tokens written in a text count as
one token each, as the tokenizer treats them by default.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.merge_ranks import merge_ranks, read_tokenizer
from skyledger.llm.text_arrays import SpanHashes, sums_by_text, text_slices

CHUNK = 256
#: Compiled pieces that a Python worker keeps at most; beyond that it starts anew.
KEPT_PIECES = 2_000_000

# What a character means to the splitter.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_BLANK, LAST_SPACE = range(8)
# SHORT and LONG are apostrophes that begin 's 't 'm 'd or 're 've 'll; LAST_* is white space right before a piece.
KINDS = 8

# What the splitter remembers: it is inside a run, behind a blank that joins the next run, inside a contraction, or free.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, JOINING, ONE_MORE, TWO_MORE, FREE = range(8)
STATES = 8


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """``(next state, begins a piece)`` for every state and kind; kinds from ``KINDS`` on begin a text."""
    following, begins = np.zeros((STATES, 2 * KINDS), np.uint8), np.ones((STATES, 2 * KINDS), bool)
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE,
           SPACE: IN_SPACE, LAST_BLANK: JOINING, LAST_SPACE: FREE}
    for kind, state in run.items():
        following[:, [kind, kind + KINDS]] = state
    for state, kinds in {IN_LETTERS: [LETTER], IN_NUMBERS: [NUMBER], IN_OTHERS: [OTHER, SHORT, LONG], IN_SPACE: [SPACE],
                         JOINING: [LETTER, NUMBER, OTHER, SHORT, LONG]}.items():
        begins[state, kinds] = False
    for state in (IN_OTHERS, JOINING):  # an apostrophe inside a run is punctuation
        following[state, [SHORT, LONG]] = IN_OTHERS
    begins[[ONE_MORE, TWO_MORE], LETTER] = False
    following[ONE_MORE, LETTER], following[TWO_MORE, LETTER] = FREE, ONE_MORE
    return following, begins


def run_machine(following: np.ndarray, emits: np.ndarray, kinds: np.ndarray, state: int) -> np.ndarray:
    """What a machine emits for each of ``kinds``, by chunk maps and a parallel prefix scan."""
    chunks = -(-len(kinds) // CHUNK)
    padded = np.zeros(chunks * CHUNK, kinds.dtype)
    padded[:len(kinds)] = kinds
    steps = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
    width = following.shape[1]
    flat, out = following.ravel(), emits.ravel()
    maps = np.tile(np.arange(len(following), dtype=np.uint8), (chunks, 1))
    for kind in steps:
        maps = flat[maps.astype(np.intp) * width + kind[:, None]]
    reach = 1
    while reach < chunks:  # maps[i] covers chunks i - reach + 1 .. i, and then twice as many
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)
        reach *= 2
    states = np.concatenate([[state], maps[:-1, state]]).astype(np.intp)
    emitted = np.empty((CHUNK, chunks), out.dtype)
    for i, kind in enumerate(steps):
        at = states * width + kind
        emitted[i] = out[at]
        states = flat[at].astype(np.intp)
    return emitted.T.ravel()[:len(kinds)]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for m in regex.finditer(pattern, every):
            skip = 0x800 if m.start() >= 0xD800 else 0
            kinds[m.start() + skip:m.end() + (0x800 if m.end() > 0xD800 else 0)] = kind
    return kinds


def _kinds_in_context(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Kinds of the characters of several texts; ``first`` marks where a text begins."""
    plain = character_kinds()[points]
    kinds = plain.copy()
    space = plain == SPACE
    follows = np.zeros(len(points), bool)  # a character that is not white space comes next in the same text
    follows[:-1] = ~space[1:] & ~first[1:]
    kinds[space & follows] = LAST_SPACE
    kinds[(points == 0x20) & follows] = LAST_BLANK
    mark = np.flatnonzero(points == 0x27)
    ahead, ends = np.append(points, [0, 0]), np.append(first, [True, True])
    one, two = ahead[mark + 1], ahead[mark + 2]
    here = ~ends[mark + 1]
    kinds[mark[here & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = (two == ord("e")) & np.isin(one, [ord("r"), ord("v")]) | (one == ord("l")) & (two == ord("l"))
    kinds[mark[here & ~ends[mark + 2] & pair]] = LONG
    return kinds + KINDS * first


class TokenCounter:
    """Both transducers for one byte-level tokenizer file."""

    def __init__(self, spec: bytes):
        self.ranks = merge_ranks(spec)
        self.special = regex.compile("|".join(regex.escape(s) for s in sorted(self.ranks.special, key=len, reverse=True)).encode())
        self.splitter = splitter()
        self._pieces, self._emits = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _emitted(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens that the end of each piece emits; transitions not met before are compiled."""
        pieces, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self._pieces, pieces)
        known = np.zeros(len(pieces), bool)
        inside = place < len(self._pieces)
        known[inside] = self._pieces[place[inside]] == pieces[inside]
        emits = np.zeros(len(pieces), np.int64)
        emits[known] = self._emits[place[known]]
        new = np.flatnonzero(~known)
        if len(new):
            emits[new] = self.ranks.encode(data, start[at[new]], end[at[new]])[1]
            if len(self._pieces) + len(new) > KEPT_PIECES:
                self._pieces, self._emits = pieces, emits
            else:
                self._pieces = np.insert(self._pieces, place[new], pieces[new])
                self._emits = np.insert(self._emits, place[new], emits[new])
        return emits[inverse]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text of a slice."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        raw = data.tobytes()
        special = [m.span() for m in self.special.finditer(raw)] if b"<|" in raw else []
        # One never spans two texts: such a match is looked for again inside its texts.
        special = [s for s in special if np.searchsorted(offsets, s[0], "right") == np.searchsorted(offsets, s[1], "left")]
        cuts = np.union1d(offsets, np.array(special, np.int64).ravel())
        first_byte = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        first = np.zeros(len(points) + 1, bool)
        first[np.searchsorted(first_byte, cuts)] = True
        begins = run_machine(*self.splitter, _kinds_in_context(points, first[:-1]), FREE)
        start = first_byte[begins]
        end = np.append(start[1:], len(data))
        emits = self._emitted(SpanHashes(data).of(start, end), data, start, end)
        for a, b in special:
            inside = slice(*np.searchsorted(start, [a, b]))
            emits[inside] = 0
            emits[inside.start] = 1
        return sums_by_text(emits, np.searchsorted(start, offsets))


@lru_cache(maxsize=4)
def _counter(spec: bytes) -> TokenCounter:
    return TokenCounter(spec)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``."""
    spec = read_tokenizer(tokenizer)

    def tokens(texts: pa.Array) -> pa.Array:
        parts = [_counter(spec).count(data, offsets) for _, _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                            F.arrow_udf(tokens, "bigint")("text").alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
