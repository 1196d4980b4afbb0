"""BPE encoding and decoding of whole texts for lower-casing tokenizers with word ends.

Texts are split at special tokens, normalised (NFC, lower case), cut into words
and merged by :mod:`skyledger.llm.merge_ranks`.  A null text is empty and has
no tokens.  Rows keep their order and number, whatever repeats in them.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.merge_ranks import MergeRanks, merge_ranks, read_tokenizer

#: Distinct words whose tokens a Python worker remembers at most; beyond that it starts anew.
REMEMBERED_WORDS = 100_000
_GROUP_CHARS = 1 << 18


#: Letters, numbers and white space among the first 256 characters, for texts that hold no others.
_LATIN = {r"\p{L}": "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe", r"\s": "\t-\r \x85\xa0"}


class _Words(dict):
    """Token ids by word; a new word gets an empty list that is filled for all new words together."""

    def __init__(self, special: dict[str, int]):
        super().__init__((s, [i]) for s, i in special.items())
        self.new: list[str] = []

    def __missing__(self, word: str) -> list[int]:
        self.new.append(word)
        self[word] = ids = []
        return ids


class WordCodec:
    def __init__(self, ranks: MergeRanks):
        self.ranks = ranks
        split = next(p["pattern"]["Regex"] for p in ranks.pre_tokenizer["pretokenizers"] if "pattern" in p)
        self._words = regex.compile(split)
        for name, letters in _LATIN.items():
            split = split.replace(name, letters)
        self._latin_words = re.compile(split.replace("[[", "[").replace("]]", "]"))
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(ranks.special, key=len, reverse=True))) + ")")
        self._known = _Words(ranks.special)

    def _pieces(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        pieces = []
        for part in self._special.split(text):
            if part in self.ranks.special:
                pieces.append(part)
            elif part:
                # Lower case is taken letter by letter, so a final sigma is like any other.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                try:
                    lower.encode("latin-1")
                    pieces += self._latin_words.findall(lower)
                except UnicodeEncodeError:
                    pieces += self._words.findall(lower)
        return pieces

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known = _Words(self.ranks.special)
        known = self._known
        found = [list(map(known.__getitem__, self._pieces(t))) for t in texts]
        if known.new:
            raw = [w.encode() for w in known.new]
            end = np.cumsum([len(r) for r in raw])
            ids, counts = self.ranks.encode(np.frombuffer(b"".join(raw), np.uint8), end - [len(r) for r in raw], end)
            ids, last = ids.tolist(), np.cumsum(counts).tolist()
            for word, a, b in zip(known.new, [0, *last], last):
                known[word] += ids[a:b]
            known.new = []
        return [list(chain.from_iterable(f)) for f in found]

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts, special ones included, with a blank between them."""
        return " ".join(map(self.ranks.tokens.__getitem__, ids))


def _in_groups(texts: pa.Array):
    """The texts as strings, in groups of about 250,000 characters."""
    group, size = [], 0
    for t in texts:
        group.append(t.as_py() or "")
        size += len(group[-1])
        if size >= _GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _encode_batch(codec: WordCodec, texts: pa.Array) -> pa.Array:
    """Token ids of all texts.  Each group's ids become one flat array before the next group is encoded."""
    done = [pa.array([], pa.list_(pa.int32()))]
    for group in _in_groups(texts):
        ids = codec.encode(group)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
        done.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
    return pa.concat_arrays(done)


@lru_cache(maxsize=4)
def _codec(spec: bytes) -> WordCodec:
    return WordCodec(merge_ranks(spec))


def encode_column(text: Column | str, tokenizer: str) -> Column:
    """``array<int>`` of token ids for a text column; ``tokenizer`` is the path of the tokenizer's JSON file."""
    spec = read_tokenizer(tokenizer)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode_batch(_codec(spec), texts)

    return encode(text)


def decode_column(ids: Column | str, tokenizer: str) -> Column:
    """The text of an ``array<int>`` of token ids; null ids give an empty text."""
    spec = read_tokenizer(tokenizer)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([_codec(spec).decode(r.as_py() or []) for r in rows], pa.string())

    return decode(ids)


def round_trip(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and give the number of tokens and digests of both.

    Columns: the key, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one
    blank) and ``decoded_sha256``.  The ids themselves stay in the task.
    """
    spec = read_tokenizer(tokenizer)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        codec, rows = _codec(spec), []
        names = {i: str(i) for i in codec.ranks.tokens}
        for group in _in_groups(texts):
            for ids in codec.encode(group):
                rows.append((len(ids), hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
        n, coded, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col(key), digests(F.col(text)).alias("found")).select(key, "found.*")
