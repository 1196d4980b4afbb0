"""Byte-pair merging with a contiguous array of ranks per word.

A word starts as single bytes.  One row of an array holds its parts, a second
row the merge rank of every two neighbouring parts.  Each step finds the lowest
rank, deletes that boundary and looks up only the two ranks beside the merged
part, until no neighbours can merge.  All words of similar length take a step
together.  Words beyond ``ROW_BYTES`` use a queue of ranks instead, so that
their cost does not grow with the square of the length.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np

ROW_BYTES = 64
_NONE = np.int32(2**31 - 1)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeRanks:
    """The merges of a byte-level BPE tokenizer file (JSON, as bytes)."""

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        model, self.pre_tokenizer = spec["model"], spec["pre_tokenizer"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        letters = byte_alphabet()
        self._inner = np.array([vocab[c] for c in letters], np.int32)
        self._last = np.array([vocab[c + suffix] for c in letters], np.int32)
        self._size = max(self.tokens) + 1
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([vocab[a] * self._size + vocab[b] for a, b in pairs], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._first_ranks = self.rank(self._inner[:, None], self._inner[None, :])
        self._final_ranks = self.rank(self._inner[:, None], self._last[None, :])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each two parts, or the largest number where they never merge or one is missing (-1)."""
        key = left.astype(np.int64) * self._size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (right >= 0), self._ranks[at], _NONE)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words ``data[start:end]``: all ids in word order, and the number of each word."""
        size = end - start
        counts = np.zeros(len(start), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for width in (4, 8, 12, 16, 24, 32, ROW_BYTES):
            rows = np.flatnonzero((size > low) & (size <= width))
            low = width
            for part in np.array_split(rows, max(1, len(rows) * width >> 20)):
                if len(part):
                    done += self._merge_rows(data, start[part], size[part], part, width)
        for row in np.flatnonzero(size > ROW_BYTES):
            ids = self._merge_long(data[start[row]:end[row]])
            done.append((np.array([row]), np.array([ids], np.int32)))
        for rows, ids in done:
            counts[rows] = (ids >= 0).sum(1)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        flat = np.empty(offsets[-1], np.int32)
        for rows, ids in done:
            row, column = np.nonzero(ids >= 0)
            flat[offsets[rows[row]] + column] = ids[row, column]
        return flat, counts

    def _merge_rows(self, data, start, size, rows, width):
        column = np.arange(width)
        letters = data[np.minimum(start[:, None] + column, len(data) - 1)]
        last = column == size[:, None] - 1
        parts = np.where(last, self._last[letters], self._inner[letters])
        parts[column >= size[:, None]] = -1
        ranks = np.full((len(start), width), _NONE, np.int32)
        ranks[:, :-1] = np.where(last[:, 1:], self._final_ranks[letters[:, :-1], letters[:, 1:]],
                                 self._first_ranks[letters[:, :-1], letters[:, 1:]])
        ranks[column >= size[:, None] - 1] = _NONE
        done = []
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            live = best < _NONE
            if not live.all():
                done.append((rows[~live], parts[~live]))
                rows, parts, ranks, at, best = rows[live], parts[live], ranks[live], at[live], best[live]
                if not len(rows):
                    break
            row = np.arange(len(rows))
            parts[row, at] = self._merged[best]
            after = column[:-1] > at[:, None]
            parts[:, :-1] = np.where(after, parts[:, 1:], parts[:, :-1])
            parts[:, -1] = -1
            # The boundary `at` is gone: those behind it move up, and its place takes the next one.
            ranks[:, :-1] = np.where(after, ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            following = np.where(at + 1 < width, parts[row, np.minimum(at + 1, width - 1)], -1)
            ranks[row, at] = self.rank(parts[row, at], following)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.rank(parts[inner, at[inner] - 1], parts[inner, at[inner]])
        return done

    def _merge_long(self, letters: np.ndarray) -> list[int]:
        parts = [*self._inner[letters[:-1]].tolist(), int(self._last[letters[-1]])]
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.rank(np.array(parts[:-1], np.int32), np.array(parts[1:], np.int32)).tolist()
        queue = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r < _NONE]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self._merged[rank]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    r = int(self.rank(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if r < _NONE:
                        heapq.heappush(queue, (r, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=4)
def merge_ranks(spec: bytes) -> MergeRanks:
    """The parsed file, once per Python process."""
    return MergeRanks(spec)


def read_tokenizer(path: str) -> bytes:
    """The bytes of a tokenizer file (a few MB) on the machine that starts the job; tasks get them with their code."""
    with open(path, "rb") as f:
        return f.read()
