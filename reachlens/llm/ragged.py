"""Turning words into ids once per distinct word, for whole columns of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# bytes of words and ids remembered between batches; past it the memory starts anew
REMEMBERED = 24 << 20


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class WordIds:
    """Ids of words by the words' fingerprints, each distinct word encoded once."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], remembered: int = REMEMBERED):
        self._encode, self._remembered = encode, remembered
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self._starts, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        found = self._encode(words)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for word in found for i in word), np.int32, int(counts.sum()))
        at = np.searchsorted(self._keys, keys)
        self._rows = np.insert(self._rows, at, np.arange(len(keys)) + len(self._counts))
        self._keys = np.insert(self._keys, at, keys)
        self._starts = np.append(self._starts, np.cumsum(counts) - counts + len(self._ids))
        self._counts, self._ids = np.append(self._counts, counts), np.append(self._ids, ids)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in order, and the number of ids of each word."""
        if 32 * len(self._keys) + 4 * len(self._ids) > self._remembered:
            self._clear()
        keys, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        if not len(keys):
            return self._ids[:0], self._counts[:0]
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        if not known.all():
            text = data.tobytes()
            new = first[~known]
            self._learn(keys[~known], [text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
        rows = self._rows[np.searchsorted(self._keys, keys)][word]
        counts = self._counts[rows]
        return self._ids[spread(self._starts[rows], counts)], counts
