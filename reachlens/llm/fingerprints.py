"""Word and byte fingerprints of whole Arrow text columns, computed in numpy.

Texts stay in the column's own UTF-8 buffer; words, rolling fingerprints and window
anchors are arrays over that buffer, so no Python loop runs per word or byte.
Fingerprints are 64 bits wide and wrap around on purpose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_POSITION_BITS = np.uint64(22)
# texts are worked on in stretches of at most this many words or bytes
STRETCH = 1 << 20


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text or binary column, and where each value starts (nulls are empty)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def stretches(offsets: np.ndarray, limit: int = STRETCH, overlap: int = 0) -> Iterator[tuple[int, int, int, int]]:
    """Cut texts into stretches of up to ``limit`` units: (first text, last text + 1, start, end).

    A longer text is alone in its stretches, which then share ``overlap`` units; with an
    overlap of None it stays whole."""
    text, count = 0, len(offsets) - 1
    while text < count:
        last = int(np.searchsorted(offsets, offsets[text] + limit, "right")) - 1
        if last > text:
            yield text, last, int(offsets[text]), int(offsets[last])
            text = last
            continue
        start, end = int(offsets[text]), int(offsets[text + 1])
        while overlap is not None and end - start > limit:
            yield text, text + 1, start, start + limit
            start += limit - overlap
        yield text, text + 1, start, end
        text += 1


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(33)
    return values


class RollingHash:
    """Polynomial fingerprints of any span of a sequence, from one running sum."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.letters = random.integers(1, 2**64, 256, np.uint64)
        self.base = int(random.integers(2**40, 2**64, dtype=np.uint64)) | 1
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self._powers):
            size = max(size, 2 * len(self._powers))

            def powers(base: int) -> np.ndarray:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)

            self._powers, self._inverses = powers(self.base), powers(pow(self.base, -1, 2**64))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Running sums of a sequence of bytes or 64-bit values, for ``spans``."""
        self._grow(len(values) + 1)
        if values.dtype == np.uint8:
            values = self.letters[values]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the spans [start, end)."""
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])

    def spans_at(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Fingerprints of spans from the differences of their running sums."""
        return mix(differences * self._inverses[starts])

    def powers(self, size: int) -> np.ndarray:
        """Factors of the first ``size`` units in the running sums."""
        self._grow(size)
        return self._powers[:size]

    def plain_grams(self, sums: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of every span of ``size`` units, in order, without spread low bits."""
        count = max(0, len(sums) - size)
        return (sums[size:] - sums[:count]) * self._inverses[:count]


WORDS = RollingHash(101)
SPANS = RollingHash(202)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each word."""
    return WORDS.spans(WORDS.sums(data), starts, ends)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Windows:
    """All windows of ``window`` units that lie inside one text of a stretch.

    A window's anchor is its ``gram``-unit span of least fingerprint, the leftmost on
    ties.  It depends on the window's content only, so equal windows have equal
    anchors wherever they stand, and no two windows around one anchor position are equal.
    """

    def __init__(self, units: np.ndarray, offsets: np.ndarray, window: int, gram: int):
        self.window = window
        self.sums = SPANS.sums(units)
        self.starts = offsets[:-1]
        lengths = np.diff(offsets)
        text = np.repeat(np.arange(len(lengths)), lengths)
        inside = text[window - 1 :] == text[: max(0, len(text) - window + 1)]
        self.at = np.flatnonzero(inside)
        self.text = text[self.at]
        grams = SPANS.plain_grams(self.sums, gram)
        low = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
        keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        self.place = (sliding_minimum(keyed, window - gram + 1)[self.at] & low).astype(np.int64)
        self.anchor = grams[self.place]

    def hashes(self, chosen: np.ndarray) -> np.ndarray:
        at = self.at[chosen]
        return SPANS.spans(self.sums, at, at + self.window)

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of windows around one anchor position: index of the first window,
        number of windows, and fingerprint of all the units they cover."""
        if not len(self.at):
            return self.at, self.at, self.anchor
        first = np.flatnonzero(np.diff(self.place, prepend=-1))
        count = np.diff(first, append=len(self.at))
        start = self.at[first]
        return first, count, SPANS.spans(self.sums, start, start + count - 1 + self.window)
