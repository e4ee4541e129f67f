"""Static range asymmetric numeral system over arrays of token ids, in numpy.

A segment of tokens shares one frequency table.  Its blocks are coded independently, each
in interleaved lanes that advance together, so blocks can be decoded in parallel and a
block is only as many numpy steps long as one lane.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 2048
BLOCK = 1 << 20
_SCALE = np.uint64(18)
_SLOTS = 1 << 18
_LIMIT = np.uint64(31 + 32 - 18)
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass(frozen=True)
class Segment:
    """Coded tokens.  ``checkpoints`` has a row per block: number of tokens, end of its
    bytes in ``payload`` and the checksum of its tokens."""

    symbols: np.ndarray
    shares: np.ndarray
    payload: bytes
    checkpoints: np.ndarray


def _shares(counts: np.ndarray) -> np.ndarray:
    """Frequencies scaled to sum to the number of slots, each at least 1."""
    shares = np.maximum(1, counts * (_SLOTS - len(counts)) // counts.sum())
    shares[np.argmax(shares)] += _SLOTS - shares.sum()
    return shares.astype(np.uint64)


def _encode_block(codes: np.ndarray, share: np.ndarray, start: np.ndarray) -> bytes:
    rows = np.zeros(-(-len(codes) // LANES) * LANES, np.int64)
    rows[: len(codes)] = codes
    state = np.full(LANES, _LOW, np.uint64)
    words = []
    for row in rows.reshape(-1, LANES)[::-1]:
        size = share[row]
        full = np.flatnonzero(state >= size << _LIMIT)
        words.append(state[full].astype(np.uint32))
        state[full] >>= _WORD
        whole = state // size
        state += (whole << _SCALE) - whole * size + start[row]
    return state.tobytes() + np.concatenate(words[::-1]).tobytes()


def _decode_block(data: bytes, count: int, share: np.ndarray, start: np.ndarray, code_of: np.ndarray) -> np.ndarray:
    state = np.frombuffer(data, np.uint64, LANES)
    words = np.frombuffer(data, np.uint32, offset=8 * LANES).astype(np.uint64)
    rows = np.empty((-(-count // LANES), LANES), np.int32)
    at = 0
    for row in rows:
        slot = state & np.uint64(_SLOTS - 1)
        row[:] = code = code_of[slot]
        state = share[code] * (state >> _SCALE) + slot - start[code]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | words[at : at + len(low)]
        at += len(low)
    return rows.reshape(-1)[:count]


def encode(tokens: np.ndarray) -> Segment:
    """Code at least one and at most 2**40 tokens of up to a hundred thousand different ids."""
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    share = _shares(counts[symbols])
    start = np.cumsum(share) - share
    code = np.zeros(len(counts), np.int64)
    code[symbols] = np.arange(len(symbols))
    parts, checkpoints, end = [], [], 0
    for at in range(0, len(tokens), BLOCK):
        block = tokens[at : at + BLOCK]
        parts.append(_encode_block(code[block], share, start))
        end += len(parts[-1])
        checkpoints.append((len(block), end, zlib.crc32(block.astype("<u4").tobytes())))
    return Segment(symbols.astype(np.uint32), share.astype(np.uint32), b"".join(parts), np.array(checkpoints, np.int64))


def decode(segment: Segment) -> np.ndarray:
    """The tokens of a segment; a damaged block is an error."""
    share = segment.shares.astype(np.uint64)
    start = np.cumsum(share) - share
    code_of = np.repeat(np.arange(len(share), dtype=np.int32), segment.shares)
    symbols, parts, begin = segment.symbols.astype("<u4"), [], 0
    for count, end, checksum in segment.checkpoints.tolist():
        part = symbols[_decode_block(segment.payload[begin:end], count, share, start, code_of)]
        if zlib.crc32(part.tobytes()) != checksum:
            raise ValueError("a block of coded tokens is damaged")
        parts.append(part)
        begin = end
    return np.concatenate(parts)
