"""SentencePiece encoding and decoding by the merges of a BPE model.

A word starts as its letters; the adjacent pair that forms the best-ranked piece is joined,
the leftmost of equals first, until no pair forms a piece.  Every distinct word is encoded
once, and words of equal length advance together, one join each per step.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents, extended
from reachlens.llm.fingerprints import stretches, text_buffer, word_hashes
from reachlens.llm.ragged import WordIds

_SPACE = ord(" ")
_SLICE = 4 << 20
# longer words are joined one by one, in time that hardly grows faster than their length
_LONG = 64
# rank of a pair that forms no piece
_APART = np.iinfo(np.int32).max
# first bits of a mixed pair, by which most pairs are seen not to form a piece
_FILTER_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """A piece vocabulary: text of each id (as bytes), and which symbols join to which piece.

    Symbols are the ids of pieces, and numbers past them for letters without a piece of their
    own; the last one, ``other``, stands for all letters that no piece holds."""

    texts: list[bytes]
    letters: np.ndarray
    symbols: np.ndarray
    other: int
    pairs: np.ndarray
    joined: np.ndarray
    ranks: np.ndarray
    maybe: np.ndarray
    first_byte: int
    cut: np.ndarray

    def spell(self, text: str) -> np.ndarray:
        """The symbol of each letter."""
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        return np.where(self.letters[at] == letters, self.symbols[at], self.other)

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair of symbols forms."""
        keys = left * (self.other + 1) + right
        ranks, joined = np.full(keys.shape, _APART, np.int32), np.zeros(keys.shape, np.int32)
        likely = np.nonzero(self.maybe[_filter_cells(keys)])
        keys = keys[likely]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        likely, at = tuple(x[found] for x in likely), at[found]
        ranks[likely], joined[likely] = self.ranks[at], self.joined[at]
        return ranks, joined

    @cached_property
    def joins(self) -> dict[int, tuple[int, int]]:
        """Rank and id of the formed piece by pair."""
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.joined.tolist(), strict=True), strict=True))


def _filter_cells(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * _MIX) >> np.uint64(64 - _FILTER_BITS)


def load_pieces(path: str) -> Pieces:
    """Read the file of a SentencePiece BPE model with byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts, known = [], {}
    for i in range(size):
        piece = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.encode())
            known[piece] = i
    letters = sorted({c for piece in known for c in piece})
    symbols = known | {c: size + i for i, c in enumerate(c for c in letters if c not in known)}
    other = size + len(symbols) - len(known)
    # pieces of equal score have equal rank
    scores = np.array([model.get_score(i) for i in known.values()])
    rank = dict(zip(known, np.unique(-scores, return_inverse=True)[1].tolist(), strict=True))
    joins = sorted(
        (symbols[piece[:cut]] * (other + 1) + symbols[piece[cut:]], i, rank[piece])
        for piece, i in known.items()
        for cut in range(1, len(piece))
        if piece[:cut] in symbols and piece[cut:] in symbols
    )
    pairs, joined, ranks = np.array(joins, np.int64).reshape(-1, 3).T.copy()
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[_filter_cells(pairs)] = True
    # ASCII characters that no piece holds can't lie inside a piece, so words end there
    cut = np.zeros(256, bool)
    cut[:128] = True
    cut[[ord(c) for c in letters if c < "\x80"]] = False
    return Pieces(
        texts,
        np.array([ord(c) for c in letters], np.uint32),
        np.array([symbols[c] for c in letters], np.int64),
        other,
        pairs,
        joined,
        ranks,
        maybe,
        next(i for i in range(size) if model.is_byte(i)),
        cut,
    )


def join_equal(pieces: Pieces, letters: np.ndarray) -> np.ndarray:
    """Join the symbols of words of one length (a row each).

    Returns the symbol that starts at each letter, -1 where none does."""
    count, length = letters.shape
    # a symbol that joins with nothing stands at both ends
    symbols = np.full((count, length + 2), pieces.other)
    symbols[:, 1:-1] = letters
    before, after = (np.tile(np.arange(length + 2) + step, (count, 1)) for step in (-1, 1))
    ranks, joined = np.full(symbols.shape, _APART, np.int32), np.zeros(symbols.shape, np.int32)
    ranks[:, :-1], joined[:, :-1] = pieces.join(symbols[:, :-1], symbols[:, 1:])
    rows = np.arange(count)
    while len(rows):
        at = np.argmin(ranks[rows], axis=1)
        more = ranks[rows, at] < _APART
        rows, at = rows[more], at[more]
        gone = after[rows, at]
        right, left = after[rows, gone], before[rows, at]
        symbols[rows, at], symbols[rows, gone], ranks[rows, gone] = joined[rows, at], -1, _APART
        after[rows, at], before[rows, right] = right, at
        for a, b in ((left, at), (at, right)):
            ranks[rows, a], joined[rows, a] = pieces.join(symbols[rows, a], symbols[rows, b])
    return symbols[:, 1:-1]


def join_long(pieces: Pieces, letters: np.ndarray) -> np.ndarray:
    """The same for one word of any length, with its pairs in a heap."""
    symbols, length = letters.tolist(), len(letters)
    before, after = list(range(-1, length - 1)), list(range(1, length + 1))
    heap: list[tuple[int, int, int, int, int]] = []

    def offer(at: int, then: int) -> None:
        if at >= 0 and then < length:
            left, right = symbols[at], symbols[then]
            if found := pieces.joins.get(left * (pieces.other + 1) + right):
                heapq.heappush(heap, (found[0], at, left, right, found[1]))

    for at in range(length - 1):
        offer(at, at + 1)
    while heap:
        _, at, left, right, piece = heapq.heappop(heap)
        gone = after[at]
        # either side may have been joined otherwise since
        if symbols[at] != left or gone == length or symbols[gone] != right:
            continue
        symbols[at], symbols[gone], after[at] = piece, -1, after[gone]
        if after[at] < length:
            before[after[at]] = at
        offer(before[at], at)
        offer(at, after[at])
    return np.array(symbols)


def encode_words(pieces: Pieces, words: list[bytes]) -> list[list[int]]:
    """Piece ids of each word, in bytes where a letter has no piece."""
    texts = [word.decode() for word in words]
    result: list[list[int]] = [[]] * len(texts)
    by_length: dict[int, list[int]] = {}
    for i, text in enumerate(texts):
        by_length.setdefault(len(text), []).append(i)
    for length, members in by_length.items():
        step = max(1, 400_000 // max(1, length)) if length <= _LONG else 1
        for at in range(0, len(members) if length else 0, step):
            chosen = members[at : at + step]
            letters = pieces.spell("".join([texts[i] for i in chosen]))
            found = join_equal(pieces, letters.reshape(-1, length)) if length <= _LONG else join_long(pieces, letters)[None]
            spelled = (found >= len(pieces.texts)).any(axis=1)
            for i, row, in_bytes in zip(chosen, found.tolist(), spelled.tolist(), strict=True):
                if in_bytes:
                    parts = ([s] if s < len(pieces.texts) else [pieces.first_byte + b for b in c.encode()] for s, c in zip(row, texts[i], strict=True))
                    row = [s for part in parts for s in part]
                result[i] = [s for s in row if s >= 0]
    return result


class _Encoder:
    def __init__(self, pieces: Pieces):
        self._cut = pieces.cut
        self._words = WordIds(lambda words: encode_words(pieces, words))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of consecutive texts and their number per text."""
        # a text starts with a space of its own, as the model expects; decoding drops it
        filled = offsets[:-1][np.diff(offsets) > 0]
        data = np.insert(data, filled, _SPACE)
        offsets = offsets + np.searchsorted(filled, offsets, "left")
        space, cut = data == _SPACE, self._cut[data]
        begins = np.ones(len(data), bool)
        begins[1:] = (space[1:] & ~space[:-1]) | cut[1:] | cut[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = np.zeros(len(starts), np.uint64)
        # stretch by stretch, as running sums take many times the room of the text
        for first, last, low, high in stretches(np.append(starts, len(data)), overlap=None):
            hashes[first:last] = word_hashes(data[low:high], starts[first:last] - low, ends[first:last] - low)
        ids, counts = self._words.encode(data, starts, ends, hashes)
        before = np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]
        return ids, np.diff(before)


def encode_pieces(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``piece_ids``, the ids of every whole text, replacing a column of that name.

    The ids are those of the model's own encoder.  Only the character U+2581, which the model
    can't tell from a space, is given in bytes, so that decoding returns it.  Null and empty
    texts have no ids.  All other columns stay."""
    names = [c for c in docs.columns if c.lower() != "piece_ids"]
    docs = docs.select(*names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(pieces)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for first, last, low, high in stretches(offsets, _SLICE, None):
                ids, counts = encoder.encode(data[low:high], offsets[first : last + 1] - low)
                bounds = np.append(0, np.cumsum(counts)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, lists], [*names, "piece_ids"])

    return docs.mapInArrow(apply, extended(docs, piece_ids="array<int>"))


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for, replacing a column of that name.

    Missing ids give an empty text.  All other columns stay."""
    names = [c for c in encoded.columns if c.lower() != "decoded"]
    encoded = encoded.select(*names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_of = pa.array(pieces.texts, pa.large_binary())
        for batch in batches:
            lists = batch.column("piece_ids")
            bounds = np.append(0, np.cumsum(np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
            ids = lists.flatten()
            for first, last, low, high in stretches(bounds, _SLICE, None):
                data, ends = text_buffer(texts_of.take(ids[low:high]))
                ends = ends[bounds[first : last + 1] - low]
                keep = np.ones(len(data), bool)
                filled = ends[:-1][np.diff(ends) > 0]
                keep[filled] = False
                ends = ends - np.searchsorted(filled, ends, "left")
                texts = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep]))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, texts.cast(pa.string())], [*names, "decoded"])

    return encoded.mapInArrow(apply, extended(encoded, decoded="string"))


def piece_encoding(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    pieces = load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = documents(spark, input_dir).select("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "text")
    decoded = decode_pieces(encode_pieces(docs, pieces).drop("text"), pieces)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").alias("n_pieces"),
        "piece_ids",
        (F.crc32(F.col("decoded").cast("binary")) == F.col("text_crc32")).alias("round_trip"),
    )
