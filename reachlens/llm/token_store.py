"""A corpus as entropy-coded token ids, in document order.

Documents are range-partitioned by ``doc_id``; every task tokenizes its range and writes
segments of a few million ids, each coded by ``entropy_blocks``.  The file is a Parquet
table with one row per segment, so any store that Spark reaches can hold it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachlens.llm.common import documents, staged
from reachlens.llm.entropy_blocks import Segment, decode, encode
from reachlens.llm.fingerprints import LOWER, WHITE_SPACE, WORDS, split_words, stretches, text_buffer
from reachlens.llm.ragged import WordIds

END = 2
SEGMENT = 4_000_000
_SLICE = 4 << 20
# bytes of words and ids remembered between batches
_REMEMBERED = 88 << 20

_SEGMENTS = pa.schema(
    [("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64())]
    + [(name, pa.binary()) for name in ("doc_ids", "lengths", "symbols", "shares", "payload", "checkpoints")]
)
_SEGMENT_DDL = "part int, number int, n_tokens long, doc_ids binary, lengths binary, symbols binary, shares binary, payload binary, checkpoints binary"

# bytes the tokenizer always separates from a letter next to them; the others (digits,
# apostrophes, special tokens' brackets, signs that combine with an accent) keep a word whole
_PLAIN = np.zeros(256, bool)
_PLAIN[list(b""".,;:!?()[]{}"%&$#*@/+-_~^`\\""")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces that the tokenizer encodes independently: words, cut between letters and
    plain signs where a word holds nothing else.  Returns starts, ends and text bounds."""
    starts, ends, bounds = split_words(data, offsets)
    letter, plain = _LETTER[data], _PLAIN[data]
    # Latin letters of two bytes; the two of that range that are signs stay out
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    other = np.cumsum(~(letter | plain | WHITE_SPACE[data]))
    cuts = np.flatnonzero((letter[1:] & plain[:-1]) | (plain[1:] & letter[:-1])) + 1
    word = np.searchsorted(starts, cuts, "right") - 1
    inside = cuts > starts[word] if len(starts) else np.zeros(0, bool)
    cuts, word = cuts[inside], word[inside]
    before = np.where(starts[word] > 0, other[starts[word] - 1], 0)
    cuts = cuts[other[ends[word] - 1] == before]
    starts, ends = np.concatenate([starts, cuts]), np.concatenate([ends, cuts])
    starts.sort()
    ends.sort()
    return starts, ends, np.searchsorted(starts, offsets)


class _Encoder:
    """Ids of whole texts, each followed by the end id."""

    def __init__(self, tokenizer: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer, self._end = Tokenizer.from_str(tokenizer), end
        self._words = WordIds(self._encode, _REMEMBERED)

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        # lower-case ASCII letters pass the tokenizer's text preparation unchanged
        plain = [w.isalpha() and w.isascii() and w.islower() for w in words]
        rest = [w.decode() for w, simple in zip(words, plain, strict=True) if not simple]
        found = iter(self._tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        tokenize = self._tokenizer.model.tokenize
        return [[x.id for x in tokenize(w.decode())] if simple else next(found).ids for w, simple in zip(words, plain, strict=True)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts and the number of ids of each."""
        if b"<|" not in data.tobytes():  # special tokens are case-sensitive, all else is not
            data = LOWER[data]
        starts, ends, bounds = split_pieces(data, offsets)
        hashes = WORDS.spans(WORDS.sums(data), starts, ends)
        ids, counts = self._words.encode(data, starts, ends, hashes)
        before = np.append(0, np.cumsum(counts))[bounds]
        return np.insert(ids, before[1:], self._end), np.diff(before) + 1


def _segment_row(number: int, docs: list[np.ndarray], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    tokens = np.concatenate(ids)
    coded = encode(tokens)
    packed = [np.concatenate(docs), np.concatenate(lengths), coded.symbols, coded.shares]
    values = [TaskContext.get().partitionId(), number, len(tokens), *[x.tobytes() for x in packed], coded.payload, coded.checkpoints.tobytes()]
    return pa.RecordBatch.from_pylist([dict(zip(_SEGMENTS.names, values, strict=True))], _SEGMENTS)


def write_tokens(docs: DataFrame, tokenizer: str, end: int = END) -> DataFrame:
    """Tokenize every whole text and write the ids as coded segments in ``doc_id`` order.

    ``tokenizer`` is the JSON text of a tokenizer file.  Null texts count as empty; every
    text ends with the ``end`` id, so an empty one has that id alone.  Rows must have a
    ``doc_id``; rows repeated under one id are written one after the other.  Other columns
    are left out.  Returns the written table."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer, end)
        number, size, parts = 0, 0, ([], [], [])
        for batch in batches:
            keys = batch.column("doc_id").to_numpy()
            data, offsets = text_buffer(batch.column("text"))
            for first, last, low, high in stretches(offsets, _SLICE, None):
                ids, lengths = encoder.encode(data[low:high], offsets[first : last + 1] - low)
                for part, value in zip(parts, (keys[first:last], lengths, ids), strict=True):
                    part.append(value)
                size += len(ids)
                if size >= SEGMENT:
                    yield _segment_row(number, *parts)
                    number, size, parts = number + 1, 0, ([], [], [])
        if size:
            yield _segment_row(number, *parts)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(write, _SEGMENT_DDL), "token-segments")


def _unpack(segment: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, lengths and tokens of a stored segment."""
    array = lambda name, kind: np.frombuffer(segment[name], kind)
    coded = Segment(array("symbols", np.uint32), array("shares", np.uint32), segment["payload"], array("checkpoints", np.int64).reshape(-1, 3))
    return array("doc_ids", np.int64), array("lengths", np.int64), decode(coded)


def read_tokens(segments: DataFrame) -> DataFrame:
    """Documents of a written table: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                segment = batch.slice(i, 1).to_pylist()[0]
                docs, lengths, tokens = _unpack(segment)
                starts = np.cumsum(lengths) - lengths
                view = memoryview(tokens.astype("<u4").view(np.uint8))
                sums = [zlib.crc32(view[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
                place = [np.full(len(docs), segment[name], np.int32) for name in ("part", "number")]
                values = [*place, docs, starts, lengths, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, values)), ["part", "number", "doc_id", "inner", "n_tokens", "ids_crc32"])

    read_back = segments.mapInArrow(read, "part int, number int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    # one narrow row per segment of millions of tokens
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    places = segments.select("part", "number", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return read_back.join(places, ["part", "number"]).select("doc_id", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def token_output(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as coded token ids and describe each document from the written files."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    return read_tokens(write_tokens(documents(spark, input_dir), tokenizer))
