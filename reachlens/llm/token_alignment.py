"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at the same byte,
the text is cut into groups: a cut near the middle is looked up by bisection and both halves
are cut in the same way, until an interval holds no shared end.  How often two ids overlap is
counted over all texts, so that every link can be told from a chance one.

Texts are worked on in blocks of a few megabytes, in which every distinct word is aligned once.
Of all counts a block fetches those of its own pairs of ids, so no table of pairs is broadcast.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reachlens.llm.common import documents, staged
from reachlens.llm.fingerprints import stretches, text_buffer, word_hashes
from reachlens.llm.ragged import WordIds, spread

_SPACE = ord(" ")
# bytes of text in a block, and words that are encoded at once
_BLOCK, _BATCH = 2 << 20, 4096
_PACKED = ["n_words", "words", "n_a", "n_b", "a", "b", "cut_a", "cut_b"]
_BLOCKS = "block long, doc_id array<long>, " + ", ".join(f"{c} binary" for c in _PACKED)
_BLOCKS += ", pairs array<long>, links array<long>"


@dataclass(frozen=True)
class Tokenizers:
    """The texts of two tokenizer files, one of each library, and the bytes of all their tokens."""

    a: str
    b: bytes
    bytes_a: list[bytes]
    bytes_b: list[bytes]


def load_tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """Read a byte-level BPE file of ``tokenizers`` and a SentencePiece model."""
    with open(byte_level, encoding="utf-8") as file:
        text = file.read()
    with open(pieces, "rb") as file:
        model = file.read()
    # the printable letters of byte-level entries stand for bytes, in the order of these ranges
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    assert set(letters) == set(ByteLevel.alphabet())
    known = json.loads(text)["model"]["vocab"]
    bytes_a = [b""] * (max(known.values()) + 1)
    for entry, i in known.items():
        bytes_a[i] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()
    b = SentencePieceProcessor(model_proto=model)
    bytes_b = []
    for i in range(b.get_piece_size()):
        piece = b.id_to_piece(i)
        bytes_b.append(bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
    return Tokenizers(text, model, bytes_a, bytes_b)


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which ends of ``a`` are in ``b`` too, looked up by halves.

    Both are ascending.  The intervals [first, last) of ``a`` are cut at the shared end next to
    their middle, and both sides again, all intervals at once."""
    shared = np.zeros(len(a), bool)
    low, high = first, last
    left = right = (low + high) // 2
    while len(low):
        # the ends looked up so far lie in [left, right); the next one is at its nearer side
        middle = (low + high) // 2
        up = (right < high) & ((left <= low) | (right - middle <= middle - left))
        probe = np.where(up, right, left - 1)
        left, right = np.where(up, left, probe), np.where(up, probe + 1, right)
        found = b[np.minimum(np.searchsorted(b, a[probe]), len(b) - 1)] == a[probe]
        shared[probe[found]] = True
        more = ~found
        starts = [low[found], right[found]], [left[found], high[found]]
        new_low, new_high = np.concatenate(starts[0]), np.concatenate(starts[1])
        new = (new_low + new_high) // 2
        low, high = np.append(low[more], new_low), np.append(high[more], new_high)
        left, right = np.append(left[more], new), np.append(right[more], new)
        open_ = (left > low) | (right < high)
        low, high, left, right = low[open_], high[open_], left[open_], right[open_]
    return shared


def _pairs(sizes: list[np.ndarray], ids: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ids of all tokens that overlap, word by word, and their number per word.

    Every stretch between two ends lies in one token of each side."""
    ends = [np.cumsum(s[x]) for s, x in zip(sizes, ids, strict=True)]
    # both are sorted already, which a stable sort makes use of
    all_ends = np.sort(np.concatenate(ends), kind="stable")
    all_ends = all_ends[np.diff(all_ends, prepend=-1) > 0]
    a, b = (np.searchsorted(x, all_ends) for x in ends)
    return ids[0][a].astype(np.int64) * len(sizes[1]) + ids[1][b], np.diff(np.searchsorted(a, np.append(0, np.cumsum(counts[0]))))


class _Aligner:
    """Ids of stretches of text that start with a space, each distinct one encoded once."""

    def __init__(self, tokenizers: Tokenizers):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a = Tokenizer.from_str(tokenizers.a)
        a.encode_special_tokens = True
        b = SentencePieceProcessor(model_proto=tokenizers.b)
        self.sizes = [np.array(list(map(len, x))) for x in (tokenizers.bytes_a, tokenizers.bytes_b)]

        def whole(words: list[bytes], ids: list[list[int]], table: list[bytes]) -> list[list[int]]:
            # what isn't given back gets no ids
            return [i if b"".join([table[x] for x in i]) == word else [] for word, i in zip(words, ids, strict=True)]

        def encode_a(words: list[bytes]) -> list[list[int]]:
            ids = []
            for at in range(0, len(words), _BATCH):  # an encoding takes many times the room of its ids
                found = a.encode_batch_fast([w.decode() for w in words[at : at + _BATCH]], add_special_tokens=False)
                ids += [x.ids for x in found]
            return whole(words, ids, tokenizers.bytes_a)

        def encode_b(words: list[bytes]) -> list[list[int]]:
            return whole(words, b.encode([w[1:].decode() for w in words], num_threads=1), tokenizers.bytes_b)

        self._words = WordIds(encode_a), WordIds(encode_b)

    def ids(self, *words: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers and their number per word; none where either changes a word."""
        ids, counts = zip(*[side.encode(*words) for side in self._words], strict=True)
        good = (counts[0] > 0) & (counts[1] > 0)
        return [x[np.repeat(good, n)] for x, n in zip(ids, counts, strict=True)], [np.where(good, n, 0) for n in counts]

    def group_ends(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
        """Which tokens of each side end a group."""
        a, b = (np.cumsum(sizes[x]) for sizes, x in zip(self.sizes, ids, strict=True))
        last = np.cumsum(counts[0])[counts[0] > 0]
        cut_a = shared_ends(a, b, last - counts[0][counts[0] > 0], last - 1)
        cut_a[last - 1] = True
        cut_b = np.zeros(len(b), bool)
        cut_b[np.searchsorted(b, a[cut_a])] = True
        return [cut_a, cut_b]


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with the spaces before them, which both tokenizers encode independently.

    Text is cut before a space that follows a visible ASCII sign or a Latin letter with an
    accent: other bytes may end a white space character, which would belong to the next word."""
    before = data[:-1]
    visible = (before > _SPACE) & (before < 0x7F)
    visible[1:] |= data[:-2] == 0xC3
    begins = np.zeros(len(data), bool)
    begins[1:] = (data[1:] == _SPACE) & visible
    filled = np.diff(offsets) > 0
    # a space alone at the end stays with the word before it
    begins[offsets[1:][filled] - 1] = False
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    hashes = np.zeros(len(starts), np.uint64)
    # stretch by stretch, as running sums take many times the room of the text
    for first, last, low, high in stretches(np.append(starts, len(data)), overlap=None):
        hashes[first:last] = word_hashes(data[low:high], starts[first:last] - low, ends[first:last] - low)
    return starts, ends, hashes


def _pack(values: np.ndarray) -> bytes:
    # equal bytes of neighbouring numbers side by side pack better
    values = values.astype(np.int32)
    return zstandard.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
    return np.ascontiguousarray(data.reshape(4, -1).T).view(np.int32).ravel().astype(np.int64)


def _blocks(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Blocks of texts: their distinct words with the ids and group ends of both tokenizers,
    the words of every text, and how many links each pair of ids has in the block."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _Aligner(tokenizers), TaskContext.get().partitionId() << 32
        for batch in batches:
            whole, bounds = text_buffer(batch.column("text"))
            for first, last, low, high in stretches(bounds, _BLOCK, None):
                offsets = bounds[first : last + 1] - low
                filled = offsets[:-1][np.diff(offsets) > 0]
                data = np.insert(whole[low:high], filled, _SPACE)
                offsets = offsets + np.searchsorted(filled, offsets, "left")
                starts, ends, hashes = _split(data, offsets)
                _, at, word = np.unique(hashes, return_index=True, return_inverse=True)
                ids, counts = aligner.ids(data, starts[at], ends[at], hashes[at])
                cuts = aligner.group_ends(ids, counts)

                n_words = np.diff(np.searchsorted(starts, offsets))
                text = np.repeat(np.arange(len(n_words)), n_words)
                good = np.bincount(text, counts[0][word] == 0, len(n_words)) == 0
                word, n_words = word[good[text]], np.where(good, n_words, 0)
                pairs, n_links = _pairs(aligner.sizes, ids, counts)
                pairs, pair = np.unique(pairs, return_inverse=True)
                links = np.bincount(pair, np.repeat(np.bincount(word, minlength=len(at)), n_links), len(pairs)).astype(np.int64)
                packed = [_pack(x) for x in (n_words, word, *counts, *ids, *cuts)]
                row = [pa.array([number]), _one(batch.column("doc_id").slice(first, last - first)), *[pa.array([x]) for x in packed]]
                yield pa.RecordBatch.from_arrays([*row, _one(pa.array(pairs[links > 0])), _one(pa.array(links[links > 0]))], schema)
                number += 1

    schema = [field.split()[0] for field in _BLOCKS.split(", ")]
    return docs.mapInArrow(apply, _BLOCKS)


def _one(values: pa.Array) -> pa.Array:
    """A column of one row that holds the values as a list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _labels(size: int) -> list[bytes]:
    """Every id as text, followed by each of the three signs that may come after it."""
    return [f"{i}{sign}".encode() for sign in ",|;" for i in range(size)]


def align_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How the tokens of two tokenizers correspond in every whole text.

    The first tokenizer (A) is given a space and the text, the second (B) adds the space itself.
    Returns per row ``doc_id``; ``n_a``, ``n_b``; ``n_groups``, the number of smallest stretches
    that tokens of both fill; ``n_links``, the pairs of tokens that overlap; ``n_best``, the
    links whose pair of ids is the most frequent one of its B id in all texts; ``count_sum``, the
    sum of the links' frequencies; and ``groups``, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that either tokenizer can't give back, have no tokens: zeros
    and an empty ``groups``.  Special tokens are plain text.  Repeated rows count each time;
    other columns are left out; an empty table gives no rows.
    """
    size_a, size_b = len(tokenizers.bytes_a), len(tokenizers.bytes_b)
    blocks = staged(_blocks(docs.select(F.col("doc_id").cast("long"), "text"), tokenizers), "token-blocks")
    used = blocks.select("block", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select("block", "p.pairs", "p.links")
    counts = staged(used.groupBy("pairs").agg(F.sum("links").alias("n")), "pair-counts")
    b = F.col("pairs") % size_b
    best = counts.groupBy(b.alias("b")).agg(F.max("n").alias("best"))
    ranked = counts.withColumn("b", b).join(best, "b").select("pairs", "n", (F.col("n") == F.col("best")).alias("best"))
    # a block holds a bounded number of pairs, whatever the corpus holds
    fetched = used.select("block", "pairs").join(ranked, "pairs").groupBy("block")
    fetched = fetched.agg(F.array_sort(F.collect_list(F.struct("pairs", "n", "best"))).alias("known"))
    fetched = fetched.select("block", F.col("known.n").alias("n"), F.col("known.best").alias("best"))
    joined = blocks.drop("links").join(fetched, "block", "left")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array(_labels(size_a) + _labels(size_b), pa.large_binary())
        sizes = [np.array(list(map(len, x))) for x in (tokenizers.bytes_a, tokenizers.bytes_b)]
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                yield _describe(row, sizes, labels)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return joined.mapInArrow(describe, schema)


def _describe(row: dict[str, pa.Scalar], sizes: list[np.ndarray], labels: pa.Array) -> pa.RecordBatch:
    """The documents of one block."""
    n_words, word, *counts, a, b, cut_a, cut_b = (_unpack(row[name]) for name in _PACKED)
    known = [row[name].values.to_numpy(zero_copy_only=False).astype(np.int64) if row[name].is_valid else np.zeros(0, np.int64) for name in ("pairs", "best", "n")]
    ids, cuts = [a, b], [cut_a > 0, cut_b > 0]
    pairs, n_links = _pairs(sizes, ids, counts)
    # pairs of words that only stand in texts without tokens aren't known, nor needed
    at = np.minimum(np.searchsorted(known[0], pairs), max(0, len(known[0]) - 1))

    def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(counts))])

    measures = [*counts, sums(cuts[0], counts[0]), n_links]
    measures += [sums(values[at] if len(values) else np.zeros(len(at), np.int64), n_links) for values in known[1:]]

    # ids of A and B by turns, group by group
    lengths = [np.diff(np.flatnonzero(c) + 1, prepend=0) for c in cuts]
    starts = np.cumsum(lengths[0] + lengths[1]) - lengths[0] - lengths[1]
    order = np.zeros(len(a) + len(b), np.int64)
    for side, start in enumerate((starts, starts + lengths[0])):
        label = np.where(cuts[side], side + 1, 0) * len(sizes[side]) + ids[side]
        order[spread(start, lengths[side])] = label + (3 * len(sizes[0]) if side else 0)
    data, offsets = text_buffer(labels.take(pa.array(order)))
    offsets = offsets[np.append(0, np.cumsum(counts[0] + counts[1]))]
    data, offsets = text_buffer(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).take(pa.array(word)))
    texts = offsets[np.append(0, np.cumsum(n_words))]
    # the sign after a text's last id goes
    filled = np.diff(texts) > 0
    keep = np.ones(len(data), bool)
    keep[texts[1:][filled] - 1] = False
    texts = texts - np.append(0, np.cumsum(filled))
    groups = pa.LargeStringArray.from_buffers(len(filled), pa.py_buffer(texts.astype(np.int64)), pa.py_buffer(data[keep]))
    columns = [pa.array(sums(m[word], n_words)) for m in measures]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return pa.RecordBatch.from_arrays([row["doc_id"].values, *columns, groups.cast(pa.string())], names)


def tokenizer_alignment(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, with the checksum of
    the aligned groups in place of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = load_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = align_tokens(documents(spark, input_dir), tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
