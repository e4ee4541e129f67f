"""Tokenizer alignment against a plain comparison of byte ranges, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reachlens.llm.token_alignment import align_tokens, load_tokenizers, shared_ends

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up() -> list[tuple[int, str | None, str]]:
    draw = random.Random(4)
    texts = ["hello world", None, "", " ", "\n\t x", "<|endoftext|> <s> </s>", "a▁b", "naïve Übung 日本語 😀!", "x" * 300, "don't  stop\n\n\nnow 12345"]
    texts += ["".join(draw.choices("the and tion  ing é,.\n日xq", k=draw.randrange(200))) for _ in range(80)]
    texts += ["word by word " * 20_000, texts[0]]
    return [(i, text, "x") for i, text in enumerate(texts)]


def plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Groups and links from the tokenizers' own output, token by token."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    tokens, links = {}, {}
    for key, text in texts.items():
        if not text:
            continue
        whole = f" {text}".encode()
        ids_a, at, ends_a = a.encode(f" {text}", add_special_tokens=False).ids, 0, []
        for i in ids_a:
            at += len(a.id_to_token(i))  # every letter of a byte-level entry stands for one byte
            ends_a.append(at)
        ids_b, parts = b.encode(text), []
        for i in ids_b:
            piece = b.id_to_piece(i)
            parts.append(bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
        if b"".join(parts) != whole:
            continue
        tokens[key] = ids_a, ends_a, ids_b, np.cumsum(list(map(len, parts))).tolist()
    for key, (ids_a, ends_a, ids_b, ends_b) in tokens.items():
        found, j = [], 0
        for i, end in enumerate(ends_a):
            start = ends_a[i - 1] if i else 0
            while j and (ends_b[j - 1] if j else 0) > start:
                j -= 1
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(ends_b) and (ends_b[k - 1] if k else 0) < end:
                found.append((ids_a[i], ids_b[k]))
                k += 1
        links[key] = found
    counts = Counter(pair for found in links.values() for pair in found)
    best: dict[int, int] = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    result = dict.fromkeys(texts, (0, 0, 0, 0, 0, 0, ""))
    for key, (ids_a, ends_a, ids_b, ends_b) in tokens.items():
        groups, x, y = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end, x) + 1, ends_b.index(end, y) + 1
            groups.append(f"{','.join(map(str, ids_a[x:i]))}|{','.join(map(str, ids_b[y:j]))}")
            x, y = i, j
        times = [counts[pair] for pair in links[key]]
        n_best = sum(n == best[pair[1]] for n, pair in zip(times, links[key], strict=True))
        result[key] = len(ids_a), len(ids_b), len(groups), len(times), n_best, sum(times), ";".join(groups)
    return result


def test_alignment_matches_byte_ranges(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_A string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(docs, load_tokenizers(*FILES)).collect()}
    want = plain({key: text for key, text, _ in rows})
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == want[key], (key, rows[key][1][:100])
    assert align_tokens(docs.limit(0), load_tokenizers(*FILES)).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.1, 0.9, 1.0])
def test_shared_ends_are_all_found(share):
    draw = np.random.default_rng(3)
    a = np.flatnonzero(draw.random(5000) < 0.4)
    b = np.union1d(a[draw.random(len(a)) < share], np.flatnonzero(draw.random(5000) < 0.1))
    first, last = np.array([0, 700, 701]), np.array([700, 701, len(a)])
    assert np.array_equal(shared_ends(a, b, first, last), np.isin(a, b))
