"""Plain Python versions of the corpus operators' rules, for small inputs."""

from __future__ import annotations

import re

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def earlier_passages(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, str]]:
    """Words removed and text kept when passages of smaller ids go."""
    seen: dict[tuple[str, ...], int] = {}
    result = {}
    for key in sorted(texts):
        own = words(texts[key])
        gone = set()
        for i in range(len(own) - window + 1):
            if seen.setdefault(tuple(own[i : i + window]), key) < key:
                gone.update(range(i, i + window))
        result[key] = len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)
    return result


def earlier_bytes(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, bytes]]:
    """Bytes and spans removed and bytes kept when strings that start earlier go."""
    seen: set[bytes] = set()
    result = {}
    for key in sorted(texts):
        own = (texts[key] or "").encode()
        gone = bytearray(len(own))
        for i in range(len(own) - window + 1):
            part = own[i : i + window]
            if part in seen:
                gone[i : i + window] = b"\1" * window
            seen.add(part)
        spans = len(re.findall(b"\1+", bytes(gone)))
        result[key] = sum(gone), spans, bytes(x for x, g in zip(own, gone, strict=True) if not g)
    return result


def rule_measures(text: str | None) -> dict[str, int]:
    """Measures of the quality rules."""
    own = words(text)
    triples = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    inside = {i + k for i, triple in enumerate(triples) if triples.count(triple) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(own),
        "word_chars": sum(map(len, own)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(inside),
    }


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def similar_groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and least reachable id of every document, comparing all pairs."""
    sets = {key: shingle_set(text, size) for key, text in texts.items()}
    group = {key: key for key in sets}

    def root(key: int) -> int:
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and len(x & y) * 100 >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: (len(sets[key]), root(key)) for key in keys}


def maximal_passages(weights: list[float], start: int = 0) -> list[tuple[int, int, float]]:
    """First and last word and sum of the best passage, and of those on either side of it."""
    spans = [(sum(weights[a : b + 1]), a, b) for a in range(len(weights)) for b in range(a, len(weights))]
    best, a, b = max(spans, default=(0.0, 0, 0))
    if best <= 0:
        return []
    before, after = maximal_passages(weights[:a], start), maximal_passages(weights[b + 1 :], start + b + 1)
    return [*before, (start + a, start + b, best), *after]


def fewest_edits(passage: str, text: str) -> int:
    """Edits that turn the passage into some part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (letter != other)))
    return min(row)
