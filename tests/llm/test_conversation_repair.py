"""Conversation repair against a search through all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from reachlens.llm.conversation_repair import repair_report, repaired_turns

COLUMNS = "conv_id long, turn long, role string, text string, COST string"
SPACE = " \t\n\x0b\x0c\r"


def fault(turns: list[tuple], at: int) -> str | None:
    _, role, text = turns[at]
    if not text.strip(SPACE):
        return "blank"
    if any((role, text) == other[1:] for other in turns[:at]):
        return "duplicate"
    return None if text.rstrip(SPACE)[-1] in ".!?" else "truncated"


def cheapest(turns: list[tuple], faults: list[str | None]) -> tuple[int, str, list[str]]:
    """Cost, audit and repaired lines, by trying every edit at every place."""

    def legal(roles: str) -> bool:
        return re.fullmatch("s?(ua)*u?", roles) is not None

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str, tuple[str, ...]]:
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def offer(cost: int, edit: str, then: int, role: str, line: str | None, count: int = 0) -> None:
            before = {"": "", "s": "s", "u": "u", "a": "ua"}[last]
            if line is None or legal(before + role[:1]):
                rest = best(then, last if line is None else role[0], count)
                found.append((cost + rest[0], edit + rest[1], (() if line is None else (line,)) + rest[2]))

        if inserted < 3:
            for role in ("user", "assistant"):
                offer(3, "I", at, role, f"{role}:", inserted + 1)
        if at < len(turns):
            _, role, text = turns[at]
            extra = 3 if faults[at] == "truncated" else 0
            offer(4, "D", at + 1, "", None)
            if faults[at] in (None, "truncated"):
                offer(extra, "K", at + 1, role, f"{role}:{text}")
                for new in ("user", "assistant"):
                    offer(3 + extra, "R", at + 1, new, f"{new}:{text}")
        return min(found, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    return cost, audit, list(lines)


def made_up() -> dict[int, list[tuple]]:
    """Short conversations with every kind of fault; roles and texts are invented."""
    draw = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "So. ", "Later. maybe", "Fine."]
    result = {}
    for conversation in range(400):
        turns = []
        for i in range(draw.randrange(9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", " "])
            turns.append((draw.choice([i, i, i + 3, None]), role, draw.choice(texts) if draw.random() < 0.5 else f"Turn {draw.random()}."))
        result[conversation] = sorted(turns, key=lambda t: (t[0] is not None, t))
    return {key: turns for key, turns in result.items() if turns}


def test_repair_matches_search_through_all_edits(spark):
    given = made_up()
    rows = [(key, *turn, "x") for key, turns in given.items() for turn in turns]
    random.Random(1).shuffle(rows)
    rows = [(k, t, None if r == " " else r, None if x == " \n" else x, c) for k, t, r, x, c in rows]
    given = {k: sorted(((t, r, " " if x == " \n" else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t)) for k, turns in given.items()}
    conversations = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = {r["conv_id"]: r for r in repair_report(conversations).collect()}
    lines: dict[int, list] = {}
    for r in repaired_turns(conversations).collect():
        lines.setdefault(r["conv_id"], []).append((r["position"], f"{r['role']}:{r['text']}"))
    assert got.keys() == given.keys()
    for key, turns in given.items():
        faults = [fault(turns, i) for i in range(len(turns))]
        cost, audit, repaired = cheapest(turns, faults)
        numbers = [t for t, _, _ in turns if t is not None]
        row = got[key]
        assert (row["cost"], row["audit"]) == (cost, audit), (turns, faults)
        assert [line for _, line in sorted(lines.get(key, []))] == repaired
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert row["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_one_very_long_conversation(spark):
    # made up: a question, its many repeats, and then an answer
    rows = spark.range(200_000).selectExpr("7L conv_id", "id turn", "'user' role", "if(id = 0, 'Well?', 'Well? ') text")
    rows = rows.unionByName(spark.createDataFrame([(7, 200_000, "assistant", "Yes.")], "conv_id long, turn long, role string, text string"))
    row = repair_report(rows).first()
    assert (row["duplicate"], row["cost"], row["gaps"]) == (199_998, 4 * 199_998 + 3, 0)
    assert len(row["audit"]) >= 200_001
    assert [r["role"] for r in repaired_turns(rows).orderBy("position").collect()][:2] == ["user", "assistant"]


def test_no_conversations(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert repair_report(none).count() == 0 and repaired_turns(none).count() == 0
