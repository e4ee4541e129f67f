"""Repair of conversations whose turns are damaged or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  The cheapest edits that give one are found in a single pass: rows are
dealt out by conversation and sorted by turn, and each task carries the best way to every
state from one Arrow batch to the next.  Edits are final as soon as all ways share them, so
only the few turns behind that point are held, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# costs of the edits and of a truncated turn that stays
KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3

# states by the turn that came last: none, system, user, assistant
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = ["user", "user", "assistant", "user"]
_AFTER_WANTED = [_NEXT[state, role[0]] for state, role in enumerate(_WANTED)]
_COMPLETE = (0, 3)
_LEGAL_PAIRS = {"su", "ua", "au"}
# a deletion without alternative; it sorts before the other edits, as D does
_GONE = "C"

BLANK, DUPLICATE, CUT_OFF = "blank", "duplicate", "truncated"
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class Repair:
    """The cheapest edits of one conversation, fed turn by turn.

    ``write`` receives role and text of every turn of the repaired conversation, in order.
    ``audit`` collects the edits: K(eep), R(erole), D(elete), I(nsert).  Of equally cheap
    edits those win whose audit comes first in ASCII order."""

    def __init__(self, write: Callable[[str, str], None]):
        self._write = write
        self._ways = self._with_inserts({0: (0, "")})
        self._waiting: deque[tuple[str, str]] = deque()
        self._state = self._gone = 0
        self.audit: list[str] = []

    @staticmethod
    def _with_inserts(ways: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
        for _ in range(2):
            for state, (cost, edits) in list(ways.items()):
                then, way = _AFTER_WANTED[state], (cost + INSERT, edits + "I")
                ways[then] = min(ways.get(then, way), way)
        return ways

    def _drop_gone(self) -> None:
        if self._gone:
            edits, cost = _GONE * self._gone, DELETE * self._gone
            self._ways = self._with_inserts({s: (c + cost, e + edits) for s, (c, e) in self._ways.items()})
            self._gone = 0

    def add(self, role: str, text: str, fault: str | None) -> None:
        if fault in (BLANK, DUPLICATE):
            self._gone += 1
            return
        self._drop_gone()
        extra = TRUNCATED if fault == CUT_OFF else 0
        ways: dict[int, tuple[int, str]] = {}
        for state, (cost, edits) in self._ways.items():
            options = [(state, cost + DELETE, "D"), (_AFTER_WANTED[state], cost + REROLE + extra, "R")]
            if (state, role[:1]) in _NEXT:
                options.append((_NEXT[state, role[:1]], cost + KEEP + extra, "K"))
            for then, total, edit in options:
                way = (total, edits + edit)
                ways[then] = min(ways.get(then, way), way)
        self._ways = self._with_inserts(ways)
        self._waiting.append((role, text))
        self._settle(os.path.commonprefix([edits for _, edits in self._ways.values()]))

    def _settle(self, edits: str) -> None:
        """Carry out edits that all ways share."""
        if not edits:
            return
        self._ways = {s: (cost, e[len(edits) :]) for s, (cost, e) in self._ways.items()}
        self.audit.append(edits.replace(_GONE, "D"))
        for edit in edits.replace(_GONE, ""):
            role, text = (None, "") if edit == "I" else self._waiting.popleft()
            if edit == "D":
                continue
            role = role if edit == "K" else _WANTED[self._state]
            self._state = _NEXT[self._state, role[0]]
            self._write(role, text)

    def finish(self) -> int:
        """Carry out the rest and return the cost of all edits."""
        self._drop_gone()
        cost, edits = min(self._ways[state] for state in _COMPLETE if state in self._ways)
        self._ways = {}
        self._settle(edits)
        return cost


class _Report:
    """Counts of one conversation, and the checksum of its repaired turns."""

    def __init__(self, conversation: object):
        self.conversation = conversation
        self._hash, self._first = hashlib.sha256(), True
        self._repair = Repair(self._written)
        self._faults = dict.fromkeys((BLANK, DUPLICATE, CUT_OFF), 0)
        self._before, self._illegal = None, 0
        self._low = self._high = None
        self._turns = 0

    def _written(self, role: str, text: str) -> None:
        self._hash.update(f"{'' if self._first else chr(10)}{role}:{text}".encode())
        self._first = False

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self._high:
            self._low = turn if self._low is None else self._low
            self._high, self._turns = turn, self._turns + 1
        if self._before is not None and self._before + role[:1] not in _LEGAL_PAIRS:
            self._illegal += 1
        self._before = role[:1]
        if fault:
            self._faults[fault] += 1
        self._repair.add(role, text, fault)

    def row(self) -> tuple:
        cost = self._repair.finish()
        gaps = 0 if self._low is None else self._high - self._low + 1 - self._turns
        audit = "".join(self._repair.audit)
        return self.conversation, gaps, *self._faults.values(), self._illegal, cost, audit, self._hash.hexdigest()


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their first fault, each conversation in one task and in order."""
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("seen"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF)
    )
    turns = turns.withColumn("seen", seen).withColumn("fault", fault).drop("seen")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        known = batch["turn"].notna()
        turns = [int(t) if k else None for t, k in zip(batch["turn"], known, strict=True)]
        ids = [None if pd.isna(c) else c for c in batch["conv_id"]]
        yield from zip(ids, turns, batch["role"], batch["text"], batch["fault"], strict=True)


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest repair.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Turns are taken by number, nulls first, equal numbers by role and text.  A turn's
    first fault counts: ``blank``, ``duplicate`` (role and text came before) or ``truncated``
    (no final mark).  Blank and duplicate turns are always deleted.  ``gaps`` counts missing
    turn numbers, ``illegal`` neighbours whose roles don't follow each other.  ``audit`` names
    the edits in order and ``repaired_sha256`` is the checksum of the repaired turns, written
    ``role:text`` on lines of their own.  Null roles and texts count as one space; rows without
    a ``conv_id`` form one conversation; an empty table gives no rows.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_, done = None, []
        for conversation, turn, role, text, fault in _rows(batches):
            if open_ is None or conversation != open_.conversation:
                if open_ is not None:
                    done.append(open_.row())
                open_ = _Report(conversation)
                if len(done) == 10_000:
                    yield pd.DataFrame(done, columns=names)
                    done = []
            open_.add(turn, role, text, fault)
        if open_ is not None:
            done.append(open_.row())
        yield pd.DataFrame(done, columns=names)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *[field.split()[0] for field in REPORT.split(", ")]]
    return _ordered_turns(conversations).mapInPandas(apply, f"conv_id {kind}, {REPORT}")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    Rules and odd values are those of ``repair_report``.  A conversation of which nothing is
    left has no rows."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        written: list[tuple] = []
        position = 0

        def write(role: str, text: str) -> None:
            nonlocal position
            written.append((current, position, role, text))
            position += 1

        repair = current = None
        for conversation, _, role, text, fault in _rows(batches):
            if repair is None or conversation != current:
                if repair is not None:
                    repair.finish()
                repair, current, position = Repair(write), conversation, 0
            repair.add(role, text, fault)
            if len(written) >= 10_000:
                yield pd.DataFrame(written, columns=names)
                written.clear()
        if repair is not None:
            repair.finish()
        yield pd.DataFrame(written, columns=names)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "position", "role", "text"]
    return _ordered_turns(conversations).mapInPandas(apply, f"conv_id {kind}, position long, role string, text string")
