"""Repair the structure of conversations: blank, repeated and cut-off turns, and roles out of order.

A repaired conversation is empty or an optional system turn followed by
exchanges of a user turn and an assistant turn.  Turns are parsed with all
edits at once: every turn may be kept, given another role or deleted, and
turns may be inserted.  The parser keeps one stack for each state it can be in;
a finished exchange is reduced at once, so the state at the top tells all that
matters for the rest, and stacks with equal tops merge into the cheaper one
(the one with the smaller list of edits if they cost the same).

Edits on which all live stacks agree are final and leave the parser at once, so
a task holds a few turns, however long a conversation is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and of leaving a cut-off turn in place.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
LEFT_CUT_OFF = 5
MUST_GO = ("blank", "duplicate")
#: A stack this much dearer than another can never win: two insertions take any state to any other's rest.
FALL_BEHIND = 2 * COSTS["I"]
#: Turns that may wait before the stacks are compared.
SETTLE_EVERY = 64
START, SYSTEM, USER, ASSISTANT = range(4)
ACCEPTED = (START, ASSISTANT)
#: The parser's moves: the state after each role initial.
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The only role that can be written into each state, and the state after it.
NEXT_ROLE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

_EDITS = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("turn", pa.int64()),
                    ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
_REPORT = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])
_DDL = {pa.int64(): "long", pa.string(): "string"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_DDL[f.type]}" for f in schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _offer(tops: dict, state: int, cost: int, edits: str) -> None:
    if state not in tops or (cost, edits) < tops[state]:
        tops[state] = cost, edits


def _with_insertions(tops: dict) -> dict:
    """The stacks and those that insertions make of them."""
    for _ in range(2):  # two insertions lead from any state to all that insertions reach
        for state, (cost, edits) in list(tops.items()):
            _offer(tops, NEXT_ROLE[state][1], cost + COSTS["I"], edits + "I")
    return tops


class Parser:
    """Parses one conversation: turns go in one by one, edits come out once they are final."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.tops = _with_insertions({START: (0, "")})
        self.open: list[tuple] = []  # turns whose edit is not final
        self.state = START  # after the final edits

    def push(self, fault: str | None, turn: int | None, role: str, text: str) -> None:
        tops: dict = {}
        for state, (cost, edits) in self.tops.items():
            _offer(tops, state, cost + COSTS["D"], edits + "D")
            if fault in MUST_GO:
                continue
            cost += LEFT_CUT_OFF * (fault == "truncated")
            if (state, role[:1]) in SHIFT:
                _offer(tops, SHIFT[state, role[:1]], cost + COSTS["K"], edits + "K")
            _offer(tops, NEXT_ROLE[state][1], cost + COSTS["R"], edits + "R")
        _with_insertions(tops)
        limit = min(cost for cost, _ in tops.values()) + FALL_BEHIND
        self.tops = {state: top for state, top in tops.items() if top[0] <= limit}
        self.open.append((fault, turn, role, text))

    def settled(self) -> Iterator[tuple]:
        """The edits that no further turn can change."""
        agreed = commonprefix([edits for _, edits in self.tops.values()])
        self.tops = {state: (cost, edits[len(agreed):]) for state, (cost, edits) in self.tops.items()}
        return self._apply(agreed)

    def finished(self) -> Iterator[tuple]:
        """The remaining edits, when no more turns follow."""
        return self._apply(min(self.tops[state] for state in ACCEPTED if state in self.tops)[1])

    def _apply(self, edits: str) -> Iterator[tuple]:
        turns, self.open = iter(self.open), self.open[len(edits) - edits.count("I"):]
        for edit in edits:
            fault, turn, old_role, text = (None, None, None, "") if edit == "I" else next(turns)
            role = None
            if edit == "K":
                role, self.state = old_role, SHIFT[self.state, old_role[:1]]
            elif edit != "D":
                role, self.state = NEXT_ROLE[self.state]
            yield self.conv_id, edit, fault, turn, old_role, role, text


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = None
    for batch in batches:
        done: list[tuple] = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if parser is None or parser.conv_id != conv_id:
                if parser:
                    done += parser.finished()
                parser = Parser(conv_id)
            parser.push(*turn)
            if len(parser.open) >= SETTLE_EVERY:
                done += parser.settled()
        yield _batch(done, _EDITS)
    if parser:
        yield _batch(list(parser.finished()), _EDITS)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order of ``conv_id`` and ``turn`` (null first), each with its first fault, if any.

    ``blank``: nothing but white space; ``duplicate``: role and text occurred
    earlier in the conversation; ``truncated``: the last character but white
    space ends no sentence.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = (turns.filter("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
            .repartition("conv_id"))  # serves all steps below
    # Digests stand for the contents while turns are sorted and compared.
    rows = rows.withColumn("content", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "content")))
    seen = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("place")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("seen"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return (rows.withColumn("seen", seen).withColumn("fault", fault).sortWithinPartitions("conv_id", "place")
            .select("conv_id", "fault", "turn", "role", "text"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair every conversation, one row for each, in order within a conversation.

    ``edit`` is ``K`` (keep), ``R`` (another role), ``D`` (delete) or ``I``
    (insert a turn without text); blank and repeated turns must go.  ``role`` is
    the repaired role, null for deleted turns; ``fault``, ``turn``, ``old_role``
    and ``text`` tell what was there.  The repaired conversation is the rows
    whose ``role`` is not null.

    Null roles and texts count as empty, rows without a ``conv_id`` are left
    out, repeated rows are repeated turns, turns with equal numbers keep a fixed
    order, further columns are ignored, and no turns give no edits.
    """
    return with_faults(turns).mapInArrow(_repair, _ddl(_EDITS))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, done = None, []
    for batch in batches:
        for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held is None or held.conv_id != conv_id:
                if held:
                    done.append(held.row())
                held = Report(conv_id)
            held.add(*edit)
        yield _batch(done, _REPORT)
        done = []
    if held:
        yield _batch([held.row()], _REPORT)


class Report:
    """Figures of one conversation, added up over its edits."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, Counter(), 0, 0
        self.first = self.last = self.initial = None
        self.numbers, self.audit, self.digest = 0, [], sha256()
        self.empty = True

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + LEFT_CUT_OFF * (fault == "truncated" and edit != "D")
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if role is not None:
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``, whose rows must still be in their order.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles may not follow each other, both before the repair; ``blank``,
    ``duplicate`` and ``truncated`` count faults; ``cost`` and ``audit`` are the
    edits' cost and letters; ``repaired_sha256`` covers the repaired lines
    ``role:text``.
    """
    return edits.mapInArrow(_report, _ddl(_REPORT))
