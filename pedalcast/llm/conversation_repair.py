"""Conversations put back into order by the cheapest edits.

A good conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Each turn is kept, given another role or deleted, and empty turns may be inserted. The path
of edits is found by a shortest-path search over (turns read, last role written) in which a single
integer weighs a path: its high digits are the cost, and below them stands one octal digit for each
edit letter (D, I, K, R), the first one highest, with zeros behind the last. The least integer is
thus the cheapest path, and among equally cheap ones the one whose letters come first in ASCII order.
Two equally cheap paths to one state are never each other's beginning, as more edits of the same
turns cost more; so the order of two paths stays the same whatever follows.

All paths soon agree on their first edits. Those are settled and leave the integers, which keeps
them short and the memory small however long a conversation is. The turns of a conversation pass
one task, in order and one at a time.

Nulls: a turn without a number comes first, null texts are blank and null roles can't be kept.
Turns with equal numbers are taken by role, then text. Rows without a conversation id form one
conversation. Repeated rows are duplicates. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from itertools import count
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
_DELETE, _INSERT, _KEEP, _REROLE = 1, 2, 3, 4
_LETTERS = " DIKR"

# The last role written: nothing yet, system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {
    (_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT,
}
#: What a turn of a free role becomes after each state.
_NEXT = {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER, _USER: _ASSISTANT}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}

_SPACE = " \t\n\v\f\r"
_LEGAL = {"su", "ua", "au"}


class Repair:
    """Repairs one conversation, of which :meth:`add` takes the next turn.

    ``emit`` is called with the letter, role and text of each edit once it is settled.
    """

    def __init__(self, emit: Callable[[str, str, str], None], room: int = 64):
        self.emit, self.room = emit, room
        self.paths = {_START: (0, 0)}  # last role written: weight, letters
        self.open: deque[tuple[str, str]] = deque()
        self.cost, self.written = 0, _START

    def _offer(self, paths: dict, state: int, path: tuple[int, int], cost: int, letter: int) -> None:
        weight, n = path
        weight += (cost << 3 * self.room) + (letter << 3 * (self.room - 1 - n))
        if state not in paths or weight < paths[state][0]:
            paths[state] = weight, n + 1

    def _with_inserts(self) -> dict:
        # One insertion in each gap is enough: without two in a row the rest is still in order, but
        # for a lone system turn, and deleting that one is cheaper.
        paths = dict(self.paths)
        for state, path in self.paths.items():
            self._offer(paths, _NEXT[state], path, INSERT_COST, _INSERT)
        return paths

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        if max(n for _, n in self.paths.values()) + 3 > self.room:
            self._settle()
        found: dict = {}
        stays = TRUNCATED_COST if truncated else 0
        for state, path in self._with_inserts().items():
            self._offer(found, state, path, DELETE_COST, _DELETE)
            if not must_go:
                kept = _KEPT.get((state, role[:1]))
                if kept is not None:
                    self._offer(found, kept, path, stays, _KEEP)
                self._offer(found, _NEXT[state], path, REROLE_COST + stays, _REROLE)
        self.paths = found
        self.open.append((role, text))

    def close(self) -> int:
        """Settle all that is left; returns the cost of all edits."""
        ends = self._with_inserts()
        weight, n = min(ends[state] for state in (_START, _ASSISTANT) if state in ends)
        self._write(self._digits(weight)[:n])
        return self.cost + (weight >> 3 * self.room)

    def _digits(self, weight: int) -> str:
        return f"{weight & ((1 << 3 * self.room) - 1):0{self.room}o}"

    def _settle(self) -> None:
        same = commonprefix([self._digits(weight)[:n] for weight, n in self.paths.values()])
        if len(same) < self.room // 2:  # rare: the paths differ early, so the integers grow
            self.paths = {state: (weight << 3 * self.room, n) for state, (weight, n) in self.paths.items()}
            self.room *= 2
            return
        self._write(same)
        paid = min(weight >> 3 * self.room for weight, _ in self.paths.values())
        self.cost += paid
        letters = (1 << 3 * self.room) - 1
        self.paths = {
            state: ((((weight >> 3 * self.room) - paid) << 3 * self.room) + (weight << 3 * len(same) & letters), n - len(same))
            for state, (weight, n) in self.paths.items()
        }

    def _write(self, digits: str) -> None:
        for digit in map(int, digits):
            role, text = ("", "") if digit == _INSERT else self.open.popleft()
            if digit == _KEEP:
                self.written = _KEPT[self.written, role[:1]]
            elif digit != _DELETE:
                self.written = _NEXT[self.written]
                role = _ROLE[self.written]
            self.emit(_LETTERS[digit], role, text)


class _Report:
    """Faults, edits and the repaired text's hash of one conversation."""

    def __init__(self) -> None:
        self.first_turn, self.last_turn, self.turns = None, None, 0
        self.faults, self.illegal, self.role = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
        self.letters: list[str] = []
        self.sha256, self.joint = hashlib.sha256(), b""
        self.repair = Repair(self.settled)

    def settled(self, letter: str, role: str, text: str) -> None:
        self.letters.append(letter)
        if letter != "D":
            self.sha256.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in _LEGAL
        self.role = role
        fault = fault_of(text, again)
        if fault:
            self.faults[fault] += 1
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        cost = self.repair.close()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, cost, "".join(self.letters), self.sha256.hexdigest()


def fault_of(text: str, again: bool) -> str | None:
    """A turn's first fault: blank, a duplicate of an earlier turn, or cut off before its end."""
    said = text.rstrip(_SPACE)
    return "blank" if not said else "duplicate" if again else None if said[-1] in ".!?" else "truncated"


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    rows = turns.select(
        F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    # One shuffle: the window's groups lie within those of the conversations.
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    return rows.repartition("id").withColumn("again", F.row_number().over(same) > 1).sortWithinPartitions("id", "turn", "role", "text", "again")


def _each(start: Callable[[object, list], Callable], batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Feed the turns of each conversation to what ``start`` returns, and pass on the rows it has added."""
    done: list[tuple] = []
    at, take = None, None
    for batch in batches:
        for key, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if take is None or key != at:
                if take:
                    take(None)
                at, take = key, start(key, done)
            take(turn)
            if len(done) >= 1000:
                yield _batch(done, schema)
                done.clear()
    if take:
        take(None)
    yield _batch(done, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _apply(turns: DataFrame, start: Callable, columns: str, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    rows = _in_order(turns, conversation, turn, role, text)
    schema = StructType([rows.schema["id"], *StructType.fromDDL(columns)])
    in_arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _each(start, batches, in_arrow), schema).withColumnRenamed("id", conversation)


def repair_reports(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation of ``turns``, with what was wrong and how it is repaired.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by
    their first fault, ``illegal`` the neighbours whose roles can't follow each other. ``cost`` and
    ``audit`` give the edits, ``repaired_sha256`` the hash of the repaired turns as ``role:text`` lines.
    """

    def start(key: object, done: list) -> Callable:
        report = _Report()
        return lambda turn: report.add(*turn) if turn else done.append((key, *report.row()))

    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _apply(turns, start, columns, conversation, turn, role, text)


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: ``place`` (from 0), ``edit`` (I, K or R), ``role`` and ``text`` of every turn."""

    def start(key: object, done: list) -> Callable:
        places = count()
        repair = Repair(lambda letter, role, text: letter != "D" and done.append((key, next(places), letter, role, text)))

        def take(turn: list | None) -> None:
            if turn is None:
                repair.close()
            else:
                _, role, text, again = turn
                fault = fault_of(text, again)
                repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

        return take

    return _apply(turns, start, "place long, edit string, role string, text string", conversation, turn, role, text)
