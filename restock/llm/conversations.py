"""Conversations put back into order: an optional system turn, then user and assistant in turn.

Rows may be kept, given another role or deleted, and empty turns may be inserted, each
at a cost. A row only matters by its role and its fault, so equal neighbours form a run
of one symbol. What a row costs from each state of the conversation to each other is a
matrix; over costs that add up and of which the least counts, a run's matrix is a power
of its symbol's. Cached binary powers carry the costs to go back across whole runs.
Then the choices are unrolled from the front, and show up in the audit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.tasks import mapped

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
REROLED, DELETED, INSERTED, CUT_SHORT = 2, 3, 2, 1  # costs of the edits, and of a truncated row that stays

# What the conversation ended with so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEW = (USER, USER, ASSISTANT, USER)  # the turn that may be added to each
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
END = (0, 2 * INSERTED, INSERTED, 0)  # to finish from each with an assistant turn, or with nothing at all
FAR = 1 << 40

Symbol = tuple[str, str | None]  # first letter of the role, fault
Matrix = tuple[tuple[int, ...], ...]


def _choices(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state for each way to take a row, by the edit's letter."""
    initial, fault = symbol
    yield "D", DELETED, state
    if fault not in (BLANK, DUPLICATE):
        more = CUT_SHORT if fault else 0
        if (state, initial) in KEPT:
            yield "K", more, KEPT[state, initial]
        yield "R", REROLED + more, NEW[state]


def _product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + y for x, y in zip(row, column, strict=True)) for column in zip(*b, strict=True)) for row in a)


@lru_cache(maxsize=4096)
def _power(symbol: Symbol, k: int) -> Matrix:
    """Least cost from each state to each other over 2**k rows of one symbol, insertions before them included."""
    if k:
        half = _power(symbol, k - 1)
        return _product(half, half)
    row = [[FAR] * 4 for _ in range(4)]
    for start in range(4):
        state, spent = start, 0
        for _ in range(3):  # more insertions never help
            for _, cost, after in _choices(symbol, state):
                row[start][after] = min(row[start][after], spent + cost)
            state, spent = NEW[state], spent + INSERTED
    return tuple(map(tuple, row))


def _before(symbol: Symbol, rows: int, to_go: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to go from each state before a run, given that after it."""
    k = 0
    while rows:
        if rows & 1:
            to_go = tuple(min(x + y for x, y in zip(row, to_go, strict=True)) for row in _power(symbol, k))
        rows, k = rows >> 1, k + 1
    return to_go


def edits(symbols: list[Symbol]) -> tuple[int, str]:
    """Least cost and the edits' letters (Keep, Rerole, Delete, Insert); of equally cheap ones, those that sort first."""
    runs = [(symbol, sum(1 for _ in own)) for symbol, own in groupby(symbols)]
    after = [END]
    for symbol, rows in reversed(runs):
        after.append(_before(symbol, rows, after[-1]))
    cost, state, letters = after.pop()[START], START, []
    for symbol, rows in runs:
        end = after.pop()
        for left in range(rows - 1, -1, -1):
            rest = _before(symbol, left, end)
            now = _before(symbol, 1, rest)
            while True:
                ways = [(letter, after_) for letter, c, after_ in _choices(symbol, state) if c + rest[after_] == now[state]]
                if INSERTED + now[NEW[state]] == now[state]:
                    ways.append(("I", NEW[state]))
                letter, state = min(ways)
                letters.append(letter)
                if letter != "I":
                    break
    while END[state]:
        letters.append("I")
        state = NEW[state]
    return cost, "".join(letters)


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, a duplicate of an earlier row, or truncated."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        out.append(BLANK if not text else DUPLICATE if turn in seen else TRUNCATED if text[-1] not in ".!?" else None)
        seen.add(turn)
    return out


def repaired(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The turns after the edits."""
    out, state, rows = [], START, iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter != "D":
            state = KEPT[state, role[:1]] if letter == "K" else NEW[state]
            out.append((role if letter == "K" else "user" if state == USER else "assistant", text))
    return out


def repair_one(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Counts, edits and repaired turns of one conversation, given its rows in order."""
    known = {n for n in numbers if n is not None}
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, letters = edits(list(zip(initials, found, strict=True)))
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{f: found.count(f) for f in FAULTS},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": letters,
        "repaired": [{"role": r, "text": t} for r, t in repaired(turns, letters)],
    }


COUNTS = ("gaps", *FAULTS, "illegal", "cost")


def repair(conversations: DataFrame) -> DataFrame:
    """One row for each conv_id: gaps, faults, illegal neighbours, cost, audit and the repaired turns.

    Rows are taken by turn (nulls first), then role and text. Null roles and texts count
    as empty. gaps are the numbers missing between the least and the greatest turn;
    illegal counts neighbours that may not follow each other; audit has a letter for each
    edit. Keeping costs nothing, another role or an inserted turn 2, a deletion 3, and a
    truncated row that stays 1; blank and duplicate rows are always deleted.

    A conversation is repaired as a whole, so one task holds its rows.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    blank_free = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *blank_free)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, type_ = [], None

        def each() -> Iterator[tuple]:
            nonlocal type_
            for b in batches:
                type_ = b["conv_id"].type
                yield from zip(*(b[c].to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True)

        def batch() -> pa.RecordBatch:
            columns = {"conv_id": pa.array([i for i, _ in ready], type_)}
            columns |= {c: pa.array([r[c] for _, r in ready], pa.int64()) for c in COUNTS}
            columns["audit"] = pa.array([r["audit"] for _, r in ready])
            columns["repaired"] = pa.array([r["repaired"] for _, r in ready], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            return pa.RecordBatch.from_pydict(columns)

        for conv_id, own in groupby(each(), lambda row: row[0]):
            own = list(own)
            ready.append((conv_id, repair_one([r[1] for r in own], [r[2:] for r in own])))
            if len(ready) == 500:
                yield batch()
                ready = []
        if ready:
            yield batch()

    schema = f"conv_id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired array<struct<role:string,text:string>>"
    return mapped(ordered, run, schema)
