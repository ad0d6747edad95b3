"""Repairs against trying all edits. All turns are made up for the test."""

import random
import re
from heapq import heappop, heappush

from restock.llm import conversations

RANDOM = random.Random(17)
TEXTS = ["Well.", "So it is!", "cut off", "Why? ", "", " \n\x0b", "end.\t", "\xa0", "é?"]


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and first of the cheapest audits, by a search over all edits in order of cost, then letters."""
    seen, heap = set(), [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        state = (at, roles[-1:], bool(roles))
        if state in seen:
            continue
        seen.add(state)
        ways = [("I", 2, at, r) for r in "ua"]
        if at < len(turns):
            role, text = turns[at]
            bare = text.strip(" \t\n\x0b\x0c\r")
            ways.append(("D", 3, at + 1, ""))
            if bare and (role, text) not in turns[:at]:
                more = bare[-1] not in ".!?"
                ways += [("K", more, at + 1, role[:1] or "-"), *(("R", 2 + more, at + 1, r) for r in "ua")]
        for letter, spent, after, initial in ways:
            if re.fullmatch("(s?(ua)*u?)?", roles + initial):
                heappush(heap, (cost + spent, letters + letter, after, roles + initial))


def test_least_cost_and_first_audit():
    for _ in range(1500):
        turns = [(RANDOM.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), RANDOM.choice(TEXTS) or "x" * RANDOM.randint(0, 2)) for _ in range(RANDOM.randint(0, 9))]
        symbols = [(role[:1], fault) for role, fault in zip([r for r, _ in turns], conversations.faults(turns), strict=True)]
        cost, letters = conversations.edits(symbols)
        assert (cost, letters) == cheapest(turns), turns
        roles = "".join(r[0] for r, _ in conversations.repaired(turns, letters))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_runs():
    cost, letters = conversations.edits([("u", None)] * 20_001)
    assert cost == 2 * 10_001 and len(letters) == 20_002
    assert conversations.edits([("x", "blank")] * 5000) == (15_000, "D" * 5000)


def test_rows_of_a_table(spark):
    rows = [
        (1, 3, "assistant", "Yes."), (1, 1, "user", "Right?"), (1, None, "system", "Be kind."), (1, 1, "user", "Right?"),
        (2, 0, None, None), (3, 5, "user", "So"), (None, 0, "user", "Hm."), (4, 7, "assistant", "A."), (4, 7, "assistant", "B."),
    ]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn int, role string, text string, cost int, audit string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired]) for r in conversations.repair(table.repartition(4)).collect()}
    assert found == {
        1: (1, 0, 1, 0, 1, 3, "KKDK", [("system", "Be kind."), ("user", "Right?"), ("assistant", "Yes.")]),
        2: (0, 1, 0, 0, 0, 3, "D", []),
        3: (0, 0, 0, 1, 0, 3, "D", []),
        None: (0, 0, 0, 0, 0, 2, "KI", [("user", "Hm."), ("assistant", "")]),
        4: (0, 0, 0, 0, 1, 2, "RK", [("user", "A."), ("assistant", "B.")]),
    }
    assert conversations.repair(table.limit(0)).count() == 0
