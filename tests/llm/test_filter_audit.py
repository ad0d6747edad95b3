"""Filter orders against running the filters one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

from restock.llm import filter_audit

RANDOM = random.Random(11)


def fails(text: str, copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             "D": bool(re.search("[#$%&*|]", text)), "E": copy}
    return {name for name, failed in found.items() if failed}


def plain(docs: list[tuple], labels: dict) -> set[tuple]:
    """The audit by running every order over the documents (doc_id, source, text)."""
    first = {}
    for i, _, text in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", i)
    sets = [(source or "", fails(text or "", first[text or ""] < i), *labels.get(i, (0, 0))) for i, source, text in docs]
    out = set()
    for part in {s[0] for s in sets}:
        own, removals, rows = [s[1:] for s in sets if s[0] == part], Counter(), []
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                lost = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in own)
                removals[name] += len(lost)
                rows.append((part, "".join(order), step, len(left), len(lost), failing - len(lost), sum(d[0] == {name} for d in own), sum(d[1] for d in lost), sum(d[2] for d in lost), name))
        out |= {(*row, removals[name]) for *row, name in rows}
    return out


def test_every_order_equals_running_the_filters(spark):
    def text() -> str:
        words = [RANDOM.choice(["moss", "Oak", "reed", "TIN"]) if RANDOM.random() < 0.5 else f"w{k}" for k in range(RANDOM.choice([3, 199, 200, 260]))]
        return RANDOM.choice([" ", "\n", "\t \x0b"]).join(words) + RANDOM.choice(["", " a|b", " 5%", "\x0c"])

    texts = [text() for _ in range(60)] + [None, "", " \x0b", "É" * 300, "x " * 30_000]
    docs = [(k, RANDOM.choice(["a", "b", "", None]), RANDOM.choice(texts)) for k in range(400)] + [(900, "single", "one")]
    labels = {k: (RANDOM.randint(0, 1), RANDOM.randint(0, 1)) for k in range(0, 400, 3)}
    frame = spark.createDataFrame([(*d, 1, 2.0) for d in docs], "doc_id long, source string, text string, part int, failed double").repartition(5)
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (5000, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.audit(filter_audit.failures(frame, known)).collect()]
    assert set(found) == plain(docs, labels) and len(found) == 4 * 600
    assert filter_audit.audit(filter_audit.failures(frame.limit(0), known)).count() == 0


def test_repeated_rows_and_null_ids_count(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "a", "y")]
    sets = filter_audit.failures(spark.createDataFrame(rows, "doc_id long, source string, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {(r.failed, r.docs) for r in sets.collect()} == {(1, 2), (1 + 16, 2)}


def test_swaps_pass_through_every_order():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for k in filter_audit.neighbour_swaps(n):
            order[k : k + 2] = order[k + 1], order[k]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n))))
