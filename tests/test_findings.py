"""Typing slips, unusual quantities, heading meanings and tangled products against plain Python."""

import math
import random
from collections import defaultdict
from itertools import pairwise

from restock.operators.outliers import style_limits, style_sketches, unusual
from restock.operators.typos import one_slip_apart
from restock.plans import queries

RANDOM = random.Random(23)


def slips(text: str, letters: str) -> set[str]:
    """Everything one slip away from a text."""
    cuts = [(text[:k], text[k:]) for k in range(len(text) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}


def test_every_slip_is_found(spark):
    texts = {"".join(RANDOM.choices("AB-é🙂", k=RANDOM.randint(0, 6))) for _ in range(700)}
    table = spark.createDataFrame([(t,) for t in texts], "sku string")
    found = {(r.sku, r.other) for r in one_slip_apart(table, table.withColumnRenamed("sku", "other")).collect()}
    assert found == {(a, b) for a in texts for b in slips(a, "AB-é🙂") & texts if a != b}


def test_unusual_quantities_are_judged_by_sketches(spark):
    data = [(s, k, style, float(RANDOM.choice([RANDOM.gauss(50, 9), RANDOM.gauss(50, 9), 200 * RANDOM.random()]))) for s in range(1, 7) for style, n in (("A", 400), ("B", 6), (":", 3)) for k in range(n)]
    quantities = spark.createDataFrame(data, "snapshot_id long, row_ord long, parent_sku string, qty double")
    limits = style_limits(style_sketches(quantities, "snapshot_id"), "snapshot_id").cache()
    bounds = {(r.snapshot_id, r.parent_sku): (r.low, r.high) for r in limits.collect()}
    history = defaultdict(list)
    for s in range(1, 7):
        for style in ("A", "B", ":"):
            past = sorted(history[style])
            assert ((s, style) in bounds) == (len(past) >= 20)
            if len(past) >= 20:
                low, high = bounds[s, style]
                q1, q3 = (3 * high + 5 * low) / 8, (5 * high + 3 * low) / 8  # from low = q1 - 1.5 (q3 - q1) and high = q3 + 1.5 (q3 - q1)
                for q, p in ((q1, 0.25), (q3, 0.75)):
                    a, b = (past[math.ceil(round(x * len(past), 9)) - 1] for x in (p - 0.01, p + 0.01))
                    assert a - 1e-6 <= q <= b + 1e-6
        for _, _, style, qty in (d for d in data if d[0] == s):
            history[style].append(qty)
    found = {(r.snapshot_id, r.row_ord, r.parent_sku) for r in unusual(quantities, limits, "snapshot_id", ["row_ord"]).collect()}
    assert found == {d[:3] for d in data if (d[0], d[2]) in bounds and not bounds[d[0], d[2]][0] <= d[3] <= bounds[d[0], d[2]][1]}


def test_catalog_groups(spark, data_dir):
    folder = str(data_dir / "odd")
    keys = {r.row_ord: r for r in queries.catalog_sku_keys(spark, folder).collect()}
    group = {i: i for i in keys}

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    shared = defaultdict(list)
    for i, r in keys.items():
        for key in [("handle", r.handle), ("sku", r.sku), ("parent", r.parent_sku)]:
            if key[1]:
                shared[key].append(i)
        shared["row", r.handle, r.title, r.option1_value].append(i)
    for own in shared.values():
        for a, b in pairwise(own):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    members = defaultdict(list)
    for i in keys:
        members[root(i)].append(i)
    counts = {g: [len({getattr(keys[i], c) for i in own} - {""}) for c in ("handle", "parent_sku")] for g, own in members.items()}
    want = {(i, r.handle, r.sku, r.parent_sku, root(i), *counts[root(i)]) for i, r in keys.items()}
    found = [tuple(r) for r in queries.catalog_tangles(spark, folder).collect()]
    assert set(found) == want and len(found) == len(want)


def sheets(spark, folder: str, sheet_rows: list[tuple]) -> None:
    """Uploads of made-up products A, B, C ... that the shop offers in 8, 10 and M; all others are unknown to it."""
    variants = [(f"h{p}", "t", "Size", size, f"{p}-{size}") for p in "ABCDEF" for size in (["8", "10", "M"] if p < "D" else ["10", "M"])]
    cells = "row_ord long, handle string, title string, option1_name string, option1_value string, sku string"
    spark.createDataFrame([(k, *v) for k, v in enumerate(variants)], cells).write.parquet(f"{folder}/shop_catalog.parquet")
    spark.createDataFrame(sheet_rows, "sheet_id long, row_ord long, cells array<string>").write.parquet(f"{folder}/sheet_uploads.parquet")
