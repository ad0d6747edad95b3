"""Exact and near duplicates against plain Python over all pairs."""

import random

from brute import exact_groups, fingerprint, near_groups

from restock.llm import exact_dedup, simhash
from restock.operators.components import components

RANDOM = random.Random(5)
WORDS = ["stone", "River", "über", "lamp", "Cloud", "tin", "moss", "été", "oak", "reed", "salt", "wren"]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


BASE = prose(300)
ROWS = [
    (1, BASE), (2, BASE), (3, BASE.replace(" ", "\n\t")), (4, BASE + "  "), (5, BASE.upper()), (6, None), (7, ""), (8, " \x0b\x0c"),
    (9, "a b"), (10, "ab"), (11, "a b"), (12, "x" * 200_000), (13, "tie"), (14, "tie"), (15, prose(40_000)),
    *((20 + k, BASE + " " + prose(1 + k % 3)) for k in range(30)),
    *((60 + k, prose(k)) for k in range(12)),
]


def test_exact_groups(documents):
    found = exact_dedup.exact_duplicates(documents(ROWS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == exact_groups(ROWS)
    assert len(found) == len(ROWS)


def test_one_row_of_each_text_stays(documents):
    docs = documents([*ROWS, *ROWS, (None, "nameless"), (None, "nameless"), (None, "tie")])
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    want = {v[0] for v in exact_groups(ROWS).values()} | {None}
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(want, key=str)


def test_near_groups(documents):
    found = simhash.near_duplicates(documents(ROWS)).collect()
    want = near_groups(ROWS)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == want
    kept = simhash.drop_near_duplicates(documents([*ROWS, *ROWS[:3]]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in want.values()})


def test_fingerprint_of_long_text_matches_plain_majority():
    text = prose(70_000)
    assert simhash.fingerprint(text.encode(), 4) == fingerprint(text)


def test_every_pair_within_the_distance_is_linked(spark):
    start = RANDOM.getrandbits(64)
    values = {start}
    for _ in range(300):
        flipped = RANDOM.choice(sorted(values))
        for b in RANDOM.sample(range(64), RANDOM.randint(1, 6)):
            flipped ^= 1 << b
        values.add(flipped)
    signed = {v - (v >> 63 << 64): v for v in values}
    want = {(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 4}
    for blocks in (6, 8):
        got = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), blocks=blocks).collect()
        assert len(got) == len(want) and {(r.a, r.b) for r in got} == want


def test_large_group_of_distinct_near_copies(spark):
    center = RANDOM.getrandbits(63)
    values = {center} | {center ^ 1 << a ^ 1 << b for a in range(63) for b in range(a)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for part in (20_000, 150):
        found = simhash.links(table, part=part)
        assert found.where("bit_count(a ^ b) > 4 OR a >= b").count() == 0
        assert {(r.node, r.root) for r in components(found).collect()} == {(v, min(values)) for v in values if v > min(values)}
    assert simhash.links(table, crowd=2).count() < 15 * len(values)  # a link for each bucket that a fingerprint is in; all pairs would be 1.9 million


def test_crowded_buckets_connect_what_all_pairs_connect(spark):
    values = {RANDOM.getrandbits(64) for _ in range(3)}
    for _ in range(400):
        flipped = RANDOM.choice(sorted(values))
        for b in RANDOM.sample(range(64), RANDOM.randint(3, 7)):
            flipped ^= 1 << b
        values.add(flipped)
    signed = {v - (v >> 63 << 64): v for v in values}
    root = {v: v for v in signed}
    for a in sorted(signed):
        for b in signed:
            if root[a] != root[b] and (signed[a] ^ signed[b]).bit_count() <= 4:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {v: new if r == old else r for v, r in root.items()}
    assert 10 < len(set(root.values())) < len(root) - 10
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for part in (20_000, 3):
        found = components(simhash.links(table, crowd=2, part=part)).collect()
        assert {r.node: r.root for r in found} == {v: r for v, r in root.items() if v != r}


def test_components_of_a_long_chain(spark):
    order = RANDOM.sample(range(60), 60)
    links = [*zip(order, order[1:], strict=False), (3, 3), (100, 101), (101, 100)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: found.get(n, n) for n in [*range(60), 100, 101]} == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_empty_tables(documents):
    none = documents([])
    assert exact_dedup.exact_duplicates(none).count() == exact_dedup.drop_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0
