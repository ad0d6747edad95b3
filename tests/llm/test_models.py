"""Learnt scores on texts held out from training."""

import random
import tracemalloc

import numpy as np

from restock.llm import quality, toxicity, words
from restock.llm.linear import training_rows

RANDOM = random.Random(3)
WORDS = [a + b for a in ("mo", "ta", "ri", "ke", "lu") for b in ("ba", "do", "fen", "gil", "sar")]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n)) + "."


def test_toxic_sentence_is_found_from_document_labels(spark, documents):
    # Every other text is labelled toxic for one made-up word in one of its sentences.
    texts = [[prose(8) for _ in range(6)] for _ in range(600)]
    for own in texts[::2]:
        own[RANDOM.randrange(6)] = f"{prose(3)[:-1]} zurgblat {prose(3)}"
    rows = [(k, " ".join(own)) for k, own in enumerate(texts)]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    weights = toxicity.train(documents(rows), labels)
    scored = toxicity.score(documents([*rows[400:], (900, None), (901, "")]), weights).collect()
    assert all(r.predicted == (r.doc_id < 900 and r.doc_id % 2 == 0) for r in scored)
    assert all("zurgblat" in s.sentence for r in scored for s in r.offending)
    assert sum(bool(r.offending) for r in scored) == 100


def test_length_alone_is_not_toxic():
    # The toxic word is made up.
    short = [f"{prose(5)[:-1]} {word} {prose(5)}".encode() for _ in range(100) for word in ("zurgblat", "mota")]
    weights = toxicity.fit(short, np.tile([1, 0], 100))
    long = [prose(6) for _ in range(5000)]
    texts = ["\n".join(own).encode() for own in (long, [*long[:2500], f"{prose(3)[:-1]} zurgblat {prose(3)}", *long[2500:]])]
    (clean, toxic), offending = toxicity.scores(texts, weights, 0.3)
    assert clean < 0.01 and toxic >= 0.3
    assert [len(found) for found in offending] == [0, 1]


def test_quality_of_held_out_texts(spark, documents):
    rows = [(k, prose(40) if k % 2 else " ".join([RANDOM.choice(WORDS)] * 20 + [RANDOM.choice(WORDS)] * 20)) for k in range(300)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    scored = quality.score(documents([*rows[200:], (900, None), (901, "")]), quality.train(documents(rows), labels)).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored if r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 102


def test_repeated_ids_and_odd_labels_stay_bounded(spark, documents):
    rows = documents([(1, "a")] * 500 + [(2, "b"), (3, "c"), (4, "d")])
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 7), (4, -1), (2, 5)], "doc_id long, toxic int")
    found = training_rows(rows, labels, "toxic", 50).collect()
    assert len(found) == 50 and {r.label for r in found} <= {0, 1}
    assert toxicity.score(rows, toxicity.train(rows, labels)).count() == 503


def long_texts() -> list[bytes]:
    """Texts above the size of a block, some without sentence ends, spaces or words, among short ones."""
    n = 3 * words.BLOCK_BYTES
    own = [prose(9) for _ in range(n // 60)]
    texts = ["", own[0], " ".join(own), "a", "\n".join(own).replace(".", ""), "x" * n + " mota mota, " * 9, " " * n, prose(4), "ba, do" * (n // 6)]
    return [t.encode() for t in texts]


def whole(texts, classes, overlap=0):
    return words.blocks(texts, classes)


def test_parts_of_long_texts_give_the_scores_of_whole_ones(monkeypatch):
    texts, random = long_texts(), np.random.default_rng(2)
    good, bad = random.normal(0, 1, (1 << quality.BITS) + 1), random.normal(-0.3, 1, (1 << toxicity.BITS) + 1)
    labels = np.arange(len(texts)) % 2

    def results():
        scored, offending = toxicity.scores(texts, bad, 0.9)
        counted = [(i.tolist(), n.tolist(), int(size)) for i, n, size in quality._counted(texts)]
        found = [[s["sentence"] for s in own] for own in offending]
        return (counted, found), (quality.scores(texts, good), scored, toxicity.fit(texts, labels, 1))

    same, near = results()
    monkeypatch.setattr(quality, "blocks", whole)
    monkeypatch.setattr(toxicity, "blocks", whole)
    want_same, want_near = results()
    assert same == want_same
    assert all(np.allclose(a, b) for a, b in zip(near, want_near, strict=True))


def test_memory_does_not_follow_a_long_text():
    text = [(prose(2000) + "\n").encode() * 2000]
    assert len(text[0]) > 15 << 20
    good, bad = np.zeros((1 << quality.BITS) + 1, np.float32), np.full((1 << toxicity.BITS) + 1, -1, np.float32)
    tracemalloc.start()
    quality.scores(text, good)
    toxicity.scores(text, bad, 0.3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(text[0]) + (120 << 20)


def test_long_texts_leave_no_tables_behind():
    (block,) = words.blocks([b"ab " * (1 << 20)], words.byte_classes(b"ab"))
    whole, part = block.hashes(block.start, block.end), next(words.blocks([b"ab"], words.byte_classes(b"ab")))
    assert set(whole) == set(part.hashes(part.start, part.end))
    assert len(words._usual_powers()[0]) == 2 * words.BLOCK_BYTES


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = documents([(1, "a")])
    assert quality.score(some, quality.train(some, none)).first().score == 0.5
    assert toxicity.score(some, toxicity.train(some, none)).first().predicted == 0
    assert toxicity.score(documents([]), toxicity.train(some, none)).count() == 0
