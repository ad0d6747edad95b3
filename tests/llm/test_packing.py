"""Packed sequences against the tokenizers library, and the packing's own laws."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from restock.llm import packing, tokens

RANDOM = random.Random(13)
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
POOL = ["the ", " ", "  ", "\n", "\x1c", "'s", "1", "½", "é", "<|endoftext|>", "<|", "_", "՘", "\U00032400", "漢", "🙂", "\x00", "\t", " x", "ab"]


def text(n: int) -> str:
    return "".join(RANDOM.choices(POOL, k=n))


def check(found: list, rows: list[tuple], window: int) -> int:
    """Every id is in exactly one piece and sequences have no gaps; returns the padding."""
    library, pieces, sequences = Tokenizer.from_file(FILE), {}, {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
        assert r.length == len(r.ids) > 0 and r.ids_crc32 == zlib.crc32(np.array(r.ids, np.uint32).tobytes())
    assert pieces.keys() == {i for i, _ in rows}
    for i, t in rows:
        own, ids = sorted(pieces[i], key=lambda r: r.start), [*library.encode(t or "", add_special_tokens=False).ids, 0]
        assert [x for r in own for x in r.ids] == ids and {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        size = sum(r.length for r in own)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist() and size <= window
        padding += window - size if size.bit_count() > 1 else 0
    return padding


def test_packed_ids_are_the_library_s(documents):
    rows = [(k, text(RANDOM.choice([0, 3, 40, 200, 900]))) for k in range(300)] + [(900, None), (901, ""), (902, "ab" * 30_000), (903, "one " * 5000)]
    assert check(packing.pack(documents(rows), FILE, 64).collect(), rows, 64) < 5000
    assert packing.pack(documents([]), FILE).count() == 0


def test_documents_that_do_not_go_together_leave_little_padding(documents):
    rows = [(k, "the " * 600) for k in range(100)]
    found = packing.pack(documents(rows), FILE).collect()
    assert check(found, rows, 1024) == 0


def test_long_texts_encode_in_parts(monkeypatch):
    monkeypatch.setattr(tokens, "PART", 30)
    own, library = tokens.encoder(open(FILE).read()), Tokenizer.from_file(FILE)
    for _ in range(300):
        t = text(100)
        assert own.encode(t) == np.array(library.encode(t, add_special_tokens=False).ids, np.uint32).tobytes()


def test_tightest_window_is_taken():
    rooms, plain = packing.Rooms(100), []
    for k in range(3000):
        if RANDOM.random() < 0.6:
            room = RANDOM.randint(0, 100)
            rooms.put(k, room)
            plain.append(room)
        else:
            size = RANDOM.randint(0, 100)
            want = min((r for r in plain if r >= size), default=None)
            found = rooms.take(size)
            assert (found and found[1]) == want
            if want is not None:
                plain.remove(want)


def test_pools_keep_every_token():
    packer, sizes = packing.Packer(100, pool=1000), [RANDOM.choice([1, 30, 60, 60, 60, 99, 100, 350]) for _ in range(800)]
    windows = [w for k, n in enumerate(sizes) for w in packer.add(packing.Piece(k, n, 0, bytes(4 * n)))] + list(packer.finish())
    filled = [sum(p.size for p in w) for w in windows]
    assert sum(filled) == sum(sizes) and max(filled) == 100
    assert sum(100 - n for n in filled if n.bit_count() > 1) <= sum(sizes) / 100
