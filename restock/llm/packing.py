"""Documents packed into token windows of one size, with next to no padding.

A document longer than a window is first cut into full windows. What is left of it,
and every shorter document, goes by falling size into the open window that it fills
best. A segment tree over the windows' remaining room finds that one. Where many
documents have sizes that don't go together, windows stay half empty; their documents
are then cut to fill one window after the other.

Every task packs its own documents, pool after pool, so no text is shuffled and memory
follows the pool. Its very last tokens make windows of powers of two, which need no
padding either.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from restock.llm.tasks import mapped
from restock.llm.tokens import encoder

WINDOW = 1024
POOL = 1 << 22  # tokens that are packed at once
END = bytes(4)  # id 0, after every document


class Piece(NamedTuple):
    """Some consecutive tokens of a document."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes  # four for each token

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first at tokens, and the rest."""
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


def _size(pieces: list[Piece]) -> int:
    return sum(p.size for p in pieces)


class Rooms:
    """Open windows by their remaining room: leaf r of a segment tree holds those with room for r tokens, every other node counts those beneath."""

    def __init__(self, most: int):
        self.first = 1 << most.bit_length()
        self.count = [0] * (2 * self.first)
        self.windows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, n: int) -> None:
        node = self.first + room
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The window with the least room that is enough, and that room; it is open no more."""
        node = self.first + size
        while not self.count[node]:  # up until a subtree further right has a window
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.first:  # down to its leftmost one
            node = 2 * node + (not self.count[2 * node])
        room = node - self.first
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Windows filled by best-fit decreasing; no piece is larger than a window."""
    rooms, filled = Rooms(window), []
    for piece in sorted(pieces, key=attrgetter("size"), reverse=True):
        found = rooms.take(piece.size)
        if found is None:
            found = len(filled), window
            filled.append([])
        filled[found[0]].append(piece)
        rooms.put(found[0], found[1] - piece.size)
    return filled


def fill(pieces: list[Piece], sizes: Iterator[int]) -> Iterator[list[Piece]]:
    """Windows of the given sizes, filled one after the other by cutting pieces; the last may stay open."""
    own, room = [], next(sizes, 0)
    for piece in pieces:
        while piece.size >= room > 0:
            head, piece = piece.cut(room)
            yield [*own, head]
            own, room = [], next(sizes, 0)
        if piece.size:
            own.append(piece)
            room -= piece.size
    if own:
        yield own


class Packer:
    """Packs pieces as they come; yields finished windows."""

    def __init__(self, window: int, pool: int = POOL):
        self.window, self.pool = window, pool
        self.waiting: list[Piece] = []
        self.tokens = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.size >= self.window:
            head, piece = piece.cut(self.window)
            yield [head]
        if piece.size:
            self.waiting.append(piece)
            self.tokens += piece.size
        if self.tokens >= self.pool:
            yield from self.pack()

    def pack(self) -> Iterator[list[Piece]]:
        """Pack what waits. Less than a window of it goes on waiting."""
        loose = []
        for own in best_fit(self.waiting, self.window):
            if self.window - _size(own) <= self.window // 64:
                yield own
            else:
                loose += own
        self.waiting = []
        for own in fill(loose, iter(lambda: self.window, None)):
            if _size(own) == self.window:
                yield own
            else:
                self.waiting = own
        self.tokens = _size(self.waiting)

    def finish(self) -> Iterator[list[Piece]]:
        """The last windows."""
        yield from self.pack()
        sizes = (1 << k for k in range(self.tokens.bit_length() - 1, -1, -1) if self.tokens >> k & 1)
        yield from fill(self.waiting, sizes)


COLUMNS = {"start": "bigint", "length": "bigint", "ids_crc32": "bigint", "doc_tokens": "bigint", "sequence_id": "bigint", "offset": "bigint"}


def pack(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """The pieces of every row of docs: where they lie in the document and in which sequence.

    doc_id, start (tokens of the document before the piece), length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset (place
    in the sequence) and, unless left out, ids. Id 0 ends every document, so null and empty
    texts have one token. Rows that repeat are packed each for itself.

    No sequence is longer than window. One that is shorter is to be padded to it, unless
    its length is a power of two. tokenizer_file is one of the tokenizers library with a
    byte-level BPE; by default byte_bpe_50k.json in the folder TOKENIZER_DIR. It is read
    here and sent to the tasks.
    """
    tokenizer = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(windows: list[list[Piece]], first: int, type_: pa.DataType) -> pa.RecordBatch:
        table = []
        for number, own in enumerate(windows, first):
            at = 0
            for p in own:
                table.append((p.start, p.size, zlib.crc32(p.ids), p.doc_tokens, number, at))
                at += p.size
        pieces = [p for own in windows for p in own]
        columns = [pa.array([p.doc_id for p in pieces], type_), *map(pa.array, np.array(table, np.int64).reshape(-1, len(COLUMNS)).T)]
        if with_ids:
            columns.append(pa.array([np.frombuffer(p.ids, np.int32) for p in pieces], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *COLUMNS, *["ids"] * with_ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer, type_ = encoder(tokenizer), Packer(window), pa.null()

        def windows() -> Iterator[list[Piece]]:
            nonlocal type_
            for b in batches:
                type_ = b["doc_id"].type
                for i, text in zip(b["doc_id"].to_pylist(), b["text"], strict=True):
                    ids = own.encode(text.as_py() or "") + END
                    yield from packer.add(Piece(i, len(ids) // 4, 0, ids))
            yield from packer.finish()

        number = TaskContext.get().partitionId() << 33  # windows of a task count on from here
        ready: list[list[Piece]] = []
        for w in windows():
            ready.append(w)
            if len(ready) == 1000:
                yield rows(ready, number, type_)
                number, ready = number + len(ready), []
        if ready:
            yield rows(ready, number, type_)

    schema = ", ".join([f"doc_id {kind}", *(f"{n} {t}" for n, t in COLUMNS.items()), *["ids array<int>"] * with_ids])
    return mapped(docs.select("doc_id", "text"), run, schema)
