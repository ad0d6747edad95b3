"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts are joined into blocks of about a megabyte, so memory follows the block,
not the batch. A longer text is read as several blocks that share a few words, for
callers that can join them up again. A word's hash is a polynomial over its bytes,
read off running sums; equal words have equal hashes in every process, and callers
that need certainty compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def byte_classes(*groups: Iterable[int]) -> np.ndarray:
    """Class of each byte value: 0, or the 1-based number of the group that lists it."""
    table = np.zeros(256, np.uint8)
    for number, group in enumerate(groups, 1):
        table[list(group)] = number
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse; kept for blocks of the usual size only, so that a larger one leaves nothing behind."""
    return _usual_powers() if size <= 2 * BLOCK_BYTES else _new_powers(size)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(2 * BLOCK_BYTES)


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return of(BASE), of(pow(BASE, -1, 1 << 64))


class Block(NamedTuple):
    """Consecutive texts, or a part of a long one, and the runs of equal byte class (other than 0) in them."""

    first: int  # index of the first text
    texts: int
    data: np.ndarray  # bytes, a newline after each text
    begin: np.ndarray  # where each text starts in data
    start: np.ndarray  # runs: first byte, byte after the last, class, text number
    end: np.ndarray
    kind: np.ndarray
    text: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray  # powers that turn a difference of sums into a hash
    before: int = 0  # runs of a long text ahead of this part
    continued: bool = False  # whether the first runs are the last ones of the part before
    continues: bool = False  # whether the last runs are the first ones of the next part

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each byte range."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _block(first: int, part: list[bytes], classes: np.ndarray) -> Block:
    data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
    begin = np.cumsum([0, *(len(t) + 1 for t in part[:-1])])
    kind = classes[data]
    change = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    start = np.concatenate(([0], change))
    end = np.concatenate((change, [len(data)]))
    kept = kind[start] > 0
    start, end = start[kept], end[kept]
    sums = np.zeros(len(data) + 1, np.uint64)
    powers, inverse = _powers(len(data))
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    return Block(first, len(part), data, begin, start, end, kind[start], np.searchsorted(begin, start, "right") - 1, sums, inverse)


def _parts(first: int, text: bytes, classes: np.ndarray, overlap: int) -> Iterator[Block]:
    """One text as blocks, each starting with the last overlap runs of the one before."""
    at, before, size = 0, 0, BLOCK_BYTES
    while True:
        part, continues = text[at : at + size], at + size < len(text)
        if continues:  # the last run may go on, so it is left to the next part
            gaps = np.flatnonzero(classes[np.frombuffer(part, np.uint8)] == 0)
            part = part[: gaps[-1]] if len(gaps) else b""
        block = _block(first, [part], classes)
        runs = len(block.start)
        if continues and runs <= 2 * overlap:  # very long words
            size *= 2
            continue
        yield block._replace(begin=np.array([-at]), before=before, continued=at > 0, continues=continues)
        if not continues:
            return
        at, before, size = at + int(block.start[runs - overlap]), before + runs - overlap, BLOCK_BYTES


def blocks(texts: list[bytes], classes: np.ndarray, overlap: int = 0) -> Iterator[Block]:
    """The texts in order, as blocks. Class 0 must hold the newline, which separates texts.

    With an overlap, a text longer than a block comes in parts that share so many
    runs; without, it makes a block of its own.
    """
    first = 0
    while first < len(texts):
        if overlap and len(texts[first]) > BLOCK_BYTES:
            yield from _parts(first, texts[first], classes, overlap)
            first += 1
            continue
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < BLOCK_BYTES):
            size += len(texts[last]) + 1
            last += 1
        yield _block(first, texts[first:last], classes)
        first = last


def as_bytes(column) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes; null reads as empty."""
    return [t or b"" for t in column.cast("binary").to_pylist()]
