"""SentencePiece encoding by an agenda of adjacent symbol pairs, for merge-type vocabularies.

A text is cut where no piece of the vocabulary can reach across (before spaces,
after letters, around line ends) and its parts are encoded on their own. In a part
the agenda holds every pair of neighbours that forms a piece; the one with the
highest score merges first, the leftmost on ties. New parts of a batch merge side
by side in numpy; long or unusual ones keep a heap each. Characters that end up in no
piece become their UTF-8 byte pieces. Every distinct part is checked against the
sentencepiece library in the Arrow batch that first brings it up.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from restock.llm.tasks import mapped
from restock.llm.words import as_bytes

SPACE = "▁"  # stands for a space inside pieces
LETTERS = "A-Za-z\u00c0-\u024f"  # Latin letters
PART = re.compile(f"\n|{SPACE}*+[^{LETTERS}{SPACE}\n]*+[{LETTERS}]*+")
ACROSS = re.compile(f"[{LETTERS}][^{LETTERS}]|[^{SPACE}]{SPACE}|\n")  # in a piece, this would reach across a cut
REMEMBERED = 250_000  # distinct parts whose ids a Python worker keeps
SHORT = 32  # characters of a part that is merged side by side with others
NO_PIECE = np.iinfo(np.int64).max
LONGEST = 64  # characters of a part worth remembering


class Encoder:
    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.scores = {self.library.id_to_piece(i): (-self.library.get_score(i), i) for i in ids if i not in special}
        if any(map(ACROSS.search, self.scores)):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = (np.uint32(i).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self.known: dict[str, bytes] = {}
        self.of_character = np.full(sys.maxunicode + 1, -1, np.int32)
        for piece, (_, i) in self.scores.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        self.size, ranks = len(ids), {score: k for k, score in enumerate(sorted({score for score, _ in self.scores.values()}))}
        pairs = sorted(
            (self.scores[piece[:k]][1] * self.size + self.scores[piece[k:]][1], ranks[score], i)
            for piece, (score, i) in self.scores.items()
            for k in range(1, len(piece))
            if piece[:k] in self.scores and piece[k:] in self.scores
        )
        self.pair, self.rank, self.whole = (np.array(c) for c in zip(*pairs, strict=True))

    def merge(self, word: str) -> list[int]:
        """Ids of one part of a text, whose agenda is a heap."""
        symbols, scores = list(word), self.scores
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        agenda = [(found[0], i, a + b) for i, (a, b) in enumerate(pairwise(word)) if (found := scores.get(a + b))]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left] if symbols[left] else len(word)
            if right == len(word) or symbols[left] + symbols[right] != piece:
                continue  # one of the two has merged with another since
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < len(word):
                before[following] = left
                if found := scores.get(piece + symbols[following]):
                    heappush(agenda, (found[0], left, piece + symbols[following]))
            if (previous := before[left]) >= 0 and (found := scores.get(symbols[previous] + piece)):
                heappush(agenda, (found[0], previous, symbols[previous] + piece))
        ids: list[int] = []
        for s in symbols:
            if s in scores:
                ids.append(scores[s][1])
            elif s:
                ids.extend(self.bytes[b] for b in s.encode())
        return ids

    def merge_alike(self, words: list[str]) -> list[list[int] | None]:
        """Ids of parts of equal length, merged side by side; None for one with a character that is no piece.

        Row by row, symbols holds a part's ids and agenda the rank of each pair
        of neighbours. Every round merges the best pair of each part.
        """
        symbols = self.of_character[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].reshape(len(words), -1)
        out: list[list[int] | None] = [None] * len(words)
        row = np.flatnonzero((symbols >= 0).all(1))
        symbols = symbols[row]
        agenda, merged = self._pairs(symbols[:, :-1], symbols[:, 1:])
        while len(row):
            width = agenda.shape[1]
            done = agenda.min(1) == NO_PIECE if width else np.ones(len(row), bool)
            for k, ids in zip(row[done].tolist(), symbols[done].tolist(), strict=True):
                out[k] = ids
            row, symbols, agenda, merged = row[~done], symbols[~done], agenda[~done], merged[~done]
            if not len(row):
                break
            each, at = np.arange(len(row)), agenda.argmin(1)
            symbols[each, at] = merged[each, at]
            place = np.arange(width)
            symbols = np.take_along_axis(symbols, place + (place > at[:, None]), 1)
            place = np.minimum(place[:-1] + (place[:-1] >= at[:, None]), width - 1)
            agenda, merged = np.take_along_axis(agenda, place, 1), np.take_along_axis(merged, place, 1)
            for side in (at - 1, at):  # the pairs that the new symbol is part of
                k = np.flatnonzero((side >= 0) & (side < width - 1))
                agenda[k, side[k]], merged[k, side[k]] = self._pairs(symbols[k, side[k]], symbols[k, side[k] + 1])
        return out

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank by score and id of the piece that each pair of ids forms; NO_PIECE where there is none."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.rank[at], NO_PIECE), self.whole[at]

    def _learn(self, words: list[str]) -> None:
        """Encode words and compare each with the library, past the space it adds and a line end that merges with nothing."""
        words.sort(key=len)
        merged: list[list[int] | None] = []
        for size, alike in groupby(words, len):
            merged += self.merge_alike(list(alike)) if size <= SHORT else [None for _ in alike]
        checked = self.library.encode(["\n" + w for w in words], num_threads=1)
        for word, ids, other in zip(words, merged, checked, strict=True):
            if (own := self.merge(word) if ids is None else ids) != other[2:]:
                raise ValueError(f"{word!r} encodes to {own}, the library says {other}")
            self.known[word] = np.array(own, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, begin and end ids included."""
        split = [PART.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list({w for words in split for w in words}.difference(self.known)))
        known = self.known
        out = [b"".join([self.begin, *map(known.__getitem__, words), self.end]) for words in split]
        for word in [w for w in known if len(w) > LONGEST]:
            del known[word]
        return out


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that known parts stay known."""
    return Encoder(model)


def encode(docs: DataFrame, model_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 and, unless left out, ids of every row.

    model_file is a SentencePiece model of type BPE with byte fallback; by
    default piece_bpe_32k.model in the folder TOKENIZER_DIR. It is read here
    and sent to the tasks. Null text counts as empty: begin and end ids only.
    """
    model = Path(model_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for b in batches:
            encoded = own.encode([t.decode() for t in as_bytes(b["text"])])
            ids = [np.frombuffer(e, np.uint32) for e in encoded]
            decoded = own.library.decode([i.tolist() for i in ids], num_threads=1)
            columns = {
                "doc_id": b["doc_id"],
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(e).hexdigest() for e in encoded]),
                "decoded_sha256": pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded]),
            }
            if with_ids:
                columns["ids"] = pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return mapped(docs.select("doc_id", "text"), run, schema)
