"""Token ids equal to the tokenizers library's, for byte-level BPE files such as GPT-2's.

tiktoken encodes with the same vocabulary and is several times faster. Very long words
and characters newer than this Python's Unicode tables, which the two libraries may
class differently, go through the tokenizers library itself.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # GPT-2's words
LONG = 10_000  # characters of a word that is long for tiktoken
LONG_WORD = re.compile(rf"\S{{{LONG}}}|\s{{{LONG}}}")
PART = 1 << 20  # characters that are encoded at once


@lru_cache(maxsize=1)
def _unassigned() -> np.ndarray:
    """For each code point, whether it has no category."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])


def _is_new(text: str) -> bool:
    """Whether a text holds a character without a category; most texts are settled by the two quick tests."""
    if text.isascii() or text.replace("\n", " ").isprintable():
        return False
    return bool(_unassigned()[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any())


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Encodes by the contents of a tokenizers file whose model is a byte-level BPE without added space."""

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        added = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        value = _byte_values()
        vocabulary = json.loads(tokenizer)["model"]["vocab"]
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in vocabulary.items() if token not in added}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.added = list(added)

    def _part(self, text: str) -> bytes:
        if _is_new(text) or len(text) >= LONG and LONG_WORD.search(text):
            ids = self.library.encode(text, add_special_tokens=False).ids
        elif any(token in text for token in self.added):
            ids = self.fast.encode(text, allowed_special="all")
        else:
            ids = self.fast.encode_ordinary(text)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers, without special tokens around them.

        Words never reach over a space that follows a character other than white
        space, so a long text is cut there and encoded in parts.
        """
        out, at = [], 0
        while len(text) - at > PART:
            end = text.find(" ", at + PART)
            while end > 0 and text[end - 1].isspace():
                end = text.find(" ", end + 1)
            if end < 0:
                break
            out.append(self._part(text[at:end]))
            at = end
        return b"".join([*out, self._part(text[at:] if at else text)])


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(tokenizer)
