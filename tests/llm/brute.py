"""Plain Python statements of what the corpus operators return, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def exact_groups(rows: list[tuple]) -> dict:
    """By doc_id: (keep_id, group_size, kept, digest)."""
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    return {i: (min(own)[1], len(own), min(own)[1] == i, sha(text)) for text, own in groups.items() for _, i in own}


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(rows: list[tuple], max_bits: int = 4) -> dict:
    """By doc_id: (fingerprint in hex, component_id), from all pairs of distinct fingerprints."""
    prints = {i: fingerprint(t) for i, t in rows}
    distinct, group = sorted(set(prints.values())), {f: f for f in prints.values()}

    def root(f: int) -> int:
        while group[f] != f:
            f = group[f]
        return f

    for k, a in enumerate(distinct):
        for b in distinct[:k]:
            if (a ^ b).bit_count() <= max_bits:
                group[root(a)] = root(b)
    least = {}
    for i, f in prints.items():
        least[root(f)] = min(i, least.get(root(f), i))
    return {i: (f"{f:016x}", least[root(f)]) for i, f in prints.items()}


def contamination(rows: list[tuple], items: list[tuple], length: int = 13) -> dict:
    """By doc_id: (n_words, n_hit, item ids, contaminated)."""
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(word, lower(text))
        size = min(length, len(words))
        for k in range(len(words) - size + 1) if size else ():
            windows[tuple(words[k : k + size])].add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for i, text in rows:
        words, hit, found = re.findall(word, lower(text)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        out[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(digits[::-1]):
        total += sum(map(int, str(int(d) * (1 + k % 2))))
    return total % 10 == 0


SECRETS = {
    "assign": (r"""(?a:(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m[0])) <= 15),
}


def spans(text: str | None, patterns: dict) -> list[tuple]:
    """(kind, start, end) by start, then by the kind's place in patterns."""
    found = [(m.start(), k, kind, m.end()) for k, (kind, (p, ok)) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if ok(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]
