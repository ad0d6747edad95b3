"""Secrets in texts: plain patterns, and encoded keys and tokens confirmed by their structure.

Patterns find assignments to secret names, access key ids and long hexadecimal
strings. Beyond those, base64 and hexadecimal candidates are decoded and parsed:
a private key must nest ASN.1 lengths that add up or follow the OpenSSH layout, a
signed token must open with a JSON header that names its algorithm. Candidates
that don't parse are not reported.
"""

from __future__ import annotations

import binascii
import json
import re
from base64 import b64decode, urlsafe_b64decode

from pyspark.sql import DataFrame

from restock.llm.spans import Span, found, ordered

PATTERNS = ("assign", "access", "hex")
KINDS = (*PATTERNS, "private_key", "signed_token")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
BREAK = re.compile(r"\s+|\\+[nr]")  # as it is, or escaped as in JSON
PEM = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+[nr])+)-----END \1PRIVATE KEY-----")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each ASN.1 element in data; None unless their lengths fill it exactly."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more]), at + more
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """True for PKCS#1, PKCS#8 and SEC 1 keys in DER, and for OpenSSH keys."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at : at + 4]) <= 16
    if not data or data[0] != SEQUENCE:
        return False
    outer = elements(data)
    parts = outer and len(outer) == 1 and elements(outer[0][1])
    if not parts or parts[0][0] != INTEGER or len(parts[0][1]) != 1:
        return False
    tags = [tag for tag, _ in parts]
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        algorithm = elements(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return tags == [INTEGER] * 9 or tags[:2] == [INTEGER, OCTETS]


def decode(text: str) -> list[bytes]:
    """What a candidate may stand for: hexadecimal digits, base64 of either alphabet; nothing if it is neither."""
    out = []
    if len(text) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", text):
        out.append(binascii.unhexlify(text))
    bare = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        out.append(b64decode(bare + "=" * (-len(bare) % 4), validate=True))
    except binascii.Error:  # padding amid the text, or one digit too many
        pass
    return out


def is_signed_token(header: str, payload: str) -> bool:
    try:
        head, claims = (json.loads(urlsafe_b64decode(part + "=" * (-len(part) % 4))) for part in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(claims, dict)


def secrets_in(text: str) -> list[Span]:
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("private_key", *m.span()) for m in PEM.finditer(text) if any(map(is_private_key, decode(BREAK.sub("", m[2]))))]
    spans += [("private_key", *m.span()) for m in ENCODED.finditer(text) if any(map(is_private_key, decode(m[0])))]
    spans += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return ordered(spans, KINDS)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, by start) of every row; null and empty texts have none."""
    return found(docs, lambda: secrets_in)
