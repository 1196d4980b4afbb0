"""Find secrets in whole texts: named assignments, access keys, long hex strings and encoded keys.

Strings that merely look encoded are reported only if their structure holds:
base64 or hex is decoded, and the bytes must be a private key whose nested
lengths fit exactly (DER, or the length-prefixed fields of OpenSSH), or a
signed token whose header names an algorithm.  Public keys are no secrets.

A null text is empty and has no secrets.  Positions are code points, the end is
exclusive.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which they are listed where two start at the same place.
KINDS = ("assign", "access", "hex", "token", "key")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40})KEY-----([A-Za-z0-9+/=\s]+)-----END \1KEY-----")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}")
_HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")


def _decode(text: str, url: bool = False) -> bytes:
    """Base64 with or without padding; nothing if it is not valid."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if url else None, validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_der_key(data: bytes) -> bool:
    """A private key in DER: one sequence that fills ``data`` and whose elements fill it in turn, a version first."""

    def element(at: int, end: int) -> tuple[int, int, int] | None:
        if at + 2 > end:
            return None
        size, body = data[at + 1], at + 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or body + n > end:
                return None
            size, body = int.from_bytes(data[body:body + n], "big"), body + n
        return (data[at], body, body + size) if body + size <= end else None

    outer = element(0, len(data))
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    kinds, at = [], outer[1]
    while at < outer[2]:
        inner = element(at, outer[2])
        if not inner:
            return False
        if inner[0] == 0x30 and not element(inner[1], inner[2]):
            return False
        kinds.append(inner[0])
        at = inner[2]
    # Behind the version, 0 or 1, come an algorithm and the key, the key alone, or the numbers of an RSA or DSA key.
    versioned = data[outer[1]:outer[1] + 3] in (b"\x02\x01\x00", b"\x02\x01\x01")
    return versioned and (kinds[1:3] == [0x30, 0x04] or kinds[1:2] == [0x04] or len(kinds) >= 6 and set(kinds) == {0x02})


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key: cipher, key derivation and its options, the public keys, and the private part, which ends ``data``."""
    start = b"openssh-key-v1\0"
    if not data.startswith(start):
        return False

    def behind(at: int) -> int:
        """Where the length-prefixed field at a place ends; beyond the data if it is cut off."""
        return at + 4 + int.from_bytes(data[at:at + 4], "big") if at + 4 <= len(data) else len(data) + 1

    at = behind(behind(behind(len(start))))
    keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    while keys and at < len(data):
        keys, at = keys - 1, behind(at)
    return at < len(data) and behind(at) == len(data)


def is_signed_token(token: str) -> bool:
    """Three dot-joined parts whose first is a JSON header that names an algorithm."""
    try:
        header = json.loads(_decode(token.split(".")[0], url=True))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _is_key(data: bytes) -> bool:
    return is_der_key(data) or is_ssh_key(data)


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [("token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    armoured = []
    if "-----BEGIN " in text:
        armoured = [m.span() for m in _ARMOUR.finditer(text) if _is_key(_decode("".join(m[2].split())))]
        found += [("key", *s) for s in armoured]
    for m in _BASE64.finditer(text):
        if _is_key(_decode(m[0])) and not any(a <= m.start() < b for a, b in armoured):
            found.append(("key", *m.span()))
    found += [("key", *m.span()) for m in _HEX_BYTES.finditer(text) if _is_key(bytes.fromhex(m[0]))]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(texts: pa.Array) -> pa.Array:
    """All secrets of each text."""
    rows = [[{"kind": k, "start": a, "end": b} for k, a, b in secrets_in(t.as_py() or "")] for t in texts]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def without_secrets(texts: pa.Array) -> pa.Array:
    """Each text with every secret replaced by ``[kind]``; overlapping ones are replaced together."""
    out = []
    for t in texts:
        text, parts, at = t.as_py(), [], 0
        for kind, start, end in secrets_in(text or ""):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        out.append(text if not parts else "".join(parts) + text[at:])
    return pa.array(out, pa.string())


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the number of secrets of each plain kind, a digest of those and a list of all.

    ``base_sha256`` covers assignments, access keys and hex strings, written as
    ``kind:start:end`` and joined by commas; ``spans`` lists every kind.
    """
    rows = documents.select("doc_id", F.arrow_udf(secret_spans, SPANS)("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*KINDS[:3]))
    return rows.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
                       F.size("found").cast("bigint").alias("n_secrets"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced and ``n_chars``, if there, counted again."""
    clean = documents.withColumn("text", F.arrow_udf(without_secrets, "string")("text"))
    return clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else clean
