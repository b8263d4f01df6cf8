"""Secrets in text: patterns first, then structural confirmation of encoded candidates."""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import named

# In the order in which spans with an equal start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
SPAN = "struct<kind:string,start:int,end:int>"

_ASSIGN = re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# In JSON and in source code, line breaks and slashes are often escaped.
_PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----"
                  r"((?:\x20*(?:[\r\n]|\\+[rn])+[A-Za-z][A-Za-z0-9-]*:[^\r\n\\]*)*)"
                  r"((?:[A-Za-z0-9+/=\s]|\\+[rn/])+)-----END \1-----")
_ESCAPED = re.compile(r"\\+[rn]?")
# Encoded keys begin with a DER sequence (0x30, base64 "M") or with the OpenSSH mark.
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:M|b3Bl)[A-Za-z0-9+/_-]{39,}={0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6f70)[0-9A-Fa-f]{62,}")
# Without the other two parts the first one matches alone, so that no text is read again from every "eyJ" in it.
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]++(\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+)?")

_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\0"
# Encryption by password: the object ids of PKCS#5 and PKCS#12 begin so.
_BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def _decoded(text: str) -> bytes | None:
    """Base64 in either alphabet, padded or not; null when it is neither."""
    bare = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tag-length-value elements that fill the data exactly; null when they do not."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def _is_private_key(data: bytes | None) -> bool:
    """Whether bytes hold an RSA, DSA, EC, PKCS#8 or OpenSSH private key, nested lengths included.

    PKCS#8 keys may be encrypted.
    """
    if not data:
        return False
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data) and int.from_bytes(data[at:at + 4], "big") >= 1
    if data[0] != _SEQUENCE:
        return False
    outer = _elements(data)
    parts = outer and len(outer) == 1 and _elements(outer[0][1])
    if not parts:
        return False
    tags = [tag for tag, _ in parts]
    if tags == [_SEQUENCE, _OCTETS]:
        algorithm = _elements(parts[0][1])
        return (bool(algorithm) and algorithm[0][0] == _OBJECT_ID
                and algorithm[0][1].startswith(_BY_PASSWORD) and len(parts[1][1]) >= 16)
    if len(parts) < 3 or tags[0] != _INTEGER:
        return False
    if tags == [_INTEGER] * 6:  # DSA: version 0, then a prime of 512 bits or more
        return parts[0][1] == b"\0" and len(parts[1][1]) >= 64
    if len(parts) >= 9 and set(tags[:9]) == {_INTEGER}:
        return True
    if parts[0][1] == b"\1" and tags[1] == _OCTETS:
        return len(parts[1][1]) >= 16
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        algorithm = _elements(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == _OBJECT_ID and bool(_elements(parts[2][1]))
    return False


def _is_pem_key(headers: str, body: str) -> bool:
    """Whether the body of a PEM block is a private key, or one encrypted as its headers say."""
    data = _decoded(_ESCAPED.sub("", body))
    if "DEK-Info:" in headers:  # nothing but whole cipher blocks can be seen
        return bool(data) and len(data) >= 16 and len(data) % 8 == 0
    return _is_private_key(data)


def _is_signed_token(text: str) -> bool:
    """Whether the first part decodes to a JSON header that names a signing algorithm."""
    try:
        header = json.loads(_decoded(text.split(".", 1)[0]) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Every secret of a text as (kind, start, end) in code points, by start, then kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]

    keys = []
    if "PRIVATE KEY-----" in text:
        keys += [m.span() for m in _PEM.finditer(text) if _is_pem_key(m[2], m[3])]
    for m in _ENCODED.finditer(text):
        if _is_private_key(_decoded(m[0])):
            keys.append(m.span())
    for m in _HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and _is_private_key(bytes.fromhex(m[0])):
            keys.append(m.span())
    end = 0
    for start, stop in sorted(keys, key=lambda s: (s[0], -s[1])):
        if start >= end:
            spans.append(("private_key", start, stop))
            end = stop
    if "eyJ" in text:
        spans += [("signed_token", *m.span()) for m in _TOKEN.finditer(text)
                  if m[1] and _is_signed_token(m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _spans_of(texts: pa.Array) -> pa.Array:
    found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t or "")]
             for t in texts.to_pylist()]
    return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                               ("end", pa.int32())])))


def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        pieces, at = [], 0
        for span in found or []:
            if span["end"] > at:
                if span["start"] >= at:
                    pieces += [text[at:span["start"]], f"[{span['kind']}]"]
                at = span["end"]
        out.append(text if not pieces else "".join(pieces) + text[at:])
    return pa.array(out, pa.string())


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: the kind and the code-point span of each secret in the text.

    ``assign`` (a named credential and its value), ``access`` (cloud access key ids)
    and ``hex`` (32 or more hex digits) are found by pattern.  ``private_key`` and
    ``signed_token`` are reported only after the base64 or hex text has been decoded
    and its inner structure parsed.  A null or empty text has no spans.
    """
    return docs.withColumn("secrets", F.arrow_udf(_spans_of, f"array<{SPAN}>")(named(text_col)))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every secret in the text by its kind in brackets; other text stays as it is.

    Overlapping secrets become one mark, that of the first.
    """
    spans = F.arrow_udf(_spans_of, f"array<{SPAN}>")(named(text_col))
    return docs.withColumn(text_col, F.arrow_udf(_masked, "string")(named(text_col), spans))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
