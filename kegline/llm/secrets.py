"""Find credentials in texts and confirm them by their structure.

Three plain patterns find assigned passwords and tokens, cloud access keys
and long hexadecimal strings.  Beyond these, base64 and hexadecimal
candidates are decoded and parsed: a private key is only reported when the
nested lengths of its encoding fit the bytes exactly, a signed token only
when its header decodes to an object that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kegline.llm.spans import SPANS, as_rows
from kegline.llm.texts import map_texts

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# A sequence of the distinguished encoding rules starts with "M" in base64
# and with "30" in hexadecimal.  Base64 text may follow and be divided by line
# breaks, which are escaped in quoted text, or by the quotes of joined strings.
KEY_START = re.compile(r"(?:M[A-P]|b3(?=BlbnNzaC1r))(?:(?<![A-Za-z0-9+/_-]..)|(?<=-----..)|(?<=\\[nrt]..)|(?<=%0[AaDd]..)|(?<=%3[Dd]..))")
_BASE64 = re.compile(r"[A-Za-z0-9+/]+")
_PADDING = re.compile(r"[\r\n]{0,2}={1,2}")
_BREAKS = re.compile(r"(?:[\r\n][\x20\t]*|\\+[nrt]|\\+(?=[/\r\n])|%0[AaDd]|[\"'][\s+\\]*[\"'])*")
KEY_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[A-Za-z0-9_-]{9,})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "private_key", "signed_token"]
_ORDER = {kind: i for i, kind in enumerate(KINDS)}
_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30
_OPENSSH = b"openssh-key-v1\0"
_IDENTIFIER = 0x06
# How the identifiers of password-based encryption begin, 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
_ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def decode_base64(text: str) -> bytes | None:
    """Bytes of standard or URL-safe base64 with or without padding, line breaks ignored."""
    plain = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return None


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of each element when their lengths fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length - 0x80
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def key_size(data: bytes) -> int:
    """How many bytes the key takes that ``data`` begins with, by its own lengths.

    If more than ``data`` holds, this is how many are needed to tell, or the
    size itself.  It is 0 for what can't be a private key.
    """
    if data.startswith(_OPENSSH):
        at, fields = len(_OPENSSH), 3  # cipher, key derivation and its options, each after its length
        for last in (False, True):
            for _ in range(fields):
                if at + 4 > len(data):
                    return at + 4
                at += 4 + int.from_bytes(data[at:at + 4], "big")
            if not last:
                if at + 4 > len(data):
                    return at + 4
                fields = int.from_bytes(data[at:at + 4], "big") + 1  # the public keys and the private part
                at += 4
        return at
    size = max(data[1] - 0x80, 0)
    if data[0] != _SEQUENCE or size > 4 or data[1] == 0x80:
        return 0
    # First comes a version of one byte, or the method of an encrypted key.
    versioned = data[2 + size:4 + size] == bytes([_INTEGER, 1]) and data[5 + size] in (_INTEGER, _OCTETS, _SEQUENCE)
    method = min(4 + size + max(data[3 + size] - 0x80, 0), len(data) - 1)
    if not versioned and (data[2 + size], data[method]) != (_SEQUENCE, _IDENTIFIER):
        return 0
    return 2 + size + (int.from_bytes(data[2:2 + size], "big") if size else data[1])


def _base64_from(text: str, start: int, n: int) -> tuple[str, int]:
    """Up to ``n`` characters of base64 from ``start`` on without what divides them, and where they end."""
    parts, at, end = [], start, start
    while n > 0 and (part := _BASE64.match(text, at, at + n)):
        parts.append(part[0])
        n, end = n - len(part[0]), part.end()
        at = _BREAKS.match(text, end).end()
    return "".join(parts), end


def private_key_spans(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of private keys in base64; the lengths in a key decide where it ends."""
    found = KEY_START.search(text)
    while found:
        start, size, data, end = found.start(), 18, b"", 0
        while size > len(data):
            if data and size > len(text) - start and not is_private_key(data):
                break  # too little text is left
            plain, end = _base64_from(text, start, -(-size * 4 // 3))
            more = decode_base64(plain) or b""
            if len(more) <= len(data) or len(more) < 18:
                break  # the text ends before the key does
            data, size = more, key_size(more)
        data = data[:size]
        if len(data) >= 18 and is_private_key(data):
            padding = _PADDING.match(text, end) if len(data) % 3 else None
            end = padding.end() if padding else end
        else:
            end = start + 1
        if end - start >= 40:
            yield start, end
        found = KEY_START.search(text, end)


def is_private_key(data: bytes | None) -> bool:
    """Whether the bytes are a private key: RSA or DSA integers, an elliptic
    key, a key wrapped with its algorithm, an encrypted one, or an OpenSSH key file."""
    if not data:
        return False
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data)
    outer = elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    parts = elements(outer[0][1])
    if parts and [tag for tag, _ in parts] == [_SEQUENCE, _OCTETS]:
        method = elements(parts[0][1])
        return bool(method) and method[0][0] == _IDENTIFIER and method[0][1].startswith(_ENCRYPTION) and len(parts[1][1]) >= 16
    if not parts or parts[0][0] != _INTEGER or len(parts[0][1]) != 1:
        return False
    tags = [tag for tag, _ in parts]
    if len(tags) >= 6 and set(tags[:6]) == {_INTEGER}:
        return True
    if tags[1:2] == [_OCTETS]:
        return len(parts[1][1]) >= 16
    return tags[1:3] == [_SEQUENCE, _OCTETS] and bool(elements(parts[1][1])) and len(parts[2][1]) >= 16


def is_token_header(text: str) -> bool:
    """Whether base64 text decodes to a JSON object that names a signing algorithm."""
    data = decode_base64(text)
    try:
        header = json.loads(data) if data else None
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then by the order of ``KINDS``."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("private_key", *s) for s in private_key_spans(text)]
    found += [("private_key", *m.span()) for m in KEY_HEX.finditer(text)
              if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    if "." in text:
        found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_token_header(m[1])]
    return sorted(found, key=lambda s: (s[1], _ORDER[s[0]], s[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row; ``spans`` holds kind, start and end in code points.

    Every row gives one row, repeated rows too.  An empty or null text has
    no spans.  Spans of different kinds may overlap.
    """
    return map_texts(docs, id_col, text_col, [T.StructField("spans", SPANS)],
                     lambda texts: [[as_rows(secret_spans(t)) for t in texts]])
