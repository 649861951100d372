"""Finds secrets in whole texts and confirms encoded keys and tokens by their structure.

Three kinds are found by their looks: a value assigned to a name such as
``password``, an access key id, and a long hexadecimal number. Two more are
reported only after decoding: private keys, whose nested lengths must add up
to one of the known encodings, and signed tokens, whose header must name a
signature method that fits the signature's length.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tokens import slices
from ledgerwatch.sources.tables import read_table

#: The kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "private_key", "signed_token"]

# Only ASCII letters are matched in either case.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGNED_NAMES = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Encoded keys start with an ASN.1 sequence (hexadecimal 30, base64 M) or with the name of the OpenSSH format.
_BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\n))(?:M|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/_-]{30,}+(?:(?:\r?\n|\\n)[A-Za-z0-9+/_-]++)*+={0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]7373682[Dd]6)[0-9A-Fa-f]{40,}+")
_LINE_BREAK = re.compile(r"\r?\n|\\n")
_SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])(e[A-Za-z0-9_-]{10,}+)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]{20,}+)(?![.A-Za-z0-9_-])")

_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _BYTES, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
# Encryption by password, as object identifiers: PKCS #5 and PKCS #12.
_PASSWORD_METHODS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

# Signature methods of JSON web tokens and the length of their signatures; those of RSA are as long as the key.
_SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES256K": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
_RSA_METHODS = {"RS256", "RS384", "RS512", "PS256", "PS384", "PS512"}


def _element(data: bytes, start: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the ASN.1 element at ``start``; None if it doesn't fit in ``data``."""
    if start + 2 > len(data):
        return None
    tag, size, start = data[start], data[start + 1], start + 2
    if size > 0x80:
        count = size - 0x80
        if count > 4 or start + count > len(data):
            return None
        size, start = int.from_bytes(data[start:start + count], "big"), start + count
    elif size == 0x80:
        return None
    return (tag, start, start + size) if start + size <= len(data) else None


def _elements(data: bytes, start: int, end: int) -> list[tuple[int, bytes]]:
    """Tag and content of the elements from ``start`` to ``end``; empty unless they fill it exactly."""
    found = []
    while start < end:
        element = _element(data, start)
        if element is None or element[2] > end:
            return []
        found.append((element[0], data[element[1]:element[2]]))
        start = element[2]
    return found


def _openssh_length(data: bytes) -> int | None:
    """Length of the OpenSSH private key at the start of ``data``: cipher, key derivation, its options, public keys, secret part."""
    number = lambda at: int.from_bytes(data[at:at + 4], "big")
    at = len(_OPENSSH)
    for _ in range(3):
        at += 4 + number(at)
    fields = number(at) + 1
    at += 4
    while fields and number(at):
        at += 4 + number(at)
        fields -= 1
    return at if not fields and at <= len(data) else None


def private_key_length(data: bytes) -> int | None:
    """Length of the private key at the start of ``data``, or None if there is none."""
    if data.startswith(_OPENSSH):
        return _openssh_length(data)
    outer = _element(data, 0)
    if outer is None or outer[0] != _SEQUENCE:
        return None
    parts = _elements(data, outer[1], outer[2])
    tags, version = [tag for tag, _ in parts], parts[0][1] if parts else b""
    rsa = tags[:9] == [_INTEGER] * 9 and version in (b"\0", b"\1")
    dsa = tags == [_INTEGER] * 6 and version == b"\0"
    curve = tags[:2] == [_INTEGER, _BYTES] and version == b"\1" and len(parts[1][1]) >= 20
    wrapped = tags[:3] == [_INTEGER, _SEQUENCE, _BYTES] and version in (b"\0", b"\1") and parts[1][1][:1] == bytes([_OBJECT_ID])
    locked = tags == [_SEQUENCE, _BYTES] and parts[0][1][2:].startswith(_PASSWORD_METHODS)
    return outer[2] if rsa or dsa or curve or wrapped or locked else None


def _unbase64(text: str) -> bytes:
    text = text.rstrip("=")
    text = text[:len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(text + "=" * (-len(text) % 4), b"-_" if "-" in text or "_" in text else None)


def _key_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _BASE64_KEY.finditer(text):
        lines = _LINE_BREAK.split(match[0])
        size = private_key_length(_unbase64("".join(lines)))
        if size is None:
            continue
        # The key ends after so many characters, not counting line breaks; padding belongs to it.
        left, end = -(-size * 8 // 6), match.start()
        for line in re.finditer(r"[A-Za-z0-9+/_-]+", _LINE_BREAK.sub(lambda b: " " * len(b[0]), match[0])):
            end = match.start() + line.start() + min(left, line.end() - line.start())
            left -= line.end() - line.start()
            if left <= 0:
                break
        yield match.start(), end + len(re.match("=*", text[end:end + 2])[0])
    for match in _HEX_KEY.finditer(text):
        size = private_key_length(bytes.fromhex(match[0][:len(match[0]) // 2 * 2]))
        if size is not None:
            yield match.start(), match.start() + 2 * size


def _is_signed(header: str, claims: str, signature: str) -> bool:
    try:
        fields, body = json.loads(_unbase64(header)), json.loads(_unbase64(claims))
    except (ValueError, RecursionError):
        return False
    method, size = fields.get("alg") if isinstance(fields, dict) else None, len(_unbase64(signature))
    if not isinstance(body, dict) or not isinstance(method, str):
        return False
    return _SIGNATURE_BYTES.get(method) == size or method in _RSA_METHODS and size >= 128


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number in ``KINDS`` and end (exclusive) of each secret, in code points, in ascending order."""
    spans = []
    lowered = text.encode("utf-8", "surrogatepass").lower()
    if any(name in lowered for name in _ASSIGNED_NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    spans += [(start, 3, end) for start, end in _key_spans(text)]
    spans += [(m.start(), 4, m.end()) for m in _SIGNED_TOKEN.finditer(text) if _is_signed(*m.groups())]
    return sorted(spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each text of ``docs`` (``doc_id, text``; other columns are ignored).

    One row per row of ``docs``, repeated ones included: ``doc_id``, ``n_assign``, ``n_access``
    and ``n_hex``, the number of spans of the kinds found by their looks; ``base_sha256``, the
    digest of these spans; and ``spans``, all spans as ``kind:start:end``, joined by commas.
    A missing text counts as empty and has no spans.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts, digests, written = [], [], []
                for text in part.column(1).to_pylist():
                    spans = secret_spans(text or "")
                    counts.append([sum(kind == k for _, kind, _ in spans) for k in range(3)])
                    listed = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in spans]
                    digests.append(hashlib.sha256(",".join(s for kind, s in listed if kind < 3).encode()).hexdigest())
                    written.append(",".join(s for _, s in listed))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array([c[k] for c in counts], pa.int64()) for k in range(3)], pa.array(digests, pa.string()), pa.array(written, pa.string())], names)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in the ``documents`` table."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
