"""Secrets in texts, with their places.

Assignments, access keys and long hex strings are found by their patterns.
Encoded secrets look like any other data, so they are reported only when their
structure holds: Base64 and hex runs are decoded and must contain a private key
whose nested lengths add up, a signed token must have a readable header, and
encoded text must itself hold a secret.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "token", "encoded")
MIN_VALUE_CHARS = 12
MIN_HEX_CHARS = 16
# Shorter runs can't hold a key or an encoded secret.
MIN_ENCODED_CHARS = 32
Span = tuple[int, int, str]

_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rf"(?<![0-9a-f])[0-9a-f]{{{MIN_HEX_CHARS},}}+")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++){2,4}+")
# A run may be wrapped into lines, also by escaped line breaks.
_BREAK = r"(?:(?:\\r)?\\n|\r?\n[ \t]*+)"
_ENCODED = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:(?<=\\)n)?+([A-Za-z0-9+/_-]{{{MIN_ENCODED_CHARS},}}+"
                      rf"(?:{_BREAK}[A-Za-z0-9+/_-]++)*+={{0,2}})")
_BREAKS = re.compile(_BREAK)
_HEX_ONLY = re.compile("[0-9A-Fa-f]+")


def _marks(chars: bytes) -> bytes:
    """A translation table that turns ``chars`` into ``x`` and all other bytes into spaces."""
    return bytes(120 if code in chars else 32 for code in range(256))


_HEX_MARKS = _marks(b"0123456789abcdef")
_ENCODED_MARKS = _marks(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")

# Tags of the encoding that keys are stored in.
_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
# The start of the object ids of password-based encryption.
_ENCRYPTED = bytes.fromhex("2a864886f70d01")
_SSH_KEY = b"openssh-key-v1\0"


def _item(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the value that is encoded at ``at``; None if it doesn't fit before ``end``."""
    if at + 2 > end:
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size > 0x80:
        start += size - 0x80
        if size > 0x84 or start > end:
            return None
        size = int.from_bytes(data[at + 2:start])
    elif size == 0x80:
        return None
    return (tag, start, start + size) if start + size <= end else None


def _items(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The values that fill ``data[at:end]`` exactly, or none."""
    found = []
    while at < end:
        item = _item(data, at, end)
        if item is None:
            return []
        found.append(item)
        at = item[2]
    return found


def _der_key_size(data: bytes) -> int:
    """The bytes of the private key that ``data`` starts with; 0 if there is none."""
    outer = _item(data, 0, len(data))
    if outer is None or outer[0] != _SEQUENCE:
        return 0
    items = _items(data, *outer[1:])
    tags = [tag for tag, _, _ in items]
    values = [data[start:end] for _, start, end in items[:2]]
    if len(tags) >= 6 and set(tags[:6]) == {_INTEGER}:
        found = values[0] in (b"\0", b"\1")  # the numbers of an RSA or DSA key, after the version
    elif tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        algorithm = _items(data, *items[1][1:])
        found = bool(algorithm) and algorithm[0][0] == _OBJECT_ID
    elif tags[:2] == [_INTEGER, _OCTETS]:
        found = values[0] == b"\1" and len(values[1]) >= 16  # an elliptic curve key
    elif tags == [_SEQUENCE, _OCTETS]:
        algorithm = _items(data, *items[0][1:])
        found = bool(algorithm) and algorithm[0][0] == _OBJECT_ID and data.startswith(_ENCRYPTED, algorithm[0][1])
    else:
        found = False
    return outer[2] if found else 0


def _ssh_key_size(data: bytes) -> int:
    """The bytes of the SSH private key that ``data`` starts with; 0 if there is none."""
    if not data.startswith(_SSH_KEY):
        return 0
    at = len(_SSH_KEY)
    # Cipher, key derivation and its options, the number of keys, then a public key for each and the private part.
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4])
    n_keys = int.from_bytes(data[at:at + 4])
    at += 4
    for _ in range(min(n_keys, len(data)) + 1):
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at:at + 4])
    return at if n_keys and at <= len(data) else 0


def _decoded(run: str) -> bytes:
    """The bytes of a Base64 run in either alphabet; incomplete ends are left out."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(run[:len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))
    except binascii.Error:
        return b""


def _is_signed_token(found: str) -> bool:
    """Whether the first part is a header that names an algorithm, and all others decode."""
    header, *parts = found.split(".")
    try:
        fields = json.loads(_decoded(header))
    except (ValueError, RecursionError):
        return False
    named = isinstance(fields, dict) and isinstance(fields.get("alg"), str)
    return named and len(parts) == (4 if "enc" in fields else 2) and all(len(part) % 4 != 1 for part in parts)


def _holds_secret(data: bytes) -> bool:
    """Whether ``data`` is readable text with a secret in it."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return False
    return any(kind != "hex" for _, _, kind in [*pattern_spans(text), *confirmed_spans(text)])


def _confirmed(run: str) -> tuple[str, int] | None:
    """What a run encodes, ``key`` or ``encoded``, and how many of its characters do."""
    forms = [(_decoded(run), lambda size: -(-size * 4 // 3))]
    if _HEX_ONLY.fullmatch(run):
        forms.append((bytes.fromhex(run[:len(run) // 2 * 2]), lambda size: 2 * size))
    for data, chars in forms:
        size = _der_key_size(data) or _ssh_key_size(data)
        if size:
            return "key", chars(size)
        if _holds_secret(data):
            return "encoded", len(run)
    return None


def _place(run: str, size: int) -> int:
    """Where the first ``size`` encoded characters of a wrapped run end, with the padding after them."""
    for found in _BREAKS.finditer(run):
        if found.start() >= size:
            break
        size += found.end() - found.start()
    while run.startswith("=", size):
        size += 1
    return size


def pattern_spans(text: str) -> list[Span]:
    """Secrets that their pattern alone shows."""
    data = text.encode()
    lower = data.lower()
    spans = []
    if any(name in lower for name in _NAMES):
        spans += [(*match.span(), "assign") for match in _ASSIGN.finditer(text) if len(match[1]) >= MIN_VALUE_CHARS]
    if b"AKIA" in data:
        spans += [(*match.span(), "access") for match in _ACCESS.finditer(text)]
    if b"x" * MIN_HEX_CHARS in data.translate(_HEX_MARKS):
        spans += [(*match.span(), "hex") for match in _HEX.finditer(text)]
    return spans


def confirmed_spans(text: str) -> list[Span]:
    """Encoded secrets whose structure holds."""
    if b"x" * MIN_ENCODED_CHARS not in text.encode().translate(_ENCODED_MARKS):
        return []
    spans = [(*match.span(), "token") for match in _SIGNED.finditer(text) if _is_signed_token(match.group())]
    tokens = iter([*spans, (len(text), len(text), "")])
    token = next(tokens)
    for match in _ENCODED.finditer(text):
        start, run = match.start(1), match[1]
        while token[1] <= start:
            token = next(tokens)
        found = _confirmed(_BREAKS.sub("", run)) if start < token[0] else None
        if found:
            spans.append((start, start + _place(run, found[1]), found[0]))
    return spans


def _listed(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py()
            plain = pattern_spans(text)
            confirmed = confirmed_spans(text)
            kinds = [kind for _, _, kind in plain]
            rows.append((*map(kinds.count, PATTERN_KINDS), hashlib.sha256(_listed(plain).encode()).hexdigest(),
                         _listed(plain + confirmed), len(confirmed)))
        columns = list(zip(*rows)) if rows else [[]] * 6
        kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns, kinds)],
            ["doc_id", *(f"n_{kind}" for kind in PATTERN_KINDS), "base_sha256", "spans", "n_confirmed"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with the secrets in its whole text.

    The counts per pattern and ``base_sha256`` cover what patterns show,
    ``spans`` the encoded secrets as well, as ``kind:start:end`` in code points.
    Spans may overlap.  Missing and empty texts have none.  Other columns are
    ignored, and an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in PATTERN_KINDS)
    return texts.mapInArrow(_find, f"doc_id long, {counts}, base_sha256 string, spans string, n_confirmed long")


def find_document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the secrets in all documents."""
    return find_secrets(documents(spark, sf_dir))
