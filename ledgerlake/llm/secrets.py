"""Secret scanning with structural confirmation.

Plain patterns find credentials by their shape. Beyond them, base64 and hex candidates are decoded and
reported only if the bytes parse as a private key (nested DER or OpenSSH lengths that fit exactly), and
dotted base64 candidates only if they open with a signed-token header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import bytebuf

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token", "key")

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A JSON header opens with a brace or white space, so its encoding opens with one of four letters. Candidates may
#: overlap: the words before a token can look like one.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?=([ICDe][A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*))")
#: In JSON and source code, a key's line breaks are written as escapes, and its lines can be strings of their own.
ARMOURED = re.compile(r"""-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]++|\\++[nr/\s]|["']\s*+[+.,]?\s*+["'])++)-----END \1-----""")
BREAKS = re.compile(r"""\\+[nr]|["']\s*[+.,]?\s*["']|[\\\s]""")
HEX_KEY = re.compile(r"(?i)(?<![0-9a-f])(?:30|6f70656e)[0-9a-f]{42,}")
#: Where the base64 of a DER sequence or an OpenSSH container can start, after a path too.
KEY_START = re.compile(r"(?<![A-Za-z0-9])(?:M(?=[A-Za-z0-9+/_-]{15})|b3BlbnNzaC1rZXktdjEA)")
#: An armoured key that was encoded once more, on one line or wrapped.
WRAPPED = re.compile(r"(?<![A-Za-z0-9])LS0tLS1CRUdJTi[A-Za-z0-9+/]*+(?:[^\S\n]*+\n\s*+[A-Za-z0-9+/]++)*+={0,2}")
RUN, LINE_BREAK, LAST = re.compile(r"[A-Za-z0-9+/_-]+"), re.compile(r"\s*\n\s*"), re.compile(r"={0,2}(?![A-Za-z0-9+/=])")

SPANS = "array<struct<kind:string,start:int,end:int>>"
OPENSSH = b"openssh-key-v1\0"


def decoded(text: str) -> bytes | None:
    """The bytes behind hex or (URL-safe) base64 text, or None."""
    try:
        if re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", text):
            return bytes.fromhex(text)
        body = text.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the DER items that fill `data` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size]), at + size
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def key_size(data: bytes) -> int:
    """How many bytes the key that `data` opens with takes, as far as its lengths can be read yet; 0 if it is none."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for part in ("cipher", "derivation", "options", "count", "public", "private"):
            if at + 4 > len(data):
                return at + 4
            value, at = int.from_bytes(data[at : at + 4]), at + 4
            if part == "count" and value != 1 or part != "options" and value == 0:
                return 0
            at += 0 if part == "count" else value
        return at
    if len(data) < 8 or data[0] != 0x30:
        return 0
    wide = data[1] & 0x7F if data[1] & 0x80 else 0
    length = int.from_bytes(data[2 : 2 + wide]) if wide else data[1]
    return 2 + wide + length if wide <= 4 and data[2 + wide : 4 + wide] == b"\2\1" else 0


def is_private_key(data: bytes | None) -> bool:
    """Whether the bytes are a private key: an OpenSSH container whose length-prefixed fields fit, or a DER
    sequence that opens with a version and holds key integers (RSA), an algorithm with its wrapped key, or
    an elliptic-curve secret."""
    if not data:
        return False
    if data.startswith(OPENSSH):
        return key_size(data) == len(data)
    outer = der_items(data) if data[0] == 0x30 else None
    inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2 or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    return (len(tags) >= 9 and set(tags[:9]) == {0x02}) or tags[1:3] == [0x30, 0x04] or (tags[1] == 0x04 and len(inner[1][1]) >= 16)


def read_encoded(text: str, at: int, size: int) -> tuple[bytes | None, int] | None:
    """The `size` bytes that base64 text encodes from `at` on, over one or more lines, and where it ends."""
    left, parts = (4 * size + 2) // 3, []
    while left <= len(text) - at and (run := RUN.match(text, at, at + left)):
        parts.append(run[0])
        left, at = left - len(run[0]), run.end()
        if not left:
            return decoded("".join(parts)), at
        if not (gap := LINE_BREAK.match(text, at)):
            break
        at = gap.end()
    return None


def key_end(text: str, at: int) -> int | None:
    """Where the base64 key that starts at `at` ends by its own lengths, or None if there is none."""
    got = read_encoded(text, at, len(OPENSSH))
    while got and got[0] and (size := key_size(got[0])) > len(got[0]):
        got = read_encoded(text, at, size)
    last = LAST.match(text, got[1]) if got and is_private_key(got[0]) else None
    return last.end() if last else None


def wrapped_key_end(text: str, start: int, end: int) -> int | None:
    """Where the base64 text in text[start:end] ends that encodes an armoured private key, or None if it opens with none."""
    body = re.sub(r"[\s=]", "", text[start:end])
    inner = decoded(body[: len(body) - (len(body) % 4 == 1)]) or b""
    key = ARMOURED.match(inner.decode("latin-1"))
    if not key or not is_private_key(decoded(BREAKS.sub("", key[2]))):
        return None
    _, last = read_encoded(text, start, key.end())
    return re.compile(r"[A-Za-z0-9+/]*={0,2}").match(text, last).end()  # a line break after the key


def is_signed_token(head: str, payload: str) -> bool:
    """Whether a dotted candidate opens with a JSON header that names its algorithm, before a JSON payload."""
    try:
        first, second = (json.loads(decoded(x) or b"") for x in (head, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and isinstance(first.get("alg"), str) and isinstance(second, dict)


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the text, by start, then kind as listed in KINDS. Places count
    code points; the end is exclusive. Null and empty texts hold none."""
    if not text:
        return []

    def found() -> Iterator[tuple[str, int, int]]:
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8)
        yield from (("access", *m.span()) for m in ACCESS.finditer(text))
        yield from (("hex", *m.span()) for m in HEX.finditer(text))
        yield from (("token", m.start(1), m.end(3)) for m in TOKEN.finditer(text) if is_signed_token(m[1], m[2]))
        keys = [m.span() for m in ARMOURED.finditer(text) if is_private_key(decoded(BREAKS.sub("", m[2])))]
        keys += [(m.start(), end) for m in WRAPPED.finditer(text) if (end := wrapped_key_end(text, *m.span()))]
        keys += [m.span() for m in HEX_KEY.finditer(text) if is_private_key(decoded(m[0]))]
        bare = [(m.start(), end) for m in KEY_START.finditer(text) if (end := key_end(text, m.start()))]
        yield from (("key", *key) for key in keys)
        yield from (("key", *key) for key in bare if not any(start <= key[0] < end for start, end in keys))

    return sorted(found(), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(df: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """`df` with an array of (kind, start, end) in column `output`, which replaces one of that name. Each text
    is searched whole, in its own row; a null text has an empty array."""
    search = F.udf(spans, SPANS, useArrow=True)
    return df.withColumn(output, search(F.col(text)))


def masked(text: str | None, mask: str) -> str | None:
    """The text with `mask` for every secret, or None if it holds none."""
    parts, at, shown = [], 0, 0
    for _, start, end in spans(text):
        if start >= at:
            parts += [text[shown:start], mask]
        at = shown = max(at, end)
    return "".join(parts) + text[shown:] if parts else None


def masked_texts(texts: pa.Array, mask: str) -> pa.Array:
    """The texts that hold secrets, masked, and null for all others. Texts leave Arrow's memory one at a time."""
    return pa.array([masked(text.as_py(), mask) for text in texts], pa.string())


def redact(df: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """`df` with every secret in its texts replaced by `mask`; overlapping spans become one mask."""

    @F.arrow_udf("string")
    def changed(texts: pa.Array) -> pa.Array:
        found = masked_texts(texts, mask)
        bytebuf.give_back()
        return found

    # Texts without secrets needn't come back from Python.
    return df.withColumn(text, F.coalesce(changed(F.col(text)), F.col(text)))


def span_list(secrets: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(secrets: Column, kind: str) -> Column:
    return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
