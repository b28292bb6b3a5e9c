"""Find credentials in texts: by spelling, and by decoding what looks encoded.

Three kinds are found by their spelling: assignments (``token = "..."``), access key
ids and long hexadecimal runs.  Two more are reported only after their structure is
confirmed:

* ``key``: base64 or hexadecimal text (a PEM block, or bare text on one or more lines) that
  decodes to a private key, i.e. its type tags and all nested lengths fit the bytes exactly;
  line breaks may be written out as in JSON, and a block may start with header lines; if
  these call it encrypted, it must consist of whole cipher blocks;
* ``signed``: a signed web token whose header decodes to JSON naming an algorithm
  and whose payload decodes to JSON.

Null text counts as empty and has no spans.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.batches import slices, texts

#: The kinds of span, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "signed")
SPANS = "array<struct<kind:string,start:int,stop:int>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: White space, or a line break or tab written out as an escape.
_GAP = r"(?:\s|\\[nrt])"
_PEM = re.compile(rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----((?:{_GAP}*+[A-Za-z][A-Za-z0-9-]*+:[^\n\\]*+)*+)"
                  rf"((?:[A-Za-z0-9+/=]|{_GAP})++)-----END [A-Z0-9 ]*PRIVATE KEY-----")
_PADDING = re.compile("={0,2}")
_ESCAPED_GAP = re.compile(r"\\[nrt]")
_NEXT_LINE = re.compile(rf"{_GAP}++([A-Za-z0-9+/_-]++)")
#: A key over several lines has no more bytes than this; those of 16,384 bits have below 10,000.
_MAX_KEY_BYTES = 1 << 16
_RUN = re.compile(r"[A-Za-z0-9+/_-]{40,}+={0,2}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.[A-Za-z0-9_-]*")
_MIN_ASSIGNED = 12

_INTEGER, _OCTETS, _OID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _decode64(text: str) -> bytes:
    """Either base64 alphabet, padded or not; no bytes if it is neither."""
    text = "".join(_ESCAPED_GAP.sub("", text).split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]]:
    """The (tag, value) pairs that fill ``data`` exactly by their stated lengths; none if they do not."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return []
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4:
                return []
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return []
        found.append((tag, data[at : at + length]))
        at += length
    return found


def _starts_with_oid(value: bytes) -> bool:
    return [tag for tag, _ in _elements(value)][:1] == [_OID]


def _openssh_length(data: bytes) -> int:
    """The bytes of a key whose fields fit the data, else 0.

    The fields are cipher, derivation, its options, a key count, then public and private parts,
    each but the count with its length.
    """
    at = 15
    for field in ("cipher", "derivation", "options", "count", "public", "private"):
        length = int.from_bytes(data[at : at + 4], "big")
        at += 4 if field == "count" else 4 + length
        if at > len(data) or field in ("cipher", "private") and not length:
            return 0
    return at


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are one whole private key in a common binary encoding."""
    if data.startswith(b"openssh-key-v1\0"):
        return _openssh_length(data) > 0
    if not data or data[0] != _SEQUENCE:
        return False
    outer = _elements(data)
    if len(outer) != 1:
        return False
    inner = _elements(outer[0][1])
    tags = [tag for tag, _ in inner]
    if tags[:1] == [_INTEGER] and inner[0][1] in (b"\0", b"\1"):
        numbers = len(tags) >= 6 and set(tags[:6]) == {_INTEGER}
        wrapped = tags[1:3] == [_SEQUENCE, _OCTETS] and _starts_with_oid(inner[1][1])
        curve = tags[1:2] == [_OCTETS] and len(inner[0][1]) == 1 and inner[0][1] == b"\1" and len(inner[1][1]) >= 16
        return numbers or wrapped or curve
    return tags == [_SEQUENCE, _OCTETS] and _starts_with_oid(inner[0][1])


def _json_object(part: str) -> dict:
    try:
        found = json.loads(_decode64(part))
    except (ValueError, RecursionError):
        return {}
    return found if isinstance(found, dict) else {}


def _key_over_lines(text: str, first: re.Match) -> int:
    """Where a private key ends that starts with this run and fills it and further lines; 0 if none does."""
    openssh, head = first[0].startswith("b3BlbnNzaC1rZXktdjEA"), _decode64(first[0][:8])
    if not openssh and head[:1] != bytes([_SEQUENCE]):
        return 0
    width = head[1] & 0x7F if not openssh and head[1] & 0x80 else 0
    length = _MAX_KEY_BYTES if openssh else 2 + width + (int.from_bytes(head[2 : 2 + width], "big") if width else head[1])
    if length > _MAX_KEY_BYTES:
        return 0
    wanted = -(-length * 4 // 3)
    lines, stops, size = [first[0].rstrip("=")], [first.end()], len(first[0])
    while size < wanted and (line := _NEXT_LINE.match(text, stops[-1])):
        lines.append(line[1])
        stops.append(line.end())
        size += len(line[1])
    joined = "".join(lines)
    if openssh:
        wanted = -(-_openssh_length(_decode64(joined[: len(joined) - (len(joined) % 4 == 1)])) * 4 // 3)
    elif not is_private_key(_decode64(joined[:wanted])[:length]):
        return 0
    for line, stop in zip(lines, stops):
        wanted -= len(line)
        if not wanted and stop > first.end():
            return stop + len(_PADDING.match(text, stop)[0])
    return 0


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    stop = 0
    blocks = [m for m in _PEM.finditer(text)] if "PRIVATE KEY-----" in text else []
    for m in blocks:
        data = _decode64(m[2])
        if is_private_key(data) or "ENCRYPTED" in m[1] and len(data) >= 64 and len(data) % 8 == 0:
            yield m.span()
    inside = iter([m.span() for m in blocks] + [(len(text), len(text))])
    start, stop = next(inside)
    done = 0
    for m in _RUN.finditer(text):
        if m.start() < done:
            continue
        while m.start() >= stop and start < len(text):
            start, stop = next(inside)
        if m.start() >= start:
            continue
        run = m[0]
        data = b""
        if run[:2] == "30" and len(run) % 2 == 0:
            try:
                data = bytes.fromhex(run)
            except ValueError:
                data = b""
        if is_private_key(data) or is_private_key(_decode64(run)):
            yield m.span()
        elif end := _key_over_lines(text, m):
            done = end
            yield m.start(), end


def find(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, stop) spans in code points, by start, then by kind as listed in ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_ASSIGNED]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("key", *span) for span in _encoded_keys(text)]
    found += [("signed", *m.span()) for m in _SIGNED.finditer(text)
              if "alg" in _json_object(m[1]) and _json_object(m[2])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, stop), empty where nothing was found."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def spans(batches):
        for part in slices(batches, "text"):
            found = [[{"kind": k, "start": a, "stop": b} for k, a, b in find(t)] for t in texts(part, "text")]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(found, kind)], ["id", "spans"])

    kind = documents.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(spans, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_column)


def mask(documents: DataFrame, text_column: str = "text", placeholder: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by the placeholder; null text stays null."""

    def masked(text: str | None) -> str | None:
        out, at = [], 0
        for _, start, stop in find(text or ""):
            if start >= at:
                out += [text[at:start], placeholder]
            at = max(at, stop)
        return "".join([*out, text[at:]]) if out else text

    def replace(batches):
        for part in slices(batches, text_column):
            where = part.schema.get_field_index(text_column)
            new = pa.array([masked(t) for t in part[text_column].to_pylist()], part.schema.field(where).type)
            yield part.set_column(where, part.schema.field(where), new)

    return documents.mapInArrow(replace, documents.schema)


def _digest_text(kinds: tuple[str, ...]) -> F.Column:
    kept = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark, source_dir: str) -> DataFrame:
    """Secrets per document: counts of the spelled kinds, a fingerprint of those spans, and all spans as text."""
    found = scan(spark.read.parquet(f"{source_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_digest_text(KINDS[:3]), 256).alias("base_sha256"), _digest_text(KINDS).alias("spans"),
        count("key").alias("n_key"), count("signed").alias("n_signed"))
