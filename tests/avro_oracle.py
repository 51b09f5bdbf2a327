"""A plain-Python reader of framed Avro values, used as an independent oracle.

It follows the Avro binary specification directly, byte by byte, so the
Column-expression codec can be checked against it on every test row.
"""

from __future__ import annotations

import json


class DecodeError(Exception):
    def __init__(self, kind: str):
        super().__init__(kind)
        self.kind = kind


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    value, shift = 0, 0
    for i in range(max_bytes):
        if pos + i >= len(buf):
            raise DecodeError("bad_body")
        b = buf[pos + i]
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return value, pos + i + 1
    raise DecodeError("bad_body")


def _zigzag(n: int, bits: int) -> int:
    n &= (1 << bits) - 1
    out = (n >> 1) ^ -(n & 1)
    return out


def _read(kind: str, buf: bytes, pos: int):
    if kind == "null":
        return None, pos
    if kind in ("int", "long"):
        raw, pos = _varint(buf, pos, 5 if kind == "int" else 10)
        return _zigzag(raw, 32 if kind == "int" else 64), pos
    if kind == "boolean":
        if pos >= len(buf):
            raise DecodeError("bad_body")
        return buf[pos] == 1, pos + 1
    if kind in ("string", "bytes"):
        raw, pos = _varint(buf, pos, 10)
        n = _zigzag(raw, 64)
        if n < 0 or pos + n > len(buf):
            raise DecodeError("bad_body")
        data = buf[pos : pos + n]
        return (data.decode("utf-8", errors="replace") if kind == "string" else data), pos + n
    raise ValueError(kind)


def parse_fields(schema_text: str) -> list[tuple[str, object]]:
    return [(f["name"], f["type"]) for f in json.loads(schema_text)["fields"]]


def decode_framed(value: bytes | None, schemas: dict[int, str]):
    """Return (error_kind, schema_id, {field: value}) for one framed value."""
    if value is None:
        return None, None, None
    if len(value) < 5:
        return "short", None, None
    if value[0] != 0:
        return "bad_magic", None, None
    sid = int.from_bytes(value[1:5], "big")
    if sid not in schemas:
        return "unknown_schema", sid, None
    pos = 5
    out = {}
    try:
        for name, t in parse_fields(schemas[sid]):
            if isinstance(t, list):
                raw, pos = _varint(value, pos, 5)
                idx = _zigzag(raw, 32)
                if idx < 0 or idx >= len(t):
                    raise DecodeError("bad_body")
                t = t[idx]
            out[name], pos = _read(t, value, pos)
    except DecodeError as e:
        return e.kind, sid, None
    return None, sid, out
