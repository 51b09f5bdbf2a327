"""The record rules written out plainly in Python, row by row, as a brute-force oracle."""

from __future__ import annotations

import re
import unicodedata
from datetime import datetime, timedelta, timezone

import avro_oracle

FIELDS = ["title", "cast", "country", "date_added", "release_year", "rating", "duration", "listed_in", "description"]
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ms_of(ts: datetime) -> int:
    ts = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    d = ts - _EPOCH
    return (d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds) // 1000


def utc_text(ts: datetime) -> str:
    secs = ms_of(ts) // 1000
    return (datetime(1970, 1, 1) + timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S")


def strict_int(text):
    if text is None:
        return None
    folded = "".join(str(unicodedata.decimal(ch)) if unicodedata.category(ch) == "Nd" else ch for ch in text)
    if not re.fullmatch(r"[+-]?[0-9]+", folded):
        return None
    v = int(folded)
    return v if -(2**31) <= v <= 2**31 - 1 else None


def comma_only(s) -> bool:
    return s is not None and re.fullmatch(r",+", s) is not None


def lead(s) -> str:
    return (s or "").split(",", 1)[0]


def decode_key(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def topic_outcome(row, schema_texts):
    """(reason, enriched tuple or None) for one raw topic row."""
    value = None if row["value"] is None else bytes(row["value"])
    if value is None:
        return "null_record", None
    err, _, vals = avro_oracle.decode_framed(value, schema_texts)
    if err is not None:
        return "decode_error", None
    if comma_only(vals.get("cast")):
        return "empty_cast_list", None
    rec = {f: (vals.get(f) if vals.get(f) is not None else "") for f in FIELDS}
    rec["cast"] = lead(vals.get("cast"))
    rec["release_year"] = vals["release_year"] if vals.get("release_year") is not None else 0
    out = (decode_key(row["key"]), *[rec[f] for f in FIELDS], utc_text(row["timestamp"]), row["topic"], row["partition"], row["offset"])
    return None, out


def feed_outcome(row):
    v = row["value"]
    if v is None:
        return "null_record", None
    if comma_only(v["cast"]):
        return "empty_cast_list", None
    rec = {f: (v[f] if v[f] is not None else "") for f in FIELDS}
    rec["cast"] = lead(v["cast"])
    y = strict_int(v["release_year"])
    rec["release_year"] = 0 if y is None else y
    return None, (row["key"], *[rec[f] for f in FIELDS], utc_text(row["timestamp"]), row["topic"], row["partition"], row["offset"])
