"""Vectorized decoding of framed Avro values, one Arrow batch at a time.

Spark evaluates :func:`decode_udf` as an Arrow UDF: only the value column is
shipped to the Python worker, as Arrow buffers, and the decoded fields come
back as one struct column that Spark splices next to the untouched columns of
the row.  Inside a batch nothing loops over rows: each field slot is read for
all rows at once with numpy gathers over the batch's byte buffer, so a batch
costs a few dozen array operations per field.

Spark fills a batch up to a number of rows or 64 MB. Coding takes several times
the bytes it works on, so a batch of long values is coded in parts, each
returned to Spark before the next one starts (:func:`decode_parts`,
:func:`encode_parts`).

This replaces ``from_avro`` where the spark-avro module is missing, and it
decodes every writer version of a topic in the same pass (``from_avro`` takes
one writer schema per call).  Errors never raise: each row gets an error kind
instead (see :mod:`enrichkit.functions.avro`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from enrichkit.avro_schema import RecordSchema, resolution_plan, UnsupportedSchema

HEADER_LENGTH = 5
_MAX_VARINT = 10

#: Bytes of values coded at once; a single longer value is coded alone.
PART_BYTES = 4 << 20

_ARROW_TYPES = {
    "string": pa.string(),
    "bytes": pa.binary(),
    "int": pa.int32(),
    "long": pa.int64(),
    "boolean": pa.bool_(),
    "null": pa.string(),
}


class _Batch:
    """Byte buffer and row bounds of one binary Arrow array."""

    def __init__(self, values: pa.Array):
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if values.type != pa.binary():
            values = values.cast(pa.binary())
        self.n = len(values)
        self.valid = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        bufs = values.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int32, count=self.n + 1 + values.offset)[values.offset :]
        first, last = int(offsets[0]), int(offsets[-1])
        self.start = offsets[:-1].astype(np.int64) - first
        self.end = offsets[1:].astype(np.int64) - first
        data = np.frombuffer(bufs[2], dtype=np.uint8)[first:last] if bufs[2] is not None else np.zeros(0, np.uint8)
        # one zero byte of padding so that guarded reads past the end are safe
        self.data = np.concatenate([data, np.zeros(1, np.uint8)])
        self.last = len(self.data) - 1

    def byte_at(self, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = pos < self.end
        return self.data[np.minimum(np.where(inside, pos, self.last), self.last)].astype(np.int64), inside


def _varint(batch: _Batch, pos: np.ndarray, active: np.ndarray, max_bytes: int):
    """Read varints at ``pos`` for active rows: (raw value, bytes read, ok)."""
    raw = np.zeros(batch.n, dtype=np.uint64)
    count = np.zeros(batch.n, dtype=np.int64)
    going = active.copy()
    ok = active.copy()
    for i in range(max_bytes):
        b, inside = batch.byte_at(pos + i)
        ok &= ~(going & ~inside)
        take = going & inside
        raw |= np.where(take, (b & 0x7F).astype(np.uint64) << np.uint64(7 * i), np.uint64(0))
        count += take
        going = take & (b >= 0x80)
    ok &= ~going  # still continuing after max_bytes: too long
    return raw, count, ok


def _zigzag64(raw: np.ndarray) -> np.ndarray:
    return (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64)


def _zigzag32(raw: np.ndarray) -> np.ndarray:
    low = (raw & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return ((low >> 1) ^ -(low & 1)).astype(np.int32)


def _range_mask(size: int, starts: np.ndarray, lens: np.ndarray) -> np.ndarray:
    """Boolean mask of ``size`` bytes marking the ranges [start, start + len).

    The ranges must not overlap.  Built from a difference array, it costs a
    few passes over the buffer instead of an eight-byte index per byte.
    """
    keep = lens > 0
    marks = np.zeros(size + 1, dtype=np.int8)
    np.add.at(marks, starts[keep], 1)
    np.add.at(marks, starts[keep] + lens[keep], -1)
    return np.cumsum(marks[:-1], dtype=np.int8).astype(bool)


def _gather(data: np.ndarray, starts: np.ndarray, lens: np.ndarray, total: int) -> np.ndarray:
    """The ranges [start, start + len) of ``data``, concatenated in row order (ranges ordered, disjoint)."""
    if total == 0:
        return np.zeros(0, np.uint8)
    if total * 8 > len(data):
        return data[_range_mask(len(data), starts, lens)]
    offsets = np.zeros(len(lens) + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    return data[np.repeat(starts - offsets[:-1], lens) + np.arange(total, dtype=np.int64)]


def _slice_array(batch: _Batch, body: np.ndarray, length: np.ndarray, present: np.ndarray, kind: str) -> pa.Array:
    """A string or binary Arrow array of byte slices of the batch buffer."""
    lens = np.where(present, length, 0).astype(np.int64)
    offsets = np.zeros(batch.n + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    data = _gather(batch.data, body, lens, int(offsets[-1]))
    typ = pa.large_string() if kind == "string" else pa.large_binary()
    buffers = [_validity(present), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())]
    arr = pa.Array.from_buffers(typ, batch.n, buffers)
    return arr.cast(pa.string() if kind == "string" else pa.binary())


def _validity(present: np.ndarray) -> pa.Buffer:
    return pa.array(present, pa.bool_()).buffers()[1] if not present.all() else None


def _parts(rows: pa.Array, columns: list[pa.Array]) -> Iterator[pa.Array]:
    """``rows`` in order, in slices that hold about ``PART_BYTES`` of the string or binary ``columns``."""
    size = np.zeros(len(rows), dtype=np.int64)
    for column in columns:
        size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(size) - size) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(rows)]
    for start, end in zip(cuts, cuts[1:]):
        yield rows.slice(start, end - start)


def decode_parts(
    batches: Iterator[pa.Array], schemas: dict[int, RecordSchema], fields: list[tuple[str, str]]
) -> Iterator[pa.StructArray]:
    """Decode batches of framed values, long ones in parts (see :func:`decode_batch`)."""
    for values in batches:
        for part in _parts(values, [values]):
            yield decode_batch(part, schemas, fields)


def encode_parts(batches: Iterator[pa.StructArray], schema: RecordSchema, schema_id: int) -> Iterator[pa.Array]:
    """Encode batches of records, long ones in parts (see :func:`encode_batch`)."""
    texts = [f.name for f in schema.fields if f.type.kind in ("string", "bytes")]
    for records in batches:
        for part in _parts(records, [records.field(name) for name in texts]):
            yield encode_batch(part, schema, schema_id)


def decode_batch(values: pa.Array, schemas: dict[int, RecordSchema], fields: list[tuple[str, str]]) -> pa.StructArray:
    """Decode one batch of framed values.

    ``fields`` lists the output columns as (name, kind); each is filled from
    the writer field of that name (null when the writer lacks it, or when the
    row does not decode).  Adds ``_error`` (error kind or null) and
    ``_schema_id``.
    """
    b = _Batch(values)
    n = b.n
    length = b.end - b.start
    first, _ = b.byte_at(b.start)
    header = b.valid & (length >= HEADER_LENGTH)
    sid = np.zeros(n, dtype=np.int64)
    for i in range(4):
        byte, _ = b.byte_at(b.start + 1 + i)
        sid = (sid << 8) | np.where(header, byte, 0)
    magic = header & (first == 0)
    known_ids = np.array(sorted(schemas), dtype=np.int64)
    known = magic & np.isin(sid, known_ids)

    row_schema = np.full(n, -1, dtype=np.int64)
    for j, s_id in enumerate(known_ids):
        row_schema[known & (sid == s_id)] = j
    ordered = [schemas[int(s)] for s in known_ids]
    n_slots = max((len(s.fields) for s in ordered), default=0)

    pos = b.start + HEADER_LENGTH
    ok = known.copy()
    # per output field: values gathered from every writer slot that feeds it
    out_values: dict[str, list] = {name: [] for name, _ in fields}
    wanted = {name for name, _ in fields}
    for k in range(n_slots):
        types = [s.fields[k].type if k < len(s.fields) else None for s in ordered]
        in_slot = np.zeros(n, dtype=bool)
        union = np.full(n, -1, dtype=np.int64)
        kind_of = {}
        for j, t in enumerate(types):
            if t is None:
                continue
            rows = row_schema == j
            in_slot |= rows
            union[rows] = t.null_index
            kind_of[j] = t.kind
        active = ok & in_slot
        # union branch: canonical one-byte encoding only
        br, inside = b.byte_at(pos)
        is_union = union >= 0
        z = active & is_union & (br == 2 * union)
        branch_ok = ~is_union | (inside & ((br == 0) | (br == 2)))
        ok &= ~active | branch_ok
        active = active & branch_ok
        vpos = pos + is_union.astype(np.int64)
        live = active & ~z
        new_pos = np.where(active, vpos, pos)
        for kind in set(kind_of.values()):
            rows_k = np.zeros(n, dtype=bool)
            for j, kk in kind_of.items():
                if kk == kind:
                    rows_k |= row_schema == j
            sel = live & rows_k
            if not sel.any():
                continue
            if kind in ("string", "bytes"):
                raw, cnt, vok = _varint(b, vpos, sel, 5)
                ln = _zigzag64(raw)
                body = vpos + cnt
                vok &= (ln >= 0) & (body + ln <= b.end)
                ok &= ~sel | vok
                good = sel & vok
                new_pos = np.where(good, body + ln, new_pos)
                payload = ("slice", body, np.where(good, ln, 0), good)
            elif kind in ("int", "long"):
                raw, cnt, vok = _varint(b, vpos, sel, 5 if kind == "int" else _MAX_VARINT)
                ok &= ~sel | vok
                good = sel & vok
                new_pos = np.where(good, vpos + cnt, new_pos)
                payload = ("num", _zigzag32(raw) if kind == "int" else _zigzag64(raw), good)
            elif kind == "boolean":
                byte, inside_b = b.byte_at(vpos)
                vok = inside_b
                ok &= ~sel | vok
                good = sel & vok
                new_pos = np.where(good, vpos + 1, new_pos)
                payload = ("num", byte == 1, good)
            else:
                continue
            for j, t in enumerate(types):
                if t is not None and t.kind == kind and ordered[j].fields[k].name in wanted:
                    out_values[ordered[j].fields[k].name].append((row_schema == j, kind, payload))
        pos = new_pos

    error = np.full(n, None, dtype=object)
    error[b.valid & (length < HEADER_LENGTH)] = "short"
    error[header & (first != 0)] = "bad_magic"
    error[magic & ~np.isin(sid, known_ids)] = "unknown_schema"
    error[known & ~ok] = "bad_body"

    arrays, names = [], []
    for name, kind in fields:
        arrays.append(_assemble_field(b, out_values[name], kind, ok))
        names.append(name)
    arrays.append(pa.array(error, pa.string()))
    names.append("_error")
    arrays.append(pa.array(np.where(magic, sid, 0), pa.int64(), mask=~magic))
    names.append("_schema_id")
    return pa.StructArray.from_arrays(arrays, names=names)


def _assemble_field(b: _Batch, sources: list, kind: str, ok: np.ndarray) -> pa.Array:
    """Merge the per-writer pieces of one output field into an Arrow array."""
    n = b.n
    if kind in ("string", "bytes"):
        body = np.zeros(n, dtype=np.int64)
        ln = np.zeros(n, dtype=np.int64)
        present = np.zeros(n, dtype=bool)
        for rows, src_kind, payload in sources:
            if payload[0] != "slice":
                continue
            _, pbody, pln, pgood = payload
            take = rows & pgood & ok
            body = np.where(take, pbody, body)
            ln = np.where(take, pln, ln)
            present |= take
        return _slice_array(b, body, ln, present, kind)
    dtype = {"int": np.int64, "long": np.int64, "boolean": bool}.get(kind, np.int64)
    vals = np.zeros(n, dtype=dtype)
    present = np.zeros(n, dtype=bool)
    for rows, src_kind, payload in sources:
        if payload[0] != "num":
            continue
        _, pvals, pgood = payload
        take = rows & pgood & ok
        vals = np.where(take, pvals.astype(dtype), vals)
        present |= take
    return pa.array(vals, _ARROW_TYPES[kind], mask=~present)


def output_fields(
    schemas: dict[int, RecordSchema], reader: RecordSchema | None, names: list[str] | None = None
) -> list[tuple[str, str]]:
    """(name, kind) of the decoded columns: the reader's fields, or every writer field."""
    if reader is not None:
        fields = [(f.name, f.type.kind) for f in reader.fields]
    else:
        seen: dict[str, str] = {}
        for s_id in sorted(schemas):
            for f in schemas[s_id].fields:
                seen.setdefault(f.name, f.type.kind)
        fields = list(seen.items())
    if names is not None:
        fields = [f for f in fields if f[0] in names]
    return fields


def check_resolvable(schemas: dict[int, RecordSchema], reader: RecordSchema) -> list[int]:
    """Writer ids that cannot be read with ``reader`` (missing field without default, bad type)."""
    bad = []
    for s_id, writer in schemas.items():
        try:
            resolution_plan(reader, writer)
        except UnsupportedSchema:
            bad.append(s_id)
    return sorted(bad)


def _varint_len(z: np.ndarray) -> np.ndarray:
    """Bytes a base-128 varint of each unsigned value takes."""
    n = np.ones(len(z), dtype=np.int64)
    for i in range(1, 10):
        n += (z >> np.uint64(7 * i)) != 0
    return n


def _zigzag_encode(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << 1) ^ (v >> 63)).astype(np.uint64)


def encode_batch(records: pa.StructArray, schema: RecordSchema, schema_id: int) -> pa.Array:
    """Framed Avro values for a batch of records whose fields follow ``schema``.

    Lengths are computed per field for all rows, the output buffer is
    allocated once, and every field is scattered into place with vectorized
    writes.  A null in a field whose type does not allow null gives a null
    value for that row.
    """
    if isinstance(records, pa.ChunkedArray):
        records = records.combine_chunks()
    n = len(records)
    header = np.frombuffer(b"\x00" + int(schema_id).to_bytes(4, "big"), dtype=np.uint8)
    sizes = np.full(n, len(header), dtype=np.int64)
    bad = np.zeros(n, dtype=bool)
    plans = []
    for f in schema.fields:
        col = records.field(f.name)
        isnull = np.asarray(col.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        t = f.type
        if t.null_index < 0:
            bad |= isnull
        live = ~isnull
        branch = np.where(isnull, 2 * max(t.null_index, 0), 2 * t.value_index) if t.null_index >= 0 else None
        plan = {"branch": branch, "live": live, "kind": t.kind}
        size = np.zeros(n, dtype=np.int64) if branch is None else np.ones(n, dtype=np.int64)
        if t.kind in ("string", "bytes"):
            arr = col.cast(pa.large_binary())
            bufs = arr.buffers()
            offs = np.frombuffer(bufs[1], dtype=np.int64, count=n + 1 + arr.offset)[arr.offset :]
            first, last = int(offs[0]), int(offs[-1])
            data = np.frombuffer(bufs[2], dtype=np.uint8)[first:last] if bufs[2] is not None else np.zeros(0, np.uint8)
            lens = np.where(live, offs[1:] - offs[:-1], 0)
            z = _zigzag_encode(lens)
            plan.update(z=z, vlen=_varint_len(z), src=offs[:-1] - first, lens=lens, data=data)
            size += np.where(live, plan["vlen"] + lens, 0)
        elif t.kind in ("int", "long"):
            vals = np.asarray(col.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            z = _zigzag_encode(vals)
            plan.update(z=z, vlen=_varint_len(z))
            size += np.where(live, plan["vlen"], 0)
        elif t.kind == "boolean":
            vals = np.asarray(col.fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
            plan.update(bits=vals.astype(np.uint8))
            size += live
        sizes += size
        plans.append(plan)
    sizes = np.where(bad, 0, sizes)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), dtype=np.uint8)
    ok = ~bad
    cursor = offsets[:-1].copy()
    for j, b in enumerate(header):
        out[cursor[ok] + j] = b
    cursor += len(header)
    for plan in plans:
        live = plan["live"] & ok
        if plan["branch"] is not None:
            out[cursor[ok]] = plan["branch"][ok].astype(np.uint8)
            cursor = np.where(ok, cursor + 1, cursor)
        kind = plan["kind"]
        if kind in ("string", "bytes", "int", "long"):
            z, vlen = plan["z"], plan["vlen"]
            for j in range(10):
                m = live & (vlen > j)
                if not m.any():
                    break
                byte = (z[m] >> np.uint64(7 * j)) & np.uint64(0x7F)
                more = vlen[m] > j + 1
                out[cursor[m] + j] = (byte | np.where(more, np.uint64(0x80), np.uint64(0))).astype(np.uint8)
            cursor = np.where(live, cursor + vlen, cursor)
            if kind in ("string", "bytes"):
                lens = np.where(live, plan["lens"], 0)
                total = int(lens.sum())
                if total:
                    chunk = _gather(plan["data"], plan["src"], lens, total)
                    if total * 8 > len(out):
                        out[_range_mask(len(out), cursor, lens)] = chunk
                    else:
                        starts = np.zeros(n + 1, dtype=np.int64)
                        np.cumsum(lens, out=starts[1:])
                        out[np.repeat(cursor - starts[:-1], lens) + np.arange(total, dtype=np.int64)] = chunk
                cursor = cursor + lens
        elif kind == "boolean":
            out[cursor[live]] = plan["bits"][live]
            cursor = np.where(live, cursor + 1, cursor)
    arr = pa.Array.from_buffers(
        pa.large_binary(), n, [_validity(ok), pa.py_buffer(offsets.tobytes()), pa.py_buffer(out.tobytes())]
    )
    return arr.cast(pa.binary())
