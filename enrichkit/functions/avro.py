"""Registry-framed Avro values, read and written with built-in Column expressions.

A framed value is byte 0, the writer's schema id as four big-endian bytes, and
the Avro binary body.  Spark's ``from_avro`` / ``to_avro`` need the spark-avro
module and take a single writer schema per call; this codec needs neither.  It
decodes flat records (strings, bytes, ints, longs, booleans and two-branch
unions with null) with Column expressions only, so the work stays in the JVM
inside whole-stage code generation, filters and column pruning still reach the
scan, and every schema version of a topic is decoded in a single pass.

Decoding walks the record field by field.  Each step is one projection that
reads the field at the running byte position and computes the next position;
the writer schema is chosen per row by a ``CASE`` on the header's schema id,
so slot *k* of version 1 and slot *k* of version 2 are read by the same step.
Each step is its own ``Project`` node: Catalyst does not inline a projection
whose non-trivial outputs are used more than once, so expression size grows
linearly with the number of fields instead of exponentially.

Nothing here raises on bad bytes.  A row whose value does not decode gets an
error kind instead: ``short`` (under five bytes), ``bad_magic`` (first byte not
0), ``unknown_schema`` (id not among the given schemas) or ``bad_body`` (the
body ends before the record does, a union branch is out of range, a length is
negative or a varint is too long).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.avro_schema import FieldType, RecordSchema, UnsupportedSchema, resolution_plan

HEADER_LENGTH = 5

ERROR_SHORT = "short"
ERROR_BAD_MAGIC = "bad_magic"
ERROR_UNKNOWN_SCHEMA = "unknown_schema"
ERROR_BAD_BODY = "bad_body"
ERROR_UNRESOLVABLE = "unresolvable_schema"

_SPARK_TYPES = {
    "string": "string",
    "bytes": "binary",
    "int": "int",
    "long": "bigint",
    "boolean": "boolean",
    "null": "string",
}


def spark_type(kind: str) -> str:
    """Spark SQL type name used for an Avro primitive."""
    return _SPARK_TYPES[kind]


def _bin(data: bytes) -> Column:
    return F.lit(bytearray(data))


def _unsigned_be(chunk: Column) -> Column:
    """Up to seven bytes as an unsigned big-endian number."""
    return F.conv(F.hex(chunk), 16, 10).cast("bigint")


def header_schema_id(value: Column) -> Column:
    """The unsigned big-endian id in bytes 1-4 of a framed value (null if too short)."""
    return F.when(F.octet_length(value) >= HEADER_LENGTH, _unsigned_be(value.substr(2, 4)))


def header_ok(value: Column) -> Column:
    """True when the value has a full header starting with byte 0."""
    return (F.octet_length(value) >= HEADER_LENGTH) & (value.substr(1, 1) == _bin(b"\x00"))


def frame_error(value: Column, known_ids: list[int]) -> Column:
    """Error kind decided by the header alone, or null when the header is fine."""
    sid = header_schema_id(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.octet_length(value) < HEADER_LENGTH, F.lit(ERROR_SHORT))
        .when(value.substr(1, 1) != _bin(b"\x00"), F.lit(ERROR_BAD_MAGIC))
        .when(~sid.isin(known_ids) if known_ids else F.lit(True), F.lit(ERROR_UNKNOWN_SCHEMA))
    )


_KIND_CODES = {"string": 1, "bytes": 2, "int": 3, "long": 4, "boolean": 5, "null": 6}
_MAX_VARINT = 10  # a long takes at most ten bytes


def _zigzag_long(raw: Column) -> Column:
    return F.shiftrightunsigned(raw, 1).bitwiseXOR(-(raw.bitwiseAND(1)))


def _zigzag_int(raw: Column) -> Column:
    low = raw.bitwiseAND(0xFFFFFFFF)
    return F.shiftrightunsigned(low, 1).bitwiseXOR(-(low.bitwiseAND(1))).cast("int")


def _case_by_id(sid: Column, groups: list[tuple[list[int], Column]], all_ids: list[int]) -> Column:
    """``CASE`` over schema ids; a single group covering every id needs none."""
    if len(groups) == 1 and sorted(groups[0][0]) == sorted(all_ids):
        return groups[0][1]
    expr = None
    for ids, c in groups:
        cond = sid == ids[0] if len(ids) == 1 else sid.isin(ids)
        expr = F.when(cond, c) if expr is None else expr.when(cond, c)
    return expr


def _group_slot(schemas: dict[int, RecordSchema], k: int) -> list[tuple[list[int], FieldType]]:
    groups: dict[FieldType, list[int]] = {}
    for sid, schema in schemas.items():
        if k < len(schema.fields):
            groups.setdefault(schema.fields[k].type, []).append(sid)
    return [(ids, t) for t, ids in groups.items()]


def _window_number(value: Column, start: Column, n_bytes: int) -> Column:
    """``n_bytes`` bytes from 1-based ``start`` as one big-endian number.

    Bytes past the end of the value read as zero, so the number always has
    the same layout; callers check positions against the value's length.
    """
    return F.conv(F.rpad(F.hex(value.substr(start, F.lit(n_bytes))), 2 * n_bytes, "0"), 16, 10).cast("bigint")


def _window_byte(n1: Column, n2: Column | None, index: int) -> Column:
    """Byte ``index`` (0-based) of a twelve-byte window held as two six-byte numbers."""
    if index < 6:
        return F.shiftright(n1, 8 * (5 - index)).bitwiseAND(0xFF)
    return F.shiftright(n2, 8 * (11 - index)).bitwiseAND(0xFF)


def decode_body_slots(
    df: DataFrame, value: str, sid_col: str, schemas: dict[int, RecordSchema], prefix: str = "_av"
) -> DataFrame:
    """Decode the bodies of framed values into one column per field slot.

    Adds ``{prefix}_ok`` (the body decoded), and for each slot *k*
    ``{prefix}_s{k}`` (string or bytes value, as bytes), ``{prefix}_n{k}``
    (int, long or boolean value as bigint) and ``{prefix}_z{k}`` (the null
    branch was taken).  Rows whose schema id is not in ``schemas`` get a null
    ``_ok``.

    Each slot takes three projections.  The first reads the bytes a field
    header can span (union branch plus varint) as one or two numbers with a
    single ``conv``; the second derives the branch, the varint's length and
    its value from those numbers with bit arithmetic, allocating nothing; the
    third slices the string body and moves the position on.  Union branches
    must use the canonical one-byte encoding (00 or 02), as every Avro writer
    produces; any other byte is an out-of-range branch.
    """
    all_ids = sorted(schemas)
    v = F.col(value)
    sid = F.col(sid_col)

    def c(name: str) -> Column:
        return F.col(f"{prefix}_{name}")

    total, pos, ok = c("len"), c("pos"), c("ok")
    df = df.withColumns(
        {
            f"{prefix}_len": F.octet_length(v),
            f"{prefix}_pos": F.lit(HEADER_LENGTH + 1),
            f"{prefix}_ok": F.when(sid.isin(all_ids), F.lit(True)),
        }
    )
    n_slots = max((len(s.fields) for s in schemas.values()), default=0)
    for k in range(n_slots):
        groups = _group_slot(schemas, k)
        present = [i for ids, _ in groups for i in ids]
        in_slot = sid.isin(present) if len(present) < len(all_ids) else F.lit(True)
        kinds = {t.kind for _, t in groups}
        unions = {t.null_index >= 0 for _, t in groups}
        max_bytes = _MAX_VARINT if "long" in kinds else 5
        live = ok & in_slot
        # 1. the header bytes: union branch and varint, as big-endian numbers
        cols = {
            f"{prefix}_h1": F.when(live, _window_number(v, pos, 6)),
            f"{prefix}_u": _case_by_id(sid, [(ids, F.lit(t.null_index)) for ids, t in groups], all_ids),
            f"{prefix}_kd": _case_by_id(sid, [(ids, F.lit(_KIND_CODES[t.kind])) for ids, t in groups], all_ids),
        }
        if max_bytes > 5:
            cols[f"{prefix}_h2"] = F.when(live, _window_number(v, pos + 6, 6))
        df = df.withColumns(cols)
        h1 = c("h1")
        h2 = c("h2") if max_bytes > 5 else None
        u, kd = c("u"), c("kd")
        b0 = _window_byte(h1, h2, 0)

        def varint_parts(shift: int) -> tuple[Column, Column]:
            # length and raw value of a varint starting at window byte ``shift``
            vn = None
            for i in range(max_bytes):
                stop = _window_byte(h1, h2, shift + i) < 0x80
                vn = F.when(stop, F.lit(i + 1)) if vn is None else vn.when(stop, F.lit(i + 1))
            vn = vn.otherwise(F.lit(max_bytes + 1))
            raw = None
            for j in range(max_bytes):
                part = F.shiftleft(_window_byte(h1, h2, shift + j).bitwiseAND(0x7F), 7 * j)
                part = part if j == 0 else F.when(vn > j, part).otherwise(F.lit(0).cast("bigint"))
                raw = part if raw is None else raw.bitwiseOR(part)
            return vn, raw

        if unions == {True}:
            vn, raw = varint_parts(1)
        elif unions == {False}:
            vn, raw = varint_parts(0)
        else:
            vn_u, raw_u = varint_parts(1)
            vn_p, raw_p = varint_parts(0)
            vn = F.when(u >= 0, vn_u).otherwise(vn_p)
            raw = F.when(u >= 0, raw_u).otherwise(raw_p)
        # 2. branch, varint length and value, by bit arithmetic
        df = df.withColumns(
            {
                f"{prefix}_z": (u >= 0) & (b0 == u * 2),
                f"{prefix}_uok": (u < 0) | (((b0 == 0) | (b0 == 2)) & (pos <= total)),
                f"{prefix}_vs": F.when(u < 0, F.lit(0)).otherwise(F.lit(1)),
                f"{prefix}_vn": vn,
                f"{prefix}_raw": raw,
            }
        ).drop(f"{prefix}_h1", f"{prefix}_h2")
        z, uok, vs, vn, raw = c("z"), c("uok"), c("vs"), c("vn"), c("raw")
        # 3. the field value, the next position and the running status
        vstart = pos + vs  # position of the first value byte
        length = _zigzag_long(raw)
        body = vstart + vn  # first byte of a string body
        str_ok = (vn <= 5) & (vstart + vn - 1 <= total) & (length >= 0) & (body + length - 1 <= total)
        safe_len = F.when(str_ok, length.cast("int")).otherwise(F.lit(0))
        num_ok = F.when(kd == 3, vn <= 5).otherwise(vn <= max_bytes) & (vstart + vn - 1 <= total)
        value_ok = (
            F.when(kd <= 2, str_ok)
            .when(kd <= 4, num_ok)
            .when(kd == 5, vstart <= total)
            .otherwise(F.lit(True))
        )
        next_pos = (
            F.when(z, vstart)
            .when(kd <= 2, body + safe_len)
            .when(kd <= 4, vstart + vn)
            .when(kd == 5, vstart + 1)
            .otherwise(vstart)
        )
        live = ok & in_slot & uok
        good = live & (z | value_ok)
        out = {}
        if kinds & {"string", "bytes"}:
            out[f"{prefix}_s{k}"] = F.when(live & ~z & (kd <= 2), v.substr(body, safe_len))
        if kinds & {"int", "long", "boolean"}:
            num = (
                F.when(kd == 3, _zigzag_int(raw).cast("bigint"))
                .when(kd == 4, length)
                .when(kd == 5, (raw == 1).cast("bigint"))
            )
            out[f"{prefix}_n{k}"] = F.when(live & ~z & value_ok, num)
        out[f"{prefix}_z{k}"] = F.when(live, z)
        out[f"{prefix}_pos"] = F.when(good, next_pos).otherwise(F.when(ok & in_slot, total + 1).otherwise(pos))
        out[f"{prefix}_ok"] = F.when(in_slot, good).otherwise(ok)
        helpers = [f"{prefix}_{h}" for h in ("u", "kd", "z", "uok", "vs", "vn", "raw")]
        df = df.withColumns(out).drop(*helpers)
    return df


def _slot_value(prefix: str, k: int, t: FieldType) -> Column:
    if t.kind == "string":
        return F.col(f"{prefix}_s{k}").cast("string")
    if t.kind == "bytes":
        return F.col(f"{prefix}_s{k}")
    if t.kind == "int":
        return F.col(f"{prefix}_n{k}").cast("int")
    if t.kind == "long":
        return F.col(f"{prefix}_n{k}")
    if t.kind == "boolean":
        return F.col(f"{prefix}_n{k}") == 1
    return F.lit(None)


def _convert(c: Column, writer_kind: str, reader_kind: str) -> Column:
    if writer_kind == reader_kind:
        return c
    if {writer_kind, reader_kind} == {"string", "bytes"}:
        return c.cast(spark_type(reader_kind))
    return c.cast(spark_type(reader_kind))


def _default_literal(kind: str, default: object) -> Column:
    if default is None:
        return F.lit(None).cast(spark_type(kind))
    if kind == "bytes":
        return F.lit(bytearray(str(default).encode("latin-1")))
    return F.lit(default).cast(spark_type(kind))


def _grouped(entries: list[tuple[int, tuple, Column]]) -> list[tuple[list[int], Column]]:
    """Merge schema ids whose value comes from the same place, keyed by ``tuple``."""
    merged: dict[tuple, tuple[list[int], Column]] = {}
    for s_id, key, c in entries:
        if key in merged:
            merged[key][0].append(s_id)
        else:
            merged[key] = ([s_id], c)
    return list(merged.values())


def writer_field_columns(
    schemas: dict[int, RecordSchema], sid: Column, prefix: str = "_av"
) -> dict[str, Column]:
    """Each field name found in any writer schema, from the schemas that have it.

    Types follow the first schema that declares the field; rows written with a
    schema that lacks the field get null.
    """
    entries: dict[str, list[tuple[int, tuple, Column]]] = {}
    kinds: dict[str, str] = {}
    for s_id in sorted(schemas):
        for k, f in enumerate(schemas[s_id].fields):
            kinds.setdefault(f.name, f.type.kind)
            val = _convert(_slot_value(prefix, k, f.type), f.type.kind, kinds[f.name])
            entries.setdefault(f.name, []).append((s_id, (k, f.type.kind), val))
    return {
        name: _case_by_id(sid, _grouped(e), sorted(schemas)).cast(spark_type(kinds[name]))
        for name, e in entries.items()
    }


def reader_field_columns(
    schemas: dict[int, RecordSchema], reader: RecordSchema, sid: Column, prefix: str = "_av"
) -> tuple[dict[str, Column], list[int]]:
    """Columns of the reader schema, resolved from each writer by field name.

    A field the writer lacks takes the reader's default, writer fields the
    reader lacks are dropped and promotable types are widened.  Returns the
    columns and the ids that cannot be resolved against the reader.
    """
    entries: dict[str, list[tuple[int, tuple, Column]]] = {f.name: [] for f in reader.fields}
    unresolvable = []
    for s_id in sorted(schemas):
        writer = schemas[s_id]
        try:
            plan = resolution_plan(reader, writer)
        except UnsupportedSchema:
            unresolvable.append(s_id)
            continue
        for rf in reader.fields:
            src = plan[rf.name]
            if src == "default":
                val = _default_literal(rf.type.kind, rf.default)
                key = ("default",)
            else:
                k = writer.fields.index(src)
                val = _convert(_slot_value(prefix, k, src.type), src.type.kind, rf.type.kind)
                key = (k, src.type.kind)
            entries[rf.name].append((s_id, key, val))
    resolvable = [i for i in sorted(schemas) if i not in unresolvable]
    cols = {}
    for rf in reader.fields:
        e = entries[rf.name]
        c = _case_by_id(sid, _grouped(e), resolvable) if e else F.lit(None)
        cols[rf.name] = c.cast(spark_type(rf.type.kind))
    return cols, unresolvable


def decode_framed_expressions(
    df: DataFrame,
    value: str,
    schemas: dict[int, RecordSchema],
    reader: RecordSchema | None = None,
    error_col: str = "decode_error",
    id_col: str = "schema_id",
    prefix: str = "_av",
) -> DataFrame:
    """Decode a framed-Avro column into typed columns, one per field.

    Without ``reader`` the output holds every field of every writer schema
    (null where the row's writer lacks it).  With ``reader`` the fields are
    those of the reader schema, resolved by name as Avro schema resolution
    does.  ``error_col`` holds the error kind (null for a decoded value and for
    a null value); ``id_col`` the header's schema id as an int.
    """
    for s in schemas.values():
        if not isinstance(s, RecordSchema):
            raise UnsupportedSchema("schemas must be parsed record schemas")
    known = sorted(schemas)
    v = F.col(value)
    sid_name = f"{prefix}_sid"
    out = df.withColumns(
        {
            sid_name: F.when(header_ok(v), header_schema_id(v)),
            f"{prefix}_ferr": frame_error(v, known),
        }
    )
    out = decode_body_slots(out, value, sid_name, schemas, prefix)
    sid = F.col(sid_name)
    if reader is None:
        fields = writer_field_columns(schemas, sid, prefix)
        unresolvable: list[int] = []
    else:
        fields, unresolvable = reader_field_columns(schemas, reader, sid, prefix)
    ok = F.col(f"{prefix}_ok")
    err = (
        F.when(F.col(f"{prefix}_ferr").isNotNull(), F.col(f"{prefix}_ferr"))
        .when(v.isNull(), F.lit(None).cast("string"))
        .when(~ok, F.lit(ERROR_BAD_BODY))
    )
    if unresolvable:
        err = F.when(sid.isin(unresolvable) & ok, F.lit(ERROR_UNRESOLVABLE)).otherwise(err)
    # Optimizer barrier: ``spark_partition_id() >= 0`` always holds, but it
    # makes this projection nondeterministic, and Catalyst never pushes a filter through
    # a nondeterministic projection.  Without it, a filter on a decoded column
    # would be rewritten through every decoding step, inlining each step's
    # expressions into the next and growing exponentially with the number of
    # fields.  Filters on topic coordinates belong before decoding anyway,
    # where they reach the scan.
    err = F.when(F.spark_partition_id() >= 0, err)
    good = F.col(error_col).isNull() & v.isNotNull()
    helper = [c for c in out.columns if c.startswith(prefix + "_")]
    out = out.withColumns({error_col: err, id_col: F.when(header_ok(v), sid.cast("int"))})
    out = out.withColumns({name: F.when(good, c) for name, c in fields.items()})
    return out.drop(*helper)


def decode_framed(
    df: DataFrame,
    value: str,
    schemas: dict[int, RecordSchema],
    reader: RecordSchema | None = None,
    error_col: str = "decode_error",
    id_col: str = "schema_id",
    fields: list[str] | None = None,
    engine: str = "arrow",
    on_error: str = "reject",
) -> DataFrame:
    """Decode a framed-Avro column into typed columns, one per field.

    Without ``reader`` the output holds every field of every writer schema
    (null where the row's writer lacks it).  With ``reader`` the fields are
    those of the reader schema, resolved by name as Avro schema resolution
    does: a field the writer lacks takes the reader's default, writer fields
    the reader lacks are dropped.  ``fields`` restricts the output to some
    names; the whole record is still validated.  ``error_col`` holds the
    error kind (null for a decoded value and for a null value); ``id_col`` the
    header's schema id.

    ``on_error="reject"`` (the default) marks undecodable rows with their
    error kind so they can be set aside; ``on_error="fail"`` stops the query
    at the first one instead, as a consumer without error handling would.

    ``engine="arrow"`` (the default) decodes each Arrow batch with vectorized
    numpy in an Arrow UDF: only the value column travels to Python.
    ``engine="expressions"`` builds the decoder from Column expressions
    alone; it needs no Python worker but generates very large code, so it
    compiles slowly and only runs fast when the JVM compiles huge methods.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError(f"unknown on_error {on_error!r}")
    if engine == "expressions":
        out = decode_framed_expressions(df, value, schemas, reader, error_col, id_col)
        if fields is not None:
            names = reader.names if reader is not None else list(writer_field_columns(schemas, F.lit(0)))
            out = out.drop(*[n for n in names if n not in fields])
        return _fail_on_error(out, error_col) if on_error == "fail" else out
    from pyspark.sql.functions import arrow_udf
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

    from enrichkit.functions import avro_arrow

    out_fields = avro_arrow.output_fields(schemas, reader, fields)
    struct = StructType(
        [StructField(n, _spark_data_type(k), True) for n, k in out_fields]
        + [StructField("_error", StringType(), True), StructField("_schema_id", LongType(), True)]
    )
    frozen = dict(schemas)

    @arrow_udf(struct)
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return avro_arrow.decode_parts(batches, frozen, out_fields)

    decode = decode.asNondeterministic()  # else a filter on its result decodes a second time
    tmp = "_decoded"
    sid = F.col(f"{tmp}._schema_id")
    err = F.col(f"{tmp}._error")
    cols = {}
    unresolvable = avro_arrow.check_resolvable(schemas, reader) if reader is not None else []
    if unresolvable:
        err = F.when(err.isNull() & sid.isin(unresolvable), F.lit(ERROR_UNRESOLVABLE)).otherwise(err)
    cols[error_col] = err
    cols[id_col] = sid.cast(IntegerType())
    for name, kind in out_fields:
        c = F.col(f"{tmp}.{name}")
        if reader is not None:
            rf = reader.field(name)
            lacking = [i for i, s in schemas.items() if s.field(name) is None]
            if rf.default is not None and lacking:
                c = F.when(sid.isin(lacking) & err.isNull(), _default_literal(rf.type.kind, rf.default)).otherwise(c)
        cols[name] = c
    out = df.withColumn(tmp, decode(F.col(value))).withColumns(cols).drop(tmp)
    return _fail_on_error(out, error_col) if on_error == "fail" else out


def _fail_on_error(df: DataFrame, error_col: str) -> DataFrame:
    err = F.col(error_col)
    return df.withColumn(
        error_col, F.when(err.isNotNull(), F.raise_error(F.concat(F.lit("undecodable value: "), err))).otherwise(err)
    )


def _spark_data_type(kind: str):
    from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType

    return {
        "string": StringType(),
        "bytes": BinaryType(),
        "int": IntegerType(),
        "long": LongType(),
        "boolean": BooleanType(),
        "null": StringType(),
    }[kind]


# --- encoding -------------------------------------------------------------


def _zigzag_encode(n: Column) -> Column:
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint_bytes(z: Column) -> Column:
    """Base-128 varint bytes of an unsigned 64-bit value held in a bigint."""
    groups = []
    for i in range(10):
        rest = F.shiftrightunsigned(z, 7 * (i + 1))
        byte = F.shiftrightunsigned(z, 7 * i).bitwiseAND(0x7F).bitwiseOR(F.when(rest != 0, 0x80).otherwise(0))
        needed = F.lit(True) if i == 0 else F.shiftrightunsigned(z, 7 * i) != 0
        groups.append(F.when(needed, F.lpad(F.hex(byte), 2, "0")))
    small = F.lpad(F.hex(z), 2, "0")
    return F.unhex(F.when((z >= 0) & (z < 128), small).otherwise(F.concat_ws("", *groups)))


def encode_value(c: Column, kind: str) -> Column:
    """Avro binary encoding of a non-null value of a primitive kind."""
    if kind == "string":
        data = c.cast("string").cast("binary")
        return F.concat(varint_bytes(_zigzag_encode(F.octet_length(data))), data)
    if kind == "bytes":
        data = c.cast("binary")
        return F.concat(varint_bytes(_zigzag_encode(F.octet_length(data))), data)
    if kind in ("int", "long"):
        return varint_bytes(_zigzag_encode(c))
    if kind == "boolean":
        return F.when(c, _bin(b"\x01")).otherwise(_bin(b"\x00"))
    return _bin(b"")


def encode_field(c: Column, t: FieldType) -> Column:
    """Encoding of one field value, with its union branch when the type is a union."""
    if t.null_index < 0:
        return encode_value(c, t.kind)
    null_branch = varint_bytes(F.lit(2 * t.null_index).cast("bigint"))
    value_branch = _bin(bytes([2 * t.value_index]))
    return F.when(c.isNull(), null_branch).otherwise(F.concat(value_branch, encode_value(c, t.kind)))


def frame_header(schema_id: int) -> bytes:
    """Byte 0 followed by the schema id as four big-endian bytes."""
    return b"\x00" + int(schema_id).to_bytes(4, "big")


def encode_framed(
    columns: dict[str, Column], schema: RecordSchema, schema_id: int, engine: str = "arrow"
) -> Column:
    """A framed Avro value built from columns named after the schema's fields.

    Every schema field must be given, in any order; the body follows the
    schema's field order.  A null in a non-nullable field gives a null value.
    ``engine="arrow"`` encodes each Arrow batch with vectorized numpy in an
    Arrow UDF; ``engine="expressions"`` concatenates Column
    expressions per field (no Python worker, larger generated code).
    """
    missing = [f.name for f in schema.fields if f.name not in columns]
    extra = [n for n in columns if schema.field(n) is None]
    if missing or extra:
        raise UnsupportedSchema(f"record does not match schema: missing {missing}, extra {extra}")
    if engine == "expressions":
        parts = [_bin(frame_header(schema_id))]
        for f in schema.fields:
            parts.append(encode_field(columns[f.name], f.type))
        return F.concat(*parts)
    from pyspark.sql.functions import arrow_udf

    from enrichkit.functions import avro_arrow

    frozen_schema, frozen_id = schema, int(schema_id)

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return avro_arrow.encode_parts(batches, frozen_schema, frozen_id)

    record = F.struct(*[columns[f.name].cast(spark_type(f.type.kind)).alias(f.name) for f in schema.fields])
    return encode(record)
