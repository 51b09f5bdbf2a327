"""Flat Avro record schemas, parsed on the driver when a query is planned.

The record codec (:mod:`enrichkit.functions.avro`) turns a schema into Spark
Column expressions, so the schema has to be known before the query starts,
exactly as ``from_avro`` needs its JSON schema.  Only flat records are
supported by the codec: fields of type string, bytes, int, long, boolean or
null, each optionally wrapped in a two-branch union with null.  Anything else
is refused when the query is planned instead of failing row by row.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

# Avro primitive types that the Column codec can read and write.
CODEC_KINDS = ("string", "bytes", "int", "long", "boolean", "null")


class UnsupportedSchema(ValueError):
    """Raised when a schema uses a type the Column codec cannot handle."""


@dataclass(frozen=True)
class FieldType:
    """The shape of one record field.

    ``kind`` is the non-null primitive (or ``"null"``), ``null_index`` the
    branch number of null in a two-branch union, or -1 when the field is not a
    union.
    """

    kind: str
    null_index: int = -1

    @property
    def nullable(self) -> bool:
        return self.null_index >= 0 or self.kind == "null"

    @property
    def value_index(self) -> int:
        """Branch number of the non-null type in a union."""
        return 1 - self.null_index if self.null_index >= 0 else -1


@dataclass(frozen=True)
class AvroField:
    name: str
    type: FieldType
    type_json: str
    has_default: bool
    default: object = None


@dataclass(frozen=True)
class RecordSchema:
    name: str
    fields: tuple[AvroField, ...]

    def field(self, name: str) -> AvroField | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def compact_json(value: object) -> str:
    """JSON text without white space, the canonical form used for comparisons."""
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _primitive_name(t: object) -> str | None:
    if isinstance(t, str):
        return t
    if isinstance(t, dict) and isinstance(t.get("type"), str) and len(t) == 1:
        return t["type"]
    if isinstance(t, dict) and t.get("type") in CODEC_KINDS and "logicalType" in t:
        # A logical type over a primitive is stored as that primitive.
        return t["type"]
    return None


def parse_field_type(t: object) -> FieldType:
    """Map an Avro type to a :class:`FieldType`, or raise UnsupportedSchema."""
    name = _primitive_name(t)
    if name is not None:
        if name not in CODEC_KINDS:
            raise UnsupportedSchema(f"type {compact_json(t)} is not supported")
        return FieldType(name)
    if isinstance(t, list):
        names = [_primitive_name(b) for b in t]
        if len(t) == 2 and "null" in names:
            null_index = names.index("null")
            other = names[1 - null_index]
            if other in CODEC_KINDS and other != "null":
                return FieldType(other, null_index)
        raise UnsupportedSchema(f"union {compact_json(t)} is not supported")
    raise UnsupportedSchema(f"type {compact_json(t)} is not supported")


def parse_record_schema(text: str) -> RecordSchema:
    """Parse the JSON text of a flat Avro record schema."""
    doc = json.loads(text)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise UnsupportedSchema("only record schemas are supported")
    fields = []
    for f in doc.get("fields", []):
        ftype = parse_field_type(f["type"])
        fields.append(
            AvroField(
                name=f["name"],
                type=ftype,
                type_json=compact_json(f["type"]),
                has_default="default" in f,
                default=f.get("default"),
            )
        )
    return RecordSchema(doc.get("name", ""), tuple(fields))


def record_schema_json(name: str, fields: list[tuple[str, object]]) -> str:
    """JSON text of a record schema from (field name, Avro type) pairs."""
    return compact_json(
        {"type": "record", "name": name, "fields": [{"name": n, "type": t} for n, t in fields]}
    )


# Type promotions Avro allows when a reader resolves a writer's value.
PROMOTIONS = {
    ("int", "long"),
    ("int", "float"),
    ("int", "double"),
    ("long", "float"),
    ("long", "double"),
    ("float", "double"),
    ("string", "bytes"),
    ("bytes", "string"),
}


def kind_readable(writer: str, reader: str) -> bool:
    return writer == reader or (writer, reader) in PROMOTIONS


def resolution_plan(reader: RecordSchema, writer: RecordSchema) -> dict[str, object]:
    """How each reader field is filled from a writer record.

    Returns a mapping from reader field name to either a writer field (matched
    by name, types resolvable) or the string ``"default"``.  Raises
    UnsupportedSchema when the writer cannot be read: a reader field without a
    default is missing, or a matched type cannot be resolved.
    """
    plan: dict[str, object] = {}
    for rf in reader.fields:
        wf = writer.field(rf.name)
        if wf is None:
            if not rf.has_default:
                raise UnsupportedSchema(f"field {rf.name} is missing and has no default")
            plan[rf.name] = "default"
            continue
        if wf.type.kind == "null":
            ok = rf.type.nullable
        else:
            ok = kind_readable(wf.type.kind, rf.type.kind)
        if wf.type.nullable and not rf.type.nullable:
            ok = False
        if not ok:
            raise UnsupportedSchema(
                f"field {rf.name}: {wf.type_json} cannot be read as {rf.type_json}"
            )
        plan[rf.name] = wf
    return plan
