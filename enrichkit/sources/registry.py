"""Schemas from a registry table, loaded once when a query is planned.

The registry is metadata: a handful of rows per subject.  The record codec
needs the schemas as plan-time constants, so they are collected to the driver
here, once per query, for the subjects it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.avro_schema import RecordSchema, UnsupportedSchema, parse_record_schema


@dataclass(frozen=True)
class RegisteredSchema:
    subject: str
    version: int
    schema_id: int
    text: str
    record: RecordSchema | None  # None when the codec cannot handle the schema
    problem: str | None = None


def load_registry(registry: DataFrame, subjects: list[str] | None = None) -> list[RegisteredSchema]:
    """Collect the (small) registry, optionally restricted to some subjects."""
    df = registry.select("subject", "version", "schema_id", "schema").dropDuplicates(["subject", "version"])
    if subjects is not None:
        df = df.where(F.col("subject").isin(subjects))
    rows = df.collect()
    out = []
    for r in rows:
        try:
            rec, problem = parse_record_schema(r["schema"]), None
        except (UnsupportedSchema, ValueError, KeyError) as e:
            rec, problem = None, str(e)
        out.append(RegisteredSchema(r["subject"], r["version"], r["schema_id"], r["schema"], rec, problem))
    return sorted(out, key=lambda s: (s.subject, s.version))


def subject_schemas(registry: DataFrame, subject: str) -> dict[int, RecordSchema]:
    """Every version of a subject, by schema id; fails if one cannot be decoded."""
    found = load_registry(registry, [subject])
    if not found:
        raise ValueError(f"subject {subject!r} is not registered")
    bad = [s for s in found if s.record is None]
    if bad:
        raise UnsupportedSchema(f"{subject} version {bad[0].version}: {bad[0].problem}")
    return {s.schema_id: s.record for s in found}


def schema_by_id(registry: DataFrame, schema_id: int) -> RecordSchema:
    for s in load_registry(registry.where(F.col("schema_id") == schema_id)):
        if s.schema_id == schema_id:
            if s.record is None:
                raise UnsupportedSchema(s.problem)
            return s.record
    raise ValueError(f"schema id {schema_id} is not registered")
