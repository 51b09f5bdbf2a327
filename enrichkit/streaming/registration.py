"""Registering schemas on first use, safe when several jobs try at once.

The registry table itself stays as it is. What jobs add to it are numbered
files beside it, one schema each. An addition is worked out from all entries
before it, and creating its file fails if another job took the number first;
then the work is done again with that job's entry in view. So no id or version
is ever given twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from enrichkit.avro_schema import compact_json, record_schema_json
from enrichkit.sources.registry import load_registry
from enrichkit.sources.topic import REGISTRY_SCHEMA
from enrichkit.streaming.commits import SharedFolder


def signature(schema: str) -> list[tuple[str, str]]:
    """Names and types of a record schema's fields; white space and defaults don't count."""
    return [(f["name"], compact_json(f["type"])) for f in json.loads(schema).get("fields", [])]


class SchemaLog:
    """A registry table and the schemas added to it under ``path``."""

    def __init__(self, registry: DataFrame, path: str):
        self._registry, self._path = registry, path
        self._added = SharedFolder(registry.sparkSession, path)

    def table(self) -> DataFrame:
        """All registered schemas, those added by jobs included."""
        known = self._registry.select(*REGISTRY_SCHEMA.names)
        if not self._added.names():
            return known
        return known.unionByName(known.sparkSession.read.schema(REGISTRY_SCHEMA).json(self._path))

    def register(self, subject: str, name: str, fields: list[tuple[str, object]]) -> tuple[int, int, bool]:
        """Version and id of a record schema under ``subject``, and whether it was added.

        A version of the subject with the same fields is reused. A new version
        takes the lowest id that the same schema has under any subject, or else
        the next free one.
        """
        text = record_schema_json(name, fields)
        while True:
            number = len(self._added.names())
            known = load_registry(self.table())
            same = [s for s in known if s.text and signature(s.text) == signature(text)]
            versions = [s.version for s in known if s.subject == subject]
            for found in same:
                if found.subject == subject:
                    return found.version, found.schema_id, False
            schema_id = min((s.schema_id for s in same), default=max((s.schema_id for s in known), default=0) + 1)
            entry = {"subject": subject, "version": max(versions, default=0) + 1, "schema_id": schema_id, "schema": text}
            if self._added.create(f"{number:09d}.json", json.dumps(entry)):
                return entry["version"], schema_id, True
