"""The record transform: clean nine fields, stamp topic coordinates, set bad rows aside.

Every operator here is a DataFrame-to-DataFrame function built from built-in
expressions only: no shuffle, no Python, one generated stage per input
partition.  The same code serves batch backfills and streaming micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from enrichkit.avro_schema import RecordSchema, UnsupportedSchema
from enrichkit.functions.avro import decode_framed
from enrichkit.functions.numeric import safe_int
from enrichkit.functions.text import decode_key, first_token, is_comma_only, safe_string
from enrichkit.functions.time import epoch_millis, format_timestamp
from enrichkit.sources.registry import load_registry

# The nine record fields the job publishes, in output order.
RECORD_FIELDS = [
    "title",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
]
SOURCE_FIELDS = ["source_timestamp", "source_topic", "source_partition", "source_offset"]
ENRICHED_COLUMNS = ["key", *RECORD_FIELDS, *SOURCE_FIELDS]

# Rejection reasons, in the order they are tested: the first that applies wins.
NULL_RECORD = "null_record"
DECODE_ERROR = "decode_error"
EMPTY_CAST_LIST = "empty_cast_list"
SCHEMA_VIOLATION = "schema_violation"
REASON_ORDER = [NULL_RECORD, DECODE_ERROR, EMPTY_CAST_LIST, SCHEMA_VIOLATION]

# How each field is cleaned: the lead cast member, a strict int, or text.
FIELD_RULES = {name: "text" for name in RECORD_FIELDS}
FIELD_RULES.update({"cast": "first_token", "release_year": "int"})


def drop_null_records(df: DataFrame, value: str = "value") -> DataFrame:
    """Remove tombstones (a null value); every other row passes unchanged.

    An empty or undecodable value, or a record whose fields are all null, is
    not a tombstone.
    """
    return df.where(F.col(value).isNotNull())


def _field(df: DataFrame, record: str | None, name: str) -> tuple[Column, DataType | None]:
    if record is None:
        if name not in df.columns:
            raise UnsupportedSchema(f"input has no field {name!r}")
        return F.col(name), df.schema[name].dataType
    struct = df.schema[record].dataType
    if not isinstance(struct, StructType) or name not in struct.fieldNames():
        raise UnsupportedSchema(f"record {record!r} has no field {name!r}")
    return F.col(record)[name], struct[name].dataType


def clean_field(c: Column, rule: str, data_type: DataType | None = None) -> Column:
    if rule == "first_token":
        return first_token(c)
    if rule == "int":
        return safe_int(c, data_type)
    return safe_string(c)


def project_fields(
    df: DataFrame,
    record: str | None = "value",
    keep: list[str] | None = None,
    rules: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the record fields through their cleaning rules; drop other fields.

    ``record`` names a struct column holding the fields, or None when they are
    top-level columns.  A field missing from the input fails when the query is
    planned rather than silently defaulting.  ``keep`` lists input columns to
    carry along.
    """
    rules = rules or FIELD_RULES
    cols = [F.col(k) for k in (keep or [])]
    for name, rule in rules.items():
        c, t = _field(df, record, name)
        cols.append(clean_field(c, rule, t).alias(name))
    return df.select(*cols)


def source_metadata_columns(zone: str = "UTC", timestamp_mode: str = "text") -> dict[str, Column]:
    """The four ``source_*`` columns from a topic row's coordinates.

    ``timestamp_mode="text"`` writes the record time as ``yyyy-MM-dd
    HH:mm:ss`` in ``zone``; ``"millis"`` as epoch milliseconds.
    """
    if timestamp_mode == "text":
        ts = format_timestamp(F.col("timestamp"), zone)
    elif timestamp_mode == "millis":
        ts = epoch_millis(F.col("timestamp"))
    else:
        raise ValueError(f"unknown timestamp_mode {timestamp_mode!r}")
    return {
        "source_timestamp": ts,
        "source_topic": F.col("topic"),
        "source_partition": F.col("partition"),
        "source_offset": F.col("offset"),
    }


def attach_source_metadata(df: DataFrame, zone: str = "UTC", timestamp_mode: str = "text") -> DataFrame:
    """Append the record's time, topic, partition and offset as four fields."""
    return df.withColumns(source_metadata_columns(zone, timestamp_mode))


def reason_column(checks: list[tuple[str, Column]]) -> Column:
    """The first reason whose check holds, or null."""
    expr = None
    for reason, check in checks:
        expr = F.when(check, F.lit(reason)) if expr is None else expr.when(check, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def isolate_errors(
    df: DataFrame, checks: list[tuple[str, Column]], reason: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) by ordered checks; rejected rows carry the reason.

    Nothing is raised, so one bad record never stops a stream.  Both outputs
    derive from one reason column; persist ``df`` first when writing both.
    """
    tagged = df.withColumn(reason, reason_column(checks))
    return tagged.where(F.col(reason).isNull()).drop(reason), tagged.where(F.col(reason).isNotNull())


def keyed_output(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Pair each record, as one struct, with its unchanged key."""
    fields = fields or [*RECORD_FIELDS, *SOURCE_FIELDS]
    return df.select("key", F.struct(*[F.col(f) for f in fields]).alias("value"))


@dataclass(frozen=True)
class TopicDecoder:
    """Decodes a topic's framed values, every writer version read as ``reader``."""

    schemas: dict[int, RecordSchema]
    reader: RecordSchema

    @classmethod
    def from_registry(cls, registry: DataFrame, subject: str) -> "TopicDecoder":
        """Every registered version of ``subject``, read as its highest version."""
        found = load_registry(registry, [subject])
        if not found:
            raise ValueError(f"subject {subject!r} is not registered")
        bad = [s for s in found if s.record is None]
        if bad:
            raise UnsupportedSchema(f"{subject} version {bad[0].version}: {bad[0].problem}")
        schemas = {s.schema_id: s.record for s in found}
        latest = max(found, key=lambda s: s.version)
        return cls(schemas, latest.record)

    def decode(self, df: DataFrame, value: str = "value") -> DataFrame:
        """Adds the reader's fields, ``decode_error`` (kind or null) and ``schema_id``."""
        return decode_framed(df, value, self.schemas, self.reader)


def with_outcome(decoded: DataFrame, value: str = "value", cast: str = "cast") -> DataFrame:
    """Add ``reason``: the first rejection reason that applies, null when accepted."""
    return decoded.withColumn(
        "reason",
        reason_column(
            [
                (NULL_RECORD, F.col(value).isNull()),
                (DECODE_ERROR, F.col("decode_error").isNotNull()),
                (EMPTY_CAST_LIST, is_comma_only(F.col(cast))),
            ]
        ),
    )


def enrich_outcomes(
    envelopes: DataFrame,
    decoder: TopicDecoder,
    zone: str = "UTC",
    timestamp_mode: str = "text",
    keep: list[str | Column] | None = None,
) -> DataFrame:
    """Every input row with its ``reason`` (null when accepted) and enriched columns.

    The enriched columns are filled for accepted rows; for rejected rows they
    are whatever the cleaning rules give, and ``reason`` says why the row is
    not published.
    """
    decoded = with_outcome(decoder.decode(envelopes))
    cols = [F.col(k) if isinstance(k, str) else k for k in (keep or [])]
    cols += [decode_key(F.col("key")).alias("key")]
    for name, rule in FIELD_RULES.items():
        cols.append(clean_field(F.col(name), rule, decoded.schema[name].dataType).alias(name))
    cols += [c.alias(n) for n, c in source_metadata_columns(zone, timestamp_mode).items()]
    cols += [F.col("reason"), F.col("decode_error"), F.col("schema_id")]
    return decoded.select(*cols)


def enrich_records(
    envelopes: DataFrame, decoder: TopicDecoder, zone: str = "UTC", timestamp_mode: str = "text"
) -> DataFrame:
    """Accepted rows only, as the key and the thirteen published fields.

    A row is accepted when its value is not null, decodes, and its cast is
    not made only of commas.  Repeated input rows stay repeated.
    """
    return (
        enrich_outcomes(envelopes, decoder, zone, timestamp_mode)
        .where(F.col("reason").isNull())
        .select(*ENRICHED_COLUMNS)
    )


def enrich_feed_outcomes(feed: DataFrame, zone: str = "UTC", keep: list[str] | None = None) -> DataFrame:
    """The same transform over a feed whose values are already text fields.

    The year is parsed strictly from text; extra fields of the record (such
    as ``producer``) are dropped.
    """
    cols = [F.col(k) for k in (keep or [])]
    cols.append(F.col("key"))
    for name, rule in FIELD_RULES.items():
        c, t = _field(feed, "value", name)
        cols.append(clean_field(c, rule, t).alias(name))
    cols += [c.alias(n) for n, c in source_metadata_columns(zone).items()]
    reason = reason_column(
        [
            (NULL_RECORD, F.col("value").isNull()),
            (EMPTY_CAST_LIST, is_comma_only(F.col("value")["cast"])),
        ]
    )
    cols.append(reason.alias("reason"))
    return feed.select(*cols)


def enrich_feed(feed: DataFrame, zone: str = "UTC") -> DataFrame:
    """Accepted feed rows as the key and the thirteen published fields."""
    return enrich_feed_outcomes(feed, zone).where(F.col("reason").isNull()).select(*ENRICHED_COLUMNS)


_INT_RANGE = (-(2**31), 2**31 - 1)


def _fits(c: Column, kind: str, nullable: bool, data_type: DataType) -> Column:
    """Whether a value fits a declared Avro type, without converting it."""
    if kind in ("int",):
        fits = c.isNull() | c.cast("decimal(38,0)").between(*_INT_RANGE)
    elif kind == "long":
        fits = c.isNull() | c.cast("decimal(38,0)").between(-(2**63), 2**63 - 1)
    elif kind == "string":
        fits = c.isNull() | F.lit(data_type.simpleString() in ("string",))
    elif kind == "boolean":
        fits = c.isNull() | F.lit(data_type.simpleString() == "boolean")
    else:
        fits = F.lit(True)
    if not nullable:
        fits = fits & c.isNotNull()
    return fits


def conform_to_schema(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Flag rows that do not fit a declared output schema.

    Adds ``conforms`` and ``field`` (the first field in schema order that does
    not fit, null when the row conforms).  Values are never wrapped, truncated
    or replaced.  A schema field absent from the input takes its default, or
    fails when the query is planned if it has none; an input column the schema
    lacks also fails then.
    """
    known = set(df.columns)
    extra = [c for c in ENRICHED_COLUMNS if c in known and c != "key" and schema.field(c) is None]
    if extra:
        raise UnsupportedSchema(f"fields {extra} are not in the output schema")
    checks = []
    for f in schema.fields:
        if f.name not in known:
            if not f.has_default:
                raise UnsupportedSchema(f"field {f.name} is missing and has no default")
            continue
        checks.append((f.name, ~_fits(F.col(f.name), f.type.kind, f.type.nullable, df.schema[f.name].dataType)))
    first_bad = reason_column(checks)
    return df.withColumn("field", first_bad).withColumn("conforms", F.col("field").isNull())


def cast_to_schema(df: DataFrame, schema: RecordSchema, keep: list[str] | None = None) -> DataFrame:
    """Cast conforming rows to the schema's Spark types, in schema order."""
    from enrichkit.functions.avro import spark_type

    cols = [F.col(k) for k in (keep or [])]
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(f.default)
        # rows reaching here conform, so try_cast never nulls a value; it only
        # keeps the query from failing if the optimizer evaluates it early
        cols.append(c.try_cast(spark_type(f.type.kind)).alias(f.name))
    return df.select(*cols)
