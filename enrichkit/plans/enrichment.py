"""Queries over the raw and decoded topic archives: the record transform and its parts.

Each function takes a session and the folder holding the archived tables and
returns a DataFrame.  They all scan the whole archive; none shuffles, since
every operator of the transform works on one row at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.avro_schema import RecordSchema
from enrichkit.functions.avro import decode_framed, encode_framed
from enrichkit.functions.numeric import safe_int as safe_int_expr
from enrichkit.functions.text import decode_key, encode_key, first_token as first_token_expr
from enrichkit.functions.text import is_comma_only, safe_string as safe_string_expr
from enrichkit.functions.time import epoch_millis, format_timestamp
from enrichkit.operators import enrich as ops
from enrichkit.sources.registry import schema_by_id, subject_schemas
from enrichkit.sources.topic import read_feed, read_registry, read_topic


@dataclass(frozen=True)
class TopicJob:
    """Names the job works with: its input topic, output topic and their subjects."""

    input_topic: str = "title-events"
    output_topic: str = "title-enriched"
    zone: str = "UTC"

    @property
    def input_subject(self) -> str:
        return f"{self.input_topic}-value"

    @property
    def output_subject(self) -> str:
        return f"{self.output_topic}-value"


DEFAULT_JOB = TopicJob()
# Output schema of the published records: the fields as the transform computes them.
OUTPUT_SCHEMA_FIELDS = [
    ("title", ["null", "string"]),
    ("cast", ["null", "string"]),
    ("country", ["null", "string"]),
    ("date_added", ["null", "string"]),
    ("release_year", ["null", "int"]),
    ("rating", ["null", "string"]),
    ("duration", ["null", "string"]),
    ("listed_in", ["null", "string"]),
    ("description", ["null", "string"]),
    ("source_timestamp", ["null", "string"]),
    ("source_topic", ["null", "string"]),
    ("source_partition", ["null", "int"]),
    ("source_offset", ["null", "long"]),
]
# Registered id of the declared output schema (epoch-millis time, 32-bit offset).
DECLARED_OUTPUT_SCHEMA_ID = 1043
# Registered id of the output schema matching OUTPUT_SCHEMA_FIELDS.
OUTPUT_SCHEMA_ID = 1057


def topic_decoder(spark: SparkSession, tables_dir: str, job: TopicJob = DEFAULT_JOB) -> ops.TopicDecoder:
    return ops.TopicDecoder.from_registry(read_registry(spark, tables_dir), job.input_subject)


def enrich_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records of the raw topic, cleaned and stamped (the flagship transform)."""
    return ops.enrich_records(read_topic(spark, tables_dir), topic_decoder(spark, tables_dir))


def keyed_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records as a keyed stream carries them: the unchanged key and one struct of all published fields."""
    return ops.keyed_output(enrich_records(spark, tables_dir))


def enrich_records_zoned(spark: SparkSession, tables_dir: str, zone: str = "America/New_York") -> DataFrame:
    """The transform with record times as wall-clock text of a configured zone."""
    return ops.enrich_records(read_topic(spark, tables_dir), topic_decoder(spark, tables_dir), zone=zone)


def drop_null_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without tombstones, unchanged."""
    return ops.drop_null_records(read_topic(spark, tables_dir))


def attach_source_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its four source fields; bytes unchanged."""
    df = ops.attach_source_metadata(read_topic(spark, tables_dir))
    return df.select("key", "value", *ops.SOURCE_FIELDS)


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded-feed rows with their nine fields cleaned and other fields dropped."""
    feed = ops.drop_null_records(read_feed(spark, tables_dir))
    return ops.project_fields(feed, "value", keep=["topic", "partition", "offset"])


def safe_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three text fields of the decoded feed with null as ''."""
    feed = ops.drop_null_records(read_feed(spark, tables_dir))
    return feed.select(
        "topic",
        "partition",
        "offset",
        *[safe_string_expr(F.col("value")[n]).alias(n) for n in ("title", "country", "description")],
    )


def safe_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's year text next to its strict 32-bit reading."""
    feed = ops.drop_null_records(read_feed(spark, tables_dir))
    year = F.col("value")["release_year"]
    return feed.select(
        "topic",
        "partition",
        "offset",
        year.alias("release_year_text"),
        safe_int_expr(year).alias("release_year"),
    )


def first_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's cast list, its lead member and whether it is only commas."""
    feed = ops.drop_null_records(read_feed(spark, tables_dir))
    cast = F.col("value")["cast"]
    return feed.select(
        "topic",
        "partition",
        "offset",
        cast.alias("cast_text"),
        first_token_expr(cast).alias("lead_cast"),
        is_comma_only(cast).alias("comma_only"),
    )


def format_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's time as epoch milliseconds and as UTC text."""
    return read_topic(spark, tables_dir).select(
        "topic",
        "partition",
        "offset",
        epoch_millis(F.col("timestamp")).alias("epoch_ms"),
        format_timestamp(F.col("timestamp")).alias("source_timestamp"),
    )


def source_time_in_zone(spark: SparkSession, tables_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Each raw row's time as wall-clock text in a named zone."""
    return read_topic(spark, tables_dir).select(
        "topic", "partition", "offset", format_timestamp(F.col("timestamp"), zone).alias("source_timestamp")
    )


def decode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's key as UTF-8 text, invalid bytes replaced."""
    return read_topic(spark, tables_dir).select("topic", "partition", "offset", decode_key(F.col("key")).alias("key"))


def encode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows' decoded keys turned back into UTF-8 bytes for the sink."""
    df = enrich_records(spark, tables_dir)
    return df.select("source_topic", "source_partition", "source_offset", encode_key(F.col("key")).alias("key"))


def isolate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with whether it is accepted and, if not, the first reason."""
    out = ops.enrich_outcomes(read_topic(spark, tables_dir), topic_decoder(spark, tables_dir), keep=["topic", "partition", "offset"])
    return out.select("topic", "partition", "offset", F.col("reason").isNull().alias("accepted"), "reason")


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the job does not publish, with its original bytes and the reason."""
    decoded = ops.with_outcome(topic_decoder(spark, tables_dir).decode(read_topic(spark, tables_dir)))
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason"
    )


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that decode under one of the topic's own schemas, with their writer's fields; no defaults applied."""
    schemas = subject_schemas(read_registry(spark, tables_dir), DEFAULT_JOB.input_subject)
    decoded = decode_framed(read_topic(spark, tables_dir), "value", schemas)
    fields = ["title", "cast", "country", "date_added", "release_year", "rating", "duration", "listed_in", "description", "kind"]
    cols = [F.col(f) if f in decoded.columns else F.lit(None).cast("string").alias(f) for f in fields]
    return decoded.where(F.col("value").isNotNull() & F.col("decode_error").isNull()).select(
        "topic", "partition", "offset", "schema_id", *cols
    )


def resolve_schema_versions(spark: SparkSession, tables_dir: str, job: TopicJob = DEFAULT_JOB) -> DataFrame:
    """Decodable values presented in the subject's latest schema, in one scan."""
    decoder = topic_decoder(spark, tables_dir, job)
    decoded = decoder.decode(read_topic(spark, tables_dir))
    return decoded.where(F.col("value").isNotNull() & F.col("decode_error").isNull()).select(
        "topic", "partition", "offset", "schema_id", *decoder.reader.names
    )


def output_schema(spark: SparkSession, tables_dir: str, schema_id: int = OUTPUT_SCHEMA_ID) -> RecordSchema:
    return schema_by_id(read_registry(spark, tables_dir), schema_id)


def encoded_records(enriched: DataFrame, schema: RecordSchema, schema_id: int) -> DataFrame:
    """Enriched rows framed as Avro under the output schema, with their coordinates."""
    value = encode_framed({f.name: F.col(f.name) for f in schema.fields}, schema, schema_id)
    return enriched.withColumn("value", value)


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records encoded as registry-framed Avro under the output schema."""
    schema = output_schema(spark, tables_dir)
    df = encoded_records(enrich_records(spark, tables_dir), schema, OUTPUT_SCHEMA_ID)
    return df.select("source_topic", "source_partition", "source_offset", "value")


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records checked against the declared output schema (id 1043)."""
    schema = output_schema(spark, tables_dir, DECLARED_OUTPUT_SCHEMA_ID)
    df = ops.enrich_records(read_topic(spark, tables_dir), topic_decoder(spark, tables_dir), timestamp_mode="millis")
    checked = ops.conform_to_schema(df.drop("key"), schema)
    return checked.select("source_topic", "source_partition", "source_offset", "conforms", "field")


def declared_schema_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row under the declared output schema, with its reason (null if published).

    ``schema_violation`` is tested after the transform's own reasons, so it
    only marks rows that would otherwise be published.
    """
    schema = output_schema(spark, tables_dir, DECLARED_OUTPUT_SCHEMA_ID)
    out = ops.enrich_outcomes(read_topic(spark, tables_dir), topic_decoder(spark, tables_dir), timestamp_mode="millis")
    checked = ops.conform_to_schema(out, schema)
    violation = F.when(~F.col("conforms"), F.lit(ops.SCHEMA_VIOLATION))
    return checked.withColumn("reason", F.coalesce(F.col("reason"), violation))


def enrich_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records published under the declared schema; offsets that do not fit are rejected."""
    schema = output_schema(spark, tables_dir, DECLARED_OUTPUT_SCHEMA_ID)
    out = declared_schema_outcomes(spark, tables_dir)
    accepted = out.where(F.col("reason").isNull())
    return ops.cast_to_schema(accepted, schema, keep=["key"])


def enrich_decoded_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transform over the decoded feed, as one batch."""
    return ops.enrich_feed(read_feed(spark, tables_dir))


def replay_offset_range(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "title-events",
    partition: int = 3,
    start_offset: int = 3_000_000_000,
    end_offset: int = 3_000_020_000,
) -> DataFrame:
    """The transform over one partition's slice of offsets, start inclusive, end exclusive.

    The predicate reaches the Parquet scan, so row groups outside the slice
    are skipped by their statistics.
    """
    envelopes = read_topic(spark, tables_dir).where(
        (F.col("topic") == topic)
        & (F.col("partition") == partition)
        & (F.col("offset") >= start_offset)
        & (F.col("offset") < end_offset)
    )
    return ops.enrich_records(envelopes, topic_decoder(spark, tables_dir))


def replay_time_range(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2024-03-10 00:00:00",
    end: str = "2024-03-11 00:00:00",
) -> DataFrame:
    """The transform over rows whose record time is in [start, end), given in UTC.

    The bounds become timestamp literals, so the predicate reaches the Parquet
    scan whatever the session time zone.
    """
    lo, hi = utc_millis(start), utc_millis(end)
    ts = F.col("timestamp")
    envelopes = read_topic(spark, tables_dir).where((ts >= F.timestamp_millis(F.lit(lo))) & (ts < F.timestamp_millis(F.lit(hi))))
    return ops.enrich_records(envelopes, topic_decoder(spark, tables_dir))


def utc_millis(text: str) -> int:
    """Epoch milliseconds of a 'yyyy-MM-dd HH:mm:ss' text read as UTC."""
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


# Reference SQL (DuckDB dialect) for queries whose result SQL can state directly.
_UTC_TEXT = "strftime(make_timestamp(CAST(floor(epoch_us(\"timestamp\") / 1000000.0) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"

FORMAT_EPOCH_MILLIS_SQL = f"""
SELECT topic, "partition", "offset", CAST(floor(epoch_us("timestamp") / 1000.0) AS BIGINT) AS epoch_ms,
       {_UTC_TEXT} AS source_timestamp
FROM title_topic
"""

DROP_NULL_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM title_topic WHERE value IS NOT NULL
"""

ATTACH_SOURCE_METADATA_SQL = f"""
SELECT key, value, {_UTC_TEXT} AS source_timestamp, topic AS source_topic, "partition" AS source_partition,
       "offset" AS source_offset
FROM title_topic
"""

SAFE_STRING_SQL = """
SELECT topic, "partition", "offset", coalesce(value.title, '') AS title, coalesce(value.country, '') AS country,
       coalesce(value.description, '') AS description
FROM title_feed WHERE value IS NOT NULL
"""

FIRST_TOKEN_SQL = """
SELECT topic, "partition", "offset", value."cast" AS cast_text, split_part(coalesce(value."cast", ''), ',', 1) AS lead_cast,
       coalesce(regexp_full_match(value."cast", ',+'), false) AS comma_only
FROM title_feed WHERE value IS NOT NULL
"""


def _strict_int_sql(col: str) -> str:
    """DuckDB expression for the strict year rule, folding Unicode digits with the same table."""
    from enrichkit.functions.numeric import _decimal_digit_table

    src, dst = _decimal_digit_table()
    folded = f"translate({col}, '{src}', '{dst}')"
    return f"coalesce(CASE WHEN regexp_full_match({folded}, '[+-]?[0-9]+') THEN try_cast({folded} AS INTEGER) END, 0)"


SAFE_INT_SQL = f"""
SELECT topic, "partition", "offset", value.release_year AS release_year_text,
       {_strict_int_sql("value.release_year")} AS release_year
FROM title_feed WHERE value IS NOT NULL
"""

_FEED_FIELDS_SQL = f"""coalesce(value.title, '') AS title, split_part(coalesce(value."cast", ''), ',', 1) AS "cast",
       coalesce(value.country, '') AS country, coalesce(value.date_added, '') AS date_added,
       {_strict_int_sql("value.release_year")} AS release_year, coalesce(value.rating, '') AS rating,
       coalesce(value.duration, '') AS duration, coalesce(value.listed_in, '') AS listed_in,
       coalesce(value.description, '') AS description"""

PROJECT_FIELDS_SQL = f"""
SELECT topic, "partition", "offset", {_FEED_FIELDS_SQL}
FROM title_feed WHERE value IS NOT NULL
"""

ENRICH_DECODED_FEED_SQL = f"""
SELECT key, {_FEED_FIELDS_SQL}, {_UTC_TEXT} AS source_timestamp, topic AS source_topic,
       "partition" AS source_partition, "offset" AS source_offset
FROM title_feed WHERE value IS NOT NULL AND NOT coalesce(regexp_full_match(value."cast", ',+'), false)
"""
