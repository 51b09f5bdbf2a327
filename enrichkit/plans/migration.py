"""Rewriting a topic archive under the latest version of its schema, so that older ones can be retired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from enrichkit.functions.avro import encode_framed
from enrichkit.operators.enrich import TopicDecoder
from enrichkit.plans.enrichment import DEFAULT_JOB
from enrichkit.session import scratch_path
from enrichkit.sources.registry import load_registry
from enrichkit.sources.topic import ENVELOPE_SCHEMA, read_registry, read_topic

MIGRATED, SET_ASIDE = "migrated", "undecodable"


def migrate_archive(topic: DataFrame, registry: DataFrame, subject: str, output: str) -> None:
    """Write ``topic`` to ``output`` with every value under the subject's latest schema.

    Deletes and values already written under it keep their bytes; others are
    encoded anew from the fields they hold, none of them cleaned. One pass
    writes the archive to ``outcome=migrated`` and values that don't decode,
    as they are, to ``outcome=undecodable``.
    """
    decoder = TopicDecoder.from_registry(registry, subject)
    target = max(load_registry(registry, [subject]), key=lambda s: s.version).schema_id
    decoded = decoder.decode(topic)
    encoded = encode_framed({f.name: F.col(f.name) for f in decoder.reader.fields}, decoder.reader, target)
    older = F.col("value").isNotNull() & F.col("decode_error").isNull() & (F.col("schema_id") != target)
    rows = decoded.select(
        F.when(older, encoded).otherwise(F.col("value")).alias("value"), *[c for c in ENVELOPE_SCHEMA.names if c != "value"],
        F.when(F.col("decode_error").isNull(), MIGRATED).otherwise(SET_ASIDE).alias("outcome"),
    )
    rows.write.partitionBy("outcome").parquet(output)


def migrate_topic_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's archive with all values under the latest schema; values that don't decode are set aside."""
    output = scratch_path(spark, "migrate_topic_schema")
    migrate_archive(read_topic(spark, tables_dir), read_registry(spark, tables_dir), DEFAULT_JOB.input_subject, output)
    return spark.read.schema(StructType([*ENVELOPE_SCHEMA.fields, StructField("outcome", StringType())])).parquet(output).where(F.col("outcome") == MIGRATED).drop("outcome")
