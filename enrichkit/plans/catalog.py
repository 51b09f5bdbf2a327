"""The title catalogue the topic describes: current state, deletes, history and de-duplicated output.

"Latest record of a key" is resolved with two partially aggregated
``max_by`` steps (per key and partition by offset, then per key by timestamp
and partition), never with a window over a whole key, so a key holding a
large share of the topic is reduced map-side before any shuffle.  Sequences
within a key use the bucketed scans of :mod:`enrichkit.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.operators import enrich as ops
from enrichkit.operators.ordered import DEFAULT_BUCKET_WIDTH, neighbour_values, offset_bucket, running_count
from enrichkit.plans.enrichment import topic_decoder
from enrichkit.session import cut_lineage
from enrichkit.sources.topic import read_topic

PAYLOAD = [*ops.RECORD_FIELDS, *ops.SOURCE_FIELDS]


def key_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a key that are deletes or accepted records, with their enriched columns.

    ``is_delete`` marks tombstones; other rejected rows are left out.
    """
    out = ops.enrich_outcomes(
        read_topic(spark, tables_dir), topic_decoder(spark, tables_dir), keep=["partition", "offset", "timestamp"]
    )
    out = out.where(F.col("key").isNotNull() & (F.col("reason").isNull() | (F.col("reason") == ops.NULL_RECORD)))
    return out.withColumn("is_delete", F.col("reason").isNotNull()).drop("reason", "decode_error", "schema_id")


def latest_per_key(candidates: DataFrame) -> DataFrame:
    """The latest candidate of each key.

    Within a partition the greatest offset wins; across partitions, the
    latest of those winners by timestamp, then by higher partition.
    """
    cols = ["partition", "offset", "timestamp", "is_delete", *PAYLOAD]
    rec = F.struct(*[F.col(c) for c in cols])
    per_partition = candidates.groupBy("key", "partition").agg(F.max_by(rec, F.col("offset")).alias("r"))
    per_key = per_partition.groupBy("key").agg(
        F.max_by(F.col("r"), F.struct(F.col("r.timestamp"), F.col("r.partition"))).alias("r")
    )
    return per_key.select("key", "r.*")


def compact_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalogue: the latest enriched record of every key that is not deleted."""
    latest = latest_per_key(key_candidates(spark, tables_dir))
    return latest.where(~F.col("is_delete")).select("key", *PAYLOAD)


def tombstoned_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest record is a delete, with where and when it was deleted."""
    latest = latest_per_key(key_candidates(spark, tables_dir))
    return latest.where(F.col("is_delete")).select(
        "key", "partition", "offset", F.col("timestamp").alias("deleted_at")
    )


def state_digest() -> Column:
    """128 bits of SHA-256 over the nine fields, each written with its length: equal for equal states only."""
    texts = [F.col(f).cast("string") for f in ops.RECORD_FIELDS]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.substring(F.sha2(F.concat(*sized), 256), 1, 32))


def title_change_history(spark: SparkSession, tables_dir: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per distinct state of each key's record, with when it began and ended.

    Events (deletes and accepted records, one per topic record) are ordered
    per key by partition and offset.  A version starts at an accepted event
    whose fields differ from the previous event's, or that follows a delete
    or nothing; it ends at the next event that starts a version or deletes.
    """
    # the scans read the events several times: decode them once, and order them by digest, without their texts
    events = key_candidates(spark, tables_dir).drop(*ops.SOURCE_FIELDS).withColumn("digest", state_digest())
    events = cut_lineage(events, "title_history_events")
    group, order = ["key"], ["partition", "offset"]
    bucket = [F.col("partition"), offset_bucket("offset", bucket_width)]
    marks = events.select(*group, *order, "timestamp", "is_delete", "digest").dropDuplicates([*group, *order])
    with_prev = neighbour_values(marks, group, order, bucket, ["is_delete", "digest"])
    starts = ~F.col("is_delete") & (
        ~F.col("prev_exists") | F.col("prev_is_delete") | (F.col("prev_digest") != F.col("digest"))
    )
    flagged = with_prev.withColumn("starts", starts).where(F.col("starts") | F.col("is_delete"))
    flagged = cut_lineage(flagged.select(*group, *order, "timestamp", "digest", "starts"), "title_history_boundaries")
    boundaries = running_count(flagged, group, order, bucket, "starts", "version")
    with_next = neighbour_values(boundaries, group, order, bucket, ["offset"], prefix="next_", following=True)
    # the digest picks the very event that was compared; copies of it hold the same texts
    event = [*group, *order, "digest"]
    versions = with_next.where(F.col("starts")).select(*event, "timestamp", "version", "next_offset")
    versions = versions.join(events.where(~F.col("is_delete")).select(*event, *ops.RECORD_FIELDS), event).dropDuplicates(event)
    return versions.select(
        "key",
        F.col("version").cast("int").alias("version"),
        *ops.RECORD_FIELDS,
        F.col("offset").alias("from_offset"),
        F.col("timestamp").alias("valid_from"),
        F.col("next_offset").alias("to_offset"),
        F.col("next_offset").isNull().alias("is_current"),
    )


def dedupe_redeliveries_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic record: copies sharing topic, partition and offset collapse."""
    return read_topic(spark, tables_dir).dropDuplicates(["topic", "partition", "offset"])


def enrich_idempotent_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched records, one per topic record however often the archive holds it."""
    unique = dedupe_redeliveries_batch(spark, tables_dir)
    return ops.enrich_records(unique, topic_decoder(spark, tables_dir))


def producer_retries(envelopes: DataFrame, max_gap_ms: int = 5000, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Flag records that resend the previous record of their key in the partition.

    A retry has a key and a value, and the record just before it with the
    same key in the same partition (by offset) has the same key and value
    bytes and a timestamp at most ``max_gap_ms`` earlier (never later).
    Adds ``is_retry``.
    """
    keyed = envelopes.where(F.col("key").isNotNull()).withColumn("ms", F.unix_millis(F.col("timestamp")))
    group = ["topic", "partition", "key"]
    scanned = neighbour_values(keyed, group, ["offset"], [offset_bucket("offset", bucket_width)], ["value", "ms"])
    is_retry = (
        F.col("value").isNotNull()
        & F.col("prev_exists")
        & (F.col("prev_value") == F.col("value"))
        & (F.col("ms") - F.col("prev_ms")).between(0, max_gap_ms)
    )
    flagged = scanned.withColumn("is_retry", F.coalesce(is_retry, F.lit(False))).drop("ms", "prev_value", "prev_ms", "prev_exists")
    unkeyed = envelopes.where(F.col("key").isNull()).withColumn("is_retry", F.lit(False))
    return flagged.unionByName(unkeyed)


def dedupe_producer_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched records once per change: redeliveries and producer retries removed."""
    unique = dedupe_redeliveries_batch(spark, tables_dir)
    kept = producer_retries(unique).where(~F.col("is_retry")).drop("is_retry")
    return ops.enrich_records(kept, topic_decoder(spark, tables_dir))
