"""Streaming queries over the archived topics, each run to completion and read back.

Every function starts a Structured Streaming query over an archive with a
declared schema and ``availableNow``, waits for it, and returns what the sink
holds, so the result is the final state of the stream.  Outputs and
checkpoints go to a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from enrichkit.operators import enrich as ops
from enrichkit.plans.enrichment import DECLARED_OUTPUT_SCHEMA_ID, DEFAULT_JOB, OUTPUT_SCHEMA_FIELDS, OUTPUT_SCHEMA_ID, output_schema, topic_decoder
from enrichkit.session import scratch_path
from enrichkit.sources.topic import ENVELOPE_SCHEMA, FEED_SCHEMA, read_archive, read_group_offsets, read_registry, table_path
from enrichkit.streaming import jobs, redeliveries
from enrichkit.streaming.groups import GroupJob
from enrichkit.streaming.monitors import hourly_counts_query, read_hourly_counts
from enrichkit.streaming.redeliveries import keep_first_deliveries
from enrichkit.streaming.registration import SchemaLog
from enrichkit.streaming.tables import upsert_stream, read_upserted


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, table_path(tables_dir, "title_topic"), ENVELOPE_SCHEMA, streaming=True)


def feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, table_path(tables_dir, "title_feed"), FEED_SCHEMA, streaming=True)


def enrich_job(spark: SparkSession, tables_dir: str, schema_id: int = OUTPUT_SCHEMA_ID, **settings) -> jobs.EnrichStream:
    """The enrichment job publishing under a registered output schema; it reads the registry anew for each batch."""
    return jobs.EnrichStream(
        decoder=lambda: topic_decoder(spark, tables_dir),
        output_schema=output_schema(spark, tables_dir, schema_id),
        output_schema_id=schema_id,
        output_topic=DEFAULT_JOB.output_topic,
        **settings,
    )


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope of the topic, read as a stream from the earliest record."""
    root = scratch_path(spark, "topic_source")
    jobs.run_to_completion(jobs.stream_to_files(topic_stream(spark, tables_dir), f"{root}/out", f"{root}/_checkpoint"))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{root}/out")


def archive_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic landed unchanged into a folder partitioned by UTC day."""
    root = scratch_path(spark, "archive_raw_topic")
    day = F.date_from_unix_date(F.floor(F.unix_millis(F.col("timestamp")) / F.lit(86_400_000)).cast("int"))
    stream = topic_stream(spark, tables_dir).withColumn("day", day)
    jobs.run_to_completion(jobs.stream_to_files(stream, f"{root}/archive", f"{root}/_checkpoint", ["day"]))
    archived = StructType([*ENVELOPE_SCHEMA.fields, StructField("day", DateType(), True)])
    return spark.read.schema(archived).parquet(f"{root}/archive")


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic record, collapsing archive redeliveries, also those that arrive in later batches."""
    outputs = jobs.StreamOutputs(scratch_path(spark, "dedupe_redeliveries"))
    jobs.run_to_completion(keep_first_deliveries(topic_stream(spark, tables_dir), outputs))
    return outputs.store(spark).read("records", redeliveries.RECORDS).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


def run_enrich_stream(spark: SparkSession, tables_dir: str, schema_id: int = OUTPUT_SCHEMA_ID, **settings) -> tuple[jobs.EnrichStream, jobs.StreamOutputs]:
    job = enrich_job(spark, tables_dir, schema_id, **settings)
    outputs = jobs.StreamOutputs(scratch_path(spark, "enrich_stream"))
    job.run(topic_stream(spark, tables_dir), outputs)
    return job, outputs


def enrich_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job as a stream; returns the published records decoded back."""
    job, outputs = run_enrich_stream(spark, tables_dir)
    return job.read_published(spark, outputs).select(*ops.ENRICHED_COLUMNS)


def enrich_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job under the declared output schema (epoch-millis time, 32-bit offset).

    Every record is checked against that schema before it is published; a
    record that does not fit (an offset above the int range) is set aside
    with reason ``schema_violation`` in the job's reject table, never wrapped.
    """
    job, outputs = run_enrich_stream(spark, tables_dir, DECLARED_OUTPUT_SCHEMA_ID, timestamp_mode="millis")
    return job.read_published(spark, outputs).select(*ops.ENRICHED_COLUMNS)


def topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the job appends to the output topic, each key's in offset order: key bytes, framed value, topic."""
    _, outputs = run_enrich_stream(spark, tables_dir, in_order=True)
    return jobs.published_records(spark, outputs, in_order=True)


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next offset per topic partition after the whole stream; nothing is decoded for it."""
    outputs = jobs.StreamOutputs(scratch_path(spark, "committed_offsets"))
    jobs.run_to_completion(jobs.track_positions(topic_stream(spark, tables_dir), outputs))
    return jobs.committed_position(spark, outputs)


def stream_batch_latency(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per micro-batch of the enrichment job: rows in, published, rejected and record-time lag."""
    outputs = jobs.StreamOutputs(scratch_path(spark, "stream_batch_latency"))
    source = read_archive(spark, table_path(tables_dir, "title_topic"), ENVELOPE_SCHEMA, True, files_per_batch)
    enrich_job(spark, tables_dir).run(source, outputs)
    return outputs.store(spark).read("batches", jobs.BATCHES).drop("batch")


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter table the job writes next to its output: rejected rows, bytes and reason."""
    _, outputs = run_enrich_stream(spark, tables_dir)
    return jobs.rejected_records(spark, outputs)


def enrich_idempotent_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched records merged per batch on topic coordinates, so each record appears once."""
    root = scratch_path(spark, "enrich_idempotent_sink")
    return merge_enriched(topic_stream(spark, tables_dir), topic_decoder(spark, tables_dir), f"{root}/table", f"{root}/_checkpoint")


def merge_enriched(envelopes: DataFrame, decoder: ops.TopicDecoder, table: str, checkpoint: str) -> DataFrame:
    """Merge a stream's enriched records into ``table``; running again on the same input adds nothing."""
    spark = envelopes.sparkSession
    coords = ["source_topic", "source_partition", "source_offset"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        enriched = ops.enrich_records(batch, decoder)
        jobs.merge_unique_by_coordinates(enriched, table, jobs.query_id(batch), batch_id, coords, spark)

    query = (
        envelopes.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    jobs.run_to_completion(query)
    return jobs.read_merged(spark, table).select(*ops.ENRICHED_COLUMNS)


def enrich_decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transform over the decoded feed as a stream; comma-only casts set aside."""
    root = scratch_path(spark, "enrich_decoded_feed")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = ops.enrich_feed_outcomes(batch, keep=["partition", "offset", "value"]).persist()
        try:
            jobs._write_batch(out.where(F.col("reason").isNull()).select(*ops.ENRICHED_COLUMNS), f"{root}/records", batch_id)
            jobs._write_batch(out.where(F.col("reason").isNotNull()), f"{root}/rejects", batch_id)
        finally:
            out.unpersist()

    query = (
        feed_stream(spark, tables_dir)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    jobs.run_to_completion(query)
    return jobs.read_batches(spark, f"{root}/records").select(*ops.ENRICHED_COLUMNS)


def feed_group_job(output_topic: str = "title-feed-enriched") -> GroupJob:
    return GroupJob("title-enricher", "title-events-json", output_topic, "Movie", tuple(OUTPUT_SCHEMA_FIELDS))


def publish_feed_as_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the deployed job publishes from the decoded feed, starting where its consumer group stopped.

    The output schema is registered under the new topic's subject on first
    use, and the group's new positions are saved with each batch.
    """
    root = scratch_path(spark, "publish_feed_as_group")
    job, outputs = feed_group_job(), jobs.StreamOutputs(f"{root}/job")
    registry = SchemaLog(read_registry(spark, tables_dir), f"{root}/schemas")
    job.run(feed_stream(spark, tables_dir), read_group_offsets(spark, tables_dir), registry, outputs)
    return job.published(spark, outputs)


def hourly_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, deletes and distinct keys per topic and UTC hour over both archives, as a stream."""
    root = scratch_path(spark, "hourly_record_counts")
    jobs.run_to_completion(hourly_counts_query(topic_stream(spark, tables_dir), feed_stream(spark, tables_dir), root))
    return read_hourly_counts(spark, root)


def upsert_title_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed title table after merging every micro-batch of the stream."""
    root = scratch_path(spark, "upsert_title_table")
    decoder = topic_decoder(spark, tables_dir)
    jobs.run_to_completion(upsert_stream(topic_stream(spark, tables_dir), decoder, root))
    return read_upserted(spark, root)


# Reference SQL (DuckDB dialect): the final state each stream reaches.
TOPIC_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType FROM title_topic
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM title_topic
"""

COMMITTED_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset FROM title_topic GROUP BY topic, "partition"
"""

HOURLY_RECORD_COUNTS_SQL = """
WITH e AS (
  SELECT topic, "timestamp", key AS k, value IS NULL AS del FROM title_topic
  UNION ALL
  SELECT topic, "timestamp", encode(key) AS k, value IS NULL AS del FROM title_feed),
w AS (SELECT *, make_timestamp(CAST(floor(epoch_us("timestamp") / 3600000000.0) AS BIGINT) * 3600000000) AS window_start FROM e)
SELECT topic, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS records,
       count(*) FILTER (WHERE del) AS tombstones, count(DISTINCT k) AS distinct_keys
FROM w GROUP BY topic, window_start
"""
