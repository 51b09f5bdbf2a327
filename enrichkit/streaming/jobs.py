"""Structured Streaming jobs: the enrichment stream and the jobs around it.

Every job reads an archived (or live) topic as a stream, keeps its source
progress in a checkpoint folder and writes each micro-batch so that a replay
of the same batch after a failure changes nothing:

* append-only outputs use Spark's file sink, whose commit log makes each
  batch's files visible exactly once;
* the enrichment job writes several tables per batch and commits them together
  (:mod:`enrichkit.streaming.commits`); a replayed batch that is complete is skipped;
* keyed tables are merged per batch against the files they already hold,
  which makes the merge idempotent.

Streams over an archive run with ``availableNow``: all input present at start
is processed in bounded micro-batches and the query stops, so the same code
serves a live topic (a processing-time trigger) and a one-off replay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichkit.avro_schema import RecordSchema
from enrichkit.functions.avro import ERROR_UNKNOWN_SCHEMA, decode_framed, encode_framed, header_schema_id
from enrichkit.functions.text import encode_key
from enrichkit.operators import enrich as ops
from enrichkit.sources.topic import ENVELOPE_SCHEMA, MAX_FILE_AGE
from enrichkit.streaming.commits import BatchStore, batch_name


@dataclass(frozen=True)
class StreamOutputs:
    """Where a job keeps its tables, and its checkpoint beside them."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def store(self, spark: SparkSession) -> BatchStore:
        return BatchStore(spark, self.root)


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to stop, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch folders written under ``path`` (the batch id becomes a column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(f"{path}/batch_id=*")


def progress_of(envelopes: DataFrame) -> DataFrame:
    """Next offset to read per topic partition: the greatest offset seen plus one.

    Every row counts, whatever its outcome, so dropped and rejected records
    advance the position too.
    """
    return envelopes.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def committed_position(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """The job's position per topic partition, from the progress of its complete batches."""
    progress = outputs.store(spark).read("progress", PROGRESS)
    return progress.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


PUBLISHED, HELD, REJECTED = "published", "held", "rejected"

#: A job's records: those published, as the output topic holds them, and all others with their original bytes.
RECORDS = (
    "key binary, value binary, topic string, source_topic string, partition int, offset long, timestamp timestamp, "
    "schema_id long, reason string, outcome string"
)
PROGRESS = "topic string, partition int, next_offset long"
BATCHES = (
    "batch_id long, input_rows long, published long, rejected long, processed_at timestamp, lag_p50_ms long, lag_max_ms long"
)


@dataclass(frozen=True)
class EnrichStream:
    """The enrichment job: decode, clean, stamp, re-encode and publish.

    ``decoder`` is called for every micro-batch, so a schema registered while
    the job runs serves from the next batch on. Records whose schema isn't
    registered yet are held with their bytes and published once it is.

    ``output_schema`` / ``output_schema_id`` frame the published values;
    ``output_topic`` names them.  ``timestamp_mode="millis"`` with a declared
    schema rejects rows that do not fit it as ``schema_violation``.

    Each micro-batch is decoded once and written in one pass, published and
    other records side by side. ``in_order`` deals them out by topic partition
    and offset and sorts each part, so that the files of a batch, taken by
    name, hold every key's records in offset order, however the input was cut.
    """

    decoder: Callable[[], ops.TopicDecoder]
    output_schema: RecordSchema
    output_schema_id: int
    output_topic: str = "title-enriched"
    zone: str = "UTC"
    timestamp_mode: str = "text"
    in_order: bool = False

    def records(self, envelopes: DataFrame, decoder: ops.TopicDecoder) -> DataFrame:
        """Every envelope as a row of ``RECORDS``."""
        keep = ["topic", "partition", "offset", "timestamp", "value", F.col("key").alias("raw_key")]
        out = ops.enrich_outcomes(envelopes, decoder, self.zone, self.timestamp_mode, keep=keep)
        reason = F.col("reason")
        if self.timestamp_mode == "millis":
            out = ops.conform_to_schema(out, self.output_schema)
            reason = F.coalesce(reason, F.when(~F.col("conforms"), F.lit(ops.SCHEMA_VIOLATION)))
        out = out.withColumn("reason", reason)
        fits = F.col("reason").isNull()
        encoded = encode_framed({f.name: F.when(fits, F.col(f.name)) for f in self.output_schema.fields}, self.output_schema, self.output_schema_id)
        waits = F.col("decode_error") == ERROR_UNKNOWN_SCHEMA
        return out.select(
            F.when(fits, encode_key(F.col("key"))).otherwise(F.col("raw_key")).alias("key"),
            F.when(fits, encoded).otherwise(F.col("value")).alias("value"),
            F.when(fits, F.lit(self.output_topic)).otherwise(F.col("topic")).alias("topic"),
            F.col("topic").alias("source_topic"), "partition", "offset", "timestamp",
            F.when(waits, header_schema_id(F.col("value"))).alias("schema_id"), "reason",
            F.when(fits, PUBLISHED).when(waits, HELD).otherwise(REJECTED).alias("outcome"),
        )

    def release(self, store: BatchStore, decoder: ops.TopicDecoder) -> None:
        """Publish the records held for schemas that ``decoder`` knows by now, each schema's once."""
        complete = store.committed()
        for schema_id in sorted(decoder.schemas):
            if released(schema_id) in complete:
                continue
            with store.attempt(released(schema_id)) as out:
                if complete:
                    held = store.read("records", RECORDS).where((F.col("outcome") == HELD) & (F.col("schema_id") == schema_id))
                    out.write("records", self.records(held, decoder), ("outcome",))

    def process_batch(self, batch: DataFrame, batch_id: int, outputs: StreamOutputs) -> None:
        """Write one micro-batch of envelopes: its records, the positions reached and a summary."""
        store, name = outputs.store(batch.sparkSession), batch_name(batch, batch_id)
        if name in store.committed():  # complete already; the stream stopped before noting it
            return
        decoder = self.decoder()
        self.release(store, decoder)
        if self.in_order:
            batch = batch.repartitionByRange("partition", "offset")
        rows = self.records(batch, decoder)
        if self.in_order:
            rows = rows.sortWithinPartitions("outcome", "partition", "offset")
        with store.attempt(name) as out:
            out.write("records", rows, ("outcome",))
            written = out.read("records", RECORDS)
            out.write("progress", progress_of(written.withColumn("topic", F.col("source_topic"))))
            out.write("batches", batch_summary(written, batch_id))

    def start(self, envelopes: DataFrame, outputs: StreamOutputs, available_now: bool = True) -> StreamingQuery:
        """Start the job on a stream of envelopes."""
        writer = envelopes.writeStream.foreachBatch(lambda batch, batch_id: self.process_batch(batch, batch_id, outputs))
        writer = writer.option("checkpointLocation", outputs.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run(self, envelopes: DataFrame, outputs: StreamOutputs) -> None:
        """Process all input present, then what was held for schemas registered in the meantime."""
        run_to_completion(self.start(envelopes, outputs))
        self.release(outputs.store(envelopes.sparkSession), self.decoder())

    def read_published(self, spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
        """Published records decoded back with the output schema, as enriched columns."""
        decoded = decode_framed(published_records(spark, outputs), "value", {self.output_schema_id: self.output_schema}, id_col="_sid")
        return decoded.select(
            F.col("key").cast("string").alias("key"), *[F.col(f.name) for f in self.output_schema.fields]
        )


def released(schema_id: int) -> str:
    """Name of the batch that publishes what was held for a schema."""
    return f"schema-{schema_id}"


def published_records(spark: SparkSession, outputs: StreamOutputs, in_order: bool = False) -> DataFrame:
    """What a job published, as key, value and topic; ``in_order`` sorts it as it was written."""
    rows = outputs.store(spark).read("records", RECORDS, places=in_order).where(F.col("outcome") == PUBLISHED)
    return (rows.orderBy("batch", "file", "row") if in_order else rows).select("key", "value", "topic")


def rejected_records(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """What a job did not publish, with the original bytes and the reason; records still held count too."""
    store = outputs.store(spark)
    known = [int(name.removeprefix("schema-")) for name in store.committed() if name.startswith("schema-")]
    rows = store.read("records", RECORDS).where(F.col("outcome") != PUBLISHED)
    rows = rows.where((F.col("outcome") == REJECTED) | ~F.col("schema_id").isin(known))
    return rows.select("topic", "partition", "offset", "timestamp", "key", "value", "reason")


def batch_summary(records: DataFrame, batch_id: int) -> DataFrame:
    """One row per micro-batch: rows in, published, rejected, when, and how far records lagged."""
    now = F.current_timestamp()
    lag = F.unix_millis(now) - F.unix_millis(F.col("timestamp"))
    return records.agg(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("reason").isNull()).alias("published"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        now.alias("processed_at"),
        F.percentile_approx(lag, 0.5, 10_000).alias("lag_p50_ms"),
        F.max(lag).alias("lag_max_ms"),
    )


def track_positions(envelopes: DataFrame, outputs: StreamOutputs) -> StreamingQuery:
    """Keep only the next offset of every topic partition, a few rows per micro-batch."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        with outputs.store(batch.sparkSession).attempt(batch_name(batch, batch_id)) as out:
            out.write("progress", progress_of(batch))

    writer = envelopes.select("topic", "partition", "offset").writeStream.foreachBatch(keep)
    return writer.option("checkpointLocation", outputs.checkpoint).trigger(availableNow=True).start()


def stream_to_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.outputMode("append").trigger(availableNow=True).start()


def merge_unique_by_coordinates(
    batch: DataFrame, table_path: str, run_id: str, batch_id: int, coords: list[str], spark: SparkSession
) -> None:
    """Merge a batch into a table keyed by topic coordinates: rows already present are skipped.

    The batch is collapsed on ``coords`` and anti-joined with the table's
    rows; only new rows are written, into the batch's own folder (replaced if
    the batch is replayed).  Folders are named by ``run_id`` too, which must
    stay the same for as long as a checkpoint is used: a later run over the
    same input starts counting batches anew and must not replace earlier rows.
    """
    fresh = batch.dropDuplicates(coords)
    try:
        existing = read_merged(spark, table_path)
        touched = fresh.select(coords[0], coords[1]).distinct()
        existing = existing.where((F.col("run_id") != run_id) | (F.col("batch_id") != batch_id)).join(touched, [coords[0], coords[1]], "left_semi")
        fresh = fresh.join(existing.select(*coords), coords, "left_anti")
    except Exception as e:  # the table does not exist yet
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
    _write_batch(fresh, f"{table_path}/run_id={run_id}", batch_id)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows that all runs have merged into a table."""
    return spark.read.option("basePath", table_path).parquet(f"{table_path}/run_id=*/batch_id=*")


def query_id(batch: DataFrame) -> str:
    """Within ``foreachBatch``, the id that the query's checkpoint keeps across restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An archived topic folder as a stream with the declared envelope schema."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
