"""A keyed title table kept current from the stream.

Each micro-batch is merged as a change set: per (key, partition) the batch's
latest candidate (an accepted record or a delete), written to the batch's own
folder, so replaying a batch after a restart rewrites the same change set.
Reading the table resolves all change sets with the compaction rule (latest
offset within a partition, then latest timestamp and partition), and
:func:`compact_changes` folds them into one snapshot to keep reads short.
Both steps are partially aggregated, so a hot key never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichkit.operators import enrich as ops
from enrichkit.streaming.jobs import _write_batch, read_batches

PAYLOAD = [*ops.RECORD_FIELDS, *ops.SOURCE_FIELDS]
_CANDIDATE = ["partition", "offset", "timestamp", "is_delete", *PAYLOAD]


def batch_changes(batch: DataFrame, decoder: ops.TopicDecoder) -> DataFrame:
    """Per (key, partition), the batch's latest accepted record or delete; other rows change nothing."""
    out = ops.enrich_outcomes(batch, decoder, keep=["partition", "offset", "timestamp"])
    cand = out.where(F.col("key").isNotNull() & (F.col("reason").isNull() | (F.col("reason") == ops.NULL_RECORD)))
    cand = cand.withColumn("is_delete", F.col("reason").isNotNull())
    rec = F.struct(*[F.col(c) for c in _CANDIDATE])
    return cand.groupBy("key", "partition").agg(F.max_by(rec, F.col("offset")).alias("r")).select("key", "r.*")


def resolve(changes: DataFrame) -> DataFrame:
    """Current rows from change sets: per key, its latest candidate unless that is a delete."""
    rec = F.struct(*[F.col(c) for c in _CANDIDATE])
    per_part = changes.groupBy("key", "partition").agg(F.max_by(rec, F.col("offset")).alias("r"))
    per_key = per_part.groupBy("key").agg(F.max_by(F.col("r"), F.struct(F.col("r.timestamp"), F.col("r.partition"))).alias("r"))
    return per_key.where(~F.col("r.is_delete")).select("key", *[F.col(f"r.{c}").alias(c) for c in PAYLOAD])


def upsert_stream(envelopes: DataFrame, decoder: ops.TopicDecoder, root: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of a topic stream into the keyed table under ``root``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch_changes(batch, decoder), f"{root}/changes", batch_id)

    writer = envelopes.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    """The table as it stands: every change set resolved."""
    return resolve(read_batches(spark, f"{root}/changes").drop("batch_id"))


def compact_changes(spark: SparkSession, root: str, snapshot_id: int) -> None:
    """Fold all change sets into one snapshot change set (readers see the same table)."""
    changes = read_batches(spark, f"{root}/changes").drop("batch_id")
    rec = F.struct(*[F.col(c) for c in _CANDIDATE])
    folded = changes.groupBy("key", "partition").agg(F.max_by(rec, F.col("offset")).alias("r")).select("key", "r.*")
    _write_batch(folded, f"{root}/snapshots", snapshot_id)
