"""Windowed stream monitors whose state lives in the query's checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichkit.streaming.jobs import _write_batch, read_batches


def keyed_events(topic_stream: DataFrame, feed_stream: DataFrame) -> DataFrame:
    """Both archives as (topic, timestamp, key bytes, is_delete); text keys become their UTF-8 bytes."""
    t = topic_stream.select("topic", "timestamp", F.col("key").alias("key_bytes"), F.col("value").isNull().alias("is_delete"))
    f = feed_stream.select(
        "topic", "timestamp", F.col("key").cast("binary").alias("key_bytes"), F.col("value").isNull().alias("is_delete")
    )
    return t.unionByName(f)


def hourly_counts_query(
    topic_stream: DataFrame,
    feed_stream: DataFrame,
    root: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Tumbling one-hour windows per topic, counted per key in the state store.

    The streaming aggregation keys its state by (topic, hour, key), so exact
    distinct keys per hour follow from the state rows without collecting key
    sets.  No watermark is set because every row must count however late it
    arrives.
    Each batch's updated state rows are written to the batch's own folder.
    """
    events = keyed_events(topic_stream, feed_stream)
    agg = events.groupBy("topic", F.window("timestamp", "1 hour").alias("w"), "key_bytes").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("is_delete").cast("bigint")).alias("tombstones")
    )
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _write_batch(df, f"{root}/updates", bid))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final per-(topic, hour) counts: the latest state of every key, rolled up."""
    updates = read_batches(spark, f"{root}/updates")
    latest = updates.groupBy("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key_bytes").agg(
        F.max_by(F.struct("records", "tombstones"), "batch_id").alias("s")
    )
    return latest.groupBy("topic", "window_start", "window_end").agg(
        F.sum("s.records").cast("bigint").alias("records"),
        F.sum("s.tombstones").cast("bigint").alias("tombstones"),
        F.count("key_bytes").alias("distinct_keys"),
    )
