"""A publishing job that works as a consumer group: it starts at saved positions and saves new ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichkit.avro_schema import parse_record_schema, record_schema_json
from enrichkit.functions.avro import encode_framed
from enrichkit.functions.text import encode_key
from enrichkit.operators import enrich as ops
from enrichkit.sources.topic import FEED_VALUE_SCHEMA
from enrichkit.streaming.commits import batch_name
from enrichkit.streaming.jobs import PUBLISHED, REJECTED, StreamOutputs, progress_of, run_to_completion
from enrichkit.streaming.registration import SchemaLog

POSITIONS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"
RECORDS = (
    "key binary, value binary, topic string, source_topic string, partition int, offset long, timestamp timestamp, "
    f"record {FEED_VALUE_SCHEMA.simpleString()}, reason string, outcome string"
)


@dataclass(frozen=True)
class GroupJob:
    """Publishes a decoded feed under ``output_topic`` as consumer group ``group_id``.

    Records, rejects and the group's new positions appear together, batch by
    batch. The positions that this job saved win over those in the table of
    commits it was given.
    """

    group_id: str
    topic: str
    output_topic: str
    record_name: str
    fields: tuple[tuple[str, object], ...]

    def positions(self, spark: SparkSession, commits: DataFrame, outputs: StreamOutputs) -> dict[int, int]:
        """The next offset to read in each partition that has a saved position."""
        mine = (F.col("group_id") == self.group_id) & (F.col("topic") == self.topic)
        latest = Window.partitionBy("partition").orderBy(F.desc("committed_at"), F.desc("next_offset"))
        given = commits.where(mine).withColumn("rank", F.row_number().over(latest)).where("rank = 1")
        saved = outputs.store(spark).read("positions", POSITIONS).where(mine).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
        return {r.partition: r.next_offset for part in (given, saved) for r in part.select("partition", "next_offset").collect()}

    def unread(self, positions: dict[int, int]) -> Column:
        """Rows at or after their partition's position, as literals that reach the scan."""
        wanted = F.col("topic") == self.topic
        for partition, start in sorted(positions.items()):
            wanted &= (F.col("partition") != partition) | (F.col("offset") >= start)
        return wanted

    def records(self, feed: DataFrame, schema_id: int) -> DataFrame:
        """Every feed row as a row of ``RECORDS``: encoded if it is published, with its original fields if not."""
        schema = parse_record_schema(record_schema_json(self.record_name, list(self.fields)))
        out = ops.enrich_feed_outcomes(feed, keep=["topic", "partition", "offset", "timestamp", "value"])
        fits = F.col("reason").isNull()
        encoded = encode_framed({f.name: F.col(f.name) for f in schema.fields}, schema, schema_id)
        return out.select(
            encode_key(F.col("key")).alias("key"), F.when(fits, encoded).alias("value"), F.when(fits, self.output_topic).otherwise(F.col("topic")).alias("topic"),
            F.col("topic").alias("source_topic"), "partition", "offset", "timestamp", F.when(~fits, F.col("value")).alias("record"), "reason",
            F.when(fits, PUBLISHED).otherwise(REJECTED).alias("outcome"),
        )

    def run(self, feed: DataFrame, commits: DataFrame, registry: SchemaLog, outputs: StreamOutputs) -> None:
        """Publish everything the group hasn't read yet; again without new input, nothing is published."""
        spark = feed.sparkSession
        _, schema_id, _ = registry.register(f"{self.output_topic}-value", self.record_name, list(self.fields))
        unread = self.unread(self.positions(spark, commits, outputs))

        def publish(batch: DataFrame, batch_id: int) -> None:
            store, name = outputs.store(spark), batch_name(batch, batch_id)
            if name in store.committed():
                return
            with store.attempt(name) as out:
                out.write("records", self.records(batch, schema_id), ("outcome",))
                reached = progress_of(out.read("records", RECORDS).withColumn("topic", F.col("source_topic")))
                out.write("positions", reached.select(F.lit(self.group_id).alias("group_id"), "*", F.current_timestamp().alias("committed_at")))

        writer = feed.where(unread).writeStream.foreachBatch(publish).option("checkpointLocation", outputs.checkpoint)
        run_to_completion(writer.trigger(availableNow=True).start())

    def published(self, spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
        return outputs.store(spark).read("records", RECORDS).where(F.col("outcome") == PUBLISHED).select("key", "value", "topic")
