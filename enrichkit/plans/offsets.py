"""Positions: consumer-group commits, lag behind the archive, resuming from a group, backfills."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.operators import enrich as ops
from enrichkit.operators.ordered import DEFAULT_BUCKET_WIDTH, offset_bucket
from enrichkit.plans.enrichment import topic_decoder
from enrichkit.session import scratch_path
from enrichkit.sources.topic import read_feed, read_group_offsets, read_topic

COORDS = ["topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's position per topic partition: its latest commit (ties: larger offset)."""
    return commits.groupBy("group_id", *COORDS).agg(
        F.max_by(F.col("next_offset"), F.struct("committed_at", "next_offset")).alias("committed_offset")
    )


def consumer_lag(spark: SparkSession, tables_dir: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """How far each group's committed position trails the end of each archived partition.

    ``records_behind`` counts distinct offsets at or above the commit without
    pairing a commit with every offset of its partition: whole buckets of
    offsets above the commit's bucket are counted from per-bucket totals, and
    only the commit's own bucket (at most ``bucket_width`` offsets) is joined
    row by row.
    """
    commits = latest_commits(read_group_offsets(spark, tables_dir))
    offsets = (
        read_topic(spark, tables_dir).select(*COORDS, "offset").unionByName(read_feed(spark, tables_dir).select(*COORDS, "offset")).distinct()
    ).withColumn("b", offset_bucket("offset", bucket_width))
    ends = offsets.groupBy(*COORDS).agg((F.max("offset") + 1).alias("end_offset"))
    per_bucket = offsets.groupBy(*COORDS, "b").agg(F.count(F.lit(1)).alias("n"))
    c = commits.withColumn("cb", F.floor(F.col("committed_offset") / F.lit(bucket_width)).cast("bigint"))
    above = (
        c.join(per_bucket, COORDS)
        .where(F.col("b") > F.col("cb"))
        .groupBy("group_id", *COORDS)
        .agg(F.sum("n").alias("above"))
    )
    within = (
        c.join(offsets.withColumnRenamed("b", "cb"), [*COORDS, "cb"])
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", *COORDS)
        .agg(F.count(F.lit(1)).alias("within"))
    )
    out = commits.join(ends, COORDS, "left").join(above, ["group_id", *COORDS], "left").join(within, ["group_id", *COORDS], "left")
    behind = F.coalesce(F.col("above"), F.lit(0)) + F.coalesce(F.col("within"), F.lit(0))
    return out.select(
        "group_id",
        *COORDS,
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag_offsets"),
        F.when(F.col("end_offset").isNotNull(), behind).cast("bigint").alias("records_behind"),
    )


def start_positions(spark: SparkSession, tables_dir: str, group_id: str, topic: str) -> DataFrame:
    """Where a restarted consumer of ``group_id`` starts in each partition of ``topic``.

    The group's latest commit where it has one; commits for partitions the
    topic no longer has are dropped; partitions without a commit start at
    their earliest offset.
    """
    present = read_topic(spark, tables_dir).where(F.col("topic") == topic).groupBy(*COORDS).agg(
        F.min("offset").alias("earliest")
    )
    commits = latest_commits(read_group_offsets(spark, tables_dir).where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    return present.join(commits.drop("group_id"), COORDS, "left").select(
        *COORDS, F.coalesce(F.col("committed_offset"), F.col("earliest")).alias("start_offset")
    )


def starting_offsets_json(positions: DataFrame) -> str:
    """Spark Kafka ``startingOffsets`` JSON from start positions (one row per partition)."""
    spec: dict[str, dict[str, int]] = {}
    for r in positions.collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(spec)


def resume_from_group_offsets(
    spark: SparkSession, tables_dir: str, group_id: str = "title-enricher", topic: str = "title-events"
) -> DataFrame:
    """The transform over the records at or after the group's saved position in each partition.

    The positions, one row per partition, go to every task; records stay where they are read.
    """
    positions = F.broadcast(start_positions(spark, tables_dir, group_id, topic))
    envelopes = read_topic(spark, tables_dir).join(positions, COORDS).where(F.col("offset") >= F.col("start_offset"))
    return ops.enrich_records(envelopes.drop("start_offset"), topic_decoder(spark, tables_dir))


BACKFILL = ", ".join(
    ["key string", *[f"`{f}` {'int' if f == 'release_year' else 'string'}" for f in ops.RECORD_FIELDS]]
    + ["source_timestamp string", "source_topic string", "source_partition int", "source_offset long"]
    + ["`timestamp` timestamp", "raw_key binary", "value binary", "reason string", "outcome string"]
)


def run_backfill(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Enrich the whole archive once as a batch, replacing an earlier backfill at ``output``.

    One write puts accepted records into ``output/outcome=accepted`` and all
    others, with their reason and original bytes, into ``outcome=rejected``.
    The accepted ones are returned; :func:`backfill_rejects` reads the others.
    """
    keep = ["timestamp", "value", F.col("key").alias("raw_key")]
    out = ops.enrich_outcomes(read_topic(spark, tables_dir), topic_decoder(spark, tables_dir), keep=keep)
    fits = F.col("reason").isNull()
    rows = out.select(
        *[F.when(fits, F.col(c)).alias(c) for c in ["key", *ops.RECORD_FIELDS]], *ops.SOURCE_FIELDS, "timestamp",
        *[F.when(~fits, F.col(c)).alias(c) for c in ("raw_key", "value")], "reason", F.when(fits, "accepted").otherwise("rejected").alias("outcome"),
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(output)
    return backfill(spark, output).where("outcome = 'accepted'")


def backfill(spark: SparkSession, output: str) -> DataFrame:
    """Every row that a backfill wrote, with its outcome."""
    return spark.read.schema(BACKFILL).parquet(output)


def backfill_rejects(spark: SparkSession, output: str) -> DataFrame:
    """What a backfill did not accept: original bytes and reason."""
    rows = backfill(spark, output).where("outcome = 'rejected'")
    place = [F.col(f"source_{c}").alias(c) for c in ("topic", "partition", "offset")]
    return rows.select(*place, "timestamp", F.col("raw_key").alias("key"), "value", "reason")


def isolate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's outcome, from the two outputs that one pass over the archive writes."""
    root = scratch_path(spark, "isolate_errors")
    run_backfill(spark, tables_dir, root)
    place = [F.col(f"source_{c}").alias(c) for c in ("topic", "partition", "offset")]
    return backfill(spark, root).select(*place, (F.col("outcome") == "accepted").alias("accepted"), "reason")


def enrich_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch backfill of the whole archive, written to a folder, read back."""
    return run_backfill(spark, tables_dir, scratch_path(spark, "enrich_backfill")).select(*ops.ENRICHED_COLUMNS)


# Reference SQL (DuckDB dialect).
CONSUMER_LAG_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) AS rn
  FROM group_offsets),
c AS (SELECT group_id, topic, "partition", next_offset AS committed_offset FROM ranked WHERE rn = 1),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM (
        SELECT topic, "partition", "offset" FROM title_topic UNION ALL SELECT topic, "partition", "offset" FROM title_feed)),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM o GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.end_offset, e.end_offset - c.committed_offset AS lag_offsets,
       CASE WHEN e.end_offset IS NULL THEN NULL ELSE (
         SELECT count(*) FROM o WHERE o.topic = c.topic AND o."partition" = c."partition" AND o."offset" >= c.committed_offset)
       END AS records_behind
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
"""
