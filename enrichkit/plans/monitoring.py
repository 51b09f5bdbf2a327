"""Health reports over the archived topics: volume, keys, offsets, lateness and errors.

Each function takes a session and the folder of archived tables and returns a
DataFrame.  Aggregations are hash aggregations with map-side partial
aggregation, so a hot key or partition is reduced before it is shuffled;
ordered scans (gaps, lateness) use the bucketed windows of
:mod:`enrichkit.operators.ordered`, so no single partition or key is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichkit.functions.avro import ERROR_BAD_BODY, ERROR_UNKNOWN_SCHEMA, decode_framed, header_ok, header_schema_id
from enrichkit.functions.numeric import int_parse_failed
from enrichkit.functions.text import decode_key, is_comma_only
from enrichkit.operators import enrich as ops
from enrichkit.operators.ordered import DEFAULT_BUCKET_WIDTH, neighbour_values, offset_bucket, running_max_before
from enrichkit.plans.enrichment import DEFAULT_JOB, topic_decoder
from enrichkit.session import scratch_path
from enrichkit.sources.registry import load_registry, subject_schemas
from enrichkit.sources.topic import read_feed, read_registry, read_topic
from enrichkit.streaming.jobs import run_to_completion, stream_to_files
from enrichkit.streaming.metrics import ObservedCounts, stored_counts


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(86_400_000)).cast("int"))


def value_length(value: Column) -> Column:
    return F.octet_length(value)


PARTITION_PROFILE_SQL = """
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       count(*) FILTER (WHERE value IS NULL) AS tombstones, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(DISTINCT key) AS distinct_keys, coalesce(sum(octet_length(value)), 0) AS value_bytes,
       max(octet_length(value)) AS max_value_bytes, min("offset") AS min_offset, max("offset") AS max_offset,
       timezone('UTC', min("timestamp")) AS min_timestamp, timezone('UTC', max("timestamp")) AS max_timestamp
FROM title_topic GROUP BY topic, "partition"
"""


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: volume, tombstones, null keys, distinct keys, bytes, offset and time range."""
    t = read_topic(spark, tables_dir)
    return t.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("offset").alias("distinct_offsets"),
        F.sum(F.col("value").isNull().cast("bigint")).alias("tombstones"),
        F.sum(F.col("key").isNull().cast("bigint")).alias("null_keys"),
        F.countDistinct("key").alias("distinct_keys"),
        F.coalesce(F.sum(value_length(F.col("value"))), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.max(value_length(F.col("value"))).cast("bigint").alias("max_value_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def key_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decoded key: records, distinct offsets, deletes, partitions, first and last seen."""
    t = read_topic(spark, tables_dir).where(F.col("key").isNotNull()).withColumn("key", decode_key(F.col("key")))
    return t.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("partition", "offset").alias("distinct_offsets"),
        F.sum(F.col("value").isNull().cast("bigint")).alias("tombstones"),
        F.countDistinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def key_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most records and their share of all rows.

    The per-key count is a partially aggregated hash aggregation; the top
    ``k`` are taken without a global sort, and the total row count is a
    scalar subquery rather than a join.
    """
    t = read_topic(spark, tables_dir)
    total = t.select(F.count(F.lit(1))).scalar()
    counts = t.where(F.col("key").isNotNull()).groupBy(decode_key(F.col("key")).alias("key")).count()
    top = counts.orderBy(F.col("count").desc(), F.col("key").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "key",
        F.col("count").alias("records"),
        (F.col("count") / total).alias("share"),
    )


REDELIVERED_OFFSETS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM (SELECT topic, "partition", "offset" FROM title_topic UNION ALL SELECT topic, "partition", "offset" FROM title_feed)
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""


def redelivered_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records the archives hold more than once, with the number of copies."""
    coords = ["topic", "partition", "offset"]
    both = read_topic(spark, tables_dir).select(*coords).unionByName(read_feed(spark, tables_dir).select(*coords))
    return both.groupBy(*coords).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def offset_gaps(spark: SparkSession, tables_dir: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Maximal runs of offsets missing between each partition's least and greatest offset."""
    offsets = read_topic(spark, tables_dir).select("topic", "partition", "offset").distinct()
    with_prev = neighbour_values(
        offsets, ["topic", "partition"], ["offset"], [offset_bucket("offset", bucket_width)], ["offset"]
    )
    gaps = with_prev.where(F.col("prev_exists") & (F.col("offset") - F.col("prev_offset") > 1))
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def late_records(
    spark: SparkSession, tables_dir: str, threshold_ms: int = 3_600_000, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Records stamped more than ``threshold_ms`` before the latest earlier record of their partition."""
    records = read_topic(spark, tables_dir).select("topic", "partition", "offset", "timestamp").dropDuplicates(
        ["topic", "partition", "offset"]
    )
    scanned = running_max_before(
        records, ["topic", "partition"], ["offset"], [offset_bucket("offset", bucket_width)], "timestamp", "prior_max"
    )
    lateness = F.unix_millis(F.col("prior_max")) - F.unix_millis(F.col("timestamp"))
    return scanned.where(lateness > threshold_ms).select(
        "topic", "partition", "offset", "timestamp", "prior_max", lateness.alias("lateness_ms")
    )


def approx_distinct_keys_per_day(spark: SparkSession, tables_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct keys per UTC day and exact row counts.

    Uses a DataSketches HLL sketch per day: fixed-size, mergeable state
    (2^lg_config_k registers) that counts exactly while a day has few keys
    and keeps the relative standard error near 1.04 / 2^(lg_config_k / 2)
    (0.4 % at 16) beyond that.
    """
    t = read_topic(spark, tables_dir).where(F.col("key").isNotNull())
    return t.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)).cast("double").alias("distinct_keys"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_payload_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of value size per partition (rank error about 1/accuracy)."""
    t = read_topic(spark, tables_dir).where(F.col("value").isNotNull())
    size = value_length(F.col("value")).cast("bigint")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "topic",
        "partition",
        "records",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def _registry_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered ids with their subject and version."""
    reg = read_registry(spark, tables_dir)
    return reg.dropDuplicates(["schema_id"]).select(F.col("schema_id").cast("bigint").alias("schema_id"), "subject", "version")


def schema_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per UTC day and writer schema id from the value header, with its subject and version."""
    t = read_topic(spark, tables_dir).where(header_ok(F.col("value")))
    counts = t.groupBy(
        utc_day(F.col("timestamp")).alias("day"), header_schema_id(F.col("value")).alias("schema_id")
    ).agg(F.count(F.lit(1)).alias("records"))
    return counts.join(_registry_ids(spark, tables_dir), "schema_id", "left").select(
        "day", "schema_id", "subject", "version", "records"
    )


def unknown_schema_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema ids carried in value headers that the registry lacks."""
    t = read_topic(spark, tables_dir).where(header_ok(F.col("value")))
    t = t.withColumn("schema_id", header_schema_id(F.col("value")))
    unknown = t.join(_registry_ids(spark, tables_dir), "schema_id", "left_anti")
    return unknown.groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.countDistinct("partition").alias("partitions"),
    )


def decode_error_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that does not decode as a record of the topic, with the kind of failure and its length.

    A schema id that only other subjects have is registered, so it counts as
    a wrong body rather than as an unknown schema.
    """
    registry = read_registry(spark, tables_dir)
    schemas = subject_schemas(registry, DEFAULT_JOB.input_subject)
    foreign = [s.schema_id for s in load_registry(registry) if s.schema_id not in schemas]
    t = read_topic(spark, tables_dir).where(F.col("value").isNotNull())
    decoded = decode_framed(t, "value", schemas, fields=[])
    bad = decoded.where(F.col("decode_error").isNotNull())
    elsewhere = (F.col("decode_error") == ERROR_UNKNOWN_SCHEMA) & header_schema_id(F.col("value")).isin(foreign)
    bad = bad.withColumn("decode_error", F.when(elsewhere, ERROR_BAD_BODY).otherwise(F.col("decode_error")))
    with_id = F.when(F.col("decode_error").isin(ERROR_UNKNOWN_SCHEMA, ERROR_BAD_BODY), header_schema_id(F.col("value")))
    return bad.select(
        "topic",
        "partition",
        "offset",
        F.col("decode_error").alias("kind"),
        with_id.alias("schema_id"),
        value_length(F.col("value")).alias("value_length"),
    )


def topic_outcomes(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """Every raw row with its coordinates, time and reason (null when accepted)."""
    decoded = topic_decoder(spark, tables_dir).decode(read_topic(spark, tables_dir, streaming))
    return ops.with_outcome(decoded).select("key", "topic", "partition", "offset", "timestamp", "reason")


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition and outcome ('accepted' or the rejection reason)."""
    out = topic_outcomes(spark, tables_dir)
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return out.groupBy("topic", "partition", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


def hourly_reject_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of record time: rows, rejections, decode errors and the reject rate."""
    out = topic_outcomes(spark, tables_dir)
    hour = F.window("timestamp", "1 hour")
    agg = out.groupBy(hour.alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("reason").isNotNull().cast("bigint")).alias("rejected"),
        F.sum((F.col("reason") == ops.DECODE_ERROR).cast("bigint")).alias("decode_errors"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        "records",
        "rejected",
        F.coalesce(F.col("decode_errors"), F.lit(0)).alias("decode_errors"),
        (F.col("rejected") / F.col("records")).alias("reject_rate"),
    )


AUDIT = "topic string, partition int, offset long, key string, outcome string, reason string, int_defaulted boolean"
AUDIT_COUNTS = ["rows", "accepted", "rejected", "int_defaulted"]


def audit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit line per row of both archives as they arrive, with outcome counts observed under ``record_audit``."""
    topic = topic_outcomes(spark, tables_dir, streaming=True).select(
        "topic",
        "partition",
        "offset",
        decode_key(F.col("key")).alias("key"),
        "reason",
        F.lit(False).alias("int_defaulted"),
    )
    year = F.col("value")["release_year"]
    feed = ops.enrich_feed_outcomes(
        read_feed(spark, tables_dir, streaming=True).withColumn("_year_text", year), keep=["topic", "partition", "offset", "_year_text"]
    )
    feed = feed.select(
        "topic",
        "partition",
        "offset",
        "key",
        "reason",
        (F.col("reason").isNull() & int_parse_failed(F.col("_year_text"))).alias("int_defaulted"),
    )
    audit = topic.unionByName(feed).select(
        "topic",
        "partition",
        "offset",
        "key",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason",
        "int_defaulted",
    )
    return audit.observe(
        "record_audit",
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("outcome") == "accepted").cast("bigint")).alias("accepted"),
        F.sum((F.col("outcome") == "rejected").cast("bigint")).alias("rejected"),
        F.sum(F.col("int_defaulted").cast("bigint")).alias("int_defaulted"),
    )


def run_record_audit(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the audit under ``root`` as a stream: its lines, and the counts of every micro-batch."""
    counts = ObservedCounts(spark, "record_audit", f"{root}/counts")
    spark.streams.addListener(counts)
    try:
        counts.wait_for(run_to_completion(stream_to_files(audit_stream(spark, tables_dir), f"{root}/audit", f"{root}/_checkpoint")))
    finally:
        spark.streams.removeListener(counts)
    return spark.read.schema(AUDIT).parquet(f"{root}/audit"), stored_counts(spark, f"{root}/counts", AUDIT_COUNTS)


def record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit line per row of both archives: outcome, reason and whether the year fell back to 0."""
    lines, _ = run_record_audit(spark, tables_dir, scratch_path(spark, "record_audit"))
    return lines


def default_fill_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and record field: how often the job filled '' or 0 for a missing or unreadable value."""
    decoder = topic_decoder(spark, tables_dir)
    topic = ops.with_outcome(decoder.decode(read_topic(spark, tables_dir))).where(F.col("reason").isNull())
    topic_flags = topic.select(
        "topic", *[F.col(f).isNull().cast("bigint").alias(f) for f in ops.RECORD_FIELDS]
    )
    feed = read_feed(spark, tables_dir).where(F.col("value").isNotNull())
    feed = feed.where(~is_comma_only(F.col("value")["cast"]))
    feed_flags = feed.select(
        "topic",
        *[
            (
                (F.col("value")[f].isNull() | int_parse_failed(F.col("value")[f]))
                if f == "release_year"
                else F.col("value")[f].isNull()
            )
            .cast("bigint")
            .alias(f)
            for f in ops.RECORD_FIELDS
        ],
    )
    flags = topic_flags.unionByName(feed_flags)
    per_topic = flags.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(f).alias(f) for f in ops.RECORD_FIELDS]
    )
    long = per_topic.unpivot(["topic", "records"], ops.RECORD_FIELDS, "field", "defaulted")
    return long.select(
        "topic",
        "field",
        "records",
        F.col("defaulted").cast("bigint").alias("defaulted"),
        (F.col("defaulted") / F.col("records")).alias("share"),
    )


# Reference SQL (DuckDB dialect) for queries whose result SQL can state directly.
OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM title_topic),
l AS (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE prev IS NOT NULL AND "offset" - prev > 1
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM title_topic),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', prior_max) AS prior_max,
       CAST(floor(epoch_us(prior_max) / 1000.0) - floor(epoch_us("timestamp") / 1000.0) AS BIGINT) AS lateness_ms
FROM m WHERE floor(epoch_us(prior_max) / 1000.0) - floor(epoch_us("timestamp") / 1000.0) > 3600000
"""

SCHEMA_VERSION_MIX_SQL = """
WITH h AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000.0) AS INTEGER) AS day,
         CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS schema_id
  FROM title_topic
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'),
r AS (SELECT DISTINCT schema_id, subject, version FROM schema_registry)
SELECT h.day, h.schema_id, r.subject, r.version, count(*) AS records
FROM h LEFT JOIN r ON h.schema_id = r.schema_id GROUP BY ALL
"""

UNKNOWN_SCHEMA_IDS_SQL = """
WITH h AS (
  SELECT CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS schema_id, "timestamp", "partition"
  FROM title_topic
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00')
SELECT schema_id, count(*) AS records, timezone('UTC', min("timestamp")) AS first_seen,
       timezone('UTC', max("timestamp")) AS last_seen,
       count(DISTINCT "partition") AS partitions
FROM h WHERE schema_id NOT IN (SELECT schema_id FROM schema_registry) GROUP BY schema_id
"""


def partition_key_skew(spark: SparkSession, tables_dir: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per topic partition: its busiest key, that key's share of the rows, and the offset buckets.

    A key that holds a large share of a partition is what makes per-key work
    skewed; ``offset_buckets`` is how many tasks the bucketed scans split
    that partition into.  Counting is two partially aggregated group-bys
    (per key, then per partition), so the hot key itself is never gathered.
    """
    t = read_topic(spark, tables_dir)
    per_key = t.groupBy("topic", "partition", decode_key(F.col("key")).alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.count("key").alias("distinct_keys"),
        F.max_by(F.struct("n", "key"), F.struct(F.col("n"), F.when(F.col("key").isNotNull(), F.col("key")))).alias("top"),
        F.min("lo").alias("min_offset"),
        F.max("hi").alias("max_offset"),
    )
    return per_part.select(
        "topic",
        "partition",
        "records",
        "distinct_keys",
        F.col("top.key").alias("top_key"),
        F.col("top.n").alias("top_key_records"),
        (F.col("top.n") / F.col("records")).alias("top_key_share"),
        (F.floor(F.col("max_offset") / bucket_width) - F.floor(F.col("min_offset") / bucket_width) + 1).cast("bigint").alias("offset_buckets"),
    )
