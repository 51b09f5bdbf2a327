"""Atomic batches, schemas that arrive while a job runs, and jobs that start at saved positions."""

import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrichkit.functions.avro import decode_framed
from enrichkit.plans import enrichment, migration, monitoring, offsets, streams
from enrichkit.plans.enrichment import OUTPUT_SCHEMA_FIELDS
from enrichkit.sources.topic import REGISTRY_SCHEMA, read_feed, read_group_offsets, read_registry, read_topic
from enrichkit.streaming import jobs
from enrichkit.streaming.commits import Attempt, SharedFolder
from enrichkit.streaming.redeliveries import SEEN, keep_first_deliveries
from enrichkit.streaming.registration import SchemaLog


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def root(spark):
    return tempfile.mkdtemp(prefix="batches-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_a_batch_stopped_after_its_second_table_is_invisible_and_completed_later(spark, sf001, root, monkeypatch):
    read_topic(spark, sf001).write.parquet(f"{root}/topic")
    job, outputs = streams.enrich_job(spark, sf001), jobs.StreamOutputs(f"{root}/job")
    write, stopped = Attempt.write, []

    def stop_before_third(self, table, *args):
        if table == "batches" and not stopped:
            stopped.append(SharedFolder(spark, f"{root}/job").names())
            raise RuntimeError("the driver is lost")
        write(self, table, *args)

    monkeypatch.setattr(Attempt, "write", stop_before_third)
    with pytest.raises(Exception, match="the driver is lost"):
        job.run(jobs.envelope_stream(spark, f"{root}/topic"), outputs)
    assert {"records", "progress"} <= set(stopped[0])
    assert job.read_published(spark, outputs).count() == jobs.committed_position(spark, outputs).count() == 0
    job.run(jobs.envelope_stream(spark, f"{root}/topic"), outputs)
    assert rows(job.read_published(spark, outputs).select(*enrichment.ops.ENRICHED_COLUMNS)) == rows(enrichment.enrich_records(spark, sf001))
    assert jobs.committed_position(spark, outputs).count() == read_topic(spark, sf001).select("partition").distinct().count()


def test_a_schema_registered_between_batches_serves_from_the_next_and_frees_held_records(spark, sf01, root):
    topic, registry = read_topic(spark, sf01), read_registry(spark, sf01)
    late = F.col("schema_id") == 1041
    registry.where(~late).write.parquet(f"{root}/schema_registry.parquet")
    job, outputs = streams.enrich_job(spark, root), jobs.StreamOutputs(f"{root}/job")
    odd = F.crc32(F.col("offset").cast("string")) % 2 == 1
    want = rows(enrichment.enrich_records(spark, sf01).select("source_partition", "source_offset"))
    published = lambda: rows(job.read_published(spark, outputs).select("source_partition", "source_offset"))

    topic.where(odd).write.parquet(f"{root}/topic")
    job.run(jobs.envelope_stream(spark, f"{root}/topic"), outputs)
    first, held = published(), jobs.rejected_records(spark, outputs).count()
    assert 0 < sum(first.values()) and first <= want
    registry.where(late).select(*REGISTRY_SCHEMA.names).write.mode("append").parquet(f"{root}/schema_registry.parquet")
    topic.where(~odd).write.mode("append").parquet(f"{root}/topic")
    job.run(jobs.envelope_stream(spark, f"{root}/topic"), outputs)
    assert published() == want and held > 0
    assert jobs.rejected_records(spark, outputs).count() + sum(want.values()) == topic.count()
    job.run(jobs.envelope_stream(spark, f"{root}/topic"), outputs)
    assert published() == want


def test_a_group_starts_at_its_positions_and_a_second_run_publishes_nothing(spark, sf01, root):
    job, outputs = streams.feed_group_job(), jobs.StreamOutputs(f"{root}/job")
    log = SchemaLog(read_registry(spark, sf01), f"{root}/schemas")
    commits = read_group_offsets(spark, sf01)
    job.run(streams.feed_stream(spark, sf01), commits, log, outputs)
    start = {r.partition: r.committed_offset for r in offsets.latest_commits(commits).where("group_id = 'title-enricher' AND topic = 'title-events-json'").collect()}
    unread = [r for r in enrichment.enrich_decoded_feed_batch(spark, sf01).collect() if r.source_offset >= start.get(r.source_partition, 0)]
    (entry,) = log.table().where("subject = 'title-feed-enriched-value'").collect()
    assert (entry.version, entry.schema_id) == (1, 1057)
    schema = streams.output_schema(spark, sf01)
    decoded = decode_framed(job.published(spark, outputs), "value", {1057: schema})
    got = rows(decoded.select(F.col("key").cast("string"), *schema.names))
    assert got == Counter(map(tuple, unread)) and len(unread) > 0
    again = jobs.StreamOutputs(f"{root}/job/")
    job.run(streams.feed_stream(spark, sf01), commits, log, again)
    # also without the checkpoint, the saved positions leave nothing to read
    reached = job.positions(spark, commits, outputs)
    assert read_feed(spark, sf01).where(job.unread(reached)).count() == 0
    assert rows(job.published(spark, outputs)) == rows(job.published(spark, again)) and job.published(spark, again).count() == len(unread)


def test_schemas_are_registered_once_and_never_share_an_id(spark, sf01, root):
    registry = read_registry(spark, sf01)
    log, other = SchemaLog(registry, root), SchemaLog(registry, root)
    assert log.register("title-enriched-value", "Movie", OUTPUT_SCHEMA_FIELDS) == (2, 1057, False)
    top = registry.agg(F.max("schema_id")).first()[0]
    assert log.register("title-enriched-value", "Movie", OUTPUT_SCHEMA_FIELDS[:3]) == (3, top + 1, True)
    assert other.register("title-enriched-value", "Movie", OUTPUT_SCHEMA_FIELDS[:3]) == (3, top + 1, False)

    # another job takes the next number after this one has looked at the entries
    names, entry = log._added.names, {"subject": "x-value", "version": 1, "schema_id": top + 2, "schema": json.dumps({"type": "record", "name": "X", "fields": []})}

    def stale():
        seen = names()
        SharedFolder(spark, root).create("000000001.json", json.dumps(entry))
        return seen

    log._added.names = stale
    assert log.register("y-value", "Y", OUTPUT_SCHEMA_FIELDS[:2]) == (1, top + 3, True)
    ids = [r.schema_id for r in other.table().collect()]
    assert len(ids) == len(set(ids)) == registry.count() + 3


def test_values_of_another_subject_do_not_decode(spark, sf001, root):
    topic = read_topic(spark, sf001)
    foreign = F.concat(F.unhex(F.lit("0000000421")), F.col("value").substr(F.lit(6), F.octet_length("value")))  # id 1057
    changed = topic.withColumn("value", F.when(F.col("offset") % 3 == 0, foreign).otherwise(F.col("value")))
    changed.write.parquet(f"{root}/title_topic.parquet")
    read_registry(spark, sf001).write.parquet(f"{root}/schema_registry.parquet")
    decoded, errors = enrichment.decode_records(spark, root), monitoring.decode_error_kinds(spark, root)
    assert decoded.where("schema_id = 1057").count() == 0 and decoded.count() > 0
    wrong = errors.where("schema_id = 1057")
    assert wrong.count() == changed.where("offset % 3 = 0 AND length(value) >= 5").count() > 0
    assert {r.kind for r in wrong.collect()} == {"bad_body"}
    assert decoded.count() + errors.count() == changed.where("value IS NOT NULL").count()


def test_redeliveries_in_later_batches_are_dropped_with_state_per_range(spark, sf01, root):
    topic, outputs = read_topic(spark, sf01), jobs.StreamOutputs(f"{root}/job")
    want = topic.select("topic", "partition", "offset").distinct()
    for share in (0, 1, 2):  # the third delivery repeats everything
        part = topic.where(F.crc32(F.col("offset").cast("string")) % 2 == share) if share < 2 else topic
        part.write.mode("append").parquet(f"{root}/topic")
        jobs.run_to_completion(keep_first_deliveries(jobs.envelope_stream(spark, f"{root}/topic"), outputs))
    kept = outputs.store(spark).read("records", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in topic.schema))
    assert rows(kept.select("topic", "partition", "offset")) == rows(want)
    assert rows(kept.select("partition", "offset", "value")) == rows(topic.select("partition", "offset", "value").distinct())
    ranges = want.select("partition", F.bitmap_bucket_number("offset")).distinct().count()
    assert 0 < outputs.store(spark).read("seen", SEEN).count() <= 2 * ranges


def test_a_migrated_archive_gives_the_same_records_and_migrates_no_further(spark, sf01, root):
    once = migration.migrate_topic_schema(spark, sf01)
    once.write.parquet(f"{root}/title_topic.parquet")
    read_registry(spark, sf01).write.parquet(f"{root}/schema_registry.parquet")
    assert rows(enrichment.enrich_records(spark, root)) == rows(enrichment.enrich_records(spark, sf01))
    columns = ["partition", "offset", "value"]
    assert rows(migration.migrate_topic_schema(spark, root).select(columns)) == rows(once.select(columns))
    presented = [c for c in enrichment.resolve_schema_versions(spark, sf01).columns if c != "schema_id"]
    assert rows(enrichment.resolve_schema_versions(spark, root).select(presented)) == rows(enrichment.resolve_schema_versions(spark, sf01).select(presented))
    assert {r.schema_id for r in enrichment.decode_records(spark, root).select("schema_id").distinct().collect()} == {1042}
    assert once.where("value IS NULL").count() == read_topic(spark, sf01).where("value IS NULL").count()
