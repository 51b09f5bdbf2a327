"""Streaming jobs reach the batch result; registry reports read the schemas right."""

import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from enrichkit.plans import catalog, enrichment, monitoring, offsets, registry, streams
from enrichkit.sources.topic import read_feed, read_topic
from enrichkit.streaming import jobs


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_job_equals_batch(spark, sf01):
    assert rows(streams.enrich_stream_job(spark, sf01)) == rows(enrichment.enrich_records(spark, sf01))


def test_backfill_equals_batch_and_reruns_replace(spark, sf01):
    out = tempfile.mkdtemp(prefix="backfill-", dir=spark.conf.get("spark.checkpoint.dir"))
    first = rows(offsets.run_backfill(spark, sf01, out).select(*enrichment.ops.ENRICHED_COLUMNS))
    second = rows(offsets.run_backfill(spark, sf01, out).select(*enrichment.ops.ENRICHED_COLUMNS))
    assert first == second == rows(enrichment.enrich_records(spark, sf01))
    rejects = offsets.backfill_rejects(spark, out)
    assert rejects.count() + sum(first.values()) == read_topic(spark, sf01).count()


def test_upsert_equals_compaction(spark, sf01):
    assert rows(streams.upsert_title_table(spark, sf01)) == rows(catalog.compact_latest_per_key(spark, sf01))


def test_idempotent_sink_equals_deduplicated_batch(spark, sf01):
    assert rows(streams.enrich_idempotent_sink(spark, sf01)) == rows(catalog.enrich_idempotent_batch(spark, sf01))


def test_replayed_batch_changes_nothing(spark, sf01):
    job = streams.enrich_job(spark, sf01)
    root = tempfile.mkdtemp(prefix="replay-", dir=spark.conf.get("spark.checkpoint.dir"))
    outputs = jobs.StreamOutputs(root)
    batch = read_topic(spark, sf01)
    job.process_batch(batch, 0, outputs)
    once = rows(job.read_published(spark, outputs))
    job.process_batch(batch, 0, outputs)
    assert rows(job.read_published(spark, outputs)) == once


def test_latest_schema_and_changes(spark, sf01):
    latest = {r.subject: r for r in registry.latest_schema_per_subject(spark, sf01).collect()}
    events = latest["title-events-value"]
    assert (events.version, events.schema_id, events.nullable_fields) == (2, 1042, 7)
    assert events.fields[-1] == "description"
    changes = {(r.subject, r.version, r.field): r for r in registry.schema_field_changes(spark, sf01).collect()}
    assert changes[("title-events-value", 2, "kind")].change == "removed"
    added = changes[("title-events-value", 2, "description")]
    assert (added.change, added.new_type, added.has_default) == ("added", '["null","string"]', True)
    assert changes[("title-enriched-value", 2, "source_offset")].old_type == '["null","int"]'


def test_compatibility_and_registration(spark, sf01):
    verdicts = {(r.subject, r.version): r for r in registry.schema_compatibility(spark, sf01).collect()}
    assert verdicts[("title-events-value", 2)].can_read_all_earlier
    assert not verdicts[("title-enriched-value", 2)].can_read_all_earlier
    reg = registry.register_output_schema(spark, sf01).first()
    assert (reg.version, reg.schema_id, reg.registered_new) == (2, 1057, False)


def test_start_positions(spark, sf01):
    pos = {(r.topic, r.partition): r.start_offset for r in offsets.start_positions(spark, sf01, "title-enricher", "title-events").collect()}
    assert set(p for _, p in pos) == set(r.partition for r in read_topic(spark, sf01).select("partition").distinct().collect())
    spec = json.loads(offsets.starting_offsets_json(offsets.start_positions(spark, sf01, "title-enricher", "title-events")))
    assert set(spec) == {"title-events"}
    resumed = enrichment.ops.enrich_records(
        read_topic(spark, sf01).where(F.lit(True)), enrichment.topic_decoder(spark, sf01)
    )
    assert offsets.resume_from_group_offsets(spark, sf01).count() <= resumed.count()


def test_sink_keeps_key_order_for_unequal_files(spark, sf01):
    root = tempfile.mkdtemp(prefix="order-", dir=spark.conf.get("spark.checkpoint.dir"))
    topic = read_topic(spark, sf01)
    for k, share in enumerate([0.02, 0.5, 0.08, 0.3, 0.1]):  # five files of very different sizes, rows dealt at random
        low = sum([0.02, 0.5, 0.08, 0.3, 0.1][:k])
        dealt = F.abs(F.xxhash64("partition", "offset")) % 1000 / 1000
        topic.where((dealt >= low) & (dealt < low + share)).coalesce(1).write.mode("append").parquet(f"{root}/topic")
    job, outputs = streams.enrich_job(spark, sf01, in_order=True), jobs.StreamOutputs(f"{root}/job")
    job.run(jobs.envelope_stream(spark, f"{root}/topic"), outputs)
    sink = jobs.published_records(spark, outputs, in_order=True)
    decoded = enrichment.decode_framed(sink, "value", {job.output_schema_id: job.output_schema}).collect()
    seen = {}
    for r in decoded:
        place = (r.key and bytes(r.key), r.source_partition)
        assert seen.get(place, -1) <= r.source_offset
        seen[place] = r.source_offset
    assert len(decoded) == enrichment.enrich_records(spark, sf01).count()


def test_declared_job_sets_violations_aside(spark, sf01):
    published = rows(streams.enrich_declared_schema(spark, sf01))
    assert published == rows(enrichment.enrich_declared_schema(spark, sf01))


def test_two_output_isolation_matches_reasons(spark, sf01):
    assert rows(offsets.isolate_errors(spark, sf01)) == rows(enrichment.isolate_errors(spark, sf01))


def test_outcomes_are_counted_per_micro_batch(spark, sf01):
    root = tempfile.mkdtemp(prefix="observe-", dir=spark.conf.get("spark.checkpoint.dir"))
    lines, counts = monitoring.run_record_audit(spark, sf01, root)
    total = counts.agg(*[F.sum(c).alias(c) for c in monitoring.AUDIT_COUNTS]).first()
    assert total.rows == lines.count() == read_topic(spark, sf01).count() + read_feed(spark, sf01).count()
    assert total.accepted == lines.where("outcome = 'accepted'").count() and total.accepted + total.rejected == total.rows
    assert total.int_defaulted == lines.where("int_defaulted").count()
