"""The record transform against a row-by-row Python oracle, and its laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import reference_rules as ref
from enrichkit.operators import enrich as ops
from enrichkit.plans import enrichment, monitoring
from enrichkit.sources.registry import load_registry
from enrichkit.sources.topic import read_archive, read_feed, read_registry, read_topic, table_path


def schema_texts(spark, d):
    return {s.schema_id: s.text for s in load_registry(read_registry(spark, d), ["title-events-value"])}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def expected_topic(spark, d):
    texts = schema_texts(spark, d)
    rows = read_topic(spark, d).collect()
    return [ref.topic_outcome(r.asDict(), texts) for r in rows], rows


def test_enrich_records_matches_oracle(spark, tables):
    outcomes, _ = expected_topic(spark, tables)
    want = Counter(o for reason, o in outcomes if reason is None)
    got = Counter(tuple(r) for r in enrichment.enrich_records(spark, tables).collect())
    assert got == want


def test_isolate_errors_reasons(spark, tables):
    outcomes, rows = expected_topic(spark, tables)
    want = Counter((r["topic"], r["partition"], r["offset"], reason) for r, (reason, _) in zip(rows, outcomes))
    got = Counter((r.topic, r.partition, r.offset, r.reason) for r in enrichment.isolate_errors(spark, tables).collect())
    assert got == want


def test_feed_matches_oracle(spark, tables):
    rows = read_feed(spark, tables).collect()
    want = Counter(o for reason, o in (ref.feed_outcome(r.asDict()) for r in rows) if reason is None)
    got = Counter(tuple(r) for r in enrichment.enrich_decoded_feed_batch(spark, tables).collect())
    assert got == want


def test_accepted_plus_rejected_is_input(spark, sf01):
    total = read_topic(spark, sf01).count()
    accepted = enrichment.enrich_records(spark, sf01).count()
    rejected = enrichment.quarantine_rejects(spark, sf01).count()
    assert accepted + rejected == total


def test_enrich_plan_has_no_shuffle_and_no_row_python(spark, sf01):
    envelopes = read_archive(spark, table_path(sf01, "title_topic"))
    df = ops.enrich_records(envelopes, enrichment.topic_decoder(spark, sf01))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan


def test_declared_schema_rejects_wide_offsets(spark, sf01):
    out = enrichment.enrich_declared_schema(spark, sf01)
    assert out.where(F.col("source_offset").isNull()).count() == 0
    wide = enrichment.conform_to_schema(spark, sf01).where(~F.col("conforms"))
    assert set(r.field for r in wide.select("field").distinct().collect()) == {"source_offset"}
    assert out.count() + wide.count() == enrichment.enrich_records(spark, sf01).count()


def test_zone_changes_only_the_time(spark, sf01):
    utc = enrichment.enrich_records(spark, sf01).drop("source_timestamp")
    ny = enrichment.enrich_records_zoned(spark, sf01).drop("source_timestamp")
    assert utc.exceptAll(ny).count() == 0 and ny.exceptAll(utc).count() == 0


def test_replay_filters_reach_the_scan(spark, sf01):
    df = enrichment.replay_offset_range(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "offset" in plan
    assert all(r.source_partition == 3 and 3_000_000_000 <= r.source_offset < 3_000_020_000 for r in df.collect())


def test_outcome_counts_sum_to_rows(spark, sf01):
    counts = monitoring.outcome_counts(spark, sf01).groupBy("topic", "partition").agg(F.sum("records").alias("n"))
    rows = read_topic(spark, sf01).groupBy("topic", "partition").count()
    assert counts.join(rows, ["topic", "partition"]).where(F.col("n") != F.col("count")).count() == 0


def test_keyed_output_pairs_records_with_keys(spark, sf01):
    enriched = enrichment.enrich_records(spark, sf01)
    keyed = ops.keyed_output(enriched)
    assert keyed.columns == ["key", "value"]
    assert keyed.schema["value"].dataType.fieldNames() == [*ops.RECORD_FIELDS, *ops.SOURCE_FIELDS]
    flat = keyed.select("key", "value.*")
    assert Counter(tuple(r) for r in flat.collect()) == Counter(tuple(r) for r in enriched.collect())


def test_schema_mismatches_fail_when_planned(spark, sf01):
    from enrichkit.avro_schema import UnsupportedSchema, parse_record_schema

    feed = read_feed(spark, sf01).withColumn("value", F.col("value").dropFields("country"))
    with pytest.raises(UnsupportedSchema):
        ops.project_fields(feed, "value")
    enriched = enrichment.enrich_records(spark, sf01)
    missing = parse_record_schema('{"type":"record","name":"M","fields":[{"name":"title","type":"string"},{"name":"extra","type":"string"}]}')
    with pytest.raises(UnsupportedSchema):
        ops.conform_to_schema(enriched.select("title"), missing)
    narrow = parse_record_schema('{"type":"record","name":"M","fields":[{"name":"title","type":"string"}]}')
    with pytest.raises(UnsupportedSchema):
        ops.conform_to_schema(enriched.select("title", "cast"), narrow)


def test_keyed_output_pairs_each_key_with_all_published_fields(spark, tables):
    got = Counter((r.key, *r.value) for r in enrichment.keyed_output(spark, tables).collect())
    assert got == Counter(tuple(r) for r in enrichment.enrich_records(spark, tables).collect()) and got
