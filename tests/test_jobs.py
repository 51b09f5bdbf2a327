"""Replays, resumes, archiving and the sink, checked against the rows they must hold."""

import glob
import os
import tempfile
from collections import Counter

import reference_rules as ref
from enrichkit.functions.avro import decode_framed
from enrichkit.plans import enrichment, offsets, streams
from enrichkit.session import scratch_path
from enrichkit.sources.registry import load_registry
from enrichkit.sources.topic import read_group_offsets, read_registry, read_topic
from enrichkit.streaming.jobs import envelope_stream, stream_to_files


def outcomes(spark, d):
    texts = {s.schema_id: s.text for s in load_registry(read_registry(spark, d), ["title-events-value"])}
    return [(r.asDict(), ref.topic_outcome(r.asDict(), texts)) for r in read_topic(spark, d).collect()]


def test_resume_from_group_offsets(spark, sf01):
    commits = {}
    for c in read_group_offsets(spark, sf01).collect():
        if c.group_id == "title-enricher" and c.topic == "title-events":
            k = c.partition
            if k not in commits or (c.committed_at, c.next_offset) > commits[k]:
                commits[k] = (c.committed_at, c.next_offset)
    rows = outcomes(spark, sf01)
    earliest = {}
    for r, _ in rows:
        earliest[r["partition"]] = min(earliest.get(r["partition"], r["offset"]), r["offset"])
    start = {p: commits[p][1] if p in commits else e for p, e in earliest.items()}
    want = Counter(o for r, (reason, o) in rows if reason is None and r["offset"] >= start[r["partition"]])
    assert Counter(tuple(r) for r in offsets.resume_from_group_offsets(spark, sf01).collect()) == want


def test_resuming_leaves_records_where_they_are_read(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for an archive too large to broadcast
    try:
        plan = offsets.resume_from_group_offsets(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = [line for line in plan.splitlines() if " Exchange " in line]
    assert "BroadcastHashJoin [topic" in plan and not any("value#" in line for line in shuffled)


def test_replay_time_range(spark, sf01):
    lo, hi = 1710028800000, 1710115200000  # 2024-03-10 and 2024-03-11, UTC
    want = Counter(o for r, (reason, o) in outcomes(spark, sf01) if reason is None and lo <= ref.ms_of(r["timestamp"]) < hi)
    assert Counter(tuple(r) for r in enrichment.replay_time_range(spark, sf01).collect()) == want


def test_encode_keys(spark, sf01):
    want = Counter(
        (o[11], o[12], o[13], None if o[0] is None else o[0].encode("utf-8"))
        for _, (reason, o) in outcomes(spark, sf01)
        if reason is None
    )
    got = Counter((r[0], r[1], r[2], None if r[3] is None else bytes(r[3])) for r in enrichment.encode_keys(spark, sf01).collect())
    assert got == want


def test_archive_holds_every_row_with_its_day(spark, sf01):
    def key(r):
        return (None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value), r.topic, r.partition, r.offset, r.timestamp, r.timestampType)

    archived = streams.archive_raw_topic(spark, sf01).collect()
    assert Counter(key(r) for r in archived) == Counter(key(r) for r in read_topic(spark, sf01).collect())
    for r in archived:
        assert (ref._EPOCH.date().toordinal() + ref.ms_of(r.timestamp) // 86_400_000) == r.day.toordinal()


def test_sink_values_decode_to_the_transform(spark, sf01):
    job = streams.enrich_job(spark, sf01)
    sink = streams.topic_sink(spark, sf01)
    assert set(r.topic for r in sink.select("topic").distinct().collect()) == {"title-enriched"}
    decoded = decode_framed(sink, "value", {job.output_schema_id: job.output_schema})
    got = Counter(
        (None if r.key is None else bytes(r.key).decode(), *[r[f] for f in enrichment.ops.RECORD_FIELDS], r.source_timestamp, r.source_topic, r.source_partition, r.source_offset)
        for r in decoded.collect()
    )
    assert got == Counter(tuple(r) for r in enrichment.enrich_records(spark, sf01).collect())


def test_stream_batch_latency_accounts_for_every_row(spark, sf01):
    batches = streams.stream_batch_latency(spark, sf01).collect()
    assert sum(b.input_rows for b in batches) == read_topic(spark, sf01).count()
    assert sum(b.published for b in batches) == enrichment.enrich_records(spark, sf01).count()
    assert all(b.lag_max_ms >= b.lag_p50_ms >= 0 for b in batches)


def test_merging_again_in_other_batches_loses_and_adds_nothing(spark, sf001):
    root = f"{scratch_path(spark, 'merge-twice')}"
    decoder = streams.topic_decoder(spark, sf001)
    read_topic(spark, sf001).repartition(5, "offset").write.parquet(f"{root}/topic")
    results = []
    for run, files in enumerate((1, 3)):
        stream = envelope_stream(spark, f"{root}/topic", max_files_per_trigger=files)
        table = streams.merge_enriched(stream, decoder, f"{root}/table", f"{root}/checkpoint{run}")
        results.append(sorted(map(tuple, table.collect()), key=str))
    want = {tuple(r) for r in enrichment.enrich_records(spark, sf001).collect()}
    assert results[0] == results[1] and set(results[0]) == want and len(results[0]) == len(want)


def test_a_restart_reads_files_with_old_times(spark, sf001):
    folder = tempfile.mkdtemp(prefix="old-files-")
    checkpoint, out = f"{folder}/_checkpoint", f"{folder}/out"
    read_topic(spark, sf001).limit(100).coalesce(1).write.parquet(f"{folder}/topic")
    jobs_seen = []
    for _ in range(2):
        stream_to_files(envelope_stream(spark, f"{folder}/topic"), out, checkpoint).awaitTermination()
        jobs_seen.append(spark.read.parquet(out).count())
        read_topic(spark, sf001).limit(50).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        newest = max(glob.glob(f"{folder}/topic/*.parquet"), key=os.path.getmtime)
        os.utime(newest, (1.5e9, 1.5e9))
    assert jobs_seen == [100, 150]


def test_values_are_decoded_once(spark, sf001):
    plan = enrichment.enrich_records(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
