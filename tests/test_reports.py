"""Report queries against brute force over the rows the test reads."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

import avro_oracle
import reference_rules as ref
from enrichkit.plans import monitoring
from enrichkit.sources.registry import load_registry
from enrichkit.sources.topic import read_feed, read_registry, read_topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def topic_rows(spark, tables):
    return [r.asDict() for r in read_topic(spark, tables).collect()]


def texts(spark, d, subject="title-events-value"):
    return {s.schema_id: s.text for s in load_registry(read_registry(spark, d), [subject] if subject else None)}


def naive(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


def test_key_activity(spark, tables, topic_rows):
    want = defaultdict(lambda: {"n": 0, "offs": set(), "del": 0, "parts": set(), "ts": [], "off": []})
    for r in topic_rows:
        if r["key"] is None:
            continue
        w = want[ref.decode_key(r["key"])]
        w["n"] += 1
        w["offs"].add((r["partition"], r["offset"]))
        w["del"] += r["value"] is None
        w["parts"].add(r["partition"])
        w["ts"].append(naive(r["timestamp"]))
        w["off"].append(r["offset"])
    expected = {
        k: (w["n"], len(w["offs"]), w["del"], len(w["parts"]), min(w["ts"]), max(w["ts"]), min(w["off"]), max(w["off"]))
        for k, w in want.items()
    }
    got = {r.key: tuple(r)[1:] for r in monitoring.key_activity(spark, tables).collect()}
    assert got == expected


def test_key_top_k(spark, tables, topic_rows):
    counts = Counter(ref.decode_key(r["key"]) for r in topic_rows if r["key"] is not None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    want = [(i + 1, k, n, n / len(topic_rows)) for i, (k, n) in enumerate(top)]
    got = [(r.rank, r.key, r.records, r.share) for r in monitoring.key_top_k(spark, tables).orderBy("rank").collect()]
    assert got == want


def test_approx_distinct_keys_within_bound(spark, tables, topic_rows):
    per_day = defaultdict(set)
    counts = Counter()
    for r in topic_rows:
        if r["key"] is not None:
            day = (ref._EPOCH + timedelta(milliseconds=ref.ms_of(r["timestamp"]))).date()
            per_day[day].add(bytes(r["key"]))
            counts[day] += 1
    got = {r.day: r for r in monitoring.approx_distinct_keys_per_day(spark, tables).collect()}
    assert set(got) == set(per_day)
    for day, keys in per_day.items():
        assert got[day].records == counts[day]
        assert abs(got[day].distinct_keys - len(keys)) <= 0.05 * len(keys)


def test_payload_quantiles_within_rank_error(spark, tables, topic_rows):
    sizes = defaultdict(list)
    for r in topic_rows:
        if r["value"] is not None:
            sizes[(r["topic"], r["partition"])].append(len(r["value"]))
    for row in monitoring.approx_payload_size_quantiles(spark, tables).collect():
        s = sizes[(row.topic, row.partition)]
        assert row.records == len(s)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in s
            assert sum(x < v for x in s) <= (q + 0.01) * len(s)
            assert sum(x > v for x in s) <= (1 - q + 0.01) * len(s)


def test_decode_error_kinds(spark, tables, topic_rows):
    every = texts(spark, tables, subject=None)
    want = Counter()
    for r in topic_rows:
        if r["value"] is None:
            continue
        err, sid, _ = avro_oracle.decode_framed(bytes(r["value"]), every)
        if err is not None:
            want[(r["topic"], r["partition"], r["offset"], err, sid if err in ("unknown_schema", "bad_body") else None, len(r["value"]))] += 1
    got = Counter(tuple(r) for r in monitoring.decode_error_kinds(spark, tables).collect())
    assert got == want


def test_hourly_reject_rate_and_audit(spark, tables, topic_rows):
    t = texts(spark, tables)
    hours = defaultdict(lambda: [0, 0, 0])
    audit = Counter()
    for r in topic_rows:
        reason, _ = ref.topic_outcome(r, t)
        ms = ref.ms_of(r["timestamp"])
        h = hours[ms // 3_600_000]
        h[0] += 1
        h[1] += reason is not None
        h[2] += reason == "decode_error"
        audit[(r["topic"], r["partition"], r["offset"], ref.decode_key(r["key"]), "accepted" if reason is None else "rejected", reason, False)] += 1
    want = {
        ref._EPOCH.replace(tzinfo=None) + timedelta(hours=k): (v[0], v[1], v[2], v[1] / v[0]) for k, v in hours.items()
    }
    got = {r.window_start: (r.records, r.rejected, r.decode_errors, r.reject_rate) for r in monitoring.hourly_reject_rate(spark, tables).collect()}
    assert got == want
    for r in read_feed(spark, tables).collect():
        row = r.asDict()
        reason, _ = ref.feed_outcome(row)
        year = row["value"]["release_year"] if row["value"] is not None else None
        defaulted = reason is None and year is not None and ref.strict_int(year) is None
        audit[(row["topic"], row["partition"], row["offset"], row["key"], "accepted" if reason is None else "rejected", reason, defaulted)] += 1
    assert Counter(tuple(r) for r in monitoring.record_audit(spark, tables).collect()) == audit


def test_default_fill_profile(spark, tables, topic_rows):
    t = texts(spark, tables)
    counts = defaultdict(Counter)
    records = Counter()
    for r in topic_rows:
        reason, _ = ref.topic_outcome(r, t)
        if reason is not None:
            continue
        _, _, vals = avro_oracle.decode_framed(bytes(r["value"]), t)
        records[r["topic"]] += 1
        for f in ref.FIELDS:
            counts[r["topic"]][f] += vals.get(f) is None
    for r in read_feed(spark, tables).collect():
        row = r.asDict()
        reason, _ = ref.feed_outcome(row)
        if reason is not None:
            continue
        records[row["topic"]] += 1
        for f in ref.FIELDS:
            v = row["value"][f]
            counts[row["topic"]][f] += v is None or (f == "release_year" and ref.strict_int(v) is None)
    want = {(tp, f): (records[tp], counts[tp][f], counts[tp][f] / records[tp]) for tp in records for f in ref.FIELDS}
    got = {(r.topic, r.field): (r.records, r.defaulted, r.share) for r in monitoring.default_fill_profile(spark, tables).collect()}
    assert got == want


def test_partition_key_skew(spark, tables, topic_rows):
    per = defaultdict(Counter)
    offs = defaultdict(list)
    for r in topic_rows:
        per[(r["topic"], r["partition"])][ref.decode_key(r["key"])] += 1
        offs[(r["topic"], r["partition"])].append(r["offset"])
    got = {(r.topic, r.partition): r for r in monitoring.partition_key_skew(spark, tables, bucket_width=10_000).collect()}
    assert set(got) == set(per)
    for k, counts in per.items():
        row = got[k]
        total = sum(counts.values())
        keyed = {key: n for key, n in counts.items() if key is not None}
        assert (row.records, row.distinct_keys) == (total, len(keyed))
        best = max(counts.values())
        assert row.top_key_records == best and counts[row.top_key] == best
        assert row.top_key_share == best / total
        assert row.offset_buckets == max(offs[k]) // 10_000 - min(offs[k]) // 10_000 + 1
