"""Catalogue queries against brute force, with small buckets so bucket edges are crossed."""

from collections import Counter, defaultdict

import pytest

import reference_rules as ref
from enrichkit.plans import catalog, monitoring
from enrichkit.sources.registry import load_registry
from enrichkit.sources.topic import read_registry, read_topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def candidates(spark, d):
    texts = {s.schema_id: s.text for s in load_registry(read_registry(spark, d), ["title-events-value"])}
    out = []
    for r in read_topic(spark, d).collect():
        row = r.asDict()
        if row["key"] is None:
            continue
        reason, rec = ref.topic_outcome(row, texts)
        if reason is None or reason == "null_record":
            out.append((ref.decode_key(row["key"]), row["partition"], row["offset"], row["timestamp"], reason is not None, rec))
    return out


def latest_by_key(cands):
    per_part = {}
    for c in cands:
        k = (c[0], c[1])
        if k not in per_part or c[2] > per_part[k][2]:
            per_part[k] = c
    best = {}
    for c in per_part.values():
        if c[0] not in best or (c[3], c[1]) > (best[c[0]][3], best[c[0]][1]):
            best[c[0]] = c
    return best


def test_compaction_and_tombstones(spark, tables):
    best = latest_by_key(candidates(spark, tables))
    want_live = Counter(c[5] for c in best.values() if not c[4])
    got_live = Counter(tuple(r) for r in catalog.compact_latest_per_key(spark, tables).collect())
    assert got_live == want_live
    want_dead = {(k, c[1], c[2]) for k, c in best.items() if c[4]}
    got_dead = {(r.key, r.partition, r.offset) for r in catalog.tombstoned_keys(spark, tables).collect()}
    assert got_dead == want_dead


@pytest.mark.parametrize("width", [1 << 20, 700])
def test_change_history(spark, tables, width):
    events = {}
    for c in candidates(spark, tables):
        events[(c[0], c[1], c[2])] = c
    per_key = defaultdict(list)
    for (k, p, o), c in events.items():
        per_key[k].append(c)
    want = set()
    for k, evs in per_key.items():
        evs.sort(key=lambda c: (c[1], c[2]))
        opened, prev = None, None
        version = 0
        for e in evs:
            state = None if e[4] else e[5][1:10]
            starts = not e[4] and (prev is None or prev[4] or prev[5][1:10] != state)
            if (starts or e[4]) and opened is not None:
                want.add(opened + (e[2],))
                opened = None
            if starts:
                version += 1
                opened = (k, version, *state, e[2], e[3])
            prev = e
        if opened is not None:
            want.add(opened + (None,))
    got = {
        (r.key, r.version, r.title, r.cast, r.country, r.date_added, r.release_year, r.rating, r.duration, r.listed_in, r.description, r.from_offset, r.valid_from, r.to_offset)
        for r in catalog.title_change_history(spark, tables, bucket_width=width).collect()
    }
    want = {w[:12] + (w[12].replace(tzinfo=None) if w[12].tzinfo else w[12], w[13]) for w in want}
    assert got == want


def test_producer_retries(spark, tables):
    texts = {s.schema_id: s.text for s in load_registry(read_registry(spark, tables), ["title-events-value"])}
    unique = {}
    for r in read_topic(spark, tables).collect():
        unique[(r.topic, r.partition, r.offset)] = r.asDict()
    by_key = defaultdict(list)
    for row in unique.values():
        if row["key"] is not None:
            by_key[(row["topic"], row["partition"], bytes(row["key"]))].append(row)
    retries = set()
    for rows in by_key.values():
        rows.sort(key=lambda r: r["offset"])
        for a, b in zip(rows, rows[1:]):
            if b["value"] is not None and a["value"] is not None and bytes(a["value"]) == bytes(b["value"]):
                if 0 <= ref.ms_of(b["timestamp"]) - ref.ms_of(a["timestamp"]) <= 5000:
                    retries.add((b["topic"], b["partition"], b["offset"]))
    want = Counter()
    for coord, row in unique.items():
        if coord in retries:
            continue
        reason, rec = ref.topic_outcome(row, texts)
        if reason is None:
            want[rec] += 1
    got = Counter(tuple(r) for r in catalog.dedupe_producer_retries(spark, tables).collect())
    assert got == want


def test_bucketed_scans_do_not_depend_on_width(spark, sf01):
    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    assert rows(monitoring.offset_gaps(spark, sf01)) == rows(monitoring.offset_gaps(spark, sf01, bucket_width=500))
    assert rows(monitoring.late_records(spark, sf01)) == rows(monitoring.late_records(spark, sf01, bucket_width=300))


def test_history_shuffles_texts_once(spark, sf01, text_shuffles):
    assert text_shuffles(catalog.title_change_history(spark, sf01)) == 1


def test_state_digests_differ_where_states_do(spark):
    states = [("a", ""), ("", "a"), ("1:a", ""), ("a", None), (None, "a"), (None, None), ("", "")]
    rows = spark.createDataFrame([(*s, 0, *["x"] * 6) for s in states], "title string, cast string, release_year int, country string, date_added string, rating string, duration string, listed_in string, description string")
    digests = [bytes(r[0]) for r in rows.select(catalog.state_digest()).collect()]
    assert len(set(digests)) == len(states) and {len(d) for d in digests} == {16}
