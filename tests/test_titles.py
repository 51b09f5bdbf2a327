"""Catalogue reports against plain Python over small catalogues made up here, and over whole tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from enrichkit.operators.enrich import ENRICHED_COLUMNS, RECORD_FIELDS
from enrichkit.plans import catalog, titles

WHITE = "\t\n\x0b\x0c\r "


def made_up_catalogue(spark, *rows):
    """Titles as dicts of the fields that matter; the others are empty."""
    types = {"release_year": "int", "source_partition": "int", "source_offset": "long"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in ENRICHED_COLUMNS)
    empty = {c: 0 if c in types else "" for c in ENRICHED_COLUMNS}
    return spark.createDataFrame([tuple((empty | r)[c] for c in ENRICHED_COLUMNS) for r in rows], schema)


def entries(text):
    return list(dict.fromkeys(e for e in (x.strip(WHITE) for x in text.split(",")) if e))


def test_texts_become_typed_columns(spark):
    dates = {
        "March 5, 2021": dt.date(2021, 3, 5), " May 05, 2021\n": dt.date(2021, 5, 5), "2020-02-29": dt.date(2020, 2, 29),
        "February 30, 2021": None, "march 5, 2021": None, "Mar 5, 2021": None, "2021-3-5": None, "2021-13-01": None, "": None,
    }
    durations = {
        "90 min": (90, None), "1 Season": (None, 1), "3 Seasons ": (None, 3), "99999999999 min": (None, None),
        "90 Min": (None, None), "min": (None, None), "-1 min": (None, None),
    }
    rows = [{"key": f"d{k}", "date_added": t} for k, t in enumerate(dates)] + [{"key": f"t{k}", "duration": t} for k, t in enumerate(durations)]
    rows.append({"key": "lists", "country": " France,,Peru , France", "listed_in": "\t,", "release_year": 1999})
    got = {r.key: r for r in titles.typed_titles(made_up_catalogue(spark, *rows)).collect()}
    assert [got[f"d{k}"].date_added for k in range(len(dates))] == list(dates.values())
    assert [(got[f"t{k}"].duration_minutes, got[f"t{k}"].seasons) for k in range(len(durations))] == list(durations.values())
    assert (got["lists"].countries, got["lists"].genres, got["lists"].release_year) == (["France", "Peru"], [], 1999)
    assert got["d0"].release_year is None


def test_shared_titles_ignore_case_and_white_space(spark):
    rows = [("b", "The  Sea", 1990), ("a", " the\tsea ", 1990), ("c", "The Sea", 1991), ("d", "Thé Sea", 1990), ("e", "x", 0), ("f", "x", 0), ("g", " ", 5), ("h", "", 5)]
    found = titles.shared_titles(made_up_catalogue(spark, *[dict(zip(("key", "title", "release_year"), r)) for r in rows])).collect()
    assert [tuple(r) for r in found] == [("the sea", 1990, ["a", "b"])]


def test_genre_shares(spark, sf01):
    rows = [("a", "France, Peru", "Drama, Comedy,Drama"), ("b", "France", ""), ("c", "France", "Drama"), ("d", "", "Drama")]
    small = made_up_catalogue(spark, *[dict(zip(("key", "country", "listed_in"), r)) for r in rows])
    for catalogue in (small, catalog.compact_latest_per_key(spark, sf01)):
        total, pairs = Counter(), Counter()
        for r in catalogue.select("country", "listed_in").collect():
            for c in entries(r.country):
                total[c] += 1
                pairs.update((c, g) for g in entries(r.listed_in))
        got = {(r.country, r.genre): (r.titles, r.share) for r in titles.genre_shares(catalogue).collect()}
        assert got == {(c, g): (n, pytest.approx(n / total[c])) for (c, g), n in pairs.items()}


def test_revisions_and_field_changes_follow_the_history(spark, sf01):
    per_key, per_day = defaultdict(dict), defaultdict(list)
    for v in catalog.title_change_history(spark, sf01).collect():
        state = tuple(v[f] for f in RECORD_FIELDS)
        per_key[v.key][v.version] = (state, v.valid_from)
        per_day[v.key, v.valid_from.date()].append(state)
    got = {(r.key, r.day): (r.revisions, r.distinct_states) for r in titles.key_revision_rate(spark, sf01).collect()}
    assert got == {k: (len(s), len(set(s))) for k, s in per_day.items()}
    want = Counter()
    for key, versions in per_key.items():
        for n in range(2, len(versions) + 1):
            (old, _), (new, at) = versions[n - 1], versions[n]
            want.update((key, n, f, str(a), str(b), at) for f, a, b in zip(RECORD_FIELDS, old, new) if a != b)
    assert want and Counter(tuple(r) for r in titles.title_field_changes(spark, sf01).collect()) == want


def test_only_versions_with_a_neighbour_are_paired(spark, sf01):
    versions = catalog.title_change_history(spark, sf01).localCheckpoint()
    plan = titles.field_changes(versions)._jdf.queryExecution().optimizedPlan().toString()
    assert "NOT is_current" in plan and "> 1)" in plan


def test_states_are_counted_without_shuffling_their_texts_again(spark, sf01, text_shuffles):
    assert text_shuffles(titles.key_revision_rate(spark, sf01)) == 1


def test_catalogues_are_compared_key_by_key(spark, sf01):
    topic = made_up_catalogue(spark, {"key": "a", "title": "x"}, {"key": "b", "title": "x"}, {"key": "c", "source_timestamp": "then"})
    feed = made_up_catalogue(spark, {"key": "a", "title": "x", "source_offset": 9}, {"key": "b", "title": "X", "rating": "G"}, {"key": "d"})
    got = {r.key: (r.status, r.differing_fields) for r in titles.compare_catalogues(topic, feed).collect()}
    assert got == {"a": ("same", []), "b": ("different", ["title", "rating"]), "c": ("only_topic", None), "d": ("only_feed", None)}
    keys = {r.key for r in titles.reconcile_catalogues(spark, sf01).where("status != 'only_feed'").collect()}
    assert keys == {r.key for r in catalog.compact_latest_per_key(spark, sf01).select("key").collect()}
