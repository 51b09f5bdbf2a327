"""Queries that SQL can state directly, compared with their reference SQL run in DuckDB."""

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from enrichkit.plans import enrichment, monitoring, offsets, streams

CASES = [
    (monitoring.partition_profile, monitoring.PARTITION_PROFILE_SQL),
    (monitoring.redelivered_offsets, monitoring.REDELIVERED_OFFSETS_SQL),
    (monitoring.offset_gaps, monitoring.OFFSET_GAPS_SQL),
    (monitoring.late_records, monitoring.LATE_RECORDS_SQL),
    (monitoring.schema_version_mix, monitoring.SCHEMA_VERSION_MIX_SQL),
    (monitoring.unknown_schema_ids, monitoring.UNKNOWN_SCHEMA_IDS_SQL),
    (enrichment.format_epoch_millis, enrichment.FORMAT_EPOCH_MILLIS_SQL),
    (enrichment.drop_null_records, enrichment.DROP_NULL_RECORDS_SQL),
    (enrichment.attach_source_metadata, enrichment.ATTACH_SOURCE_METADATA_SQL),
    (enrichment.safe_string, enrichment.SAFE_STRING_SQL),
    (enrichment.first_token, enrichment.FIRST_TOKEN_SQL),
    (enrichment.safe_int, enrichment.SAFE_INT_SQL),
    (enrichment.project_fields, enrichment.PROJECT_FIELDS_SQL),
    (streams.enrich_decoded_feed, enrichment.ENRICH_DECODED_FEED_SQL),
    (offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
    (streams.committed_offsets, streams.COMMITTED_OFFSETS_SQL),
    (streams.topic_source, streams.TOPIC_SOURCE_SQL),
    (streams.dedupe_redeliveries, streams.DEDUPE_REDELIVERIES_SQL),
    (streams.hourly_record_counts, streams.HOURLY_RECORD_COUNTS_SQL),
]


def norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def duck(d):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ["title_topic", "title_feed", "schema_registry", "group_offsets"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return con


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, tables, query, sql):
    d = f"{data_root}/{tables}"
    df = query(spark, d)
    rel = duck(d).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    assert got == want
