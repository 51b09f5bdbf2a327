"""The framed-Avro codec: fixed byte vectors, error kinds and mixed schema versions."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

import avro_oracle
from enrichkit.avro_schema import parse_record_schema
from enrichkit.functions import avro_arrow
from enrichkit.functions.avro import decode_framed, encode_field, encode_framed, frame_header

RAW = (
    '{"type":"record","name":"Movie","fields":[{"name":"title","type":"string"},'
    '{"name":"cast","type":["null","string"]},{"name":"country","type":["null","string"]},'
    '{"name":"date_added","type":["null","string"]},{"name":"release_year","type":"int"},'
    '{"name":"rating","type":["null","string"]},{"name":"duration","type":["null","string"]},'
    '{"name":"listed_in","type":["null","string"]},{"name":"description","type":["null","string"],"default":null}]}'
)
# An older version of our own: no description, an extra field.
OLD = (
    '{"type":"record","name":"Movie","fields":[{"name":"title","type":"string"},'
    '{"name":"cast","type":["null","string"]},{"name":"extra","type":"long"}]}'
)
READER = (
    '{"type":"record","name":"Movie","fields":[{"name":"title","type":"string"},'
    '{"name":"cast","type":["null","string"]},{"name":"description","type":["null","string"],"default":null}]}'
)
RAW_BODY = bytes.fromhex("02410206422c430000c81f00000000")


def values_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("value", BinaryType(), True)]))


def test_header_bytes():
    assert frame_header(258) == bytes.fromhex("0000000102")


@pytest.mark.parametrize("engine", ["arrow", "expressions"])
def test_decode_raw_record(spark, engine):
    schema = parse_record_schema(RAW)
    df = values_df(spark, [frame_header(258) + RAW_BODY])
    row = decode_framed(df, "value", {258: schema}, engine=engine).first()
    assert row.decode_error is None and row.schema_id == 258
    assert (row.title, row.cast, row.country, row.release_year, row.description) == ("A", "B,C", None, 2020, None)


@pytest.mark.parametrize("engine", ["arrow", "expressions"])
def test_error_kinds(spark, engine):
    schema = parse_record_schema(RAW)
    good = frame_header(258) + RAW_BODY
    values = [
        None,
        b"",
        b"\x00\x00\x01",
        b"\x01" + good[1:],
        frame_header(999) + RAW_BODY,
        good[:-3],
        frame_header(258) + b"\x02\x41\x04" + RAW_BODY[3:],  # cast branch index 2 of a two-branch union
        b'{"title": "x"}',
    ]
    out = decode_framed(values_df(spark, values), "value", {258: schema}, engine=engine).collect()
    assert [r.decode_error for r in out] == [None, "short", "short", "bad_magic", "unknown_schema", "bad_body", "bad_body", "bad_magic"]


def test_encode_vectors(spark):
    from enrichkit.avro_schema import FieldType

    df = spark.range(1).select(
        F.hex(encode_field(F.lit(3_000_000_000).cast("bigint"), FieldType("long", 0))).alias("a"),
        F.hex(encode_field(F.lit(-1), FieldType("int"))).alias("b"),
        F.hex(encode_field(F.lit("ë"), FieldType("string"))).alias("c"),
        F.hex(encode_field(F.lit(None).cast("string"), FieldType("string", 0))).alias("d"),
    )
    r = df.first()
    assert (r.a, r.b, r.c, r.d) == ("0280F882AD16", "01", "04C3AB", "00")


def test_encode_raw_record_matches_bytes(spark):
    schema = parse_record_schema(RAW)
    df = spark.range(1).select(
        F.lit("A").alias("title"),
        F.lit("B,C").alias("cast"),
        *[F.lit(None).cast("string").alias(n) for n in ("country", "date_added", "rating", "duration", "listed_in", "description")],
        F.lit(2020).alias("release_year"),
    )
    value = df.select(encode_framed({f.name: F.col(f.name) for f in schema.fields}, schema, 258).alias("v")).first().v
    assert bytes(value) == frame_header(258) + RAW_BODY


def test_round_trip_against_oracle(spark):
    # made-up records with awkward text for the test
    schema = parse_record_schema(RAW)
    rows = [
        ("", None, "ÅÉ\nx", None, 0, "", None, "a" * 300, "z" * 70_000),
        ("t", ",,", None, "2024", -2147483648, None, " ", None, None),
        ("日本", "x, y", "", "", 2147483647, "r", "d", "l", ""),
    ]
    cols = [f.name for f in schema.fields]
    df = spark.createDataFrame(rows, "title string, cast string, country string, date_added string, release_year int, rating string, duration string, listed_in string, description string")
    enc = df.select(encode_framed({c: F.col(c) for c in cols}, schema, 7).alias("value"))
    for r, (value,) in zip(rows, enc.collect()):
        err, sid, vals = avro_oracle.decode_framed(bytes(value), {7: RAW})
        assert err is None and sid == 7
        assert tuple(vals[c] for c in cols) == r
    back = decode_framed(enc, "value", {7: schema}).select(*cols).collect()
    assert [tuple(b) for b in back] == rows


@pytest.mark.parametrize("engine", ["arrow", "expressions"])
def test_mixed_versions_resolve_to_reader(spark, engine):
    old, raw, reader = parse_record_schema(OLD), parse_record_schema(RAW), parse_record_schema(READER)
    v_old = frame_header(1) + b"\x02\x41" + b"\x02\x02B" + b"\x80\x01"
    v_raw = frame_header(2) + RAW_BODY
    df = values_df(spark, [v_old, v_raw])
    out = decode_framed(df, "value", {1: old, 2: raw}, reader=reader, engine=engine)
    assert out.columns[-3:] == ["title", "cast", "description"]
    rows = out.collect()
    assert [(r.schema_id, r.title, r.cast, r.description) for r in rows] == [(1, "A", "B", None), (2, "A", "B,C", None)]
    assert "extra" not in out.columns


def test_decode_matches_oracle_on_topic(spark, sf01):
    from enrichkit.sources.registry import load_registry, subject_schemas
    from enrichkit.sources.topic import read_registry, read_topic

    reg = read_registry(spark, sf01)
    schemas = subject_schemas(reg, "title-events-value")
    texts = {s.schema_id: s.text for s in load_registry(reg, ["title-events-value"])}
    fields = ["title", "cast", "country", "date_added", "release_year", "rating", "duration", "listed_in", "description", "kind"]
    rows = decode_framed(read_topic(spark, sf01), "value", schemas).select("value", "decode_error", *fields).collect()
    assert len(rows) > 0
    for r in rows:
        err, _, vals = avro_oracle.decode_framed(None if r.value is None else bytes(r.value), texts)
        assert r.decode_error == err
        if vals is not None:
            assert tuple(r[f] for f in fields) == tuple(vals.get(f) for f in fields)


def test_encoders_agree_on_topic(spark, sf01):
    from enrichkit.plans import enrichment

    schema = enrichment.output_schema(spark, sf01)
    enriched = enrichment.enrich_records(spark, sf01)
    cols = {f.name: F.col(f.name) for f in schema.fields}
    both = enriched.select(
        encode_framed(cols, schema, 1057, engine="arrow").alias("a"),
        encode_framed(cols, schema, 1057, engine="expressions").alias("e"),
    )
    assert both.where(~F.col("a").eqNullSafe(F.col("e"))).count() == 0
    assert both.count() == enriched.count()


def test_fail_mode_stops_at_a_bad_value(spark):
    schema = parse_record_schema(RAW)
    good = values_df(spark, [frame_header(258) + RAW_BODY, None])
    assert decode_framed(good, "value", {258: schema}, on_error="fail").where(F.col("decode_error").isNull()).count() == 2
    bad = values_df(spark, [frame_header(258) + RAW_BODY, b"\x01\x02"])
    with pytest.raises(Exception, match="undecodable value: short"):
        decode_framed(bad, "value", {258: schema}, on_error="fail").collect()


def peak_of(parts):
    """Most memory that numpy and Python hold while the parts are made and dropped one by one."""
    tracemalloc.start()
    for _ in parts:
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_long_values_are_coded_in_parts():
    """A batch of long values gives the same rows as short ones do, in the memory of a few parts."""
    schema = parse_record_schema(RAW)
    text = "é" * 50_000  # made up for the test
    records = [dict.fromkeys(schema.names) | {"title": f"t{i}", "country": text if i % 7 else None, "release_year": i} for i in range(700)]
    kinds = {"string": pa.string(), "int": pa.int32()}
    batch = pa.array(records, pa.struct([(f.name, kinds[f.type.kind]) for f in schema.fields]))
    fields = avro_arrow.output_fields({258: schema}, None)

    encoded = pa.concat_arrays(list(avro_arrow.encode_parts(iter([batch, batch.slice(0, 0)]), schema, 258)))
    assert encoded.equals(avro_arrow.encode_batch(batch, schema, 258))
    decoded = [row for part in avro_arrow.decode_parts(iter([encoded]), {258: schema}, fields) for row in part.to_pylist()]
    assert decoded == [record | {"_error": None, "_schema_id": 258} for record in records]

    assert peak_of(avro_arrow.encode_parts(iter([batch]), schema, 258)) < encoded.nbytes / 2
    assert peak_of(avro_arrow.decode_parts(iter([encoded]), {258: schema}, fields)) < encoded.nbytes / 2
