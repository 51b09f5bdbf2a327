"""Scalar cleaning rules: the edge cases each rule must get right."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from enrichkit.functions.numeric import int_parse_failed, safe_int
from enrichkit.functions.text import decode_key, encode_key, first_token, is_comma_only, safe_string
from enrichkit.functions.time import format_epoch_millis


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("c", dtype, True)]))


def test_safe_string(spark):
    df = one_col(spark, [None, "", " a ", "2020", "Zoë\n"], StringType())
    assert [r[0] for r in df.select(safe_string(F.col("c"))).collect()] == ["", "", " a ", "2020", "Zoë\n"]


def test_safe_int_text(spark):
    good = {"+7": 7, "007": 7, "-2147483648": -2147483648, "2147483647": 2147483647, "١٢": 12, "-0": 0}
    bad = [None, "", "abc", " 12", "12 ", "12\n", "12.0", "1e3", "2147483648", "-2147483649", "+", "n/a", "1999.0"]
    values = list(good) + bad
    out = one_col(spark, values, StringType()).select(safe_int(F.col("c")).alias("y")).collect()
    assert [r.y for r in out] == list(good.values()) + [0] * len(bad)


def test_safe_int_numbers(spark):
    ints = one_col(spark, [None, 2020, -5], IntegerType())
    assert [r[0] for r in ints.select(safe_int(F.col("c"), IntegerType())).collect()] == [0, 2020, -5]
    longs = one_col(spark, [2020, 2**40], LongType())
    assert [r[0] for r in longs.select(safe_int(F.col("c"), LongType())).collect()] == [2020, 0]


def test_int_parse_failed(spark):
    df = one_col(spark, [None, "0", "x", " 1", "12"], StringType())
    assert [r[0] for r in df.select(int_parse_failed(F.col("c"))).collect()] == [False, False, True, True, False]


def test_first_token_and_comma_only(spark):
    values = [None, "", "A, B", "A", "A,", " A ,B", ",B", ", ", ",", ",,,"]
    df = one_col(spark, values, StringType()).select(first_token(F.col("c")).alias("t"), is_comma_only(F.col("c")).alias("k"))
    rows = df.collect()
    assert [r.t for r in rows] == ["", "", "A", "A", "A", " A ", "", "", "", ""]
    assert [r.k for r in rows] == [False, False, False, False, False, False, False, False, True, True]


@pytest.mark.parametrize(
    "zone,ms,text",
    [
        ("UTC", 0, "1970-01-01 00:00:00"),
        ("UTC", -1, "1969-12-31 23:59:59"),
        ("UTC", 1704067207999, "2024-01-01 00:00:07"),
        ("America/New_York", 1710053999000, "2024-03-10 01:59:59"),
        ("America/New_York", 1710054000000, "2024-03-10 03:00:00"),
        ("America/New_York", 1730611800000, "2024-11-03 01:30:00"),
        ("America/New_York", 1730615400000, "2024-11-03 01:30:00"),
    ],
)
def test_format_epoch_millis(spark, zone, ms, text):
    df = one_col(spark, [ms], LongType())
    assert df.select(format_epoch_millis(F.col("c"), zone)).first()[0] == text


def test_format_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, [1710037800000], LongType())
        assert df.select(format_epoch_millis(F.col("c"))).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_keys(spark):
    from pyspark.sql.types import BinaryType

    df = one_col(spark, [None, b"sh1", b"sh\xff2", "zoë".encode()], BinaryType())
    rows = df.select(decode_key(F.col("c")).alias("k")).select("k", F.hex(encode_key(F.col("k"))).alias("h")).collect()
    assert [r.k for r in rows] == [None, "sh1", "sh�2", "zoë"]
    assert [r.h for r in rows] == [None, "736831", "7368EFBFBD32", "7A6FC3AB"]
