"""Strict integer parsing for year fields."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, ByteType

# An optional sign followed by ASCII digits and nothing else.
PLAIN_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


@lru_cache(maxsize=1)
def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII counterpart.

    Built from the Unicode database rather than typed in: the characters of
    general category Nd, each mapped to the digit it stands for.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def fold_decimal_digits(s: Column) -> Column:
    """Replace every Unicode decimal digit by the ASCII digit of the same value."""
    src, dst = _decimal_digit_table()
    return F.translate(s, src, dst)


def parse_int_strict(s: Column) -> Column:
    """A string read as a signed 32-bit int, or null.

    Accepts an optional sign and one or more decimal digits only: no spaces,
    points, exponents or trailing newline; values outside the int range give
    null instead of failing the query.
    """
    folded = fold_decimal_digits(s)
    return F.when(folded.rlike(PLAIN_INTEGER_PATTERN), folded.try_cast("int"))


def safe_int(c: Column, data_type=None) -> Column:
    """A field read as an int: ints pass, text is parsed strictly, else 0.

    ``data_type`` is the column's Spark type when known; integer columns skip
    the text path entirely.
    """
    if isinstance(data_type, (IntegerType, ShortType, ByteType)):
        return F.coalesce(c.cast("int"), F.lit(0))
    if isinstance(data_type, LongType):
        return F.coalesce(c.try_cast("int"), F.lit(0))
    return F.coalesce(parse_int_strict(c.cast("string")), F.lit(0))


def int_parse_failed(c: Column) -> Column:
    """True for non-null text that :func:`safe_int` turns into 0 because it does not parse."""
    return F.coalesce(c.isNotNull() & parse_int_strict(c.cast("string")).isNull(), F.lit(False))
