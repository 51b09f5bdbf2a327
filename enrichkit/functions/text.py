"""Text cleaning rules applied to record fields and keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast list made only of commas: one or more, nothing else.
COMMA_ONLY_PATTERN = r"\A,+\z"


def safe_string(c: Column) -> Column:
    """Null becomes ``''``; any other value its text, unchanged."""
    return F.coalesce(c.cast("string"), F.lit(""))


def first_token(c: Column) -> Column:
    """The text before the first comma, untrimmed; ``''`` for null or empty.

    ``' A ,B'`` gives ``' A '``, ``',B'`` and ``', '`` give ``''`` and a value
    without commas is returned whole.  A value made only of commas also gives
    ``''`` here; :func:`is_comma_only` flags it so the record can be rejected.
    """
    return F.substring_index(safe_string(c), ",", 1)


def is_comma_only(c: Column) -> Column:
    """True when the value is one or more commas and nothing else.

    Null and ``''`` give false, never null, so negating it keeps those rows.
    """
    return F.coalesce(c.rlike(COMMA_ONLY_PATTERN), F.lit(False))


def decode_key(key: Column) -> Column:
    """Key bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(key.cast("string"))


def encode_key(key: Column) -> Column:
    """Key text as UTF-8 bytes; null stays null."""
    return key.cast("binary")
