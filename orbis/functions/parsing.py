"""Column expressions that parse raw comma-separated text.

All parsing stays in JVM expressions (regular expressions and ``try_cast``),
inside whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a quote-aware line: a double-quoted run in which "" stands for
# one quote, or an unquoted run without commas or quotes.  The quantifiers are
# possessive so that Java's engine consumes each run without keeping
# backtracking state per character (descriptions can be thousands long).
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_WELL_QUOTED = r"^(?:" + _FIELD + r")(?:,(?:" + _FIELD + r"))*+\z"
_FIELD_AFTER_COMMA = r",(" + _FIELD + r")"

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
UNSIGNED_DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
MINUTE_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
BLANK = r"^\s*\z"


def split_plain(line: Column) -> Column:
    """Split at every comma, with no quote handling; keeps empty trailing fields."""
    return F.split(line, ",", -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i`` of a split line, null when the line is shorter."""
    return F.get(fields, i)


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK)


def digits_as(text: Column, spark_type: str, signed: bool = True) -> Column:
    """An ASCII digit run (optionally signed) read as ``spark_type``.

    Null for anything else -- surrounding spaces, decimals, empty text -- and
    for values that overflow the type.
    """
    pattern = SIGNED_DIGITS if signed else UNSIGNED_DIGITS
    return F.when(text.rlike(pattern), text.try_cast(spark_type))


def plain_decimal(text: Column) -> Column:
    """A plain decimal number (optional sign, digits, optional point) as double."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def utc_minute_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM`` read as a UTC instant; null if malformed or impossible."""
    return F.when(
        text.rlike(MINUTE_TIMESTAMP),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm Z")),
    )


def is_well_quoted(line: Column) -> Column:
    """True when the line splits cleanly into quoted and unquoted fields."""
    return line.rlike(_WELL_QUOTED)


def split_quoted(line: Column) -> Column:
    """Quote-aware split of a well-quoted line into unquoted field values.

    A comma is prepended so that every field is matched together with the
    comma before it; quoted fields lose their enclosing quotes and ``""``
    becomes ``"``.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
