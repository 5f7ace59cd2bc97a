"""Splitting delimited text into typed fields.

Every helper returns a Column, so parsing stays inside whole-stage codegen
and Catalyst can prune and push down around it. Parsers come in two modes:
permissive (an unparsable field gives NULL) and strict (the job fails on the
first bad value, through ``raise_error``). Neither depends on the session's
ANSI setting, because fields are read with ``get`` and numbers are checked by
pattern before any cast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal integer: ASCII digits only, optional minus sign, no spaces.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Plain decimal number: digits, optionally a point and more digits, optional sign.
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# Compact UTC time stamp yyyyMMddHHmmssSSS.
COMPACT_TIME_PATTERN = r"^[0-9]{17}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """All fields of ``line`` split on the literal ``sep``, trailing empty fields kept."""
    return F.split(_col(line), re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array; NULL when the line is shorter."""
    return F.get(fields, index)


def nth_field(line: Column | str, sep: str, index: int) -> Column:
    """Field ``index`` (0-based) of ``line`` split on the literal ``sep``, without splitting it all.

    Only the text up to the field is scanned, so this is the cheap way to
    pull one early field out of a long line. NULL when the line is shorter.
    """
    line = _col(line)
    upto = F.substring_index(line, sep, index + 1)
    if index == 0:
        return upto
    exists = F.substring_index(line, sep, index) != line
    return F.when(exists, F.substring_index(upto, sep, -1))


def field_count(fields: Column) -> Column:
    """Number of fields of a split array; NULL for a NULL line."""
    return F.when(fields.isNotNull(), F.size(fields))


def parse_long(text: Column | str, kind: str = "bigint") -> Column:
    """Decimal integer text to a number, NULL when it is not a plain integer or out of range."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def parse_int(text: Column | str) -> Column:
    """Decimal integer text to INT, NULL unless it is a plain integer that fits."""
    return parse_long(text, "int")


def parse_double(text: Column | str) -> Column:
    """Decimal number text to DOUBLE, NULL unless it is a plain decimal number."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_compact_time(text: Column | str) -> Column:
    """``yyyyMMddHHmmssSSS`` in UTC to TIMESTAMP; NULL unless it is 17 digits of a real time."""
    text = _col(text)
    whole_seconds = F.try_to_timestamp(
        F.concat(F.substring(text, 1, 14), F.lit("Z")), F.lit("yyyyMMddHHmmssX")
    )
    millis = F.substring(text, 15, 3).cast("bigint")
    return F.when(
        text.rlike(COMPACT_TIME_PATTERN),
        F.timestamp_micros(F.unix_micros(whole_seconds) + millis * 1000),
    )


def strict(value: Column, ok: Column, message: str) -> Column:
    """``value`` where ``ok`` holds; otherwise fail the job with ``message``."""
    return F.when(ok, value).otherwise(F.raise_error(F.lit(message)))
