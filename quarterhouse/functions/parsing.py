"""Parse raw strings into typed values. Invalid input returns null and never fails a job.

Each cast is guarded by a regex, because Spark's casts accept values that are invalid in a feed
(`NaN`, `1d`, seven-digit years) and because a failed cast is far slower than a failed match.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

_INTEGER_PATTERN = r"^\s*[+-]?\d+(\.\d*)?\s*\z"
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_YEAR_PREFIX_PATTERN = r"^\s*(?!0000)\d{4}(-|\s*\z)"
_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating fractions (`2.0` is 2, `-1.9` is -1); no exponents."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_money(text: Column) -> Column:
    """Parse an amount such as `$1,250.00`. The dollar sign does not identify the currency."""
    return parse_double(replace(replace(text, lit("$")), lit(",")))


def parse_flag(text: Column) -> Column:
    """Parse `t` as true and `f` as false. Anything else, including `T`, `true` and `1`, is null."""
    return when(text == "t", True).when(text == "f", False)


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date. A missing month or day is 1; any time is ignored."""
    # Fast path: nearly every row of the largest table passes this check, which is cheaper than
    # the regex.
    is_standard_format = (instr(text, "-") == len("yyyy-")) & (text >= "0001")
    return when(
        is_standard_format | text.rlike(_YEAR_PREFIX_PATTERN), text.try_cast("date")
    )


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp and convert it to UTC. Input with no offset is treated as UTC.

    The result is a `timestamp_ntz`, so derived values do not depend on the session time zone.
    """
    with_seconds = regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
    epoch_micros = unix_micros(with_seconds.try_cast("timestamp_ltz"))
    utc_time = timestamp_add(
        "MICROSECOND", epoch_micros, lit("1970").cast("timestamp_ntz")
    )
    return when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), utc_time)


def normalize_category(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label of the first keyword found in `text` (ignoring ASCII case), else `text`."""
    matches = [
        when(text.rlike(rf"(?i)\Q{keyword}\E"), label)
        for keyword, label in labels.items()
    ]
    return coalesce(*matches, text)
