"""Timestamp parsing and formatting. Everything is UTC, regardless of the session time zone.

A *timestamp string* is a valid ``yyyy-MM-dd`` date, optionally followed by a space or ``T`` and a valid
``HH:mm:ss`` time, which may have up to six fractional digits and then ``Z`` or an offset. Spark's cast
is more lenient (it accepts a bare ``2025``), so values are validated with a regex before casting.
"""

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    current_timezone,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_TIMESTAMP_PATTERN = (
    rf"\A *{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)? *\z"
)
_FIELD_WIDTHS = {"y": 4, "M": 2, "d": 2, "H": 2, "m": 2, "s": 2}
_SLASH_DATE_PATTERN = r"\A *(?:(\d{4})/(\d\d)/(\d\d)|(\d\d)/(\d\d)/(\d{4}))"


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a datetime as a UTC timestamp literal."""
    return lit(as_utc(dt))


def parse_instant(text: Column) -> Column:
    """Parse a timestamp string. The time defaults to midnight and the offset to UTC."""
    trimmed = trim(text)
    # The first condition is constant-folded at planning time, so this adds no overhead in a UTC session.
    zoned_text = (
        when(current_timezone().isin("UTC", "Etc/UTC"), text)
        .when(trimmed.rlike(rf"{_UTC_OFFSET_PATTERN}\z"), trimmed)
        .when(trimmed.contains(":"), concat(trimmed, lit("Z")))
        .otherwise(concat(trimmed, lit("T00:00:00Z")))
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), zoned_text.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """Parse the date part of a timestamp string, ignoring any time or offset."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("date"))


def normalize_date_prefix(text: Column) -> Column:
    """Rewrite a leading ``yyyy/MM/dd`` or ``MM/dd/yyyy`` as ``yyyy-MM-dd``."""
    return regexp_replace(text, _SLASH_DATE_PATTERN, "$1$6-$2$4-$3$5")


def parse_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a UTC timestamp using the first format that fully matches, ignoring surrounding spaces.

    A format must contain ``yyyy``, ``M`` and ``d``, and may contain ``H``, ``m`` and ``s``. A single letter
    matches one or two digits, and a repeated letter exactly that many; other characters are literals.
    Invalid dates or times return null.
    """
    normalized = lit(None).cast("string")
    for pattern, fields in map(_compile_format, reversed(formats)):
        captures = {
            field: regexp_extract(text, pattern, group)
            for group, field in enumerate(fields, 1)
        }
        parts = (
            lpad(captures.get(field, lit("0")), width, "0")
            for field, width in _FIELD_WIDTHS.items()
        )
        normalized = when(
            text.rlike(pattern), format_string("%s-%s-%s %s:%s:%s", *parts)
        ).otherwise(normalized)
    return transform(array(normalized), lambda value: parse_instant(value))[0]


def _compile_format(time_format: str) -> tuple[str, list[str]]:
    """Return the regex for a time format and the field letter of each capture group."""
    runs = [(character, len(list(run))) for character, run in groupby(time_format)]
    fields = [character for character, _ in runs if character in _FIELD_WIDTHS]
    has_valid_widths = (
        all(width <= _FIELD_WIDTHS.get(character, width) for character, width in runs)
        and ("y", 4) in runs
    )
    if not (
        has_valid_widths
        and {"M", "d"} <= set(fields)
        and len(set(fields)) == len(fields)
    ):
        raise ValueError(f"Not a usable time format: {time_format!r}")
    regex_parts = (
        (
            f"([0-9]{{{width},{max(width, 2)}}})"
            if character in fields
            else re.escape(character) * width
        )
        for character, width in runs
    )
    return rf"\A *{''.join(regex_parts)} *\z", fields


def format_timestamp(timestamp: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, with six fraction digits unless they are all zero."""
    since_epoch = unix_seconds(timestamp).cast("interval second")
    datetime_text = (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
        "string"
    )
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(datetime_text, when(micros > 0, fraction).otherwise(""))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def add_hours(timestamp: Column, hours: float) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + round(hours * MICROS_PER_HOUR))


def older_than(timestamp: Column, hours: float, now: datetime) -> Column:
    """Return whether a timestamp is strictly more than ``hours`` before ``now``; false for null."""
    return coalesce(timestamp < add_hours(timestamp_literal(now), -hours), lit(False))
