"""String expressions shared by readers and reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    char,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    nullif,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    when,
)

# Every Unicode whitespace character; the last one is the ideographic space.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
_MAX_FOLDER_NAME_CHARS = 48


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in order and comma-separated, or null if none match."""
    names = [when(condition, lit(name)) for name, condition in conditions.items()]
    return empty_to_null(concat_ws(",", *names))


def sanitize_folder_name(text: Column) -> Column:
    """Make a folder name valid on any storage system: long or unsafe names become a sanitized prefix plus a hash."""
    sanitized = regexp_replace(
        substring(text, 1, _MAX_FOLDER_NAME_CHARS), "[^A-Za-z0-9-]", "-"
    )
    return when(sanitized == text, text).otherwise(
        concat(sanitized, lit("_"), md5(text))
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` character escapes, as used in partition folder names, in a single pass.

    ``url_decode`` would also turn ``+`` into a space and fail on a stray ``%``.
    """

    def decode_segment(segment: Column) -> Column:
        character = char(conv(substring(segment, 2, 2), 16, 10).cast("int"))
        decoded = concat(character, substr(segment, lit(4)))
        return when(segment.rlike(rf"\A{_PERCENT_ESCAPE_PATTERN}"), decoded).otherwise(
            segment
        )

    return array_join(
        transform(split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), decode_segment), ""
    )
