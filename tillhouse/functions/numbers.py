"""Lenient numeric parsing: invalid values become null and never fail a job.

A *numeric string* is an optional sign, ASCII digits with an optional decimal point, and an optional
exponent; surrounding spaces are ignored. Spark's cast also accepts ``NaN``, ``inf`` and ``3d``, so
values are validated with a regex before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, regexp_replace, when
from pyspark.sql.types import DataType

_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?=\.?\d)\d*+\.?\d*+(?:[eE][+-]?\d++)? *\z"
# Matches each mantissa digit beyond the 19 significant digits that a 64-bit integer can hold.
_EXCESS_DIGIT_PATTERN = r"(\A *[+-]?[0.]*+(?:\d\.?){19}|\G(?!\A)\.?)\d"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since NaN would otherwise pass both null and sign checks."""
    return nanvl(value, lit(None).cast("double"))


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_double(text: Column) -> Column:
    """Parse a numeric string to the nearest double, returning null on overflow."""
    return when(
        text.rlike(_NUMBER_PATTERN), non_finite_to_null(text.try_cast("double"))
    )


def parse_whole(text: Column, integer_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null for fractions, exponents and overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_truncated(text: Column) -> Column:
    """Parse a numeric string and truncate it toward zero, returning null outside the bigint range.

    A double loses precision above 2^53, so the value is cast through a decimal. Excess digits
    are zeroed first so that a long run of nines does not round up to the next integer.
    """
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = regexp_replace(text, _EXCESS_DIGIT_PATTERN, "$10").try_cast(
        "decimal(38,19)"
    )
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, decimal_value.try_cast("bigint"))
    )


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null outside the bigint range."""
    return when(value < 2.0**63, value.try_cast("bigint"))
