"""Represent doubles as scaled integers, so a term can be subtracted from a sum exactly.

Every double equals ``units * 2**scale`` for integer *units* and *scale*. Units with the same scale
are summed as integers, so the result has no rounding error and is order-independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, log2, nanvl, signum

# IEEE 754 doubles: significand bits, exponent of the smallest subnormal, and exponent of infinity.
_PRECISION = 53
_LEAST_SCALE = -1074
_INFINITE_SCALE = 1024


def split(value: Column) -> tuple[Column, Column]:
    """Decompose a non-NaN double into ``(scale, units)``. Infinity is one unit at a reserved scale."""
    unclamped_scale = floor(log2(F.abs(value))) - _PRECISION
    scale = least(
        greatest(unclamped_scale, lit(_LEAST_SCALE)), lit(_INFINITE_SCALE)
    ).cast("int")
    return scale, nanvl(value / F.pow(2.0, scale), signum(value)).cast("bigint")


def units_to_double(scale: Column, units: Column) -> Column:
    """Return the double nearest to ``units * 2**scale``."""
    return units.cast("double") * F.pow(2.0, scale)
