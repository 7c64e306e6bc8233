"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_utf8(column: str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` and its lambdas refer to it."""
    return transform(array(value), lambda x: body(x))[0]


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic holdout fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds
