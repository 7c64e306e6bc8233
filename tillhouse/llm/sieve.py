"""A bitmap prefilter that avoids shuffling unmatched texts in selective joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.runtime.scratch import materialize

_KEYS_PER_WORD = 2
_MAX_WORDS = 2**20


def build_bitmap_filter(df: DataFrame, join_key: str) -> Callable[[str], Column]:
    """Build a membership test for a materialized table's keys, with no false negatives and about 1 in 30 false positives.

    The bitmap is capped at 8 MB. Beyond two million keys the false positive rate rises, which
    costs time but never changes the result of the exact join that must follow.
    """
    num_words = min(df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)

    def word_index(column: str) -> Column:
        return pmod(shiftright(xxhash64(column), 6), lit(num_words))

    def bit_index(column: str) -> Column:
        return xxhash64(column).bitwiseAND(63).cast("int")

    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index(join_key))
    masks_df = df.select(word_index(join_key).alias("id"), bit_mask.alias("bits"))
    zero_words_df = df.sparkSession.range(num_words).withColumn(
        "bits", lit(0).cast("long")
    )
    words_df = (
        masks_df.unionByName(zero_words_df)
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
    )
    bitmap_df = materialize(
        words_df.agg(
            sort_array(collect_list(struct("id", "bits")))["bits"].alias("bits")
        )
    )
    return (
        lambda column: bit_get(
            get(bitmap_df.scalar(), word_index(column).cast("int")), bit_index(column)
        )
        == 1
    )
