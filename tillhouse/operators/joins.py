"""Joins that tolerate key skew and avoid shuffling a large table for a small batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the bitmap built by ``split_by_key_bitmap``.
_BITMAP_WORDS = 2**19


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be heavily skewed, to ``lookup_df`` using null-safe equality.

    No join hint is used: Spark broadcasts ``lookup_df`` only if it is below the broadcast threshold.
    Otherwise, adaptive query execution splits the skewed partitions of ``rows`` across tasks. It does
    so only when both sides come straight from a shuffle, which is not true of a typical ``lookup_df``
    that was just grouped by the same key. A null-safe comparison hashes differently from a grouping,
    so each side gets its own shuffle and skew handling still applies. For the same reason, neither
    side may itself be a ``lookup_join`` on the same keys.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``."""
    return lookup_join(rows, lookup_df.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup_df``."""
    return lookup_join(rows, lookup_df.select(*keys), keys, "left_anti")


def prune_to_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys that a batch references, before joining the batch to it.

    An outer join cannot broadcast its preserved side, so a direct ``lookup_join`` would shuffle
    the whole table even for a tiny batch. Here Spark can broadcast the batch's keys if they are
    below the broadcast threshold, and then only scans the table. Null keys never match.
    """
    return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def split_by_key_bitmap(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``lookup_df`` and definite non-matches.

    Only a bitmap of the hashed keys is broadcast, and its size is bounded however large ``lookup_df`` is.
    False positives increase as the bitmap fills, so the possible matches still need an exact join.
    """
    cast_keys = lookup_df.select(
        *(col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys)
    )
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = cast_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
        ~may_match
    ).drop("_word", "_bits")
