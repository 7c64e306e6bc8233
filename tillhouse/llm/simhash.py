"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007).

Implemented entirely with built-in Spark functions.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline_outer,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import WORD_PATTERN, let
from tillhouse.operators.joins import lookup_join

BITS = 64
# This Hamming distance covers most lightly edited copies of a text and very few unrelated texts.
NEAR_DUPLICATE_RADIUS = 6

# A term is a word's hash with the lowest four bits replaced by the word's length.
_LENGTH_MASK = 15
# Each sum packs the votes for two bits into its lower and upper 32-bit lanes.
_HALF_BITS = BITS // 2
_LANE_LOW_BITS_MASK = 1 | 1 << _HALF_BITS
# Above this average number of fingerprints per key, more tables with longer keys are used.
_KEY_LOAD = 256


def compute_fingerprints(
    docs_df: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keys`` and 64-bit ``fingerprint``.

    Each distinct lowercased word votes for the bits that are set in its hash and against the
    others. Its weight is (1 + floor(log2(occurrences))) * min(length, 15). Length is a proxy
    for rarity, so fingerprints are corpus-independent and remain comparable over time.

    A tied vote gives a 0 bit, so null, empty or blank text has fingerprint 0. Rows with equal keys
    and text are deduplicated. Null keys are treated as ordinary values, and other columns are ignored.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms_df = docs_df.select(
        *(col(key).alias(name) for key, name in zip(keys, key_aliases)),
        xxhash64("text").alias("content"),
        _extract_weighted_terms(col("text")).alias("terms"),
    ).select(*key_aliases, "content", inline_outer("terms"))
    vote_sums = [
        F.sum(
            shiftrightunsigned("hash", bit).bitwiseAND(_LANE_LOW_BITS_MASK)
            * col("weight")
        ).alias(f"ayes_{bit}")
        for bit in range(_HALF_BITS)
    ]
    # Each document's votes are aggregated map-side; only the totals are shuffled.
    votes_df = terms_df.groupBy(*key_aliases, "content").agg(
        F.sum("weight").alias("votes"), *vote_sums
    )
    packed_votes = array(*(f"ayes_{bit}" for bit in range(_HALF_BITS)))
    votes_by_bit = concat(
        transform(packed_votes, lambda packed: packed.bitwiseAND(2**_HALF_BITS - 1)),
        transform(packed_votes, lambda packed: shiftrightunsigned(packed, _HALF_BITS)),
    )
    fingerprint = aggregate(
        reverse(votes_by_bit),
        lit(0).cast("long"),
        lambda acc, count: shiftleft(acc, 1).bitwiseOR(
            when(2 * count > col("votes"), 1).otherwise(0)
        ),
    )
    return votes_df.select(
        *(col(name).alias(key) for key, name in zip(keys, key_aliases)),
        fingerprint.alias("fingerprint"),
    )


def _extract_weighted_terms(text: Column) -> Column:
    def encode_term(word: Column) -> Column:
        return (
            xxhash64(word)
            .bitwiseAND(~_LENGTH_MASK)
            .bitwiseOR(least(length(word), lit(_LENGTH_MASK)))
        )

    def build_weighted_term(terms: Column, start: Column, stop: Column) -> Column:
        weight = terms[start].bitwiseAND(_LENGTH_MASK) * length(F.bin(stop - start))
        return struct(xxhash64(terms[start]).alias("hash"), weight.alias("weight"))

    def aggregate_runs(terms: Column) -> Column:
        indices = sequence(lit(0), size(terms))
        run_boundaries = F.filter(
            indices, lambda i: ~get(terms, i).eqNullSafe(get(terms, i - 1))
        )
        return let(
            run_boundaries,
            lambda offsets: transform(
                F.slice(offsets, 2, size(offsets)),
                lambda stop, i: build_weighted_term(terms, offsets[i], stop),
            ),
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    return let(sort_array(transform(words, encode_term)), aggregate_runs)


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_pairs(
    fingerprints_df: DataFrame, radius: int = 3, num_blocks: int = 6, tile: int = 1024
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once: ``fingerprint``, ``other``, ``distance``.

    The bits are split into ``num_blocks`` blocks, and a matching pair differs in at most ``radius`` of them.
    There is one table per combination of shared blocks, and only fingerprints with the same key in a table
    are compared. The defaults give 20 tables with 32-bit keys, enough for tens of billions of
    documents. Hot keys are split into tiles of about ``tile`` fingerprints. Nulls never match.
    """
    matches_df = _find_matches(
        _group_by_fingerprint(fingerprints_df), radius, num_blocks, tile
    )
    pairs_df = matches_df.select(
        "fingerprint", explode("near.fingerprint").alias("other")
    )
    return pairs_df.filter(col("fingerprint") < col("other")).withColumn(
        "distance", hamming_distance(col("fingerprint"), col("other"))
    )


def with_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, num_blocks: int = 6, tile: int = 1024
) -> DataFrame:
    """Add ``n_near``, the count of other rows within ``radius`` bits, and ``first_near_id``, the minimum id including self.

    Uses the same search as ``find_near_pairs`` without emitting the pairs. Both columns are null for a null fingerprint.
    """
    groups_df = _group_by_fingerprint(fingerprints_df)
    neighbour_stats_df = _find_matches(groups_df, radius, num_blocks, tile).select(
        "fingerprint",
        aggregate(
            "near.n_near", lit(0).cast("long"), lambda acc, count: acc + count
        ).alias("n_near"),
        array_min("near.first_near_id").alias("first_near_id"),
    )
    totals_df = (
        groups_df.unionByName(neighbour_stats_df)
        .groupBy("fingerprint")
        .agg(
            (F.sum("n_near") - 1).alias("n_near"),
            F.min("first_near_id").alias("first_near_id"),
        )
    )
    return lookup_join(
        fingerprints_df.drop("n_near", "first_near_id"), totals_df, "fingerprint"
    )


def with_near_duplicates(fingerprints_df: DataFrame) -> DataFrame:
    """Apply ``with_neighbours`` at ``NEAR_DUPLICATE_RADIUS``. Counts the rows first to choose a sufficient key length."""
    row_count = fingerprints_df.count()
    num_blocks = NEAR_DUPLICATE_RADIUS + 2
    while row_count > _KEY_LOAD * 2 ** (
        BITS * (num_blocks - NEAR_DUPLICATE_RADIUS) // num_blocks
    ):
        num_blocks += 1
    return with_neighbours(fingerprints_df, NEAR_DUPLICATE_RADIUS, num_blocks)


def _group_by_fingerprint(fingerprints_df: DataFrame) -> DataFrame:
    """Group rows by non-null fingerprint so that duplicates are searched only once."""
    non_null_df = fingerprints_df.filter(col("fingerprint").isNotNull())
    return non_null_df.groupBy("fingerprint").agg(
        F.count("*").alias("n_near"), F.min("doc_id").alias("first_near_id")
    )


def _build_table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return a signed 64-bit mask per table, selecting the bits that its permutation would move to the front."""
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            f"A radius of {radius} needs more than {radius} and at most {BITS} blocks"
        )
    block_masks = [
        2**stop - 2**start
        for start, stop in pairwise(
            BITS * block // num_blocks for block in range(num_blocks + 1)
        )
    ]
    return [
        (sum(shared_masks) + 2**63) % 2**64 - 2**63
        for shared_masks in combinations(block_masks, num_blocks - radius)
    ]


def _find_matches(
    groups_df: DataFrame, radius: int, num_blocks: int, tile: int
) -> DataFrame:
    """Return rows of a ``fingerprint`` and a ``near`` array of matching groups. Each match appears once across its rows."""
    masks = lit(_build_table_masks(radius, num_blocks)).cast("array<long>")
    fingerprint = col("fingerprint")
    keys = transform(masks, lambda mask: fingerprint.bitwiseAND(mask))
    entries_df = groups_df.select("*", posexplode(keys).alias("table", "key"))
    shared_keys_df = (
        entries_df.groupBy("table", "key")
        .count()
        .filter(col("count") > 1)
        .select("table", "key", ceil(col("count") / tile).alias("tiles"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the per-table explode, so it would broadcast all tables.
    entries_df = lookup_join(
        entries_df, shared_keys_df.hint("merge"), ["table", "key"], "inner"
    )
    tiles_df = entries_df.groupBy(
        "table", "key", pmod(xxhash64(fingerprint), "tiles").alias("tile")
    ).agg(collect_list(struct(*groups_df.columns)).alias("members"))
    probes_df = entries_df.select(
        fingerprint,
        "table",
        "key",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
    )

    def is_first_match(member: Column) -> Column:
        differences = transform(
            masks,
            lambda mask: fingerprint.bitwiseXOR(member["fingerprint"]).bitwiseAND(mask),
        )
        within_radius = hamming_distance(fingerprint, member["fingerprint"]).between(
            1, radius
        )
        return within_radius & (array_position(differences, 0) == col("table") + 1)

    candidates_df = lookup_join(
        probes_df, tiles_df.hint("merge"), ["table", "key", "tile"], "inner"
    )
    return candidates_df.select(
        fingerprint, F.filter("members", is_first_match).alias("near")
    )
