"""Exact Jaccard self-join on word n-grams using vertical partitioning (Rong et al., 2017).

The n-grams (shingles) are ordered by 64-bit hash, and the hash space is partitioned into fragments.
The overlap of two documents is computed per fragment and then summed. Three optimizations reduce
the number of candidate pairs without introducing false negatives:

1. Identical sets are deduplicated, and sets with too many shingles unique to them are pruned.
2. Prefix and positional filtering: a pair must share one of its rarest shingles, at a position early
   enough to reach the threshold (Xiao et al., 2008).
3. Sets that share a prefix shingle are first compared with a single leader. After that, only sets in
   different components are compared, so a large cluster of near-duplicates takes linear work.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    to_list_array,
    folded_words,
    hash_ngrams,
    iter_batch_slices,
    hash_words,
)
from tillhouse.llm.sieve import build_bitmap_filter
from tillhouse.llm.steps import run_steps, materialize_step
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

# The first filter extends each prefix by this percentage of the set, beyond the shingles a match may lack.
_MARGIN_PERCENT = 10
_POSTINGS_PER_TILE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    ASCII letters are lowercased. A text with fewer than ``width`` words is a single shingle, and a
    text with no words matches nothing. The hash space is split into ``2**fragment_bits`` fragments.
    """

    width: int = 5
    percent: int = 80
    fragment_bits: int = 2

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100 or self.fragment_bits < 1:
            raise ValueError(f"Out of range: {self}")


def find_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A null, empty or blank text has no shingles and forms its own component. Duplicate rows are kept.
    A row with a null id is matched like any other but never supplies the component id. Other columns
    are ignored.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id"
    )


def similarity_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from rows to sets.

    A set is identified by its smallest ``doc_id``. The pairs have ``set_id``, ``other_id``, ``overlap``
    and ``jaccard``. The mapping has ``doc_id`` and ``set_id``, which is null for a text with no words.
    Near-duplicates all match each other, so ``find_components`` is far cheaper if pairs are not needed.
    """
    members, nodes, sets = _build_candidate_sets(docs, config)
    set_ids = materialize_step(
        members.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    postings = _build_postings(sets, config.percent).withColumn(
        "component", col("node")
    )
    matches = _verify_pairs(
        materialize_step(_pair_across_components(postings, config.percent)),
        sets,
        config,
    )
    pairs = _relabel_pairs(
        matches, nodes.join(set_ids, "digest").select("node", "set_id")
    ).select(
        least("a", "b").alias("set_id"),
        greatest("a", "b").alias("other_id"),
        "overlap",
        (col("overlap") / (col("sizes") - col("overlap"))).alias("jaccard"),
    )
    return pairs, lookup_join(members, set_ids, "digest").select("doc_id", "set_id")


def deduplicate(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per component, choosing the smallest id. All rows with no words are kept."""

    def flag_survivors() -> DataFrame:
        duplicates = _assign_components(docs, config).filter(col("members") > 1)
        return duplicates.select(
            "row_key", (col("row_key") == col("first_key")).alias("stays")
        ).distinct()

    survivor_flags = run_steps(docs.sparkSession, flag_survivors)
    rows = docs.select(_row_key(), struct("*").alias("row"))
    maybe_duplicate = build_bitmap_filter(survivor_flags, "row_key")("row_key")
    survivors = semi_join(
        rows.filter(maybe_duplicate), survivor_flags.filter("stays"), ["row_key"]
    ).dropDuplicates(["row_key"])
    singletons = anti_join(
        rows.filter(maybe_duplicate), survivor_flags, ["row_key"]
    ).unionByName(rows.filter(~maybe_duplicate))
    return singletons.unionByName(survivors).select("row.*")


def _row_key() -> Column:
    """Build a key that distinguishes rows by id and text."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def _build_candidate_sets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set ``digest``, a ``node`` id for each candidate digest, and the candidates' shingles."""
    texts = docs.select(col("doc_id").cast("long"), _row_key(), "text")
    prefixes = materialize_step(
        _with_shingles(texts, config.width, 100 - config.percent + _MARGIN_PERCENT)
    )
    candidates = materialize_step(_prefix_filter(prefixes, config.percent))
    full_sets = _with_shingles(
        texts.filter(build_bitmap_filter(candidates, "row_key")("row_key")),
        config.width,
        100,
    )
    sets = (
        semi_join(full_sets, candidates, ["row_key"])
        .drop("doc_id", "row_key")
        .dropDuplicates(["digest"])
    )
    # Materialize the generated ids before use so they stay stable.
    sets = materialize_step(sets.withColumn("node", monotonically_increasing_id()))
    return (
        prefixes.drop("shingles"),
        sets.select("node", "digest"),
        materialize_step(_filter_shared_shingles(sets, config.percent)),
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    members, nodes, sets = _build_candidate_sets(docs, config)
    labels = nodes.join(_cluster_sets(sets, config), "node").select(
        "digest", "component"
    )

    # Sets pruned before the join are grouped by digest, so their exact duplicates are still detected.
    group_key = struct(
        "component", when(col("component").isNull(), col("digest")).alias("digest")
    )
    nonempty_docs = lookup_join(
        members.filter(col("n_shingles") > 0), labels, "digest"
    ).withColumn("group", group_key)
    first_row = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))
    groups = nonempty_docs.groupBy("group").agg(
        first_row["doc_id"].alias("component_id"),
        first_row["row_key"].alias("first_key"),
        count("*").alias("members"),
    )
    empty_docs = members.filter(col("n_shingles") == 0).withColumn(
        "component_id", col("doc_id")
    )
    return lookup_join(nonempty_docs, groups, "group").unionByName(
        empty_docs, allowMissingColumns=True
    )


def _with_shingles(texts: DataFrame, width: int, prefix_percent: int) -> DataFrame:
    """Replace ``text`` with its set's ``digest``, ``n_shingles`` and the first ``prefix_percent``% of ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            sets = list(_iter_shingle_sets(chunk["text"], width))
            prefixes = [
                shingles[: len(shingles) * prefix_percent // 100 + 1]
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "row_key": chunk["row_key"],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "shingles": to_list_array(
                        np.concatenate(prefixes),
                        [len(shingles) for shingles in prefixes],
                    ),
                }
            )

    schema = "doc_id long, row_key string, digest binary, n_shingles long, shingles array<long>"
    return texts.mapInArrow(shingle_batches, schema)


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = folded_words(texts)
    ngram_hashes = hash_ngrams(hash_words(words), words.rows, width).view(np.int64)
    for doc_hashes in np.split(
        ngram_hashes, words.rows.searchsorted(np.arange(1, len(texts)))
    ):
        sorted_hashes = np.sort(doc_hashes[: max(len(doc_hashes) - width + 1, 1)])
        yield np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )


def _min_overlap(percent: int) -> Column:
    """Return the minimum overlap a set needs for a match, which is also the minimum size of a matching set."""
    return expr(f"(n_shingles * {percent} + 99) div 100")


def _prefix_filter(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return one ``row_key`` for each set that could match a different set.

    If a set can have at most m shingles that its match lacks, their j-th shared shingle is within
    its first m + j positions. The prefixes of two matching sets therefore overlap by at least the
    smaller set's margin, so a set with fewer prefix shingles occurring in other prefixes can be pruned.
    """
    # Track only the min and max owner of each shingle, so frequent shingles do not become hot keys.
    postings = prefixes.select(xxhash64("digest").alias("owner"), "shingles").select(
        "owner", explode("shingles")
    )
    unshared_counts = (
        postings.groupBy("col")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .filter(col("owner") == col("last"))
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )
    prefix_length = least(
        "n_shingles",
        expr(f"n_shingles * {100 - percent + _MARGIN_PERCENT} div 100 + 1"),
    )
    min_shared = greatest(floor(_min_overlap(percent) * _MARGIN_PERCENT / 100), lit(1))
    sets = prefixes.groupBy("digest", "n_shingles").agg(
        F.min("row_key").alias("row_key")
    )
    sets_with_counts = sets.withColumn("owner", xxhash64("digest")).join(
        unshared_counts, "owner", "left"
    )
    return sets_with_counts.filter(
        prefix_length - coalesce("private", lit(0)) >= min_shared
    ).select("row_key")


def _filter_shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Keep the ``shingles`` that occur in multiple sets, rarest first, and drop sets with too few to match."""
    postings = sets.select("node", explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").count().filter(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    sorted_sets = (
        lookup_join(postings, shared, "shingle", "inner")
        .groupBy("node")
        .agg(rarest_first.alias("shingles"))
    )
    return sorted_sets.join(sets.select("node", "n_shingles"), "node").filter(
        size("shingles") >= _min_overlap(percent)
    )


def _build_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Index each set by its prefix: the shingles that could be the rarest one it shares with a match."""
    prefix = F.slice(
        "shingles", 1, (size("shingles") - _min_overlap(percent) + 1).cast("int")
    )
    postings = sets.select(
        "node", "n_shingles", size("shingles").alias("shared"), prefix.alias("prefix")
    ).select(
        "node", "n_shingles", "shared", posexplode("prefix").alias("place", "shingle")
    )
    # ``rest`` is an upper bound on a pair's overlap if this is their rarest shared shingle.
    return postings.select(
        "shingle", "node", "n_shingles", (col("shared") - col("place")).alias("rest")
    )


def _cluster_sets(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` to its connected ``component``."""
    postings = _build_postings(sets, config.percent)
    leader_pairs = materialize_step(_pair_with_leaders(postings, config.percent))
    initial_components = connected_components(
        sets.select("node"), materialize_step(_verify_pairs(leader_pairs, sets, config))
    )
    initial_components = materialize_step(
        initial_components.select("node", "component")
    )
    cross_pairs = _pair_across_components(
        lookup_join(postings, initial_components, "node"), config.percent
    )
    cross_edges = _relabel_pairs(
        _verify_pairs(
            materialize_step(cross_pairs.join(leader_pairs, ["a", "b"], "left_anti")),
            sets,
            config,
        ),
        initial_components,
    )
    merged = connected_components(
        initial_components.select(col("component").alias("node")).distinct(),
        cross_edges,
    )
    return lookup_join(
        initial_components.toDF("node", "star"),
        merged.select(col("node").alias("star"), "component"),
        "star",
    )


def _relabel_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Map ``a`` and ``b`` through ``labels``, a two-column lookup table of (old, new) values."""
    for side in "ab":
        pairs = (
            lookup_join(pairs, labels.toDF(side, "label"), side)
            .drop(side)
            .withColumnRenamed("label", side)
        )
    return pairs


def _meets_threshold(overlap: Column, total_size: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (total_size - overlap)


def _filter_candidate_pairs(posting_pairs: DataFrame, percent: int) -> DataFrame:
    """Reduce postings joined to an ``other`` posting to pairs ``a`` < ``b`` that could match, with summed ``sizes``."""
    total_size = col("n_shingles") + col("other.n_shingles")
    can_match = _meets_threshold(least("rest", "other.rest"), total_size, percent)
    candidates = posting_pairs.filter((col("node") != col("other.node")) & can_match)
    pair_cols = least("node", "other.node").alias("a"), greatest(
        "node", "other.node"
    ).alias("b")
    return candidates.select(*pair_cols, total_size.alias("sizes")).distinct()


def _pair_with_leaders(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each shingle's sets with a leader: the set with the highest ``rest`` for its size, likely the original."""
    leader = F.max(
        struct(col("rest") / col("n_shingles"), "node", "n_shingles", "rest")
    )
    leaders = postings.groupBy("shingle").agg(leader.alias("other"))
    return _filter_candidate_pairs(
        lookup_join(postings, leaders, "shingle", "inner"), percent
    )


def _pair_across_components(postings: DataFrame, percent: int) -> DataFrame:
    """For each shingle, pair the sets outside its largest ``component`` with its sets in every other component."""
    multi_component_shingles = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("postings"),
        )
        .filter(col("largest.count") < col("postings"))
    )
    postings = materialize_step(
        lookup_join(postings, multi_component_shingles, "shingle", "inner")
    )
    num_tiles = ceil(col("postings") / _POSTINGS_PER_TILE)
    salted_postings = postings.select(
        "shingle",
        pmod(xxhash64("node"), num_tiles).alias("tile"),
        struct("node", "n_shingles", "rest", "component").alias("other"),
    )
    outside_largest = postings.filter(col("component") != col("largest.component"))
    replicated_postings = outside_largest.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    posting_pairs = replicated_postings.join(salted_postings, ["shingle", "tile"])
    return _filter_candidate_pairs(
        posting_pairs.filter(col("component") != col("other.component")), percent
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""

    def shingles_in_fragment(fragment: Column) -> Column:
        shift = 64 - config.fragment_bits
        return F.filter(
            "shingles", lambda shingle: shiftrightunsigned(shingle, shift) == fragment
        )

    def build_segments(side: str) -> DataFrame:
        paired_sets = semi_join(
            sets.withColumnRenamed("node", side), pairs.select(side).distinct(), [side]
        )
        segments = transform(
            sequence(lit(0), lit(2**config.fragment_bits - 1)), shingles_in_fragment
        )
        return paired_sets.select(
            side, posexplode(segments).alias("fragment", f"segment_{side}")
        )

    segment_pairs = lookup_join(
        pairs.join(build_segments("a"), "a"),
        build_segments("b"),
        ["b", "fragment"],
        "inner",
    )
    partial_overlap = size(array_intersect("segment_a", "segment_b"))
    overlaps = segment_pairs.groupBy("a", "b", "sizes").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    return overlaps.filter(
        _meets_threshold(col("overlap"), col("sizes"), config.percent)
    )
