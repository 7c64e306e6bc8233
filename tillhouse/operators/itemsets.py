"""Exact frequent pair and itemset mining over baskets of any size."""

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.runtime.scratch import checkpoint_and_measure, checkpoint_dataframe
from tillhouse.runtime.tasks import run_concurrently

MAX_SMALL_BASKET_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Distinct ``members`` (basket, item), each item's ``support`` and each basket's ``size``."""

    members: DataFrame
    supports: DataFrame
    sizes: DataFrame
    total: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str) -> "Baskets":
        """Build baskets from two non-null columns. Duplicate items within a basket are ignored."""
        members = checkpoint_dataframe(
            df.select(
                col(basket_col).alias("basket"), col(item_col).alias("item")
            ).distinct()
        )
        supports = members.groupBy("item").agg(count("*").alias("support"))
        sizes = members.groupBy("basket").agg(count("*").alias("size"))
        supports, (sizes, metrics) = run_concurrently(
            df.sparkSession,
            lambda: checkpoint_dataframe(supports),
            lambda: checkpoint_and_measure(
                sizes, total=count("*"), largest=F.max("size")
            ),
        )
        return cls(members, supports, sizes, metrics["total"], metrics["largest"] or 0)

    def pairs(
        self, min_count: int, small_basket: int = MAX_SMALL_BASKET_SIZE
    ) -> DataFrame:
        """Return item pairs ``a < b`` that co-occur in at least ``min_count`` baskets.

        Each pair has its co-occurrence count ``together``, ``support_a`` and ``support_b``.
        Infrequent items are pruned first. Pairs are then counted directly only in baskets
        of at most ``small_basket`` items, which keeps that work linear in the input. Larger baskets
        count in full too, but are only probed for candidate pairs.
        """
        frequent_items = self.supports.filter(col("support") >= min_count)
        members = semi_join(self.members, frequent_items, ["item"])
        if self.largest <= small_basket:
            pair_counts = _count_pairs_directly(members)
        else:
            large_baskets = self.sizes.filter(col("size") > small_basket)
            pair_counts = _add_large_basket_counts(
                _count_pairs_directly(anti_join(members, large_baskets, ["basket"])),
                checkpoint_dataframe(
                    lookup_join(members, large_baskets, "basket", "inner")
                ),
                min_count,
                small_basket,
            )
        return _join_item_values(
            pair_counts.filter(col("together") >= min_count), frequent_items, "support"
        )

    def itemsets(
        self, min_count: int, small_basket: int = MAX_SMALL_BASKET_SIZE
    ) -> DataFrame:
        """Return every set of two or more items that co-occur in at least ``min_count`` baskets.

        Each itemset is a sorted ``items`` array with its co-occurrence count ``together``.
        Baskets are first pruned to the items that are in some frequent pair. Parallel FP-growth
        (Li et al., 2008) then counts the itemsets in prefix trees, where identical baskets share one path.
        """
        paired_items = (
            self.pairs(min_count, small_basket)
            .select(explode(array("a", "b")).alias("item"))
            .distinct()
        )
        members = semi_join(self.members, paired_items, ["item"])
        pruned_df = members.groupBy("basket").agg(collect_list("item").alias("items"))
        pruned_df, metrics = checkpoint_and_measure(
            pruned_df.filter(size("items") > 1), baskets=count("*")
        )
        if not metrics["baskets"]:
            return pruned_df.groupBy("items").agg(count("*").alias("together"))
        num_partitions = int(
            pruned_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        model = FPGrowth(
            minSupport=(min_count - 0.5) / metrics["baskets"],
            numPartitions=num_partitions,
        ).fit(pruned_df)
        frequent_itemsets = model.freqItemsets.filter(size("items") > 1)
        return frequent_itemsets.select(
            sort_array("items").alias("items"), col("freq").alias("together")
        )


def _count_pairs_directly(members: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("pos") + 2, array_size("items"))
    return (
        members.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("pos", "a"))
        .select("a", explode(later_items).alias("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("together"))
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, large_members: DataFrame, min_count: int, tile_size: int
) -> DataFrame:
    """Add co-occurrences in large baskets to every pair that can still reach ``min_count``."""
    candidates = (
        union_by_name(
            [
                pair_counts,
                _find_large_basket_candidates(
                    large_members, min_count, tile_size
                ).withColumn("together", lit(0)),
            ]
        )
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )
    large_supports = large_members.groupBy("item").agg(count("*").alias("large"))
    viable_pairs = _join_item_values(candidates, large_supports, "large").filter(
        col("together") + least("large_a", "large_b") >= min_count
    )
    occurrences = _find_pair_occurrences(
        _orient_by_rarer_item(viable_pairs, "large"), large_members
    ).select("a", "b", lit(1).alias("together"))
    return (
        union_by_name([pair_counts, occurrences])
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def _find_large_basket_candidates(
    large_members: DataFrame, min_count: int, tile_size: int
) -> DataFrame:
    """Return a superset of the pairs that co-occur in at least ``min_count`` large baskets.

    The smallest basket that such a pair shares is not among the ``min_count - 1`` largest of either
    item, so those are pruned (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). An outlier
    basket thus generates no candidates. The rest are split into tiles to spread the work across tasks.
    """
    largest_per_item = top_n_per_group(
        large_members, ["item"], [desc("size"), "basket"], min_count - 1
    )
    remaining_members = anti_join(large_members, largest_per_item, ["basket", "item"])
    tile_counts = remaining_members.groupBy("basket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles = (
        lookup_join(remaining_members, tile_counts, "basket")
        .groupBy("basket", "tiles", pmod(xxhash64("item"), "tiles").alias("tile"))
        .agg(collect_list("item").alias("items"))
    )
    partner_tile = explode(sequence("tile", col("tiles") - 1)).alias("tile")
    return (
        tiles.select("basket", partner_tile, col("items").alias("partners"))
        .join(tiles, ["basket", "tile"])
        .select(explode("items").alias("item"), "partners")
        .select("item", explode("partners").alias("partner"))
        .filter(col("item") != col("partner"))
        .select(
            least("item", "partner").alias("a"), greatest("item", "partner").alias("b")
        )
    )


def _join_item_values(
    pairs: DataFrame, item_values: DataFrame, value_col: str
) -> DataFrame:
    """Keep the pairs whose items are both in ``item_values``; add ``<value_col>_a`` and ``<value_col>_b``."""
    for side in "ab":
        side_values = item_values.select(
            col("item").alias(side), col(value_col).alias(f"{value_col}_{side}")
        )
        pairs = lookup_join(pairs, side_values, side, "inner")
    return pairs


def _orient_by_rarer_item(pairs: DataFrame, value_col: str) -> DataFrame:
    """Add each pair's side with the lower ``value_col`` as ``item``, and the other as ``partner``."""
    a_is_rarer = col(f"{value_col}_a") <= col(f"{value_col}_b")
    a, b = col("a"), col("b")
    return pairs.withColumns(
        {
            "item": when(a_is_rarer, a).otherwise(b),
            "partner": when(a_is_rarer, b).otherwise(a),
        }
    )


def _find_pair_occurrences(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per pair and ``basket`` that contains it, probing only the baskets of its ``item``."""
    candidate_baskets = lookup_join(
        members.select("basket", "item"), pairs, "item", "inner"
    )
    return semi_join(
        candidate_baskets,
        members.withColumnRenamed("item", "partner"),
        ["basket", "partner"],
    )
