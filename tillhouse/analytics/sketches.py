"""Approximate aggregations using mergeable sketches, which shuffle summaries instead of keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    least,
    lit,
    percentile_approx,
    shiftright,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from tillhouse.functions.times import to_utc_date
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join

# Sketch sizes as powers of two. The standard errors are 0.8% and 0.2%.
_BUYER_SKETCH_BITS = 14
_KEY_SKETCH_BITS = 18
_QUANTILE_ACCURACY = 2000
_MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges every partition's sketch."""
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")


def estimate_distinct_buyers(items: DataFrame, products: DataFrame) -> DataFrame:
    """Count items and estimate distinct buyers per department and day, with weekly and monthly rollups."""
    daily = (
        lookup_join(items, products.select("product_id", "department"), "product_id")
        .groupBy(to_utc_date(col("order_ts")).alias("day"), "department")
        .agg(
            count("*").alias("items"),
            hll_sketch_agg("user_id", _BUYER_SKETCH_BITS).alias("buyers"),
        )
    )
    return (
        daily.withColumns({grain: trunc("day", grain) for grain in ("week", "month")})
        .unpivot(
            ["department", "items", "buyers"],
            ["day", "week", "month"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "department")
        .agg(
            F.sum("items").alias("item_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def estimate_amount_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return daily order counts and approximate order amount percentiles, in columns such as ``p50``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    daily = orders.groupBy("order_date").agg(
        count("*").alias("order_count"),
        percentile_approx("total_amount", quantiles, _QUANTILE_ACCURACY).alias("found"),
    )
    percentile_cols = (
        col("found")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return daily.select("order_date", "order_count", *percentile_cols)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find all keys with at least ``min_share`` of a column's non-null rows, and none below half that share.

    A single scan builds a frequent-items sketch per column. Each is sized to keep its error below a
    quarter of ``min_share``, so a threshold at three quarters of it meets both guarantees.
    """
    threshold = 0.75 * min_share
    max_items_tracked = round(12 / min_share)
    keys = df.unpivot([], list(columns), "key_column", "key").filter(
        col("key").isNotNull()
    )
    partial_sketches = keys.groupBy("key_column", _merge_salt()).agg(
        count("*").alias("rows"),
        call_function(
            "approx_top_k_accumulate", col("key"), lit(max_items_tracked)
        ).alias("sketch"),
    )
    merged = partial_sketches.groupBy("key_column").agg(
        F.sum("rows").alias("filled_rows"),
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
    )
    top_keys = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / min_share))
    )
    return merged.select(
        "key_column",
        inline_outer(top_keys).alias("key_value", "approx_rows"),
        "filled_rows",
    ).filter(col("approx_rows") >= threshold * col("filled_rows"))


def estimate_merge_overlap(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count non-null keys per table and batch, and estimate the distinct keys and how many are already stored.

    Both inputs have ``table_name`` and ``key``; ``incoming`` also has ``batch_no``.
    """
    partial_sketches = (
        union_by_name([incoming, stored])
        .groupBy("table_name", "batch_no", _merge_salt())
        .agg(
            count("key").alias("rows"),
            theta_sketch_agg("key", _KEY_SKETCH_BITS).alias("keys"),
        )
    )
    sketches = partial_sketches.groupBy("table_name", "batch_no").agg(
        F.sum("rows").alias("keyed_rows"),
        theta_union_agg("keys", _KEY_SKETCH_BITS).alias("keys"),
    )
    is_stored = col("batch_no").isNull()
    stored_keys = F.max(when(is_stored, col("keys"))).over(
        Window.partitionBy("table_name")
    )
    batch_key_count = theta_sketch_estimate("keys")
    overlap_count = coalesce(
        theta_sketch_estimate(theta_intersection("keys", "stored_keys")), lit(0)
    )
    return (
        sketches.withColumn("stored_keys", stored_keys)
        .filter(~is_stored)
        .select(
            "table_name",
            "batch_no",
            "keyed_rows",
            batch_key_count.alias("approx_keys"),
            least(batch_key_count, overlap_count).alias("approx_stored_keys"),
        )
    )


def find_orphan_order_ids(items: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Return the order ids referenced by pending items but missing from ``known_orders``.

    Known ids are packed into 64-bit bitmap words before the shuffle, which shrinks that side of the
    join by up to 64x for sequential ids. Unlike a Bloom filter, the bitmap does not have to fit in one
    process and never misses an orphan.
    """
    word_index = shiftright("order_id", 6).alias("word")
    bit_mask = expr("shiftleft(1L, int(order_id & 63))")
    has_id = col("order_id").isNotNull()
    bitmap = (
        known_orders.filter(has_id)
        .groupBy(word_index)
        .agg(bit_or(bit_mask).alias("bits"))
    )
    referenced_orders = (
        items.filter(has_id)
        .groupBy("order_id")
        .agg(count("*").alias("item_rows"), F.min("batch_no").alias("first_batch"))
    )
    return (
        referenced_orders.select("*", word_index)
        .join(bitmap, "word", "left")
        .filter(coalesce("bits", lit(0)).bitwiseAND(bit_mask) == 0)
        .select(*referenced_orders.columns)
    )
