"""Sketch-based estimates for sizing and monitoring loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.analytics import sketches
from tillhouse.operators.frames import union_by_name
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.sources.dataset import Dataset
from tillhouse.spec import TableSpec


def approx_distinct_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct buyers per department by day, week and month.

    Distinct counts are not additive across days, but sketches are mergeable, so one pass over the
    items covers all three grains. The standard error is below 1%; item counts are exact.
    """
    data = Dataset(spark, sf_dir)
    return sketches.estimate_distinct_buyers(
        data.stored(ORDER_ITEMS), data.stored(PRODUCTS)
    )


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each day's order amounts.

    Unlike the mean, the median is robust to outliers such as a 100x amount, while the 99th
    percentile exposes them. Each estimate is an observed amount within 0.05% of the target rank.
    """
    return sketches.estimate_amount_percentiles(Dataset(spark, sf_dir).stored(ORDERS))


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot product, user and order keys in the pending order items.

    Reports every value that accounts for at least 0.5% of its column, with an estimated row count.
    These keys cause join skew and are often placeholders, such as a guest account.
    """
    return sketches.find_hot_keys(
        Dataset(spark, sf_dir).feed(ORDER_ITEMS), ["product_id", "user_id", "order_id"]
    )


def approx_merge_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each pending batch's distinct key count and its overlap with the stored keys.

    Existing keys force partition rewrites, while new keys are only appended, so the overlap
    predicts the cost of a merge without the shuffle that the merge itself needs.
    """

    def get_key_columns(spec: TableSpec) -> list[Column]:
        return [lit(spec.name).alias("table_name"), col(spec.keys[0]).alias("key")]

    data = Dataset(spark, sf_dir)
    incoming_df = union_by_name(
        data.feed(spec).select("batch_no", *get_key_columns(spec)) for spec in TABLES
    )
    return sketches.estimate_merge_overlap(
        incoming_df,
        union_by_name(
            data.stored(spec).select(get_key_columns(spec)) for spec in TABLES
        ),
    )


def approx_orphan_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order ids referenced by pending items but absent from both stored and incoming orders.

    This is a cheap pre-load check that skips validation and reads only ids. Returns one row per
    missing order, with its item row count and the first batch that references it.
    """
    data = Dataset(spark, sf_dir)
    known_ids_df = union_by_name(
        df.select("order_id") for df in (data.stored(ORDERS), data.feed(ORDERS))
    )
    return sketches.find_orphan_order_ids(data.feed(ORDER_ITEMS), known_ids_df)
