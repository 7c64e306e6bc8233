"""Sales metrics by product and department."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    trunc,
    try_divide,
    when,
)

from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.joins import lookup_join


def rank_best_sellers(
    items: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by order count per month and department, breaking ties by lowest id."""
    monthly = (
        items.filter(col("order_date").isNotNull())
        .groupBy(trunc("order_date", "month").alias("order_month"), "product_id")
        .agg(count_distinct("order_id").alias("order_count"))
        .join(products, "product_id")
    )
    group_cols = ["order_month", "department"]
    ranked = top_n_per_group(
        monthly, group_cols, [desc("order_count"), "product_id"], limit
    )
    return ranked.select(
        *group_cols, "rank_no", "product_id", "product_name", "order_count"
    )


def compute_reorder_rates(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales, buyers, repeat buyers, reorder rate and mean cart position for each product.

    Reorder flags other than 0 and 1, and cart positions below 1, are excluded from their respective means.
    """
    reorder_flag = when(col("reordered").isin(0, 1), col("reordered"))
    cart_position = when(col("add_to_cart_order") >= 1, col("add_to_cart_order"))
    per_buyer = items.groupBy("product_id", "user_id").agg(
        count("*").alias("items"),
        (F.min("order_id") < F.max("order_id")).alias("returned"),
        F.sum(reorder_flag).alias("flag_sum"),
        count(reorder_flag).alias("flags"),
        F.sum(cart_position).alias("position_sum"),
        count(cart_position).alias("positions"),
    )
    sales = per_buyer.groupBy("product_id").agg(
        F.sum("items").alias("item_count"),
        count("*").alias("buyers"),
        count_if("returned").alias("repeat_buyers"),
        try_divide(F.sum("flag_sum"), F.sum("flags")).alias("reorder_rate"),
        try_divide(F.sum("position_sum"), F.sum("positions")).alias(
            "mean_cart_position"
        ),
    )
    product_sales = products.select("product_id", "department").join(
        sales, "product_id", "left"
    )
    return product_sales.fillna(0, ["item_count", "buyers", "repeat_buyers"])


def summarize_department_activity(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count items, orders and buyers per department in an inclusive date range, excluding orphan items."""
    period_items = items.filter(col("order_date").between(start_date, end_date))
    return (
        lookup_join(
            period_items,
            products.select("product_id", "department"),
            "product_id",
            "inner",
        )
        .groupBy("order_id", "department")
        .agg(count("*").alias("items"))
        .join(orders.select("order_id", "user_id"), "order_id")
        .groupBy("department")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("order_count"),
            count_distinct("user_id").alias("buyer_count"),
        )
    )
