"""Market basket analysis: product co-occurrence and add-to-cart order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_size, col, count

from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.ordered import with_previous_row


def pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    baskets = Baskets.of(items, "order_id", "product_id")
    pair_count = col("together")
    support_a = col("support_a")
    support_b = col("support_b")
    return baskets.pairs(min_orders).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_count.alias("pair_orders"),
        support_a.alias("orders_a"),
        support_b.alias("orders_b"),
        (pair_count / support_a).alias("confidence_ab"),
        (pair_count / support_b).alias("confidence_ba"),
        (
            pair_count * float(baskets.total) / (support_a.cast("double") * support_b)
        ).alias("lift"),
    )


def find_frequent_itemsets(
    items: DataFrame, min_orders: int = 10, support_denominator: int = 2000
) -> DataFrame:
    """Return itemsets with at least ``min_orders`` orders and support of at least ``1 / support_denominator``."""
    baskets = Baskets.of(items, "order_id", "product_id")
    min_support_count = max(
        min_orders, (baskets.total + support_denominator - 1) // support_denominator
    )
    return baskets.itemsets(min_support_count).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        array_size("items").alias("set_size"),
        col("together").alias("order_count"),
        (col("together") / baskets.total).alias("support"),
    )


def cluster_products(
    items: DataFrame, min_orders: int = 3, jaccard_denominator: int = 20
) -> DataFrame:
    """Cluster products into the connected components of the co-purchase graph.

    An edge requires ``min_orders`` shared orders and a Jaccard similarity of at least ``1 / jaccard_denominator``.
    """
    baskets = Baskets.of(items, "order_id", "product_id")
    union_count = col("support_a") + col("support_b") - col("together")
    edges = baskets.pairs(min_orders).filter(
        col("together") * jaccard_denominator >= union_count
    )
    products = baskets.supports.select(col("item").alias("node"))
    return connected_components(products, edges).toDF(
        "product_id", "family_id", "family_size"
    )


def compute_cart_pagerank(items: DataFrame) -> DataFrame:
    """Compute product PageRank, with an edge from each product to the next one added to the cart."""
    cart_items = items.filter(col("add_to_cart_order").isNotNull())
    cart_items = cart_items.select("order_id", "add_to_cart_order", "id", "product_id")
    edges = (
        with_previous_row(cart_items, ["order_id"], ["add_to_cart_order", "id"])
        .select(
            col("previous.product_id").alias("source"),
            col("product_id").alias("target"),
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(items.select(col("product_id").alias("node")), edges)
    return ranks.withColumnRenamed("node", "product_id")
