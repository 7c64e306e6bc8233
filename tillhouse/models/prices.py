"""Product prices inferred from order totals, since order items have no price."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    percentile_approx,
    pmod,
    try_divide,
)

from tillhouse.functions.numbers import non_finite_to_null
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.joins import semi_join, lookup_join
from tillhouse.runtime.scratch import (
    checkpoint_and_measure,
    materialize_and_measure,
    materialize,
)
from tillhouse.runtime.session import default_settings

log = logging.getLogger(__name__)

# Orders whose amount per item exceeds the median by this factor are excluded as likely data errors.
_OUTLIER_FACTOR = 10.0
# Smoothing prior: each product gets this fraction of a sale at the default price.
_PRIOR_SALES = 0.1
# Safety limit in case the fit does not converge.
_MAX_ITERATIONS = 200
# Use one block of orders per core, as long as the item count per block stays within these bounds.
_LEAST_BLOCK_ITEMS = 2**16
_MOST_BLOCK_ITEMS = 2**23
# Allows rows partitioned by block to be joined on block and product without another shuffle.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


@dataclass(frozen=True)
class PriceModel:
    """An estimated ``price`` per product sold, with ``usual`` as the default for all other products."""

    prices: DataFrame
    usual: float

    @classmethod
    def fit(
        cls, orders: DataFrame, items: DataFrame, tolerance: float = 0.01
    ) -> "PriceModel":
        """Fit prices to orders with plausible amounts using Richardson-Lucy updates.

        Each iteration scales a product's price by the mean ratio of actual to estimated amount over
        its orders. The fit converges when the sales-weighted price change is below ``tolerance`` as a
        fraction of total sales value. Prices stay positive, and the price table is never collected.

        Items are partitioned once, into blocks of whole orders. For each product, an iteration
        shuffles only one price to, and one partial sum from, each block that contains it.
        """
        item_counts = items.groupBy("order_id").agg(count("*").alias("item_count"))
        amount_per_item = col("total_amount") / col("item_count")
        paid_orders = orders.filter(non_finite_to_null(col("total_amount")) > 0).select(
            "order_id", "total_amount"
        )
        paid_orders, metrics = checkpoint_and_measure(
            paid_orders.join(item_counts, "order_id"),
            usual=percentile_approx(amount_per_item, 0.5),
            size=F.sum("item_count"),
        )
        spark = items.sparkSession
        default_price = metrics["usual"] or 0.0
        num_items = metrics["size"] or 0
        valid_orders = paid_orders.filter(
            amount_per_item <= _OUTLIER_FACTOR * default_price
        ).drop("item_count")
        order_lines = lookup_join(
            items.select("order_id", "product_id"), valid_orders, "order_id", "inner"
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_items // _LEAST_BLOCK_ITEMS
        )
        num_blocks = max(parallelism, num_items // _MOST_BLOCK_ITEMS + 1, 2)
        # Use more partitions than blocks so that few blocks hash to the same partition.
        partitioned_lines = (
            order_lines.groupBy("order_id", "product_id")
            .agg(count("*").alias("sales"), F.max("total_amount").alias("total_amount"))
            .withColumn("block", pmod(F.hash("order_id"), lit(num_blocks)))
            .repartition(4 * num_blocks, "block")
            .sortWithinPartitions("block", "order_id")
            .persist()
        )
        try:
            with default_settings(spark, _COPARTITIONED_JOIN_SETTINGS):
                return cls(
                    _fit_prices(partitioned_lines, default_price, tolerance),
                    default_price,
                )
        finally:
            partitioned_lines.unpersist()

    def value(self, items: DataFrame) -> DataFrame:
        """Return ``item_count`` and ``estimated_amount`` for each ``order_id``."""
        return (
            lookup_join(items, self.prices, "product_id")
            .groupBy("order_id")
            .agg(
                count("*").alias("item_count"),
                F.sum(coalesce("price", lit(self.usual))).alias("estimated_amount"),
            )
        )


def _fit_prices(
    order_lines: DataFrame, default_price: float, tolerance: float
) -> DataFrame:
    total_sales = F.sum("sales").alias("sales")
    block_sales = order_lines.groupBy("block", "product_id").agg(total_sales)
    product_sales = block_sales.groupBy("product_id").agg(
        total_sales, collect_list("block").alias("blocks")
    )
    prices = materialize(product_sales.withColumn("price", lit(default_price)))
    updated_price = (col("price") * col("ratios") + _PRIOR_SALES * default_price) / (
        col("sales") + _PRIOR_SALES
    )
    value_delta = F.abs(col("price") - col("before")) * col("sales")
    previous_value = col("before") * col("sales")
    for _ in range(_MAX_ITERATIONS):
        with_ratios = lookup_join(
            prices, _sum_amount_ratios(order_lines, prices), "product_id"
        )
        prices, metrics = materialize_and_measure(
            with_ratios.withColumns(
                {"before": col("price"), "price": updated_price}
            ).drop("ratios"),
            share=try_divide(F.sum(value_delta), F.sum(previous_value)),
        )
        if (metrics["share"] or 0.0) < tolerance:
            break
    else:
        log.warning("The prices had not settled after %d passes", _MAX_ITERATIONS)
    return prices.select("product_id", "price")


def _sum_amount_ratios(order_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum the ratio of actual to estimated order amount over each product's sales."""
    block_prices = prices.select(
        col("product_id").alias("priced"), "price", explode("blocks").alias("sent_to")
    )
    partitioned_prices = block_prices.repartition(
        order_lines.rdd.getNumPartitions(), "sent_to"
    ).hint("shuffle_hash")
    priced_lines = order_lines.join(
        partitioned_prices,
        [col("block") == col("sent_to"), col("product_id").eqNullSafe(col("priced"))],
    )
    order_window = Window.partitionBy("block", "order_id")
    ratio = try_divide(
        F.max("total_amount").over(order_window),
        F.sum(col("sales") * col("price")).over(order_window),
    )
    weighted_ratios = priced_lines.select(
        "product_id", (col("sales") * ratio).alias("ratios")
    )
    return weighted_ratios.groupBy("product_id").agg(F.sum("ratios").alias("ratios"))


def estimate_totals(orders: DataFrame, items: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate totals for non-empty orders at or after the cutoff, using prices fitted to earlier orders."""
    is_before_cutoff = col("order_ts") < timestamp_literal(cutoff)
    model = PriceModel.fit(orders.filter(is_before_cutoff), items)
    later_orders = orders.filter(~is_before_cutoff)
    estimates = model.value(semi_join(items, later_orders, ["order_id"])).join(
        later_orders, "order_id"
    )
    return estimates.select(
        "order_id", "item_count", "total_amount", "estimated_amount"
    )
