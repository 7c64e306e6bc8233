"""A review queue of incoming orders that pass validation but are anomalous relative to past orders."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    pmod,
    try_divide,
    unix_seconds,
)

from tillhouse.functions.numbers import non_finite_to_null
from tillhouse.functions.text import concat_matching_names
from tillhouse.functions.times import hours_between, to_utc_date
from tillhouse.models.prices import PriceModel
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import checkpoint_and_measure
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.spec import INGESTED_AT

# Smoothing prior: each customer's baseline amount is blended with this many orders at the shop-wide baseline.
_PRIOR_ORDERS = 3.0
# Minimum threshold for each signal, applied however low the historical variance is.
_LEAST_LIMITS = {
    "amount_unlike_basket": math.log(4),
    "amount_unlike_customer": math.log(4),
    "large_basket": 10.0,
    "date_unlike_timestamp": 1.0,
    "items_of_other_users": 0.5,
    "unusual_hour": math.log(20),
    "placed_after_landing": 24.0,
    "placed_long_before_landing": 366.0 * 24,
}


def _log_amount(column: str) -> Column:
    return log1p(least(col(column), lit(1e300)))


def _hour_of_day() -> Column:
    return pmod(floor(unix_seconds("order_ts") / 3600), lit(24)).cast("int")


def _anomaly_signals(hourly_counts: Sequence[int]) -> dict[str, Column]:
    """Return anomaly signal expressions by name. Higher values are more anomalous; null means unknown."""
    log_amount = _log_amount("total_amount")
    hour_scores = [
        math.log((max(hourly_counts) + 1) / (count + 1)) for count in hourly_counts
    ]
    delay_hours = hours_between(col("order_ts"), col("landed_at"))
    return {
        "amount_unlike_basket": F.abs(log_amount - log1p("estimated_amount")),
        "amount_unlike_customer": log_amount - col("usual_log_amount"),
        "large_basket": col("item_count").cast("double"),
        "date_unlike_timestamp": F.abs(
            datediff("order_date", to_utc_date(col("order_ts")))
        ).cast("double"),
        "items_of_other_users": 1 - coalesce("own_items", lit(0)) / col("item_count"),
        "unusual_hour": get(lit(hour_scores), _hour_of_day()),
        "placed_after_landing": -delay_hours,
        "placed_long_before_landing": delay_hours,
    }


def review_queue(
    orders: DataFrame,
    items: DataFrame,
    past_orders: DataFrame,
    past_items: DataFrame,
    tail_fraction: float = 0.01,
) -> DataFrame:
    """Return orders with any anomaly signal above the ``1 - tail_fraction`` quantile of past orders.

    ``reasons`` lists the triggered signals. ``score`` is the highest ratio of a signal to its threshold
    and can be used to prioritize the queue. All inputs must have one row per key. The incoming ``orders``
    need a ``landed_at`` column, and ``items`` must contain all their items, including those already stored.
    """
    log_amount = _log_amount("total_amount")
    spending = (
        past_orders.filter(non_finite_to_null(col("total_amount")) > 0)
        .groupBy("user_id")
        .agg(F.sum(log_amount).alias("log_sum"), F.count("*").alias("orders"))
    )
    price_model, (spending, shop_metrics), counts_by_hour = run_concurrently(
        orders.sparkSession,
        lambda: PriceModel.fit(past_orders, past_items),
        lambda: checkpoint_and_measure(
            spending, usual=try_divide(F.sum("log_sum"), F.sum("orders"))
        ),
        lambda: dict(past_orders.groupBy(_hour_of_day()).count().collect()),
    )
    shop_mean = lit(shop_metrics["usual"]).cast("double")
    smoothed_mean = coalesce(
        (col("log_sum") + _PRIOR_ORDERS * shop_mean) / (col("orders") + _PRIOR_ORDERS),
        shop_mean,
    )

    def add_features(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
        user_item_counts = items_df.groupBy("order_id", "user_id").agg(
            F.count("*").alias("own_items")
        )
        with_estimates = orders_df.join(price_model.value(items_df), "order_id", "left")
        with_baskets = with_estimates.join(
            user_item_counts, ["order_id", "user_id"], "left"
        )
        return lookup_join(with_baskets, spending, "user_id").withColumn(
            "usual_log_amount", smoothed_mean
        )

    signals = _anomaly_signals([counts_by_hour.get(hour, 0) for hour in range(24)])
    quantile_exprs = (
        percentile_approx(signal, 1 - tail_fraction).alias(name)
        for name, signal in signals.items()
    )
    thresholds = (
        add_features(past_orders.withColumn("landed_at", col(INGESTED_AT)), past_items)
        .agg(*quantile_exprs)
        .first()
    )
    threshold_ratios = {
        name: signal / max(thresholds[name] or 0.0, _LEAST_LIMITS[name])
        for name, signal in signals.items()
    }
    return (
        add_features(orders, items)
        .select(
            "order_id",
            "user_id",
            "order_ts",
            "total_amount",
            "estimated_amount",
            coalesce("item_count", lit(0)).alias("item_count"),
            greatest(*threshold_ratios.values()).alias("score"),
            concat_matching_names(
                {name: ratio > 1 for name, ratio in threshold_ratios.items()}
            ).alias("reasons"),
        )
        .filter(col("score") > 1)
    )
