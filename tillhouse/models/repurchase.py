"""Reorder probabilities and product recommendations per customer."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from tillhouse.functions.times import hours_between, timestamp_literal
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import checkpoint_and_measure, checkpoint_dataframe
from tillhouse.runtime.tasks import run_concurrently

log = logging.getLogger(__name__)

_PAIR_KEYS = ["user_id", "product_id"]
_HALF_LIFE_DAYS = 45
_MIN_WEIGHT = 1e-6
# Smoothing prior: each customer's history is blended with this many orders at the shop-wide rate.
_PRIOR_ORDERS = 12.0
# Safety limit in case the fit does not converge.
_MAX_ITERATIONS = 300


def _age_days(cutoff: datetime) -> Column:
    return hours_between(col("order_ts"), timestamp_literal(cutoff)) / 24


def _get_purchases(items: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per customer, product and order before the cutoff."""
    past_items = items.filter(col("order_ts") < timestamp_literal(cutoff))
    return checkpoint_dataframe(
        past_items.groupBy(*_PAIR_KEYS, "order_id").agg(
            F.min("order_ts").alias("order_ts")
        )
    )


def _aggregate_purchase_history(
    purchases: DataFrame, cutoffs: Mapping[str, datetime]
) -> tuple[DataFrame, DataFrame]:
    """Return customer-product and customer stats, with a struct of order count, recency weight and idle days per cutoff."""

    def build_stats_struct(prefix: str, cutoff: datetime) -> Column:
        age = when(col("order_ts") < timestamp_literal(cutoff), _age_days(cutoff))
        weight = when(
            age.isNotNull(),
            greatest(F.pow(0.5, age / _HALF_LIFE_DAYS), lit(_MIN_WEIGHT)),
        )
        aggregates = {"orders": count(age), "weight": F.sum(weight), "idle": F.min(age)}
        return struct(
            *(expr.alias(f"{prefix}_{name}") for name, expr in aggregates.items())
        )

    def build_aggregates(prefix: str) -> list[Column]:
        return [
            build_stats_struct(prefix, cutoff).alias(f"{prefix}_{name}")
            for name, cutoff in cutoffs.items()
        ]

    orders = purchases.groupBy("user_id", "order_id").agg(
        F.min("order_ts").alias("order_ts")
    )
    return purchases.groupBy(*_PAIR_KEYS).agg(
        *build_aggregates("prior")
    ), orders.groupBy("user_id").agg(*build_aggregates("user"))


def _reorder_features() -> list[Column]:
    count_columns = ("prior_orders", "prior_weight", "user_orders", "user_weight")
    return [
        *(F.log(name) for name in count_columns),
        (col("prior_orders") > 1).cast("double"),
        log1p("prior_idle"),
        log1p("user_idle"),
        F.log("product_loyalty"),
    ]


def _build_pair_features(
    purchases: DataFrame, cutoffs: Mapping[str, datetime]
) -> DataFrame:
    """Enrich each customer-product pair with customer and product features for all cutoffs in one pass."""
    pairs, users = _aggregate_purchase_history(purchases, cutoffs)

    def compute_repurchase_rate(cutoff_name: str) -> Column:
        order_count = col(f"prior_{cutoff_name}.prior_orders")
        return (
            (count_if(order_count > 1) + 1) / (count_if(order_count > 0) + 10)
        ).alias(f"loyalty_{cutoff_name}")

    products = pairs.groupBy("product_id").agg(*map(compute_repurchase_rate, cutoffs))
    return checkpoint_dataframe(
        lookup_join(lookup_join(pairs, users, "user_id"), products, "product_id")
    )


def _select_features_as_of(
    pairs: DataFrame, cutoff_name: str, *passthrough_columns: str
) -> DataFrame:
    features = (
        f"prior_{cutoff_name}.*",
        f"user_{cutoff_name}.*",
        col(f"loyalty_{cutoff_name}").alias("product_loyalty"),
    )
    return pairs.select(*passthrough_columns, *features).filter(col("prior_orders") > 0)


def _fit_reorder_model(labelled_pairs: DataFrame) -> Column:
    """Fit a model to historical features and subsequent reorder labels, and return its probability expression."""
    training_data, metrics = checkpoint_and_measure(
        labelled_pairs.select(array(*_reorder_features()).alias("features"), "label"),
        size=count("*"),
        hits=count_if(col("label") > 0),
    )
    if not 0 < metrics["hits"] < metrics["size"]:
        return lit((metrics["hits"] + 1) / (metrics["size"] + 2))
    estimator = LogisticRegression(maxIter=_MAX_ITERATIONS, regParam=1e-3, tol=1e-4)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "The reorder model had not settled after %d iterations", _MAX_ITERATIONS
        )
    terms = (
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, _reorder_features())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_reorder_probabilities(
    items: DataFrame, cutoff: datetime, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability of a reorder within ``horizon_days`` for each product a customer has bought.

    A logistic regression is fitted to the last period of that length before the cutoff and then
    applied, as a column expression, to the history up to the cutoff.
    """
    pairs = _build_pair_features(
        _get_purchases(items, cutoff),
        {"then": cutoff - timedelta(days=horizon_days), "now": cutoff},
    )
    reordered = (col("prior_now.prior_orders") > col("prior_then.prior_orders")).cast(
        "double"
    )
    probability = _fit_reorder_model(
        _select_features_as_of(pairs.withColumn("label", reordered), "then", "label")
    )
    return _select_features_as_of(pairs, "now", *_PAIR_KEYS).select(
        *_PAIR_KEYS, "prior_orders", probability.alias("probability")
    )


def recommend_top_products(
    items: DataFrame, cutoff: datetime, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` products most likely to be in each customer's next order.

    The score is the customer's order rate for the product, shrunk toward the shop-wide rate. A
    product the customer never bought can qualify only if it is in the shop-wide top ``limit``, so
    ranking just those and the customer's past purchases gives an exact result.
    """
    pairs, users = _aggregate_purchase_history(
        _get_purchases(items, cutoff), {"now": cutoff}
    )
    pairs, (users, shop_metrics) = run_concurrently(
        items.sparkSession,
        lambda: checkpoint_dataframe(
            pairs.select(*_PAIR_KEYS, "prior_now.prior_weight")
        ),
        lambda: checkpoint_and_measure(
            users.select("user_id", "user_now.user_weight"), weight=F.sum("user_weight")
        ),
    )
    product_rates = pairs.groupBy("product_id").agg(
        (F.sum("prior_weight") / (shop_metrics["weight"] or 1)).alias("rate")
    )
    top_product_ids = [
        row.product_id
        for row in product_rates.orderBy(desc("rate"), "product_id").take(limit)
    ]
    popular_candidates = users.select(
        "user_id",
        explode(lit(top_product_ids).cast("array<bigint>")).alias("product_id"),
    )
    candidates = (
        union_by_name([pairs, popular_candidates])
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("prior_weight").alias("own"))
    )
    score = (coalesce("own", lit(0.0)) + _PRIOR_ORDERS * col("rate")) / (
        col("user_weight") + _PRIOR_ORDERS
    )
    scored = lookup_join(
        lookup_join(candidates, product_rates, "product_id"), users, "user_id"
    ).withColumn("score", score)
    ranked = top_n_per_group(scored, ["user_id"], [desc("score"), "product_id"], limit)
    return ranked.select("user_id", "rank_no", "product_id", "score")
