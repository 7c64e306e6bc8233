"""Predictions and recommendations from models trained on the stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.models import demand, departments, prices, repurchase, segments, suspects
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.upsert import upsert
from tillhouse.plans.curate import get_latest_valid
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.dataset import Dataset

CUTOFF = datetime(2025, 3, 18, tzinfo=UTC)
"""Exclusive training cutoff, which holds out two weeks of stored data for evaluation."""


def predict_reorder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each customer reorders each product within two weeks.

    Returns one row per customer and product purchased before the cutoff. Predictions are based on
    purchase frequency and recency, customer activity, and the loyalty of the product's buyers.
    """
    return repurchase.predict_reorder_probabilities(
        Dataset(spark, sf_dir).stored(ORDER_ITEMS), CUTOFF
    )


def recommend_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten products for each customer's next orders.

    Blends the customer's purchase history with overall product popularity, which dominates for
    customers with little history. Recommendations may include previously purchased products.
    """
    return repurchase.recommend_top_products(
        Dataset(spark, sf_dir).stored(ORDER_ITEMS), CUTOFF
    )


def segment_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into eight segments by department mix.

    Returns one row per customer. ``squared_distance`` is measured from the segment's centroid and
    indicates how well the segment fits the customer.
    """
    dataset = Dataset(spark, sf_dir)
    return segments.segment_by_department(
        dataset.stored(ORDER_ITEMS), dataset.stored(PRODUCTS)
    )


def forecast_product_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast daily demand per product for the next two weeks.

    Allocates the shop-level trend and weekly seasonality by each product's recent share of items
    sold. Returns one row per forecast day and product sold before the cutoff.
    """
    return demand.forecast(Dataset(spark, sf_dir).stored(ORDER_ITEMS), CUTOFF)


def infer_departments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each new product's department from its name, alongside the department in the feed.

    The model is trained on the words in stored product names. A prediction can impute a missing
    department or, if it differs from the feed's value, flag a possibly misclassified product.
    """
    dataset = Dataset(spark, sf_dir)
    stored_products = dataset.stored(PRODUCTS)
    new_products = anti_join(
        PRODUCTS.valid(dataset.feed(PRODUCTS)), stored_products, PRODUCTS.keys
    )
    model_input = new_products.select(
        "line_id", "product_id", "department", "product_name"
    ).distinct()
    return departments.predict_departments(model_input, stored_products).select(
        "line_id",
        "product_id",
        col("department").alias("sent_department"),
        "predicted_department",
    )


def estimate_order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each recent order's total from its products.

    Items have no price, so prices are inferred from earlier order totals. Returns one row per order
    at or after the cutoff, with the stored amount and an estimate that can be used to validate or
    replace it.
    """
    dataset = Dataset(spark, sf_dir)
    return prices.estimate_totals(
        dataset.stored(ORDERS), dataset.stored(ORDER_ITEMS), CUTOFF
    )


def flag_suspect_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag pending orders that pass validation but are anomalous for their customer, basket or time.

    Thresholds are learned from the stored orders. A basket is the order's stored items with its
    pending items upserted. Returns one row per flagged order, with its ``reasons`` and a ``score``
    for prioritizing review.
    """
    dataset = Dataset(spark, sf_dir)
    orders, feed_items = (
        get_latest_valid(spec, dataset.feed(spec)) for spec in (ORDERS, ORDER_ITEMS)
    )
    inputs = (
        df.select("id", "order_id", "user_id", "product_id")
        for df in (dataset.stored(ORDER_ITEMS), feed_items)
    )
    merged = upsert(*inputs, ORDER_ITEMS.keys).select(
        "order_id", "user_id", "product_id"
    )
    items = materialize(
        semi_join(merged, ORDERS.prepare(dataset.feed(ORDERS)), ORDERS.keys)
    )
    return suspects.review_queue(
        orders, items, dataset.stored(ORDERS), dataset.stored(ORDER_ITEMS)
    )
