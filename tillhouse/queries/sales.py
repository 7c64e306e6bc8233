"""Revenue, product, customer and basket reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillhouse.analytics import baskets, customers, products, revenue
from tillhouse.plans.curate import get_latest_valid, get_latest_valid_per_batch
from tillhouse.queries.workspace import (
    create_isolated_lake,
    new_results_path,
    create_materialized_lake,
)
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.runtime.scratch import checkpoint_dataframe
from tillhouse.sinks.tables import ParquetTable
from tillhouse.sinks.writers import export_csv
from tillhouse.sources.dataset import Dataset

REPORT_MONTH = (date(2025, 3, 1), date(2025, 3, 31))


def daily_revenue(
    spark: SparkSession, sf_dir: str, export_folder: str | None = None
) -> DataFrame:
    """Aggregate revenue by business date from the published orders table and export it as sorted CSV.

    The business date is the source's ``order_date``. Orders with a null date are grouped in a final
    row, so revenue reconciles with the table total. The CSV is written to ``export_folder``, or to
    a scratch folder by default.
    """
    dataset = Dataset(spark, sf_dir)
    lake = create_isolated_lake(dataset)
    lake.publish_as(
        ORDERS.name,
        ParquetTable(
            spark, dataset.stored_path(ORDERS), ORDERS.table_schema, ORDERS.keys
        ),
    )
    daily_totals = checkpoint_dataframe(
        revenue.aggregate_by_day(lake.published(ORDERS)).drop("order_count")
    )
    sort_order = asc_nulls_last("order_date")
    export_csv(
        daily_totals,
        export_folder or new_results_path(spark, "daily_revenue"),
        [sort_order],
    )
    return daily_totals.orderBy(sort_order)


def publish_catalog_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the three tables to the catalog and query them by name for a monthly department report.

    The tables are written as partitioned folders and registered by location for analysts to query.
    The report counts items, orders and buyers per department for March 2025, and reads only that
    month's item partitions.
    """
    lake = create_materialized_lake(Dataset(spark, sf_dir), *TABLES)
    for spec in TABLES:
        lake.publish(spec)
    return products.summarize_department_activity(
        *map(lake.published, (ORDER_ITEMS, ORDERS, PRODUCTS)), *REPORT_MONTH
    )


def revenue_from_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily revenue from pending batches, using the latest valid version of each order.

    This makes the figures available before the load runs. Stored orders are not read.
    """
    return revenue.aggregate_by_day(
        get_latest_valid(ORDERS, Dataset(spark, sf_dir).feed(ORDERS))
    )


def revenue_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how each pending batch restates daily revenue through new, corrected and redated orders.

    Returns one row per batch and affected day, with revenue before and after the batch. This shows
    finance which previously reported figures will change, and by how much.
    """
    dataset = Dataset(spark, sf_dir)
    return revenue.compute_restatements(
        dataset.stored(ORDERS), get_latest_valid_per_batch(ORDERS, dataset.feed(ORDERS))
    )


def revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily revenue with rolling 7-day and month-to-date totals and revenue a week earlier.

    Windows span calendar days, so days without orders do not extend them. Returns one row per day
    with orders.
    """
    return revenue.compute_trend(Dataset(spark, sf_dir).stored(ORDERS))


def department_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate daily revenue to departments without double-counting orders.

    Items have no price, so each order's amount is split equally across its items. Unknown products
    and orders without items go to the null department, so each day reconciles with its total.
    """
    return revenue.aggregate_by_department(
        *map(Dataset(spark, sf_dir).stored, (ORDERS, ORDER_ITEMS, PRODUCTS))
    )


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most ordered products per department and month.

    Products are ranked by distinct order count, with ties broken by the lower product id.
    """
    dataset = Dataset(spark, sf_dir)
    return products.rank_best_sellers(
        dataset.stored(ORDER_ITEMS), dataset.stored(PRODUCTS)
    )


def reorder_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sales, repeat buyers and reorder rate per product, including unsold products.

    A repeat buyer purchased the product in at least two orders. The reorder rate and mean cart
    position distinguish staples from one-time purchases.
    """
    dataset = Dataset(spark, sf_dir)
    return products.compute_reorder_rates(
        dataset.stored(ORDER_ITEMS), dataset.stored(PRODUCTS)
    )


def customer_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the customer's quintile, with 5 the best, and ties receive the same score. Spend
    is summed in cents to keep it exact.
    """
    return customers.compute_rfm_scores(Dataset(spark, sf_dir).stored(ORDERS))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts, defined by first-order week.

    Returns one row per cohort and week offset, with the share of the cohort that ordered in that
    week. This shows whether newer cohorts are retained longer than earlier ones.
    """
    return customers.cohort_retention(Dataset(spark, sf_dir).stored(ORDERS))


def product_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift.

    Confidence is the share of one product's orders that also contain the other. Lift above 1 means
    the pair co-occurs more often than expected by chance. Every order is counted in full,
    regardless of basket size.
    """
    return baskets.pairs(Dataset(spark, sf_dir).stored(ORDER_ITEMS))


def frequent_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset is frequent if it appears in at least ten orders and has a support of at least
    1/2,000. These itemsets are candidates for bundles.
    """
    return baskets.find_frequent_itemsets(Dataset(spark, sf_dir).stored(ORDER_ITEMS))


def product_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group products into families using the co-purchase graph.

    Two products share an edge if they co-occur in at least three orders with a Jaccard similarity
    of at least 0.05. Each family is a connected component, identified by its lowest product id.
    Returns one row per product sold.
    """
    return baskets.cluster_products(Dataset(spark, sf_dir).stored(ORDER_ITEMS))


def cart_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's PageRank in the add-to-cart transition graph.

    Edges run from each product to the next one added to the cart. Scores sum to 1. Returns one row
    per product sold.
    """
    return baskets.compute_cart_pagerank(Dataset(spark, sf_dir).stored(ORDER_ITEMS))
