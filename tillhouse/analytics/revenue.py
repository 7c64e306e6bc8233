"""Revenue by business date. Orders without a parseable date are grouped under the null date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from tillhouse.operators.history import build_version_history
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import checkpoint_dataframe

_DAYS_PER_WEEK = 7


def aggregate_by_day(orders: DataFrame) -> DataFrame:
    """Return ``order_count`` and ``revenue`` per ``order_date``."""
    return orders.groupBy("order_date").agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
    )


def compute_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue with its rolling 7-day total, month-to-date total and 7-day lag.

    Each daily total is exploded over the next seven dates, so offsets are in calendar days, not rows.
    """
    daily = aggregate_by_day(orders.filter(col("order_date").isNotNull()))
    day_offset = col("age")

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(when(condition, col("revenue")))

    month_to_date_window = Window.partitionBy(trunc("order_date", "month")).orderBy(
        "order_date"
    )
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(_DAYS_PER_WEEK))))
        .groupBy(date_add("order_date", day_offset).alias("order_date"))
        .agg(
            sum_revenue_if(day_offset == 0).alias("own"),
            sum_revenue_if(day_offset < _DAYS_PER_WEEK).alias("revenue_7d"),
            sum_revenue_if(day_offset == _DAYS_PER_WEEK).alias("revenue_week_before"),
        )
        .filter(col("own").isNotNull())
        .select(
            "order_date",
            col("own").alias("revenue"),
            "revenue_7d",
            F.sum("own").over(month_to_date_window).alias("month_to_date"),
            "revenue_week_before",
        )
    )


def aggregate_by_department(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute daily revenue per department, allocating each order's amount equally across its items.

    Unknown products and orders without items count toward the null department. Items are
    pre-aggregated to one row per order and department, so even a huge order adds only a few rows.
    """
    department_shares = (
        lookup_join(items, products.select("product_id", "department"), "product_id")
        .groupBy("order_id", "department")
        .agg(count("*").alias("items"))
        .withColumn(
            "share", col("items") / F.sum("items").over(Window.partitionBy("order_id"))
        )
    )
    return (
        orders.join(department_shares, "order_id", "left")
        .groupBy("order_date", "department")
        .agg(
            F.sum(coalesce("items", lit(0))).alias("item_count"),
            count("*").alias("order_count"),
            F.sum(col("total_amount") * coalesce("share", lit(1.0))).alias("revenue"),
        )
    )


def compute_restatements(existing_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the changed order count and revenue before and after, per batch and affected date.

    ``updates`` holds each order's last valid record per batch. Versions are aggregated by date and
    batch validity interval. A date's revenue as of any batch is then a sum over those few intervals,
    which avoids the floating-point error that subtraction could introduce.
    """
    version_window = Window.partitionBy("order_id").orderBy(
        asc_nulls_first("from_batch")
    )
    date_changed = ~col("is_current") & ~col("order_date").eqNullSafe(
        lead("order_date").over(version_window)
    )
    intervals = (
        build_version_history(
            existing_orders, updates, ["order_id"], ["total_amount", "order_date"]
        )
        .withColumn("left_in", when(date_changed, col("to_batch")))
        .groupBy("order_date", "from_batch", "to_batch", "left_in")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    intervals = checkpoint_dataframe(intervals)
    affected_dates = (
        intervals.withColumn(
            "batch_no", explode(array_compact(array("from_batch", "left_in")))
        )
        .groupBy("batch_no", "order_date")
        .agg(F.sum("orders").alias("changed_orders"))
    )

    def sum_revenue_as_of(batch: Column) -> Column:
        has_started = col("from_batch").isNull() | (col("from_batch") <= batch)
        not_superseded = col("to_batch").isNull() | (col("to_batch") > batch)
        return F.sum(when(has_started & not_superseded, col("revenue")).otherwise(0.0))

    batch = col("batch_no").cast("bigint")
    return (
        lookup_join(intervals, affected_dates, "order_date", "inner")
        .groupBy("batch_no", "order_date", "changed_orders")
        .agg(
            sum_revenue_as_of(batch - 1).alias("revenue_before"),
            sum_revenue_as_of(batch).alias("revenue_after"),
        )
    )
