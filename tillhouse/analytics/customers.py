"""Customer value and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    expr,
    lit,
    trunc,
    unix_micros,
    when,
)

from tillhouse.functions.times import to_utc_date
from tillhouse.operators.ordered import with_exclusive_running_total
from tillhouse.runtime.scratch import checkpoint_and_measure

_IMPLAUSIBLE_AMOUNT = 1e12


def compute_rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each customer on recency, frequency and spend by percentile rank.

    Ties get the same score. Only distinct values are ranked, in range partitions, to find each score's
    minimum value. Customers are then scored against those few thresholds, which avoids a join.
    """
    amount = col("total_amount")
    cents = when(
        F.abs(amount) < _IMPLAUSIBLE_AMOUNT, amount.cast("decimal(15,2)") * 100
    ).otherwise(0)
    users, metrics = checkpoint_and_measure(
        orders.groupBy("user_id").agg(
            F.max("order_ts").alias("last_order_ts"),
            count("*").alias("order_count"),
            F.sum(cents.cast("bigint")).alias("spend_cents"),
        ),
        users=count("*"),
    )
    measures = {
        "recency_score": unix_micros("last_order_ts"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend_cents"),
    }
    values = users.withColumns(measures).unpivot([], list(measures), "measure", "value")
    ranked = with_exclusive_running_total(
        values.groupBy("measure", "value").count(),
        ["measure"],
        ["value"],
        "count",
        "below",
    )
    score = expr(f"below * {num_buckets:d} div {max(metrics['users'], 1):d}") + 1
    thresholds = (
        ranked.groupBy("measure", score.alias("grade"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def build_score_column(name: str):
        candidate_scores = (
            when(measures[name] >= row.least, row.grade)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *candidate_scores))

    return users.withColumns({name: build_score_column(name) for name in measures})


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue per first-order cohort. Weeks start on Monday UTC.

    Orders are pre-aggregated to one row per customer and week, which bounds both window partitions.
    """
    weekly = orders.groupBy(
        "user_id", trunc(to_utc_date(col("order_ts")), "week").alias("week")
    ).agg(F.sum("total_amount").alias("revenue"))
    cohorts = (
        weekly.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
    )
    retention = (col("active_users") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_users",
        retention,
        "revenue",
    )
