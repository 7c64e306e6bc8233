"""Daily demand forecasts per product."""

from datetime import date, datetime
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
)

from tillhouse.functions.times import as_utc, timestamp_literal, to_utc_date
from tillhouse.runtime.scratch import checkpoint_and_measure
from tillhouse.runtime.tasks import run_concurrently

_HALF_LIFE_DAYS = 60
_MIN_WEIGHT = 1e-6
# Ridge shrinkage: halves the slope when the observed days have this standard deviation; negligible for much wider spreads.
_TREND_SHRINKAGE_DAYS = 4


def _recency_weight() -> Column:
    return greatest(F.pow(2.0, col("day") / _HALF_LIFE_DAYS), lit(_MIN_WEIGHT))


def _compute_weekday_sums(history: DataFrame) -> np.ndarray:
    """Return the weighted sums of 1, day, day squared, item count, and day times item count per weekday.

    Days without sales are filled with zero. Days before the first sale and whole weeks without
    sales are treated as missing data and excluded.
    """
    daily_totals, metrics = checkpoint_and_measure(
        history.groupBy("day").count(), first=F.min("day")
    )
    day = col("day").cast("double")
    item_count = coalesce("count", lit(0))
    weeks = daily_totals.select((floor(day / 7) * 7).alias("start")).distinct()
    calendar = weeks.select(
        explode(sequence("start", col("start") + 6)).alias("day")
    ).filter(day >= metrics["first"])
    terms = (lit(1), day, day * day, item_count, day * item_count)
    by_weekday = calendar.join(daily_totals, "day", "left").groupBy(pmod("day", lit(7)))
    sums = np.zeros((len(terms), 7))
    for weekday, *values in by_weekday.agg(
        *(F.sum(_recency_weight() * term) for term in terms)
    ).collect():
        sums[:, weekday] = values
    return sums


def _forecast_shop_demand(weekday_sums: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast shop-wide item counts for days 0, 1, ... as a weighted linear trend times a weekday factor."""
    if not weekday_sums.any():
        return np.zeros(horizon_days)
    sum_w, sum_x, sum_xx, sum_y, sum_xy = weekday_sums
    weekday_factors = (sum_y + 1) / (sum_w * sum_y.sum() / sum_w.sum() + 1)
    total_w, total_x, total_xx = (
        weekday_factors @ moment for moment in (sum_w, sum_x, sum_xx)
    )
    normal_matrix = [
        [total_w, total_x],
        [total_x, total_xx + total_w * _TREND_SHRINKAGE_DAYS**2],
    ]
    intercept, slope = np.linalg.solve(normal_matrix, [sum_y.sum(), sum_xy.sum()])
    day_offsets = np.arange(horizon_days)
    return (
        np.maximum(intercept + slope * day_offsets, 0)
        * weekday_factors[day_offsets % 7]
    )


def forecast(items: DataFrame, cutoff: datetime, horizon_days: int = 14) -> DataFrame:
    """Forecast daily demand per product for ``horizon_days``, starting on the cutoff's UTC date.

    Most products have sales too sparse to model individually. Trend and weekly seasonality are
    therefore fitted to recency-weighted, shop-wide daily totals, and the forecast is allocated to
    products by their recent share of sales.
    """
    start_date: date = as_utc(cutoff).date()
    history = items.filter(col("order_ts") < timestamp_literal(cutoff)).select(
        "product_id",
        datediff(to_utc_date(col("order_ts")), lit(start_date)).alias("day"),
    )
    product_stats = history.groupBy("product_id").agg(
        count("*").alias("history_items"), F.sum(_recency_weight()).alias("weight")
    )
    (product_stats, shop_metrics), weekday_sums = run_concurrently(
        items.sparkSession,
        partial(checkpoint_and_measure, product_stats, weight=F.sum("weight")),
        partial(_compute_weekday_sums, history.filter(col("day") < 0)),
    )
    demand_per_weight = _forecast_shop_demand(weekday_sums, horizon_days) / (
        shop_metrics["weight"] or 1
    )
    return product_stats.select(
        "*", posexplode(lit(demand_per_weight.tolist()))
    ).select(
        "product_id",
        date_add(lit(start_date), col("pos")).alias("forecast_date"),
        "history_items",
        (col("weight") * col("col")).alias("forecast"),
    )
