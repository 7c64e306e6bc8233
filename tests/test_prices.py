"""Fitting the price model shuffles the order items only once."""

import pytest

from tests.support.shuffles import measure_shuffle_bytes
from tillhouse.models.prices import PriceModel


def test_fit_iterations_do_not_reshuffle_items(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orders = spark.range(20_000).selectExpr(
        "xxhash64(id) AS order_id",
        "array(1, 2, 1 + id % 2) AS basket",
        "double(120 + id % 2 * 90) AS total_amount",
    )
    items = orders.selectExpr("order_id", "explode(basket) AS product_id")
    prices = {}
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: prices.update(PriceModel.fit(orders, items).prices.collect())
    )
    assert shuffle_bytes < 5_000_000
    assert (
        prices[1] + prices[2] == pytest.approx(110, rel=1e-3)
        and prices[2] > 3 * prices[1]
    )
