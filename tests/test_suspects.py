"""Tests for the inputs to the suspect order review queue."""

from unittest.mock import patch

from tests.support.compare import collect_sorted_tuples
from tests.support.datasets import feed, make_item, make_order, stored, write_dataset
from tillhouse.models import suspects
from tillhouse.queries.predictions import flag_suspect_orders


def test_review_queue_receives_complete_baskets_for_pending_orders_only(
    spark, tmp_path
):
    data_dir = write_dataset(
        tmp_path,
        stored_order_items=[
            stored(make_item(n, order_id)) for n, order_id in enumerate([1, 1, 2, 2])
        ],
        feed_orders=feed({1: [make_order(1)]}),
        feed_order_items=feed({1: [make_item(0, 2), make_item(4, 1), make_item(5, 1)]}),
    )
    with patch.object(
        suspects, "review_queue", lambda orders_df, items_df, *history: items_df
    ):
        assert (
            collect_sorted_tuples(flag_suspect_orders(spark, data_dir), "order_id")
            == [(1,)] * 3
        )
