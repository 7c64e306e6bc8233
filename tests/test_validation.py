"""Tests for required columns, type coercion, validation rules and foreign keys on small synthetic inputs."""

import math

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support.compare import collect_sorted_tuples
from tests.support.datasets import feed, create_df, make_item, make_order, make_product
from tillhouse.operators import conform, integrity, rules
from tillhouse.plans import curate
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.spec import group_by_dependency_level


def split_keys_by_validity(spark, spec, rows):
    prepared_df = spec.prepare(create_df(spark, f"feed_{spec.name}", feed({1: rows})))
    valid_df, invalid_df = rules.split(prepared_df, spec.rules())
    return collect_sorted_tuples(valid_df, *spec.keys), collect_sorted_tuples(
        invalid_df, *spec.keys, "failed_rules"
    )


def test_column_check_is_case_sensitive_and_reports_all_missing_columns(spark):
    df = spark.createDataFrame(
        [(1, 2, "x")], "order_id long, USER_ID long, extra string"
    )
    with pytest.raises(conform.MissingColumnsError, match="orders") as exc_info:
        ORDERS.prepare(df)
    assert exc_info.value.missing == [
        "user_id",
        "order_timestamp",
        "total_amount",
        "date",
    ]


def test_prepare_trims_column_names_and_allows_missing_optional_columns(spark):
    feed_df = create_df(spark, "feed_orders", feed({1: [make_order(5)]})).drop(
        "order_num"
    )
    prepared_df = ORDERS.prepare(feed_df.withColumnRenamed("order_id", " order_id\t"))
    assert collect_sorted_tuples(prepared_df, "order_id", "order_num") == [(5, None)]


def test_malformed_values_become_null_without_affecting_other_columns(spark):
    schema = StructType(
        [ORDERS.source_schema[name] for name in ("user_id", "total_amount", "date")]
    )
    raw_df = spark.createDataFrame(
        [("4.7", "n/a", "04/30/2025"), ("four", "-2.50", "soon")], schema.names
    )
    assert collect_sorted_tuples(conform.coerce_string_columns(raw_df, schema)) == [
        (None, -2.5, None),
        (4, None, "2025-04-30"),
    ]


def test_product_requires_only_product_id(spark):
    result = split_keys_by_validity(
        spark, PRODUCTS, [make_product(1, None, None), make_product(None)]
    )
    assert result == ([(1,)], [(None, "null_product_id")])


def test_order_rules(spark):
    valid, invalid = split_keys_by_validity(
        spark,
        ORDERS,
        [
            make_order(1, amount=0.0),
            make_order(2, date="NaT"),
            make_order(3, amount=-0.5),
            make_order(4, amount=math.nan),
            make_order(5, amount=None, user_id=None, order_timestamp="2025-02-30"),
        ],
    )
    assert valid == [(1,), (2,)]
    assert invalid == [
        (3, "bad_amount"),
        (4, "bad_amount"),
        (5, "null_user_id,bad_timestamp,bad_amount"),
    ]


def test_days_since_prior_order_can_be_missing_but_not_negative(spark):
    rows = [
        make_item(n, days_since_prior_order=gap)
        for n, gap in enumerate([None, math.nan, 0.0, -3.0])
    ]
    assert split_keys_by_validity(spark, ORDER_ITEMS, rows) == (
        [(0,), (1,), (2,)],
        [(3, "negative_gap")],
    )


def test_rules_accept_sql_or_columns_and_treat_null_as_valid(spark):
    df = spark.createDataFrame([(None,), (1,), (20,), (21,)], "n int")
    valid_df, invalid_df = rules.split(
        df, {"large": "n > 10", "even": col("n") % 2 == 0}
    )
    assert (collect_sorted_tuples(valid_df), collect_sorted_tuples(invalid_df)) == (
        [(None,), (1,)],
        [(20, "large,even"), (21, "large")],
    )


def test_without_rules_every_row_is_valid(spark):
    valid_df, invalid_df = rules.split(spark.range(2), {})
    assert (valid_df.count(), invalid_df.count(), invalid_df.columns) == (
        2,
        0,
        ["id", "failed_rules"],
    )
    assert collect_sorted_tuples(rules.tag_failures(spark.range(1), {})) == [(0, None)]


@pytest.fixture(scope="module")
def screened_items(spark):
    """Validate items with product 1 and order 1 already stored, and order 2 arriving in batch 2."""
    product_key, order_key = ORDER_ITEMS.foreign_keys
    stored_df = spark.createDataFrame([(1, 1)], "product_id long, order_id long")
    incoming_df = spark.createDataFrame([(2, 2)], "order_id long, batch_no int")
    parent_keys = {
        product_key: integrity.get_known_keys("product_id", stored_df),
        order_key: integrity.get_known_keys("order_id", stored_df, incoming_df),
    }
    items_by_batch = {
        1: [
            make_item(1),
            make_item(2, order_id=2),
            make_item(2, order_id=2),
            make_item(3, 9, 9),
            make_item(None, 9),
            make_item(None, 9),
        ],
        2: [make_item(1, order_id=9), make_item(4, order_id=2, user_id=77)],
    }
    return curate.validate_batch(
        ORDER_ITEMS,
        create_df(spark, "feed_order_items", feed(items_by_batch)),
        parent_keys,
        "batch_no",
    )


def test_rejected_rows_report_first_cause_and_only_orphans_are_deduplicated(
    screened_items,
):
    expected = [
        (None, "rule"),
        (None, "rule"),
        (1, "no_order"),
        (2, "no_order"),
        (3, "no_product"),
    ]
    assert collect_sorted_tuples(screened_items.rejected(), "id", "cause") == expected


def test_invalid_update_does_not_overwrite_valid_row(screened_items):
    latest_df = screened_items.latest(["batch_no", "line_id"], col("landed_at"))
    assert collect_sorted_tuples(latest_df, "id", "order_id") == [(1, 1), (4, 2)]


def test_parent_tables_are_ordered_before_child_tables():
    assert list(group_by_dependency_level(reversed(TABLES))) == [
        [ORDERS, PRODUCTS],
        [ORDER_ITEMS],
    ]
    assert list(group_by_dependency_level([ORDER_ITEMS])) == [[ORDER_ITEMS]]
