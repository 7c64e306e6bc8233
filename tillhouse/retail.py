"""Specs for the three retail tables: products, orders and the order items that reference both."""

from pyspark.sql.functions import col
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tillhouse.functions.times import parse_day, parse_instant
from tillhouse.operators.integrity import ForeignKey
from tillhouse.operators.rules import (
    Rules,
    is_missing_or_negative,
    is_negative,
    not_null,
)
from tillhouse.spec import DerivedColumn, TableSpec

# Tags for timestamp and date string columns, which spreadsheet readers normalize to one format.
_TIMESTAMP_METADATA = {"time": "instant"}
_DATE_METADATA = {"time": "day"}

# The business date comes from the source ``date`` column; it never falls back to the timestamp.
_EVENT_TIME_COLUMNS = (
    DerivedColumn("order_ts", TimestampType(), "order_timestamp", parse_instant),
    DerivedColumn("order_date", DateType(), "date", parse_day),
)


def _product_rules() -> Rules:
    return not_null("product_id")


def _order_rules() -> Rules:
    return {
        **not_null("order_id", "user_id"),
        "bad_timestamp": col("order_ts").isNull(),
        "bad_amount": is_missing_or_negative("total_amount"),
    }


def _item_rules() -> Rules:
    return {
        **not_null("id", "order_id", "user_id", "product_id"),
        "bad_timestamp": col("order_ts").isNull(),
        "negative_gap": is_negative("days_since_prior_order"),
    }


# Column names, types and reject reasons form the data contract with senders and quarantine consumers.
PRODUCTS = TableSpec(
    name="products",
    source_schema=StructType()
    .add("product_id", LongType())
    .add("department_id", LongType())
    .add("department", StringType())
    .add("product_name", StringType()),
    required=("product_id", "department_id", "department", "product_name"),
    keys=("product_id",),
    partition_by=("department",),
    rules=_product_rules,
    reject_reason="Null product_id",
    file_suffix=".csv",
)

ORDERS = TableSpec(
    name="orders",
    source_schema=StructType()
    .add("order_num", LongType())
    .add("order_id", LongType())
    .add("user_id", LongType())
    .add("order_timestamp", StringType(), metadata=_TIMESTAMP_METADATA)
    .add("total_amount", DoubleType())
    .add("date", StringType(), metadata=_DATE_METADATA),
    required=("order_id", "user_id", "order_timestamp", "total_amount", "date"),
    keys=("order_id",),
    partition_by=("order_date",),
    rules=_order_rules,
    reject_reason="Invalid order_id/user_id/order_timestamp or negative total_amount",
    file_suffix=".xlsx",
    derived=_EVENT_TIME_COLUMNS,
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    source_schema=StructType()
    .add("id", LongType())
    .add("order_id", LongType())
    .add("user_id", LongType())
    .add("days_since_prior_order", DoubleType())
    .add("product_id", LongType())
    .add("add_to_cart_order", IntegerType())
    .add("reordered", IntegerType())
    .add("order_timestamp", StringType(), metadata=_TIMESTAMP_METADATA)
    .add("date", StringType(), metadata=_DATE_METADATA),
    required=("id", "order_id", "user_id", "product_id", "order_timestamp", "date"),
    keys=("id",),
    partition_by=("order_date",),
    rules=_item_rules,
    reject_reason="Invalid keys or referential integrity failure",
    file_suffix=".xlsx",
    derived=_EVENT_TIME_COLUMNS,
    foreign_keys={
        ForeignKey("product_id", cause="no_product"): PRODUCTS,
        ForeignKey("order_id", cause="no_order"): ORDERS,
    },
)

TABLES = (PRODUCTS, ORDERS, ORDER_ITEMS)
"""All table specs in load order, parent tables first."""

TABLE_NAMES = tuple(spec.name for spec in TABLES)
