"""A denormalized table of order items joined to their orders and products, refreshed incrementally per batch."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import (
    semi_join,
    anti_join,
    lookup_join,
    prune_to_batch_keys,
    split_by_key_bitmap,
)
from tillhouse.plans.lake import TableContents, Lake
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sinks.tables import ParquetTable
from tillhouse.spec import TableSpec

NAME = "sales"

_ITEM_COLUMNS = ("id", "order_id", "product_id", "add_to_cart_order", "reordered")
_SCHEMA = (
    "id bigint, order_id bigint, product_id bigint, add_to_cart_order int, reordered int, user_id bigint, "
    "order_ts timestamp, order_date date, order_total double, department string, product_name string, "
    "changed_batch int"
)


def table(lake: Lake) -> ParquetTable:
    """Return the lake's sales table, partitioned by the business day of each item's order."""
    path = folders.join(lake.table_folder, NAME)
    return ParquetTable(
        lake.spark, path, StructType.fromDDL(_SCHEMA), ("id",), ("order_date",)
    )


def build(lake: Lake) -> None:
    """Create the sales table from the three source tables if it does not exist, then publish it."""
    sales = table(lake)
    sales.recover()
    if not sales.exists():
        parents = (lake.table(spec).read() for spec in (ORDERS, PRODUCTS))
        denormalized = _denormalize_items(lake.table(ORDER_ITEMS).read(), *parents)
        sales.create(denormalized.withColumn("changed_batch", lit(None).cast("int")))
    lake.publish_as(NAME, sales)


def refresh(lake: Lake, feeds: TableContents, number: int) -> None:
    """Incrementally update the sales table after batch ``number`` is merged into the three source tables.

    Only items in the batch, or whose order or product it changed, are rejoined. Of these, only rows that
    differ are upserted, with ``changed_batch`` set to the batch number, so the refresh is idempotent.
    Each source table is compared on its own columns, so change detection never shuffles the wide rows.
    """
    sales = table(lake)
    existing, items, orders, products = sales.read(), *(
        lake.table(s).read() for s in (ORDER_ITEMS, ORDERS, PRODUCTS)
    )
    change_detectors = {
        ORDER_ITEMS.name: partial(_find_changed_items, existing, items),
        ORDERS.name: partial(
            _find_items_with_stale_parent, existing, _select_order_totals(orders)
        ),
        PRODUCTS.name: partial(
            _find_items_with_stale_parent, existing, _names(products)
        ),
    }

    def detect_changes(spec: TableSpec) -> tuple[str, DataFrame]:
        batch_keys = feeds[spec].filter(col("batch_no") == number).select(*spec.keys)
        return spec.name, materialize(change_detectors[spec.name](batch_keys))

    with scratch_scope(lake.spark):
        changes_by_table = dict(
            run_concurrently(
                lake.spark, *(partial(detect_changes, spec) for spec in feeds)
            )
        )
        empty_items = existing.select(*_ITEM_COLUMNS).limit(0)
        item_changes = changes_by_table.pop(ORDER_ITEMS.name, empty_items)
        stale_parent_items = union_by_name(
            [empty_items, *changes_by_table.values()]
        ).distinct()
        changed = union_by_name(
            [
                item_changes,
                materialize(stale_parent_items.join(item_changes, "id", "left_anti")),
            ]
        )
        upserts = _denormalize_items(
            changed,
            prune_to_batch_keys(orders, changed, ORDERS.keys),
            prune_to_batch_keys(products, changed, PRODUCTS.keys),
        )
        sales.merge(upserts.withColumn("changed_batch", lit(number)))
    lake.publish_as(NAME, sales)


def _find_changed_items(
    sales: DataFrame, items: DataFrame, named: DataFrame
) -> DataFrame:
    """Return the items with a key in ``named`` that are missing from ``sales`` or differ in their item columns."""
    source, target = (
        split_by_key_bitmap(df.select(*_ITEM_COLUMNS), named, ["id"])[0]
        for df in (items, sales)
    )
    values = struct(*_ITEM_COLUMNS[1:])
    joined = source.join(named, "id", "left_semi").join(
        target.select("id", values.alias("_held")), "id", "left"
    )
    return joined.filter(~values.eqNullSafe(col("_held"))).drop("_held")


def _find_items_with_stale_parent(
    sales: DataFrame, parents: DataFrame, named: DataFrame
) -> DataFrame:
    """Return the items in ``sales`` with a parent key in ``named`` whose denormalized parent columns are stale."""
    keys = named.columns
    stored_parents = split_by_key_bitmap(sales.select(parents.columns), named, keys)[
        0
    ].distinct()
    values = struct(*parents.columns)
    joined = lookup_join(
        stored_parents.select(*keys, values.alias("_held")), parents, keys
    )
    mismatched_keys = joined.filter(~values.eqNullSafe(col("_held"))).select(*keys)
    stale_keys = materialize(semi_join(mismatched_keys, named, keys))
    return semi_join(
        split_by_key_bitmap(sales.select(*_ITEM_COLUMNS), stale_keys, keys)[0],
        stale_keys,
        keys,
    )


def _select_order_totals(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "user_id",
        "order_ts",
        "order_date",
        col("total_amount").alias("order_total"),
    )


def _names(products: DataFrame) -> DataFrame:
    return products.select("product_id", "department", "product_name")


def _denormalize_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    return lookup_join(
        lookup_join(
            items.select(*_ITEM_COLUMNS), _select_order_totals(orders), "order_id"
        ),
        _names(products),
        "product_id",
    )
