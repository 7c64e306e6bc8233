"""Erase customer data from the orders table, the order items table and the quarantine."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.operators.joins import semi_join, lookup_join
from tillhouse.plans.lake import Lake
from tillhouse.plans.rejects import parse_lines
from tillhouse.plans.stages import stage
from tillhouse.retail import ORDER_ITEMS, ORDERS
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sinks.quarantine import JsonLinesTable
from tillhouse.sinks.tables import ParquetTable

_REFERENCE_FIELDS = [ORDERS.source_schema[name] for name in ("order_id", "user_id")]


@dataclass(frozen=True)
class ErasureResult:
    """Counts of deleted rows, and of quarantine lines retained because they could not be parsed."""

    orders: int
    order_items: int
    quarantine_lines: int
    unreadable_lines: int


def with_references(lines: DataFrame) -> DataFrame:
    """Parse ``order_id`` and ``user_id`` from each line's ``json_text`` and add a ``readable`` flag."""
    return parse_lines(lines, _REFERENCE_FIELDS)


def erase_users(
    lake: Lake,
    users: DataFrame,
    quarantine: ParquetTable | JsonLinesTable | None = None,
) -> ErasureResult:
    """Delete the orders of ``users``, and every item and quarantine line that references those users or orders.

    ``quarantine`` defaults to the lake's quarantine. Only files containing matching rows are
    rewritten, in place, and all other rows are unchanged. Orders are deleted last, so an interrupted
    run leaves no orphans and a rerun can still look up the affected order IDs.
    """
    orders = lake.table(ORDERS)
    items = lake.table(ORDER_ITEMS)
    quarantine = quarantine or lake.quarantine.files
    with stage("erase"), scratch_scope(lake.spark):
        orders.recover()
        users = materialize(
            users.select("user_id").filter(col("user_id").isNotNull()).distinct()
        )
        order_ids = materialize(
            semi_join(orders.read(), users, ["user_id"]).select("order_id")
        )

        def find_rows_to_erase(df: DataFrame) -> DataFrame:
            with_user_flag = lookup_join(
                df, users.withColumn("_by_user", lit(True)), "user_id"
            )
            flagged = lookup_join(
                with_user_flag, order_ids.withColumn("_by_order", lit(True)), "order_id"
            )
            return flagged.filter(coalesce("_by_user", "_by_order"))

        removed_items, removed_lines = run_concurrently(
            lake.spark,
            partial(items.delete, find_rows_to_erase),
            partial(
                quarantine.delete, lambda df: find_rows_to_erase(with_references(df))
            ),
        )
        removed_orders = orders.delete(lambda _: order_ids)
    for spec in (ORDERS, ORDER_ITEMS):
        if lake.is_published(spec.name):
            lake.publish(spec)
    unreadable_count = (
        with_references(quarantine.read()).filter(~col("readable")).count()
    )
    return ErasureResult(removed_orders, removed_items, removed_lines, unreadable_count)
