"""DuckDB SQL equivalents of the ``upkeep`` jobs."""

from tillhouse.queries.rejects_sql import PARSED_LINES
from tillhouse.queries.shared_sql import (
    FEEDS,
    VALIDATED_ITEMS,
    latest_per_key_sql,
    matching_names_sql,
    utc_date_sql,
)
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.spec import TableSpec


def _batch_snapshots_sql(stored_table: str, lines: str, key: str, columns: str) -> str:
    return f"""(
    SELECT as_of, {key}, {columns} FROM moments, (
        SELECT {key}, {columns}, NULL AS batch_no, NULL AS line_id FROM {stored_table}
        UNION ALL SELECT {key}, {columns}, batch_no, line_id FROM {lines}
    ) WHERE batch_no IS NULL OR batch_no <= as_of {latest_per_key_sql(f"as_of, {key}")})"""


_ITEMS = _batch_snapshots_sql(
    "stored_order_items",
    "accepted",
    "id",
    "order_id, product_id, add_to_cart_order, reordered",
)
_ORDERS = _batch_snapshots_sql(
    "stored_orders",
    "valid_orders",
    "order_id",
    "user_id, order_ts, order_date, total_amount",
)
_PRODUCTS = _batch_snapshots_sql(
    "stored_products", "valid_products", "product_id", "department, product_name"
)

REFRESH_SALES_TABLE = f"""
WITH {VALIDATED_ITEMS},
accepted AS (FROM judged_items WHERE cause IS NULL),
moments AS (
    SELECT NULL::INT AS as_of UNION SELECT batch_no FROM feed_products
    UNION SELECT batch_no FROM feed_orders UNION SELECT batch_no FROM feed_order_items
),
builds AS (
    SELECT i.as_of, i.id, struct_pack(
        i.order_id, i.product_id, add_to_cart_order, reordered, user_id, order_ts, order_date,
        order_total := total_amount, department := nullif(department, ''), product_name) AS sale
    FROM {_ITEMS} i
    LEFT JOIN {_ORDERS} o ON o.order_id = i.order_id AND o.as_of IS NOT DISTINCT FROM i.as_of
    LEFT JOIN {_PRODUCTS} p ON p.product_id = i.product_id AND p.as_of IS NOT DISTINCT FROM i.as_of
),
changes AS (
    FROM builds QUALIFY sale IS DISTINCT FROM lag(sale) OVER (PARTITION BY id ORDER BY as_of NULLS FIRST)
)
SELECT id, sale.*, as_of AS changed_batch FROM changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of DESC NULLS LAST) = 1"""

ERASE_CUSTOMERS = f"""
WITH {PARSED_LINES},
dormant AS (SELECT user_id FROM stored_orders GROUP BY 1 HAVING max(order_ts) < TIMESTAMPTZ '2025-02-01 00:00:00+00'),
removed AS (SELECT order_id FROM stored_orders SEMI JOIN dormant USING (user_id))
FROM (
    SELECT 'orders' AS table_name, order_id AS row_key, order_id, user_id FROM stored_orders
    UNION ALL SELECT 'order_items', id, order_id, user_id FROM stored_order_items
    UNION ALL SELECT 'quarantine', entry_id, order_id, user_id FROM parsed
) ANTI JOIN dormant USING (user_id) ANTI JOIN removed USING (order_id)"""

COMPACTED_PARTITION_CONTENTS = f"""
SELECT table_name, partition_value, count(*) AS row_count, min(row_key) AS min_key, max(row_key) AS max_key,
    max(written) AS latest_write, count(DISTINCT {utc_date_sql("written")}) AS write_days
FROM (
    SELECT 'products', nullif(department, ''), product_id, ingestion_timestamp FROM stored_products
    UNION ALL SELECT 'orders', order_date::VARCHAR, order_id, ingestion_timestamp FROM stored_orders
    UNION ALL SELECT 'order_items', order_date::VARCHAR, id, ingestion_timestamp FROM stored_order_items
) AS stored(table_name, partition_value, row_key, written)
GROUP BY ALL"""


def _repair_sql(spec: TableSpec, valid_table: str, orphan_cause: str = "NULL") -> str:
    order_by = ", ".join(
        f"v.{name} DESC"
        for name in ("ingestion_timestamp", *spec.source_columns, "row_id")
    )
    corrected_columns = matching_names_sql(
        {name: f"v.{name} IS DISTINCT FROM d.{name}" for name in spec.row_schema.names}
    )
    return f"""
    SELECT '{spec.name}' AS table_name, row_id, outcome, CASE WHEN outcome = 'kept' THEN mended END AS mended_columns
    FROM (
        SELECT d.row_id, {corrected_columns} AS mended, CASE WHEN v.row_id IS NULL THEN 'rule' WHEN cause IS NOT NULL THEN cause
            WHEN row_number() OVER (PARTITION BY v.{spec.keys[0]}, cause ORDER BY {order_by}) = 1 THEN 'kept'
            ELSE 'superseded' END AS outcome
        FROM damaged_{spec.name} d LEFT JOIN (SELECT *, ({orphan_cause})::VARCHAR AS cause FROM {valid_table}) v USING (row_id)
    )"""


_LOST_PARENT = """CASE WHEN product_id NOT IN (SELECT product_id FROM valid_products) THEN 'no_product'
    WHEN order_id NOT IN (SELECT order_id FROM valid_orders) THEN 'no_order' END"""

REPAIR_TABLES = f"""
WITH feed_products AS (FROM damaged_products),
feed_orders AS (SELECT * EXCLUDE (order_ts, order_date) FROM damaged_orders),
feed_order_items AS (SELECT * EXCLUDE (order_ts, order_date) FROM damaged_order_items),
{FEEDS}
{_repair_sql(PRODUCTS, "valid_products")}
UNION ALL {_repair_sql(ORDERS, "valid_orders")}
UNION ALL {_repair_sql(ORDER_ITEMS, "valid_items", _LOST_PARENT)}"""
