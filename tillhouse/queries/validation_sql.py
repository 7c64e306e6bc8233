"""DuckDB SQL equivalents of the ``validation`` jobs."""

from tillhouse.queries.shared_sql import (
    FEEDS,
    ITEM_COLUMNS,
    VALIDATED_ITEMS,
    LOAD_TIME,
    ORDER_COLUMNS,
    RULES,
    matching_names_sql,
    utc_date_sql,
)

_PREPARED_FEEDS = {
    "products": "feed_products",
    "orders": "order_lines",
    "order_items": "item_lines",
}
_BROKEN_CUSTOM_RULES = matching_names_sql(
    {
        "bad_flag": "reordered <> 0 AND reordered <> 1",
        "bad_position": "add_to_cart_order < 1",
        "long_gap": "days_since_prior_order > 365",
    }
)
_VARYING_COLUMNS = matching_names_sql(
    {name: f"count(DISTINCT [{name}]) > 1" for name in ITEM_COLUMNS.split(", ")}
)

DERIVE_EVENT_TIME = f"""
WITH {FEEDS}
SELECT line_id, order_ts, order_date, order_date = {utc_date_sql("order_ts")} AS days_agree
FROM item_lines"""

QUARANTINE_ORDERS = f"""
WITH {FEEDS}
SELECT line_id, {ORDER_COLUMNS}, order_ts, order_date, {matching_names_sql(RULES["orders"])} AS failed_rules,
    'Invalid order_id/user_id/order_timestamp or negative total_amount' AS reject_reason,
    {LOAD_TIME} AS rejected_at
FROM order_lines WHERE failed_rules IS NOT NULL"""

QUARANTINE_ORDER_ITEMS = f"""
WITH {VALIDATED_ITEMS},
rejects AS (
    SELECT batch_no, {ITEM_COLUMNS}, order_ts, order_date, cause,
        'Invalid keys or referential integrity failure' AS reject_reason, {LOAD_TIME} AS rejected_at
    FROM judged_items
)
FROM rejects WHERE cause = 'rule' UNION ALL SELECT DISTINCT * FROM rejects WHERE cause <> 'rule'"""

VALID_DISTINCT_ITEMS = f"WITH {FEEDS} SELECT DISTINCT {ITEM_COLUMNS} FROM valid_items"

VALID_ITEMS_WITH_COPIES = f"""
WITH {FEEDS}
SELECT batch_no, {ITEM_COLUMNS}, line_id, count(*) OVER (PARTITION BY batch_no, id) AS copies
FROM valid_items"""

CUSTOM_RULE_SPLIT = f"""
WITH {FEEDS}
SELECT line_id, id,
    {_BROKEN_CUSTOM_RULES} IS NULL AS is_valid, {_BROKEN_CUSTOM_RULES} AS failed_rules
FROM item_lines"""

RULE_FAILURE_COUNTS = f"WITH {FEEDS} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, batch_no, '{name}' AS rule_name, count(*) AS rows_seen,
        count(*) FILTER ({failure_condition}) AS rows_failed,
        count(*) FILTER ({matching_names_sql(RULES[table])} = '{name}') AS failed_only
    FROM {feed} GROUP BY batch_no"""
    for table, feed in _PREPARED_FEEDS.items()
    for name, failure_condition in RULES[table].items()
)

DISTINCT_KEYS = f"WITH {FEEDS} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS parent_id, NULL::INT AS first_batch FROM stored_{table}
    UNION ALL
    SELECT '{table}', {key}, min(batch_no) FROM valid_{table} ANTI JOIN stored_{table} USING ({key}) GROUP BY {key}"""
    for table, key in (("products", "product_id"), ("orders", "order_id"))
)

FK_CHAIN_RESOLVED = f"""
WITH {VALIDATED_ITEMS} SELECT line_id, batch_no, id, order_id, product_id FROM judged_items WHERE cause IS NULL"""

MISSING_PARENTS = f"""
WITH {VALIDATED_ITEMS},
misses AS (
    SELECT 'products' AS parent_table, product_id AS parent_id, line_id, id, batch_no,
        (SELECT min(batch_no) FROM valid_products p WHERE p.product_id = i.product_id) AS arrived
    FROM judged_items i WHERE is_valid AND NOT has_product
    UNION
    SELECT 'orders', order_id, line_id, id, batch_no,
        (SELECT min(batch_no) FROM valid_orders o WHERE o.order_id = i.order_id)
    FROM judged_items i WHERE is_valid AND NOT has_order
)
SELECT parent_table, parent_id, count(*) AS orphan_lines, count(DISTINCT id) AS orphan_items,
    min(batch_no) AS first_batch, min(arrived) AS arrived_batch
FROM misses GROUP BY ALL"""

DUPLICATE_CONFLICTS = f"""
WITH {FEEDS}
SELECT batch_no, id, count(DISTINCT line_id) AS line_count,
    count(DISTINCT row({ITEM_COLUMNS})) AS version_count, {_VARYING_COLUMNS} AS conflicting_columns
FROM item_lines WHERE id IS NOT NULL GROUP BY batch_no, id HAVING version_count > 1"""
