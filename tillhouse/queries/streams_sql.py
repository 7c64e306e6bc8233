"""DuckDB SQL equivalents of the final results of the ``streams`` jobs."""

from tillhouse.queries.merges_sql import CURATE_ORDERS
from tillhouse.queries.sales_sql import REVENUE_FROM_FEED
from tillhouse.queries.shared_sql import (
    FEEDS,
    ITEM_COLUMNS,
    RULES,
    SNAPSHOT_TIME,
    TABLE_NAMES,
    hours_between_sql,
)

STREAM_MERGE_ORDERS = CURATE_ORDERS

STREAM_DAILY_REVENUE = REVENUE_FROM_FEED

STREAM_DEDUP_ITEMS = f"""
WITH {FEEDS} SELECT DISTINCT line_id, batch_no, landed_at, {ITEM_COLUMNS} FROM item_lines"""

STREAM_MATCH_ITEMS_TO_ORDERS = f"""
WITH {FEEDS}
SELECT DISTINCT i.line_id AS item_line_id, o.line_id AS order_line_id, i.id, i.order_id,
    o.total_amount, i.landed_at < o.landed_at AS item_came_first
FROM valid_items i LEFT JOIN valid_orders o
    ON o.order_id = i.order_id AND abs({hours_between_sql("i.landed_at", "o.landed_at")}) <= 31 * 24"""

STREAM_HOURLY_DEPARTMENT_DEMAND = f"""
WITH {FEEDS}
SELECT to_timestamp(floor(epoch(order_ts) / 3600) * 3600) AS hour_start, department,
    count(DISTINCT id) AS item_count
FROM valid_items LEFT JOIN stored_products USING (product_id) GROUP BY ALL"""

STREAM_RULE_FAILURES = f"WITH {FEEDS} " + " UNION ALL ".join(
    f"""SELECT batch_no, '{name}' AS rule_name, count(*) AS rows_seen,
        count(*) FILTER ({failure_condition}) AS rows_failed, rows_failed / rows_seen AS failure_rate
    FROM item_lines GROUP BY batch_no"""
    for name, failure_condition in RULES["order_items"].items()
)

STREAM_COMMIT_GAPS = f"""
WITH commits AS (
    SELECT DISTINCT bucket_name, table_name, last_modified
    FROM bucket_objects JOIN {TABLE_NAMES}
        ON starts_with(object_key, 'dwh/' || table_name || '/_delta_log/')
    WHERE last_modified <= {SNAPSHOT_TIME}
)
SELECT *, {hours_between_sql("stale_from", f"coalesce(stale_until, {SNAPSHOT_TIME})")} AS stale_hours
FROM (
    SELECT bucket_name, table_name, last_modified + INTERVAL 24 HOURS AS stale_from,
        lead(last_modified) OVER (PARTITION BY bucket_name, table_name ORDER BY last_modified)
            AS stale_until
    FROM commits
) WHERE stale_hours > 0"""
