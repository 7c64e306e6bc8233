"""DuckDB reference queries for the exact values that the ``estimates`` jobs approximate."""

from tillhouse.queries.shared_sql import utc_date_sql
from tillhouse.retail import TABLES

EXACT_DISTINCT_BUYERS = f"""
SELECT grain, date_trunc(grain, {utc_date_sql("order_ts")})::DATE AS period_start, department,
    count(*) AS item_count, count(DISTINCT user_id) AS buyers
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM stored_order_items)
LEFT JOIN stored_products USING (product_id) GROUP BY ALL"""

SORTED_DAILY_AMOUNTS = """
SELECT order_date, list(total_amount ORDER BY total_amount) AS amounts FROM stored_orders GROUP BY ALL"""

EXACT_KEY_FREQUENCIES = """
SELECT key_column, key_value, count(*) AS key_rows,
    (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS filled_rows
FROM feed_order_items UNPIVOT (key_value FOR key_column IN (product_id, user_id, order_id))
GROUP BY key_column, key_value"""

EXACT_MERGE_OVERLAP = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, batch_no, count(f.{key}) AS keyed_rows,
        count(DISTINCT f.{key}) AS sent_keys, count(DISTINCT s.{key}) AS stored_keys,
        (SELECT count(*) FROM stored_{spec.name}) + sent_keys - stored_keys AS all_keys
    FROM feed_{spec.name} f LEFT JOIN stored_{spec.name} s ON s.{key} = f.{key} GROUP BY batch_no"""
    for spec in TABLES
    for key in spec.keys
)

APPROX_ORPHAN_SCREEN = """
SELECT order_id, count(*) AS item_rows, min(batch_no) AS first_batch
FROM feed_order_items ANTI JOIN stored_orders USING (order_id) ANTI JOIN feed_orders USING (order_id)
WHERE order_id IS NOT NULL GROUP BY ALL"""
