"""DuckDB SQL equivalents of the ``merges`` queries."""

from tillhouse.queries.shared_sql import (
    FEEDS,
    ITEM_COLUMNS,
    VALIDATED_ITEMS,
    LOAD_TIME,
    ORDER_COLUMNS,
    latest_per_key_sql,
    matching_names_sql,
)

_ORDER_ROW = f"{ORDER_COLUMNS}, order_ts, order_date"
_ACCEPTED_ITEMS = "(FROM judged_items WHERE cause IS NULL)"


def _upsert_sql(
    target: str, lines: str, key: str, columns: str, timestamp_expr: str = "landed_at"
) -> str:
    return f"""
    (SELECT {columns}, {timestamp_expr} AS ingestion_timestamp FROM {lines} {latest_per_key_sql(key)})
    UNION ALL
    SELECT {columns}, ingestion_timestamp FROM {target} WHERE {key} NOT IN (SELECT {key} FROM {lines})
    """


def _audit_sql(table: str, key: str, accepted: str, rejected: str) -> str:
    def row_count_sql(comparison: str) -> str:
        return f"""(SELECT count(*) FROM (
            SELECT {key} FROM stored_{table}
            UNION SELECT {key} FROM {accepted} WHERE batch_no {comparison} b.batch_no))"""

    return f"""
    SELECT batch_no, '{table}' AS table_name,
        (SELECT count(*) FROM feed_{table} WHERE batch_no = b.batch_no) AS rows_read,
        (SELECT count(*) FROM {rejected} WHERE batch_no = b.batch_no) AS rows_rejected,
        (SELECT count(DISTINCT {key}) FROM {accepted} WHERE batch_no = b.batch_no) AS merged_keys,
        {row_count_sql("<")} AS size_before, {row_count_sql("<=")} AS table_rows
    FROM batches b"""


_MERGED_ORDERS = _upsert_sql("stored_orders", "valid_orders", "order_id", _ORDER_ROW)
_PRODUCT_ROW = (
    "product_id, department_id, nullif(department, '') AS department, product_name"
)

CURATE_PRODUCTS = f"""WITH {FEEDS}
{_upsert_sql("stored_products", "valid_products", "product_id", _PRODUCT_ROW)}"""

CURATE_ORDERS = f"WITH {FEEDS} {_MERGED_ORDERS}"

CURATE_ORDER_ITEMS = f"""WITH {VALIDATED_ITEMS}
{_upsert_sql("stored_order_items", _ACCEPTED_ITEMS, "id", f"{ITEM_COLUMNS}, order_ts, order_date")}"""

_SENDERS_FORMATS = {
    r"\d{4}-\d\d-\d\d \d\d:\d\d": "%Y-%m-%d %H:%M",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d\.\d\d\.\d{4} \d\d:\d\d": "%d.%m.%Y %H:%M",
    r"\d\d\.\d\d\.\d{4}": "%d.%m.%Y",
}


def _rescued(feed: str) -> str:
    def normalize_datetime_sql(column: str, output_format: str) -> str:
        trimmed = f"trim({column}, ' ')"
        formats = _SENDERS_FORMATS.items()
        cases = (
            f"WHEN {trimmed} ~ '{pattern}' THEN try_strptime({trimmed}, '{fmt}')"
            for pattern, fmt in formats
        )
        return f"coalesce(strftime(CASE {' '.join(cases)} END, '{output_format}'), {column}) AS {column}"

    columns = normalize_datetime_sql(
        "order_timestamp", "%Y-%m-%d %H:%M:%S"
    ), normalize_datetime_sql("date", "%Y-%m-%d")
    return f"{feed} AS (SELECT * REPLACE ({', '.join(columns)}) FROM main.{feed})"


_TIMES = "order_id, user_id, order_timestamp, date, order_ts, order_date, ingestion_timestamp"

CURATE_WITH_TIME_FORMATS = f"""
WITH {_rescued("feed_orders")}, {_rescued("feed_order_items")}
SELECT 'orders' AS table_name, order_id AS row_key, {_TIMES} FROM ({CURATE_ORDERS})
UNION ALL SELECT 'order_items', id, {_TIMES} FROM ({CURATE_ORDER_ITEMS})"""

CURATE_BATCHES = f"""
WITH {VALIDATED_ITEMS},
batches AS (
    SELECT batch_no FROM feed_products UNION SELECT batch_no FROM feed_orders
    UNION SELECT batch_no FROM feed_order_items
),
bad_products AS (FROM feed_products WHERE product_id IS NULL),
bad_orders AS (FROM feed_orders ANTI JOIN valid_orders USING (line_id)),
bad_items AS (
    SELECT batch_no, {ITEM_COLUMNS} FROM judged_items WHERE cause = 'rule'
    UNION ALL SELECT DISTINCT batch_no, {ITEM_COLUMNS} FROM judged_items WHERE cause <> 'rule'
)
SELECT batch_no, table_name, rows_read, rows_rejected,
    rows_read - rows_rejected - merged_keys AS duplicates,
    table_rows - size_before AS rows_inserted,
    merged_keys - rows_inserted AS rows_updated,
    table_rows
FROM (
    {_audit_sql("products", "product_id", "valid_products", "bad_products")}
    UNION ALL {_audit_sql("orders", "order_id", "valid_orders", "bad_orders")}
    UNION ALL {_audit_sql("order_items", "id", _ACCEPTED_ITEMS, "bad_items")}
)"""

FIRST_LOAD_PARTITION_CONTENTS = f"""
WITH {FEEDS},
written AS (
    (SELECT 'products' AS table_name, department AS partition_value, product_id AS row_key
        FROM valid_products {latest_per_key_sql("product_id")})
    UNION ALL
    (SELECT 'orders', order_date::VARCHAR, order_id FROM valid_orders {latest_per_key_sql("order_id")})
    UNION ALL
    (SELECT 'order_items', order_date::VARCHAR, id FROM valid_items
        SEMI JOIN valid_products USING (product_id) SEMI JOIN valid_orders USING (order_id)
        {latest_per_key_sql("id")})
)
SELECT table_name, partition_value,
    count(*) AS row_count, min(row_key) AS min_key, max(row_key) AS max_key
FROM written GROUP BY ALL"""

_OLDEST_BATCH = (
    "(FROM valid_orders WHERE batch_no = (SELECT min(batch_no) FROM feed_orders))"
)

UPSERT_REPLAY = f"""WITH {FEEDS}, caught_up AS ({_MERGED_ORDERS})
{_upsert_sql("caught_up", _OLDEST_BATCH, "order_id", _ORDER_ROW, LOAD_TIME)}"""

UPSERT_PARTITION_MOVE = f"""
WITH {FEEDS},
fates AS (
    SELECT merged.order_date AS new_day, old.order_date AS old_day,
        old.order_id IS NOT NULL AS was_stored,
        merged.order_id IN (SELECT order_id FROM valid_orders) AS was_sent
    FROM ({_MERGED_ORDERS}) merged LEFT JOIN stored_orders old ON old.order_id = merged.order_id
),
by_day AS (
    SELECT order_date, was_stored, was_sent,
        was_stored AND old_day IS NOT DISTINCT FROM order_date AS was_here,
        new_day IS NOT DISTINCT FROM order_date AS is_here
    FROM (
        SELECT *, unnest(CASE WHEN was_stored AND old_day IS DISTINCT FROM new_day
            THEN [old_day, new_day] ELSE [new_day] END) AS order_date
        FROM fates
    )
)
SELECT order_date,
    count(*) FILTER (was_here) AS rows_before,
    count(*) FILTER (NOT was_stored) AS inserted,
    count(*) FILTER (was_here AND is_here AND was_sent) AS updated_in_place,
    count(*) FILTER (was_stored AND NOT was_here) AS moved_in,
    count(*) FILTER (NOT is_here) AS moved_out,
    count(*) FILTER (is_here) AS rows_after
FROM by_day GROUP BY ALL"""

UPSERT_BY_KEY = f"""
WITH {FEEDS}, sent AS (FROM valid_products {latest_per_key_sql("product_id")})
SELECT {_PRODUCT_ROW}, 'kept' AS merge_action FROM stored_products ANTI JOIN sent USING (product_id)
UNION ALL SELECT {_PRODUCT_ROW}, 'updated' FROM sent SEMI JOIN stored_products USING (product_id)
UNION ALL SELECT {_PRODUCT_ROW}, 'inserted' FROM sent ANTI JOIN stored_products USING (product_id)"""

_PAIR_ROW = "order_id, product_id, id, user_id, add_to_cart_order, reordered"

UPSERT_COMPOSITE_KEY = f"""
WITH {FEEDS},
held AS (
    FROM stored_order_items
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY id DESC) = 1
),
sent AS (FROM valid_items {latest_per_key_sql("order_id, product_id")})
SELECT {_PAIR_ROW}, 'kept' AS merge_action FROM held ANTI JOIN sent USING (order_id, product_id)
UNION ALL SELECT {_PAIR_ROW}, 'updated' FROM sent SEMI JOIN held USING (order_id, product_id)
UNION ALL SELECT {_PAIR_ROW}, 'inserted' FROM sent ANTI JOIN held USING (order_id, product_id)"""

_DIFFERENCES = matching_names_sql(
    {
        name: f"sent.{name} IS DISTINCT FROM held.{name}"
        for name in ("order_num", "user_id", "order_timestamp", "total_amount", "date")
    }
)

MERGE_PREVIEW = f"""
WITH {FEEDS}, sent AS (FROM valid_orders {latest_per_key_sql("order_id")})
SELECT sent.order_id,
    CASE WHEN held.order_id IS NULL THEN 'insert' WHEN {_DIFFERENCES} IS NULL THEN 'unchanged'
        ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN {_DIFFERENCES} END AS changed_columns,
    held.total_amount AS old_amount, sent.total_amount AS new_amount
FROM sent LEFT JOIN stored_orders held ON held.order_id = sent.order_id"""

PRODUCT_HISTORY = f"""
WITH {FEEDS},
states AS (
    SELECT {_PRODUCT_ROW}, NULL::INT AS from_batch FROM stored_products
    UNION ALL
    (SELECT {_PRODUCT_ROW}, batch_no FROM valid_products {latest_per_key_sql("product_id, batch_no")})
),
changes AS (
    FROM states
    WINDOW w AS (PARTITION BY product_id ORDER BY from_batch NULLS FIRST)
    QUALIFY row_number() OVER w = 1
        OR department_id IS DISTINCT FROM lag(department_id) OVER w
        OR department IS DISTINCT FROM lag(department) OVER w
        OR product_name IS DISTINCT FROM lag(product_name) OVER w
)
SELECT product_id, (row_number() OVER w)::INT AS version_no, department_id, department, product_name,
    from_batch, lead(from_batch) OVER w AS to_batch, to_batch IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY from_batch NULLS FIRST)"""
