"""Shared DuckDB SQL for the cross-checks: timestamp parsing, feed preparation and foreign key checks."""

LOAD_TIME = "TIMESTAMPTZ '2025-07-02 00:00:00+00'"
SNAPSHOT_TIME = "TIMESTAMPTZ '2025-04-02 00:00:00+00'"

TABLE_NAMES = (
    "(VALUES ('products', 1), ('orders', 2), ('order_items', 3)) t(table_name, place)"
)
ORDER_COLUMNS = "order_id, order_num, user_id, order_timestamp, total_amount, date"
ITEM_COLUMNS = (
    "id, order_id, user_id, days_since_prior_order, product_id, add_to_cart_order, reordered, "
    "order_timestamp, date"
)

RULES = {
    "products": {"null_product_id": "product_id IS NULL"},
    "orders": {
        "null_order_id": "order_id IS NULL",
        "null_user_id": "user_id IS NULL",
        "bad_timestamp": "order_ts IS NULL",
        "bad_amount": "total_amount IS NULL OR isnan(total_amount) OR total_amount < 0",
    },
    "order_items": {
        "null_id": "id IS NULL",
        "null_order_id": "order_id IS NULL",
        "null_user_id": "user_id IS NULL",
        "null_product_id": "product_id IS NULL",
        "bad_timestamp": "order_ts IS NULL",
        "negative_gap": "days_since_prior_order < 0",
    },
}

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp string, assuming UTC if it has no offset."""
    trimmed = f"trim({expr}, ' ')"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '{_TIMESTAMP_PATTERN}') THEN TRY_CAST({trimmed} || CASE
        WHEN length({trimmed}) = 10 THEN ' 00:00:00Z'
        WHEN regexp_matches({trimmed}, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ) END"""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses the date part of a timestamp string without time zone conversion."""
    return f"CASE WHEN {parse_timestamp_sql(expr)} IS NOT NULL THEN TRY_CAST(trim({expr})[:10] AS DATE) END"


def utc_date_sql(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def hours_between_sql(start: str, end: str) -> str:
    """Return SQL for the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3.6e9)"


def matching_names_sql(conditions: dict[str, str]) -> str:
    """Return SQL for the comma-separated names of the true conditions, or null if there are none."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"nullif(concat_ws(',', {cases}), '')"


def latest_per_key_sql(keys: str) -> str:
    """Return a QUALIFY clause that deduplicates feed records, keeping the latest per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY batch_no DESC, line_id DESC) = 1"


def _nan_to_null_sql(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"


_EVENT_TIME = f"{parse_timestamp_sql('order_timestamp')} AS order_ts, {parse_date_sql('date')} AS order_date"

FEEDS = f"""
valid_products AS (
    SELECT * REPLACE (nullif(department, '') AS department)
    FROM feed_products WHERE product_id IS NOT NULL
),
order_lines AS (
    SELECT * REPLACE ({_nan_to_null_sql("total_amount")}), {_EVENT_TIME}
    FROM feed_orders
),
valid_orders AS (
    FROM order_lines
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_ts IS NOT NULL AND total_amount >= 0
),
item_lines AS (
    SELECT * REPLACE ({_nan_to_null_sql("days_since_prior_order")}),
        {_EVENT_TIME},
        id IS NOT NULL AND order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
            AND order_ts IS NOT NULL AND coalesce(days_since_prior_order, 0) >= 0 AS is_valid
    FROM feed_order_items
),
valid_items AS (FROM item_lines WHERE is_valid)"""

VALIDATED_ITEMS = f"""{FEEDS},
checked_items AS (
    SELECT i.*,
        EXISTS (FROM stored_products p WHERE p.product_id = i.product_id) OR EXISTS (
            FROM valid_products p WHERE p.product_id = i.product_id AND p.batch_no <= i.batch_no
        ) AS has_product,
        EXISTS (FROM stored_orders o WHERE o.order_id = i.order_id) OR EXISTS (
            FROM valid_orders o WHERE o.order_id = i.order_id AND o.batch_no <= i.batch_no
        ) AS has_order
    FROM item_lines i
),
judged_items AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'rule' WHEN NOT has_product THEN 'no_product'
        WHEN NOT has_order THEN 'no_order' END AS cause
    FROM checked_items
)"""
