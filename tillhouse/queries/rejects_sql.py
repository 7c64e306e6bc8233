"""DuckDB SQL equivalents of the ``rejects`` queries."""

from tillhouse.queries.shared_sql import (
    SNAPSHOT_TIME,
    hours_between_sql,
    parse_timestamp_sql,
    utc_date_sql,
)


def _json_field_sql(name: str, sql_type: str, *json_types: str) -> str:
    type_matches = f"json_type(doc, '$.{name}') IN {list(json_types)}"
    return f"CASE WHEN {type_matches} THEN TRY_CAST(doc ->> '$.{name}' AS {sql_type}) END AS {name}"


_FIELDS = ", ".join(
    [
        *(
            _json_field_sql(n, "BIGINT", "BIGINT", "UBIGINT")
            for n in ("id", "order_id", "user_id", "product_id")
        ),
        *(
            _json_field_sql(n, "VARCHAR", "VARCHAR")
            for n in ("order_timestamp", "reject_reason", "rejected_at")
        ),
        _json_field_sql(
            "days_since_prior_order", "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE"
        ),
    ]
)

PARSED_LINES = f"""parsed AS (
    SELECT entry_id, table_name, json_text, doc IS NOT NULL AS readable, {_FIELDS}
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(json_text AS JSON)) = 'OBJECT' THEN json_text END AS doc
        FROM quarantine_lines
    )
)"""

QUARANTINE_SUMMARY = f"""
WITH {PARSED_LINES}
SELECT table_name, {utc_date_sql(parse_timestamp_sql("rejected_at"))} AS rejected_day, reject_reason,
    count(*) AS line_count, count(*) FILTER (NOT readable) AS unreadable_lines,
    count(DISTINCT row_key) AS distinct_keys, count(*) - count(row_key) AS keyless_lines
FROM (
    SELECT *, CASE table_name WHEN 'products' THEN product_id WHEN 'orders' THEN order_id
        WHEN 'order_items' THEN id END AS row_key
    FROM parsed
) GROUP BY ALL"""

QUARANTINE_REDRIVE = f"""
WITH {PARSED_LINES},
tried AS (
    SELECT *, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN id IS NULL OR order_id IS NULL OR user_id IS NULL OR product_id IS NULL
            OR {parse_timestamp_sql("order_timestamp")} IS NULL OR days_since_prior_order < 0 THEN 'invalid'
        WHEN id IN (SELECT id FROM stored_order_items) THEN 'already_stored'
        WHEN product_id NOT IN (SELECT product_id FROM stored_products) THEN 'no_product'
        WHEN order_id NOT IN (SELECT order_id FROM stored_orders) THEN 'no_order'
    END AS obstacle
    FROM parsed WHERE table_name = 'order_items'
)
SELECT entry_id, id, order_id, product_id, CASE
    WHEN obstacle IS NOT NULL THEN obstacle
    WHEN entry_id < max(entry_id) OVER (PARTITION BY id, obstacle) THEN 'superseded'
    ELSE 'recovered' END AS outcome
FROM tried"""

QUARANTINE_RETENTION = f"""
WITH {PARSED_LINES}
FROM (SELECT entry_id, table_name, json_text, {parse_timestamp_sql("rejected_at")} AS rejected_at FROM parsed)
WHERE rejected_at IS NULL OR {hours_between_sql("rejected_at", SNAPSHOT_TIME)} <= 30 * 24"""
