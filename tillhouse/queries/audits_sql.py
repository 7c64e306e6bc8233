"""DuckDB reference queries for the ``audits`` jobs."""

from pyspark.sql.types import StringType, StructField

from tillhouse.queries.shared_sql import (
    FEEDS,
    RULES,
    parse_date_sql,
    parse_timestamp_sql,
    latest_per_key_sql,
    matching_names_sql,
    utc_date_sql,
)
from tillhouse.retail import TABLES

_BATCH_ORDERS = (
    f"{FEEDS}, kept AS (FROM valid_orders {latest_per_key_sql('batch_no, order_id')})"
)


def _profile_sql(table: str, field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        value_expr = field.name
        numeric_expr = "NULL"
        length_expr = "length(v)"
    else:
        value_expr = f"CASE WHEN NOT isnan({field.name}) THEN {field.name} END"
        numeric_expr = "v"
        length_expr = "NULL"
    return f"""
    SELECT '{table}' AS table_name, batch_no, '{field.name}' AS column_name,
        sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
        count(v) AS distinct_count, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
        min({numeric_expr}::DOUBLE) AS min_number, max({numeric_expr}::DOUBLE) AS max_number,
        max({length_expr}::INT) AS max_length
    FROM (SELECT batch_no, {value_expr} AS v, count(*) AS n FROM feed_{table} GROUP BY ALL)
    GROUP BY batch_no"""


COLUMN_PROFILE = " UNION ALL ".join(
    _profile_sql(spec.name, field) for spec in TABLES for field in spec.source_schema
)

_MISDERIVED = f"""order_ts IS DISTINCT FROM {parse_timestamp_sql("order_timestamp")}
    OR order_date IS DISTINCT FROM {parse_date_sql("date")}"""


def _integrity_sql(prefix: str) -> str:
    missing_parent_expr = f"""NOT EXISTS (FROM {prefix}_products p WHERE p.product_id = t.product_id)
        OR NOT EXISTS (FROM {prefix}_orders o WHERE o.order_id = t.order_id)"""
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(*) AS row_count,
            count({key}) - count(DISTINCT {key}) AS repeated_keys,
            count(broken) AS rule_failures, count(*) FILTER (broken IS NULL AND orphaned) AS orphans,
            count(*) FILTER ({derived_mismatch_expr}) AS misderived_rows,
            repeated_keys + rule_failures + orphans + misderived_rows = 0 AS is_sound
        FROM (SELECT *, {matching_names_sql(RULES[table])} AS broken, {orphan_expr} AS orphaned FROM {prefix}_{table} t)"""
        for table, key, derived_mismatch_expr, orphan_expr in (
            ("products", "product_id", "false", "false"),
            ("orders", "order_id", _MISDERIVED, "false"),
            ("order_items", "id", _MISDERIVED, missing_parent_expr),
        )
    )


TABLE_INTEGRITY = _integrity_sql("stored")

DAMAGE_REPORT = _integrity_sql("damaged")

BATCH_DRIFT = f"""
WITH {_BATCH_ORDERS},
amounts AS (
    SELECT batch_no, total_amount, 1 AS sent FROM kept
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT batch_no) FROM kept)), total_amount, 0 FROM stored_orders
),
gaps AS (
    SELECT *, abs(sum(sent) OVER upto / sum(sent) OVER batch
        - sum(1 - sent) OVER upto / nullif(sum(1 - sent) OVER batch, 0)) AS gap
    FROM amounts
    WINDOW batch AS (PARTITION BY batch_no), upto AS (PARTITION BY batch_no ORDER BY total_amount)
)
SELECT batch_no, sum(sent)::BIGINT AS batch_orders, avg(total_amount) FILTER (sent = 1) AS batch_mean,
    avg(total_amount) FILTER (sent = 0) AS stored_mean, max(gap) AS max_share_gap
FROM gaps GROUP BY batch_no"""

LATE_ARRIVALS = f"""
WITH {_BATCH_ORDERS}
SELECT batch_no, date_trunc('month', {utc_date_sql("order_ts")})::DATE AS order_month,
    count(*) FILTER (NOT resent) AS first_arrivals, count(*) FILTER (resent) AS resends,
    avg(lag_days) FILTER (NOT resent) AS mean_lag_days,
    (max(lag_days) FILTER (NOT resent))::INT AS max_lag_days
FROM (
    SELECT *, {utc_date_sql("landed_at")} - {utc_date_sql("order_ts")} AS lag_days,
        order_id IN (SELECT order_id FROM stored_orders) OR EXISTS (
            FROM valid_orders e WHERE e.order_id = k.order_id AND e.batch_no < k.batch_no
        ) AS resent
    FROM kept k
) GROUP BY ALL"""

ORDER_ITEM_RECONCILIATION = """
SELECT order_id, count(i.id) AS item_count,
    count(*) FILTER (i.user_id <> o.user_id) AS user_mismatches,
    count(*) FILTER (i.order_ts <> o.order_ts) AS time_mismatches,
    count(i.id) FILTER (o.user_id IS NOT NULL AND i.order_date IS DISTINCT FROM o.order_date)
        AS date_mismatches,
    CASE WHEN count(o.user_id) = 0 THEN 'no_order' WHEN item_count = 0 THEN 'no_items'
        WHEN user_mismatches + time_mismatches + date_mismatches > 0 THEN 'mismatch'
        ELSE 'consistent' END AS status
FROM stored_orders o FULL JOIN stored_order_items i USING (order_id) GROUP BY order_id"""

ORDER_GAP_AUDIT = f"""
WITH history AS (
    SELECT order_id, user_id, lag(order_id) OVER w AS prior_order_id,
        ({utc_date_sql("order_ts")} - lag({utc_date_sql("order_ts")}) OVER w)::INT AS actual_gap_days
    FROM stored_orders WINDOW w AS (PARTITION BY user_id ORDER BY order_ts, order_id)
)
SELECT h.*, count(i.id) AS item_count,
    count(i.id) FILTER (i.days_since_prior_order IS DISTINCT FROM h.actual_gap_days)
        AS disagreeing_items
FROM history h LEFT JOIN stored_order_items i ON i.order_id = h.order_id GROUP BY ALL"""

ORDER_NUMBER_GAPS = f"""
WITH {FEEDS},
numbers AS (SELECT user_id, order_num FROM stored_orders UNION SELECT user_id, order_num FROM valid_orders)
SELECT user_id, lag(order_num, 1, 0) OVER (PARTITION BY user_id ORDER BY order_num) + 1 AS first_missing,
    order_num - 1 AS last_missing, order_num - first_missing AS missing_orders
FROM numbers WHERE order_num >= 0 QUALIFY missing_orders > 0"""

DEPARTMENT_SPELLINGS = r"""
SELECT department, row_count, first(department) OVER alike AS usual_spelling,
    first(row_count) OVER alike AS usual_row_count
FROM (SELECT department, count(*) AS row_count FROM stored_products GROUP BY department)
WINDOW alike AS (
    PARTITION BY lower(regexp_replace(department, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
    ORDER BY row_count DESC, department
)
QUALIFY department <> usual_spelling"""
