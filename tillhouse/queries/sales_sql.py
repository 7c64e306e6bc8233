"""DuckDB SQL equivalents of the ``sales`` queries."""

from tillhouse.queries.shared_sql import FEEDS, latest_per_key_sql, utc_date_sql

DAILY_REVENUE = """
SELECT order_date, sum(total_amount) AS revenue FROM stored_orders GROUP BY ALL ORDER BY 1 NULLS LAST"""

PUBLISH_CATALOG_TABLES = """
SELECT nullif(p.department, '') AS department, count(*) AS item_count,
    count(DISTINCT order_id) AS order_count, count(DISTINCT o.user_id) AS buyer_count
FROM stored_order_items i
JOIN stored_products p USING (product_id) JOIN stored_orders o USING (order_id)
WHERE i.order_date BETWEEN '2025-03-01' AND '2025-03-31' GROUP BY 1"""

REVENUE_FROM_FEED = f"""
WITH {FEEDS}
SELECT order_date, count(*) AS order_count, sum(total_amount) AS revenue
FROM (FROM valid_orders {latest_per_key_sql("order_id")}) GROUP BY ALL"""

REVENUE_RESTATEMENT = f"""
WITH {FEEDS},
lines AS (
    SELECT order_id, order_date, total_amount, batch_no::BIGINT AS batch_no, line_id FROM valid_orders
    UNION ALL SELECT order_id, order_date, total_amount, -10_000_000_000, 0 FROM stored_orders
),
batches AS (SELECT DISTINCT batch_no AS step FROM valid_orders),
earlier AS (FROM batches JOIN lines ON batch_no < step {latest_per_key_sql("step, order_id")}),
later AS (FROM batches JOIN lines ON batch_no <= step {latest_per_key_sql("step, order_id")}),
changed AS (
    SELECT step, order_id, order_date, total_amount FROM later
    EXCEPT SELECT step, order_id, order_date, total_amount FROM earlier
),
touched AS (
    SELECT step, order_id, order_date FROM changed
    UNION SELECT step, order_id, order_date FROM earlier SEMI JOIN changed USING (step, order_id)
)
SELECT step AS batch_no, order_date, sum(touches)::BIGINT AS changed_orders,
    sum(old_amount) AS revenue_before, sum(new_amount) AS revenue_after
FROM (
    SELECT step, order_date, 1 AS touches, 0e0 AS old_amount, 0e0 AS new_amount FROM touched
    UNION ALL SELECT step, order_date, 0, total_amount, 0 FROM earlier
    UNION ALL SELECT step, order_date, 0, 0, total_amount FROM later
) GROUP BY ALL HAVING changed_orders > 0"""

REVENUE_TREND = """
SELECT order_date, revenue,
    sum(revenue) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date)
        AS month_to_date,
    sum(revenue) OVER (
        ORDER BY order_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    ) AS revenue_week_before
FROM (
    SELECT order_date, sum(total_amount) AS revenue
    FROM stored_orders WHERE order_date IS NOT NULL GROUP BY ALL
)"""

DEPARTMENT_DAILY_REVENUE = """
SELECT order_date, department, count(id) AS item_count, count(DISTINCT order_id) AS order_count,
    sum(portion) AS revenue
FROM (
    SELECT o.order_date, p.department, i.id, order_id,
        o.total_amount / count(*) OVER (PARTITION BY order_id) AS portion
    FROM stored_orders o
    LEFT JOIN stored_order_items i USING (order_id) LEFT JOIN stored_products p USING (product_id)
) GROUP BY ALL"""

TOP_PRODUCTS = """
SELECT order_month, department, (row_number() OVER (
        PARTITION BY order_month, department ORDER BY order_count DESC, product_id
    ))::INT AS rank_no, product_id, product_name, order_count
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, department, product_id,
        product_name, count(DISTINCT order_id) AS order_count
    FROM stored_order_items JOIN stored_products USING (product_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
) QUALIFY rank_no <= 10"""

REORDER_RATES = """
SELECT product_id, department, count(id) AS item_count, count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (own_orders > 1) AS repeat_buyers,
    avg(reordered) FILTER (reordered IN (0, 1)) AS reorder_rate,
    avg(add_to_cart_order) FILTER (add_to_cart_order >= 1) AS mean_cart_position
FROM stored_products LEFT JOIN (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY product_id, user_id) AS own_orders
    FROM stored_order_items
) USING (product_id) GROUP BY ALL"""

CUSTOMER_VALUE = """
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_ts) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT user_id, max(order_ts) AS last_order_ts, count(*) AS order_count,
        sum(CASE WHEN abs(total_amount) < 1e12
            THEN total_amount::VARCHAR::DECIMAL(20, 2) * 100 ELSE 0 END)::BIGINT AS spend_cents
    FROM stored_orders GROUP BY ALL
)"""

COHORT_RETENTION = f"""
WITH placed AS (
    SELECT *, date_trunc('week', {utc_date_sql("order_ts")})::DATE AS order_week,
        min(order_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM stored_orders
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention,
    sum(total_amount) AS revenue
FROM placed JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3"""

_BASKETS = """
members AS (SELECT DISTINCT order_id, product_id FROM stored_order_items),
shop AS (SELECT count(DISTINCT order_id) AS baskets FROM members)"""

PRODUCT_PAIRS = f"""
WITH {_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.held AS orders_a, b.held AS orders_b,
    count(*) / a.held AS confidence_ab, count(*) / b.held AS confidence_ba,
    count(*) * (FROM shop) / (a.held * b.held) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held HAVING count(*) >= 3"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {_BASKETS},
held(order_id, products) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, products FROM (
        SELECT h.order_id, list_append(h.products, m.product_id) AS products,
            count(*) OVER (PARTITION BY h.products, m.product_id) AS n
        FROM held h JOIN members m ON m.order_id = h.order_id AND m.product_id > h.products[-1]
    ) WHERE n >= 10 AND n * 2000 >= (FROM shop)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
    count(*) AS order_count, count(*) / (FROM shop) AS support
FROM held WHERE len(products) > 1 GROUP BY products"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM ({PRODUCT_PAIRS}) WHERE pair_orders * 20 >= orders_a + orders_b - pair_orders
),
reach(product_id, origin) AS (
    SELECT product_id, product_id FROM stored_order_items
    UNION SELECT there, origin FROM reach JOIN links ON here = product_id WHERE origin < there
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reach GROUP BY product_id"""
