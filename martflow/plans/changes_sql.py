"""DuckDB statements for deliveries, repairs, audits, journeys and returning buyers, over the raw tables."""

from __future__ import annotations

from martflow.plans.analytics_sql import SESSIONS_CTE
from martflow.plans.quality_sql import UPSERT_ORDER_UPDATES_SQL
from martflow.plans.shop_sql import (
    CLEAN_PRODUCTS_CTE,
    CUSTOMER_SEGMENTS_SQL,
    DAILY_SALES_SQL,
    ENRICHED_CTES,
    NORMALIZED_ORDERS_CTE,
    PARSED_EVENTS_CTE,
    PRODUCT_PERFORMANCE_SQL,
    _avg,
)

_KEYS = {
    "order_date": "DATE", "region": "VARCHAR", "category": "VARCHAR", "customer_id": "BIGINT",
    "customer_name": "VARCHAR", "product_id": "BIGINT", "product_name": "VARCHAR",
}


def _changes(mart: str, sql: str, keys: tuple[str, ...], money: str) -> str:
    """Rows of a mart that differ between the stored and the merged orders."""
    source = "FROM shop_orders"
    before = sql.replace(source, "FROM (SELECT DISTINCT * FROM shop_orders)")
    after = sql.replace(source, f"FROM ({UPSERT_ORDER_UPDATES_SQL})")
    same = " AND ".join(f"b.{key} IS NOT DISTINCT FROM a.{key}" for key in keys)
    shown = ", ".join(
        f"CASE WHEN b.here THEN b.{key} ELSE a.{key} END AS {key}" if key in keys else f"CAST(NULL AS {kind}) AS {key}"
        for key, kind in _KEYS.items()
    )
    return f"""
SELECT '{mart}' AS mart, {shown},
       CASE WHEN b.here IS NULL THEN 'added' WHEN a.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.orders_count AS orders_before, a.orders_count AS orders_after, b.{money} AS money_before, a.{money} AS money_after
FROM (SELECT *, true AS here FROM ({before})) b FULL JOIN (SELECT *, true AS here FROM ({after})) a ON {same}
WHERE b IS DISTINCT FROM a"""


DELIVERY_TO_MARTS_SQL = "\nUNION ALL\n".join([
    _changes("daily_sales", DAILY_SALES_SQL, ("order_date", "region", "category"), "gmv"),
    _changes("customer_segments", CUSTOMER_SEGMENTS_SQL, ("customer_id", "customer_name", "region"), "total_spent"),
    _changes("product_performance", PRODUCT_PERFORMANCE_SQL, ("product_id", "product_name", "category"), "revenue"),
])

REPAIR_THEN_MARTS_SQL = f"""WITH {NORMALIZED_ORDERS_CTE},
orders AS (SELECT DISTINCT * FROM normalized_orders WHERE lower(trim(status)) = 'paid'),
customers AS (
  SELECT customer_id, min(nullif(lower(trim(region)), '')) AS region
  FROM shop_customers WHERE customer_name IS NOT NULL GROUP BY 1),
products AS (
  SELECT product_id, min(nullif(lower(trim(category)), '')) AS category
  FROM shop_products WHERE product_name IS NOT NULL GROUP BY 1)
SELECT order_date, region, category, count(DISTINCT order_id) AS orders_count,
       count(DISTINCT customer_id) AS active_customers, CAST(sum(quantity) AS BIGINT) AS items_sold,
       sum(total_amount) AS gmv, {_avg('sum(total_amount)', 'count(DISTINCT order_id)')} AS avg_order_value
FROM orders JOIN customers USING (customer_id) JOIN products USING (product_id)
WHERE order_date IS NOT NULL AND coalesce(quantity, 1) > 0 AND coalesce(total_amount, 1) > 0
GROUP BY order_date, region, category"""

ORDER_AMOUNT_AUDIT_SQL = f"""WITH {NORMALIZED_ORDERS_CTE},{CLEAN_PRODUCTS_CTE},
expected AS (
  SELECT DISTINCT o.order_id, o.product_id, o.quantity, o.total_amount, p.base_price * o.quantity AS amount
  FROM normalized_orders o JOIN clean_products p USING (product_id)
  WHERE o.status = 'paid' AND o.quantity IS NOT NULL AND o.total_amount IS NOT NULL AND p.base_price IS NOT NULL)
SELECT order_id, product_id, quantity, total_amount, amount AS expected_amount, total_amount - amount AS difference
FROM expected
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY abs(total_amount - amount), amount) = 1
    AND total_amount <> amount"""

PURCHASE_JOURNEYS_SQL = f"""WITH {PARSED_EVENTS_CTE},
known AS (
  SELECT DISTINCT * FROM parsed_events
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    AND event_type IN ('view', 'add_to_cart', 'purchase')),
bought AS (
  SELECT customer_id, product_id, event_time AS purchased_at, count(*) AS purchases
  FROM known WHERE event_type = 'purchase' GROUP BY ALL),
spans AS (
  SELECT *, lag(purchased_at) OVER (PARTITION BY customer_id, product_id ORDER BY purchased_at) AS previous FROM bought)
SELECT s.customer_id, s.product_id, s.purchased_at, any_value(s.purchases) AS purchases,
       count(*) FILTER (e.event_type = 'view') AS views, count(*) FILTER (e.event_type = 'add_to_cart') AS carts,
       min(e.event_time) AS first_touch, epoch_us(s.purchased_at - min(e.event_time)) / 60e6 AS minutes_to_purchase
FROM spans s LEFT JOIN known e
  ON e.customer_id = s.customer_id AND e.product_id = s.product_id AND e.event_type <> 'purchase'
 AND e.event_time <= s.purchased_at AND (s.previous IS NULL OR e.event_time > s.previous)
GROUP BY s.customer_id, s.product_id, s.purchased_at"""

ABANDONED_CARTS_SQL = f"""WITH {PARSED_EVENTS_CTE},{CLEAN_PRODUCTS_CTE},
known AS (
  SELECT DISTINCT * FROM parsed_events
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
bought AS (
  SELECT customer_id, product_id, max(event_time) AS last_purchase FROM known WHERE event_type = 'purchase' GROUP BY ALL),
carted AS (
  SELECT k.customer_id, k.product_id, count(*) AS carts, min(event_time) AS first_cart, max(event_time) AS last_cart
  FROM known k LEFT JOIN bought b USING (customer_id, product_id)
  WHERE event_type = 'add_to_cart' AND (last_purchase IS NULL OR event_time > last_purchase)
  GROUP BY ALL)
SELECT *, (SELECT count(*) FROM known v WHERE v.customer_id = c.customer_id AND v.product_id = c.product_id
             AND v.event_type = 'view' AND v.event_time > c.last_cart) AS views_since,
       (SELECT min(base_price) FROM clean_products p WHERE p.product_id = c.product_id AND base_price > 0) AS list_price
FROM carted c"""

CONCURRENT_SESSIONS_SQL = SESSIONS_CTE + """,
hours AS (
  SELECT hour, count(*) AS touched, count(*) FILTER (date_trunc('hour', session_start) = hour) AS opened
  FROM (SELECT session_start, unnest(generate_series(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR)) AS hour
        FROM sessions)
  GROUP BY hour),
moments AS (SELECT hour AS moment FROM hours UNION SELECT session_start FROM sessions),
counted AS (
  SELECT moment, count(*) AS open FROM moments JOIN sessions ON moment >= session_start AND moment <= session_end GROUP BY moment)
SELECT hour, opened, touched, coalesce(max(open), 0) AS peak, arg_min(moment, (-open, moment)) AS peak_at
FROM hours JOIN counted ON date_trunc('hour', moment) = hour GROUP BY hour, opened, touched"""

TIME_TO_SECOND_ORDER_SQL = ENRICHED_CTES + """,
placed AS (SELECT DISTINCT region, customer_id, order_id, order_date FROM orders_enriched WHERE order_date IS NOT NULL),
pairs AS (
  SELECT region, list_sort(list(order_date)) AS dates FROM placed GROUP BY region, customer_id),
waits AS (
  SELECT region, len(dates) > 1 AS returned,
         coalesce(dates[2], (SELECT max(order_date) FROM placed)) - dates[1] AS days FROM pairs),
steps AS (
  SELECT region, days, count(*) FILTER (returned) AS returned,
         sum(count(*)) OVER (PARTITION BY region ORDER BY days DESC) AS at_risk
  FROM waits GROUP BY region, days)
SELECT region, days, at_risk, returned,
       (SELECT product(1 - e.returned / e.at_risk) FROM steps e
        WHERE e.region IS NOT DISTINCT FROM s.region AND e.days <= s.days) AS waiting_share
FROM steps s WHERE returned > 0"""
