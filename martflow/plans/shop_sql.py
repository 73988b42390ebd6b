"""DuckDB statements that state what the shop jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (``shop_orders``, ``shop_customers``, ...). The tests
run them next to the Spark jobs and compare the rows. Money is cast through
its shortest text so that rounding matches the engine, and averages use
whole-cent arithmetic, which is exact.
"""

from __future__ import annotations

DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
TS_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def _date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{DATE_PATTERN}') "
        f"THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def _ts(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{TS_PATTERN}') "
        f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END)"
    )


def _money(c: str) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(18,2))"


def _avg(money: str, n: str) -> str:
    cents = f"CAST(({money}) * 100 AS HUGEINT)"
    return (
        f"CAST(CASE WHEN ({money}) IS NULL OR {n} = 0 THEN NULL ELSE "
        f"sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) / 100.0 END AS DECIMAL(29,2))"
    )


NORMALIZED_ORDERS_CTE = f"""
normalized_orders AS (
  SELECT order_id, customer_id, product_id, {_date('order_date')} AS order_date,
         TRY_CAST(quantity AS INTEGER) AS quantity, {_money('total_amount')} AS total_amount, status
  FROM shop_orders)"""

CLEAN_CUSTOMERS_CTE = f"""
clean_customers AS (
  SELECT customer_id, customer_name, region, {_date('registration_date')} AS registration_date
  FROM shop_customers)"""

CLEAN_PRODUCTS_CTE = f"""
clean_products AS (
  SELECT product_id, product_name, category, {_money('base_price')} AS base_price
  FROM shop_products)"""

PARSED_EVENTS_CTE = f"""
parsed_events AS (
  SELECT event_id, customer_id, {_ts('event_time')} AS event_time, event_type, product_id
  FROM shop_events)"""

ENRICHED_CTES = f"""WITH {NORMALIZED_ORDERS_CTE},{CLEAN_CUSTOMERS_CTE},{CLEAN_PRODUCTS_CTE},
orders_enriched AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.total_amount,
         o.status, c.customer_name, c.region, c.registration_date, p.product_name, p.category,
         p.base_price
  FROM normalized_orders o
  JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN clean_products p ON o.product_id = p.product_id
  WHERE o.status = 'paid' AND c.customer_name IS NOT NULL AND p.product_name IS NOT NULL)"""

READ_RAW_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, status
FROM shop_orders"""

FILTER_PAID_ORDERS_SQL = READ_RAW_ORDERS_SQL + "\nWHERE status = 'paid'"

NORMALIZE_ORDERS_SQL = f"WITH {NORMALIZED_ORDERS_CTE} SELECT * FROM normalized_orders"

CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE} SELECT * FROM clean_customers"

CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_PRODUCTS_CTE} SELECT * FROM clean_products"

PARSE_EVENT_TIME_SQL = f"WITH {PARSED_EVENTS_CTE} SELECT * FROM parsed_events"

ORPHAN_KEYS_SQL = """
SELECT o.customer_id AS child_key FROM shop_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)"""

ORDERS_ENRICHED_SQL = ENRICHED_CTES + "\nSELECT * FROM orders_enriched"

DAILY_SALES_BODY = f"""
daily_sales AS (
  SELECT order_date, region, category, orders_count, active_customers, items_sold, gmv,
         {_avg('gmv', 'orders_count')} AS avg_order_value
  FROM (SELECT order_date, region, category,
               count(DISTINCT order_id) AS orders_count,
               count(DISTINCT customer_id) AS active_customers,
               CAST(sum(quantity) AS BIGINT) AS items_sold,
               sum(total_amount) AS gmv
        FROM orders_enriched GROUP BY ALL))"""

DAILY_SALES_SQL = ENRICHED_CTES + "," + DAILY_SALES_BODY + "\nSELECT * FROM daily_sales"

MONTHLY_SALES_SQL = (
    ENRICHED_CTES
    + f""",
monthly AS (
  SELECT date_trunc('month', order_date)::DATE AS month, region, category,
         count(DISTINCT order_id) AS orders_count,
         count(DISTINCT customer_id) AS active_customers,
         CAST(sum(quantity) AS BIGINT) AS items_sold, sum(total_amount) AS gmv
  FROM orders_enriched GROUP BY ALL)
SELECT month, region, category, orders_count, active_customers, items_sold, gmv,
       {_avg('gmv', 'orders_count')} AS avg_order_value
FROM monthly"""
)

CUSTOMER_METRICS_BODY = f"""
customer_metrics AS (
  SELECT customer_id, customer_name, region, orders_count, total_spent,
         {_avg('total_spent', 'orders_count')} AS avg_order_value
  FROM (SELECT customer_id, customer_name, region,
               count(DISTINCT order_id) AS orders_count, sum(total_amount) AS total_spent
        FROM orders_enriched GROUP BY ALL))"""

CUSTOMER_METRICS_SQL = ENRICHED_CTES + "," + CUSTOMER_METRICS_BODY + "\nSELECT * FROM customer_metrics"

CUSTOMER_SEGMENTS_BODY = """
customer_segments AS (
  SELECT *, CASE WHEN total_spent >= 50000 THEN 'high_value'
                 WHEN orders_count >= 3 THEN 'regular'
                 ELSE 'new_or_low_activity' END AS segment
  FROM customer_metrics)"""

CUSTOMER_SEGMENTS_SQL = (
    ENRICHED_CTES + "," + CUSTOMER_METRICS_BODY + "," + CUSTOMER_SEGMENTS_BODY
    + "\nSELECT * FROM customer_segments"
)

PRODUCT_PERFORMANCE_BODY = """
product_performance AS (
  SELECT product_id, product_name, category,
         count(DISTINCT order_id) AS orders_count,
         CAST(sum(quantity) AS BIGINT) AS items_sold,
         sum(total_amount) AS revenue,
         count(DISTINCT customer_id) AS buyers
  FROM orders_enriched GROUP BY ALL)"""

PRODUCT_PERFORMANCE_SQL = (
    ENRICHED_CTES + "," + PRODUCT_PERFORMANCE_BODY + "\nSELECT * FROM product_performance"
)

REPORT_DAILY_SALES_SQL = (
    ENRICHED_CTES + "," + DAILY_SALES_BODY + """
SELECT order_date, region, category, orders_count, gmv, avg_order_value FROM daily_sales
ORDER BY order_date ASC NULLS FIRST, gmv DESC NULLS LAST, region ASC NULLS FIRST,
         category ASC NULLS FIRST"""
)

REPORT_SEGMENT_REVENUE_SQL = (
    ENRICHED_CTES + "," + CUSTOMER_METRICS_BODY + "," + CUSTOMER_SEGMENTS_BODY + """
SELECT segment, count(*) AS customers, CAST(sum(total_spent) AS DECIMAL(38,2)) AS revenue
FROM customer_segments GROUP BY segment
ORDER BY revenue DESC NULLS LAST, segment ASC"""
)

REPORT_CATEGORY_REVENUE_SQL = (
    ENRICHED_CTES + "," + PRODUCT_PERFORMANCE_BODY + """
SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(items_sold) AS BIGINT) AS items_sold
FROM product_performance GROUP BY category
ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST"""
)

SALES_CUBE_REGION_CATEGORY_SQL = (
    ENRICHED_CTES + """
SELECT region, category, grouping(region) = 1 AS region_total,
       grouping(category) = 1 AS category_total,
       count(DISTINCT order_id) AS orders_count,
       count(DISTINCT customer_id) AS active_customers, sum(total_amount) AS gmv
FROM orders_enriched GROUP BY CUBE (region, category)"""
)
