"""DuckDB statements stating what the analytics and event jobs return."""

from __future__ import annotations

from martflow.plans.quality_sql import MARTS_CTES
from martflow.plans.shop_sql import ENRICHED_CTES, PARSED_EVENTS_CTE, _date, _ts

DATED = "(SELECT * FROM orders_enriched WHERE order_date IS NOT NULL)"

RUNNING_GMV_BY_REGION_SQL = ENRICHED_CTES + f"""
SELECT region, order_date, gmv,
       CAST(sum(gmv) OVER (PARTITION BY region ORDER BY order_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_gmv
FROM (SELECT region, order_date, sum(total_amount) AS gmv FROM {DATED} GROUP BY ALL)"""

GMV_7DAY_MOVING_AVERAGE_SQL = ENRICHED_CTES + f"""
SELECT region, order_date, gmv,
       CAST(sum(gmv) OVER (PARTITION BY region ORDER BY order_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM (SELECT region, order_date, sum(coalesce(total_amount, 0)) AS gmv FROM {DATED} GROUP BY ALL)"""

REGION_CATEGORY_SHARE_SQL = ENRICHED_CTES + """
SELECT region, category, gmv,
       CASE WHEN sum(gmv) OVER (PARTITION BY region) <> 0
            THEN CAST(gmv AS DOUBLE) / CAST(sum(gmv) OVER (PARTITION BY region) AS DOUBLE) END AS share
FROM (SELECT region, category, sum(total_amount) AS gmv FROM orders_enriched GROUP BY ALL)"""

NEW_VS_RETURNING_DAILY_SQL = ENRICHED_CTES + f"""
SELECT order_date,
       count(*) FILTER (WHERE order_date = first_date) AS new_customers,
       count(*) FILTER (WHERE order_date > first_date) AS returning_customers
FROM (SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
      FROM (SELECT DISTINCT customer_id, order_date FROM {DATED}))
GROUP BY order_date"""

REPEAT_PURCHASE_RATE_SQL = ENRICHED_CTES + """
SELECT region, count(*) AS customers, count(*) FILTER (WHERE orders_count >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE orders_count >= 2) AS DOUBLE) / count(*) AS rate
FROM (SELECT customer_id, customer_name, region, count(DISTINCT order_id) AS orders_count
      FROM orders_enriched GROUP BY ALL)
GROUP BY region"""

AVG_DAYS_BETWEEN_ORDERS_SQL = ENRICHED_CTES + f"""
SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) AS order_days,
       CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS avg_gap_days
FROM (SELECT DISTINCT customer_id, order_date FROM {DATED})
GROUP BY customer_id HAVING count(*) >= 2"""

REGISTRATION_TO_FIRST_ORDER_SQL = ENRICHED_CTES + f"""
SELECT customer_id, min(registration_date) AS registration_date, min(order_date) AS first_order_date,
       CAST(min(order_date) - min(registration_date) AS INTEGER) AS days
FROM {DATED} GROUP BY customer_id"""

COHORT_RETENTION_SQL = ENRICHED_CTES + f""",
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM {DATED}),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
last AS (SELECT max(month) AS last_month FROM months),
grid AS (
  SELECT cohort_month, cohort_size, CAST(unnest(generate_series(0, datediff('month', cohort_month, last_month))) AS INTEGER) AS month_offset
  FROM sizes, last),
active AS (
  SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
         count(*) AS active_customers
  FROM months m JOIN cohorts c USING (customer_id) GROUP BY ALL)
SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(a.active_customers, 0) AS active_customers,
       CAST(coalesce(a.active_customers, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN active a USING (cohort_month, month_offset)"""

RFM_SEGMENTS_SQL = ENRICHED_CTES + f""",
per AS (
  SELECT customer_id,
         CAST((SELECT max(order_date) FROM {DATED}) - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency,
         CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(28,2)) AS monetary
  FROM {DATED} GROUP BY customer_id),
scored AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
  FROM per)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM scored"""

GMV_ANOMALY_DAYS_SQL = ENRICHED_CTES + """,
daily AS (
  SELECT region, order_date, sum(coalesce(total_amount, 0)) AS gmv FROM orders_enriched
  WHERE order_date IS NOT NULL AND region IS NOT NULL GROUP BY ALL),
spans AS (SELECT region, min(order_date) AS lo, max(order_date) AS hi FROM daily GROUP BY region),
cal AS (SELECT region, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_date FROM spans),
series AS (
  SELECT c.region, c.order_date, coalesce(CAST(d.gmv AS DOUBLE), 0.0) AS gmv
  FROM cal c LEFT JOIN daily d USING (region, order_date)),
stats AS (
  SELECT *, count(*) OVER w AS n, avg(gmv) OVER w AS baseline_mean, stddev_pop(gmv) OVER w AS baseline_sd
  FROM series WINDOW w AS (PARTITION BY region ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT region, order_date, gmv, baseline_mean, baseline_sd, (gmv - baseline_mean) / baseline_sd AS z
FROM stats WHERE n = 28 AND baseline_sd > 0 AND abs((gmv - baseline_mean) / baseline_sd) > 3"""

TOP_PRODUCTS_PER_CATEGORY_SQL = MARTS_CTES + """
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue, items_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id,
                               product_name NULLS FIRST) AS rank
  FROM product_performance) WHERE rank <= 10"""

TOP_CUSTOMERS_PER_REGION_SQL = MARTS_CTES + """
SELECT region, CAST(rank AS INTEGER) AS rank, customer_id, customer_name, total_spent, segment FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_spent DESC NULLS LAST, customer_id,
                               customer_name NULLS FIRST) AS rank
  FROM customer_segments) WHERE rank <= 10"""

CANCELLATION_RATE_BY_CATEGORY_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, product_id, status,
         CAST(date_trunc('month', {_date('order_date')}) AS DATE) AS month
  FROM shop_orders WHERE status IN ('paid', 'cancelled', 'refunded')),
cat AS (SELECT product_id, min(category) AS category FROM shop_products WHERE category IS NOT NULL GROUP BY product_id)
SELECT category, month, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(DISTINCT order_id) FILTER (WHERE status = 'refunded') AS refunded,
       CAST(count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') AS DOUBLE) / count(DISTINCT order_id) AS cancel_rate,
       CAST(count(DISTINCT order_id) FILTER (WHERE status = 'refunded') AS DOUBLE) / count(DISTINCT order_id) AS refund_rate
FROM o JOIN cat USING (product_id) WHERE month IS NOT NULL GROUP BY category, month"""

ORDER_EVENT_RECONCILIATION_SQL = f"""
WITH p AS (
  SELECT customer_id, product_id, {_date('order_date')} AS day, count(DISTINCT order_id) AS paid_orders
  FROM shop_orders WHERE status = 'paid' AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND {_date('order_date')} IS NOT NULL GROUP BY ALL),
e AS (
  SELECT customer_id, product_id, CAST({_ts('event_time')} AS DATE) AS day, count(DISTINCT event_id) AS purchases
  FROM shop_events WHERE event_type = 'purchase' AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND {_ts('event_time')} IS NOT NULL GROUP BY ALL)
SELECT customer_id, product_id, day, coalesce(paid_orders, 0) AS paid_orders, coalesce(purchases, 0) AS purchases
FROM p FULL JOIN e USING (customer_id, product_id, day)
WHERE coalesce(paid_orders, 0) <> coalesce(purchases, 0)"""

MART_TOTALS_RECONCILIATION_SQL = MARTS_CTES + """,
t AS (SELECT
  (SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) FROM orders_enriched) AS silver_money,
  (SELECT CAST(sum(gmv) AS DECIMAL(38,2)) FROM daily_sales) AS gmv_total,
  (SELECT CAST(sum(total_spent) AS DECIMAL(38,2)) FROM customer_segments) AS spent_total,
  (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) FROM product_performance) AS revenue_total,
  (SELECT CAST(sum(quantity) AS BIGINT) FROM orders_enriched) AS silver_items,
  (SELECT CAST(sum(items_sold) AS BIGINT) FROM daily_sales) AS daily_items,
  (SELECT CAST(sum(items_sold) AS BIGINT) FROM product_performance) AS product_items)
SELECT *, silver_money IS NOT DISTINCT FROM gmv_total AND silver_money IS NOT DISTINCT FROM spent_total
          AND silver_money IS NOT DISTINCT FROM revenue_total AND silver_items IS NOT DISTINCT FROM daily_items
          AND silver_items IS NOT DISTINCT FROM product_items AS consistent
FROM t"""

TIMED_EVENTS = f"""WITH {PARSED_EVENTS_CTE},
timed AS (SELECT DISTINCT * FROM parsed_events WHERE customer_id IS NOT NULL AND event_time IS NOT NULL)"""

EVENT_FUNNEL_DAILY_SQL = TIMED_EVENTS + """
SELECT CAST(event_time AS DATE) AS event_date,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'add_to_cart') AS carters,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       CAST(carters AS DOUBLE) / nullif(viewers, 0) AS view_to_cart,
       CAST(buyers AS DOUBLE) / nullif(carters, 0) AS cart_to_purchase
FROM timed GROUP BY ALL"""

PRODUCT_FUNNEL_SQL = """
SELECT product_id,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'view') AS views,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(carts AS DOUBLE) / nullif(views, 0) AS cart_rate,
       CAST(purchases AS DOUBLE) / nullif(carts, 0) AS purchase_rate
FROM shop_events WHERE product_id IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'purchase')
GROUP BY product_id"""

SESSIONS_CTE = TIMED_EVENTS + """,
flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM timed WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY event_time, event_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged),
sessions AS (
  SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
         count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
         bool_or(coalesce(event_type = 'purchase', false)) AS purchased
  FROM numbered GROUP BY customer_id, session_no)"""

SESSIONIZE_EVENTS_SQL = SESSIONS_CTE + "\nSELECT * FROM sessions"

SESSION_SUMMARY_DAILY_SQL = SESSIONS_CTE + """
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions,
       avg(CAST(events AS DOUBLE)) AS avg_events, avg(CAST(purchased AS DOUBLE)) AS purchase_share,
       avg(epoch_us(session_end) - epoch_us(session_start)) / 60e6 AS avg_minutes
FROM sessions GROUP BY ALL"""
