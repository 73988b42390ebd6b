"""DuckDB statements stating what the quality and profiling jobs return."""

from __future__ import annotations

from martflow.plans.shop_sql import (
        CUSTOMER_METRICS_BODY,
    CUSTOMER_SEGMENTS_BODY,
    DAILY_SALES_BODY,
    ENRICHED_CTES,
    PRODUCT_PERFORMANCE_BODY,
    _date,
    _money,
    _ts,
)

MARTS_CTES = (
    ENRICHED_CTES + "," + DAILY_SALES_BODY + "," + CUSTOMER_METRICS_BODY + ","
    + CUSTOMER_SEGMENTS_BODY + "," + PRODUCT_PERFORMANCE_BODY
)


def _rules(dataset: str, source: str, not_null=(), positive=()) -> str:
    parts = [
        f"SELECT '{dataset}' AS dataset, 'not_empty' AS rule, NULL::VARCHAR AS \"column\", "
        f"CASE WHEN count(*) = 0 THEN 1 ELSE 0 END::BIGINT AS violations FROM {source}"
    ]
    parts += [
        f"SELECT '{dataset}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL)::BIGINT FROM {source}"
        for c in not_null
    ]
    parts += [
        f"SELECT '{dataset}', 'positive', '{c}', count(*) FILTER (WHERE {c} <= 0)::BIGINT FROM {source}"
        for c in positive
    ]
    return "\nUNION ALL ".join(parts)


BRONZE_EVENTS = f"(SELECT event_id, customer_id, {_ts('event_time')} AS event_time, event_type FROM shop_events)"

BRONZE_RULES_UNION = "\nUNION ALL ".join(
    [
        _rules("customers", "shop_customers", ["customer_id", "customer_name", "region"]),
        _rules("products", "shop_products", ["product_id", "product_name", "category"], ["base_price"]),
        _rules(
            "orders",
            "shop_orders",
            ["order_id", "customer_id", "product_id", "order_date", "status"],
            ["quantity", "total_amount"],
        ),
        _rules("events", BRONZE_EVENTS, ["event_id", "customer_id", "event_time", "event_type"]),
    ]
)

LOAD_BRONZE_SQL = f"SELECT *, violations = 0 AS passed FROM ({BRONZE_RULES_UNION})"

FK_UNION = """
SELECT 'orders' AS dataset, 'foreign_key' AS rule, 'customer_id' AS "column",
       count(*) FILTER (WHERE o.customer_id IS NULL OR NOT EXISTS
         (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id))::BIGINT AS violations
FROM shop_orders o
UNION ALL
SELECT 'orders', 'foreign_key', 'product_id',
       count(*) FILTER (WHERE o.product_id IS NULL OR NOT EXISTS
         (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id))::BIGINT
FROM shop_orders o"""

SILVER_RULES_UNION = FK_UNION + "\nUNION ALL " + _rules(
    "silver_orders",
    "orders_enriched",
    ["order_id", "customer_id", "product_id", "order_date"],
    ["quantity", "total_amount"],
)

BUILD_SILVER_SQL = ENRICHED_CTES + f"\nSELECT *, violations = 0 AS passed FROM ({SILVER_RULES_UNION})"

GOLD_RULES_UNION = "\nUNION ALL ".join(
    [
        _rules("silver_orders", "orders_enriched"),
        _rules("daily_sales", "daily_sales", ["order_date", "region", "category"], ["orders_count", "gmv"]),
        _rules("customer_segments", "customer_segments", ["customer_id", "segment"]),
        _rules("product_performance", "product_performance", ["product_id", "category"], ["revenue"]),
    ]
)

BUILD_GOLD_SQL = MARTS_CTES + f"\nSELECT *, violations = 0 AS passed FROM ({GOLD_RULES_UNION})"

QUALITY_GATE_REPORT_SQL = MARTS_CTES + f"""
SELECT stage, dataset, rule, "column", violations, violations = 0 AS passed FROM (
  SELECT 'bronze' AS stage, * FROM ({BRONZE_RULES_UNION})
  UNION ALL SELECT 'silver', * FROM ({SILVER_RULES_UNION})
  UNION ALL SELECT 'gold', * FROM ({GOLD_RULES_UNION}))"""

EXISTS_INVALID_ROWS_SQL = f"""
SELECT dataset, rule, "column", violations > 0 AS has_violation FROM ({BRONZE_RULES_UNION})"""

CHECK_NOT_EMPTY_SQL = """
SELECT 'customers' AS dataset, count(*) AS rows, count(*) > 0 AS passed FROM shop_customers
UNION ALL SELECT 'products', count(*), count(*) > 0 FROM shop_products
UNION ALL SELECT 'orders', count(*), count(*) > 0 FROM shop_orders
UNION ALL SELECT 'events', count(*), count(*) > 0 FROM shop_events"""

CHECK_NOT_NULL_SQL = f"""
SELECT dataset, "column", violations AS nulls, violations = 0 AS passed
FROM ({BRONZE_RULES_UNION}) WHERE rule = 'not_null'"""

CHECK_POSITIVE_SQL = f"""
SELECT dataset, "column", violations, violations = 0 AS passed
FROM ({BRONZE_RULES_UNION}) WHERE rule = 'positive'"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'orders.customer_id' AS child_key, 'customers.customer_id' AS parent_key,
       count(*)::BIGINT AS violations, count(DISTINCT o.customer_id)::BIGINT AS missing_keys,
       count(*) = 0 AS passed
FROM shop_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'orders.product_id', 'products.product_id', count(*)::BIGINT,
       count(DISTINCT o.product_id)::BIGINT, count(*) = 0
FROM shop_orders o
WHERE o.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id)"""

QUARANTINE_INVALID_ROWS_SQL = f"""
WITH c AS (
  SELECT customer_id, CASE WHEN customer_name IS NULL THEN 'null_customer_name'
                           WHEN region IS NULL THEN 'null_region' END AS reason
  FROM shop_customers),
p AS (
  SELECT product_id, CASE WHEN product_name IS NULL THEN 'null_product_name'
                          WHEN category IS NULL THEN 'null_category'
                          WHEN base_price <= 0 THEN 'nonpositive_base_price' END AS reason
  FROM shop_products),
o AS (
  SELECT order_id, CASE
      WHEN customer_id IS NULL THEN 'null_customer_id'
      WHEN product_id IS NULL THEN 'null_product_id'
      WHEN order_date IS NULL THEN 'null_order_date'
      WHEN status IS NULL THEN 'null_status'
      WHEN quantity <= 0 THEN 'nonpositive_quantity'
      WHEN total_amount <= 0 THEN 'nonpositive_total_amount'
      WHEN customer_id NOT IN (SELECT customer_id FROM c WHERE reason IS NULL) THEN 'unknown_customer'
      WHEN product_id NOT IN (SELECT product_id FROM p WHERE reason IS NULL) THEN 'unknown_product'
      WHEN status = 'paid' AND {_date('order_date')} IS NULL THEN 'bad_order_date'
      WHEN status = 'paid' AND {_money('total_amount')} = 0 THEN 'zero_amount' END AS reason
  FROM shop_orders),
e AS (
  SELECT event_id, CASE WHEN customer_id IS NULL THEN 'null_customer_id'
                        WHEN {_ts('event_time')} IS NULL THEN 'bad_event_time'
                        WHEN event_type IS NULL THEN 'null_event_type' END AS reason
  FROM shop_events)
SELECT 'customers' AS dataset, customer_id AS row_key, reason FROM c WHERE reason IS NOT NULL
UNION ALL SELECT 'products', product_id, reason FROM p WHERE reason IS NOT NULL
UNION ALL SELECT 'orders', order_id, reason FROM o WHERE reason IS NOT NULL
UNION ALL SELECT 'events', event_id, reason FROM e WHERE reason IS NOT NULL"""


_COLUMNS = {
    "shop_customers": ["customer_id", "customer_name", "region", "registration_date"],
    "shop_products": ["product_id", "product_name", "category", "base_price"],
    "shop_orders": ["order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount", "status"],
    "shop_order_updates": ["order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount", "status"],
    "shop_events": ["event_id", "customer_id", "event_time", "event_type", "product_id"],
}

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, k AS key_value, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions
FROM (SELECT {key} AS k, count(*) AS n FROM {t} GROUP BY ALL_COLUMNS_{t})
GROUP BY k HAVING sum(n) >= 2"""
    for t, key in [
        ("shop_customers", "customer_id"),
        ("shop_products", "product_id"),
        ("shop_orders", "order_id"),
        ("shop_order_updates", "order_id"),
        ("shop_events", "event_id"),
    ]
)


for _t, _cols in _COLUMNS.items():
    DUPLICATE_KEY_REPORT_SQL = DUPLICATE_KEY_REPORT_SQL.replace(f"ALL_COLUMNS_{_t}", ", ".join(_cols))

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values,
       CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM {t}"""
    for t, cols in _COLUMNS.items()
    for c in cols
)

DEDUPE_RAW_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"

STATUS_VALUE_PROFILE_SQL = r"""
SELECT status, count(*) AS rows, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS normalized,
       coalesce(status = 'paid', false) AS kept_as_paid
FROM shop_orders GROUP BY status"""

TABLE_ROW_COUNTS_SQL = MARTS_CTES + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows
UNION ALL SELECT 'products', (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'events', (SELECT count(*) FROM shop_events)
UNION ALL SELECT 'orders_enriched', (SELECT count(*) FROM orders_enriched)
UNION ALL SELECT 'daily_sales', (SELECT count(*) FROM daily_sales)
UNION ALL SELECT 'customer_segments', (SELECT count(*) FROM customer_segments)
UNION ALL SELECT 'product_performance', (SELECT count(*) FROM product_performance)"""


def _reject(table: str, key: str, cols: list[str], numeric: list[str], money: list[str]) -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    negative = " OR ".join(f"{c} < 0" for c in numeric + money)
    overflow = " OR ".join(f"abs({c}) >= 1e16" for c in money)
    return f"""
SELECT '{table}' AS table_name, {key} AS key_text,
       CASE WHEN {any_null} THEN 'null_value' WHEN {negative} THEN 'negative'
            WHEN {overflow} THEN 'overflow' END AS reason
FROM {table}"""


CONFORM_MART_SCHEMA_SQL = MARTS_CTES + """
SELECT * FROM (""" + "\nUNION ALL ".join(
    [
        _reject(
            "daily_sales",
            "concat_ws('|', coalesce(CAST(order_date AS VARCHAR), ''), coalesce(region, ''), coalesce(category, ''))",
            ["order_date", "region", "category", "orders_count", "active_customers", "items_sold", "gmv", "avg_order_value"],
            ["orders_count", "active_customers", "items_sold"],
            ["gmv", "avg_order_value"],
        ),
        _reject(
            "customer_segments",
            "concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), ''), coalesce(customer_name, ''), coalesce(region, ''))",
            ["customer_id", "customer_name", "region", "orders_count", "total_spent", "avg_order_value", "segment"],
            ["orders_count"],
            ["total_spent", "avg_order_value"],
        ),
        _reject(
            "product_performance",
            "concat_ws('|', coalesce(CAST(product_id AS VARCHAR), ''), coalesce(product_name, ''), coalesce(category, ''))",
            ["product_id", "product_name", "category", "orders_count", "items_sold", "revenue", "buyers"],
            ["orders_count", "items_sold", "buyers"],
            ["revenue"],
        ),
    ]
) + ") WHERE reason IS NOT NULL"

CREATE_MART_TABLES_SQL = """
SELECT * FROM (VALUES
  ('daily_sales', 1, 'order_date', 'date'), ('daily_sales', 2, 'region', 'string'),
  ('daily_sales', 3, 'category', 'string'), ('daily_sales', 4, 'orders_count', 'bigint'),
  ('daily_sales', 5, 'active_customers', 'bigint'), ('daily_sales', 6, 'items_sold', 'bigint'),
  ('daily_sales', 7, 'gmv', 'decimal(18,2)'), ('daily_sales', 8, 'avg_order_value', 'decimal(18,2)'),
  ('customer_segments', 1, 'customer_id', 'bigint'), ('customer_segments', 2, 'customer_name', 'string'),
  ('customer_segments', 3, 'region', 'string'), ('customer_segments', 4, 'orders_count', 'bigint'),
  ('customer_segments', 5, 'total_spent', 'decimal(18,2)'),
  ('customer_segments', 6, 'avg_order_value', 'decimal(18,2)'), ('customer_segments', 7, 'segment', 'string'),
  ('product_performance', 1, 'product_id', 'bigint'), ('product_performance', 2, 'product_name', 'string'),
  ('product_performance', 3, 'category', 'string'), ('product_performance', 4, 'orders_count', 'bigint'),
  ('product_performance', 5, 'items_sold', 'bigint'), ('product_performance', 6, 'revenue', 'decimal(18,2)'),
  ('product_performance', 7, 'buyers', 'bigint')
) AS t(table_name, position, column_name, data_type)"""

UPSERT_ORDER_UPDATES_SQL = """
SELECT DISTINCT * FROM shop_order_updates
UNION ALL
SELECT DISTINCT * FROM shop_orders o
WHERE o.order_id NOT IN (SELECT order_id FROM shop_order_updates)"""

WRITE_SILVER_PARTITIONS_SQL = ENRICHED_CTES + "\nSELECT * FROM orders_enriched"

READ_SILVER_PARTITIONS_SQL = ENRICHED_CTES + """
SELECT order_id, customer_id, product_id, quantity, total_amount, status, customer_name, region,
       registration_date, product_name, category, base_price, order_date
FROM orders_enriched"""

del _t, _cols
