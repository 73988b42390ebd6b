"""Declared schemas of the raw tables and layouts of the serving marts."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("registration_date", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
    ]
)

RAW_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_updates": ORDERS,
    "events": EVENTS,
}

MONEY = T.DecimalType(18, 2)

#: The silver table orders_enriched as it is stored.
SILVER = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity int, total_amount decimal(18,2), "
    "status string, customer_name string, region string, registration_date date, product_name string, "
    "category string, base_price decimal(18,2), order_date date"
)

# Serving tables: name -> ordered (column, SQL type) pairs.
SERVING_LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "daily_sales": [
        ("order_date", "date"),
        ("region", "string"),
        ("category", "string"),
        ("orders_count", "bigint"),
        ("active_customers", "bigint"),
        ("items_sold", "bigint"),
        ("gmv", "decimal(18,2)"),
        ("avg_order_value", "decimal(18,2)"),
    ],
    "customer_segments": [
        ("customer_id", "bigint"),
        ("customer_name", "string"),
        ("region", "string"),
        ("orders_count", "bigint"),
        ("total_spent", "decimal(18,2)"),
        ("avg_order_value", "decimal(18,2)"),
        ("segment", "string"),
    ],
    "product_performance": [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category", "string"),
        ("orders_count", "bigint"),
        ("items_sold", "bigint"),
        ("revenue", "decimal(18,2)"),
        ("buyers", "bigint"),
    ],
}

# Group keys of each mart, in the order they identify a row.
MART_KEYS = {
    "daily_sales": ["order_date", "region", "category"],
    "customer_segments": ["customer_id", "customer_name", "region"],
    "product_performance": ["product_id", "product_name", "category"],
}

# Columns holding money in each mart.
MART_MONEY = {
    "daily_sales": "gmv",
    "customer_segments": "total_spent",
    "product_performance": "revenue",
}

# Sort keys of the serving tables, used for the clustered file layout.
SERVING_SORT_KEYS = {
    "daily_sales": ["order_date", "region", "category"],
    "customer_segments": ["segment", "region", "customer_id"],
    "product_performance": ["category", "revenue", "product_id"],
}
