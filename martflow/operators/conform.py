"""Filters and casts that turn raw rows into typed rows.

Filters run on stored columns before any cast, so Spark pushes them into the
Parquet scan. Casts never fail: unreadable values become NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.parsing import (
    parse_date_text,
    parse_timestamp_text,
    to_int,
    to_money,
)

PAID = ("paid",)


def filter_paid_orders(orders: DataFrame, statuses: Iterable[str] = PAID) -> DataFrame:
    """Rows whose status equals a kept status exactly; case and spaces matter."""
    return orders.where(F.col("status").isin(list(statuses)))


def normalize_orders(orders: DataFrame) -> DataFrame:
    """order_date -> date, quantity -> int, total_amount -> decimal(18,2)."""
    return orders.withColumns(
        {
            "order_date": parse_date_text("order_date"),
            "quantity": to_int("quantity"),
            "total_amount": to_money("total_amount"),
        }
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """The four customer columns with registration_date typed as a date."""
    return customers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "customer_name",
        "region",
        parse_date_text("registration_date").alias("registration_date"),
    )


def clean_products(products: DataFrame) -> DataFrame:
    """The four product columns with base_price as two-decimal money."""
    return products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        "product_name",
        "category",
        to_money("base_price").alias("base_price"),
    )


def parse_event_time(events: DataFrame) -> DataFrame:
    """event_time text -> timestamp_ntz; invalid text becomes NULL."""
    return events.withColumn("event_time", parse_timestamp_text("event_time"))
