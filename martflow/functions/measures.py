"""The five measures the marts share, defined once.

Distinct counts stay exact and money stays decimal: the average order value
is total money over distinct orders, rounded half up to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_orders(alias: str = "orders_count") -> Column:
    return F.count_distinct("order_id").alias(alias)


def distinct_customers(alias: str) -> Column:
    return F.count_distinct("customer_id").alias(alias)


def units(alias: str = "items_sold") -> Column:
    return F.sum("quantity").cast("bigint").alias(alias)


def money(alias: str) -> Column:
    return F.sum("total_amount").alias(alias)


def average_order_value(money_col: str, orders_col: str = "orders_count") -> Column:
    """money / distinct orders in exact decimal, rounded half up to 2 places."""
    return F.round(F.try_divide(F.col(money_col), F.col(orders_col)), 2).alias(
        "avg_order_value"
    )
