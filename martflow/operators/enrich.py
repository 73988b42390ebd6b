"""The silver fact: paid orders joined to customer and product attributes.

Both joins are equi-joins on a single key without hints. Spark broadcasts a
dimension when its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``
and AQE converts a sort-merge join at run time when the shuffled side turns
out small; otherwise both sides shuffle on the key and AQE splits skewed
partitions (one customer may hold a large share of all orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.conform import (
    PAID,
    clean_customers,
    clean_products,
    filter_paid_orders,
    normalize_orders,
)

ENRICHED_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "total_amount",
    "status",
    "customer_name",
    "region",
    "registration_date",
    "product_name",
    "category",
    "base_price",
]


def orders_enriched(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    statuses=PAID,
) -> DataFrame:
    """Typed paid orders with customer and product attributes (13 columns).

    A key listed twice in a dimension gives two rows; nothing is deduplicated.
    Left joins followed by a filter on both names equal inner joins with
    dimensions restricted to named rows; written that way the name filters
    reach the dimension scans and the order key's NOT NULL is inferred.
    """
    paid = normalize_orders(filter_paid_orders(orders, statuses))
    named_customers = clean_customers(customers).where(F.col("customer_name").isNotNull())
    named_products = clean_products(products).where(F.col("product_name").isNotNull())
    return (
        paid.join(named_customers, "customer_id", "inner")
        .join(named_products, "product_id", "inner")
        .select(*ENRICHED_COLUMNS)
    )


def orphan_keys(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str
) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key, as child_key."""
    parents = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return (
        child.select(F.col(child_key).alias("child_key"))
        .join(parents, F.col("child_key") == F.col("_parent_key"), "left_anti")
    )
