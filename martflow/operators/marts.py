"""Gold marts built from the silver fact with the shared measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.measures import (
    average_order_value,
    distinct_customers,
    distinct_orders,
    money,
    units,
)

FALLBACK_SEGMENT = "new_or_low_activity"
#: Tasks for exact distinct counts, unless the session has more shuffle partitions.
SPREAD_TASKS = 192


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Deal rows out by key over many tasks, each small however large the tables are.

    Without a number Spark merges what it shuffled into as few tasks as there are
    cores, and exact distinct counts hold all ids of a task in memory.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, SPREAD_TASKS), *keys)


def spread_orders(enriched: DataFrame) -> DataFrame:
    """Deal rows out by order, for measures of customers.

    The silver fact may come out of its join dealt out by customer, and Spark would
    then count in the same tasks: that of a customer with a large share of all orders
    would hold them all, and the join could not be split either.
    """
    return spread(enriched, "customer_id", "order_id")


def sales_by(enriched: DataFrame, keys: list[str], money_name: str, customers_name: str) -> DataFrame:
    """Per group: distinct orders and customers, units and money.

    Each row gives one row for its order, with the amounts, and one for its customer.
    These are dealt out before anything is counted, a group's ids in up to 16 slices,
    so no task holds all ids of a part of the input, nor those of a large group.
    """
    order = F.struct(F.lit(True).alias("is_order"), F.col("order_id").alias("id"), "quantity", "total_amount")
    customer = F.struct(
        F.lit(False).alias("is_order"),
        F.col("customer_id").alias("id"),
        F.lit(None).cast(enriched.schema["quantity"].dataType).alias("quantity"),
        F.lit(None).cast(enriched.schema["total_amount"].dataType).alias("total_amount"),
    )
    ids = enriched.select(*keys, F.explode(F.array(order, customer)).alias("part")).select(*keys, "part.*")
    sliced = spread(ids.withColumn("slice", F.pmod(F.hash("id"), F.lit(16))), *keys, "slice")
    once = sliced.groupBy(*keys, "slice", "is_order", "id").agg(units("quantity"), money("total_amount"))
    known = F.col("id").isNotNull()
    return once.groupBy(*keys).agg(
        F.count_if(known & F.col("is_order")).alias("orders_count"),
        F.count_if(known & ~F.col("is_order")).alias(customers_name),
        units(),
        money(money_name).cast("decimal(28,2)").alias(money_name),
    )


def daily_sales(enriched: DataFrame) -> DataFrame:
    """Per (order_date, region, category): orders, customers, units, gmv, average."""
    sales = sales_by(enriched, ["order_date", "region", "category"], "gmv", "active_customers")
    return sales.withColumn("avg_order_value", average_order_value("gmv"))


def monthly_sales(enriched: DataFrame) -> DataFrame:
    """daily_sales over whole months: distinct counts are taken per month."""
    months = enriched.withColumn("month", F.trunc("order_date", "month"))
    sales = sales_by(months, ["month", "region", "category"], "gmv", "active_customers")
    return sales.withColumn("avg_order_value", average_order_value("gmv"))


def customer_metrics(enriched: DataFrame) -> DataFrame:
    """Per (customer_id, customer_name, region): orders, spend, average."""
    return (
        spread_orders(enriched)
        .groupBy("customer_id", "customer_name", "region")
        .agg(distinct_orders(), money("total_spent"))
        .withColumn("avg_order_value", average_order_value("total_spent"))
    )


def classify_segment(
    metrics: DataFrame,
    spend_threshold: float = 50000,
    order_threshold: int = 3,
) -> DataFrame:
    """Add segment: high_value, then regular, else new_or_low_activity."""
    rules = [
        ("high_value", "total_spent", spend_threshold),
        ("regular", "orders_count", order_threshold),
    ]
    expr = None
    for name, column, threshold in rules:
        cond = F.col(column) >= F.lit(threshold)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return metrics.withColumn("segment", expr.otherwise(FALLBACK_SEGMENT))


def customer_segments(
    enriched: DataFrame, spend_threshold: float = 50000, order_threshold: int = 3
) -> DataFrame:
    """Customer metrics with their segment."""
    return classify_segment(customer_metrics(enriched), spend_threshold, order_threshold)


def product_performance(enriched: DataFrame) -> DataFrame:
    """Per (product_id, product_name, category): orders, units, revenue, buyers."""
    sales = sales_by(enriched, ["product_id", "product_name", "category"], "revenue", "buyers")
    return sales.select("product_id", "product_name", "category", "orders_count", "items_sold", "revenue", "buyers")


def sales_cube_region_category(enriched: DataFrame) -> DataFrame:
    """Sales by (region, category) with both subtotals and the grand total.

    A grouping set per level keeps distinct counts exact for every group; the
    flags tell a subtotal's NULL from a stored NULL. Rows of one order are summed
    up first, as the cube multiplies what it gets.
    """
    orders = spread_orders(enriched).groupBy("region", "category", "order_id", "customer_id").agg(money("total_amount"))
    return (
        orders.cube("region", "category")
        .agg(
            F.grouping("region").cast("boolean").alias("region_total"),
            F.grouping("category").cast("boolean").alias("category_total"),
            distinct_orders(),
            distinct_customers("active_customers"),
            money("gmv").cast("decimal(28,2)").alias("gmv"),
        )
        .select(
            "region",
            "category",
            "region_total",
            "category_total",
            "orders_count",
            "active_customers",
            "gmv",
        )
    )
