"""Marts from repaired raw data: every paid order counts once, under one spelling of each name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators import conform, marts
from martflow.operators.enrich import ENRICHED_COLUMNS
from martflow.operators.quarantine import first_reason
from martflow.schemas import SILVER
from martflow.sources import lake as lake_io


def tidy(text: str | Column) -> Column:
    """Lower case without outer spaces; empty text is NULL."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def one_order_per_id(orders: DataFrame) -> DataFrame:
    """Typed orders whose tidy status is paid; of several versions of an id, the smallest row counts."""
    paid = conform.normalize_orders(orders.where(tidy("status") == "paid").withColumn("status", tidy("status")))
    rest = [column for column in paid.columns if column != "order_id"]
    return paid.groupBy("order_id").agg(F.min(F.struct(*rest)).alias("row")).select("order_id", "row.*")


def one_row_per_key(dimension: DataFrame, key: str, name: str, group: str) -> DataFrame:
    """One row per key that has a named row, with the smallest value of each column; groups are tidied."""
    named = dimension.where(F.col(name).isNotNull()).withColumn(group, tidy(group))
    return named.groupBy(key).agg(*(F.min(c).alias(c) for c in dimension.columns if c != key))


def repaired_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver rows of all paid orders, with a ``reason`` for those that can't count.

    A NULL quantity or amount is no reason.
    """
    buyers = one_row_per_key(conform.clean_customers(customers), "customer_id", "customer_name", "region")
    goods = one_row_per_key(conform.clean_products(products), "product_id", "product_name", "category")
    joined = one_order_per_id(orders).join(buyers, "customer_id", "left").join(goods, "product_id", "left")
    reason = first_reason([
        ("no_customer", F.col("customer_name").isNull()),
        ("no_product", F.col("product_name").isNull()),
        ("no_order_date", F.col("order_date").isNull()),
        ("quantity_not_positive", F.col("quantity") <= 0),
        ("amount_not_positive", F.col("total_amount") <= 0),
    ])
    return joined.select(*ENRICHED_COLUMNS, reason.alias("reason"))


def repair_then_marts(orders: DataFrame, customers: DataFrame, products: DataFrame, lake_root: str) -> DataFrame:
    """Write silver, the orders set aside and the three marts from repaired data; return daily sales.

    Every table is replaced whole, so a rerun gives the same tables.
    """
    spark, root = orders.sparkSession, lake_root.rstrip("/")
    lake_io.write_overwrite(repaired_orders(orders, customers, products), f"{root}/bronze/repaired_orders")
    repaired = spark.read.parquet(f"{root}/bronze/repaired_orders")
    lake_io.write_overwrite(repaired.where("reason is not null"), f"{root}/bronze/orders_set_aside")
    silver_path = f"{root}/silver/orders_enriched"
    lake_io.write_partitions(repaired.where("reason is null").drop("reason"), silver_path, ["order_date"], lake_io.STATIC)
    silver = lake_io.read_partitioned(spark, silver_path, schema=SILVER)
    for build in (marts.daily_sales, marts.customer_segments, marts.product_performance):
        lake_io.write_overwrite(build(silver), f"{root}/gold/{build.__name__}")
    return spark.read.parquet(f"{root}/gold/daily_sales")
