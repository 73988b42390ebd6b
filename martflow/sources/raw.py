"""Reading the raw shop tables with their declared schemas.

A raw folder holds one Parquet table per dataset, named ``shop_<dataset>``.
Columns are matched by name: a declared column missing from a file reads as
NULL and undeclared columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martflow.schemas import RAW_SCHEMAS

RAW_FILES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "order_updates": "shop_order_updates",
    "events": "shop_events",
}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A whole Parquet table read with a declared schema, columns by name."""
    return spark.read.schema(schema).parquet(path)


def raw_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{RAW_FILES[dataset]}.parquet"


def read_raw(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """One raw dataset (customers, products, orders, order_updates, events)."""
    return read_table(spark, raw_path(root, dataset), RAW_SCHEMAS[dataset])
