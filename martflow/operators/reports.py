"""Reports on the marts, with group keys as tie-breakers for a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_daily_sales(daily: DataFrame) -> DataFrame:
    """Day, region, category, orders, gmv, average; by date, then largest gmv."""
    return daily.select(
        "order_date", "region", "category", "orders_count", "gmv", "avg_order_value"
    ).orderBy(
        F.asc_nulls_first("order_date"),
        F.desc_nulls_last("gmv"),
        F.asc_nulls_first("region"),
        F.asc_nulls_first("category"),
    )


def report_segment_revenue(segments: DataFrame) -> DataFrame:
    """Customers and revenue per segment, largest revenue first."""
    return (
        segments.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_spent").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("segment"))
    )


def report_category_revenue(products: DataFrame) -> DataFrame:
    """Revenue and units per category, largest revenue first."""
    return (
        products.groupBy("category")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("items_sold").cast("bigint").alias("items_sold"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("category"))
    )
