"""Approximate answers in one pass: distinct counts, quantiles and top views.

Daily distinct customers are HyperLogLog sketches, kept per day so that
any union of days is estimated by merging sketches, without rereading events.
Monthly customers are theta sketches, which can also be intersected and
subtracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.parsing import parse_timestamp_text

HLL_LG_K = 14  # 2^14 registers: about 0.8% relative standard error
THETA_LG_K = 14  # 2^14 entries: counts are off by about 0.8% of the customers of both months


def daily_customer_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of customer ids per event date. Events delivered twice don't change it."""
    return (
        events.where(F.col("customer_id").isNotNull())
        .withColumn("event_date", F.to_date(parse_timestamp_text("event_time")))
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
    )


def approx_daily_active_customers(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return daily_customer_sketches(events, lg_k).select(
        "event_date", F.hll_sketch_estimate("sketch").cast("double").alias("approx_customers")
    )


def monthly_customer_sketches(events: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """One theta sketch of customer ids per ``month``, given as its first day; at most 128 KB each."""
    return (
        events.where(F.col("customer_id").isNotNull())
        .withColumn("month", F.trunc(F.to_date(parse_timestamp_text("event_time")), "month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.theta_sketch_agg("customer_id", lg_k).alias("customers"))
    )


def customer_overlap_by_month(sketches: DataFrame) -> DataFrame:
    """For any two months, about how many customers were active in either, in both, or in one only."""
    earlier = sketches.select(F.col("month").alias("month_a"), F.col("customers").alias("a"))
    later = sketches.select(F.col("month").alias("month_b"), F.col("customers").alias("b"))
    number = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return earlier.join(later, F.col("month_a") < F.col("month_b")).select(
        "month_a",
        "month_b",
        number(F.theta_union("a", "b", THETA_LG_K)).alias("active_either"),
        number(F.theta_intersection("a", "b")).alias("kept"),
        number(F.theta_difference("a", "b")).alias("lost"),
        number(F.theta_difference("b", "a")).alias("gained"),
    )


def approx_active_customers_over(sketches: DataFrame) -> DataFrame:
    """Distinct customers over all days of ``sketches``, merged from the sketches."""
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90, p99 of order amounts per category, rank error at most n / accuracy."""
    amounts = enriched.where(F.col("total_amount").isNotNull()).withColumn(
        "_amount", F.col("total_amount").cast("double")
    )
    q = F.percentile_approx("_amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "category",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_viewed_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed products with their view counts.

    Counting views per product is one pass with map-side partial counts (the
    product catalogue bounds the groups); the counts are exact, well within
    the allowed error. Only the top k rows are kept.
    """
    views = events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("_views"))
    top = counts.orderBy(F.desc("_views"), F.asc("product_id")).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.desc("_views"), F.asc("product_id")))
        .cast("int")
        .alias("rank"),
        "product_id",
        F.col("_views").cast("double").alias("est_views"),
    )
