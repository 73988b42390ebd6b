"""Market-basket analysis: product pairs and frequent itemsets.

Pairs come from baskets (one customer's products on one day). A basket of b
products has b(b-1)/2 pairs, so the customers with the most pairs are set
aside, one fewer than a pair needs to be reported: every reported pair then
also occurs with another customer. Only the others' baskets are listed pair by
pair; the customers set aside are looked up for the pairs found, by the days
on which they bought each product.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs_in(baskets: DataFrame) -> DataFrame:
    a = baskets.select("customer_id", "order_date", F.col("product_id").alias("product_a"))
    b = baskets.select("customer_id", "order_date", F.col("product_id").alias("product_b"))
    return (
        a.join(b, ["customer_id", "order_date"])
        .where(F.col("product_a") < F.col("product_b"))
        .select("product_a", "product_b", "customer_id")
        .distinct()
    )


def frequently_bought_together(enriched: DataFrame, min_customers: int = 5) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers bought on one day."""
    dated = enriched.where(F.col("order_date").isNotNull())
    buyers = (
        dated.groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("customers_a"))
        .where(F.col("customers_a") >= min_customers)
        .checkpoint()
    )
    baskets = (
        dated.select("customer_id", "order_date", "product_id")
        .distinct()
        .join(buyers.select("product_id"), "product_id")
        .checkpoint()
    )
    largest = (
        baskets.groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("_size"))
        .groupBy("customer_id")
        .agg(F.sum(F.col("_size") * (F.col("_size") - 1)).alias("_pairs"))
        .orderBy(F.desc("_pairs"), "customer_id")
        .limit(min_customers - 1)
        .select("customer_id")
        .checkpoint()
    )
    found = (
        _pairs_in(baskets.join(largest, "customer_id", "left_anti"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("_others"))
    )
    days = (
        baskets.join(largest, "customer_id", "left_semi")
        .groupBy("product_id", "customer_id")
        .agg(F.collect_set("order_date").alias("_days"))
        .groupBy("product_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("customer_id", "_days"))).alias("_days"))
    )
    of = lambda side: days.select(F.col("product_id").alias(f"product_{side}"), F.col("_days").alias(f"_{side}"))
    same_day = F.filter(
        F.map_keys("_a"), lambda c: F.coalesce(F.arrays_overlap(F.col("_a")[c], F.col("_b")[c]), F.lit(False))
    )
    both = F.col("_others") + F.coalesce(F.when(F.col("_b").isNotNull(), F.size(same_day)), F.lit(0))
    return (
        found.join(of("a"), "product_a", "left")
        .join(of("b"), "product_b", "left")
        .select("product_a", "product_b", F.when(F.col("_a").isNull(), F.col("_others")).otherwise(both).alias("customers_both"))
        .where(F.col("customers_both") >= min_customers)
        .join(buyers.withColumnRenamed("product_id", "product_a"), "product_a")
        .select(
            "product_a",
            "product_b",
            "customers_both",
            "customers_a",
            (F.col("customers_both") / F.col("customers_a")).cast("double").alias("confidence"),
        )
    )


def frequent_itemsets(enriched: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Every product set held by at least ceil(min_share * baskets) customer baskets.

    Items below the threshold can be in no frequent set, so baskets keep only
    frequent items before FP-growth runs; every customer still counts as a
    basket.
    """
    from pyspark.ml.fpm import FPGrowth

    bought = enriched.select("customer_id", "product_id").distinct()
    n_baskets = bought.select("customer_id").distinct().count()
    if n_baskets == 0:
        return enriched.sparkSession.createDataFrame([], "items array<bigint>, size int, support bigint")
    threshold = math.ceil(min_share * n_baskets)
    support = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_support"))
    frequent = support.where(F.col("_support") >= threshold).select("product_id")
    kept = bought.join(frequent, "product_id")
    baskets = (
        bought.select("customer_id").distinct()
        .join(kept.groupBy("customer_id").agg(F.collect_set("product_id").alias("items")), "customer_id", "left")
        .select(F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))
    )
    model = FPGrowth(itemsCol="items", minSupport=min_share, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").cast("array<bigint>").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support"),
    )
