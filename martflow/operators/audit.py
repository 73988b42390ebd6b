"""Checks of what orders charged against what the catalogue lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators import conform


def order_amount_audit(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Paid orders whose amount is no listed price of their product times their quantity.

    A repriced product has several prices. The expected amount nearest to the
    amount charged is reported, the lower of two as near; ``difference`` is
    negative where too little was charged. Orders without a listed price, a
    quantity or an amount are left out.
    """
    paid = conform.normalize_orders(conform.filter_paid_orders(orders)).dropna(subset=["quantity", "total_amount"])
    # One row per product, so that no order row is multiplied by its prices.
    listed = conform.clean_products(products).where("base_price is not null")
    prices = listed.groupBy("product_id").agg(F.collect_set("base_price").alias("prices"))

    def compared(price):
        expected = (price * F.col("quantity")).cast("decimal(28,2)")
        return F.struct(F.abs(F.col("total_amount") - expected).alias("off"), expected.alias("amount"))

    nearest = F.array_min(F.transform("prices", compared))
    return (
        paid.select("order_id", "product_id", "quantity", "total_amount").distinct()
        .join(prices, "product_id")
        .withColumn("nearest", nearest)
        .where("nearest.off <> 0")
        .select(
            "order_id", "product_id", "quantity", "total_amount",
            F.col("nearest.amount").alias("expected_amount"),
            (F.col("total_amount") - F.col("nearest.amount")).cast("decimal(29,2)").alias("difference"),
        )
    )
