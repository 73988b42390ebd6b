"""Row-level quarantine: tag every raw row with the first rule it breaks.

Instead of failing a whole load, rejected rows are set aside with a reason
and the accepted rows flow on. Reasons are checked in a fixed order and the
first match wins. The order checks against accepted customers and products
are left joins to their distinct ids, so each order row is tested once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.parsing import parse_date_text, parse_timestamp_text, to_money

REASON = "reason"


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is true, else NULL."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in checks])


def _nonpositive(c: str) -> Column:
    return F.coalesce(F.col(c) <= 0, F.lit(False))


def tag_customers(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        REASON,
        first_reason(
            [
                ("null_customer_name", F.col("customer_name").isNull()),
                ("null_region", F.col("region").isNull()),
            ]
        ),
    )


def tag_products(products: DataFrame) -> DataFrame:
    return products.withColumn(
        REASON,
        first_reason(
            [
                ("null_product_name", F.col("product_name").isNull()),
                ("null_category", F.col("category").isNull()),
                ("nonpositive_base_price", _nonpositive("base_price")),
            ]
        ),
    )


def tag_orders(
    orders: DataFrame, accepted_customers: DataFrame, accepted_products: DataFrame
) -> DataFrame:
    """Reasons for orders; needs the accepted dimension rows for key checks."""
    cust = accepted_customers.select(F.col("customer_id").alias("_cid")).distinct()
    prod = accepted_products.select(F.col("product_id").alias("_pid")).distinct()
    joined = (
        orders.join(cust.withColumn("_has_c", F.lit(True)), F.col("customer_id") == F.col("_cid"), "left")
        .join(prod.withColumn("_has_p", F.lit(True)), F.col("product_id") == F.col("_pid"), "left")
    )
    paid = F.coalesce(F.col("status") == "paid", F.lit(False))
    reason = first_reason(
        [
            ("null_customer_id", F.col("customer_id").isNull()),
            ("null_product_id", F.col("product_id").isNull()),
            ("null_order_date", F.col("order_date").isNull()),
            ("null_status", F.col("status").isNull()),
            ("nonpositive_quantity", _nonpositive("quantity")),
            ("nonpositive_total_amount", _nonpositive("total_amount")),
            ("unknown_customer", F.col("_has_c").isNull()),
            ("unknown_product", F.col("_has_p").isNull()),
            ("bad_order_date", paid & parse_date_text("order_date").isNull()),
            ("zero_amount", paid & F.coalesce(to_money("total_amount") == 0, F.lit(False))),
        ]
    )
    return joined.withColumn(REASON, reason).select(*orders.columns, REASON)


def tag_events(events: DataFrame) -> DataFrame:
    return events.withColumn(
        REASON,
        first_reason(
            [
                ("null_customer_id", F.col("customer_id").isNull()),
                ("bad_event_time", parse_timestamp_text("event_time").isNull()),
                ("null_event_type", F.col("event_type").isNull()),
            ]
        ),
    )


def rejected(tagged: DataFrame, dataset: str) -> DataFrame:
    """Quarantine rows: dataset, row_key (first column), reason."""
    return tagged.where(F.col(REASON).isNotNull()).select(
        F.lit(dataset).alias("dataset"),
        F.col(tagged.columns[0]).cast("bigint").alias("row_key"),
        F.col(REASON).alias("reason"),
    )


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col(REASON).isNull()).drop(REASON)
