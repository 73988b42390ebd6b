"""The shop's rule set: 22 bronze, 9 silver and 14 gold rules."""

from __future__ import annotations

from martflow.operators.quality import (
    NOT_EMPTY,
    NOT_NULL,
    POSITIVE,
    ForeignKey,
    Rule,
)


def _table_rules(dataset: str, not_null=(), positive=()) -> list[Rule]:
    return (
        [Rule(dataset, NOT_EMPTY)]
        + [Rule(dataset, NOT_NULL, c) for c in not_null]
        + [Rule(dataset, POSITIVE, c) for c in positive]
    )


BRONZE_RULES: dict[str, list[Rule]] = {
    "customers": _table_rules("customers", ["customer_id", "customer_name", "region"]),
    "products": _table_rules(
        "products", ["product_id", "product_name", "category"], ["base_price"]
    ),
    "orders": _table_rules(
        "orders",
        ["order_id", "customer_id", "product_id", "order_date", "status"],
        ["quantity", "total_amount"],
    ),
    "events": _table_rules("events", ["event_id", "customer_id", "event_time", "event_type"]),
}

SILVER_FOREIGN_KEYS = [
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("orders", "product_id", "products", "product_id"),
]

SILVER_RULES: dict[str, list[Rule]] = {
    "silver_orders": _table_rules(
        "silver_orders",
        ["order_id", "customer_id", "product_id", "order_date"],
        ["quantity", "total_amount"],
    ),
}

GOLD_RULES: dict[str, list[Rule]] = {
    "silver_orders": _table_rules("silver_orders"),
    "daily_sales": _table_rules(
        "daily_sales", ["order_date", "region", "category"], ["orders_count", "gmv"]
    ),
    "customer_segments": _table_rules("customer_segments", ["customer_id", "segment"]),
    "product_performance": _table_rules(
        "product_performance", ["product_id", "category"], ["revenue"]
    ),
}
