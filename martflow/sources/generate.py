"""Reproducible shop tables generated on the executors at any size.

Every value is a draw from a hash of (seed, column, id): the first eight hex
digits of ``md5('seed:column:id')`` read as an integer and scaled to [0, 1).
Rows therefore do not depend on the number of workers or partitions, and
any other engine with md5 can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.parsing import parse_date_text
from martflow.operators.ranking import with_global_position

# The shop's regions, product categories and order statuses with their weights.
REGIONS = ["Moscow", "Saint Petersburg", "Kazan", "Novosibirsk", "Yekaterinburg"]
CATEGORIES = ["Electronics", "Furniture", "Home", "Stationery", "Sports"]
STATUS_WEIGHTS = [("paid", 88), ("cancelled", 8), ("refunded", 4)]

# Syllables for invented customer names.
NAME_SYLLABLES = ["an", "bo", "da", "el", "ka", "li", "mi", "na", "ol", "ra", "se", "ta", "vi", "ya", "zo", "ur"]

REGISTRATION_START, REGISTRATION_DAYS = "2024-01-01", 121
ORDER_START, ORDER_DAYS = "2024-05-01", 61
PRICE_MIN_CENTS, PRICE_MAX_CENTS = 30000, 2500000


def draw(seed: int, column: str, id_col: str | Column) -> Column:
    """Uniform double in [0, 1) from a hash of (seed, column, id)."""
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), idc.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2**32)


def draw_int(seed: int, column: str, id_col, low: int, high: int) -> Column:
    """Uniform integer in [low, high]."""
    return (F.floor(draw(seed, column, id_col) * (high - low + 1)) + low).cast("bigint")


def pick(values: list[str], seed: int, column: str, id_col) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, draw_int(seed, column, id_col, 1, len(values)).cast("int"))


def generate_customers(spark: SparkSession, n: int = 500, seed: int = 42) -> DataFrame:
    """Customers 1..n with an invented name, a region and a registration date."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    name = F.initcap(
        F.concat(*[pick(NAME_SYLLABLES, seed, f"name{i}", "customer_id") for i in range(3)])
    )
    surname = F.initcap(
        F.concat(*[pick(NAME_SYLLABLES, seed, f"surname{i}", "customer_id") for i in range(3)])
    )
    return ids.select(
        "customer_id",
        F.concat_ws(" ", name, surname).alias("customer_name"),
        pick(REGIONS, seed, "region", "customer_id").alias("region"),
        F.date_add(
            F.lit(REGISTRATION_START).cast("date"),
            draw_int(seed, "registration_date", "customer_id", 0, REGISTRATION_DAYS - 1).cast("int"),
        ).cast("string").alias("registration_date"),
    )


def generate_products(spark: SparkSession, n: int = 100, seed: int = 42) -> DataFrame:
    """Products 1001..1000+n with a category, a name and a list price."""
    ids = spark.range(1001, 1001 + n).withColumnRenamed("id", "product_id")
    cents = draw_int(seed, "base_price", "product_id", PRICE_MIN_CENTS, PRICE_MAX_CENTS)
    return ids.select(
        "product_id",
        F.concat_ws(
            " ", pick(CATEGORIES, seed, "name_word", "product_id"), F.lit("Item"), F.col("product_id").cast("string")
        ).alias("product_name"),
        pick(CATEGORIES, seed, "category", "product_id").alias("category"),
        (cents / 100.0).alias("base_price"),
    )


def _indexed(df: DataFrame, key: str) -> DataFrame:
    return with_global_position(df.select(key, *[c for c in df.columns if c != key]), [F.asc(key)], "_idx")


def _status(seed: int) -> Column:
    u = draw(seed, "status", "order_id") * sum(w for _, w in STATUS_WEIGHTS)
    expr, cumulative = None, 0
    for status, weight in STATUS_WEIGHTS:
        cumulative += weight
        expr = F.when(u < cumulative, status) if expr is None else expr.when(u < cumulative, status)
    return expr


def generate_orders(
    spark: SparkSession, customers: DataFrame, products: DataFrame, n: int = 10000, seed: int = 42
) -> DataFrame:
    """Orders 1..n over the given customers and products.

    The i-th customer or product is found by joining on its position in id
    order, computed range by range; no table passes through the driver.
    """
    cust = _indexed(customers.select("customer_id"), "customer_id")
    prod = _indexed(products.select("product_id", "base_price"), "product_id")
    n_cust = cust.select("_idx_total").first()[0]
    n_prod = prod.select("_idx_total").first()[0]
    orders = spark.range(1, n + 1).withColumnRenamed("id", "order_id").select(
        "order_id",
        draw_int(seed, "customer", "order_id", 0, n_cust - 1).alias("_c"),
        draw_int(seed, "product", "order_id", 0, n_prod - 1).alias("_p"),
        draw_int(seed, "quantity", "order_id", 1, 5).alias("quantity"),
        F.date_add(
            F.lit(ORDER_START).cast("date"), draw_int(seed, "order_date", "order_id", 0, ORDER_DAYS - 1).cast("int")
        ).cast("string").alias("order_date"),
        _status(seed).alias("status"),
    )
    joined = orders.join(cust.select(F.col("_idx").alias("_c"), "customer_id"), "_c").join(
        prod.select(F.col("_idx").alias("_p"), "product_id", "base_price"), "_p"
    )
    amount = F.round(F.round(F.col("base_price") * 100) * F.col("quantity")) / 100.0
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        amount.alias("total_amount"),
        "status",
    )


def expand_order_events(orders: DataFrame) -> DataFrame:
    """View (-8 min), add_to_cart (-4 min) and, if paid, purchase (at midnight) per order."""
    distinct = orders.distinct().withColumn("_day", parse_date_text("order_date")).where(F.col("_day").isNotNull())
    midnight = F.col("_day").cast("timestamp_ntz")

    def event(offset: int, kind: str, minutes: int) -> Column:
        at = midnight - F.make_dt_interval(mins=F.lit(minutes))
        return F.struct(
            (F.col("order_id") * 3 - offset).alias("event_id"),
            F.col("customer_id").alias("customer_id"),
            F.date_format(at, "yyyy-MM-dd HH:mm:ss").alias("event_time"),
            F.lit(kind).alias("event_type"),
            F.col("product_id").alias("product_id"),
        )

    return distinct.select(
        F.col("status"),
        F.inline(F.array(event(2, "view", 8), event(1, "add_to_cart", 4), event(0, "purchase", 0))),
    ).where((F.col("event_type") != "purchase") | F.coalesce(F.col("status") == "paid", F.lit(False))).drop(
        "status"
    )
