"""Later order deliveries, applied to the stored layers without a full reload.

Bronze orders are stored by order day. A delivery is merged into the days it
touches, silver is rebuilt for those days, and of the marts only the groups of
touched days, customers and products are computed again, so distinct counts stay
exact. Bronze is replaced last: a run that stops halfway can be repeated, as it
finds the same touched days again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.parsing import parse_date_text
from martflow.operators import marts
from martflow.operators.enrich import orders_enriched
from martflow.operators.merge import rows_on_dates
from martflow.operators.quality import union_reports
from martflow.schemas import MART_KEYS, MART_MONEY, ORDERS
from martflow.session import new_work_dir
from martflow.sources import lake as lake_io
from martflow.sources.lake import empty_partitions, write_overwrite, write_partitions

DAY = "order_day"
#: What a row of each mart is recomputed for, and how.
MARTS = {
    "daily_sales": ("order_date", marts.daily_sales),
    "customer_segments": ("customer_id", marts.customer_segments),
    "product_performance": ("product_id", marts.product_performance),
}
CHANGE_KEYS = [
    ("order_date", "date"), ("region", "string"), ("category", "string"), ("customer_id", "bigint"),
    ("customer_name", "string"), ("product_id", "bigint"), ("product_name", "string"),
]


def orders_path(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/bronze/orders_by_day"


def silver_path(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/silver/orders_enriched"


def mart_path(lake_root: str, name: str) -> str:
    return f"{lake_root.rstrip('/')}/gold/{name}"


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """The rows written to a folder of this run and read back."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def read_orders(spark: SparkSession, lake_root: str) -> DataFrame:
    """Stored bronze orders with their typed day."""
    return lake_io.read_partitioned(spark, orders_path(lake_root), schema=f"{ORDERS.toDDL()}, {DAY} date")


def read_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    from martflow.schemas import SILVER

    return lake_io.read_partitioned(spark, silver_path(lake_root), schema=SILVER)


def store_orders(orders: DataFrame, customers: DataFrame, products: DataFrame, lake_root: str) -> None:
    """Write bronze orders by day, and silver from them."""
    write_partitions(orders.withColumn(DAY, parse_date_text("order_date")), orders_path(lake_root), [DAY], lake_io.STATIC)
    silver = orders_enriched(read_orders(orders.sparkSession, lake_root).drop(DAY), customers, products)
    write_partitions(silver, silver_path(lake_root), ["order_date"], lake_io.STATIC)


def store_marts(spark: SparkSession, lake_root: str) -> None:
    """Write the marts from stored silver."""
    silver = read_silver(spark, lake_root)
    for name, (_, build) in MARTS.items():
        write_overwrite(build(silver), mart_path(lake_root, name))


def replace_days(fresh: DataFrame, days: DataFrame, path: str, column: str) -> None:
    """Replace the partitions of the given days; a day without fresh rows ends up empty."""
    write_partitions(fresh, path, [column])
    filled = fresh.select(F.col(column).alias("filled")).distinct()
    emptied = days.join(filled, days[DAY].eqNullSafe(F.col("filled")), "left_anti")
    empty_partitions(fresh, path, column, [row[0] for row in emptied.collect()])


def changed_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows that only one side has (added, removed) or that differ (changed)."""
    keys = MART_KEYS[name]
    values = F.struct(*(column for column in after.columns if column not in keys))
    sides = before.select(*keys, values.alias("row"), F.lit(False).alias("later")).unionByName(
        after.select(*keys, values.alias("row"), F.lit(True).alias("later"))
    )
    old, new = (F.max(F.when(F.col("later") == later, F.col("row"))) for later in (False, True))
    pairs = sides.groupBy(*keys).agg(old.alias("old"), new.alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    measure = lambda side, column, kind: F.col(f"{side}.{column}").cast(kind)
    return pairs.select(
        F.lit(name).alias("mart"),
        *(F.col(key) if key in keys else F.lit(None).cast(kind).alias(key) for key, kind in CHANGE_KEYS),
        change.alias("change"),
        measure("old", "orders_count", "bigint").alias("orders_before"),
        measure("new", "orders_count", "bigint").alias("orders_after"),
        measure("old", MART_MONEY[name], "decimal(28,2)").alias("money_before"),
        measure("new", MART_MONEY[name], "decimal(28,2)").alias("money_after"),
    )


def refresh_marts(spark: SparkSession, lake_root: str, touched: DataFrame, folder: str) -> DataFrame:
    """Recompute the groups of touched days, customers and products in the stored marts; return what changed."""
    silver = read_silver(spark, lake_root)
    staged, changes = {}, []
    for name, (key, build) in MARTS.items():
        stored = spark.read.parquet(mart_path(lake_root, name))
        keys = touched.select(F.col(DAY if key == "order_date" else key).alias("touched_key")).distinct()
        same = lambda df, key=key, keys=keys: df[key].eqNullSafe(keys["touched_key"])
        fresh = written(build(silver.join(keys, same(silver), "left_semi")), folder, f"fresh_{name}")
        changes.append(changed_rows(name, stored.join(keys, same(stored), "left_semi"), fresh))
        kept = stored.join(keys, same(stored), "left_anti")
        staged[name] = written(kept.unionByName(fresh), folder, name)
    # All is read from the stored marts before any of them is replaced.
    found = written(union_reports(changes), folder, "changes")
    for name, mart in staged.items():
        write_overwrite(mart, mart_path(lake_root, name))
    return found


def apply_delivery(
    delivery: DataFrame, customers: DataFrame, products: DataFrame, lake_root: str, with_marts: bool = True
) -> DataFrame | None:
    """Merge delivered orders into the stored layers; a delivered row replaces all stored ones of its id.

    Needs the layers that ``store_orders`` and, with marts, ``store_marts``
    wrote. Later deliveries build on earlier ones, and one applied twice changes
    nothing. Returns every mart row added, removed or changed (None without marts).
    """
    spark = delivery.sparkSession
    folder = new_work_dir(spark, "delivery")
    stored = read_orders(spark, lake_root)
    new = delivery.distinct().withColumn(DAY, parse_date_text("order_date"))
    ids = new.select("order_id")
    replaced = stored.join(ids, "order_id", "left_semi")
    columns = [DAY, "customer_id", "product_id"]
    touched = written(new.select(columns).unionByName(replaced.select(columns)).distinct(), folder, "touched")
    days = touched.select(DAY).distinct()
    kept = rows_on_dates(stored, days, DAY).join(ids, "order_id", "left_anti").distinct()
    fresh = written(kept.unionByName(new.select(kept.columns)), folder, "orders")

    silver = written(orders_enriched(fresh.drop(DAY), customers, products), folder, "silver")
    replace_days(silver, days, silver_path(lake_root), "order_date")
    changes = refresh_marts(spark, lake_root, touched, folder) if with_marts else None
    replace_days(fresh, days, orders_path(lake_root), DAY)
    return changes
