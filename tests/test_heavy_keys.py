"""Jobs whose work must not gather in one task or multiply rows."""

from pyspark.sql import functions as F

from martflow.functions.parsing import parse_timestamp_text
from martflow.operators import marts, profiling


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_of_one_customer_are_counted_in_many_tasks(spark):
    orders = spark.range(1000).select(F.lit(7).alias("customer_id"), F.col("id").alias("order_id")).repartition("customer_id")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = marts.spread_orders(orders).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(sizes) > 1 and max(row["count"] for row in sizes) < 500


def test_profile_neither_sorts_nor_multiplies_rows(spark):
    rows = [(1, "b", None), (1, "B", None), (2, None, None), (None, "b", None)]
    table = spark.createDataFrame(rows, "id bigint, name string, empty double")
    profile = profiling.column_profile(table, "t")
    assert [tuple(row) for row in profile.orderBy("column_name").collect()] == [
        ("t", "empty", 4, 4, 0, None, None),
        ("t", "id", 4, 1, 2, "1", "2"),
        ("t", "name", 4, 1, 2, "B", "b"),
    ]
    assert [row["rows"] for row in profiling.column_profile(table.limit(0), "t").collect()] == [0, 0, 0]
    assert "Expand" not in plan_of(profile) and "Sort " not in plan_of(profile)


def test_customers_orders_stay_in_many_small_tasks(spark):
    orders = spark.range(1000).select(F.col("id").alias("customer_id"), F.col("id").alias("order_id"))
    assert marts.spread_orders(orders).rdd.getNumPartitions() >= 192


def test_marts_count_ids_only_after_dealing_them_out(spark):
    rows = [(1, 1, 2, "1.10"), (1, 1, 2, "1.10"), (1, 2, None, None), (None, 2, 1, "0.30"), (3, None, 1, "2.00")]
    orders = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, quantity int, amount string").select(
        "*",
        F.col("amount").cast("decimal(18,2)").alias("total_amount"),
        F.lit(5).alias("product_id"),
        F.lit("pen").alias("product_name"),
        F.lit(None).cast("string").alias("category"),
    )
    products = marts.product_performance(orders)
    assert [(*row[:5], str(row[5]), row[6]) for row in products.collect()] == [(5, "pen", None, 2, 6, "4.50", 2)]
    below_first_exchange = plan_of(products).rsplit("Exchange", 1)[1]
    assert "Aggregate" not in below_first_exchange


def test_event_times_are_read_without_rewriting_their_text(spark):
    times = spark.createDataFrame([("2024-03-01T10:20:30",), ("2024-03-01 10:20:30",), ("2024-02-30T10:20:30",)], "t string")
    parsed = times.select(parse_timestamp_text("t").cast("string").alias("t"))
    assert [row["t"] for row in parsed.collect()] == ["2024-03-01 10:20:30"] * 2 + [None]
    assert "regexp_replace" not in plan_of(parsed)
