"""Hand-checked marts on a tiny shop, and the failure paths of the stage jobs.

All rows here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.sources.raw import read_raw
from martflow.operators import enrich, marts
from martflow.operators.quality import NOT_NULL, QualityGateError, Rule
from martflow.plans import stages
from martflow.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS
from martflow.session import new_work_dir
from martflow.sources import lake as lake_io
from martflow.sources import serving

D = Decimal


def _customers(spark, rows=None):
    rows = rows or [
        (1, "Аня", "North", "2024-01-05"),
        (2, "Bo", "North", "2024-02-10"),
        (3, "Cy", "South", "junk"),
        (4, "Di", "South", "2024-03-01"),
        (5, "Ed", "South", "2024-03-02"),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def _products(spark):
    return spark.createDataFrame(
        [(10, "Desk", "Furniture", 100.00), (11, "Pen", "Stationery", 0.50), (12, "Ball", "Sports", 20.00)],
        PRODUCTS,
    )


ORDER_ROWS = [
    (1, 1, 10, "2024-05-01", 5, 50000.00, "paid"),
    (2, 2, 11, "2024-05-01", 1, 0.02, "paid"),
    (3, 2, 11, "2024-05-01", 1, 0.03, "paid"),
    (4, 2, 10, "2024-06-01", 1, 100.00, "paid"),
    (5, 3, 10, "2024-05-01", 2, 49999.98, "paid"),
    (5, 3, 11, "2024-05-01", 1, 0.01, "paid"),
    (6, 4, 10, "2024-06-01", 1, None, "paid"),
    (7, 5, 12, "junk", 1, 20.00, "cancelled"),
    (8, 5, 12, "2024-05-02", 1, 20.00, "PAID"),
    (9, 5, 12, "2024-05-02", 1, 20.00, "refunded"),
]


def _orders(spark, rows=None):
    return spark.createDataFrame(rows or ORDER_ROWS, ORDERS)


def _enriched(spark, customers=None):
    return enrich.orders_enriched(_orders(spark), customers or _customers(spark), _products(spark))


def test_daily_sales_rounds_half_up_and_keeps_null_money(spark):
    got = {tuple(r) for r in marts.daily_sales(_enriched(spark)).collect()}
    d1, d6 = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    assert got == {
        (d1, "North", "Furniture", 1, 1, 5, D("50000.00"), D("50000.00")),
        (d1, "North", "Stationery", 2, 1, 2, D("0.05"), D("0.03")),
        (d1, "South", "Furniture", 1, 1, 2, D("49999.98"), D("49999.98")),
        (d1, "South", "Stationery", 1, 1, 1, D("0.01"), D("0.01")),
        (d6, "North", "Furniture", 1, 1, 1, D("100.00"), D("100.00")),
        (d6, "South", "Furniture", 1, 1, 1, None, None),
    }


def test_segments_thresholds_are_inclusive_and_spend_first(spark):
    got = {r["customer_id"]: (r["orders_count"], r["total_spent"], r["avg_order_value"], r["segment"])
           for r in marts.customer_segments(_enriched(spark)).collect()}
    assert got == {
        1: (1, D("50000.00"), D("50000.00"), "high_value"),
        2: (3, D("100.05"), D("33.35"), "regular"),
        3: (1, D("49999.99"), D("49999.99"), "new_or_low_activity"),
        4: (1, None, None, "new_or_low_activity"),
    }


def test_raising_a_threshold_never_moves_a_customer_into_its_segment(spark):
    low = {r["customer_id"]: r["segment"] for r in marts.customer_segments(_enriched(spark), 100, 2).collect()}
    high = {r["customer_id"]: r["segment"] for r in marts.customer_segments(_enriched(spark), 60000, 2).collect()}
    for cid, seg in high.items():
        if seg == "high_value":
            assert low[cid] == "high_value"


def test_product_performance(spark):
    got = {r["product_id"]: tuple(r)[3:] for r in marts.product_performance(_enriched(spark)).collect()}
    assert got == {10: (4, 9, D("100099.98"), 4), 11: (3, 3, D("0.06"), 2)}


def test_duplicate_customer_doubles_spend_not_orders(spark):
    rows = [
        (1, "Аня", "North", "2024-01-05"),
        (2, "Bo", "North", "2024-02-10"),
        (2, "Bo", "North", "2024-02-10"),
        (3, "Cy", "South", "junk"),
        (4, "Di", "South", "2024-03-01"),
    ]
    got = {r["customer_id"]: r for r in marts.customer_metrics(_enriched(spark, _customers(spark, rows))).collect()}
    assert got[2]["orders_count"] == 3
    assert got[2]["total_spent"] == D("200.10")


def test_bronze_gate_fails_on_null_region_and_writes_nothing(spark, tmp_path):
    raw = tmp_path / "raw"
    _customers(spark, [(1, "A", None, "2024-01-01")]).write.parquet(str(raw / "shop_customers.parquet"))
    _products(spark).write.parquet(str(raw / "shop_products.parquet"))
    _orders(spark).where("order_id <> 6").write.parquet(str(raw / "shop_orders.parquet"))
    spark.createDataFrame([(1, 1, "2024-04-30 23:52:00", "view", 10)], "event_id bigint, customer_id bigint, event_time string, event_type string, product_id bigint").write.parquet(str(raw / "shop_events.parquet"))
    lake = str(tmp_path / "lake")
    result = stages.load_bronze(spark, str(raw), lake)
    assert not result.passed
    assert "customers.not_null(region)" in result.failed
    assert not (tmp_path / "lake").exists()


def test_dynamic_overwrite_keeps_other_dates_and_static_replaces_all(spark):
    path = new_work_dir(spark, "test-silver")
    silver = _enriched(spark)
    lake_io.write_partitions(silver, path, ["order_date"])
    may = silver.where(F.col("order_date") == dt.date(2024, 5, 1))
    lake_io.write_partitions(may, path, ["order_date"], lake_io.DYNAMIC)
    dates = {r[0] for r in lake_io.read_partitioned(spark, path).select("order_date").distinct().collect()}
    assert dt.date(2024, 6, 1) in dates
    lake_io.write_partitions(may, path, ["order_date"], lake_io.STATIC)
    dates = {r[0] for r in lake_io.read_partitioned(spark, path).select("order_date").distinct().collect()}
    assert dates == {dt.date(2024, 5, 1)}
    assert lake_io.read_partitioned(spark, path).count() == may.count()


def test_partition_filter_reads_only_needed_partitions(spark):
    path = new_work_dir(spark, "test-prune")
    lake_io.write_partitions(_enriched(spark), path, ["order_date"])
    df = lake_io.read_partitioned(spark, path, F.col("order_date") == dt.date(2024, 6, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_date" in plan
    assert df.count() == 2


def test_publishing_twice_gives_the_same_rows(spark):
    db = "publish_twice_test"
    serving.create_mart_tables(spark, db, new_work_dir(spark, "serving"))
    gold = stages.gold_marts(_enriched(spark).where(F.col("total_amount").isNotNull()))
    for _ in range(2):
        stages.publish_marts(spark, gold, db)
    assert spark.table(f"{db}.daily_sales").count() == 5
    assert spark.table(f"{db}.customer_segments").count() == 3
    cols = [c.dataType for c in spark.catalog.listColumns(f"{db}.daily_sales")]
    assert cols[6] == "decimal(18,2)"


def test_publish_refuses_rows_the_serving_table_cannot_hold(spark):
    db = "publish_reject_test"
    serving.create_mart_tables(spark, db, new_work_dir(spark, "serving"))
    with pytest.raises(QualityGateError, match="null_value"):
        stages.publish_marts(spark, stages.gold_marts(_enriched(spark)), db)
    assert spark.table(f"{db}.daily_sales").count() == 0


@pytest.mark.parametrize("stopped_at", ["bronze", "silver", "gold", None])
def test_the_batch_stops_at_the_first_failing_stage(spark, tmp_path, monkeypatch, stopped_at):
    orders = [(1, 1, 10, "2024-05-01", 1, 100.0, "paid"), (2, 2, 11, "2024-05-02", None if stopped_at == "gold" else 1, 0.5, "paid")]
    if stopped_at == "silver":
        orders.append((3, 99, 10, "2024-05-01", 1, 100.0, "paid"))
    if stopped_at == "gold":
        # Units are NULL on the second day, which silver allows.
        monkeypatch.setitem(stages.GOLD_RULES, "daily_sales", [Rule("daily_sales", NOT_NULL, "items_sold")])
    region = None if stopped_at == "bronze" else "North"
    raw, lake, db = tmp_path / "raw", tmp_path / "lake", f"batch_{stopped_at}".lower()
    tables = {
        "shop_customers": _customers(spark, [(1, "A", region, "2024-01-01"), (2, "B", "South", "2024-01-01")]),
        "shop_products": _products(spark),
        "shop_orders": _orders(spark, orders),
        "shop_events": spark.createDataFrame([(1, 1, "2024-04-30 23:52:00", "view", 10)], EVENTS),
    }
    for name, df in tables.items():
        df.write.parquet(str(raw / f"{name}.parquet"))
    found = stages.raw_to_marts(spark, str(raw), str(lake), db, new_work_dir(spark, "serving")).collect()
    names = ["create_marts", "bronze", "silver", "gold"]
    at = names.index(stopped_at) if stopped_at else 4
    assert [r.stage for r in found] == names
    assert [(r.ran, r.passed) for r in found] == [(i <= at, i < at) for i in range(4)]
    assert sorted(p.name for p in lake.glob("*")) == sorted(names[1:at])
    assert spark.table(f"{db}.daily_sales").count() == (0 if stopped_at else 2)


def test_clustered_marts_hold_all_rows_in_order(spark, odd):
    from martflow.plans import shop

    marts_ = stages.gold_marts(shop.enriched(spark, odd))
    months = marts_["daily_sales"].select(F.date_format("order_date", "yyyyMM")).distinct().count()
    found = {r.table_name: (r.rows, r.partitions, r.sorted) for r in shop.write_clustered_marts(spark, odd).collect()}
    assert found == {name: (df.count(), months if name == "daily_sales" else 1, True) for name, df in marts_.items()}


def test_ansi_off_and_other_time_zone_change_nothing(spark, odd):
    from martflow.plans import shop

    base = sorted(tuple(r) for r in shop.normalize_orders(spark, odd).collect())
    ev = sorted(tuple(r) for r in shop.parse_event_time(spark, odd).collect())
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(tuple(r) for r in shop.normalize_orders(spark, odd).collect()) == base
        assert sorted(tuple(r) for r in shop.parse_event_time(spark, odd).collect()) == ev
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_paid_filter_is_pushed_into_the_scan_and_no_python_runs(spark, sf0001):
    from martflow.plans import shop

    plan = shop.daily_sales(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,paid)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_raw_tables_are_read_without_a_shuffle(spark, sf0001):
    plan = read_raw(spark, sf0001, "orders")._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Repartition" not in plan
