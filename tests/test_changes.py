"""Deliveries, repairs, audits and journeys agree with SQL and keep their laws. Rows made here are invented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.operators import audit, journeys, models
from martflow.plans import changes_sql, deliveries, shop
from martflow.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS
from martflow.session import new_work_dir
from tests.compare import assert_same_rows

CASES = [
    ("delivery_to_marts", changes_sql.DELIVERY_TO_MARTS_SQL),
    ("repair_then_marts", changes_sql.REPAIR_THEN_MARTS_SQL),
    ("order_amount_audit", changes_sql.ORDER_AMOUNT_AUDIT_SQL),
    ("purchase_journeys", changes_sql.PURCHASE_JOURNEYS_SQL),
    ("abandoned_carts", changes_sql.ABANDONED_CARTS_SQL),
    ("concurrent_sessions", changes_sql.CONCURRENT_SESSIONS_SQL),
    ("time_to_second_order", changes_sql.TIME_TO_SECOND_ORDER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, sql):
    assert_same_rows(getattr(shop, name)(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_small_scale(spark, sf001, duck001, name, sql):
    assert_same_rows(getattr(shop, name)(spark, sf001), duck001, sql)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_deliveries_build_on_each_other(spark):
    customers = spark.createDataFrame([(1, "Ann", "North", None), (2, "Bo", None, None), (2, "Bo", "East", None)], CUSTOMERS)
    products = spark.createDataFrame([(5, "Cup", "Kitchen", 2.0), (6, "Pen", "Office", 1.0)], PRODUCTS)
    order = lambda i, customer, day, amount, status="paid", product=5: (i, customer, product, day, 1, amount, status)
    first = [order(1, 1, "2024-03-01", 2.0), order(2, 2, "2024-03-01", 4.0), order(3, 1, None, 2.0), order(4, 1, "2024-03-03", 2.0)]
    later = [
        [order(5, 2, "2024-03-01", 8.0), order(4, 1, "2024-03-04", 2.0), order(4, 1, "2024-03-04", 2.0)],
        [order(6, 1, "2024-03-01", 1.0, product=6), order(2, 2, "2024-03-01", 4.0, "refunded"), order(3, 1, "junk", 3.0)],
        [order(4, 1, "2024-03-04", 2.0, None)],
    ]
    lake, current = new_work_dir(spark, "test-deliveries"), {row[0]: row for row in first}
    table = lambda orders: spark.createDataFrame(orders, ORDERS)
    deliveries.store_orders(table(first), customers, products, lake)
    deliveries.store_marts(spark, lake)
    for delivery in later:
        changes = rows(deliveries.apply_delivery(table(delivery), customers, products, lake))
        current |= {row[0]: row for row in delivery}
        assert changes
        assert rows(deliveries.apply_delivery(table(delivery), customers, products, lake)) == []
        assert rows(deliveries.read_orders(spark, lake).drop("order_day")) == sorted(current.values(), key=repr)
        rebuilt = new_work_dir(spark, "test-rebuilt")
        deliveries.store_orders(table(list(current.values())), customers, products, rebuilt)
        deliveries.store_marts(spark, rebuilt)
        assert rows(deliveries.read_silver(spark, lake)) == rows(deliveries.read_silver(spark, rebuilt))
        for name in deliveries.MARTS:
            built, expected = (spark.read.parquet(deliveries.mart_path(root, name)) for root in (lake, rebuilt))
            assert rows(built) == rows(expected)


def test_repaired_orders_are_kept_or_set_aside_with_a_reason(spark, odd):
    lake = new_work_dir(spark, "test-repair")
    from martflow.plans import repair

    tables = [shop.raw(spark, odd, name) for name in ("orders", "customers", "products")]
    first = rows(repair.repair_then_marts(*tables, lake))
    assert rows(repair.repair_then_marts(*tables, lake)) == first
    paid = tables[0].where("lower(trim(status)) = 'paid'").select("order_id").distinct().count()
    silver = spark.read.parquet(f"{lake}/silver/orders_enriched")
    aside = spark.read.parquet(f"{lake}/bronze/orders_set_aside")
    assert silver.count() + aside.count() == paid and aside.where("reason is null").count() == 0
    money = silver.agg(F.sum("total_amount")).first()[0]
    for name, column in (("daily_sales", "gmv"), ("customer_segments", "total_spent"), ("product_performance", "revenue")):
        assert spark.read.parquet(f"{lake}/gold/{name}").agg(F.sum(column)).first()[0] == money


def test_the_nearer_price_is_expected_and_the_lower_on_a_tie(spark):
    products = spark.createDataFrame([(5, "Cup", None, 2.0), (5, "Cup", None, 4.0), (6, "Pen", None, None)], PRODUCTS)
    order = lambda i, amount, product=5, quantity=1: (i, 1, product, "2024-03-01", quantity, amount, "paid")
    orders = [order(1, 2.0), order(2, 4.0), order(3, 3.0), order(4, 3.01), order(4, 3.01), order(5, 1.0, 6), order(6, 1.0, 7), order(7, -4.0, 5, -1)]
    found = audit.order_amount_audit(spark.createDataFrame(orders, ORDERS), products)
    assert [(r.order_id, float(r.expected_amount), float(r.difference)) for r in found.orderBy("order_id").collect()] == [
        (3, 2.0, 1.0), (4, 4.0, -0.99),
    ]


@pytest.mark.parametrize("chunk_hours", [1, 5, 24 * 400])
def test_journeys_do_not_depend_on_the_chunks(spark, odd, duck_odd, chunk_hours):
    found = journeys.purchase_journeys(shop.raw(spark, odd, "events"), chunk_hours)
    assert_same_rows(found.select(shop.purchase_journeys(spark, odd).columns), duck_odd, changes_sql.PURCHASE_JOURNEYS_SQL)


def test_a_journey_starts_after_the_previous_purchase(spark):
    event = lambda i, time, kind, product=5: (i, 1, f"2024-{time}", kind, product)
    events = [
        event(1, "03-01 10:00:00", "view"), event(2, "03-05 09:00:00", "purchase"), event(3, "03-05 09:00:00", "view"),
        event(4, "03-05 09:00:00.500", "add_to_cart"), event(5, "04-20 00:00:00", "purchase"), event(6, "04-20 00:00:00", "purchase"),
        event(7, "04-21 00:00:00", "purchase"), event(8, "04-22 00:00:00", "view"), event(8, "04-22 00:00:00", "view"),
    ]
    found = journeys.purchase_journeys(spark.createDataFrame(events, EVENTS)).orderBy("purchased_at").collect()
    assert [(r.purchases, r.views, r.carts) for r in found] == [(1, 2, 0), (2, 0, 1), (1, 0, 0)]
    assert found[0].minutes_to_purchase == 4 * 1440 - 60 and found[2].minutes_to_purchase is None


def test_the_forecast_uses_all_days_and_recent_ones_most(spark):
    first = dt.date(2024, 3, 1)
    # Invented sales: ten units on each of 100 days, then twenty; Sundays have none.
    sold = {first + dt.timedelta(days=n): 10 if n < 100 else 20 for n in range(140)}
    sold = {day: 0 if day.weekday() == 6 else units for day, units in sold.items()}
    rows = [("Toys", day, units) for day, units in sold.items() if units] + [("Books", first, 7), (None, first, 5), ("Toys", None, 5)]
    found = models.category_demand_forecast(spark.createDataFrame(rows, "category string, order_date date, quantity int"))
    units = {(r.category, r.forecast_date): r.units for r in found.collect()}
    last = max(day for day, n in sold.items() if n)
    assert len(units) == 28
    for n in range(1, 15):
        day = last + dt.timedelta(days=n)
        same = [(sold[d], 0.5 ** ((last - d).days / 14)) for d in sold if d <= last and d.weekday() == day.weekday()]
        assert units["Toys", day] == pytest.approx(sum(u * w for u, w in same) / sum(w for _, w in same))
        assert units["Toys", day] == 0 if day.weekday() == 6 else 15 < units["Toys", day] < 20
        assert (units["Books", day] > 0) == (day.weekday() == first.weekday())
