"""Later deliveries, reruns and streams obey their laws on the odd tables."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martflow.operators.enrich import ENRICHED_COLUMNS
from martflow.operators.events import sessionize_events
from martflow.plans import deliveries, shop, stages
from martflow.session import new_work_dir
from martflow.sources import lake as lake_io


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_takes_the_delivery_and_is_idempotent(spark, odd):
    lake = new_work_dir(spark, "test-upsert")
    first = _rows(stages.upsert_orders(spark, odd, lake))
    again = _rows(stages.upsert_orders(spark, odd, lake))
    assert first == again
    ids = {r[0] for r in first}
    orders = shop.raw(spark, odd, "orders")
    updates = shop.raw(spark, odd, "order_updates")
    assert ids == {r[0] for r in orders.select("order_id").union(updates.select("order_id")).distinct().collect()}
    assert len(ids) == len(first)


def test_incremental_refresh_equals_rebuild_on_affected_dates(spark, odd):
    from martflow.operators.enrich import orders_enriched
    from martflow.operators.merge import affected_order_dates, rows_off_dates, rows_on_dates, upsert_by_key

    lake = new_work_dir(spark, "test-refresh")
    got = _rows(stages.incremental_silver_refresh(spark, odd, lake).select(*ENRICHED_COLUMNS))
    again = _rows(stages.incremental_silver_refresh(spark, odd, lake).select(*ENRICHED_COLUMNS))
    assert got == again
    orders, updates = shop.raw(spark, odd, "orders"), shop.raw(spark, odd, "order_updates")
    customers, products = shop.raw(spark, odd, "customers"), shop.raw(spark, odd, "products")
    dates = affected_order_dates(orders, updates)
    expected = rows_off_dates(orders_enriched(orders, customers, products), dates).unionByName(
        rows_on_dates(orders_enriched(upsert_by_key(orders, updates), customers, products), dates)
    )
    assert got == _rows(expected)


def test_a_delivery_leaves_files_of_other_dates_alone(spark, odd):
    from martflow.operators.merge import affected_order_dates

    lake = new_work_dir(spark, "test-delivery")
    tables = (shop.raw(spark, odd, name) for name in ("orders", "customers", "products"))
    silver = stages.Lake(lake).silver
    deliveries.store_orders(*tables, lake)
    before = {p: p.stat().st_mtime_ns for p in Path(silver).rglob("*.parquet")}
    stages.apply_delivery(spark, odd, lake)
    dates = affected_order_dates(shop.raw(spark, odd, "orders"), shop.raw(spark, odd, "order_updates")).collect()
    touched = {Path(lake_io.partition_folder(silver, "order_date", r[0])) for r in dates}
    others = {p: t for p, t in before.items() if p.parent not in touched}
    assert others
    assert all(p.exists() and p.stat().st_mtime_ns == t for p, t in others.items())


@pytest.mark.parametrize("rows", ["order_date is null", "false"])
def test_silver_without_dates_keeps_its_types(spark, odd, rows):
    silver = shop.enriched(spark, odd)
    lake = new_work_dir(spark, "test-undated")
    lake_io.write_partitions(silver.where(rows), stages.Lake(lake).silver, ["order_date"])
    back = stages.read_silver(spark, lake)
    assert dict(back.dtypes) == dict(silver.dtypes)
    assert back.columns[-1] == "order_date"
    assert back.count() == silver.where(rows).count()


def test_rerun_after_stop_matches_one_clean_run(spark, sf0001):
    clean = _rows(stages.quarantine_then_marts(spark, sf0001, new_work_dir(spark, "test-clean")))
    drill = _rows(stages.rerun_after_stop(spark, sf0001, new_work_dir(spark, "test-drill")))
    assert clean == drill


def test_streamed_daily_sales_equal_the_batch_mart(spark, odd):
    got = _rows(shop.stream_daily_sales(spark, odd))
    assert got == _rows(shop.daily_sales(spark, odd))


def test_streamed_hourly_counts_equal_a_batch_count(spark, odd):
    ev = shop.parse_event_time(spark, odd).where(F.col("event_time").isNotNull() & F.col("event_type").isNotNull())
    expected = ev.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("w"), "event_type").agg(
        F.count_distinct("event_id")
    )
    assert _rows(shop.stream_event_counts_hourly(spark, odd)) == _rows(expected)


def test_streamed_sessions_equal_batch_sessions(spark, odd):
    assert _rows(shop.stream_sessions(spark, odd)) == _rows(sessionize_events(shop.raw(spark, odd, "events")))
