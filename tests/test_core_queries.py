"""The silver fact, marts and reports agree with their SQL statements."""

import pytest

from martflow.plans import shop, shop_sql
from tests.compare import assert_same_rows

CASES = [
    ("read_raw_orders", shop_sql.READ_RAW_ORDERS_SQL),
    ("filter_paid_orders", shop_sql.FILTER_PAID_ORDERS_SQL),
    ("normalize_orders", shop_sql.NORMALIZE_ORDERS_SQL),
    ("clean_customers", shop_sql.CLEAN_CUSTOMERS_SQL),
    ("clean_products", shop_sql.CLEAN_PRODUCTS_SQL),
    ("parse_event_time", shop_sql.PARSE_EVENT_TIME_SQL),
    ("orphan_keys", shop_sql.ORPHAN_KEYS_SQL),
    ("orders_enriched", shop_sql.ORDERS_ENRICHED_SQL),
    ("daily_sales", shop_sql.DAILY_SALES_SQL),
    ("monthly_sales", shop_sql.MONTHLY_SALES_SQL),
    ("customer_metrics", shop_sql.CUSTOMER_METRICS_SQL),
    ("customer_segments", shop_sql.CUSTOMER_SEGMENTS_SQL),
    ("product_performance", shop_sql.PRODUCT_PERFORMANCE_SQL),
    ("sales_cube_region_category", shop_sql.SALES_CUBE_REGION_CATEGORY_SQL),
]

ORDERED = [
    ("report_daily_sales", shop_sql.REPORT_DAILY_SALES_SQL),
    ("report_segment_revenue", shop_sql.REPORT_SEGMENT_REVENUE_SQL),
    ("report_category_revenue", shop_sql.REPORT_CATEGORY_REVENUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, sql):
    assert_same_rows(getattr(shop, name)(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("name,sql", CASES + ORDERED, ids=[c[0] for c in CASES + ORDERED])
def test_matches_sql_at_small_scale(spark, sf001, duck001, name, sql):
    ordered = (name, sql) in ORDERED
    assert_same_rows(getattr(shop, name)(spark, sf001), duck001, sql, ordered=ordered)
