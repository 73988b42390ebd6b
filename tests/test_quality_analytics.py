"""Quality, profiling, analytics and event jobs agree with their SQL statements."""

import pytest

from martflow.plans import analytics_sql as A
from martflow.plans import quality_sql as Q
from martflow.plans import shop
from tests.compare import assert_same_rows

CASES = [
    ("load_bronze", Q.LOAD_BRONZE_SQL),
    ("build_silver", Q.BUILD_SILVER_SQL),
    ("build_gold", Q.BUILD_GOLD_SQL),
    ("quality_gate_report", Q.QUALITY_GATE_REPORT_SQL),
    ("exists_invalid_rows", Q.EXISTS_INVALID_ROWS_SQL),
    ("check_not_empty", Q.CHECK_NOT_EMPTY_SQL),
    ("check_not_null", Q.CHECK_NOT_NULL_SQL),
    ("check_positive", Q.CHECK_POSITIVE_SQL),
    ("check_foreign_keys", Q.CHECK_FOREIGN_KEYS_SQL),
    ("quarantine_invalid_rows", Q.QUARANTINE_INVALID_ROWS_SQL),
    ("duplicate_key_report", Q.DUPLICATE_KEY_REPORT_SQL),
    ("column_profile", Q.COLUMN_PROFILE_SQL),
    ("dedupe_raw_orders", Q.DEDUPE_RAW_ORDERS_SQL),
    ("status_value_profile", Q.STATUS_VALUE_PROFILE_SQL),
    ("table_row_counts", Q.TABLE_ROW_COUNTS_SQL),
    ("conform_mart_schema", Q.CONFORM_MART_SCHEMA_SQL),
    ("create_mart_tables", Q.CREATE_MART_TABLES_SQL),
    ("upsert_order_updates", Q.UPSERT_ORDER_UPDATES_SQL),
    ("write_silver_partitions", Q.WRITE_SILVER_PARTITIONS_SQL),
    ("read_silver_partitions", Q.READ_SILVER_PARTITIONS_SQL),
    ("running_gmv_by_region", A.RUNNING_GMV_BY_REGION_SQL),
    ("gmv_7day_moving_average", A.GMV_7DAY_MOVING_AVERAGE_SQL),
    ("region_category_share", A.REGION_CATEGORY_SHARE_SQL),
    ("new_vs_returning_daily", A.NEW_VS_RETURNING_DAILY_SQL),
    ("repeat_purchase_rate", A.REPEAT_PURCHASE_RATE_SQL),
    ("avg_days_between_orders", A.AVG_DAYS_BETWEEN_ORDERS_SQL),
    ("registration_to_first_order", A.REGISTRATION_TO_FIRST_ORDER_SQL),
    ("cohort_retention", A.COHORT_RETENTION_SQL),
    ("rfm_segments", A.RFM_SEGMENTS_SQL),
    ("gmv_anomaly_days", A.GMV_ANOMALY_DAYS_SQL),
    ("top_products_per_category", A.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("top_customers_per_region", A.TOP_CUSTOMERS_PER_REGION_SQL),
    ("cancellation_rate_by_category", A.CANCELLATION_RATE_BY_CATEGORY_SQL),
    ("order_event_reconciliation", A.ORDER_EVENT_RECONCILIATION_SQL),
    ("mart_totals_reconciliation", A.MART_TOTALS_RECONCILIATION_SQL),
    ("event_funnel_daily", A.EVENT_FUNNEL_DAILY_SQL),
    ("product_funnel", A.PRODUCT_FUNNEL_SQL),
    ("sessionize_events", A.SESSIONIZE_EVENTS_SQL),
    ("session_summary_daily", A.SESSION_SUMMARY_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, sql):
    assert_same_rows(getattr(shop, name)(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_small_scale(spark, sf001, duck001, name, sql):
    assert_same_rows(getattr(shop, name)(spark, sf001), duck001, sql)
