"""Jobs over a folder of raw shop tables, one per question the team asks.

Each job takes the session and the folder holding the ``shop_*`` Parquet
tables and returns a lazy DataFrame. Jobs that write take their target
folders from the session's shared folder unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from martflow.operators import (
    analytics,
    audit,
    conform,
    conform_marts,
    enrich,
    graph,
    journeys,
    marts,
    profiling,
    quality,
    reports,
)
from martflow.operators import events as event_ops
from martflow.operators.enrich import ENRICHED_COLUMNS
from martflow.plans import deliveries, repair, stages
from martflow.plans.rules import BRONZE_RULES, SILVER_FOREIGN_KEYS
from martflow.schemas import SERVING_SORT_KEYS, SILVER
from martflow.session import new_work_dir
from martflow.sources import lake as lake_io
from martflow.sources import serving
from martflow.sources.raw import read_raw


def raw(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return read_raw(spark, root, dataset)


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """The silver fact computed from the raw orders, customers and products."""
    return enrich.orders_enriched(
        raw(spark, root, "orders"), raw(spark, root, "customers"), raw(spark, root, "products")
    )


def stored_silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver fact written once and read back, for jobs that use it several times."""
    path = new_work_dir(spark, "silver")
    enriched(spark, root).write.parquet(path)
    return spark.read.parquet(path)


# --- scans, filters and casts -------------------------------------------------


def read_raw_orders(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "orders")


def filter_paid_orders(spark: SparkSession, root: str) -> DataFrame:
    return conform.filter_paid_orders(raw(spark, root, "orders"))


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    return conform.normalize_orders(raw(spark, root, "orders"))


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return conform.clean_customers(raw(spark, root, "customers"))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return conform.clean_products(raw(spark, root, "products"))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    return conform.parse_event_time(raw(spark, root, "events"))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    return enrich.orphan_keys(
        raw(spark, root, "orders"), raw(spark, root, "customers"), "customer_id", "customer_id"
    )


def orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root)


# --- marts and reports --------------------------------------------------------


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_sales(enriched(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_sales(enriched(spark, root))


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_metrics(enriched(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_segments(enriched(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_performance(enriched(spark, root))


def sales_cube_region_category(spark: SparkSession, root: str) -> DataFrame:
    return marts.sales_cube_region_category(enriched(spark, root))


def report_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_daily_sales(daily_sales(spark, root))


def report_segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_segment_revenue(customer_segments(spark, root))


def report_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_category_revenue(product_performance(spark, root))


# --- data quality -------------------------------------------------------------

RAW_DATASETS = ("customers", "products", "orders", "events")
PROFILED = {
    "shop_customers": "customers",
    "shop_products": "products",
    "shop_orders": "orders",
    "shop_order_updates": "order_updates",
    "shop_events": "events",
}


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    return quality.union_reports(
        raw(spark, root, ds).agg(
            F.lit(ds).alias("dataset"),
            F.count(F.lit(1)).alias("rows"),
        ).withColumn("passed", F.col("rows") > 0)
        for ds in RAW_DATASETS
    )


def _bronze_rule_report(spark, root, kinds) -> DataFrame:
    tables = stages.bronze_tables(spark, root)
    return quality.union_reports(
        quality.evaluate_rules(tables[ds], [r for r in rules if r.rule in kinds])
        for ds, rules in BRONZE_RULES.items()
        if any(r.rule in kinds for r in rules)
    )


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_rule_report(spark, root, {quality.NOT_NULL}).select(
        "dataset", "column", F.col("violations").alias("nulls"), (F.col("violations") == 0).alias("passed")
    )


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_rule_report(spark, root, {quality.POSITIVE}).select(
        "dataset", "column", "violations", (F.col("violations") == 0).alias("passed")
    )


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for fk in SILVER_FOREIGN_KEYS:
        parts.append(
            quality.evaluate_foreign_key(
                raw(spark, root, fk.dataset), raw(spark, root, fk.parent_dataset), fk
            ).select(
                F.lit(f"{fk.dataset}.{fk.child_key}").alias("child_key"),
                F.lit(f"{fk.parent_dataset}.{fk.parent_key}").alias("parent_key"),
                "violations",
                "missing_keys",
                (F.col("violations") == 0).alias("passed"),
            )
        )
    return quality.union_reports(parts)


def quality_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """All 45 rules of bronze, silver and gold over the raw tables, none stopping."""
    bronze = stages.bronze_tables(spark, root)
    silver = stored_silver(spark, root)
    built = stages.gold_marts(silver)
    parts = [
        stages.bronze_report(bronze).withColumn("stage", F.lit("bronze")),
        stages.silver_report(bronze, silver).withColumn("stage", F.lit("silver")),
        stages.gold_report(silver, built).withColumn("stage", F.lit("gold")),
    ]
    return quality.with_passed(quality.union_reports(parts)).select(
        "stage", "dataset", "rule", "column", "violations", "passed"
    )


def exists_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    tables = stages.bronze_tables(spark, root)
    rules = [r for ds in BRONZE_RULES for r in BRONZE_RULES[ds]]
    return quality.exists_violations(tables, rules)


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    return stages.quarantine_rows(stages.tagged_raw(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.union_reports(
        profiling.column_profile(raw(spark, root, ds), name) for name, ds in PROFILED.items()
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.union_reports(
        profiling.duplicate_keys(raw(spark, root, ds), name) for name, ds in PROFILED.items()
    )


def dedupe_raw_orders(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dedupe_rows(raw(spark, root, "orders"))


def status_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.status_value_profile(raw(spark, root, "orders"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    silver = stored_silver(spark, root)
    tables = {ds: raw(spark, root, ds) for ds in RAW_DATASETS}
    tables["orders_enriched"] = silver
    tables.update(stages.gold_marts(silver))
    return quality.union_reports(
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name, df in tables.items()
    )


def conform_mart_schema(spark: SparkSession, root: str) -> DataFrame:
    built = stages.gold_marts(stored_silver(spark, root))
    return quality.union_reports(
        conform_marts.mart_rejections(df, name) for name, df in built.items()
    )


# --- layer jobs -----------------------------------------------------------------


def load_bronze(spark: SparkSession, root: str) -> DataFrame:
    return stages.load_bronze(spark, root, new_work_dir(spark, "lake")).report


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    bronze = {ds: raw(spark, root, ds) for ds in ("customers", "products", "orders")}
    return stages.build_silver(spark, bronze, new_work_dir(spark, "lake")).report


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    serving.create_mart_tables(spark, serving.DEFAULT_DATABASE, new_work_dir(spark, "serving"))
    return stages.build_gold(spark, enriched(spark, root), new_work_dir(spark, "lake")).report


def raw_to_marts(spark: SparkSession, root: str) -> DataFrame:
    return stages.raw_to_marts(
        spark,
        root,
        new_work_dir(spark, "lake"),
        serving.DEFAULT_DATABASE,
        new_work_dir(spark, "serving"),
    )


def create_mart_tables(spark: SparkSession, root: str) -> DataFrame:
    serving.create_mart_tables(spark, serving.DEFAULT_DATABASE, new_work_dir(spark, "serving"))
    return serving.describe_mart_tables(spark, serving.DEFAULT_DATABASE)


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Write the marts to gold, publish them from there and read the tables back.

    The totals are those of the serving tables after the run, so a refused run
    shows what they held before.
    """
    db = serving.DEFAULT_DATABASE
    serving.create_mart_tables(spark, db, new_work_dir(spark, "serving"))
    lake_root = new_work_dir(spark, "lake")
    stages.write_gold(stages.gold_marts(enriched(spark, root)), lake_root)
    try:
        stages.publish_marts(spark, stages.read_gold(spark, lake_root), db)
    except quality.QualityGateError as refused:
        stages.log.error("marts not published: %s", refused)
    return stages.mart_money_totals({n: spark.table(f"{db}.{n}") for n in stages.MART_NAMES})


def quarantine_then_marts(spark: SparkSession, root: str) -> DataFrame:
    return stages.quarantine_then_marts(spark, root, new_work_dir(spark, "lake"))


def rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    return stages.rerun_after_stop(spark, root, new_work_dir(spark, "lake"))


def upsert_order_updates(spark: SparkSession, root: str) -> DataFrame:
    return stages.upsert_orders(spark, root, new_work_dir(spark, "lake"))


def incremental_silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    return stages.incremental_silver_refresh(spark, root, new_work_dir(spark, "lake")).select(
        *ENRICHED_COLUMNS
    )


def delivery_to_marts(spark: SparkSession, root: str) -> DataFrame:
    """Store all layers, apply the later order delivery to them and list the mart rows it changed."""
    lake_root = new_work_dir(spark, "lake")
    orders, customers, products, delivery = (
        raw(spark, root, name) for name in ("orders", "customers", "products", "order_updates")
    )
    deliveries.store_orders(orders.distinct(), customers, products, lake_root)
    deliveries.store_marts(spark, lake_root)
    return deliveries.apply_delivery(delivery, customers, products, lake_root)


def repair_then_marts(spark: SparkSession, root: str) -> DataFrame:
    tables = (raw(spark, root, name) for name in ("orders", "customers", "products"))
    return repair.repair_then_marts(*tables, new_work_dir(spark, "lake"))


def order_amount_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.order_amount_audit(raw(spark, root, "orders"), raw(spark, root, "products"))


def purchase_journeys(spark: SparkSession, root: str) -> DataFrame:
    return journeys.purchase_journeys(raw(spark, root, "events"))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    return journeys.abandoned_carts(raw(spark, root, "events"), raw(spark, root, "products"))


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Open sessions per hour, from sessions written once and read back."""
    path = new_work_dir(spark, "sessions")
    event_ops.sessionize_events(raw(spark, root, "events")).write.parquet(path)
    return journeys.concurrent_sessions(spark.read.parquet(path))


def time_to_second_order(spark: SparkSession, root: str) -> DataFrame:
    return analytics.time_to_second_order(stored_silver(spark, root))


def write_silver_partitions(spark: SparkSession, root: str) -> DataFrame:
    path = stages.Lake(new_work_dir(spark, "lake")).silver
    lake_io.write_partitions(enriched(spark, root), path, ["order_date"])
    return lake_io.read_partitioned(spark, path, schema=SILVER).select(*ENRICHED_COLUMNS)


def read_silver_partitions(spark: SparkSession, root: str) -> DataFrame:
    path = stages.Lake(new_work_dir(spark, "lake")).silver
    lake_io.write_partitions(enriched(spark, root), path, ["order_date"])
    return lake_io.read_partitioned(spark, path, schema=SILVER)


def write_clustered_marts(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators.layout import layout_report

    base = new_work_dir(spark, "clustered")
    built = stages.gold_marts(enriched(spark, root))
    month = F.year("order_date") * 100 + F.month("order_date")
    parts = []
    for name, df in built.items():
        path = f"{base}/{name}"
        if name == "daily_sales":
            lake_io.write_clustered(df, path, SERVING_SORT_KEYS[name], month, "order_month")
        else:
            lake_io.write_clustered(df, path, SERVING_SORT_KEYS[name])
        parts.append(layout_report(spark, name, path, SERVING_SORT_KEYS[name], name == "daily_sales"))
    return quality.union_reports(parts)


# --- sales analytics ------------------------------------------------------------



def running_gmv_by_region(spark: SparkSession, root: str) -> DataFrame:
    return analytics.running_gmv_by_region(enriched(spark, root))


def gmv_7day_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return analytics.gmv_7day_moving_average(enriched(spark, root))


def region_category_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.region_category_share(enriched(spark, root))


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.new_vs_returning_daily(enriched(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_purchase_rate(customer_metrics(spark, root))


def avg_days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.avg_days_between_orders(enriched(spark, root))


def registration_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    return analytics.registration_to_first_order(enriched(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cohort_retention(enriched(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rfm_segments(enriched(spark, root))


def gmv_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.gmv_anomaly_days(enriched(spark, root))


def gmv_change_points(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import periods

    return periods.steady_periods(analytics.daily_gmv_series(enriched(spark, root)))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_per_category(product_performance(spark, root))


def top_customers_per_region(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_customers_per_region(customer_segments(spark, root))


def cancellation_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cancellation_rate_by_category(raw(spark, root, "orders"), raw(spark, root, "products"))


def order_event_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_event_reconciliation(raw(spark, root, "orders"), raw(spark, root, "events"))


def mart_totals_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    silver = stored_silver(spark, root)
    built = stages.gold_marts(silver)
    return analytics.mart_totals_reconciliation(
        silver, built["daily_sales"], built["customer_segments"], built["product_performance"]
    )


# --- click events ---------------------------------------------------------------


def event_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    return event_ops.event_funnel_daily(raw(spark, root, "events"))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    return event_ops.product_funnel(raw(spark, root, "events"))


def sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    return event_ops.sessionize_events(raw(spark, root, "events"))


def session_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    return event_ops.session_summary_daily(sessionize_events(spark, root))


def product_view_rank(spark: SparkSession, root: str) -> DataFrame:
    edges, nodes = event_ops.view_transitions(raw(spark, root, "events"))
    return graph.pagerank(nodes.withColumnRenamed("product_id", "id"), edges).withColumnRenamed(
        "id", "product_id"
    )


def frequent_view_paths(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import paths

    return paths.frequent_view_paths(raw(spark, root, "events"))


# --- events derived from orders ---------------------------------------------------


def expand_order_events(spark: SparkSession, root: str) -> DataFrame:
    from martflow.sources import generate

    return generate.expand_order_events(raw(spark, root, "orders"))


# --- approximate answers, samples and baskets -------------------------------------


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import approx

    return approx.approx_daily_active_customers(raw(spark, root, "events"))


def customer_overlap_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customers who stayed, left or came between months, from one stored sketch per month."""
    from martflow.operators import approx

    path = new_work_dir(spark, "monthly-customers")
    approx.monthly_customer_sketches(raw(spark, root, "events")).write.parquet(path)
    return approx.customer_overlap_by_month(spark.read.parquet(path))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import approx

    return approx.approx_order_value_quantiles(enriched(spark, root))


def approx_top_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import approx

    return approx.approx_top_viewed_products(raw(spark, root, "events"))


def sample_orders_by_category(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import sampling

    return sampling.sample_orders_by_category(enriched(spark, root))


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import baskets

    return baskets.frequently_bought_together(enriched(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import baskets

    return baskets.frequent_itemsets(enriched(spark, root))


# --- streams ---------------------------------------------------------------------------


def stream_bronze_events(spark: SparkSession, root: str) -> DataFrame:
    from martflow.sources.raw import raw_path
    from martflow.streaming import jobs

    work = new_work_dir(spark, "stream-bronze")
    return jobs.stream_bronze_events(spark, raw_path(root, "events"), f"{work}/bronze_events", f"{work}/checkpoint")


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    from martflow.sources.raw import raw_path
    from martflow.streaming import jobs

    return jobs.stream_daily_sales(
        spark,
        raw_path(root, "orders"),
        raw(spark, root, "customers"),
        raw(spark, root, "products"),
        new_work_dir(spark, "stream-daily-sales"),
    )


def stream_event_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    from martflow.sources.raw import raw_path
    from martflow.streaming import jobs

    return jobs.stream_event_counts_hourly(spark, raw_path(root, "events"), new_work_dir(spark, "stream-hourly"))


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    from martflow.sources.raw import raw_path
    from martflow.streaming import jobs

    return jobs.stream_sessions(spark, raw_path(root, "events"), new_work_dir(spark, "stream-sessions"))


def stream_late_event_drop(spark: SparkSession, root: str) -> DataFrame:
    from martflow.sources.raw import raw_path
    from martflow.streaming import jobs

    return jobs.stream_late_event_drop(spark, raw_path(root, "events"), new_work_dir(spark, "stream-late"))


# --- models ------------------------------------------------------------------------------


def customer_kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import models

    return models.customer_kmeans_clusters(enriched(spark, root))


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import models

    return models.purchase_propensity(raw(spark, root, "events"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import models

    return models.product_recommendations(
        enriched(spark, root), raw(spark, root, "events"), raw(spark, root, "products")
    )


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from martflow.operators import models

    return models.category_demand_forecast(enriched(spark, root))
