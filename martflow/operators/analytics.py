"""Sales analytics over the silver fact and the marts.

Daily series are aggregated before any window runs, so windows see one row
per (region, day) or (customer, day), never raw orders. Windows over one
region hold at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.parsing import parse_date_text, parse_timestamp_text
from martflow.operators.ranking import equal_bucket, top_k_per_group, with_global_position

DAY = 86400


def _dated(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("order_date").isNotNull())


def running_gmv_by_region(enriched: DataFrame) -> DataFrame:
    daily = _dated(enriched).groupBy("region", "order_date").agg(F.sum("total_amount").alias("gmv"))
    w = Window.partitionBy("region").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_gmv", F.sum("gmv").over(w).cast("decimal(38,2)"))


def gmv_7day_moving_average(enriched: DataFrame) -> DataFrame:
    """Trailing 7-calendar-day mean of daily gmv; days without rows count as 0."""
    daily = (
        _dated(enriched)
        .groupBy("region", "order_date")
        .agg(F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))).alias("gmv"))
    )
    w = Window.partitionBy("region").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.withColumn("avg_7d", (F.sum("gmv").over(w) / 7).cast("double"))


def region_category_share(enriched: DataFrame) -> DataFrame:
    rc = enriched.groupBy("region", "category").agg(F.sum("total_amount").alias("gmv"))
    region_total = F.sum("gmv").over(Window.partitionBy("region"))
    return rc.withColumn(
        "share", F.try_divide(F.col("gmv").cast("double"), region_total.cast("double"))
    ).withColumn("share", F.when(region_total != 0, F.col("share")))


def customer_days(enriched: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_date) pairs with a dated paid order."""
    return _dated(enriched).select("customer_id", "order_date").distinct()


def new_vs_returning_daily(enriched: DataFrame) -> DataFrame:
    days = customer_days(enriched)
    first = days.withColumn("_first", F.min("order_date").over(Window.partitionBy("customer_id")))
    return first.groupBy("order_date").agg(
        F.count_if(F.col("order_date") == F.col("_first")).alias("new_customers"),
        F.count_if(F.col("order_date") > F.col("_first")).alias("returning_customers"),
    )


def repeat_purchase_rate(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("region").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders_count") >= 2).alias("repeat_customers"),
    ).withColumn("rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


def avg_days_between_orders(enriched: DataFrame) -> DataFrame:
    return (
        customer_days(enriched)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.count(F.lit(1)).alias("order_days"),
        )
        .where(F.col("order_days") >= 2)
        .withColumn(
            "avg_gap_days",
            (F.datediff("last_date", "first_date") / (F.col("order_days") - 1)).cast("double"),
        )
    )


def registration_to_first_order(enriched: DataFrame) -> DataFrame:
    return (
        _dated(enriched)
        .groupBy("customer_id")
        .agg(
            F.min("registration_date").alias("registration_date"),
            F.min("order_date").alias("first_order_date"),
        )
        .withColumn("days", F.datediff("first_order_date", "registration_date").cast("int"))
    )


def time_to_second_order(enriched: DataFrame) -> DataFrame:
    """Per region, the share of first-time buyers still without a second order after so many days.

    A Kaplan-Meier curve: customers with one order wait until the last day of
    the data and count as long as they were seen waiting. ``enriched`` is read
    twice, so it should be a stored table.
    """
    dated = _dated(enriched)
    last_day = dated.agg(F.max("order_date")).first()[0]
    buyer = ["region", "customer_id"]
    # A buyer has at most one row per calendar day here.
    days = dated.groupBy(*buyer, "order_date").agg(F.count_distinct("order_id").alias("orders"))
    firsts = days.groupBy(*buyer).agg(F.sort_array(F.collect_list(F.struct("order_date", "orders"))).alias("days"))
    first, second = F.col("days")[0], F.get("days", F.lit(1))
    waits = firsts.select(
        "region",
        F.when(first["orders"] > 1, first["order_date"]).otherwise(second["order_date"]).alias("returned_on"),
        first["order_date"].alias("since"),
    )
    length = F.datediff(F.coalesce("returned_on", F.lit(last_day).cast("date")), "since").alias("days")
    counts = waits.groupBy("region", length).agg(
        F.count("returned_on").alias("returned"), F.count(F.lit(1)).alias("ended")
    )
    by_days = Window.partitionBy("region").orderBy("days")
    return (
        counts.withColumn("at_risk", F.sum("ended").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("waiting_share", F.product(1 - F.col("returned") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0)))
        .where("returned > 0")
        .select("region", "days", "at_risk", "returned", "waiting_share")
    )


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active in each later month.

    Every (cohort, offset) up to the last month present is listed, also when
    no cohort customer was active. The last month is a single scalar read
    from the data; the grid it spans has at most months x months rows.
    """
    months = _dated(enriched).select(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    last_month = months.agg(F.max("month")).first()[0]
    if last_month is None:
        return enriched.sparkSession.createDataFrame(
            [], "cohort_month date, month_offset int, cohort_size bigint, active_customers bigint, retention double"
        )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(
            F.sequence(
                F.lit(0),
                F.months_between(F.lit(last_month), F.col("cohort_month")).cast("int"),
            )
        ).alias("month_offset"),
    )
    active = (
        months.join(cohorts, "customer_id")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return (
        grid.join(active, ["cohort_month", "month_offset"], "left")
        .withColumn("active_customers", F.coalesce("active_customers", F.lit(0)).cast("bigint"))
        .withColumn("retention", (F.col("active_customers") / F.col("cohort_size")).cast("double"))
        .select("cohort_month", "month_offset", "cohort_size", "active_customers", "retention")
    )


def rfm_segments(enriched: DataFrame) -> DataFrame:
    """Recency, frequency and money scored 1..5 in equal buckets.

    Each score needs every customer's position in one total order; positions
    are computed range by range (see ``with_global_position``), never in a
    single task.
    """
    dated = _dated(enriched)
    per_customer = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))).alias("monetary"),
    )
    latest_date = dated.agg(F.max("order_date")).first()[0]
    scored = per_customer.withColumn(
        "recency_days", F.datediff(F.lit(latest_date), F.col("_last")).cast("int")
    )
    for score, order in (
        ("r_score", [F.desc("recency_days"), F.asc("customer_id")]),
        ("f_score", [F.asc("frequency"), F.asc("customer_id")]),
        ("m_score", [F.asc("monetary"), F.asc("customer_id")]),
    ):
        scored = with_global_position(scored, order, "_pos")
        scored = scored.withColumn(score, equal_bucket("_pos", "_pos_total", 5)).drop(
            "_pos", "_pos_total"
        )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        F.col("monetary").cast("decimal(28,2)").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm"),
    )


def daily_gmv_series(enriched: DataFrame) -> DataFrame:
    """``gmv`` per region and day from the region's first to its last day, 0 on days without orders."""
    daily = (
        enriched.where(F.col("order_date").isNotNull() & F.col("region").isNotNull())
        .groupBy("region", "order_date")
        .agg(F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))).alias("_gmv"))
    )
    spans = daily.groupBy("region").agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    calendar = spans.select("region", F.explode(F.sequence("_lo", "_hi")).alias("order_date"))
    return calendar.join(daily, ["region", "order_date"], "left").select(
        "region", "order_date", F.coalesce(F.col("_gmv").cast("double"), F.lit(0.0)).alias("gmv")
    )


def gmv_anomaly_days(enriched: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose gmv is more than ``threshold`` standard deviations off the prior days."""
    series = daily_gmv_series(enriched)
    prior = Window.partitionBy("region").orderBy("order_date").rowsBetween(-baseline_days, -1)
    stats = (
        series.withColumn("_n", F.count(F.lit(1)).over(prior))
        .withColumn("baseline_mean", F.avg("gmv").over(prior))
        .withColumn("baseline_sd", F.stddev_pop("gmv").over(prior))
        .where(F.col("_n") == baseline_days)
        .withColumn("z", (F.col("gmv") - F.col("baseline_mean")) / F.col("baseline_sd"))
    )
    return stats.where((F.col("baseline_sd") > 0) & (F.abs("z") > threshold)).select(
        "region", "order_date", "gmv", "baseline_mean", "baseline_sd", "z"
    )


def top_products_per_category(products: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc_nulls_last("revenue"), F.asc("product_id"), F.asc_nulls_first("product_name")]
    return top_k_per_group(products, ["category"], order, k).select(
        "category", F.col("rank").cast("int"), "product_id", "product_name", "revenue", "items_sold"
    )


def top_customers_per_region(segments: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc_nulls_last("total_spent"), F.asc("customer_id"), F.asc_nulls_first("customer_name")]
    return top_k_per_group(segments, ["region"], order, k).select(
        "region", F.col("rank").cast("int"), "customer_id", "customer_name", "total_spent", "segment"
    )


def cancellation_rate_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    dated = orders.where(F.col("status").isin("paid", "cancelled", "refunded")).select(
        "order_id",
        "product_id",
        "status",
        F.trunc(parse_date_text("order_date"), "month").alias("month"),
    ).where(F.col("month").isNotNull()).distinct()
    categories = (
        products.where(F.col("category").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
    )
    return (
        dated.join(categories, "product_id")
        .groupBy("category", "month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct(F.when(F.col("status") == "cancelled", F.col("order_id"))).alias("cancelled"),
            F.count_distinct(F.when(F.col("status") == "refunded", F.col("order_id"))).alias("refunded"),
        )
        .withColumn("cancel_rate", (F.col("cancelled") / F.col("orders")).cast("double"))
        .withColumn("refund_rate", (F.col("refunded") / F.col("orders")).cast("double"))
    )


def order_event_reconciliation(orders: DataFrame, events: DataFrame) -> DataFrame:
    keys = ["customer_id", "product_id", "day"]
    paid = (
        orders.where(
            (F.col("status") == "paid")
            & F.col("customer_id").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .withColumn("day", parse_date_text("order_date"))
        .where(F.col("day").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("order_id").alias("paid_orders"))
    )
    purchases = (
        events.where(
            (F.col("event_type") == "purchase")
            & F.col("customer_id").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .withColumn("day", F.to_date(parse_timestamp_text("event_time")))
        .where(F.col("day").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("event_id").alias("purchases"))
    )
    return (
        paid.join(purchases, keys, "full")
        .select(
            *keys,
            F.coalesce("paid_orders", F.lit(0)).cast("bigint").alias("paid_orders"),
            F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        )
        .where(F.col("paid_orders") != F.col("purchases"))
    )


def mart_totals_reconciliation(
    silver: DataFrame, daily: DataFrame, segments: DataFrame, products: DataFrame
) -> DataFrame:
    """Money and units summed over silver and each mart, in one job."""
    money = "decimal(38,2)"
    null_money = F.lit(None).cast(money)
    null_units = F.lit(None).cast("bigint")
    names = ["silver_money", "gmv_total", "spent_total", "revenue_total", "silver_items", "daily_items", "product_items"]

    def part(df, values: dict):
        cols = []
        for n in names:
            if n in values:
                cols.append(values[n].alias(n))
            else:
                cols.append((null_money if n.endswith(("money", "total")) else null_units).alias(n))
        return df.agg(*cols)

    parts = [
        part(silver, {"silver_money": F.sum("total_amount").cast(money), "silver_items": F.sum("quantity").cast("bigint")}),
        part(daily, {"gmv_total": F.sum("gmv").cast(money), "daily_items": F.sum("items_sold").cast("bigint")}),
        part(segments, {"spent_total": F.sum("total_spent").cast(money)}),
        part(products, {"revenue_total": F.sum("revenue").cast(money), "product_items": F.sum("items_sold").cast("bigint")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    totals = out.agg(*[F.max(n).alias(n) for n in names])
    consistent = (
        F.col("silver_money").eqNullSafe(F.col("gmv_total"))
        & F.col("silver_money").eqNullSafe(F.col("spent_total"))
        & F.col("silver_money").eqNullSafe(F.col("revenue_total"))
        & F.col("silver_items").eqNullSafe(F.col("daily_items"))
        & F.col("silver_items").eqNullSafe(F.col("product_items"))
    )
    return totals.withColumn("consistent", consistent)
