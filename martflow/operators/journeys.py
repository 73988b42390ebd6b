"""What customers looked at before they bought, what they left in the cart, and how many came at once.

Each view and cart addition belongs to the customer's next purchase of that
product. One account can buy one product all year, so events are ordered only
within chunks of time; what a chunk leaves open is summed up in one row and
handed to the next chunk with a purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators import conform
from martflow.operators.events import MICROS, micros, timed_events

KINDS = ("view", "add_to_cart", "purchase")


def purchase_journeys(events: DataFrame, chunk_hours: int = 24) -> DataFrame:
    """One row per customer, product and moment of purchase, with what led there.

    A journey has all views and carts of the product at or before the purchase
    and after the previous one, however long ago. ``chunk_hours`` only sets how
    many events are ordered at once.
    """
    pair = ["customer_id", "product_id"]
    known = timed_events(events.where(F.col("product_id").isNotNull() & F.col("event_type").isin(*KINDS)))
    kind = lambda name: F.col("event_type") == name
    moments = known.groupBy(*pair, "event_time").agg(
        F.count_if(kind("view")).alias("views"),
        F.count_if(kind("add_to_cart")).alias("carts"),
        F.count_if(kind("purchase")).alias("purchases"),
    )
    chunk = F.floor((F.unix_date(F.to_date("event_time")) * 24 + F.hour("event_time")) / chunk_hours)
    onwards = Window.partitionBy(*pair, "chunk").orderBy("event_time").rowsBetween(0, Window.unboundedFollowing)
    bought = F.when(F.col("purchases") > 0, F.col("event_time"))
    parts = (
        moments.withColumn("chunk", chunk)
        .withColumn("purchased_at", F.min(bought).over(onwards))
        .withColumn("touch", F.when(F.col("views") + F.col("carts") > 0, F.col("event_time")))
        .groupBy(*pair, "chunk", "purchased_at")
        .agg(*(F.sum(c).alias(c) for c in ("purchases", "views", "carts")), F.min("touch").alias("first_touch"))
    )
    # A chunk's open part follows all its purchases, so it goes to a later chunk's first one.
    sums = ["purchases", "views", "carts", "first_touch"]
    chunks = parts.groupBy(*pair, "chunk").agg(
        F.min("purchased_at").alias("first_purchase"),
        F.max(F.when(F.col("purchased_at").isNull(), F.struct(*sums))).alias("open"),
    )
    later = Window.partitionBy(*pair).orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    carried = (
        chunks.withColumn("purchased_at", F.min("first_purchase").over(later))
        .where("open is not null and purchased_at is not null")
        .select(*pair, "purchased_at", "open.*")
    )
    minutes = (micros("purchased_at") - micros("first_touch")) / 60e6
    return (
        parts.where("purchased_at is not null").select(*pair, "purchased_at", *sums).unionByName(carried)
        .groupBy(*pair, "purchased_at")
        .agg(*(F.sum(c).alias(c) for c in sums[:3]), F.min("first_touch").alias("first_touch"))
        .withColumn("minutes_to_purchase", minutes)
    )


def abandoned_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Products that customers put in the cart and haven't bought since, with the lowest list price.

    Events are compared within a day; of each day only one row per customer and
    product is left, however often the pair occurs.
    """
    pair = ["customer_id", "product_id"]
    known = timed_events(events.where(F.col("product_id").isNotNull() & F.col("event_type").isin(*KINDS)))
    time_of = lambda name: F.when(F.col("event_type") == name, F.col("event_time"))
    after = lambda moment: F.col(moment).isNull() | (F.col("event_time") > F.col(moment))
    daily = Window.partitionBy(*pair, "day")
    open_cart = F.when(after("bought"), time_of("add_to_cart"))
    days = (
        known.withColumn("day", F.to_date("event_time"))
        .withColumn("bought", F.max(time_of("purchase")).over(daily))
        .withColumn("carted", F.max(open_cart).over(daily))
        .groupBy(*pair, "day", "bought")
        .agg(
            F.count(open_cart).alias("carts"), F.min(open_cart).alias("first_cart"), F.max(open_cart).alias("last_cart"),
            F.count(F.when(after("carted"), time_of("view"))).alias("later_views"),
        )
    )
    whole = Window.partitionBy(*pair)
    last_day = lambda holds: F.max(F.when(holds, F.col("day"))).over(whole)
    prices = conform.clean_products(products).where("base_price > 0").groupBy("product_id")
    return (
        days.withColumn("settled", last_day(F.col("bought").isNotNull()))
        .where("settled is null or day >= settled")
        .withColumn("cart_day", last_day(F.col("carts") > 0))
        .where("cart_day is not null")
        .groupBy(*pair)
        .agg(
            F.sum("carts").alias("carts"), F.min("first_cart").alias("first_cart"), F.max("last_cart").alias("last_cart"),
            F.sum(F.when(F.col("day") >= F.col("cart_day"), F.col("later_views")).otherwise(0)).alias("views_since"),
        )
        .join(prices.agg(F.min("base_price").alias("list_price")), "product_id", "left")
        .select(*pair, "carts", "first_cart", "last_cart", "views_since", "list_price")
    )


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """For every hour, how many sessions were open, and when most were open at once.

    Each start adds one open session and each end takes one away, from the next
    microsecond on. The changes of equal moments are summed up first, so an hour
    has few rows, and the hours before it come in as one number.
    """
    length = 3600 * MICROS
    hour_of = lambda moment: F.floor(F.col(moment) / length)
    spans = sessions.select(micros("session_start").alias("start"), micros("session_end").alias("end"))
    hours = (
        spans.groupBy(hour_of("start").alias("first"), hour_of("end").alias("last")).count()
        .select("first", "count", F.explode(F.sequence("first", "last")).alias("hour"))
        .groupBy("hour")
        .agg(
            F.sum(F.when(F.col("hour") == F.col("first"), F.col("count")).otherwise(0)).alias("opened"),
            F.sum("count").alias("touched"),
        )
    )
    changes = (
        spans.select(F.col("start").alias("at"), F.lit(1).alias("change"))
        .unionByName(spans.select((F.col("end") + 1).alias("at"), F.lit(-1).alias("change")))
        .unionByName(hours.select((F.col("hour") * length).alias("at"), F.lit(0).alias("change")))
        .groupBy("at").agg(F.sum("change").alias("change"))
        .withColumn("hour", hour_of("at"))
    )
    # One row per hour of the calendar.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("hour").agg(F.sum("change").alias("net")).select(
        "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("open_before")
    )
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (
        changes.withColumn("open", F.sum("change").over(so_far))
        .groupBy("hour").agg(F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("most"))
        .select("hour", F.col("most.open").alias("open"), (-F.col("most.before")).alias("at"))
    )
    wall_clock = lambda moment: F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast({moment} as decimal(24,6)) / 1000000)")
    return hours.join(peaks, "hour").join(carried, "hour").select(
        wall_clock(f"(hour * {length})").alias("hour"), "opened", "touched",
        (F.col("open") + F.col("open_before")).alias("peak"), wall_clock("at").alias("peak_at"),
    )
