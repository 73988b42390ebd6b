"""Click-event analytics: funnels, sessions and the product view graph.

Sessions are cut where a customer is idle for more than a gap. Ordering a
customer's whole history in one task would put a very active account in a
single task, so events are summed up per customer and chunk of time, and only
those rows are ordered. A chunk is no longer than the gap, so no session
begins inside one and the result equals a per-customer ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.parsing import parse_timestamp_text

MICROS = 1_000_000


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp.

    Built from the calendar fields, so no session time zone (or daylight
    saving jump) enters the arithmetic.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    whole = (F.unix_date(F.to_date(c)).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60) * MICROS
    return (whole + (F.date_part(F.lit("SECOND"), c) * MICROS).cast("bigint")).cast("bigint")


def timed_events(events: DataFrame) -> DataFrame:
    """Distinct events with a customer and a valid time, event_time typed."""
    return (
        events.withColumn("event_time", parse_timestamp_text("event_time"))
        .where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
        .distinct()
    )


def event_funnel_daily(events: DataFrame) -> DataFrame:
    # Events delivered twice can't change a distinct count.
    ev = (
        events.where(F.col("customer_id").isNotNull())
        .withColumn("event_date", F.to_date(parse_timestamp_text("event_time")))
        .where(F.col("event_date").isNotNull())
    )

    def who(kind):
        return F.count_distinct(F.when(F.col("event_type") == kind, F.col("customer_id")))

    return (
        ev.groupBy("event_date")
        .agg(who("view").alias("viewers"), who("add_to_cart").alias("carters"), who("purchase").alias("buyers"))
        .withColumn("view_to_cart", F.try_divide(F.col("carters").cast("double"), F.col("viewers").cast("double")))
        .withColumn("cart_to_purchase", F.try_divide(F.col("buyers").cast("double"), F.col("carters").cast("double")))
        .withColumn("view_to_cart", F.when(F.col("viewers") > 0, F.col("view_to_cart")))
        .withColumn("cart_to_purchase", F.when(F.col("carters") > 0, F.col("cart_to_purchase")))
    )


def product_funnel(events: DataFrame) -> DataFrame:
    ev = events.where(
        F.col("product_id").isNotNull() & F.col("event_type").isin("view", "add_to_cart", "purchase")
    )

    def ids(kind):
        return F.count_distinct(F.when(F.col("event_type") == kind, F.col("event_id")))

    return (
        ev.groupBy("product_id")
        .agg(ids("view").alias("views"), ids("add_to_cart").alias("carts"), ids("purchase").alias("purchases"))
        .withColumn("cart_rate", F.when(F.col("views") > 0, (F.col("carts") / F.col("views")).cast("double")))
        .withColumn("purchase_rate", F.when(F.col("carts") > 0, (F.col("purchases") / F.col("carts")).cast("double")))
    )


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    chunk: Column,
) -> DataFrame:
    """Add ``_prev``: the struct of ``carry`` columns of the previous row of the key.

    Rows are ordered by ``order`` within (key, chunk); the first row of a
    chunk takes the last row of the nearest earlier chunk of the same key.
    ``chunk`` must not decrease along ``order``.
    """
    rows = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    ordering = F.struct(*[F.col(c) for c in order])
    carried = F.struct(*[F.col(c) for c in carry])
    rows = rows.withColumn("_local_prev", F.lag(carried).over(in_chunk))
    chunks = rows.groupBy(key, "_chunk").agg(F.max_by(carried, ordering).alias("_chunk_last"))
    chunks = chunks.withColumn(
        "_chunk_prev", F.lag("_chunk_last").over(Window.partitionBy(key).orderBy("_chunk"))
    ).drop("_chunk_last")
    return (
        rows.join(chunks, [key, "_chunk"])
        .withColumn("_prev", F.coalesce("_local_prev", "_chunk_prev"))
        .drop("_local_prev", "_chunk_prev")
    )


def chunk_length(gap_minutes: float, chunk_minutes: float) -> int:
    """Microseconds of a chunk: never over the gap, so its events all share one session."""
    return max(1, int(min(gap_minutes, chunk_minutes) * 60 * MICROS))


def numbered_sessions(chunks: DataFrame, gap_minutes: float) -> DataFrame:
    """Add ``_session``, the start of its session, to rows (customer_id, _first, _last) per chunk.

    A customer has at most one such row per chunk of the calendar, however
    many events it stands for.
    """
    gap = int(gap_minutes * 60 * MICROS)
    in_order = Window.partitionBy("customer_id").orderBy("_first")
    last = F.lag("_last").over(in_order)
    begins = F.when(last.isNull() | (F.col("_first") - last > gap), F.col("_first"))
    return chunks.withColumn("_begins", begins).withColumn(
        "_session",
        F.last("_begins", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
    ).drop("_begins")


def chunked_events(events: DataFrame, gap_minutes: float, chunk_minutes: float) -> DataFrame:
    """Timed events with their microseconds ``_t`` and their chunk's number ``_chunk``."""
    return (
        timed_events(events)
        .withColumn("_t", micros("event_time"))
        .withColumn("_chunk", F.floor(F.col("_t") / chunk_length(gap_minutes, chunk_minutes)))
    )


def sessionize_events(events: DataFrame, gap_minutes: float = 30, chunk_minutes: float = 30) -> DataFrame:
    """One row per session: start, end, events, views and whether it bought.

    Events are first summed up per customer and chunk of time, before they
    cross the shuffle; sessions are then put together from those few rows.
    """
    chunks = (
        chunked_events(events, gap_minutes, chunk_minutes)
        .groupBy("customer_id", "_chunk")
        .agg(
            F.min("_t").alias("_first"),
            F.max("_t").alias("_last"),
            F.min("event_time").alias("_start"),
            F.max("event_time").alias("_end"),
            F.count(F.lit(1)).alias("_events"),
            F.count_if(F.col("event_type") == "view").alias("_views"),
            F.bool_or(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("_purchased"),
        )
    )
    return (
        numbered_sessions(chunks, gap_minutes)
        .groupBy("customer_id", "_session")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.sum("_events").alias("events"),
            F.sum("_views").alias("views"),
            F.bool_or("_purchased").alias("purchased"),
        )
        .drop("_session")
    )


def session_summary_daily(sessions: DataFrame) -> DataFrame:
    minutes = (micros("session_end") - micros("session_start")) / (60 * MICROS)
    return sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("events").cast("double")).alias("avg_events"),
        F.avg(F.col("purchased").cast("double")).alias("purchase_share"),
        F.avg(minutes.cast("double")).alias("avg_minutes"),
    )


def view_transitions(events: DataFrame, gap_minutes: float = 30, chunk_minutes: float = 30):
    """Weighted edges (src, dst, weight) between consecutive different views of a session, and all viewed products."""
    base = chunked_events(events, gap_minutes, chunk_minutes)
    chunks = base.groupBy("customer_id", "_chunk").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    sessions = numbered_sessions(chunks, gap_minutes).select("customer_id", "_chunk", "_session")
    viewed = base.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    views = (
        viewed.join(sessions, ["customer_id", "_chunk"])
        .select("customer_id", "event_id", "_t", "_session", "product_id", F.col("_chunk").alias("_part"))
    )
    views = with_previous(
        views, "customer_id", ["_t", "event_id"], ["_session", "product_id"], F.col("_part")
    )
    return (
        views.where(
            (F.col("_prev._session") == F.col("_session"))
            & (F.col("_prev.product_id") != F.col("product_id"))
        )
        .groupBy(F.col("_prev.product_id").alias("src"), F.col("product_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    ), viewed.select("product_id").distinct()
