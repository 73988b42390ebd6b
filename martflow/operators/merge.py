"""Merging a later order delivery into stored orders by order_id.

The delivery's row wins for every order_id it holds; stored rows of other
ids are kept. Both sides shuffle once on order_id, a well-spread key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.parsing import parse_date_text


def upsert_by_key(stored: DataFrame, delivery: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per key of either table, the delivery's version first.

    Exact re-delivered copies collapse to one row; values are kept as stored.
    """
    newer = delivery.distinct()
    kept = stored.join(newer.select(key), key, "left_anti").distinct()
    return newer.unionByName(kept).select(*stored.columns)


def affected_order_dates(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Typed order dates (NULL as one value) a delivery touches.

    These are the dates of every delivered row and of every stored row that
    shares an order_id with it: a correction can move an order between dates.
    """
    delivered = delivery.select("order_id", "order_date")
    touched_stored = stored.select("order_id", "order_date").join(
        delivered.select("order_id").distinct(), "order_id", "left_semi"
    )
    return (
        delivered.unionByName(touched_stored)
        .select(parse_date_text("order_date").alias("order_date"))
        .distinct()
    )


def rows_on_dates(df: DataFrame, dates: DataFrame, column: str = "order_date") -> DataFrame:
    """Rows whose date is among ``dates`` (NULL matching NULL).

    The date list is bounded by the calendar, so it is broadcast.
    """
    return df.join(F.broadcast(dates), df[column].eqNullSafe(dates[column]), "left_semi")


def rows_off_dates(df: DataFrame, dates: DataFrame, column: str = "order_date") -> DataFrame:
    return df.join(F.broadcast(dates), df[column].eqNullSafe(dates[column]), "left_anti")
