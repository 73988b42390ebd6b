"""The orders in which many customers look at products.

Paths grow by one product at a time. A customer can follow a path only if they
follow it without its first and without its last product, so the paths a
customer follows so far give all longer ones to look for. Whether they follow
one is decided by the first view of its last product after the rest of the
path. Views are compared within a customer and product only; no customer's
history is put in one row or ordered in one task.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.events import timed_events

PATHS = "path array<bigint>, length int, customers bigint"


def next_views(wanted: DataFrame, views: DataFrame) -> DataFrame:
    """Set ``at`` of the wanted rows to the customer's next view of ``product_id``; without one they go."""
    both = wanted.withColumn("seen", F.lit(None).cast(views.schema["at"].dataType)).unionByName(
        views.withColumn("seen", F.col("at")), allowMissingColumns=True
    )
    # From the latest view back: at equal moments the wanted row comes first, so its own view isn't the next one.
    backwards = Window.partitionBy("customer_id", "product_id").orderBy(F.desc("at"), F.asc_nulls_first("seen"))
    later = F.last("seen", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("at", later).where("path is not null and seen is null and at is not null").drop("seen")


def frequent_view_paths(events: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Every path of two or more products that at least ``min_share`` of all viewing customers follow.

    A customer follows a path if they viewed its products in this order; other
    views may lie between. Returns ``path``, ``length`` and ``customers``.
    """
    views = timed_events(events.where("event_type = 'view' and product_id is not null")).select(
        "customer_id", "product_id", F.struct("event_time", "event_id").alias("at")
    )
    firsts = views.groupBy("customer_id", "product_id").agg(F.min("at").alias("at")).checkpoint()
    threshold = math.ceil(Decimal(str(min_share)) * firsts.select("customer_id").distinct().count())

    def frequent(followed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The paths that enough customers follow, and who follows them."""
        counts = followed.groupBy("path").agg(F.count(F.lit(1)).alias("customers"))
        counts = counts.where(F.col("customers") >= threshold).checkpoint()
        return counts, followed.join(counts.select("path"), "path").checkpoint()

    single, followed = frequent(firsts.select("customer_id", F.array("product_id").alias("path"), "at"))
    views = views.join(single.select(F.col("path")[0].alias("product_id")), "product_id").checkpoint()
    found = []
    while not followed.isEmpty():
        heads = followed.withColumn("shared", F.expr("slice(path, 2, size(path) - 1)"))
        tails = followed.select(
            "customer_id", F.expr("slice(path, 1, size(path) - 1)").alias("shared"), F.element_at("path", -1).alias("product_id")
        )
        wanted = heads.join(tails, ["customer_id", "shared"]).select(
            "customer_id", "product_id", F.array_append("path", F.col("product_id")).alias("path"), "at"
        )
        counts, followed = frequent(next_views(wanted, views).select("customer_id", "path", "at").checkpoint())
        found.append(counts.select("path", F.size("path").alias("length"), "customers"))
    return reduce(DataFrame.unionByName, found, events.sparkSession.createDataFrame([], PATHS))
