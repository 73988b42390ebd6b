"""Distributed ranking helpers: global positions, equal buckets, top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 0-based position of every row in a total order, without one task.

    Rows are range-partitioned on the order, numbered inside each range, and
    each range is offset by the sizes of the ranges before it (one small row
    per range). The numbered rows are checkpointed so both uses see the same
    ranges. Also adds ``<name>_total``, the row count.
    """
    local = (
        df.repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
        )
        .checkpoint()
    )
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(f"{name}_total"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset")
    )


def equal_bucket(position: str, total: str, buckets: int) -> Column:
    """Bucket 1..buckets of a 0-based position; earlier buckets one larger when uneven."""
    q = F.floor(F.col(total) / buckets)
    r = F.col(total) % buckets
    big = r * (q + 1)
    return F.when(
        F.col(position) < big, F.floor(F.col(position) / (q + 1)) + 1
    ).otherwise(r + F.floor((F.col(position) - big) / q) + 1).cast("int")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Rows ranked 1..k within each group by a total order, as column ``rank``.

    Spark plans ``row_number() <= k`` with a per-task group limit before the
    shuffle, so each task sends at most k rows per group: a group holding a
    large share of the rows does not land whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
