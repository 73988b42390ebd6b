"""Checks of a stored file layout: row count, partitions and sort order.

Sortedness is checked where the data sits: inside each file by comparing a
row with the previous one (files are bounded in size), and across files by
comparing each file's last key with the next file's first key, which needs
only one small row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _sort_key(keys: Sequence[str]) -> F.Column:
    parts = []
    for k in keys:
        parts += [F.col(k).isNotNull().alias(f"{k}_set"), F.col(k).alias(k)]
    return F.struct(*parts)


def layout_report(
    spark: SparkSession, table: str, path: str, sort_keys: Sequence[str], partitioned: bool
) -> DataFrame:
    """table_name, rows, partitions, sorted for a folder written in sorted order."""
    df = spark.read.parquet(path).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    part_dir = F.regexp_extract("_file", r"^(.*)/[^/]+$", 1)
    df = df.withColumn("_dir", part_dir).withColumn("_key", _sort_key(sort_keys))
    in_file = Window.partitionBy("_file").orderBy("_row")
    inside = df.withColumn("_prev", F.lag("_key").over(in_file)).agg(
        F.lit(0).cast("bigint").alias("_rows"),
        F.count_if(F.col("_prev") > F.col("_key")).alias("_bad"),
        F.lit(0).cast("bigint").alias("_dirs"),
    )
    files = df.groupBy("_dir", "_file").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_key", "_row").alias("_first"),
        F.max_by("_key", "_row").alias("_last"),
    )
    by_name = Window.partitionBy("_dir").orderBy("_file")
    across = files.withColumn("_prev_last", F.lag("_last").over(by_name)).agg(
        F.sum("_n").cast("bigint").alias("_rows"),
        F.count_if(F.col("_prev_last") > F.col("_first")).alias("_bad"),
        F.count_distinct("_dir").cast("bigint").alias("_dirs"),
    )
    return (
        inside.unionByName(across)
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.sum("_bad").alias("_bad"),
            F.max("_dirs").alias("_dirs"),
        )
        .select(
            F.lit(table).alias("table_name"),
            "rows",
            (F.greatest(F.col("_dirs"), F.lit(1)) if partitioned else F.lit(1))
            .cast("bigint")
            .alias("partitions"),
            (F.col("_bad") == 0).alias("sorted"),
        )
    )
