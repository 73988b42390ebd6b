"""Writers and readers of the lake layers (bronze, silver, gold).

Every write replaces its target, so a rerun is idempotent. Partitioned
writes replace only the partitions present in the new rows by default
(dynamic mode) and the whole folder in static mode. Rows are rebalanced on
the partition columns before writing: AQE then writes few files per
partition and splits a partition that holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DYNAMIC = "dynamic"
STATIC = "static"


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str = DYNAMIC, dealt: bool = False
) -> None:
    """Replace the partitions present in ``df`` (dynamic) or the whole folder (static).

    Rows that the caller has ``dealt`` out already are written from the tasks they are in.
    """
    if mode not in (DYNAMIC, STATIC):
        raise ValueError(f"mode must be {DYNAMIC} or {STATIC}")
    (
        (df if dealt else df.hint("rebalance", *partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, where: F.Column | None = None, schema: str | None = None
) -> DataFrame:
    """Read a partitioned folder; partition columns come last.

    Without a ``schema`` partition columns are typed from the folder names,
    which takes at least one partition whose value is not NULL.

    A filter on a partition column given here is applied before any file is
    opened: only the matching partition folders are listed and read.
    """
    reader = spark.read.option("basePath", path)
    df = (reader.schema(schema) if schema else reader).parquet(path)
    return df if where is None else df.where(where)


def written_rows(spark: SparkSession, path: str) -> int:
    """Row count of a written table; the scan reads no column data."""
    return spark.read.parquet(path).count()


def write_clustered(
    df: DataFrame,
    path: str,
    sort_keys: Sequence[str],
    partition_expr: F.Column | None = None,
    partition_name: str | None = None,
) -> None:
    """Write rows range-partitioned and sorted on the sort keys.

    Range partitioning puts consecutive key ranges in consecutive files and
    sorting within each task orders the rows inside them, so reading the
    files in name order yields the keys in order. With a partition
    expression, each of its values gets its own folder.
    """
    out = df
    keys = [F.asc_nulls_first(k) for k in sort_keys]
    if partition_expr is not None:
        out = out.withColumn(partition_name, partition_expr)
        keys = [F.asc_nulls_first(partition_name)] + keys
    out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite")
    if partition_expr is not None:
        writer = writer.partitionBy(partition_name)
    writer.parquet(path)


def partition_folder(path: str, column: str, value) -> str:
    """Folder of one partition value, as Spark names it (NULL has its own name)."""
    text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    return f"{path.rstrip('/')}/{column}={text}"


def empty_partitions(df_schema_source: DataFrame, path: str, column: str, values) -> None:
    """Overwrite the given partitions of a folder with no rows.

    A dynamic overwrite replaces only partitions that receive rows, so a
    partition that must end up empty is overwritten explicitly.
    """
    empty = df_schema_source.drop(column).limit(0)
    for value in values:
        empty.write.mode("overwrite").parquet(partition_folder(path, column, value))
