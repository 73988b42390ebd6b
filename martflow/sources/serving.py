"""Serving tables in the Spark catalog: typed marts replaced on each publish.

Tables are created once and never replaced; a publish overwrites all rows of
a table, never only some partitions (the table is created with a static
overwrite mode so a session-wide dynamic setting cannot leave stale rows).
Daily sales files are clustered by month of order_date and sorted on the
serving key, so month filters skip files by their Parquet statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.schemas import SERVING_LAYOUTS, SERVING_SORT_KEYS

DEFAULT_DATABASE = "analytics"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_mart_tables(
    spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None
) -> None:
    """Create the database and three serving tables if absent; rows are kept."""
    db_loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{db_loc}")
    for table, columns in SERVING_LAYOUTS.items():
        cols = ", ".join(f"{_ident(c)} {t}" for c, t in columns)
        tbl_loc = f" LOCATION '{location}/{table}'" if location else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_ident(database)}.{_ident(table)} ({cols}) "
            f"USING parquet OPTIONS ('partitionOverwriteMode' 'static'){tbl_loc}"
        )


def describe_mart_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """One row per column of the serving tables as the catalog describes them."""
    rows = []
    for table in SERVING_LAYOUTS:
        for pos, col in enumerate(spark.catalog.listColumns(table, database), start=1):
            rows.append((table, pos, col.name, col.dataType))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


def serving_layout(df: DataFrame, table: str) -> DataFrame:
    """Order a conformed mart's rows the way the serving table stores them."""
    keys = [F.asc_nulls_first(k) for k in SERVING_SORT_KEYS[table]]
    if table == "daily_sales":
        month = F.trunc("order_date", "month")
        return df.repartitionByRange(month, *keys).sortWithinPartitions(*keys)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def publish_full_refresh(
    df: DataFrame, table: str, database: str = DEFAULT_DATABASE
) -> None:
    """Replace all rows of a serving table with a conformed mart.

    ``insertInto`` matches columns by position, so the mart must already be
    in the serving layout (see ``conform_mart``).
    """
    serving_layout(df, table).write.insertInto(f"{_ident(database)}.{_ident(table)}", overwrite=True)
