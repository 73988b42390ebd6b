"""Profiles of raw tables: columns, duplicate keys, status spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.operators.quality import union_reports


def _as_text(c, dtype) -> F.Column:
    return F.col(c).cast("string") if not isinstance(dtype, T.StringType) else F.col(c)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, distinct values, min and max of every column.

    Each column is read alone and counted by value first, so rows are neither
    sorted nor multiplied, and the final aggregate sees every value once. Min and
    max are taken in the column's own type (text by code point) and only then
    written as text.
    """
    return union_reports(_value_profile(df, table_name, field) for field in df.schema.fields)


def _value_profile(df: DataFrame, table_name: str, field: T.StructField) -> DataFrame:
    values = df.groupBy(F.col(field.name).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    count = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")
    return values.agg(
        count(F.col("_rows")).alias("rows"),
        count(F.when(F.col("_value").isNull(), F.col("_rows"))).alias("nulls"),
        F.count("_value").alias("distinct_values"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        "rows",
        "nulls",
        "distinct_values",
        _as_text("_low", field.dataType).alias("min_value"),
        _as_text("_high", field.dataType).alias("max_value"),
    )


def duplicate_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Keys (first column) on two or more rows: copies and distinct versions.

    Whole rows are counted first, so exact copies collapse map-side before
    the shuffle by key; NULLs compare equal in the grouping.
    """
    key = df.columns[0]
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("key_value").cast("bigint").alias("key_value"),
            F.col("copies").cast("bigint").alias("copies"),
            F.col("versions").cast("bigint").alias("versions"),
        )
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row; NULLs compare equal."""
    return df.distinct()


def status_value_profile(orders: DataFrame, kept=("paid",)) -> DataFrame:
    """Every stored status spelling with its rows, normal form and paid flag."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
        "status",
        "rows",
        F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("normalized"),
        F.coalesce(F.col("status").isin(list(kept)), F.lit(False)).alias("kept_as_paid"),
    )
