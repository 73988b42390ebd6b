"""Fitting marts to their serving tables' columns and types.

Serving money is decimal(18,2), counts are unsigned and no column may be
NULL. Rows that cannot be stored are listed with the first reason; the rest
are cast by column name into the serving column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.schemas import MART_KEYS, SERVING_LAYOUTS

MONEY_LIMIT = 10**16  # decimal(18,2) holds at most 16 integer digits


def _numeric_columns(table: str) -> tuple[list[str], list[str]]:
    counts = [c for c, t in SERVING_LAYOUTS[table] if t == "bigint" and c not in MART_KEYS[table]]
    money = [c for c, t in SERVING_LAYOUTS[table] if t.startswith("decimal")]
    return counts, money


def rejection_reason(table: str) -> F.Column:
    columns = [c for c, _ in SERVING_LAYOUTS[table]]
    counts, money = _numeric_columns(table)
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    negative = F.lit(False)
    for c in counts + money:
        negative = negative | (F.col(c) < 0)
    overflow = F.lit(False)
    for c in money:
        overflow = overflow | (F.abs(F.col(c)) >= F.lit(MONEY_LIMIT))
    return (
        F.when(any_null, "null_value")
        .when(negative, "negative")
        .when(overflow, "overflow")
    )


def key_text(table: str) -> F.Column:
    return F.concat_ws(
        "|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in MART_KEYS[table]]
    )


def mart_rejections(mart: DataFrame, table: str) -> DataFrame:
    """Rows the serving table cannot hold: table_name, key_text, reason."""
    return (
        mart.withColumn("reason", rejection_reason(table))
        .where(F.col("reason").isNotNull())
        .select(F.lit(table).alias("table_name"), key_text(table).alias("key_text"), "reason")
    )


def conform_mart(mart: DataFrame, table: str) -> DataFrame:
    """Storable rows cast by name into the serving column order and types."""
    return mart.where(rejection_reason(table).isNull()).select(
        *[F.col(c).try_cast(t).alias(c) for c, t in SERVING_LAYOUTS[table]]
    )
