"""Publishing conformed marts into tables of an external database over JDBC.

Executors write their partitions in parallel; nothing passes through the
driver. ``truncate`` empties the target table instead of dropping it, so its
definition is kept (where the database's dialect supports truncation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    num_partitions: int | None = None,
) -> None:
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .mode("overwrite")
    )
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if driver is not None:
        writer = writer.option("driver", driver)
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


def read_back_jdbc(spark, url: str, table: str, user=None, password=None, driver=None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    return reader.load()
