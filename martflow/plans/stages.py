"""The daily batch as stage jobs: bronze, silver, gold and the whole run.

Each stage evaluates its whole rule set (one aggregate per table) before it
writes anything; a failing stage writes nothing and earlier stages keep what
they wrote. Every write replaces its target, and later stages read the
tables earlier stages wrote, so lineage is cut at each layer and a rerun
from the start ends with the tables of one uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import conform, marts, quarantine
from martflow.operators.conform_marts import conform_mart, mart_rejections
from martflow.operators.enrich import orders_enriched
from martflow.operators.quality import (
    QualityGateError,
    evaluate_foreign_key,
    evaluate_rules,
    union_reports,
    with_passed,
)
from martflow.plans import deliveries
from martflow.plans.rules import BRONZE_RULES, GOLD_RULES, SILVER_FOREIGN_KEYS, SILVER_RULES
from martflow.schemas import MART_MONEY, RAW_SCHEMAS, SILVER
from martflow.sources import lake as lake_io
from martflow.sources import serving
from martflow.sources.raw import read_raw, read_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = "dataset string, rule string, column string, violations bigint, passed boolean"
BRONZE_DATASETS = ("customers", "products", "orders", "events")
MART_NAMES = ("daily_sales", "customer_segments", "product_performance")


class Lake:
    """Folder layout of the lake under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/bronze/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/orders_enriched"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"


@dataclass
class StageResult:
    stage: str
    report: DataFrame
    passed: bool
    failed: list[str]
    row_counts: dict[str, int] = field(default_factory=dict)


def materialize_report(spark: SparkSession, report: DataFrame) -> tuple[DataFrame, list[str]]:
    """Collect a rule report (one row per rule) and name the failed rules."""
    rows = with_passed(report).select("dataset", "rule", "column", "violations", "passed").collect()
    failed = [f"{r['dataset']}.{r['rule']}({r['column'] or ''})" for r in rows if not r["passed"]]
    return spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA), failed


def _finish(stage, report, failed, strict) -> StageResult | None:
    if failed:
        log.warning("%s gate failed: %s", stage, ", ".join(failed))
        if strict:
            raise QualityGateError(stage, failed)
        return StageResult(stage, report, False, failed)
    return None


# --- bronze -------------------------------------------------------------------


def bronze_tables(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    tables = {name: read_raw(spark, raw_root, name) for name in BRONZE_DATASETS}
    tables["events"] = conform.parse_event_time(tables["events"])
    return tables


def bronze_report(tables: dict[str, DataFrame]) -> DataFrame:
    return union_reports(evaluate_rules(tables[ds], rules) for ds, rules in BRONZE_RULES.items())


def load_bronze(
    spark: SparkSession, raw_root: str, lake_root: str, strict: bool = False
) -> StageResult:
    """Raw -> bronze: 22 rules, then overwrite the four bronze tables."""
    lake = Lake(lake_root)
    tables = bronze_tables(spark, raw_root)
    report, failed = materialize_report(spark, bronze_report(tables))
    stopped = _finish("bronze", report, failed, strict)
    if stopped:
        return stopped
    counts = {}
    for name, df in tables.items():
        lake_io.write_overwrite(df, lake.bronze(name))
        counts[name] = lake_io.written_rows(spark, lake.bronze(name))
    log.info("bronze row counts: %s", counts)
    return StageResult("bronze", report, True, [], counts)


def read_bronze(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    lake = Lake(lake_root)
    out = {}
    for name in BRONZE_DATASETS:
        if name == "events":
            out[name] = spark.read.parquet(lake.bronze(name))
        else:
            out[name] = read_table(spark, lake.bronze(name), RAW_SCHEMAS[name])
    return out


# --- silver -------------------------------------------------------------------


def silver_report(bronze: dict[str, DataFrame], silver: DataFrame) -> DataFrame:
    fks = [
        evaluate_foreign_key(bronze[fk.dataset], bronze[fk.parent_dataset], fk).drop("missing_keys")
        for fk in SILVER_FOREIGN_KEYS
    ]
    return union_reports(fks + [evaluate_rules(silver, SILVER_RULES["silver_orders"])])


def build_silver(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    lake_root: str,
    strict: bool = False,
    mode: str = lake_io.DYNAMIC,
) -> StageResult:
    """Bronze -> silver: foreign keys and silver rules, then a partitioned write."""
    lake = Lake(lake_root)
    silver = orders_enriched(bronze["orders"], bronze["customers"], bronze["products"])
    report, failed = materialize_report(spark, silver_report(bronze, silver))
    stopped = _finish("silver", report, failed, strict)
    if stopped:
        return stopped
    lake_io.write_partitions(silver, lake.silver, ["order_date"], mode)
    counts = {"orders_enriched": lake_io.written_rows(spark, lake.silver)}
    log.info("silver row count: %s", counts)
    return StageResult("silver", report, True, [], counts)


def read_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    return lake_io.read_partitioned(spark, Lake(lake_root).silver, schema=SILVER)


# --- gold ---------------------------------------------------------------------


def gold_marts(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_sales": marts.daily_sales(silver),
        "customer_segments": marts.customer_segments(silver),
        "product_performance": marts.product_performance(silver),
    }


def gold_report(silver: DataFrame, built: dict[str, DataFrame]) -> DataFrame:
    parts = [evaluate_rules(silver, GOLD_RULES["silver_orders"])]
    parts += [evaluate_rules(built[name], GOLD_RULES[name]) for name in MART_NAMES]
    return union_reports(parts)


def write_gold(built: dict[str, DataFrame], lake_root: str) -> dict[str, int]:
    lake = Lake(lake_root)
    counts = {}
    for name, df in built.items():
        if name == "daily_sales":
            lake_io.write_partitions(df, lake.gold(name), ["order_date"])
        else:
            lake_io.write_overwrite(df, lake.gold(name))
        counts[name] = df.sparkSession.read.parquet(lake.gold(name)).count()
    return counts


def read_gold(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    lake = Lake(lake_root)
    out = {}
    for name in MART_NAMES:
        df = spark.read.parquet(lake.gold(name))
        if name == "daily_sales":
            df = df.select(
                "order_date", "region", "category", "orders_count", "active_customers",
                "items_sold", "gmv", "avg_order_value",
            )
        out[name] = df
    return out


def publish_marts(
    spark: SparkSession, gold: dict[str, DataFrame], database: str = serving.DEFAULT_DATABASE
) -> None:
    """Conform and publish written gold marts, replacing all rows of the serving tables.

    If a serving table can't hold a mart row, nothing is published and a
    ``QualityGateError`` names the reasons; the tables keep their rows.
    """
    rejections = union_reports(mart_rejections(gold[n], n) for n in MART_NAMES)
    summary = rejections.groupBy("table_name", "reason").count().orderBy("table_name", "reason").collect()
    if summary:
        raise QualityGateError("publish", [f"{r['table_name']}:{r['reason']}={r['count']}" for r in summary])
    for name in MART_NAMES:
        serving.publish_full_refresh(conform_mart(gold[name], name), name, database)


def build_gold(
    spark: SparkSession,
    silver: DataFrame,
    lake_root: str,
    database: str = serving.DEFAULT_DATABASE,
    strict: bool = False,
    publish: bool = True,
) -> StageResult:
    """Silver -> gold: 14 rules, write the marts, publish them to serving tables."""
    built = {n: df.persist(StorageLevel.MEMORY_AND_DISK) for n, df in gold_marts(silver).items()}
    try:
        report, failed = materialize_report(spark, gold_report(silver, built))
        stopped = _finish("gold", report, failed, strict)
        if stopped:
            return stopped
        counts = write_gold(built, lake_root)
    finally:
        for df in built.values():
            df.unpersist()
    log.info("gold row counts: %s", counts)
    if publish:
        try:
            publish_marts(spark, read_gold(spark, lake_root), database)
        except QualityGateError as refused:
            if strict:
                raise
            # The stage and its rules passed; only publishing was refused.
            log.error("marts not published: %s", refused)
    return StageResult("gold", report, True, [], counts)


# --- the whole batch ----------------------------------------------------------


def raw_to_marts(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    database: str = serving.DEFAULT_DATABASE,
    serving_location: str | None = None,
) -> DataFrame:
    """create_marts -> bronze -> silver -> gold, stopping at the first failing stage.

    Returns one row per stage: stage, ran, passed, failed_rules.
    """
    serving.create_mart_tables(spark, database, serving_location)
    rows = [("create_marts", True, True, 0)]
    stages: list[tuple[str, Callable[[], StageResult]]] = [
        ("bronze", lambda: load_bronze(spark, raw_root, lake_root)),
        ("silver", lambda: build_silver(spark, read_bronze(spark, lake_root), lake_root)),
        ("gold", lambda: build_gold(spark, read_silver(spark, lake_root), lake_root, database)),
    ]
    ok = True
    for name, run in stages:
        if not ok:
            rows.append((name, False, False, None))
            continue
        result = run()
        ok = result.passed
        rows.append((name, True, result.passed, len(result.failed)))
    return spark.createDataFrame(rows, "stage string, ran boolean, passed boolean, failed_rules bigint")


# --- quarantine instead of failing ----------------------------------------------


class StopRequested(RuntimeError):
    """Raised by a write hook to stop a run between or during writes."""


QUARANTINE_TABLES = (
    "bronze_customers",
    "bronze_products",
    "bronze_orders",
    "bronze_events",
    "quarantine",
    "orders_enriched",
    "daily_sales",
    "customer_segments",
    "product_performance",
)


def tagged_raw(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """Raw rows tagged with their first failing rule (NULL reason = accepted)."""
    customers = quarantine.tag_customers(read_raw(spark, raw_root, "customers"))
    products = quarantine.tag_products(read_raw(spark, raw_root, "products"))
    orders = quarantine.tag_orders(
        read_raw(spark, raw_root, "orders"),
        quarantine.accepted(customers),
        quarantine.accepted(products),
    )
    events = quarantine.tag_events(read_raw(spark, raw_root, "events"))
    return {"customers": customers, "products": products, "orders": orders, "events": events}


def quarantine_rows(tagged: dict[str, DataFrame]) -> DataFrame:
    return union_reports(quarantine.rejected(df, name) for name, df in tagged.items())


def _table_paths(lake: Lake) -> dict[str, str]:
    paths = {f"bronze_{n}": lake.bronze(n) for n in BRONZE_DATASETS}
    paths["quarantine"] = lake.quarantine
    paths["orders_enriched"] = lake.silver
    paths.update({n: lake.gold(n) for n in MART_NAMES})
    return paths


def quarantine_then_marts(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    on_write: Callable[[str, DataFrame, str], None] | None = None,
) -> DataFrame:
    """Quarantine breaking rows, then build every layer from the accepted rows.

    ``on_write(table, df, path)`` is called before each write; a recovery
    drill uses it to stop the run. Returns the row count of every table.
    """
    lake = Lake(lake_root)
    paths = _table_paths(lake)

    def write(table: str, df: DataFrame, partitioned: bool = False) -> None:
        if on_write is not None:
            on_write(table, df, paths[table])
        if partitioned:
            lake_io.write_partitions(df, paths[table], ["order_date"], lake_io.STATIC)
        else:
            lake_io.write_overwrite(df, paths[table])

    tagged = tagged_raw(spark, raw_root)
    # Only orders are tagged by joins; tagging the others again is cheaper than keeping them.
    tagged["orders"].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write("quarantine", quarantine_rows(tagged))
        for name in BRONZE_DATASETS:
            accepted = quarantine.accepted(tagged[name])
            if name == "events":
                accepted = conform.parse_event_time(accepted)
            write(f"bronze_{name}", accepted)
    finally:
        tagged["orders"].unpersist()
    bronze = read_bronze(spark, lake_root)
    write(
        "orders_enriched",
        orders_enriched(bronze["orders"], bronze["customers"], bronze["products"]),
        partitioned=True,
    )
    silver = read_silver(spark, lake_root)
    for name, df in gold_marts(silver).items():
        write(name, df)
    return table_counts(spark, paths)


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of each written table, read back in one job."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, path in paths.items()
    ]
    return union_reports(parts)


def rerun_after_stop(
    spark: SparkSession, raw_root: str, lake_root: str, stop_before: str = "orders_enriched"
) -> DataFrame:
    """Recovery drill: stop a run while it writes ``stop_before``, then rerun it.

    The stopped attempt leaves a half-written copy of that table behind; the
    rerun from the start must replace it and every other table.
    """

    def stop(table: str, df: DataFrame, path: str) -> None:
        if table == stop_before:
            lake_io.write_overwrite(df.limit(1), path)
            raise StopRequested(f"stopped while writing {table}")

    try:
        quarantine_then_marts(spark, raw_root, lake_root, on_write=stop)
    except StopRequested as stopped:
        log.info("%s; running again", stopped)
    return quarantine_then_marts(spark, raw_root, lake_root)


def mart_money_totals(gold: dict[str, DataFrame]) -> DataFrame:
    return union_reports(
        gold[n].agg(
            F.lit(n).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(MART_MONEY[n]).cast("decimal(38,2)").alias("money_total"),
        )
        for n in MART_NAMES
    )


# --- later deliveries -----------------------------------------------------------


def upsert_orders(
    spark: SparkSession, raw_root: str, lake_root: str
) -> DataFrame:
    """Merge the order delivery into bronze orders and write the merged table."""
    from martflow.operators.merge import upsert_by_key

    merged = upsert_by_key(read_raw(spark, raw_root, "orders"), read_raw(spark, raw_root, "order_updates"))
    path = Lake(lake_root).bronze("orders_merged")
    lake_io.write_overwrite(merged, path)
    return read_table(spark, path, RAW_SCHEMAS["orders"])


def incremental_silver_refresh(
    spark: SparkSession, raw_root: str, lake_root: str
) -> DataFrame:
    """Write bronze orders and silver from the raw orders, then apply the order delivery to both."""
    orders, customers, products = (read_raw(spark, raw_root, name) for name in ("orders", "customers", "products"))
    deliveries.store_orders(orders, customers, products, lake_root)
    return apply_delivery(spark, raw_root, lake_root)


def apply_delivery(spark: SparkSession, raw_root: str, lake_root: str) -> DataFrame:
    """Merge the raw order delivery into stored bronze orders and refresh the silver days it touches."""
    tables = (read_raw(spark, raw_root, name) for name in ("order_updates", "customers", "products"))
    deliveries.apply_delivery(*tables, lake_root, with_marts=False)
    return read_silver(spark, lake_root)
