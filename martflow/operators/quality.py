"""Declarative data-quality rules evaluated in one aggregate per table.

A rule is data: (dataset, rule, column). All rules of a table become one
``agg`` over a single scan, and the counts are turned into one report row per
rule. Foreign keys count child rows per key around a left anti-join with the
distinct parent keys; Catalyst may run the anti-join before the count, and a
key held by a large share of the rows is then split across tasks by AQE's
skew-join handling. Only reports, one small row per rule, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_EMPTY = "not_empty"
NOT_NULL = "not_null"
POSITIVE = "positive"
FOREIGN_KEY = "foreign_key"


@dataclass(frozen=True)
class Rule:
    dataset: str
    rule: str
    column: str | None = None

    def describe(self) -> str:
        return f"{self.dataset}.{self.rule}({self.column or ''})"


@dataclass(frozen=True)
class ForeignKey:
    dataset: str
    child_key: str
    parent_dataset: str
    parent_key: str


class QualityGateError(RuntimeError):
    """Raised when a stage's rules fail; carries the failed rules."""

    def __init__(self, stage: str, failed: Sequence[str]):
        super().__init__(f"{stage} quality gate failed: {', '.join(failed)}")
        self.stage = stage
        self.failed = list(failed)


def violation_count(rule: Rule) -> Column:
    """Aggregate expression counting the rows that break one rule."""
    if rule.rule == NOT_EMPTY:
        return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0))
    if rule.rule == NOT_NULL:
        return F.count_if(F.col(rule.column).isNull())
    if rule.rule == POSITIVE:
        # NULL <= 0 is NULL and NaN <= 0 is false, so both pass.
        return F.count_if(F.col(rule.column) <= 0)
    raise ValueError(f"unknown rule {rule.rule}")


def _report_rows(agg: DataFrame, rows: Sequence[tuple[str, str, str | None, str]]) -> DataFrame:
    """Turn one wide row of counts into report rows (dataset, rule, column, violations)."""
    structs = [
        F.struct(
            F.lit(ds).alias("dataset"),
            F.lit(rule).alias("rule"),
            F.lit(column).cast("string").alias("column"),
            F.col(value).cast("bigint").alias("violations"),
        )
        for ds, rule, column, value in rows
    ]
    return agg.select(F.inline(F.array(*structs)))


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All rules of one table in a single aggregate: one report row per rule."""
    agg = df.agg(*[violation_count(r).alias(f"_v{i}") for i, r in enumerate(rules)])
    return _report_rows(agg, [(r.dataset, r.rule, r.column, f"_v{i}") for i, r in enumerate(rules)])


def orphan_key_counts(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str
) -> DataFrame:
    """One row per child key (NULL included) without a parent, with its row count."""
    counts = child.groupBy(F.col(child_key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_key).alias("_key")).distinct()
    return counts.join(parents, "_key", "left_anti")


def evaluate_foreign_key(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Report row for a foreign key, plus missing_keys (distinct non-NULL orphans)."""
    orphans = orphan_key_counts(child, parent, fk.child_key, fk.parent_key)
    return orphans.agg(
        F.lit(fk.dataset).alias("dataset"),
        F.lit(FOREIGN_KEY).alias("rule"),
        F.lit(fk.child_key).alias("column"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("violations"),
        F.count("_key").alias("missing_keys"),
    )


def with_passed(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", F.col("violations") == 0)


def union_reports(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exists_violations(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """has_violation per rule, from one aggregate per table."""
    parts = []
    for name in dict.fromkeys(r.dataset for r in rules):
        parts.append(evaluate_rules(tables[name], [r for r in rules if r.dataset == name]))
    return union_reports(parts).select("dataset", "rule", "column", (F.col("violations") > 0).alias("has_violation"))
