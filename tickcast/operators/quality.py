"""Declared data-quality checks, reported as DataFrames.

A check result is the set of violating rows (empty means pass). The gate folds
all checks of an extract into one small report with a row per rule, evaluated in
a single pass for the not-null rules plus one aggregation per uniqueness rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule: str      # "not_null" or "unique"
    column: str


# The four checks declared on the price extract, in their declared order.
EXTRACT_RULES = (
    Rule("not_null", "timestamp"),
    Rule("unique", "timestamp"),
    Rule("not_null", "close"),
    Rule("not_null", "final_forecast"),
)


class QualityGateError(RuntimeError):
    """Raised when a gate report has a failing rule."""


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null (NaN is a value, not a null)."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` found on more than one row, with their count ``cnt``.

    Nulls group together, so two null rows are a violation. The count is a
    partial-then-final aggregation, so a value repeated on a third of the rows
    does not land whole in one task.
    """
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1))


def gate_report(df: DataFrame, rules: Sequence[Rule] = EXTRACT_RULES,
                group: Sequence[str] = ()) -> DataFrame:
    """One row per (group..., rule, column_name) with ``failures`` and ``passed``.

    For not_null, failures counts null rows; for unique, it counts distinct values
    (null is one value) found on more than one row. Groups come from ``group``
    columns; a group with no rows is absent here (see ``complete_report``).
    """
    group = list(group)
    null_rules = [r for r in rules if r.rule == "not_null"]
    parts = []
    if null_rules:
        counts = df.groupBy(*group).agg(*[
            F.count_if(F.col(r.column).isNull()).alias(f"_nn{i}") for i, r in enumerate(null_rules)])
        stacked = F.inline(F.array(*[
            F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"),
                     F.col(f"_nn{i}").cast("bigint").alias("failures"))
            for i, r in enumerate(null_rules)]))
        parts.append(counts.select(*group, stacked))
    for r in rules:
        if r.rule == "unique":
            repeated = (df.groupBy(*group, r.column).agg(F.count(F.lit(1)).alias("_cnt"))
                        .groupBy(*group).agg(F.count_if(F.col("_cnt") > 1).cast("bigint").alias("failures")))
            parts.append(repeated.select(*group, F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"),
                                         "failures"))
        elif r.rule != "not_null":
            raise ValueError(f"unknown rule {r.rule!r}")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def complete_report(report: DataFrame, groups: DataFrame, rules: Sequence[Rule] = EXTRACT_RULES,
                    group: Sequence[str] = ()) -> DataFrame:
    """Give every group in ``groups`` all rules, with 0 failures where it had no rows."""
    group = list(group)
    rule_rows = F.inline(F.array(*[F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"))
                                   for r in rules]))
    frame = groups.select(*group, rule_rows) if group else groups.sparkSession.range(1).select(rule_rows)
    keys = [*group, "rule", "column_name"]
    return (frame.join(report, keys, "left")
            .select(*keys, F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
            .withColumn("passed", F.col("failures") == 0))


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` if any rule of the report failed; return the report otherwise.

    Only the failing rules are brought to the driver: at most one row per rule and group.
    """
    failing = report.where(~F.col("passed")).collect()
    groups = [c for c in report.columns if c not in ("rule", "column_name", "failures", "passed")]
    if failing:
        detail = ", ".join(" ".join([*(str(r[g]) for g in groups), f"{r['rule']}({r['column_name']})={r['failures']}"])
                           for r in failing)
        raise QualityGateError(f"quality gate failed: {detail}")
    return report
