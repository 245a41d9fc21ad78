"""Data-quality rules as DataFrames of violations.

A rule never raises inside a plan.  Each check returns the offending rows or rule counts,
so a stage's violations can be unioned and examined with one action, and a gate decides
whether a run may publish.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.session import shared_folder


class QualityGateError(ValueError):
    """A blocking rule found violations."""


def rule_counts(frame: DataFrame, rules: Mapping[str, Column], table_name: str | None = None) -> DataFrame:
    """Count rows breaking each rule in one pass; only rules with a breach are returned.

    ``rules`` maps a rule name to a condition that is true for a breaking row.  A NULL
    condition counts as not broken, so write null rules explicitly.
    """
    if not rules:
        raise ValueError("no rules given")
    names = list(rules)
    counts = frame.agg(*[F.count_if(F.coalesce(rules[name], F.lit(False))).alias(f"r{i}") for i, name in enumerate(names)])
    stack = ", ".join(f"'{name}', r{i}" for i, name in enumerate(names))
    result = counts.selectExpr(f"stack({len(names)}, {stack}) as (rule, count)").where(F.col("count") > 0)
    if table_name is not None:
        result = result.select(F.lit(table_name).alias("table_name"), "rule", "count")
    return result


def row_count_is_zero(frame: DataFrame) -> Column:
    """A scalar condition, true when ``frame`` has no rows (evaluated as a subquery)."""
    return frame.select(F.lit(1)).limit(1).agg(F.count(F.lit(1))).scalar() == 0


def only_if_clean(rows: DataFrame, violations: DataFrame) -> DataFrame:
    """Return ``rows`` only when ``violations`` is empty, else no rows.

    The check is a scalar subquery in the same plan, so rejecting a whole table costs no
    extra action and stays lazy.
    """
    return rows.where(row_count_is_zero(violations))


def raise_if_any(violations: DataFrame, message: str, shown: int = 20) -> None:
    """Gate: raise if there are violations.

    The error shows the first few and names the folder, below the shared checkpoint folder,
    to which all of them were written as Parquet.
    """
    found = violations.limit(shown).collect()
    if found:
        folder = shared_folder(violations.sparkSession, "violations")
        violations.write.parquet(folder)
        rows = "; ".join(", ".join(f"{key}={value}" for key, value in row.asDict().items()) for row in found)
        raise QualityGateError(f"{message}: {rows} (all rows: {folder})")
