"""Reusable data-quality rules.

A rule counts issues in one table and yields one row.  ``run_checks``
stacks the rows and marks each ``PASS`` (no issues) or ``WARN``; a check
that finds issues never fails the run.  Row rules of one table are fused
into one aggregate, and orphan counts aggregate the child per key before
the anti join, so only one row per key value crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.operators.aggregates import sum_or_zero


@dataclass(frozen=True)
class CheckResult:
    """A named issue count: ``value`` is a one-row, one-column DataFrame or a Column
    of a shared one-row aggregate."""
    check_name: str
    table_name: str
    details: str


def keyed_counts(child: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows per key value, null being a value (map-side combined)."""
    return child.groupBy(*key).agg(F.count(F.lit(1)).alias("__rows"))


def orphan_key_counts(child: DataFrame, parent: DataFrame, key: Sequence[str],
                      nulls: str = "match", counts: DataFrame | None = None) -> DataFrame:
    """Key values of ``child`` absent from ``parent`` with their row counts.

    ``nulls``: ``"match"`` (a null is absent unless the parent holds one),
    ``"orphan"`` (a null key is always absent) or ``"ignore"`` (null keys
    are never reported).  ``counts`` may supply the child's rows per key
    (column ``__rows``) already aggregated, e.g. rolled up from a finer
    aggregate shared with other checks.
    """
    key = list(key)
    if counts is None:
        counts = keyed_counts(child.select(*key), key)
    if nulls == "ignore":
        for k in key:
            counts = counts.filter(F.col(k).isNotNull())
    p = parent.select(*[F.col(k).alias(f"__p_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        part = (counts[k].eqNullSafe(p[f"__p_{k}"]) if nulls == "match"
                else counts[k] == p[f"__p_{k}"])
        cond = part if cond is None else cond & part
    return counts.join(p, cond, "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, key: Sequence[str],
                 nulls: str = "match", counts: DataFrame | None = None) -> Column:
    """Scalar: child rows whose key is absent from the parent."""
    return orphan_key_counts(child, parent, key, nulls, counts).select(
        sum_or_zero("__rows").cast("bigint")).scalar()


def rollup_counts(fine: DataFrame, key: Sequence[str]) -> DataFrame:
    """Roll per-(finer key) row counts up to ``key``, keeping null as a value."""
    return fine.groupBy(*key).agg(F.sum("__rows").alias("__rows"))


def run_checks(spark, checks: Sequence[tuple[CheckResult, Column]],
               with_status: bool = True) -> DataFrame:
    """One row per check: name, table, status, issue count and details."""
    rows = []
    for meta, value in checks:
        fields = [F.lit(meta.check_name).alias("check_name"),
                  F.lit(meta.table_name).alias("table_name"),
                  F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint")).alias("issue_count"),
                  F.lit(meta.details).alias("details")]
        rows.append(F.struct(*fields))
    out = spark.range(1).select(F.inline(F.array(*rows)))
    if with_status:
        out = out.withColumn(
            "status", F.when(F.col("issue_count") == 0, F.lit("PASS")).otherwise(F.lit("WARN")))
        return out.select("check_name", "table_name", "status", "issue_count", "details")
    return out.select("check_name", "table_name", "issue_count", "details")
