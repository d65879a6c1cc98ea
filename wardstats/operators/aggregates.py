"""Reusable grouped and whole-table aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, by: Sequence[str], col: str | None = None,
                name: str = "rows") -> DataFrame:
    """Rows per group, or non-null values of ``col``.  Null groups are kept."""
    expr = F.count(F.lit(1)) if col is None else F.count(col)
    return df.groupBy(*by).agg(expr.alias(name))


def group_distinct(df: DataFrame, by: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Exact distinct counts of non-null values, ``{output: column}``."""
    return df.groupBy(*by).agg(*[F.count_distinct(c).alias(n) for n, c in cols.items()])


def group_count_if(df: DataFrame, by: Sequence[str], conditions: Mapping[str, Column]) -> DataFrame:
    return df.groupBy(*by).agg(*[F.count_if(c).alias(n) for n, c in conditions.items()])


def sum_or_zero(c) -> Column:
    """Sum that gives 0, not null, for an empty or all-null group."""
    return F.coalesce(F.sum(c), F.lit(0))


def exact_sum(c) -> Column:
    """Sum of doubles carried out in decimals, so the result does not depend on the
    order in which partitions are combined; returned as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("decimal(38,18)")).cast("double")


def group_sum(df: DataFrame, by: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    return df.groupBy(*by).agg(*[sum_or_zero(c).alias(n) for n, c in cols.items()])


def group_time_span(df: DataFrame, by: Sequence[str], start: str, end: str,
                    names: tuple[str, str] = ("first_time", "last_time")) -> DataFrame:
    return df.groupBy(*by).agg(F.min(start).alias(names[0]), F.max(end).alias(names[1]))


def exact_percentile(c, q) -> Column:
    """Exact percentile with linear interpolation between neighbours.

    Position ``(n - 1) * q`` in the sorted non-null values, as the median of
    an even count averages the two middle values.  The aggregation buffer is
    a map of distinct values to counts, combined map-side, so its size
    follows the number of distinct values rather than rows.
    """
    return F.percentile(c, q)


def group_median(df: DataFrame, by: Sequence[str], col: str, name: str = "median") -> DataFrame:
    return df.groupBy(*by).agg(F.median(col).alias(name))


def group_mean(df: DataFrame, by: Sequence[str], col: str, name: str = "mean") -> DataFrame:
    from wardstats.functions.rounding import mean_of_hundredths
    return df.groupBy(*by).agg(mean_of_hundredths(col).alias(name))


def table_totals(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """One row of whole-table aggregates (no grouping)."""
    return df.agg(*[e.alias(n) for n, e in aggs.items()])


def surplus_rows(df: DataFrame, key) -> Column:
    """Aggregate expression: rows beyond the first per key value, null being a value."""
    keys = [key] if isinstance(key, str) else list(key)
    # Wrapping in a struct makes a null key count as a distinct value.
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))


def duplicate_keys(df: DataFrame, key, name: str = "copies") -> DataFrame:
    """Key values that occur in more than one row, with their row count."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)
