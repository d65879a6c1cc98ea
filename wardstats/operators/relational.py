"""Reusable joins and row filters over any table.

Every join here is an equi-join; Spark chooses broadcast or sort-merge from
runtime sizes (adaptive execution), so no join carries a hint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.functions.flags import any_null, fill_zero


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def rows_with_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is null."""
    return df.filter(any_null(cols))


def rows_with_key(df: DataFrame, key) -> DataFrame:
    """Rows whose key columns are all non-null."""
    cond = F.lit(True)
    for k in _keys(key):
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def rows_out_of_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows where ``end`` is strictly before ``start``; nulls never match."""
    return df.filter(F.col(end) < F.col(start))


def project_columns(df: DataFrame, columns: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Select columns in the given order; ``(source, name)`` pairs rename."""
    exprs = [F.col(c) if isinstance(c, str) else F.col(c[0]).alias(c[1]) for c in columns]
    return df.select(*exprs)


def _join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    null_safe: bool) -> Column:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = part if cond is None else cond & part
    return cond


def lookup_join(fact: DataFrame, dim: DataFrame, key, null_safe: bool = False) -> DataFrame:
    """Left join ``fact`` to ``dim`` on ``key``; repeated right keys multiply rows.

    With ``null_safe`` a null key matches a null key.  The right side's key
    columns are dropped from the output.
    """
    keys = _keys(key)
    if not null_safe:
        return fact.join(dim, on=keys, how="left")
    r = dim.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                   *[c for c in dim.columns if c not in keys])
    cond = None
    for k in keys:
        part = fact[k].eqNullSafe(r[f"__r_{k}"])
        cond = part if cond is None else cond & part
    return fact.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def composite_lookup_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str],
                          null_safe: bool = False) -> DataFrame:
    return lookup_join(fact, dim, list(keys), null_safe)


def attach_child_metrics(parent: DataFrame, child: DataFrame, key,
                         aggs: Mapping[str, Column], zero_fill: Sequence[str] = (),
                         drop_null_keys: bool = True) -> DataFrame:
    """Aggregate ``child`` per key first, then left join the result to ``parent``.

    Aggregating before the join keeps the shuffle at one row per key and
    map-side combines the child rows.  Columns in ``zero_fill`` become 0
    for parents without children.
    """
    keys = _keys(key)
    c = rows_with_key(child, keys) if drop_null_keys else child
    metrics = c.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    out = parent.join(metrics, on=keys, how="left")
    if zero_fill:
        out = out.withColumns({
            name: fill_zero(name, out.schema[name].dataType.simpleString()) for name in zero_fill})
    return out


def join_then_aggregate(parent: DataFrame, child: DataFrame, key, by: Sequence[str],
                        aggs: Mapping[str, Column]) -> DataFrame:
    """Left join first, then group by parent columns.

    A parent without children contributes one row of nulls to its group,
    and a parent key listed k times multiplies its children k times; the
    view forms depend on both behaviours.
    """
    keys = _keys(key)
    renamed = child.select(*[F.col(k).alias(f"__c_{k}") for k in keys],
                           *[c for c in child.columns if c not in keys and c not in by])
    cond = None
    for k in keys:
        part = parent[k] == renamed[f"__c_{k}"]
        cond = part if cond is None else cond & part
    joined = parent.join(renamed, cond, "left")
    return joined.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggs.items()])


def join_features(base: DataFrame, frames: Sequence[DataFrame], key) -> DataFrame:
    """Chain of left joins of feature frames to ``base`` on ``key``."""
    out = base
    for f in frames:
        out = out.join(f, on=_keys(key), how="left")
    return out


def orphan_rows(child: DataFrame, parent: DataFrame, key, nulls: str = "match") -> DataFrame:
    """Child rows whose key is absent from the parent.

    ``nulls``: ``"match"`` treats a null key as present only if the parent
    holds a null; ``"orphan"`` always reports null keys; ``"ignore"`` never
    does.  Written as a left anti join, never as ``NOT IN``.
    """
    keys = _keys(key)
    parent_keys = parent.select(*keys).distinct()
    if nulls == "ignore":
        return rows_with_key(child, keys).join(parent_keys, on=keys, how="left_anti")
    if nulls == "orphan":
        return child.join(parent_keys, on=keys, how="left_anti")
    if nulls == "match":
        r = parent_keys.select(*[F.col(k).alias(f"__p_{k}") for k in keys])
        return child.join(r, _join_condition_renamed(child, r, keys), "left_anti")
    raise ValueError(f"nulls must be 'match', 'orphan' or 'ignore', not {nulls!r}")


def _join_condition_renamed(child: DataFrame, r: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        part = child[k].eqNullSafe(r[f"__p_{k}"])
        cond = part if cond is None else cond & part
    return cond
