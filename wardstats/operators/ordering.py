"""Sorting, top-k, unions and turning named scalars into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(keys: Sequence[str | tuple[str, str]]) -> list[Column]:
    out = []
    for k in keys:
        name, direction = (k, "asc") if isinstance(k, str) else k
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out


def sort_report(df: DataFrame, keys: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Multi-key sort, nulls last in both directions; sort as the last step only."""
    return df.orderBy(*_order(keys))


def top_k(df: DataFrame, keys: Sequence[str | tuple[str, str]], k: int,
          rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, with an optional 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered, which keeps only ``k`` rows
    per partition before the final merge.
    """
    top = df.orderBy(*_order(keys)).limit(k)
    if rank_name is None:
        return top
    # The k rows fit in one partition by construction; number them there.
    w = Window.orderBy(*_order(keys))
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def rank_within(df: DataFrame, by: Sequence[str], measure: str, k: int,
                rank_name: str = "rank") -> DataFrame:
    """Competition rank of ``measure`` (descending) within each group; keep rank <= k.

    Ties share a rank, so more than ``k`` rows appear when ties straddle the
    cut.  The filter on the rank lets Spark cut every partition to its own top
    ranks before the shuffle.
    """
    best_first = Window.partitionBy(*by).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_name, F.rank().over(best_first)).filter(F.col(rank_name) <= k)


def stack_results(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def metrics_to_rows(df: DataFrame, definitions: Mapping[str, str],
                    value_type: str = "double") -> DataFrame:
    """Turn the named one-row columns of ``df`` into (metric, value, definition) rows."""
    rows = [F.struct(F.lit(name).alias("metric"), F.col(name).cast(value_type).alias("value"),
                     F.lit(text).alias("definition"))
            for name, text in definitions.items()]
    return df.select(F.inline(F.array(*rows)))
