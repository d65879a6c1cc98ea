"""Time-ordered operators: next event, interval merging and episode linking.

Each works in two levels so that an entity (a patient, an admission) holding
a large share of all rows is still spread over many tasks:

1. rows are windowed within (entity, time bucket), where a bucket is a fixed
   span of the ordering time, so one entity's rows fall into many buckets;
2. a summary with one row per (entity, bucket) carries what crosses bucket
   borders (the earliest row, the latest end, the last island opener); only
   this summary is windowed per entity, and it is joined back by
   (entity, bucket).

Frames are running aggregates that Spark evaluates incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.timestamps import epoch_micros

DAY_MICROS = 86_400_000_000


def _bucket(micros: Column, bucket_days: float) -> Column:
    return F.floor(micros / F.lit(int(bucket_days * DAY_MICROS))).cast("bigint")


def next_strictly_after(df: DataFrame, by: Sequence[str], time_col: str, tie_col: str,
                        carry: Sequence[str], prefix: str = "next_",
                        bucket_days: float = 30.0) -> DataFrame:
    """For each row, the row of the same group with the smallest ``time_col``
    strictly after this one, ties broken by the smaller ``tie_col``.

    Adds ``prefix + tie_col`` and ``prefix + c`` for each ``carry`` column
    (null when there is no later row, or when the row's time is null).
    """
    by = list(by)
    fields = ["__m", tie_col, *carry]
    d = df.withColumn("__m", epoch_micros(time_col))
    d = d.withColumn("__b", _bucket(F.col("__m"), bucket_days))
    cand = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])

    # Level 1: a later row in the same bucket (range frame: strictly later times).
    inside = (Window.partitionBy(*by, "__b").orderBy(F.col("__m").desc())
                    .rangeBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("__in", F.min(cand).over(inside))

    # Level 2: the earliest row of the nearest later bucket, from the bucket summary.
    firsts = (d.filter(F.col("__m").isNotNull()).groupBy(*by, "__b")
               .agg(F.min(cand).alias("__first")))
    later = (Window.partitionBy(*by).orderBy(F.col("__b").desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    firsts = firsts.select(*by, "__b", F.min("__first").over(later).alias("__after"))
    d = d.join(firsts, on=[*by, "__b"], how="left")

    nxt = F.when(F.col("__m").isNotNull(), F.coalesce(F.col("__in"), F.col("__after")))
    d = d.withColumn("__next", nxt)
    return d.select(*df.columns, F.col("__next.f1").alias(prefix + tie_col),
                    *[F.col(f"__next.f{i + 2}").alias(prefix + c) for i, c in enumerate(carry)])


def next_in_order(df: DataFrame, by: Sequence[str], time_col: str, tie_col: str,
                  carry: Sequence[str], prefix: str = "next_",
                  bucket_days: float = 30.0) -> DataFrame:
    """For each row, the following row of its group in (``time_col``, ``tie_col``) order.

    Within a time bucket this is ``lead``; the last row of a bucket takes
    the first row of the group's nearest later bucket.  Rows with a null
    time get no successor and are nobody's successor.
    """
    by = list(by)
    fields = ["__m", tie_col, *carry]
    d = df.withColumn("__m", epoch_micros(time_col)).filter(F.col("__m").isNotNull())
    d = d.withColumn("__b", _bucket(F.col("__m"), bucket_days))
    cand = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    w = Window.partitionBy(*by, "__b").orderBy("__m", tie_col)
    d = d.withColumn("__in", F.lead(cand).over(w))
    firsts = d.groupBy(*by, "__b").agg(F.min(cand).alias("__first"))
    later = (Window.partitionBy(*by).orderBy(F.col("__b").desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    firsts = firsts.select(*by, "__b", F.min("__first").over(later).alias("__after"))
    d = d.join(firsts, on=[*by, "__b"], how="left")
    d = d.withColumn("__next", F.coalesce(F.col("__in"), F.col("__after")))
    return d.select(*df.columns, F.col("__next.f1").alias(prefix + tie_col),
                    *[F.col(f"__next.f{i + 2}").alias(prefix + c) for i, c in enumerate(carry)])


def start_new_group(df: DataFrame, by: Sequence[str], order: Sequence[str], start: str,
                    end: str, gap: Column | None = None, bucket_days: float = 30.0) -> DataFrame:
    """Label islands of rows whose [start, end] chains overlap, touch or lie within ``gap``.

    Rows are taken in ``order`` (which must begin with ``start``).  A row
    opens a new island when its start lies after the latest end of all
    earlier rows of its group (plus ``gap``).  Adds ``__island``: the order
    key of the row that opened the island, unique within the group.
    """
    by = list(by)
    order = list(order)
    d = df.withColumn("__m", epoch_micros(start))
    d = d.withColumn("__b", _bucket(F.col("__m"), bucket_days))
    w = Window.partitionBy(*by, "__b").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_buckets = (Window.partitionBy(*by).orderBy("__b")
                             .rowsBetween(Window.unboundedPreceding, -1))

    # Latest end before each row: inside its bucket, then over earlier buckets.
    d = d.withColumn("__local_end", F.max(end).over(before))
    ends = d.groupBy(*by, "__b").agg(F.max(end).alias("__bend"))
    ends = ends.select(*by, "__b", F.max("__bend").over(earlier_buckets).alias("__prev_end"))
    d = d.join(ends, on=[*by, "__b"], how="left")
    latest = F.greatest(F.col("__local_end"), F.col("__prev_end"))
    reach = latest if gap is None else latest + gap
    opens = latest.isNull() | (F.col(start) > reach)
    key = F.struct(*[F.col(c) for c in order])
    d = d.withColumn("__opener", F.when(opens, key))

    # The island is named by its latest opener at or before the row.
    d = d.withColumn("__local_open", F.max("__opener").over(upto))
    opened = d.groupBy(*by, "__b").agg(F.max("__opener").alias("__bopen"))
    opened = opened.select(*by, "__b",
                           F.max("__bopen").over(earlier_buckets).alias("__prev_open"))
    d = d.join(opened, on=[*by, "__b"], how="left")
    island = F.coalesce(F.col("__local_open"), F.col("__prev_open"))
    return d.withColumn("__island", island).select(*df.columns, "__island")


def merge_intervals(df: DataFrame, by: Sequence[str], start: str, end: str,
                    aggs: Sequence[Column], bucket_days: float = 30.0) -> DataFrame:
    """Merge intervals of each group that overlap or touch, directly or in a chain."""
    islands = start_new_group(df, by, [start, end], start, end, bucket_days=bucket_days)
    return islands.groupBy(*by, "__island").agg(
        F.min(start).alias("period_start"), F.max(end).alias("period_end"), *aggs
    ).drop("__island")


def latest_covering(points: DataFrame, key: str, by: Sequence[str], at: str, spans: DataFrame,
                    start: str, end: str, tie: str, carry: Sequence[str],
                    bucket_days: float = 7.0) -> DataFrame:
    """Each point with the latest-starting span of its group that covers it.

    A span covers ``start <= at < end``; of several, the latest start wins,
    then the largest ``tie``.  Points that share ``key`` are copies and come
    back once, with the ``carry`` columns of their span (null outside all
    spans).  Points and spans meet by (group, time bucket): a long span is
    listed in every bucket it touches, and the points of a busy group are
    spread over its buckets.  One shuffle by ``key`` then both picks the
    span and removes the copies.
    """
    by = list(by)
    p = points.withColumn("__b", _bucket(epoch_micros(at), bucket_days))
    s = (spans.select(*[F.col(c).alias(f"__s_{c}") for c in by], F.col(start).alias("__start"),
                      F.col(end).alias("__end"), F.col(tie).alias("__tie"),
                      *[F.col(c).alias(f"__c_{c}") for c in carry])
              .filter(F.col("__start") < F.col("__end"))
              .withColumn("__s_b", F.explode(F.sequence(_bucket(epoch_micros("__start"), bucket_days),
                                                        _bucket(epoch_micros("__end"), bucket_days)))))
    same = (F.col("__b") == F.col("__s_b")) & (F.col(at) >= F.col("__start")) & (F.col(at) < F.col("__end"))
    for c in by:
        same = same & (F.col(c) == F.col(f"__s_{c}"))
    span = F.struct("__start", "__tie", *[f"__c_{c}" for c in carry])
    found = (p.join(s, same, "left").groupBy(key)
              .agg(*[F.max(c).alias(c) for c in points.columns if c != key],
                   F.max(F.when(F.col("__start").isNotNull(), span)).alias("__span")))
    return found.select(*points.columns, *[F.col(f"__span.__c_{c}").alias(c) for c in carry])


def count_strictly_after(queries: DataFrame, events: DataFrame, by: Sequence[str], at: str,
                         name: str = "later", bucket_days: float = 30.0) -> DataFrame:
    """For each query row, how many ``events`` of its group lie strictly after its time.

    Both sides have the columns ``by`` and ``at``.  Nothing is paired: events
    are counted in time order within a bucket, and a summary per bucket adds
    the later ones.  A null time has nothing after it.
    """
    by = list(by)
    asks = queries.select(*by, at, F.struct(*queries.columns).alias("__q"))
    rows = asks.unionByName(events.select(*by, at).filter(F.col(at).isNotNull()), allowMissingColumns=True)
    rows = rows.withColumn("__m", epoch_micros(at)).withColumn("__b", _bucket(F.col("__m"), bucket_days))
    event = F.when(F.col("__q").isNull(), 1).otherwise(0)
    inside = (Window.partitionBy(*by, "__b").orderBy(F.col("__m").desc())
                    .rangeBetween(Window.unboundedPreceding, -1))
    totals = rows.groupBy(*by, "__b").agg(F.sum(event).alias("__n"))
    later = (Window.partitionBy(*by).orderBy(F.col("__b").desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*by, "__b", F.sum("__n").over(later).alias("__after"))
    counted = (rows.withColumn("__in", F.sum(event).over(inside)).filter(F.col("__q").isNotNull())
                   .join(totals, [*by, "__b"], "left"))
    total = F.coalesce("__in", F.lit(0)) + F.coalesce("__after", F.lit(0))
    return counted.select("__q.*", F.when(F.col("__m").isNotNull(), total).otherwise(0)
                          .cast("bigint").alias(name))
