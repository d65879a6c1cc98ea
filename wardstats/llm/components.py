"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.stored import stored


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node around it.

    Minima are combined before the shuffle, and the join that hands them out
    can split a node with many neighbours.
    """
    if not larger_only:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = edges.join(least, "a")
    if larger_only:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with an edge.

    ``edges`` has two integer columns in any order; loops are ignored.  Each
    pass reconnects all neighbours of a node to the smallest one, first the
    larger neighbours, then the smaller, until only stars are left.  That takes
    a number of passes that grows with the logarithm of the longest path.
    """
    first, second = edges.columns
    edges = stored(edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                   .where("a != b").distinct())
    state = None
    while True:
        # In a forest of stars no passes change anything.
        edges = stored(_star(_star(edges, larger_only=False), larger_only=True))
        # XOR of row hashes and the row count tell whether the edges changed.
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct())
