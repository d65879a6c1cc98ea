"""Damped stationary distribution of a flow between states."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.session import checkpoint_root

TOLERANCE = 1e-12


def stationary_distribution(moves: DataFrame, states: DataFrame, damping: float = 0.85) -> DataFrame:
    """Stationary shares of a damped random walk over ``states``.

    ``moves`` holds aggregated (u, v, moves) counts and ``states`` one column
    ``state``.  A state with no moves out spreads evenly over all states.

    The shares are proportional to the sum of all damped walks from an even
    start.  Each pass joins the walks so far with the table of moves and then
    joins that table with itself, so a pass doubles the length of the walks.
    Passes end when longer walks weigh less than TOLERANCE.  ``damping`` must
    be below 1.
    """
    checkpoint_root(moves.sparkSession)
    known = (moves.where("u is not null and v is not null")
             .select(F.col("u").cast("string"), F.col("v").cast("string"), F.col("moves").cast("double")))
    leaving = known.groupBy("u").agg(F.sum("moves").alias("total"))
    steps = (known.join(leaving, "u").groupBy("u", "v")
             .agg((damping * F.sum(F.col("moves") / F.col("total"))).alias("weight")).checkpoint())
    walks = (states.select(F.col("state").cast("string")).unionAll(known.select("u")).unionAll(known.select("v"))
             .where("state is not null").distinct().withColumn("share", F.lit(1.0)).checkpoint())
    passes = math.ceil(math.log2(max(2.0, math.log(TOLERANCE) / math.log(damping)))) if damping > 0 else 0
    for left in reversed(range(passes)):
        longer = (walks.join(steps, F.col("state") == F.col("u"))
                  .select(F.col("v").alias("state"), (F.col("share") * F.col("weight")).alias("share")))
        walks = walks.unionAll(longer).groupBy("state").agg(F.sum("share").alias("share")).checkpoint()
        if left:
            first = steps.select("u", F.col("v").alias("middle"), F.col("weight").alias("first"))
            second = steps.select(F.col("u").alias("middle"), "v", "weight")
            steps = (first.join(second, "middle").groupBy("u", "v")
                     .agg(F.sum(F.col("first") * F.col("weight")).alias("weight")).checkpoint())
    total = walks.agg(F.sum("share")).first()[0]
    return walks.select("state", (F.col("share") / F.lit(total)).alias("share"))
