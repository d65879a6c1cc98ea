"""A table of streaming aggregates without a transactional table format.

Each micro-batch carries the full current values of the keys it changed
(update output mode) and writes only those, to a folder of its own.  Readers
take the newest batch per key.  Stored batches are never changed, so a batch
that fails while it is written loses nothing: its replay replaces its own
folder only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changes(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store the changed keys of one micro-batch."""
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest stored row of each key."""
    stored = spark.read.parquet(path)
    values = [c for c in stored.columns if c not in (*keys, "batch")]
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("newest")
    return stored.groupBy(*keys).agg(newest).select(*keys, "newest.*")


def compact(spark: SparkSession, path: str, keys: Sequence[str], snapshot: str) -> None:
    """Write the newest rows to the new folder ``snapshot``; ``path`` stays as it is."""
    read_latest(spark, path, keys).write.parquet(snapshot)
