"""Intermediate results kept as Parquet in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardstats.session import run_folder

# Frees a query's shuffle files when it ends instead of when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(frame: DataFrame) -> tuple[DataFrame, str]:
    spark = frame.sparkSession
    folder = run_folder(spark, "stored")
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(folder), folder


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` and read it back, which ends its lineage like a checkpoint.

    Parquet packs narrow rows of integers into a fraction of a checkpoint's size.
    What the write shuffled is not needed again, so its files go at once.
    """
    return _write(frame)[0]


class Steps:
    """A chain of stored results, in which each needs only the one before it."""

    def __init__(self) -> None:
        self._last: str | None = None

    def next(self, frame: DataFrame) -> DataFrame:
        """Store ``frame``, then remove the result it was made from."""
        made, folder = _write(frame)
        if self._last:
            path = frame.sparkSession._jvm.org.apache.hadoop.fs.Path(self._last)
            path.getFileSystem(frame.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
        self._last = folder
        return made
