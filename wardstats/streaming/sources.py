"""Streaming reads of raw tables delivered as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wardstats.sources.contracts import COLUMN_ORDER, CONTRACTS


def table_schema(name: str) -> StructType:
    """The fixed schema of a raw table, in delivered column order."""
    types = CONTRACTS[name].types
    return StructType([StructField(c, types[c], True) for c in COLUMN_ORDER[name] if c in types])


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table's Parquet files from ``folder`` in arrival order.

    The table may be one file ``<name>.parquet``, a folder of that name with
    part files, or files that arrive as ``<name>-<number>.parquet``.  Other
    tables whose names start alike are not read.  The schema is fixed, never
    inferred.
    """
    reader = spark.readStream.schema(table_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{.parquet,-[0-9]*.parquet}}")
