"""Headed CSV tables: discovery under a folder tree, reading and writing.

Discovery lists the tree with Spark's ``binaryFile`` source (reading paths
only, never file contents), so it works on any file system Spark can list.
Only the chosen path per table reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType
from pyspark.sql.utils import AnalysisException

from wardstats.sources.contracts import CONTRACTS, TableContract
from wardstats.sources.tables import conform_table

# Cell texts read as missing values: the default missing-value markers of
# common CSV tools (pandas' read_csv defaults), plus the empty cell.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


class DatasetError(FileNotFoundError):
    """The folder tree does not hold the expected tables."""


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV (plain or gzip) as text columns; missing-value tokens become null.

    Quotes are escaped by doubling, spaces are kept, and no type is guessed.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", False)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("inferSchema", False).option("mode", "PERMISSIVE")
               .csv(path))
    if path.lower().endswith(".gz"):
        # One task has to unpack a gzip file; what follows is spread again.
        df = df.repartition(spark.sparkContext.defaultParallelism)
    tokens = list(NULL_TOKENS)
    return df.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in df.columns])


def list_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """All ``.csv`` and ``.csv.gz`` files under ``root`` (recursively), as one column ``path``.

    A folder named ``<name>.csv`` that Spark wrote counts as one file.
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                      .load(root).select("path"))
    except AnalysisException as exc:
        raise DatasetError(f"input folder {root!r} does not exist or cannot be listed") from exc
    low = F.lower(F.col("path"))
    return (files.filter(low.endswith(".csv") | low.endswith(".csv.gz"))
            .select(F.regexp_replace("path", r"(?i)([.]csv)/part-[^/]*$", "$1").alias("path")).distinct())


def find_table_files(spark: SparkSession, root: str,
                     contracts: Mapping[str, TableContract] = CONTRACTS) -> dict[str, str]:
    """Choose one file per table.

    A file belongs to a table when its name, ignoring case, is
    ``<table>.csv`` or ``<table>.csv.gz``.  Paths with the table's preferred
    folder as a component win, then the shortest path, then the smallest.
    """
    files = list_csv_files(spark, root)
    name = F.lower(F.regexp_extract(F.col("path"), r"([^/]+)$", 1))
    base = F.regexp_replace(name, r"\.csv(\.gz)?$", "")
    folders = F.create_map(*[x for c in contracts.values()
                             for x in (F.lit(c.name), F.lit(c.folder.lower()))])
    parts = F.split(F.lower(F.col("path")), "/")
    cand = (files.withColumn("table", base).filter(F.col("table").isin(list(contracts)))
                 .withColumn("in_folder", F.array_contains(
                     F.slice(parts, 1, F.size(parts) - 1), F.element_at(folders, F.col("table")))))
    chosen = cand.groupBy("table").agg(F.min_by("path", F.struct(
        (~F.col("in_folder")).alias("away"), F.length("path").alias("len"),
        F.col("path").alias("p"))).alias("path"))
    rows = chosen.collect()
    if not rows and files.limit(1).count() == 0:
        raise DatasetError(f"no CSV files under {root!r}")
    found = {r["table"]: r["path"] for r in rows}
    missing = [n for n in contracts if n not in found]
    if missing:
        raise DatasetError(f"no file for tables {missing} under {root!r}")
    return found


def scan_dataset(spark: SparkSession, root: str,
                 contracts: Mapping[str, TableContract] = CONTRACTS,
                 parse_times: bool = False) -> dict[str, DataFrame]:
    """Find, read and conform every table of ``contracts`` under ``root``.

    Fails on a missing root, no CSV files, a missing table, or any missing
    required columns (all of them named).  Timestamp text stays text unless
    ``parse_times`` is set; codes stay text with their leading zeros.
    """
    paths = find_table_files(spark, root, contracts)
    frames, problems = {}, []
    for n, c in contracts.items():
        raw = scan_csv(spark, paths[n])
        missing = [x for x in c.required_names if x not in raw.columns]
        if missing:
            problems.append(f"{n} ({paths[n]}): {missing}")
            continue
        frames[n] = conform_table(raw, c, parse_times=parse_times)
    if problems:
        raise ValueError("missing required columns: " + "; ".join(problems))
    return frames


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with a headed CSV folder and return its number of rows.

    Partial output of an earlier run is replaced.  Times are written as
    ``yyyy-MM-dd HH:mm:ss``, with a fraction only where there is one.
    """
    times = [f.name for f in df.schema if isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    written = Observation()
    (df.withColumns({c: F.col(c).cast("string") for c in times})
       .observe(written, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return written.get["rows"]


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("escape", '"').csv(path)


def ingest_csv_tables(spark: SparkSession, root: str,
                      contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """Read the raw tables from a CSV folder tree; rows and null cells per table.

    One aggregate per table counts its rows and the null cells of all its
    columns after missing-value tokens and failed conversions became null.
    """
    frames = scan_dataset(spark, root, contracts)
    out = None
    for name, df in frames.items():
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        row = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                     nulls.cast("bigint").alias("null_count"))
        out = row if out is None else out.unionByName(row)
    return out
