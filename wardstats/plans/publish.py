"""The whole batch run: raw tables in, eight report tables out.

Six aggregates go to the public root; the two row-level tables (one row per
admission and per ICU stay) go only to the private root.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from wardstats.functions import parse_timestamp, parse_timestamps
from wardstats.operators.ordering import stack_results
from wardstats.plans import quality, reports
from wardstats.sources.contracts import CONTRACTS
from wardstats.sources.csv_io import read_written_csv, scan_dataset, write_csv
from wardstats.sources.tables import MissingColumnsError

PUBLIC_TABLES = ("hospital_kpis", "admission_outcomes_summary", "diagnosis_profile",
                 "lab_summary", "icu_utilization_summary", "data_quality_checks")
PRIVATE_TABLES = ("admissions_summary", "icu_utilization")


class PublishError(RuntimeError):
    """The output locations are unsafe for row-level data."""


def _normalise(root: str) -> str:
    scheme, sep, rest = root.partition("://")
    if not sep:
        scheme, rest = "file", root
    path = posixpath.normpath("/" + rest.lstrip("/")) if scheme == "file" else posixpath.normpath(rest)
    return f"{scheme}://{path.rstrip('/')}"


def check_roots(public_root: str, private_root: str) -> None:
    pub, priv = _normalise(public_root), _normalise(private_root)
    if priv == pub or priv.startswith(pub + "/"):
        raise PublishError(f"private root {private_root!r} is the public root or inside it")


def _existing_tables(spark: SparkSession, root: str, names) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for n in names:
        p = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{n}")
        if p.getFileSystem(conf).exists(p):
            found.append(n)
    return found


# Names a Spark file write leaves in its output folder, including the staging
# folders of a write that stopped midway.
_WRITER_FILES = ("part-", "_SUCCESS", "_committed", "_started", ".part-", "._SUCCESS",
                 "_temporary", ".spark-staging-")


def _foreign_files(spark: SparkSession, path: str) -> list[str]:
    """Files in ``path`` that a Spark CSV write would not have produced."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    if not fs.getFileStatus(p).isDirectory():
        return [path]
    return [st.getPath().getName() for st in fs.listStatus(p)
            if not st.getPath().getName().startswith(_WRITER_FILES)]


def build_reports(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight report tables; the two row-level tables are cached for reuse."""
    # Fail before any work, naming every missing column of every table.
    problems = []
    for name, contract in CONTRACTS.items():
        try:
            present = set(t[name].columns)
        except MissingColumnsError as exc:
            problems.append(str(exc))
            continue
        missing = [c for c in contract.required_names if c not in present]
        if missing:
            problems.append(f"table '{name}' is missing required columns: {missing}")
    if problems:
        raise MissingColumnsError("; ".join(problems))
    # Times that arrive as text are parsed; what is no time becomes null.
    t = {name: parse_timestamps(t[name], [c for c, kind in contract.types.items()
                                          if isinstance(kind, TimestampNTZType) and c in t[name].columns])
         for name, contract in CONTRACTS.items()}
    summary = reports.admissions_summary(t).persist()
    icu = reports.icu_utilization(t).persist()
    return {
        "hospital_kpis": reports.hospital_kpis(t, summary),
        "admission_outcomes_summary": reports.admission_outcomes_summary(summary),
        "diagnosis_profile": reports.diagnosis_profile(t),
        "lab_summary": reports.lab_summary(t),
        "icu_utilization_summary": reports.icu_utilization_summary(icu),
        "data_quality_checks": quality.data_quality_checks(t, summary),
        "admissions_summary": summary,
        "icu_utilization": icu,
    }


def publish_reports(spark: SparkSession, t: Mapping[str, DataFrame], public_root: str,
                    private_root: str) -> DataFrame:
    """Write the six aggregates publicly and the two row-level tables privately.

    Refuses a private root equal to or inside the public root, refuses to
    run while the public root holds a row-level table (it names the tables
    to remove), and refuses when a table folder holds anything but the part
    files of an earlier write of that table, so no other data is ever
    replaced.  Each table is overwritten as a headed CSV folder, so a rerun
    replaces partial output.  Returns one row per table with the number of
    rows written.
    """
    check_roots(public_root, private_root)
    stale = _existing_tables(spark, public_root, PRIVATE_TABLES)
    if stale:
        raise PublishError(f"public root {public_root!r} holds row-level tables {stale}; "
                           "remove them before publishing")
    targets = {n: f"{(public_root if n in PUBLIC_TABLES else private_root).rstrip('/')}/{n}"
               for n in PUBLIC_TABLES + PRIVATE_TABLES}
    foreign = {n: f for n, p in targets.items() if (f := _foreign_files(spark, p))}
    if foreign:
        raise PublishError(f"output folders hold files this job did not write: {foreign}")
    built = build_reports(t)
    try:
        rows = [(name, "public" if name in PUBLIC_TABLES else "private",
                 write_csv(built[name], targets[name])) for name in PUBLIC_TABLES + PRIVATE_TABLES]
    finally:
        for df in (built["admissions_summary"], built["icu_utilization"]):
            df.unpersist()
    schema = StructType([StructField("table_name", StringType()), StructField("tier", StringType()),
                         StructField("row_count", LongType())])
    return spark.createDataFrame(rows, schema)


# Columns of the published tables that hold times, and those that hold explanations.
TIME_COLUMNS = ("admittime", "dischtime", "first_icu_intime", "last_icu_outtime", "first_charttime",
                "last_charttime", "intime", "outtime")
TEXT_COLUMNS = ("definition", "details")


def profile_published(spark: SparkSession, public_root: str, private_root: str) -> DataFrame:
    """Rows, empty cells and time range of every column of the written tables, as read back.

    Each table is scanned once.  Columns of free text are left out.
    """
    profiles = []
    for name in PUBLIC_TABLES + PRIVATE_TABLES:
        root = public_root if name in PUBLIC_TABLES else private_root
        table = read_written_csv(spark, f"{root.rstrip('/')}/{name}")
        columns = [c for c in table.columns if c not in TEXT_COLUMNS]
        no_time = F.lit(None).cast(TimestampNTZType())

        def describe(c: str):
            time = parse_timestamp(c) if c in TIME_COLUMNS else no_time
            return F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                            F.count_if(F.col(c).isNull()).alias("null_count"),
                            F.min(time).alias("first_time"), F.max(time).alias("last_time"))

        profiles.append(table.agg(F.array(*[describe(c) for c in columns]).alias("columns"))
                        .select(F.lit(name).alias("table_name"), F.inline("columns")))
    return stack_results(profiles)


def publish_reports_from_csv(spark: SparkSession, csv_root: str, public_root: str,
                             private_root: str) -> DataFrame:
    """Publish from raw CSV files anywhere under ``csv_root`` and profile what was written.

    A missing table or column is reported before anything is written.  Times
    that are no real date and time become null.
    """
    publish_reports(spark, scan_dataset(spark, csv_root, parse_times=True), public_root, private_root)
    return profile_published(spark, public_root, private_root)
