"""Repair of the raw tables: a clean set that passes the quality checks.

Every row of a table gets the first fate that fits.  ``repeats``: further
copies of an equal row.  ``conflicts``: rows that share a key but differ,
since none of them can be trusted.  ``invalid``: admissions without ids or
with unusable times.  ``orphans``: rows whose parent was not kept.  ``kept``:
the rest, unchanged.  Tables are repaired parents first, so that a patient
set aside takes its admissions along, and these take their labs.

A table is written once, split by fate, under ``<out>/<table>``.  Repeated and
orphan keys are found from narrow aggregates and written first.  Their size is
then known when they are joined to whole rows, so a short list is broadcast and
the rows stay where they are.  Only rows that share a key are compared whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardstats.functions import any_null, parse_timestamp
from wardstats.operators.ordering import stack_results
from wardstats.operators.quality import orphan_key_counts
from wardstats.plans.quality import NATURAL_KEYS
from wardstats.session import run_folder

Tables = Mapping[str, DataFrame]

FATE = "row_fate"
ASIDE = ("conflicts", "invalid", "orphans")

# Parents of each table as (parent, key, whether a row without the key is an
# orphan), every table after its parents.
PARENTS = {
    "patients": (), "d_icd_diagnoses": (), "d_labitems": (),
    "admissions": (("patients", "subject_id", True),),
    "diagnoses_icd": (("admissions", "hadm_id", True),),
    "icustays": (("admissions", "hadm_id", True),),
    "transfers": (("admissions", "hadm_id", False),),
    "labevents": (("admissions", "hadm_id", False), ("d_labitems", "itemid", True)),
}


def repeated_keys(df: DataFrame, key) -> DataFrame:
    """Keys of more than one row, and whether these differ (``__conflict``); null is a value, in keys and in rows."""
    # A hash skips nulls, so the places of the nulls are hashed as well.
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    return (df.select(*key, row.alias("__row")).groupBy(*key)
            .agg(F.min("__row").alias("__least"), F.max("__row").alias("__most"), F.count(F.lit(1)).alias("__rows"))
            .filter("__rows > 1").select(*key, (F.col("__least") != F.col("__most")).alias("__conflict")))


def invalid_admission() -> Column:
    """True for admissions without ids, without a real time, or discharged before admitted."""
    admitted, discharged = (parse_timestamp(F.col(c).cast("string")) for c in ("admittime", "dischtime"))
    return any_null(["subject_id", "hadm_id", admitted, discharged]) | (discharged < admitted)


def _written(keys: DataFrame) -> DataFrame:
    """The same keys read back from a file, whose size a join can be planned by."""
    folder = run_folder(keys.sparkSession, "repair_keys")
    keys.write.parquet(folder)
    return keys.sparkSession.read.schema(keys.schema).parquet(folder)


def _mark(rows: DataFrame, keys: DataFrame, key, flag: str) -> DataFrame:
    """Add the column ``flag`` of ``keys`` to the rows with a listed key, nulls being equal."""
    listed = _written(keys).select(*[F.col(k).alias(f"__k_{k}") for k in key], flag)
    same = F.lit(True)
    for k in key:
        same = same & rows[k].eqNullSafe(listed[f"__k_{k}"])
    return rows.join(listed, same, "left").drop(*[f"__k_{k}" for k in key])


def judge_rows(name: str, df: DataFrame, clean: Tables) -> DataFrame:
    """The distinct rows of a table with their fate; ``clean`` holds the repaired parents."""
    marked = _mark(df, repeated_keys(df, NATURAL_KEYS[name]), NATURAL_KEYS[name], "__conflict")
    single = F.col("__conflict").isNull()
    marked = marked.filter(single).unionAll(marked.filter(~single).distinct())
    invalid = invalid_admission() if name == "admissions" else F.lit(False)
    orphan = F.lit(False)
    for parent, key, needed in PARENTS[name]:
        lost = orphan_key_counts(df, clean[parent], [key], "orphan" if needed else "ignore")
        marked = _mark(marked, lost.select(key, F.lit(True).alias(f"__lost_{key}")), [key], f"__lost_{key}")
        orphan = orphan | F.coalesce(f"__lost_{key}", F.lit(False))
    fate = (F.when(F.col("__conflict"), "conflicts").when(invalid, "invalid")
             .when(orphan, "orphans").otherwise("kept"))
    return marked.select(*df.columns, fate.alias(FATE))


def written_rows(t: Tables, out: str, name: str) -> DataFrame:
    """All distinct rows of a repaired table with their fate; ``t`` gives the column types."""
    # Types are not inferred, since a table may be empty.
    schema = StructType([*t[name].schema.fields, StructField(FATE, StringType())])
    return t[name].sparkSession.read.schema(schema).parquet(f"{out}/{name}")


def clean_rows(t: Tables, out: str, name: str) -> DataFrame:
    return written_rows(t, out, name).filter(F.col(FATE) == "kept").drop(FATE)


def repaired_tables(t: Tables, out: str) -> dict[str, DataFrame]:
    """The clean tables under ``out``, ready for any report."""
    return {name: clean_rows(t, out, name) for name in PARENTS}


def repair_raw_tables(t: Tables, out: str) -> DataFrame:
    """Write all tables split by fate to the new folder ``out`` and account for every row.

    Returns one row per table with the rows read and the rows of each fate;
    the five fates sum to the rows read.
    """
    clean, accounts = {}, []
    for name in PARENTS:
        judge_rows(name, t[name], clean).write.mode("errorifexists").partitionBy(FATE).parquet(f"{out}/{name}")
        clean[name] = clean_rows(t, out, name)
        read = t[name].select(F.count(F.lit(1))).scalar()
        fates = written_rows(t, out, name).agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            *[F.count_if(F.col(FATE) == f).alias(f) for f in (*ASIDE, "kept")])
        accounts.append(fates.select(
            F.lit(name).alias("table_name"), read.alias("rows_read"),
            (read - F.col("distinct_rows")).alias("repeats"), *ASIDE, "kept"))
    return stack_results(accounts)
