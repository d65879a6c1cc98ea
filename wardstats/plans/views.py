"""The nine analytics views, written once as Spark SQL.

Each view is a SQL template over named source relations (``{admissions}``,
``{patients}``...).  The DataFrame functions below run the template over the
given DataFrames; :func:`register_analytics_views` stores the same text as
persistent views that read the current tables on every query.

The per-admission views pair every admission row with every child row of the
same ``hadm_id`` and group by (subject_id, hadm_id).  They are evaluated by
aggregating the child per ``hadm_id`` first and multiplying by the number of
admission rows, which returns the same numbers (including an admission listed
k times counting each child k times, and an admission without labs counting
one missing lab value) while shuffling one row per key.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.functions.timestamps import TIMESTAMP_SHAPE

Tables = Mapping[str, DataFrame]


def _parse(col: str) -> str:
    return (f"CASE WHEN CAST({col} AS STRING) RLIKE '{TIMESTAMP_SHAPE}' "
            f"THEN try_cast(CAST({col} AS STRING) AS TIMESTAMP_NTZ) END")


ADMISSION_LENGTH_OF_STAY_SQL = f"""
SELECT subject_id, hadm_id, admittime, dischtime,
       CAST(round(exact_days, 2) AS DOUBLE) AS los_days,
       CASE WHEN dischtime < admittime THEN 1 ELSE 0 END AS negative_los_flag,
       CASE WHEN exact_days >= 7 THEN 1 ELSE 0 END AS long_los_flag
FROM (
  SELECT subject_id, hadm_id, admittime, dischtime,
         CAST(dischtime - admittime AS DECIMAL(20, 6)) / CAST(86400 AS DECIMAL(10, 0)) AS exact_days
  FROM (SELECT subject_id, hadm_id, {_parse('admittime')} AS admittime,
               {_parse('dischtime')} AS dischtime
        FROM {{admissions}}) a
) d
"""

ADMISSION_MORTALITY_FLAGS_SQL = """
SELECT subject_id, hadm_id, coalesce(hospital_expire_flag, 0) AS mortality_flag
FROM {admissions}
"""

ADMISSION_ICU_FLAGS_SQL = """
WITH adm AS (
  SELECT subject_id, hadm_id, count(*) AS k FROM {admissions} GROUP BY subject_id, hadm_id
), icu AS (
  SELECT hadm_id, count(stay_id) AS stays, count(DISTINCT stay_id) AS distinct_stays,
         min(intime) AS first_in, max(outtime) AS last_out,
         sum(CAST(los AS DECIMAL(38, 18))) AS los_sum
  FROM {icustays} WHERE hadm_id IS NOT NULL GROUP BY hadm_id
)
SELECT a.subject_id, a.hadm_id,
       CASE WHEN coalesce(i.stays, 0) > 0 THEN 1 ELSE 0 END AS icu_flag,
       coalesce(i.distinct_stays, 0) AS icu_stay_count,
       i.first_in AS first_icu_intime, i.last_out AS last_icu_outtime,
       CAST(round(coalesce(CAST(a.k AS DECIMAL(10, 0)) * CAST(i.los_sum AS DECIMAL(27, 10)), 0), 2)
              AS DOUBLE)
         AS total_icu_los_days
FROM adm a LEFT JOIN icu i ON a.hadm_id = i.hadm_id
"""

ADMISSION_DIAGNOSIS_COUNTS_SQL = """
WITH adm AS (
  SELECT subject_id, hadm_id, count(*) AS k FROM {admissions} GROUP BY subject_id, hadm_id
), dx AS (
  SELECT hadm_id, count(icd_code) AS coded FROM {diagnoses_icd}
  WHERE hadm_id IS NOT NULL GROUP BY hadm_id
)
SELECT a.subject_id, a.hadm_id, coalesce(a.k * d.coded, 0) AS diagnosis_count
FROM adm a LEFT JOIN dx d ON a.hadm_id = d.hadm_id
"""

ADMISSION_LAB_SUMMARY_SQL = """
WITH adm AS (
  SELECT subject_id, hadm_id, count(*) AS k FROM {admissions} GROUP BY subject_id, hadm_id
), lab AS (
  SELECT hadm_id, count(itemid) AS events,
         count_if(lower(coalesce(flag, '')) = 'abnormal') AS abnormal,
         count_if(valuenum IS NULL) AS missing,
         min(charttime) AS first_chart, max(charttime) AS last_chart
  FROM {labevents} WHERE hadm_id IS NOT NULL GROUP BY hadm_id
)
SELECT a.subject_id, a.hadm_id,
       coalesce(a.k * l.events, 0) AS lab_event_count,
       coalesce(a.k * l.abnormal, 0) AS abnormal_lab_count,
       -- an admission without labs is paired with one empty lab row
       CASE WHEN l.hadm_id IS NULL THEN a.k ELSE a.k * l.missing END
         AS missing_numeric_lab_value_count,
       l.first_chart AS first_lab_charttime, l.last_chart AS last_lab_charttime
FROM adm a LEFT JOIN lab l ON a.hadm_id = l.hadm_id
"""

ADMISSIONS_SUMMARY_VIEW_SQL = f"""
SELECT a.subject_id, a.hadm_id, p.gender, p.anchor_age,
       {_parse('a.admittime')} AS admittime, {_parse('a.dischtime')} AS dischtime,
       los.los_days, los.long_los_flag, m.mortality_flag,
       icu.icu_flag, icu.icu_stay_count, icu.total_icu_los_days,
       dx.diagnosis_count,
       lab.lab_event_count, lab.abnormal_lab_count, lab.missing_numeric_lab_value_count,
       a.admission_type, a.admission_location, a.discharge_location, a.insurance, a.language,
       a.marital_status, a.race
FROM {{admissions}} a
LEFT JOIN {{patients}} p ON a.subject_id = p.subject_id
LEFT JOIN ({ADMISSION_LENGTH_OF_STAY_SQL}) los ON a.hadm_id = los.hadm_id
LEFT JOIN ({ADMISSION_MORTALITY_FLAGS_SQL}) m ON a.hadm_id = m.hadm_id
LEFT JOIN ({ADMISSION_ICU_FLAGS_SQL}) icu
  ON a.hadm_id = icu.hadm_id
LEFT JOIN ({ADMISSION_DIAGNOSIS_COUNTS_SQL}) dx ON a.hadm_id = dx.hadm_id
LEFT JOIN ({ADMISSION_LAB_SUMMARY_SQL}) lab ON a.hadm_id = lab.hadm_id
"""

DIAGNOSIS_PROFILE_VIEW_SQL = """
WITH dx AS (
  SELECT icd_code, icd_version, count(*) AS n_rows,
         count(DISTINCT hadm_id) AS distinct_admissions,
         count(DISTINCT subject_id) AS distinct_patients
  FROM {diagnoses_icd} GROUP BY icd_code, icd_version
), titles AS (
  SELECT icd_code, icd_version, long_title, count(*) AS copies
  FROM {d_icd_diagnoses} GROUP BY icd_code, icd_version, long_title
)
SELECT dx.icd_code, dx.icd_version, t.long_title,
       dx.n_rows * coalesce(t.copies, 1) AS diagnosis_rows,
       dx.distinct_admissions, dx.distinct_patients
FROM dx LEFT JOIN titles t ON dx.icd_code = t.icd_code AND dx.icd_version = t.icd_version
"""

LAB_ITEM_SUMMARY_SQL = """
WITH lab AS (
  SELECT itemid, count(*) AS events, count(DISTINCT hadm_id) AS distinct_admissions,
         count(DISTINCT subject_id) AS distinct_patients,
         count_if(lower(coalesce(flag, '')) = 'abnormal') AS abnormal,
         count_if(valuenum IS NULL) AS missing
  FROM {labevents} GROUP BY itemid
), items AS (
  SELECT itemid, label, fluid, category, count(*) AS copies
  FROM {d_labitems} GROUP BY itemid, label, fluid, category
)
SELECT lab.itemid, i.label, i.fluid, i.category,
       lab.events * coalesce(i.copies, 1) AS lab_event_count,
       lab.distinct_admissions, lab.distinct_patients,
       lab.abnormal * coalesce(i.copies, 1) AS abnormal_count,
       lab.missing * coalesce(i.copies, 1) AS missing_numeric_value_count
FROM lab LEFT JOIN items i ON lab.itemid = i.itemid
"""

DATA_QUALITY_CHECKS_VIEW_SQL = f"""
SELECT 'duplicate_subject_id' AS check_name, 'patients' AS table_name,
       (SELECT count(*) FROM (SELECT subject_id FROM {{patients}} GROUP BY subject_id
                              HAVING count(*) > 1) d) AS issue_count,
       'subject_id values appearing in more than one patient row' AS details
UNION ALL
SELECT 'duplicate_hadm_id', 'admissions',
       (SELECT count(*) FROM (SELECT hadm_id FROM {{admissions}} GROUP BY hadm_id
                              HAVING count(*) > 1) d),
       'hadm_id values appearing in more than one admission row'
UNION ALL
SELECT 'invalid_or_missing_admission_dates', 'admissions',
       (SELECT count_if(a_ts IS NULL OR d_ts IS NULL OR d_ts < a_ts)
        FROM (SELECT {_parse('admittime')} AS a_ts, {_parse('dischtime')} AS d_ts
              FROM {{admissions}}) x),
       'Admission rows with a missing, unparseable or reversed time'
UNION ALL
SELECT 'orphan_admission_subject_id', 'admissions',
       (SELECT coalesce(sum(n), 0) FROM (SELECT subject_id, count(*) AS n FROM {{admissions}}
                                         GROUP BY subject_id) c
        LEFT ANTI JOIN (SELECT DISTINCT subject_id FROM {{patients}}) p
          ON c.subject_id = p.subject_id),
       'Admission rows without a matching patient'
UNION ALL
SELECT 'orphan_diagnosis_hadm_id', 'diagnoses_icd',
       (SELECT coalesce(sum(n), 0) FROM (SELECT hadm_id, count(*) AS n FROM {{diagnoses_icd}}
                                         GROUP BY hadm_id) c
        LEFT ANTI JOIN (SELECT DISTINCT hadm_id FROM {{admissions}}) p ON c.hadm_id = p.hadm_id),
       'Diagnosis rows without a matching admission'
UNION ALL
SELECT 'orphan_lab_hadm_id', 'labevents',
       (SELECT coalesce(sum(n), 0) FROM (SELECT hadm_id, count(*) AS n FROM {{labevents}}
                                         WHERE hadm_id IS NOT NULL GROUP BY hadm_id) c
        LEFT ANTI JOIN (SELECT DISTINCT hadm_id FROM {{admissions}}) p ON c.hadm_id = p.hadm_id),
       'Lab rows with an hadm_id but no matching admission'
UNION ALL
SELECT 'orphan_icu_hadm_id', 'icustays',
       (SELECT coalesce(sum(n), 0) FROM (SELECT hadm_id, count(*) AS n FROM {{icustays}}
                                         GROUP BY hadm_id) c
        LEFT ANTI JOIN (SELECT DISTINCT hadm_id FROM {{admissions}}) p ON c.hadm_id = p.hadm_id),
       'ICU stay rows without a matching admission'
"""

# View name -> SQL template, in registration order.
VIEW_SQL = {
    "admission_length_of_stay": ADMISSION_LENGTH_OF_STAY_SQL,
    "admission_mortality_flags": ADMISSION_MORTALITY_FLAGS_SQL,
    "admission_icu_flags": ADMISSION_ICU_FLAGS_SQL,
    "admission_diagnosis_counts": ADMISSION_DIAGNOSIS_COUNTS_SQL,
    "admission_lab_summary": ADMISSION_LAB_SUMMARY_SQL,
    "admissions_summary": ADMISSIONS_SUMMARY_VIEW_SQL,
    "diagnosis_profile": DIAGNOSIS_PROFILE_VIEW_SQL,
    "lab_item_summary": LAB_ITEM_SUMMARY_SQL,
    "data_quality_checks": DATA_QUALITY_CHECKS_VIEW_SQL,
}

SOURCE_TABLES = ("patients", "admissions", "diagnoses_icd", "d_icd_diagnoses", "labevents",
                 "d_labitems", "icustays")

_view_ids = itertools.count()


def render(template: str, relations: Mapping[str, str]) -> str:
    """Put source relation names (tables, views or file paths) into a template."""
    out = template
    for name, rel in relations.items():
        out = out.replace("{" + name + "}", rel)
    return out


def run_view(t: Tables, name: str) -> DataFrame:
    """Evaluate the view ``name`` over the given DataFrames."""
    template = VIEW_SQL[name]
    spark = next(iter(t[n] for n in SOURCE_TABLES if ("{" + n + "}") in template)).sparkSession
    run = next(_view_ids)
    relations = {}
    for n in SOURCE_TABLES:
        if "{" + n + "}" in template:
            view = f"wardstats_src_{n}_{run}"
            t[n].createOrReplaceTempView(view)
            relations[n] = view
    try:
        return spark.sql(render(template, relations))
    finally:
        for view in relations.values():
            spark.catalog.dropTempView(view)


def admission_length_of_stay(t: Tables) -> DataFrame:
    """Per admission row: parsed times, half-up rounded stay, negative and long-stay flags."""
    return run_view(t, "admission_length_of_stay")


def admission_mortality_flags(t: Tables) -> DataFrame:
    """Per admission row: the death flag with a missing flag read as survival."""
    return run_view(t, "admission_mortality_flags")


def admission_icu_flags(t: Tables) -> DataFrame:
    """Per (subject_id, hadm_id): ICU flag, distinct stays, first in, last out, ICU days."""
    return run_view(t, "admission_icu_flags")


def admission_diagnosis_counts(t: Tables) -> DataFrame:
    """Per (subject_id, hadm_id): coded diagnoses, counting non-null codes only."""
    return run_view(t, "admission_diagnosis_counts")


def admission_lab_summary(t: Tables, count_childless: bool = True) -> DataFrame:
    """Per (subject_id, hadm_id): lab events, abnormal, missing values, first and last draw.

    With ``count_childless`` (the view's rule) an admission without labs is
    paired with one empty lab and so shows one missing value; pass False to
    count 0 instead.
    """
    df = run_view(t, "admission_lab_summary")
    if count_childless:
        return df
    return df.withColumn("missing_numeric_lab_value_count",
                         F.when(F.col("lab_event_count") == 0, F.lit(0).cast("bigint"))
                          .otherwise(F.col("missing_numeric_lab_value_count")))


def admissions_summary_view(t: Tables) -> DataFrame:
    """The admission fact table joined from admissions, patients and the five views."""
    return run_view(t, "admissions_summary")


def diagnosis_profile_view(t: Tables) -> DataFrame:
    return run_view(t, "diagnosis_profile")


def lab_item_summary(t: Tables) -> DataFrame:
    return run_view(t, "lab_item_summary")


def data_quality_checks_view_sql(t: Tables) -> DataFrame:
    return run_view(t, "data_quality_checks")


def register_analytics_views(spark: SparkSession, relations: Mapping[str, str],
                             namespace: str = "analytics") -> DataFrame:
    """Create ``namespace`` if missing and create or replace the nine views in it.

    ``relations`` maps each source table to a relation the catalog can
    resolve: a catalog table name or a file path such as
    ``parquet.`/data/hosp/admissions.parquet```.  The views store SQL text,
    so every query reads the current tables.  Returns one row per view with
    the number of rows it returns.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    counts = []
    for name, template in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {render(template, relations)}")
        counts.append(F.struct(
            F.lit(name).alias("view_name"),
            spark.table(f"{namespace}.{name}").select(F.count(F.lit(1))).scalar()
            .alias("row_count")))
    return spark.range(1).select(F.inline(F.array(*counts)))


def parquet_relations(root: str, names=SOURCE_TABLES) -> dict[str, str]:
    """Relations reading ``<root>/<table>.parquet`` directly."""
    root = root.rstrip("/")
    return {n: f"parquet.`{root}/{n}.parquet`" for n in names}
