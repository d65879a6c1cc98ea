"""Data-quality jobs over the raw tables.

Checks count issues and never fail a run.  Two forms exist: the report form
(fourteen checks with a PASS/WARN status) and the view form (seven checks,
where duplicates count key values and null keys are always orphans).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.functions import any_null, duration_hours, parse_timestamp, percent
from wardstats.operators.aggregates import sum_or_zero, surplus_rows
from wardstats.operators.ordering import stack_results
from wardstats.operators.quality import CheckResult, orphan_count, orphan_key_counts, run_checks
from wardstats.sources.contracts import COLUMN_ORDER, TABLE_NAMES

Tables = Mapping[str, DataFrame]

# Natural key of each raw table, as (table, key columns).
NATURAL_KEYS = {
    "patients": ("subject_id",),
    "admissions": ("hadm_id",),
    "diagnoses_icd": ("hadm_id", "seq_num"),
    "d_icd_diagnoses": ("icd_code", "icd_version"),
    "labevents": ("labevent_id",),
    "d_labitems": ("itemid",),
    "transfers": ("transfer_id",),
    "icustays": ("stay_id",),
}

# Child-to-parent relations checked for orphans: (relation, child, parent, key).
RELATIONS = (
    ("admissions.subject_id->patients", "admissions", "patients", "subject_id"),
    ("diagnoses_icd.hadm_id->admissions", "diagnoses_icd", "admissions", "hadm_id"),
    ("labevents.hadm_id->admissions", "labevents", "admissions", "hadm_id"),
    ("labevents.itemid->d_labitems", "labevents", "d_labitems", "itemid"),
    ("transfers.hadm_id->admissions", "transfers", "admissions", "hadm_id"),
    ("icustays.hadm_id->admissions", "icustays", "admissions", "hadm_id"),
)


def admission_time_columns(admissions: DataFrame) -> DataFrame:
    """Admissions with both raw texts and both parsed times side by side."""
    return admissions.select(
        "subject_id", "hadm_id",
        F.col("admittime").cast("string").alias("admittime_text"),
        F.col("dischtime").cast("string").alias("dischtime_text"),
        parse_timestamp(F.col("admittime").cast("string")).alias("admit_ts"),
        parse_timestamp(F.col("dischtime").cast("string")).alias("disch_ts"))


def data_quality_checks(t: Tables, summary: DataFrame) -> DataFrame:
    """Fourteen checks with issue counts and PASS or WARN status."""
    spark = t["admissions"].sparkSession
    patients_dup = t["patients"].select(surplus_rows(t["patients"], "subject_id")).scalar()
    adm = admission_time_columns(t["admissions"])
    a = adm.select(F.struct(
        surplus_rows(adm, "hadm_id").alias("dup"),
        F.count_if(any_null(["subject_id", "hadm_id"])).alias("missing_ids"),
        F.count_if(any_null(["admittime_text", "dischtime_text"])).alias("missing_dates"),
        F.count_if(any_null(["admit_ts", "disch_ts"])).alias("invalid_dates"),
        F.count_if(F.col("disch_ts") < F.col("admit_ts")).alias("negative_los"),
    )).scalar()
    lab = lab_checks(t).scalar()
    checks = [
        (CheckResult("duplicate_subject_id", "patients",
                     "Patient rows beyond the first per subject_id"), patients_dup),
        (CheckResult("duplicate_hadm_id", "admissions",
                     "Admission rows beyond the first per hadm_id"), a.getField("dup")),
        (CheckResult("missing_required_ids", "admissions",
                     "Admission rows without subject_id or hadm_id"), a.getField("missing_ids")),
        (CheckResult("missing_admission_dates", "admissions",
                     "Admission rows whose admit or discharge text is empty"),
         a.getField("missing_dates")),
        (CheckResult("invalid_admission_dates", "admissions",
                     "Admission rows whose admit or discharge time is missing or unparseable"),
         a.getField("invalid_dates")),
        (CheckResult("impossible_negative_los", "admissions",
                     "Admission rows discharged before they were admitted"),
         a.getField("negative_los")),
        (CheckResult("orphan_admission_subject_id", "admissions",
                     "Admission rows whose subject_id has no patient"),
         orphan_count(t["admissions"], t["patients"], ["subject_id"], "match")),
        (CheckResult("orphan_diagnosis_hadm_id", "diagnoses_icd",
                     "Diagnosis rows whose hadm_id has no admission"),
         orphan_count(t["diagnoses_icd"], t["admissions"], ["hadm_id"], "match")),
        (CheckResult("orphan_lab_hadm_id", "labevents",
                     "Lab rows with an hadm_id that has no admission"),
         lab.getField("orphan_hadm")),
        (CheckResult("orphan_lab_itemid", "labevents",
                     "Lab rows whose itemid is not in the lab dictionary"),
         lab.getField("orphan_item")),
        (CheckResult("orphan_transfer_hadm_id", "transfers",
                     "Transfer rows with an hadm_id that has no admission"),
         orphan_count(t["transfers"], t["admissions"], ["hadm_id"], "ignore")),
        (CheckResult("orphan_icu_hadm_id", "icustays",
                     "ICU stay rows whose hadm_id has no admission"),
         orphan_count(t["icustays"], t["admissions"], ["hadm_id"], "match")),
        (CheckResult("missing_lab_numeric_value", "labevents",
                     "Lab rows without a numeric value; monitored, not an error"),
         lab.getField("missing")),
        (CheckResult("long_los_threshold_check", "admissions_summary",
                     "Admission records with a stay of 7 days or more; monitored"),
         summary.select(sum_or_zero("long_los_flag")).scalar()),
    ]
    return run_checks(spark, checks, with_status=True)


def lab_checks(t: Tables) -> DataFrame:
    """The three lab checks from one pass over the lab table.

    Labs are counted per hadm_id and, in the same pass, per itemid.  The first
    counts are matched to the admission keys (a null hadm_id is never an
    orphan), the second to the lab dictionary (a null itemid matches only a
    null dictionary key).  One aggregate returns a struct of the missing-value,
    orphan-admission and orphan-test counts.
    """
    counts = t["labevents"].groupingSets([["hadm_id"], ["itemid"]], "hadm_id", "itemid").agg(
        (F.grouping("hadm_id") == 1).alias("per_item"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("valuenum").isNull()).alias("missing"))
    adm = t["admissions"].select(F.col("hadm_id").alias("__adm"), F.lit(True).alias("has_adm")).distinct()
    items = t["d_labitems"].select(F.col("itemid").alias("__item"), F.lit(True).alias("has_item")).distinct()
    j = (counts.join(adm, counts["hadm_id"] == adm["__adm"], "left")
               .join(items, counts["itemid"].eqNullSafe(items["__item"]), "left"))
    orphan_hadm = ~F.col("per_item") & F.col("hadm_id").isNotNull() & F.col("has_adm").isNull()
    orphan_item = F.col("per_item") & F.col("has_item").isNull()
    return j.select(F.struct(
        sum_or_zero(F.when(~F.col("per_item"), F.col("missing"))).cast("bigint").alias("missing"),
        sum_or_zero(F.when(orphan_hadm, F.col("rows"))).cast("bigint").alias("orphan_hadm"),
        sum_or_zero(F.when(orphan_item, F.col("rows"))).cast("bigint").alias("orphan_item")))


def icu_stays_outside_admission(t: Tables) -> DataFrame:
    """ICU stays that start before their admission or end after its discharge.

    The admission window of an hadm_id is its earliest parseable admission
    time and latest parseable discharge time.  Each stay counts once; stays
    without a matching admission are left to the orphan checks.  Hours
    outside the window are reported on each side (0 when inside).
    """
    adm = admission_time_columns(t["admissions"]).groupBy("hadm_id").agg(
        F.min("admit_ts").alias("admittime"), F.max("disch_ts").alias("dischtime"))
    stays = t["icustays"].select("stay_id", "hadm_id", "intime", "outtime").dropDuplicates()
    j = stays.join(adm, on="hadm_id", how="inner")
    before = F.col("intime") < F.col("admittime")
    after = F.col("outtime") > F.col("dischtime")
    return j.filter(before | after).select(
        "stay_id", "hadm_id", "intime", "outtime", "admittime", "dischtime",
        F.when(before, duration_hours("intime", "admittime")).otherwise(F.lit(0.0))
        .alias("hours_before_admission"),
        F.when(after, duration_hours("dischtime", "outtime")).otherwise(F.lit(0.0))
        .alias("hours_after_discharge"))


def duplicated_key_values(df: DataFrame, key: str):
    """Scalar: key values occurring in more than one row, null being one value."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.count_if(F.col("n") > 1)).scalar()


def data_quality_checks_view(t: Tables) -> DataFrame:
    """Seven view-form checks: duplicated keys, bad dates and four orphan counts."""
    spark = t["admissions"].sparkSession
    adm = admission_time_columns(t["admissions"])
    bad_dates = adm.select(F.count_if(
        any_null(["admit_ts", "disch_ts"]) | (F.col("disch_ts") < F.col("admit_ts")))).scalar()
    checks = [
        (CheckResult("duplicate_subject_id", "patients",
                     "subject_id values appearing in more than one patient row"),
         duplicated_key_values(t["patients"], "subject_id")),
        (CheckResult("duplicate_hadm_id", "admissions",
                     "hadm_id values appearing in more than one admission row"),
         duplicated_key_values(t["admissions"], "hadm_id")),
        (CheckResult("invalid_or_missing_admission_dates", "admissions",
                     "Admission rows with a missing, unparseable or reversed time"), bad_dates),
        (CheckResult("orphan_admission_subject_id", "admissions",
                     "Admission rows without a matching patient"),
         orphan_count(t["admissions"], t["patients"], ["subject_id"], "orphan")),
        (CheckResult("orphan_diagnosis_hadm_id", "diagnoses_icd",
                     "Diagnosis rows without a matching admission"),
         orphan_count(t["diagnoses_icd"], t["admissions"], ["hadm_id"], "orphan")),
        (CheckResult("orphan_lab_hadm_id", "labevents",
                     "Lab rows with an hadm_id but no matching admission"),
         orphan_count(t["labevents"], t["admissions"], ["hadm_id"], "ignore")),
        (CheckResult("orphan_icu_hadm_id", "icustays",
                     "ICU stay rows without a matching admission"),
         orphan_count(t["icustays"], t["admissions"], ["hadm_id"], "orphan")),
    ]
    return run_checks(spark, checks, with_status=False)


def admission_date_issues(t: Tables) -> DataFrame:
    """Every admission row with a missing, unparseable or reversed time, with the reason."""
    a = admission_time_columns(t["admissions"])
    missing = any_null(["admittime_text", "dischtime_text"])
    unparseable = ((F.col("admittime_text").isNotNull() & F.col("admit_ts").isNull())
                   | (F.col("dischtime_text").isNotNull() & F.col("disch_ts").isNull()))
    issue = (F.when(missing, F.lit("missing"))
              .when(unparseable, F.lit("unparseable"))
              .when(F.col("disch_ts") < F.col("admit_ts"), F.lit("negative_los")))
    return (a.withColumn("issue", issue).filter(F.col("issue").isNotNull())
             .select("subject_id", "hadm_id", "admittime_text", "dischtime_text", "issue"))


# Tables with a single-column natural key, checked for repeated key values.
SINGLE_KEYS = (("patients", "subject_id"), ("admissions", "hadm_id"),
               ("labevents", "labevent_id"), ("d_labitems", "itemid"),
               ("transfers", "transfer_id"), ("icustays", "stay_id"))


def _null_safe_on(left: DataFrame, right: DataFrame, key) -> "F.Column":
    cond = None
    for k in key:
        part = left[k].eqNullSafe(right[f"__k_{k}"])
        cond = part if cond is None else cond & part
    return cond


def key_profile(df: DataFrame, key, cols) -> tuple[DataFrame, DataFrame]:
    """Per-key row counts, and copies with distinct whole rows for repeated keys.

    Only the key columns are shuffled for every row (combined map-side);
    whole rows are compared only for keys that occur more than once, found
    with a semi join against the repeated keys.  Null is a key value.
    """
    key = list(key)
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    repeated = counts.filter(F.col("copies") > 1)
    marks = repeated.select(*[F.col(k).alias(f"__k_{k}") for k in key])
    rows = df.select(*cols)
    rows = rows.join(marks, _null_safe_on(rows, marks, key), "left_semi")
    versions = (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
                    .groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows")))
    v = versions.select(*[F.col(k).alias(f"__k_{k}") for k in key], "distinct_rows")
    dup = repeated.join(v, _null_safe_on(repeated, v, key), "left").drop(
        *[f"__k_{k}" for k in key])
    return counts, dup


def duplicate_key_report(t: Tables) -> DataFrame:
    """Key values occurring more than once per table, with copies and distinct versions."""
    frames = []
    for table, key in SINGLE_KEYS:
        df = t[table]
        cols = [c for c in COLUMN_ORDER[table] if c in df.columns]
        _, dup = key_profile(df, [key], cols)
        frames.append(dup.select(
            F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
            F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint")))
    return stack_results(frames)


def key_uniqueness_summary(t: Tables) -> DataFrame:
    """Rows, distinct keys, surplus rows and exact repeat rows per table.

    Rows with a key seen once are distinct whole rows by definition, so
    exact repeats are counted among the repeated keys only.
    """
    frames = []
    for table, key in NATURAL_KEYS.items():
        df = t[table]
        cols = [c for c in COLUMN_ORDER[table] if c in df.columns]
        counts, dup = key_profile(df, key, cols)
        repeats = dup.select(
            sum_or_zero(F.col("copies") - F.col("distinct_rows")).cast("bigint")).scalar()
        frames.append(counts.agg(
            sum_or_zero("copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
        ).select(
            F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
            "row_count", "distinct_keys",
            (F.col("row_count") - F.col("distinct_keys")).alias("surplus_rows"),
            repeats.alias("exact_repeat_rows")))
    return stack_results(frames)


def orphan_records(t: Tables) -> DataFrame:
    """Non-null child key values with no parent, per relation, with their row counts."""
    frames = []
    for relation, child, parent, key in RELATIONS:
        o = orphan_key_counts(t[child], t[parent], [key], "ignore")
        frames.append(o.select(F.lit(relation).alias("relation"),
                               F.col(key).cast("bigint").alias("key_value"),
                               F.col("__rows").cast("bigint").alias("orphan_rows")))
    return stack_results(frames)


def quarantined_orphans(spark: SparkSession, out: str) -> DataFrame:
    """The result of :func:`orphan_records`, counted from a written quarantine."""
    rows = spark.read.schema("key_value bigint, row_json string, relation string").parquet(f"{out}/quarantine")
    return rows.groupBy("relation", "key_value").agg(F.count(F.lit(1)).alias("orphan_rows"))


def orphan_child_rows(t: Tables) -> DataFrame:
    """The child rows behind :func:`orphan_records`, tagged by relation, for quarantine."""
    frames = []
    for relation, child, parent, key in RELATIONS:
        c = t[child].filter(F.col(key).isNotNull())
        p = t[parent].select(key).distinct()
        rows = c.join(p, on=key, how="left_anti")
        frames.append(rows.select(
            F.lit(relation).alias("relation"), F.col(key).cast("bigint").alias("key_value"),
            F.to_json(F.struct(*c.columns)).alias("row_json")))
    return stack_results(frames)


def missing_value_profile(t: Tables, names=TABLE_NAMES) -> DataFrame:
    """Rows, nulls and null rate for every column of every raw table.

    Each table is scanned once: one aggregate counts the nulls of all its
    columns, and the wide row is turned into one row per column.
    """
    frames = []
    for table in names:
        df = t[table]
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}")
                        for i, c in enumerate(cols)])
        long = wide.select(F.col("__rows").alias("row_count"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_count"))
            for i, c in enumerate(cols)])))
        frames.append(long.select(
            F.lit(table).alias("table_name"), "column_name", "row_count", "null_count",
            percent("null_count", "row_count").alias("null_rate_pct")))
    return stack_results(frames)


# A whole result text that is a plain number, and one that states a detection limit.
_NUMBER = r"[+-]?[0-9]+([.][0-9]+)?"


def nonnumeric_lab_causes(labevents: DataFrame) -> DataFrame:
    """Per lab test, why results have no numeric value.

    ``absent``: no text, or a blank or underscores in its place; ``number``: a
    number that was lost on the way; ``limit``: below or above what the test
    can measure; ``words``: any other text.  The rate is the share of all
    results of the test.  Causes sum to the test's missing numeric values.
    """
    text = F.trim(F.coalesce("value", F.lit("")))
    cause = (F.when(text.rlike(r"^_*\z"), "absent")
             .when(text.rlike(rf"^{_NUMBER}\z"), "number")
             .when(text.rlike(rf"^[<>]=? *{_NUMBER}\z"), "limit").otherwise("words"))
    # Numeric results keep a null cause, so that one pass gives parts and totals.
    counts = (labevents.withColumn("cause", F.when(F.col("valuenum").isNull(), cause))
              .groupBy("itemid", "cause").agg(F.count(F.lit(1)).alias("results")))
    total = F.sum("results").over(Window.partitionBy("itemid"))
    return (counts.withColumn("rate_pct", percent(F.col("results"), total))
            .filter(F.col("cause").isNotNull()))


def dedup_labevents(labevents: DataFrame) -> DataFrame:
    """One row per distinct whole lab row; copies sharing labevent_id are identical."""
    return labevents.distinct()


def conform_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions with admit, discharge and death times parsed; other columns unchanged."""
    times = ("admittime", "dischtime", "deathtime")
    cols = [c for c in COLUMN_ORDER["admissions"] if c in admissions.columns]
    return admissions.select(*[
        parse_timestamp(F.col(c).cast("string")).alias(c) if c in times else F.col(c)
        for c in cols])


def write_conformed_admissions(admissions: DataFrame, out: str) -> DataFrame:
    """Write typed admissions to ``<out>/admissions`` and rows with unparseable time
    text, raw, to ``<out>/quarantine``; return the typed table as written."""
    spark = admissions.sparkSession
    admission_time_quarantine(admissions).write.mode("errorifexists").parquet(f"{out}/quarantine")
    conform_admissions(admissions).write.mode("errorifexists").parquet(f"{out}/admissions")
    return spark.read.parquet(f"{out}/admissions")


def write_dedup_labevents(labevents: DataFrame, out: str) -> DataFrame:
    """Write the deduplicated lab table to ``<out>/labevents`` and return it as written."""
    dedup_labevents(labevents).write.mode("errorifexists").parquet(f"{out}/labevents")
    return labevents.sparkSession.read.parquet(f"{out}/labevents")


def write_orphan_quarantine(t: Tables, out: str) -> None:
    """Write the orphan child rows, partitioned by relation, to ``<out>/quarantine``."""
    orphan_child_rows(t).write.mode("errorifexists").partitionBy("relation").parquet(
        f"{out}/quarantine")


def admission_time_quarantine(admissions: DataFrame) -> DataFrame:
    """Admission rows holding timestamp text that does not parse, with the raw text."""
    times = [c for c in ("admittime", "dischtime", "deathtime") if c in admissions.columns]
    bad = F.lit(False)
    for c in times:
        text = F.col(c).cast("string")
        bad = bad | (text.isNotNull() & parse_timestamp(text).isNull())
    return admissions.filter(bad)
