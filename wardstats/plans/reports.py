"""Report tables: the admission fact table and the published aggregates.

``admissions_summary`` and ``icu_utilization`` are private row-level tables;
the others are aggregates that may be published.  Inputs are a mapping of
table name to DataFrame (see :class:`wardstats.sources.Tables`).

Child tables are aggregated per admission before they are joined, so each
join moves one row per admission rather than every lab or diagnosis row,
and rows without an admission key are dropped before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions import (as_timestamp, duration_days, fill_zero, is_abnormal,
                                 mean_of_hundredths, percent, round_exact, round_scaled,
                                 threshold_flag)
from wardstats.operators.aggregates import exact_sum, sum_or_zero
from wardstats.operators.ordering import metrics_to_rows, sort_report
from wardstats.operators.relational import attach_child_metrics

Tables = Mapping[str, DataFrame]

LONG_LOS_DAYS = 7

ADMISSIONS_SUMMARY_COLUMNS = (
    "subject_id", "hadm_id", "gender", "anchor_age", "admittime", "dischtime", "los_days",
    "long_los_flag", "mortality_flag", "icu_flag", "icu_stay_count", "total_icu_los_days",
    "diagnosis_count", "lab_event_count", "abnormal_lab_count", "missing_lab_value_count",
    "admission_type", "admission_location", "discharge_location", "insurance", "language",
    "marital_status", "race", "anchor_year", "anchor_year_group", "first_icu_intime",
    "last_icu_outtime")

ADMISSION_ATTRIBUTES = ("admission_type", "admission_location", "discharge_location",
                        "insurance", "language", "marital_status", "race")


def typed_admissions(admissions: DataFrame, long_los_days: float = LONG_LOS_DAYS) -> DataFrame:
    """Admissions with parsed times, rounded length of stay and outcome flags."""
    a = admissions.withColumns({
        "admittime": as_timestamp(admissions, "admittime"),
        "dischtime": as_timestamp(admissions, "dischtime"),
    })
    los = round_scaled(duration_days("admittime", "dischtime"))
    return a.withColumns({
        "los_days": los,
        # The threshold is tested on the rounded value.
        "long_los_flag": threshold_flag(los >= F.lit(float(long_los_days))),
        "mortality_flag": fill_zero("hospital_expire_flag", "int"),
    })


def admissions_summary(t: Tables, long_los_days: float = LONG_LOS_DAYS) -> DataFrame:
    """One row per admission record with stay, outcome, ICU, diagnosis and lab measures.

    Repeated admission rows stay repeated, and an admission whose patient
    appears k times appears k times.  Counts and the ICU total default to 0.
    """
    a = typed_admissions(t["admissions"], long_los_days).select(
        "subject_id", "hadm_id", "admittime", "dischtime", "los_days", "long_los_flag",
        "mortality_flag", *ADMISSION_ATTRIBUTES)

    a = attach_child_metrics(
        a, t["diagnoses_icd"].select("hadm_id"), "hadm_id",
        {"diagnosis_count": F.count(F.lit(1))}, zero_fill=["diagnosis_count"])
    a = attach_child_metrics(
        a, t["labevents"].select("hadm_id", "flag", "valuenum"), "hadm_id",
        {"lab_event_count": F.count(F.lit(1)),
         "abnormal_lab_count": F.count_if(is_abnormal("flag")),
         "missing_lab_value_count": F.count_if(F.col("valuenum").isNull())},
        zero_fill=["lab_event_count", "abnormal_lab_count", "missing_lab_value_count"])
    a = attach_child_metrics(
        a, t["icustays"].select("hadm_id", "stay_id", "intime", "outtime", "los"), "hadm_id",
        {"icu_stay_count": F.count_distinct("stay_id"),
         "first_icu_intime": F.min("intime"),
         "last_icu_outtime": F.max("outtime"),
         "total_icu_los_days": exact_sum("los")},
        zero_fill=["icu_stay_count"])
    a = a.withColumns({
        "total_icu_los_days": F.coalesce(F.col("total_icu_los_days"), F.lit(0.0)),
        "icu_flag": threshold_flag(F.col("icu_stay_count") > 0),
    })
    patients = t["patients"].select("subject_id", "gender", "anchor_age", "anchor_year",
                                    "anchor_year_group")
    out = a.join(patients, on="subject_id", how="left")
    return out.select(*ADMISSIONS_SUMMARY_COLUMNS)


def icu_utilization(t: Tables) -> DataFrame:
    """One row per ICU stay record and matching admission row, with rounded ICU days."""
    stays = t["icustays"].select("subject_id", "hadm_id", "stay_id", "intime", "outtime", "los")
    adm = t["admissions"].select("hadm_id", "admission_type", "hospital_expire_flag")
    out = stays.join(adm, on="hadm_id", how="left")
    return out.select("subject_id", "hadm_id", "stay_id", "intime", "outtime",
                      round_scaled("los").alias("icu_los_days"), "admission_type",
                      "hospital_expire_flag")


def outcome_measures():
    """Aggregate expressions shared by the per-type and per-dimension outcome tables."""
    return [
        F.count_distinct("hadm_id").alias("admissions"),
        sum_or_zero("mortality_flag").cast("bigint").alias("hospital_death_admissions"),
        sum_or_zero("long_los_flag").cast("bigint").alias("long_los_admissions"),
        sum_or_zero("icu_flag").cast("bigint").alias("icu_admissions"),
    ]


def with_outcome_rates(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "mortality_rate_pct": percent("hospital_death_admissions", "admissions"),
        "long_los_rate_pct": percent("long_los_admissions", "admissions"),
        "icu_admission_rate_pct": percent("icu_admissions", "admissions"),
    })


def admission_outcomes_summary(summary: DataFrame) -> DataFrame:
    """Outcomes, length of stay statistics and volumes per admission type as stored."""
    g = summary.groupBy("admission_type").agg(
        *outcome_measures(),
        round_scaled(F.median("los_days")).alias("median_los_days"),
        mean_of_hundredths("los_days").alias("average_los_days"),
        sum_or_zero("diagnosis_count").cast("bigint").alias("diagnosis_rows"),
        sum_or_zero("lab_event_count").cast("bigint").alias("lab_events"),
    )
    out = with_outcome_rates(g).select(
        "admission_type", "admissions", "hospital_death_admissions", "long_los_admissions",
        "icu_admissions", "median_los_days", "average_los_days", "diagnosis_rows", "lab_events",
        "mortality_rate_pct", "long_los_rate_pct", "icu_admission_rate_pct")
    return sort_report(out, [("admissions", "desc"), "admission_type"])


def _dictionary_copies(dim: DataFrame, cols) -> DataFrame:
    """Distinct dictionary rows with their number of copies.

    Joining per-key aggregates to this gives the same result as joining
    every fact row to every copy, without moving the fact rows.
    """
    return dim.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))


def diagnosis_profile(t: Tables) -> DataFrame:
    """Rows, distinct admissions and distinct patients per code, version and title.

    Diagnoses are aggregated per (code, version) before the dictionary join;
    codes missing from the dictionary keep a null title.
    """
    agg = t["diagnoses_icd"].groupBy("icd_code", "icd_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("hadm_id").alias("distinct_admissions"),
        F.count_distinct("subject_id").alias("distinct_patients"))
    titles = _dictionary_copies(t["d_icd_diagnoses"], ["icd_code", "icd_version", "long_title"])
    joined = agg.join(titles, on=["icd_code", "icd_version"], how="left")
    out = joined.select(
        "icd_code", "icd_version", "long_title",
        (F.col("rows") * F.coalesce(F.col("__copies"), F.lit(1))).cast("bigint")
        .alias("diagnosis_rows"),
        "distinct_admissions", "distinct_patients")
    return sort_report(out, [("distinct_admissions", "desc"), ("diagnosis_rows", "desc"),
                             "icd_code", "icd_version", "long_title"])


def lab_item_measures(labs: DataFrame) -> DataFrame:
    """Per-itemid lab measures, computed before the dictionary join."""
    return labs.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("lab_event_count"),
        F.count_distinct("hadm_id").alias("distinct_admissions"),
        F.count_distinct("subject_id").alias("distinct_patients"),
        F.count_if(is_abnormal("flag")).alias("abnormal_count"),
        F.count_if(F.col("valuenum").isNull()).alias("missing_numeric_value_count"),
        F.min("charttime").alias("first_charttime"),
        F.max("charttime").alias("last_charttime"))


def with_lab_dictionary(measures: DataFrame, d_labitems: DataFrame) -> DataFrame:
    items = _dictionary_copies(d_labitems, ["itemid", "label", "fluid", "category"])
    j = measures.join(items, on="itemid", how="left")
    m = F.coalesce(F.col("__copies"), F.lit(1))
    return j.withColumns({
        c: (F.col(c) * m).cast("bigint")
        for c in ("lab_event_count", "abnormal_count", "missing_numeric_value_count")
    }).drop("__copies")


def lab_summary(t: Tables) -> DataFrame:
    """Volume, reach, abnormal and missing results, time range and two rates per lab test.

    Labs without an admission are included.
    """
    j = with_lab_dictionary(lab_item_measures(t["labevents"]), t["d_labitems"])
    out = j.select(
        "itemid", "label", "fluid", "category", "lab_event_count", "distinct_admissions",
        "distinct_patients", "abnormal_count", "missing_numeric_value_count", "first_charttime",
        "last_charttime",
        percent("abnormal_count", "lab_event_count").alias("abnormal_rate_pct"),
        percent("missing_numeric_value_count", "lab_event_count")
        .alias("missing_numeric_value_rate_pct"))
    return sort_report(out, [("lab_event_count", "desc"), "itemid"])


def icu_utilization_summary(icu: DataFrame, deaths: str = "stays") -> DataFrame:
    """ICU stays, admissions, ICU day statistics, deaths and mortality per admission type.

    ``deaths="stays"`` sums the death flag over stays (an admission with two
    stays counts twice, so the rate can pass 100); ``deaths="admissions"``
    counts each dying admission once.
    """
    if deaths == "stays":
        death_expr = sum_or_zero("hospital_expire_flag").cast("bigint")
    elif deaths == "admissions":
        death_expr = F.count_distinct(
            F.when(F.col("hospital_expire_flag") == 1, F.col("hadm_id")))
    else:
        raise ValueError("deaths must be 'stays' or 'admissions'")
    g = icu.groupBy("admission_type").agg(
        F.count_distinct("stay_id").alias("icu_stays"),
        F.count_distinct("hadm_id").alias("distinct_admissions"),
        round_scaled(F.median("icu_los_days")).alias("median_icu_los_days"),
        mean_of_hundredths("icu_los_days").alias("average_icu_los_days"),
        death_expr.alias("hospital_death_admissions"))
    out = g.withColumn("icu_mortality_rate_pct",
                       percent("hospital_death_admissions", "distinct_admissions"))
    return sort_report(out, [("icu_stays", "desc"), "admission_type"])


def icu_deaths_per_admission(icu: DataFrame) -> DataFrame:
    """ICU summary per admission type counting each dying admission once."""
    return icu_utilization_summary(icu, deaths="admissions").select(
        "admission_type", "icu_stays", "distinct_admissions", "hospital_death_admissions",
        "icu_mortality_rate_pct")


# Headline metrics in publication order, with their definitions.
KPI_DEFINITIONS = {
    "patients": "Rows in the patients table",
    "admissions": "Rows in the admissions table",
    "icu_stays": "Rows in the ICU stays table",
    "diagnosis_rows": "Rows in the diagnoses table",
    "lab_events": "Rows in the lab events table",
    "hospital_death_admissions": "Admission records whose in-hospital death flag is set",
    "mortality_rate_pct": "In-hospital deaths per 100 admission rows",
    "median_los_days": "Median length of stay in days over admissions with known times",
    "long_los_admissions": "Admission records with a rounded stay of at least 7 days",
    "long_los_rate_pct": "Long stays per 100 admission rows",
    "icu_admissions": "Admission records with at least one ICU stay",
}


def kpi_values(t: Tables, summary: DataFrame) -> DataFrame:
    """The eleven headline metrics as one wide row.

    Each metric is a scalar subquery over its own table, so no table is
    joined to another and each scan reads only the columns it needs.
    """
    def rows(name):
        return t[name].select(F.count(F.lit(1)).cast("double")).scalar()

    # All summary measures come from one pass over the fact table.
    s = summary.select(F.struct(
        sum_or_zero("mortality_flag").cast("double").alias("deaths"),
        sum_or_zero("long_los_flag").cast("double").alias("long_stays"),
        sum_or_zero("icu_flag").cast("double").alias("icu"),
        F.median("los_days").alias("median_los"))).scalar()
    n_adm = rows("admissions")
    deaths, long_stays = s.getField("deaths"), s.getField("long_stays")
    one = t["admissions"].sparkSession.range(1)
    return one.select(
        rows("patients").alias("patients"),
        n_adm.alias("admissions"),
        rows("icustays").alias("icu_stays"),
        rows("diagnoses_icd").alias("diagnosis_rows"),
        rows("labevents").alias("lab_events"),
        deaths.alias("hospital_death_admissions"),
        percent(deaths, n_adm).alias("mortality_rate_pct"),
        round_exact(s.getField("median_los")).alias("median_los_days"),
        long_stays.alias("long_los_admissions"),
        percent(long_stays, n_adm).alias("long_los_rate_pct"),
        s.getField("icu").alias("icu_admissions"),
    )


def hospital_kpis(t: Tables, summary: DataFrame) -> DataFrame:
    """Eleven headline metrics as (metric, value, definition) rows."""
    return metrics_to_rows(kpi_values(t, summary), KPI_DEFINITIONS)
