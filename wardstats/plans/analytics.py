"""Analytic jobs on the raw tables: readmissions, episodes, ICU periods,
census, lab timing and consistency, diagnosis co-occurrence, patient flow
and the reconciliation of the report and view forms.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions import (duration_days, duration_hours, duration_minutes,
                                 duration_seconds, is_abnormal,
                                 parse_timestamp, percent, threshold_flag)
from wardstats.operators.aggregates import sum_or_zero
from wardstats.operators.graph import stationary_distribution
from wardstats.operators.intervals import (merge_intervals, next_in_order, next_strictly_after,
                                            start_new_group)

Tables = Mapping[str, DataFrame]


def admission_spans(admissions: DataFrame, require_order: bool = False) -> DataFrame:
    """One row per hadm_id with a patient and two parseable times.

    A hadm_id listed in several rows takes its earliest admission and latest
    discharge (and its smallest subject_id).
    """
    a = admissions.select(
        "subject_id", "hadm_id",
        parse_timestamp(F.col("admittime").cast("string")).alias("admittime"),
        parse_timestamp(F.col("dischtime").cast("string")).alias("dischtime"))
    a = a.filter(F.col("subject_id").isNotNull() & F.col("admittime").isNotNull()
                 & F.col("dischtime").isNotNull())
    if require_order:
        a = a.filter(F.col("dischtime") >= F.col("admittime"))
    return a.groupBy("hadm_id").agg(F.min("subject_id").alias("subject_id"),
                                    F.min("admittime").alias("admittime"),
                                    F.max("dischtime").alias("dischtime"))


def readmissions_30d(admissions: DataFrame, window_days: float = 30.0) -> DataFrame:
    """Each admission's next admission of the same patient and a 30-day readmission flag."""
    spans = admission_spans(admissions)
    nxt = next_strictly_after(spans, ["subject_id"], "admittime", "hadm_id", ["admittime"])
    days = duration_days("dischtime", "next_admittime")
    return nxt.select(
        "subject_id", "hadm_id", "admittime", "dischtime", "next_hadm_id",
        days.alias("days_to_next"),
        threshold_flag((days >= 0) & (days <= F.lit(window_days))).alias("readmitted_30d"))


def icu_readmission_30d(admissions: DataFrame, icustays: DataFrame,
                        window_days: float = 30.0) -> DataFrame:
    """For each admission that used the ICU: whether the patient's next admission began
    within 30 days of discharge and used the ICU too.

    Admissions and next admissions follow :func:`readmissions_30d`; an
    admission used the ICU when icustays holds a stay for its hadm_id.
    """
    icu = (icustays.filter(F.col("hadm_id").isNotNull()).select("hadm_id").distinct()
                   .withColumn("__icu", F.lit(True)))
    nxt = readmissions_30d(admissions, window_days)
    with_icu = nxt.join(icu, "hadm_id", "inner")
    next_icu = icu.select(F.col("hadm_id").alias("next_hadm_id"),
                          F.col("__icu").alias("__next_icu"))
    j = with_icu.join(next_icu, "next_hadm_id", "left")
    next_has_icu = threshold_flag(F.col("__next_icu").isNotNull())
    return j.select("subject_id", "hadm_id", "dischtime", "next_hadm_id", "days_to_next",
                    next_has_icu.alias("next_has_icu"),
                    threshold_flag((F.col("readmitted_30d") == 1) & F.col("__next_icu").isNotNull())
                    .alias("icu_readmitted_30d"))


def care_episodes(admissions: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Link a patient's admissions into episodes when a new one starts within
    ``gap_hours`` of the latest discharge so far in the episode."""
    spans = admission_spans(admissions, require_order=True)
    islands = start_new_group(spans, ["subject_id"], ["admittime", "hadm_id"],
                              "admittime", "dischtime",
                              gap=F.expr(f"INTERVAL {int(gap_hours)} HOURS"))
    return islands.groupBy("subject_id", "__island").agg(
        F.min("admittime").alias("episode_start"),
        F.max("dischtime").alias("episode_end"),
        F.count(F.lit(1)).alias("admissions"),
        F.min_by("hadm_id", F.struct("admittime", "hadm_id")).alias("first_hadm_id"),
    ).drop("__island")


def merged_icu_intervals(icustays: DataFrame) -> DataFrame:
    """Continuous ICU periods per admission from overlapping or touching stays."""
    stays = (icustays.select("subject_id", "hadm_id", "stay_id", "intime", "outtime")
                     .filter(F.col("outtime").isNotNull()).dropDuplicates())
    merged = merge_intervals(stays, ["hadm_id"], "intime", "outtime",
                             [F.min("subject_id").alias("subject_id"),
                              F.count_distinct("stay_id").alias("stays")])
    return merged.select("hadm_id", "period_start", "subject_id", "period_end", "stays",
                         duration_days("period_start", "period_end").alias("icu_days"))


def icu_bounceback_72h(icustays: DataFrame, hours: float = 72.0) -> DataFrame:
    """Whether each ICU stay is followed by another stay of the same admission within 72 hours."""
    stays = icustays.select("hadm_id", "stay_id", "intime", "outtime").dropDuplicates()
    nxt = next_strictly_after(stays, ["hadm_id"], "intime", "stay_id", ["intime"])
    gap = duration_hours("outtime", "next_intime")
    return nxt.filter(F.col("outtime").isNotNull()).select(
        "stay_id", "hadm_id", "next_stay_id", gap.alias("hours_to_next"),
        threshold_flag((gap >= 0) & (gap <= F.lit(hours))).alias("bounceback_72h"))


def careunit_daily_census(transfers: DataFrame) -> DataFrame:
    """Patients present and patient-hours per care unit and calendar day.

    Each stay in a unit becomes one row per calendar day it touches, so the
    work grows with stay-days, and the day rows are aggregated map-side.
    """
    tr = (transfers.select("transfer_id", "subject_id", "careunit", "intime", "outtime")
                   .filter(F.col("careunit").isNotNull() & F.col("outtime").isNotNull()
                           & (F.col("outtime") > F.col("intime")))
                   .dropDuplicates(["transfer_id"]))
    last_day = F.to_date(F.col("outtime") - F.expr("INTERVAL 1 MICROSECOND"))
    days = tr.withColumn("day", F.explode(F.sequence(F.to_date("intime"), last_day,
                                                     F.expr("INTERVAL 1 DAY"))))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    covered = duration_seconds(F.greatest(F.col("intime"), day_start),
                               F.least(F.col("outtime"), day_end))
    # Whole decimal seconds sum exactly, in any order.
    return days.groupBy("careunit", "day").agg(
        F.count_distinct("subject_id").alias("patients_present"),
        (F.sum(covered).cast("double") / F.lit(3600.0)).alias("patient_hours"))


def careunit_length_of_stay(transfers: DataFrame) -> DataFrame:
    """Per care unit: stays, patients, total hours and exact median and 90th percentile hours.

    A stay is a transfer row with a unit and a positive duration; rows
    sharing a transfer_id count once.  Equal durations are collapsed into
    weighted values before the percentile, so a busy unit's buffer holds
    its distinct durations, not its rows.
    """
    tr = (transfers.select("transfer_id", "subject_id", "careunit", "intime", "outtime")
                   .filter(F.col("careunit").isNotNull() & F.col("outtime").isNotNull()
                           & (F.col("outtime") > F.col("intime")))
                   .dropDuplicates(["transfer_id"])
                   .withColumn("seconds", duration_seconds("intime", "outtime"))
                   .withColumn("hours", F.col("seconds").cast("double") / F.lit(3600.0)))
    per_unit = tr.groupBy("careunit").agg(
        F.count(F.lit(1)).alias("stays"), F.count_distinct("subject_id").alias("patients"),
        (F.sum("seconds").cast("double") / F.lit(3600.0)).alias("total_hours"))
    weighted = tr.groupBy("careunit", "hours").agg(F.count(F.lit(1)).alias("w"))
    pct = weighted.groupBy("careunit").agg(
        F.percentile(F.col("hours"), F.lit([0.5, 0.9]), F.col("w")).alias("p"))
    return per_unit.join(pct, "careunit").select(
        "careunit", "stays", "patients", "total_hours", F.col("p")[0].alias("median_hours"),
        F.col("p")[1].alias("p90_hours"))


def admission_lab_value_trends(labevents: DataFrame) -> DataFrame:
    """Per admission and test: first, last, lowest and highest numeric result and the change.

    Only results with an admission and a numeric value count, each result
    once.  First and last follow (charttime, labevent_id), so equal draw
    times resolve the same way every run.  One aggregation keyed by
    (hadm_id, itemid) does the work; the keys spread evenly even when one
    test is very common.
    """
    labs = (labevents.filter(F.col("hadm_id").isNotNull() & F.col("valuenum").isNotNull())
                     .select("labevent_id", "hadm_id", "itemid", "charttime", "valuenum")
                     .dropDuplicates(["labevent_id"]))
    order = F.struct("charttime", "labevent_id")
    g = labs.groupBy("hadm_id", "itemid").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min(order).alias("__first"), F.max(order).alias("__last"),
        F.min_by("valuenum", order).alias("first_value"),
        F.max_by("valuenum", order).alias("last_value"),
        F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value"))
    return g.select("hadm_id", "itemid", "n_values",
                    F.col("__first.charttime").alias("first_charttime"), "first_value",
                    F.col("__last.charttime").alias("last_charttime"), "last_value",
                    "min_value", "max_value",
                    (F.col("last_value") - F.col("first_value")).alias("change"))


def lab_flag_consistency(labevents: DataFrame) -> DataFrame:
    """Per test: results outside the reference range left unflagged, and flagged results inside it."""
    checked = labevents.filter(F.col("valuenum").isNotNull() & F.col("ref_range_lower").isNotNull()
                               & F.col("ref_range_upper").isNotNull())
    out_of_range = ((F.col("valuenum") < F.col("ref_range_lower"))
                    | (F.col("valuenum") > F.col("ref_range_upper")))
    flagged = is_abnormal("flag")
    return checked.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(out_of_range).alias("out_of_range_rows"),
        F.count_if(flagged).alias("flagged_rows"),
        F.count_if(out_of_range & ~flagged).alias("unflagged_out_of_range"),
        F.count_if(flagged & ~out_of_range).alias("flagged_in_range"))


def diagnosis_pair_counts(diagnoses: DataFrame, min_admissions: int = 5) -> DataFrame:
    """Unordered pairs of codes held together by at least ``min_admissions`` admissions.

    A pair can only reach the threshold if both of its codes do, so codes
    below it are removed before the self join on hadm_id.  Only distinct
    (admission, code) rows take part, and adaptive execution splits an
    admission that holds an unusual share of rows across tasks.
    """
    codes = (diagnoses.filter(F.col("hadm_id").isNotNull() & F.col("icd_code").isNotNull())
                      .select("hadm_id", "icd_code", "icd_version").distinct())
    frequent = (codes.groupBy("icd_code", "icd_version").agg(F.count(F.lit(1)).alias("n"))
                     .filter(F.col("n") >= min_admissions).select("icd_code", "icd_version"))
    kept = codes.join(frequent, on=["icd_code", "icd_version"], how="left_semi")
    a = kept.select("hadm_id", F.col("icd_code").alias("code_a"),
                    F.col("icd_version").alias("version_a"))
    b = kept.select("hadm_id", F.col("icd_code").alias("code_b"),
                    F.col("icd_version").alias("version_b"))
    pairs = a.join(b, on="hadm_id").filter(
        F.struct("code_a", "version_a") < F.struct("code_b", "version_b"))
    return (pairs.groupBy("code_a", "version_a", "code_b", "version_b")
                 .agg(F.count(F.lit(1)).alias("admissions"))
                 .filter(F.col("admissions") >= min_admissions))


def lab_turnaround_times(labevents: DataFrame, late_minutes: float = 1440.0) -> DataFrame:
    """Median, 90th percentile and share over a day late of draw-to-result minutes per test."""
    results = (labevents.filter(F.col("storetime").isNotNull())
                        .select("labevent_id", "itemid",
                                duration_minutes("charttime", "storetime").alias("minutes"))
                        .dropDuplicates(["labevent_id"]))
    # Equal turnaround values collapse to one weighted row per test before
    # the exact percentile, so a busy test's buffer holds distinct values only.
    weighted = results.groupBy("itemid", "minutes").agg(F.count(F.lit(1)).alias("w"))
    g = weighted.groupBy("itemid").agg(
        F.sum("w").alias("n_results"),
        F.percentile(F.col("minutes"), F.lit([0.5, 0.9]), F.col("w")).alias("p"),
        sum_or_zero(F.when(F.col("minutes") > late_minutes, F.col("w"))).alias("late"))
    return g.select("itemid", F.col("n_results").cast("bigint"),
                    F.col("p")[0].alias("median_minutes"), F.col("p")[1].alias("p90_minutes"),
                    percent("late", "n_results").alias("late_pct"))


def careunit_transition_shares(transfers: DataFrame, damping: float = 0.85) -> DataFrame:
    """Long-run share of patient flow per care unit (damped stationary distribution).

    Consecutive transfers of an admission give unit-to-unit moves, which are
    counted per unit pair; joins and sums over these counts give the shares.
    """
    tr = (transfers.filter(F.col("hadm_id").isNotNull() & F.col("careunit").isNotNull())
                   .select("hadm_id", "transfer_id", "careunit", "intime")
                   .dropDuplicates(["transfer_id"]))
    steps = next_in_order(tr, ["hadm_id"], "intime", "transfer_id", ["careunit"])
    moves = (steps.filter(F.col("next_transfer_id").isNotNull())
                  .groupBy(F.col("careunit").alias("u"), F.col("next_careunit").alias("v"))
                  .agg(F.count(F.lit(1)).alias("moves")))
    states = tr.select(F.col("careunit").alias("state")).distinct()
    shares = stationary_distribution(moves, states, damping)
    return shares.select(F.col("state").alias("careunit"), "share")


def patient_utilization(t: Tables) -> DataFrame:
    """Per patient: admissions, in-hospital death, ICU admissions, admission span and lab events."""
    adm = t["admissions"].filter(F.col("subject_id").isNotNull()).select(
        "subject_id", "hadm_id", "hospital_expire_flag",
        parse_timestamp(F.col("admittime").cast("string")).alias("admittime"))
    icu_hadm = (t["icustays"].filter(F.col("hadm_id").isNotNull()).select("hadm_id").distinct()
                .withColumn("__icu", F.lit(True)))
    a = adm.join(icu_hadm, on="hadm_id", how="left")
    per = a.groupBy("subject_id").agg(
        F.count_distinct("hadm_id").alias("admissions"),
        F.max(threshold_flag(F.col("hospital_expire_flag") == 1)).alias("died_in_hospital"),
        F.count_distinct(F.when(F.col("__icu"), F.col("hadm_id"))).alias("icu_admissions"),
        F.min("admittime").alias("first_admittime"),
        F.max("admittime").alias("last_admittime"))
    labs = t["labevents"].groupBy("subject_id").agg(F.count(F.lit(1)).alias("lab_events"))
    out = per.join(labs, on="subject_id", how="left")
    return out.select("subject_id", "admissions", F.col("died_in_hospital").cast("int"),
                      "icu_admissions", "first_admittime", "last_admittime",
                      F.coalesce(F.col("lab_events"), F.lit(0)).cast("bigint").alias("lab_events"))


# Measures compared between the report and view forms: (report name, view name).
RECONCILED_MEASURES = (
    ("los_days", "los_days"), ("long_los_flag", "long_los_flag"),
    ("total_icu_los_days", "total_icu_los_days"), ("diagnosis_count", "diagnosis_count"),
    ("lab_event_count", "lab_event_count"), ("abnormal_lab_count", "abnormal_lab_count"),
    ("missing_lab_value_count", "missing_numeric_lab_value_count"))


def summary_reconciliation(t: Tables, report: DataFrame, view: DataFrame) -> DataFrame:
    """Per admission listed once (with at most one patient), every measure where the
    report and view forms of the fact table disagree."""
    once = t["admissions"].groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("subject_id", ignorenulls=True).alias("subject_id"))
    pats = t["patients"].groupBy("subject_id").agg(F.count(F.lit(1)).alias("p"))
    eligible = (once.filter(F.col("n") == 1).join(pats, on="subject_id", how="left")
                    .filter(F.coalesce(F.col("p"), F.lit(0)) <= 1).select("hadm_id"))
    s = report.join(eligible, on="hadm_id", how="left_semi").select(
        "hadm_id", *[F.col(a).cast("double").alias(f"s_{a}") for a, _ in RECONCILED_MEASURES])
    v = view.join(eligible, on="hadm_id", how="left_semi").select(
        "hadm_id", *[F.col(b).cast("double").alias(f"v_{a}") for a, b in RECONCILED_MEASURES])
    j = s.join(v, on="hadm_id", how="full")
    long = j.select("hadm_id", F.inline(F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.col(f"s_{a}").alias("script_value"),
                 F.col(f"v_{a}").alias("view_value")) for a, _ in RECONCILED_MEASURES])))
    sv, vv = F.col("script_value"), F.col("view_value")
    differs = ((sv.isNull() != vv.isNull())
               | (sv.isNotNull() & vv.isNotNull() & (F.round(sv, 6) != F.round(vv, 6))))
    return long.filter(differs)
