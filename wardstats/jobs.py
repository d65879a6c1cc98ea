"""Runnable jobs: each takes a session and the folder holding the raw tables.

``root`` is any folder (local, HDFS, object store) with one
``<table>.parquet`` per raw table.  Every job returns a lazy DataFrame; the
caller decides whether to show, collect or write it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardstats.plans import analytics, approx, dashboard, mortality, quality, reports, views, workload
from wardstats.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Report tables -----------------------------------------------------------------

def admissions_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.admissions_summary(_t(spark, root))


def icu_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.icu_utilization(_t(spark, root))


def admission_outcomes_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.admission_outcomes_summary(admissions_summary(spark, root))


def diagnosis_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.diagnosis_profile(_t(spark, root))


def lab_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.lab_summary(_t(spark, root))


def icu_utilization_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.icu_utilization_summary(icu_utilization(spark, root))


def icu_deaths_per_admission(spark: SparkSession, root: str) -> DataFrame:
    return reports.icu_deaths_per_admission(icu_utilization(spark, root))


def hospital_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.hospital_kpis(t, reports.admissions_summary(t))


def data_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.data_quality_checks(t, reports.admissions_summary(t))


# View forms ----------------------------------------------------------------------

def admission_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    return views.admission_length_of_stay(_t(spark, root))


def admission_mortality_flags(spark: SparkSession, root: str) -> DataFrame:
    return views.admission_mortality_flags(_t(spark, root))


def admission_icu_flags(spark: SparkSession, root: str) -> DataFrame:
    return views.admission_icu_flags(_t(spark, root))


def admission_diagnosis_counts(spark: SparkSession, root: str) -> DataFrame:
    return views.admission_diagnosis_counts(_t(spark, root))


def admission_lab_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.admission_lab_summary(_t(spark, root))


def admissions_summary_view(spark: SparkSession, root: str) -> DataFrame:
    return views.admissions_summary_view(_t(spark, root))


def diagnosis_profile_view(spark: SparkSession, root: str) -> DataFrame:
    return views.diagnosis_profile_view(_t(spark, root))


def lab_item_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.lab_item_summary(_t(spark, root))


def data_quality_checks_view(spark: SparkSession, root: str) -> DataFrame:
    return views.data_quality_checks_view_sql(_t(spark, root))


def register_analytics_views(spark: SparkSession, root: str,
                             namespace: str = "analytics") -> DataFrame:
    return views.register_analytics_views(spark, views.parquet_relations(root), namespace)


# Dashboard datasets ----------------------------------------------------------------

def overview_cards(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.overview_cards(hospital_kpis(spark, root))


def outcome_cards(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.outcome_cards(hospital_kpis(spark, root))


def admissions_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.admissions_by_dimension(admissions_summary(spark, root))


def outcomes_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.outcomes_by_dimension(admissions_summary(spark, root))


def los_histogram(spark: SparkSession, root: str, width: float = 1.0) -> DataFrame:
    return dashboard.los_histogram(admissions_summary(spark, root), width)


def outcomes_by_type(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.outcomes_by_type(admission_outcomes_summary(spark, root))


def icu_cards(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dashboard.icu_cards(t, reports.admissions_summary(t), reports.icu_utilization(t))


def icu_by_type(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.icu_by_type(icu_utilization_summary(spark, root))


def top_diagnoses(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return dashboard.top_diagnoses(diagnosis_profile(spark, root), k)


def search_diagnoses(spark: SparkSession, root: str, version: int = 10,
                     text: str = "fracture") -> DataFrame:
    return dashboard.search_diagnoses(diagnosis_profile(spark, root), version, text)


def top_diagnoses_per_version(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return dashboard.top_diagnoses_per_version(diagnosis_profile(spark, root), k)


def lab_cards(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.lab_cards(lab_summary(spark, root))


def top_labs_by_volume(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return dashboard.top_labs_by_volume(lab_summary(spark, root), k)


def top_labs_by_abnormal(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return dashboard.top_labs_by_abnormal(lab_summary(spark, root), k)


def lab_quality_table(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.lab_quality_table(lab_summary(spark, root))


def quality_cards(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.quality_cards(data_quality_checks(spark, root))


def quality_monitor(spark: SparkSession, root: str,
                    names: Sequence[str] | None = None) -> DataFrame:
    return dashboard.quality_monitor(data_quality_checks(spark, root), names)


def lab_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dashboard.lab_category_rollup(t["labevents"], t["d_labitems"])


def los_percentiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.los_percentiles_by_type(admissions_summary(spark, root))


def admissions_per_month(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.admissions_per_month(admissions_summary(spark, root))


# Quality profiles --------------------------------------------------------------------

def admission_date_issues(spark: SparkSession, root: str) -> DataFrame:
    return quality.admission_date_issues(_t(spark, root))


def icu_stays_outside_admission(spark: SparkSession, root: str) -> DataFrame:
    return quality.icu_stays_outside_admission(_t(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(_t(spark, root))


def key_uniqueness_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_uniqueness_summary(_t(spark, root))


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_value_profile(_t(spark, root))


def dedup_labevents(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated lab table to a new run folder and return it as written."""
    from wardstats.session import run_folder
    return quality.write_dedup_labevents(_t(spark, root)["labevents"],
                                         run_folder(spark, "dedup_labevents"))


def conform_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Write typed admissions (and the quarantine of unparseable rows) to a new run folder."""
    from wardstats.session import run_folder
    return quality.write_conformed_admissions(_t(spark, root)["admissions"],
                                              run_folder(spark, "conform_admissions"))


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    """Orphan key values per relation; the orphan child rows are written aside."""
    from wardstats.session import run_folder
    folder = run_folder(spark, "orphan_records")
    quality.write_orphan_quarantine(_t(spark, root), folder)
    return quality.quarantined_orphans(spark, folder)


def nonnumeric_lab_causes(spark: SparkSession, root: str) -> DataFrame:
    return quality.nonnumeric_lab_causes(_t(spark, root)["labevents"])


def repair_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean tables and the faulty rows to a new run folder; rows per table and fate."""
    from wardstats.plans import repair
    from wardstats.session import run_folder
    return repair.repair_raw_tables(_t(spark, root), run_folder(spark, "repair_raw_tables"))


def death_record_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return mortality.death_record_conflicts(_t(spark, root))


# Analytics -------------------------------------------------------------------------

def lab_demand_by_careunit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return workload.lab_demand_by_careunit(t["labevents"], t["transfers"])


def adjusted_ward_mortality(spark: SparkSession, root: str) -> DataFrame:
    return mortality.adjusted_ward_mortality(_t(spark, root))


def patient_utilization(spark: SparkSession, root: str) -> DataFrame:
    return analytics.patient_utilization(_t(spark, root))


def readmissions_30d(spark: SparkSession, root: str) -> DataFrame:
    return analytics.readmissions_30d(_t(spark, root)["admissions"])


def icu_readmission_30d(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.icu_readmission_30d(t["admissions"], t["icustays"])


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.care_episodes(_t(spark, root)["admissions"])


def merged_icu_intervals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.merged_icu_intervals(_t(spark, root)["icustays"])


def icu_bounceback_72h(spark: SparkSession, root: str) -> DataFrame:
    return analytics.icu_bounceback_72h(_t(spark, root)["icustays"])


def careunit_daily_census(spark: SparkSession, root: str) -> DataFrame:
    return analytics.careunit_daily_census(_t(spark, root)["transfers"])


def careunit_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    return analytics.careunit_length_of_stay(_t(spark, root)["transfers"])


def careunit_transition_shares(spark: SparkSession, root: str) -> DataFrame:
    return analytics.careunit_transition_shares(_t(spark, root)["transfers"])


def admission_lab_value_trends(spark: SparkSession, root: str) -> DataFrame:
    return analytics.admission_lab_value_trends(_t(spark, root)["labevents"])


def lab_flag_consistency(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lab_flag_consistency(_t(spark, root)["labevents"])


def diagnosis_pair_counts(spark: SparkSession, root: str, min_admissions: int = 5) -> DataFrame:
    return analytics.diagnosis_pair_counts(_t(spark, root)["diagnoses_icd"], min_admissions)


def lab_turnaround_times(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lab_turnaround_times(_t(spark, root)["labevents"])


def summary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.summary_reconciliation(t, reports.admissions_summary(t),
                                            views.admissions_summary_view(t))


# Approximate statistics and sampling ---------------------------------------------

def approx_distinct_patients_per_item(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_patients_per_item(_t(spark, root)["labevents"])


def approx_los_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_los_quantiles(admissions_summary(spark, root))


def approx_lab_value_median(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_lab_value_median(_t(spark, root)["labevents"])


def approx_heavy_hitter_codes(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_hitter_codes(_t(spark, root)["diagnoses_icd"])


def stratified_admission_sample(spark: SparkSession, root: str) -> DataFrame:
    return approx.stratified_admission_sample(_t(spark, root)["admissions"])


# Streaming jobs, run over the whole available feed --------------------------------

def _stream_run(spark: SparkSession, purpose: str) -> tuple[str, str]:
    from wardstats.session import run_folder
    base = run_folder(spark, purpose)
    return f"{base}/table", f"{base}/checkpoint"


def stream_lab_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    from wardstats.streaming import jobs as sj
    from wardstats.streaming.sources import read_table_stream
    table, cp = _stream_run(spark, "stream_lab_hourly_counts")
    sj.finish(sj.run_lab_hourly_counts(read_table_stream(spark, root, "labevents"), table, cp))
    return sj.read_result(spark, table, sj.HOURLY_COLUMNS, sj.HOURLY_KEYS)


def stream_lab_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    from wardstats.streaming import jobs as sj
    from wardstats.streaming.sources import read_table_stream
    table, cp = _stream_run(spark, "stream_lab_quality_monitor")
    labs = read_table_stream(spark, root, "labevents")
    sj.finish(sj.run_lab_quality_monitor(labs, _t(spark, root)["d_labitems"], table, cp))
    return sj.read_result(spark, table, sj.QUALITY_COLUMNS, sj.QUALITY_KEYS)


def stream_dedup_labevents(spark: SparkSession, root: str) -> DataFrame:
    from wardstats.sources.contracts import COLUMN_ORDER
    from wardstats.streaming import jobs as sj
    from wardstats.streaming.sources import read_table_stream
    table, cp = _stream_run(spark, "stream_dedup_labevents")
    sj.finish(sj.run_lab_dedup(read_table_stream(spark, root, "labevents"), table, cp))
    return sj.read_result(spark, table, COLUMN_ORDER["labevents"])


def incremental_admission_metrics(spark: SparkSession, root: str) -> DataFrame:
    from wardstats.streaming import jobs as sj
    from wardstats.streaming.sources import read_table_stream
    table, cp = _stream_run(spark, "incremental_admission_metrics")
    feeds = {n: read_table_stream(spark, root, n)
             for n in ("diagnoses_icd", "labevents", "icustays")}
    sj.finish(sj.run_admission_metrics(feeds, table, cp))
    return sj.read_result(spark, table, sj.ADMISSION_METRIC_COLUMNS, sj.ADMISSION_METRIC_KEYS)


# Learned risk scores ------------------------------------------------------------------

def mortality_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from wardstats.plans import models
    from wardstats.session import run_folder
    return models.mortality_risk_model(_t(spark, root), run_folder(spark, "mortality_model"))


def long_stay_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from wardstats.plans import models
    from wardstats.session import run_folder
    return models.long_stay_risk_model(_t(spark, root), run_folder(spark, "long_stay_model"))


# Batch publication -------------------------------------------------------------------

def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish into fresh public and private folders under the shared checkpoint root."""
    from wardstats.plans.publish import publish_reports as publish
    from wardstats.session import run_folder
    base = run_folder(spark, "publish_reports")
    return publish(spark, _t(spark, root), f"{base}/public", f"{base}/private")


def disclosure_safe_reports(spark: SparkSession, root: str) -> DataFrame:
    """Release reports without small groups into fresh public and private folders."""
    from wardstats.plans import disclosure
    from wardstats.session import run_folder
    base = run_folder(spark, "disclosure_safe_reports")
    return disclosure.disclosure_safe_reports(_t(spark, root), f"{base}/public", f"{base}/private")
