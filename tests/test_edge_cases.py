"""Hand-sized inputs with known answers for the reports, views and checks.

The admissions, labs and stays below are made up for the tests.
"""

import pytest

from tests.tables import make_tables, ts
from wardstats.functions import percent
from wardstats.plans import quality, reports, views


def adm(hadm, admit, disch, subject=1, flag=0, atype="EMERGENCY"):
    return {"subject_id": subject, "hadm_id": hadm, "admittime": admit, "dischtime": disch,
            "admission_type": atype, "insurance": "X", "race": "Y",
            "hospital_expire_flag": flag}


@pytest.fixture(scope="module")
def stays(spark):
    rows = [
        adm(1, "2150-01-01 00:00:00", "2150-01-01 03:00:00"),           # three hours
        adm(2, "2150-01-01 00:00:00", "2150-01-07 23:52:00"),           # 6 d 23:52
        adm(3, "2150-01-01 00:00:00", "2150-01-07 23:53:00"),           # 6 d 23:53
        adm(4, "2150-01-01 00:00:00", "2150-01-08 00:00:00.000000"),    # exactly 7 days
        adm(5, "2150-01-02 00:00:00", "2150-01-01 00:00:00"),           # reversed
        adm(6, "2150-01-01 00:00:00", None, flag=None),                 # no discharge
        adm(7, "2150-01-01 00:00:00", "not-a-date"),                    # unparseable
        adm(8, "2150-01-01 00:00:00", "2150-02-30 10:00:00"),           # impossible date
    ]
    return make_tables(spark, admissions=rows, patients=[
        {"subject_id": 1, "gender": "F", "anchor_age": 50, "anchor_year": 2150,
         "anchor_year_group": "2014 - 2016"}])


def by_hadm(df, *cols):
    return {r["hadm_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_report_length_of_stay_and_flags(stays):
    got = by_hadm(reports.admissions_summary(stays), "los_days", "long_los_flag", "mortality_flag")
    assert got[1] == (0.12, 0, 0)
    assert got[2] == (6.99, 0, 0)
    assert got[3] == (7.0, 1, 0)
    assert got[4] == (7.0, 1, 0)
    assert got[5] == (-1.0, 0, 0)
    assert got[6] == (None, 0, 0)
    assert got[7] == (None, 0, 0)
    assert got[8] == (None, 0, 0)


def test_view_length_of_stay_rounds_half_up_on_unrounded_days(stays):
    got = by_hadm(views.admission_length_of_stay(stays), "los_days", "negative_los_flag",
                  "long_los_flag")
    assert got[1] == (0.13, 0, 0)
    assert got[2] == (6.99, 0, 0)
    assert got[3] == (7.0, 0, 0)
    assert got[4] == (7.0, 0, 1)
    assert got[5] == (-1.0, 1, 0)
    assert got[6] == (None, 0, 0)


def test_date_checks_separate_missing_from_unparseable(stays):
    summary = reports.admissions_summary(stays)
    checks = {r["check_name"]: r["issue_count"]
              for r in quality.data_quality_checks(stays, summary).collect()}
    assert checks["missing_admission_dates"] == 1
    assert checks["invalid_admission_dates"] == 3
    assert checks["impossible_negative_los"] == 1
    assert checks["long_los_threshold_check"] == 2
    issues = sorted((r["hadm_id"], r["issue"])
                    for r in quality.admission_date_issues(stays).collect())
    assert issues == [(5, "negative_los"), (6, "missing"), (7, "unparseable"),
                      (8, "unparseable")]
    view = {r["check_name"]: r["issue_count"]
            for r in views.data_quality_checks_view_sql(stays).collect()}
    assert view["invalid_or_missing_admission_dates"] == 4


def test_childless_admission_counts_one_missing_lab_in_the_view(spark):
    t = make_tables(spark, admissions=[adm(10, "2150-01-01 00:00:00", "2150-01-02 00:00:00")])
    report = reports.admissions_summary(t).first()
    assert (report["lab_event_count"], report["missing_lab_value_count"]) == (0, 0)
    view = views.admission_lab_summary(t).first()
    assert (view["lab_event_count"], view["missing_numeric_lab_value_count"]) == (0, 1)


def test_abnormal_flag_is_case_insensitive_but_untrimmed(spark):
    labs = [{"labevent_id": i, "subject_id": 1, "hadm_id": 10, "itemid": 5, "flag": f,
             "charttime": ts("2150-01-01 01:00:00"), "valuenum": 1.0}
            for i, f in enumerate(["abnormal", "ABNORMAL", " abnormal", "delta", None])]
    t = make_tables(spark, admissions=[adm(10, "2150-01-01 00:00:00", "2150-01-02 00:00:00")],
                    labevents=labs)
    assert reports.admissions_summary(t).first()["abnormal_lab_count"] == 2
    assert views.admission_lab_summary(t).first()["abnormal_lab_count"] == 2
    assert reports.lab_summary(t).first()["abnormal_count"] == 2


def test_null_code_counts_in_report_but_not_in_view(spark):
    t = make_tables(spark, admissions=[adm(10, "2150-01-01 00:00:00", "2150-01-02 00:00:00")],
                    diagnoses_icd=[{"subject_id": 1, "hadm_id": 10, "seq_num": 1,
                                    "icd_code": None, "icd_version": 9}])
    assert reports.admissions_summary(t).first()["diagnosis_count"] == 1
    assert views.admission_diagnosis_counts(t).first()["diagnosis_count"] == 0


def test_duplicate_keys_surplus_rows_versus_duplicated_values(spark):
    pats = [{"subject_id": k, "anchor_age": 30, "anchor_year": 2150, "anchor_year_group": "g"}
            for k in (1, 1, 1, None, None)]
    t = make_tables(spark, patients=pats)
    summary = reports.admissions_summary(t)
    report = {r["check_name"]: r["issue_count"]
              for r in quality.data_quality_checks(t, summary).collect()}
    view = {r["check_name"]: r["issue_count"]
            for r in views.data_quality_checks_view_sql(t).collect()}
    assert report["duplicate_subject_id"] == 3
    assert view["duplicate_subject_id"] == 2


@pytest.mark.parametrize("parent_null, report_orphans, view_orphans",
                         [(False, 1, 1), (True, 0, 1)])
def test_null_key_orphans(spark, parent_null, report_orphans, view_orphans):
    parents = [adm(10, "2150-01-01 00:00:00", "2150-01-02 00:00:00")]
    if parent_null:
        parents.append(adm(None, "2150-01-01 00:00:00", "2150-01-02 00:00:00"))
    t = make_tables(spark, admissions=parents, diagnoses_icd=[
        {"subject_id": 1, "hadm_id": None, "seq_num": 1, "icd_code": "0389", "icd_version": 9}])
    summary = reports.admissions_summary(t)
    report = {r["check_name"]: r["issue_count"]
              for r in quality.data_quality_checks(t, summary).collect()}
    view = {r["check_name"]: r["issue_count"]
            for r in views.data_quality_checks_view_sql(t).collect()}
    assert report["orphan_diagnosis_hadm_id"] == report_orphans
    assert view["orphan_diagnosis_hadm_id"] == view_orphans


def test_lab_without_admission_is_not_an_orphan_and_stays_in_the_lab_profile(spark):
    t = make_tables(spark, admissions=[adm(10, "2150-01-01 00:00:00", "2150-01-02 00:00:00")],
                    labevents=[{"labevent_id": 1, "subject_id": 1, "hadm_id": None, "itemid": 5,
                                "charttime": ts("2150-01-01 01:00:00")}])
    summary = reports.admissions_summary(t)
    checks = {r["check_name"]: r["issue_count"]
              for r in quality.data_quality_checks(t, summary).collect()}
    assert checks["orphan_lab_hadm_id"] == 0
    assert reports.lab_summary(t).first()["lab_event_count"] == 1
    assert summary.first()["lab_event_count"] == 0


def test_admission_listed_twice(spark):
    a = adm(10, "2150-01-01 00:00:00", "2150-01-02 00:00:00")
    t = make_tables(spark, admissions=[a, a], diagnoses_icd=[
        {"subject_id": 1, "hadm_id": 10, "seq_num": 1, "icd_code": "0389", "icd_version": 9}])
    report = reports.admissions_summary(t).collect()
    assert len(report) == 2 and {r["diagnosis_count"] for r in report} == {1}
    view = views.admissions_summary_view(t).collect()
    assert len(view) == 8 and {r["diagnosis_count"] for r in view} == {2}


def test_icu_deaths_counted_per_stay_or_per_admission(spark):
    t = make_tables(
        spark, admissions=[adm(10, "2150-01-01 00:00:00", "2150-01-05 00:00:00", flag=1)],
        icustays=[{"subject_id": 1, "hadm_id": 10, "stay_id": s, "los": 1.0,
                   "intime": ts("2150-01-01 01:00:00"), "outtime": ts("2150-01-02 01:00:00")}
                  for s in (100, 101)])
    icu = reports.icu_utilization(t)
    per_stay = reports.icu_utilization_summary(icu).first()
    assert (per_stay["hospital_death_admissions"], per_stay["icu_mortality_rate_pct"]) == (2, 200.0)
    per_adm = reports.icu_deaths_per_admission(icu).first()
    assert (per_adm["hospital_death_admissions"], per_adm["icu_mortality_rate_pct"]) == (1, 100.0)


def test_percent_rounds_the_exact_value_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 32), (0, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [3.12, 0.0, 12.5]


def test_childless_admission_can_count_zero_missing_labs(spark):
    t = make_tables(spark, admissions=[adm(10, "2150-01-01 00:00:00", "2150-01-02 00:00:00")])
    row = views.admission_lab_summary(t, count_childless=False).first()
    assert (row["lab_event_count"], row["missing_numeric_lab_value_count"]) == (0, 0)
