"""Repaired tables, reports without small groups, lab demand, and deaths.

All patients, stays and results here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import data_root
from tests.tables import make_tables, ts
from wardstats import jobs
from wardstats.plans import disclosure, mortality, quality, repair, reports, workload
from wardstats.sources import Tables
from wardstats.sources.csv_io import read_written_csv

MONITORED = ("missing_lab_numeric_value", "long_los_threshold_check")


def test_repaired_tables_pass_the_quality_checks(spark, tmp_path):
    t = Tables(spark, data_root("odd"))
    account = {r["table_name"]: r for r in repair.repair_raw_tables(t, str(tmp_path)).collect()}
    clean = repair.repaired_tables(t, str(tmp_path))
    issues = quality.data_quality_checks(clean, reports.admissions_summary(clean)).collect()
    assert {r["check_name"]: r["issue_count"] for r in issues if r["check_name"] not in MONITORED and r["issue_count"]} == {}
    for name, row in account.items():
        assert row["rows_read"] == row["repeats"] + row["conflicts"] + row["invalid"] + row["orphans"] + row["kept"]
        assert clean[name].columns == t[name].columns and clean[name].count() == row["kept"]
        assert clean[name].exceptAll(t[name]).isEmpty()
        aside = repair.written_rows(t, str(tmp_path), name).filter("row_fate != 'kept'")
        assert aside.count() == row["conflicts"] + row["invalid"] + row["orphans"]


def test_a_patient_set_aside_takes_admissions_and_labs_along(spark, tmp_path):
    times = {"admittime": "2150-01-01 00:00:00", "dischtime": "2150-01-02 00:00:00"}
    t = make_tables(
        spark,
        patients=[{"subject_id": 1, "anchor_age": 50}, {"subject_id": 1, "anchor_age": None},
                  {"subject_id": 2, "anchor_age": 60}, {"subject_id": 2, "anchor_age": 60}],
        admissions=[{"subject_id": 1, "hadm_id": 10, **times}, {"subject_id": 2, "hadm_id": 20, **times},
                    {"subject_id": 2, "hadm_id": 30, **times, "dischtime": "2149-01-01 00:00:00"}],
        labevents=[{"labevent_id": i, "subject_id": 1, "hadm_id": h, "itemid": 7}
                   for i, h in enumerate([10, 20, 30, None])],
        d_labitems=[{"itemid": 7}])
    got = {r["table_name"]: tuple(r)[1:] for r in repair.repair_raw_tables(t, str(tmp_path)).collect()}
    assert got["patients"] == (4, 1, 2, 0, 0, 1)
    assert got["admissions"] == (3, 0, 0, 1, 1, 1)
    assert got["labevents"] == (4, 0, 0, 0, 2, 2)
    assert got["icustays"] == (0, 0, 0, 0, 0, 0)


def test_rows_are_not_moved_to_meet_a_short_list_of_faulty_keys(spark, tmp_path):
    # Made-up results: one is repeated, two share an id, and one has an unknown item.
    labs = [{"labevent_id": i, "subject_id": 1, "hadm_id": None, "itemid": 7} for i in (1, 2, 2, 3, 4)]
    labs += [{**labs[-1], "subject_id": 2}, {**labs[0], "labevent_id": None, "itemid": 8}]
    t = make_tables(spark, labevents=labs, d_labitems=[{"itemid": 7}])
    judged = repair.judge_rows("labevents", t["labevents"], t)
    got = sorted((r["labevent_id"] or 0, r["row_fate"]) for r in judged.collect())
    assert got == [(0, "orphans"), (1, "kept"), (2, "kept"), (3, "kept"), (4, "conflicts"), (4, "conflicts")]
    assert "SortMergeJoin" not in judged._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("patients, released", [
    ([3, 12, 15], [0, 0, 1]), ([3, 12, 12, 15], [0, 0, 0, 1]), ([3, 4, 12], [0, 0, 1]),
    ([12, 15], [1, 1]), ([10], [1]), ([9], [0]), ([], [])])
def test_a_single_small_row_brings_the_next_smallest_along(spark, patients, released):
    report = spark.createDataFrame([(p,) for p in patients], "patients long")
    rows = disclosure.mark_released(report, 10).orderBy("patients").collect()
    assert [r["released"] for r in rows] == released


def test_public_copies_hold_the_released_rows_only(spark, tmp_path):
    root = data_root("sf0.001")
    public, private = f"{tmp_path}/public", f"{tmp_path}/private"
    listed = disclosure.disclosure_safe_reports(Tables(spark, root), public, private).cache()
    assert {r[0] for r in listed.select("released").distinct().collect()} == {0, 1}
    for name in ("admission_outcomes_summary", "icu_utilization_summary", "diagnosis_profile", "lab_summary"):
        whole, written = getattr(jobs, name)(spark, root), read_written_csv(spark, f"{public}/{name}")
        keys = [c for c in disclosure.KEYS if c in whole.columns]
        out = listed.filter(F.col("table_name") == name)
        assert out.count() == whole.count()
        assert written.columns == whole.columns
        named = lambda df: sorted(map(str, df.select(*[F.col(k).cast("string") for k in keys]).collect()))
        assert named(written) == named(out.filter("released = 1"))


def test_lab_demand_equals_a_search_through_all_stays(spark):
    rng = random.Random(3)
    # Nested, overlapping and touching stays, one of half a year, and a busy patient.
    stays = [(i, rng.randint(1, 3), rng.choice("ABC"), s := rng.randint(0, 900), s + rng.choice([0, 5, 40, 4000]))
             for i in range(40)]
    labs = [(i, rng.choice([1, 1, 1, 2, 9]), rng.randint(0, 1200)) for i in range(400)]
    at = lambda c: F.expr(f"TIMESTAMP_NTZ '2150-01-01 00:00:00' + make_dt_interval(0, {c})")
    transfers = spark.createDataFrame(stays + stays[:5], "transfer_id long, subject_id long, careunit string, a int, b int").select(
        "transfer_id", "subject_id", "careunit", at("a").alias("intime"), at("b").alias("outtime"))
    results = spark.createDataFrame(labs + labs[:30], "labevent_id long, subject_id long, h int").select(
        "labevent_id", "subject_id", at("h").alias("charttime"), F.lit("Abnormal").alias("flag"))
    expected = {u: 0 for _, _, u, a, b in stays if b > a}
    for _, who, h in labs:
        inside = [(a, i, u) for i, s, u, a, b in stays if s == who and a <= h < b]
        unit = max(inside)[2] if inside else None
        expected[unit] = expected.get(unit, 0) + 1
    found = {r["careunit"]: r for r in workload.lab_demand_by_careunit(results, transfers).collect()}
    assert {u: r["results"] for u, r in found.items()} == expected
    assert found[None]["patient_days"] is None and all(r["abnormal_results"] == r["results"] for r in found.values())


def test_expected_deaths_sum_to_the_deaths(spark):
    wards = mortality.adjusted_ward_mortality(Tables(spark, data_root("sf0.01")))
    deaths, expected = wards.agg(F.sum("deaths"), F.sum("expected_deaths")).first()
    assert deaths > 0 and expected == pytest.approx(deaths)


def test_each_conflict_in_a_death_record(spark):
    stay = {"subject_id": 1, "admittime": "2150-01-01 00:00:00", "dischtime": "2150-01-05 00:00:00"}
    dead = {**stay, "deathtime": "2150-01-05 00:00:00", "hospital_expire_flag": 1, "discharge_location": "DIED"}
    t = make_tables(
        spark,
        patients=[{"subject_id": 7, "dod": ts("2150-01-06").date()}, {"subject_id": 1}],
        admissions=[
            {**dead, "hadm_id": 1, "subject_id": 2},                                  # no conflict
            {**dead, "hadm_id": 2, "subject_id": 3, "deathtime": "2150-02-30 10:00:00"},
            {**dead, "hadm_id": 3, "subject_id": 4, "hospital_expire_flag": None},
            {**dead, "hadm_id": 4, "subject_id": 5, "discharge_location": None},
            {**dead, "hadm_id": 5, "subject_id": 6, "deathtime": "2150-01-05 00:00:01"},
            {**dead, "hadm_id": 6, "subject_id": 7},
            {**dead, "hadm_id": 7, "subject_id": 8}, {**dead, "hadm_id": 7, "subject_id": 9},
            {**stay, "hadm_id": 8, "subject_id": 8, "admittime": "2150-01-05 00:00:01"},
            {**stay, "hadm_id": 8, "subject_id": 9, "admittime": "2150-01-05 00:00:01"},
            {**stay, "hadm_id": 9, "subject_id": 8, "admittime": "2150-01-05 00:00:00"}],
        labevents=[{"labevent_id": i, "subject_id": 8, "charttime": ts(f"2150-01-0{d}")}
                   for i, d in [(1, 4), (2, 5), (3, 6), (3, 6), (4, 7)]])
    found = {(r["hadm_id"], r["conflict"]): r["records"] for r in mortality.death_record_conflicts(t).collect()}
    assert found == {(2, "no_deathtime"): 1, (3, "not_flagged"): 1, (3, "location"): 1, (4, "location"): 1,
                     (5, "outside_stay"): 1, (6, "dod"): 1, (7, "later_admission"): 1, (7, "later_lab"): 2}
