"""Analytic jobs on hand-built rows, against brute-force answers.

The hand-built rows are made up for the tests.
"""

from tests.tables import make_tables, ts
from wardstats.plans import analytics


def adm(subject, hadm, admit, disch):
    return {"subject_id": subject, "hadm_id": hadm, "admittime": admit, "dischtime": disch,
            "insurance": "X", "race": "Y"}


def test_next_admission_is_strictly_later_with_ties_by_smaller_id(spark):
    rows = [adm(1, 30, "2150-01-10 00:00:00", "2150-01-12 00:00:00"),
            adm(1, 20, "2150-01-10 00:00:00", "2150-01-11 00:00:00"),   # same admit time as 30
            adm(1, 10, "2150-01-01 00:00:00", "2150-01-02 00:00:00"),
            adm(1, 40, "2150-03-01 00:00:00", "2150-03-02 00:00:00"),
            adm(1, 40, "2150-03-01 00:00:00", "2150-03-05 00:00:00"),   # repeated hadm_id
            adm(2, 50, "2150-01-01 00:00:00", "bad")]                   # unparseable: left out
    t = make_tables(spark, admissions=rows)
    got = {r["hadm_id"]: (r["next_hadm_id"], r["days_to_next"], r["readmitted_30d"], r["dischtime"])
           for r in analytics.readmissions_30d(t["admissions"]).collect()}
    assert got[10][:3] == (20, 8.0, 1)
    assert got[20][:3] == (40, 49.0, 0)      # 30 starts at the same time, so it is not "next"
    assert got[30][:3] == (40, 48.0, 0)
    assert got[40][:3] == (None, None, 0) and got[40][3] == ts("2150-03-05 00:00:00")
    assert 50 not in got


def test_care_episodes_chain_on_the_latest_discharge_so_far(spark):
    rows = [adm(1, 1, "2150-01-01 00:00:00", "2150-01-10 00:00:00"),
            adm(1, 2, "2150-01-02 00:00:00", "2150-01-03 00:00:00"),   # inside the first
            adm(1, 3, "2150-01-11 00:00:00", "2150-01-12 00:00:00"),   # 24 h after the 10th
            adm(1, 4, "2150-01-13 00:00:01", "2150-01-14 00:00:00"),   # just over a day later
            adm(1, 5, "2150-02-01 00:00:00", "2150-01-01 00:00:00")]   # reversed: left out
    t = make_tables(spark, admissions=rows)
    got = sorted((r["episode_start"], r["episode_end"], r["admissions"], r["first_hadm_id"])
                 for r in analytics.care_episodes(t["admissions"]).collect())
    assert got == [(ts("2150-01-01 00:00:00"), ts("2150-01-12 00:00:00"), 3, 1),
                   (ts("2150-01-13 00:00:01"), ts("2150-01-14 00:00:00"), 1, 4)]


def test_icu_periods_merge_overlapping_and_touching_stays(spark):
    def stay(s, a, b):
        return {"subject_id": 1, "hadm_id": 9, "stay_id": s, "intime": ts(a), "outtime": ts(b),
                "first_careunit": "M", "last_careunit": "M"}
    rows = [stay(1, "2150-01-01 00:00:00", "2150-01-02 00:00:00"),
            stay(2, "2150-01-02 00:00:00", "2150-01-03 00:00:00"),     # touches stay 1
            stay(3, "2150-01-01 12:00:00", "2150-01-01 13:00:00"),     # inside stay 1
            stay(4, "2150-01-05 00:00:00", "2150-01-06 00:00:00"),
            stay(4, "2150-01-05 00:00:00", "2150-01-06 00:00:00")]     # repeated row
    t = make_tables(spark, icustays=rows)
    got = sorted((r["period_start"], r["period_end"], r["stays"], r["icu_days"])
                 for r in analytics.merged_icu_intervals(t["icustays"]).collect())
    assert got == [(ts("2150-01-01 00:00:00"), ts("2150-01-03 00:00:00"), 3, 2.0),
                   (ts("2150-01-05 00:00:00"), ts("2150-01-06 00:00:00"), 1, 1.0)]


def test_census_splits_stays_at_midnight(spark):
    rows = [{"subject_id": 1, "hadm_id": 9, "transfer_id": 1, "eventtype": "admit",
             "careunit": "Ward", "intime": ts("2150-01-01 20:00:00"),
             "outtime": ts("2150-01-03 00:00:00")},
            {"subject_id": 2, "hadm_id": 8, "transfer_id": 2, "eventtype": "admit",
             "careunit": "Ward", "intime": ts("2150-01-02 06:00:00"),
             "outtime": ts("2150-01-02 12:00:00")}]
    t = make_tables(spark, transfers=rows + [rows[0]])
    got = sorted((str(r["day"]), r["patients_present"], r["patient_hours"])
                 for r in analytics.careunit_daily_census(t["transfers"]).collect())
    assert got == [("2150-01-01", 1, 4.0), ("2150-01-02", 2, 30.0)]


def test_transition_shares_solve_the_damped_chain(spark):
    import numpy as np

    def tr(tid, hadm, unit, hour):
        return {"subject_id": 1, "hadm_id": hadm, "transfer_id": tid, "eventtype": "transfer",
                "careunit": unit, "intime": ts(f"2150-01-01 {hour:02d}:00:00")}
    rows = [tr(1, 1, "A", 1), tr(2, 1, "B", 2), tr(3, 1, "A", 3), tr(4, 2, "B", 1),
            tr(5, 2, "C", 2), tr(6, 3, "C", 1)]
    t = make_tables(spark, transfers=rows)
    got = {r["careunit"]: r["share"]
           for r in analytics.careunit_transition_shares(t["transfers"]).collect()}
    # Brute force: power iteration on the same chain (A->B, B->A, B->C; C has no moves out).
    p = np.array([[0, 1, 0], [0.5, 0, 0.5], [1 / 3, 1 / 3, 1 / 3]])
    s = np.full(3, 1 / 3)
    for _ in range(500):
        s = 0.15 / 3 + 0.85 * s @ p
    for i, u in enumerate("ABC"):
        assert abs(got[u] - s[i]) <= 1e-9
    assert abs(sum(got.values()) - 1) < 1e-12


def test_time_buckets_do_not_change_results(spark):
    """Hot entities are spread over time buckets; any bucket width gives the same answer."""
    import os

    from pyspark.sql import functions as F

    from tests.compare import data_root
    from wardstats.operators.intervals import merge_intervals, next_strictly_after

    adm = spark.read.parquet(os.path.join(data_root("sf0.01"), "admissions.parquet"))
    spans = analytics.admission_spans(adm)
    results = []
    for days in (0.01, 30.0, 1e6):
        nxt = next_strictly_after(spans, ["subject_id"], "admittime", "hadm_id", ["admittime"],
                                  bucket_days=days)
        merged = merge_intervals(spans, ["subject_id"], "admittime", "dischtime",
                                 [F.count(F.lit(1)).alias("n")], bucket_days=days)
        results.append((sorted(tuple(r) for r in nxt.collect()),
                        sorted(tuple(r) for r in merged.collect())))
    assert results[0] == results[1] == results[2]


def test_transition_shares_match_power_iteration_on_the_tables(spark):
    """Moves counted independently in DuckDB, stationary shares by plain power iteration."""
    import duckdb
    import numpy as np

    from tests.compare import data_root
    from wardstats import jobs

    root = data_root("odd")
    got = {r[0]: r[1] for r in jobs.careunit_transition_shares(spark, root).collect()}
    con = duckdb.connect()
    src = f"read_parquet('{root}/transfers.parquet')"
    moves = con.execute(f"""
        WITH t AS (SELECT DISTINCT ON (transfer_id) * FROM {src}
                   WHERE hadm_id IS NOT NULL AND careunit IS NOT NULL),
        m AS (SELECT careunit AS u,
                     lead(careunit) OVER (PARTITION BY hadm_id ORDER BY intime, transfer_id) AS v
              FROM t)
        SELECT u, v, count(*) FROM m WHERE v IS NOT NULL GROUP BY 1, 2""").fetchall()
    units = sorted(r[0] for r in con.execute(
        f"SELECT DISTINCT careunit FROM {src} WHERE hadm_id IS NOT NULL AND careunit IS NOT NULL"
    ).fetchall())
    n, ix = len(units), {u: i for i, u in enumerate(units)}
    counts = np.zeros((n, n))
    for u, v, k in moves:
        counts[ix[u], ix[v]] += k
    out = counts.sum(1, keepdims=True)
    p = np.where(out > 0, counts / np.where(out > 0, out, 1), 1 / n)
    s = np.full(n, 1 / n)
    for _ in range(2000):
        s = 0.15 / n + 0.85 * s @ p
    assert set(got) == set(units)
    for u in units:
        assert abs(got[u] - s[ix[u]]) <= 1e-6 * s[ix[u]]
