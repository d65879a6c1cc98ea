"""Approximate statistics stay within their stated error of the exact values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import data_root
from wardstats import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_patients_within_five_percent(spark, scale):
    root = data_root(scale)
    labs = spark.read.parquet(f"{root}/labevents.parquet")
    exact = {r[0]: r[1] for r in labs.groupBy("itemid").agg(F.count_distinct("subject_id")).collect()}
    got = {r["itemid"]: r["approx_patients"]
           for r in jobs.approx_distinct_patients_per_item(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        bound = 1 if n < 20 else 0.05 * n
        assert abs(got[k] - n) <= bound, (k, n, got[k])


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and any(abs(r - q * n) <= 0.01 * n + 1 for r in range(lo, hi + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lab_median_rank_error(spark, scale):
    root = data_root(scale)
    labs = spark.read.parquet(f"{root}/labevents.parquet").filter("valuenum IS NOT NULL")
    groups = {}
    for r in labs.select("itemid", "valuenum").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_lab_value_median(spark, root).collect():
        assert r["n_values"] == len(groups[r["itemid"]])
        assert _rank_ok(groups[r["itemid"]], r["approx_median"], 0.5)


def test_los_quantiles_rank_error(spark):
    root = data_root("sf0.01")
    s = jobs.admissions_summary(spark, root).filter("los_days IS NOT NULL")
    groups = {}
    for r in s.select("admission_type", "los_days").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_los_quantiles(spark, root).collect():
        vals = groups[r["admission_type"]]
        assert r["n_values"] == len(vals)
        assert _rank_ok(vals, r["p50_los_days"], 0.5) and _rank_ok(vals, r["p90_los_days"], 0.9)


def test_heavy_hitters_cover_every_frequent_code(spark):
    root = data_root("sf0.01")
    dx = spark.read.parquet(f"{root}/diagnoses_icd.parquet").filter("icd_code IS NOT NULL")
    n = dx.count()
    exact = {(r[0], r[1]): r[2] for r in dx.groupBy("icd_code", "icd_version").count().collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_hitter_codes(spark, root).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert math.isclose(est, exact[code], abs_tol=0.001 * n)


def test_sample_keeps_a_fixed_fraction_of_each_type(spark):
    """Brute force: per type, the round(0.1 n) smallest seeded hashes of distinct hadm_ids."""
    root = data_root("sf0.1")
    adm = spark.read.parquet(f"{root}/admissions.parquet")
    a = jobs.stratified_admission_sample(spark, root)
    b = jobs.stratified_admission_sample(spark, root).repartition(7)
    got = sorted(((r[0], r[1]) for r in a.select("admission_type", "hadm_id").collect()), key=str)
    again = sorted(((r[0], r[1]) for r in b.select("admission_type", "hadm_id").collect()), key=str)
    assert got == again
    units = adm.select("admission_type", "hadm_id").distinct().withColumn(
        "h", F.xxhash64(F.col("hadm_id"), F.lit(42)).bitwiseAND(F.lit((1 << 52) - 1)))
    groups = {}
    for r in units.collect():
        groups.setdefault(r["admission_type"], []).append((r["h"], r["hadm_id"]))
    expected = []
    for t, rows in groups.items():
        k = int(math.floor(0.1 * len(rows) + 0.5))
        expected += [(t, hadm) for _, hadm in sorted(rows)[:k]]
        assert k >= 1 or len(rows) < 5
    rows_of = {}
    for r in adm.select("admission_type", "hadm_id").collect():
        rows_of[(r[0], r[1])] = rows_of.get((r[0], r[1]), 0) + 1
    expected_rows = [x for x in expected for _ in range(rows_of[x])]
    assert got == sorted(expected_rows, key=str)


def test_sample_of_tiny_types_is_empty_not_an_error(spark):
    """A type with fewer than five admissions rounds to no sampled admission."""
    from tests.tables import make_tables
    from wardstats.plans.approx import stratified_admission_sample

    rows = [{"subject_id": 1, "hadm_id": i, "admission_type": "RARE", "insurance": "X",
             "race": "Y"} for i in range(3)]
    rows += [{"subject_id": 1, "hadm_id": 100 + i, "admission_type": None, "insurance": "X",
              "race": "Y"} for i in range(20)]
    t = make_tables(spark, admissions=rows)
    got = stratified_admission_sample(t["admissions"]).collect()
    assert len(got) == 2 and all(r["admission_type"] is None for r in got)
    assert all(r["sample_weight"] == 10.0 for r in got)
