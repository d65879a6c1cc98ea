"""Folder-shaped feeds, failed batches, publishing from raw text, and exact edges.

All rows here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import data_root
from tests.tables import make_tables, ts
from wardstats import jobs
from wardstats.functions import parse_timestamp
from wardstats.plans import dashboard, views
from wardstats.plans.publish import publish_reports
from wardstats.sources.csv_io import read_written_csv, scan_dataset, write_csv
from wardstats.sources.contracts import CONTRACTS
from wardstats.streaming import jobs as sj
from wardstats.streaming import sinks
from wardstats.streaming.sources import read_table_stream


def test_a_feed_may_be_a_folder_and_ignores_neighbours(spark, tmp_path):
    labs = spark.read.parquet(os.path.join(data_root("sf0.001"), "labevents.parquet"))
    labs.repartition(3).write.parquet(str(tmp_path / "labevents.parquet"))
    labs.write.parquet(str(tmp_path / "labevents_old.parquet"))
    table = str(tmp_path / "out")
    sj.finish(sj.run_lab_dedup(read_table_stream(spark, str(tmp_path), "labevents"), table, str(tmp_path / "cp")))
    single = jobs.stream_dedup_labevents(spark, data_root("sf0.001"))
    assert spark.read.parquet(table).count() == single.count() == labs.select("labevent_id").distinct().count()


def test_a_batch_that_fails_while_it_is_written_loses_nothing(spark, tmp_path, monkeypatch):
    labs = spark.read.parquet(os.path.join(data_root("sf0.001"), "labevents.parquet"))
    half = labs.randomSplit([0.5, 0.5], seed=3)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "cp")

    def deliver(number):
        half[number].coalesce(1).write.parquet(str(tmp_path / "in" / f"labevents-{number}.parquet"))

    def run():
        sj.finish(sj.run_lab_hourly_counts(read_table_stream(spark, str(tmp_path / "in"), "labevents"),
                                           table, checkpoint))

    deliver(0)
    run()
    before = set(os.listdir(os.path.join(table, "batch=0")))
    deliver(1)

    def broken(batch, path, batch_id):
        sinks.write_changes(batch.limit(1), path, batch_id)
        raise RuntimeError("stopped mid-write")

    with monkeypatch.context() as patch:
        patch.setattr(sj, "write_changes", broken)
        with pytest.raises(Exception, match="stopped mid-write"):
            run()
    run()
    got = sj.read_result(spark, table, sj.HOURLY_COLUMNS, sj.HOURLY_KEYS)
    assert got.agg(F.sum("lab_events")).first()[0] == labs.select("labevent_id").distinct().count()
    assert set(os.listdir(os.path.join(table, "batch=0"))) == before
    sinks.compact(spark, table, sj.HOURLY_KEYS, str(tmp_path / "snapshot"))
    assert spark.read.parquet(str(tmp_path / "snapshot")).count() == got.count()


def test_publishing_from_csv_turns_bad_times_into_nulls(spark, tmp_path):
    tables = make_tables(
        spark, patients=[{"subject_id": 1}],
        admissions=[{"subject_id": 1, "hadm_id": 10, "admittime": "2150-01-01 10:00:00.250000",
                     "dischtime": "2150-01-03 10:00:00"}],
        d_labitems=[{"itemid": 7, "label": "Test"}],
        labevents=[{"labevent_id": 1, "subject_id": 1, "hadm_id": 10, "itemid": 7, "charttime": ts("2150-01-01 12:00:00")}],
        icustays=[{"subject_id": 1, "hadm_id": 10, "stay_id": 5, "intime": ts("2150-01-01 12:00:00"), "los": 1.0}])
    bad = {"labevents": "charttime", "icustays": "intime"}
    for name, contract in CONTRACTS.items():
        table = tables[name]
        if name in bad:
            table = table.withColumn(bad[name], F.lit("not-a-date"))
        write_csv(table.coalesce(1), str(tmp_path / "staged" / name))
        part, = (tmp_path / "staged" / name).glob("part-*.csv")
        target = tmp_path / "tree" / contract.folder / f"{name}.csv"
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(part.read_bytes())
    for parsed in (True, False):
        out = tmp_path / str(parsed)
        publish_reports(spark, scan_dataset(spark, str(tmp_path / "tree"), parse_times=parsed),
                        str(out / "public"), str(out / "private"))
        assert read_written_csv(spark, str(out / "public" / "lab_summary")).first()["last_charttime"] is None
        assert read_written_csv(spark, str(out / "private" / "icu_utilization")).first()["intime"] is None


def test_written_times_keep_their_fraction(spark, tmp_path):
    rows = spark.createDataFrame([(ts("2150-01-01 10:00:00.250000"),), (ts("2150-01-01 10:00:00"),)],
                                 "t timestamp_ntz")
    assert write_csv(rows, str(tmp_path / "t")) == 2
    assert {r.t for r in read_written_csv(spark, str(tmp_path / "t")).collect()} == {
        "2150-01-01 10:00:00.25", "2150-01-01 10:00:00"}


def test_a_line_feed_after_a_time_is_rejected(spark):
    row = spark.createDataFrame([("2150-01-01 10:00:00", "2150-01-01 10:00:00\n")], "a string, b string")
    assert row.select(parse_timestamp("a").isNotNull(), parse_timestamp("b").isNull()).first() == (True, True)


@pytest.mark.parametrize("stays, total", [((1.0049999,), 1.0), ((2.515972222222222, 0.8090277777777778), 3.33)])
def test_icu_days_are_rounded_once(spark, stays, total):
    tables = make_tables(spark, admissions=[{"subject_id": 1, "hadm_id": 10}],
                         icustays=[{"hadm_id": 10, "stay_id": i, "los": los} for i, los in enumerate(stays)])
    assert views.admission_icu_flags(tables).first()["total_icu_los_days"] == total


def test_fractional_bins_hold_exact_multiples(spark):
    stays = spark.createDataFrame([(0.3,), (0.29,)], "los_days double")
    assert {r.los_bin for r in dashboard.los_histogram(stays, 0.1).collect()} == {2, 3}


def test_jobs_take_their_parameters(spark):
    root = data_root("sf0.01")
    assert jobs.top_diagnoses(spark, root, k=3).count() == 3
    assert jobs.top_labs_by_volume(spark, root, k=4).count() == 4
    assert jobs.top_labs_by_abnormal(spark, root, k=2).count() == 2
    assert jobs.top_diagnoses_per_version(spark, root, k=1).count() >= 2
    assert jobs.quality_monitor(spark, root, names=["orphan_lab_itemid"]).count() == 1
    assert jobs.los_histogram(spark, root, width=2.0).count() < jobs.los_histogram(spark, root).count()
    assert jobs.diagnosis_pair_counts(spark, root, min_admissions=50).count() \
        < jobs.diagnosis_pair_counts(spark, root).count()
    assert jobs.search_diagnoses(spark, root, version=9, text="FRACTURE").where("icd_version != 9").count() == 0


def test_search_ignores_case_of_accented_letters(spark):
    profile = spark.createDataFrame(
        [("H81", 10, "Ménière disease", 1, 1, 1)],
        "icd_code string, icd_version int, long_title string, diagnosis_rows long, "
        "distinct_admissions long, distinct_patients long")
    assert dashboard.search_diagnoses(profile, 10, "MÉNIÈRE").count() == 1
