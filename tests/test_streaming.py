"""Streaming jobs over a feed split into files, stopped and restarted midway.

Each final table is compared with the same result computed as a batch.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import data_root
from wardstats.functions import hour_start, is_abnormal
from wardstats.streaming import jobs as sj
from wardstats.streaming.sources import read_table_stream

PARTS = 4


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    """labevents of sf0.01 cut into four files in file order, half delivered at first."""
    src = pq.read_table(os.path.join(data_root("sf0.01"), "labevents.parquet"))
    staged = tmp_path_factory.mktemp("staged")
    size = -(-src.num_rows // PARTS)
    for i in range(PARTS):
        pq.write_table(src.slice(i * size, size), staged / f"labevents-{i:04d}.parquet")
    return staged


def deliver(staged, inbox, parts):
    for i in parts:
        name = f"labevents-{i:04d}.parquet"
        shutil.copyfile(staged / name, inbox / name)


def run_twice(spark, staged, tmp_path, start):
    """Deliver half the files, run, deliver the rest, restart from the checkpoint."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    deliver(staged, inbox, range(PARTS // 2))
    sj.finish(start(read_table_stream(spark, str(inbox), "labevents", max_files_per_trigger=1)))
    deliver(staged, inbox, range(PARTS // 2, PARTS))
    sj.finish(start(read_table_stream(spark, str(inbox), "labevents", max_files_per_trigger=1)))


def batch_labs(spark):
    return spark.read.parquet(os.path.join(data_root("sf0.01"), "labevents.parquet"))


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_hourly_counts_survive_a_restart(spark, feed, tmp_path):
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    run_twice(spark, feed, tmp_path, lambda s: sj.run_lab_hourly_counts(s, table, cp))
    expected = (batch_labs(spark).dropDuplicates(["labevent_id"])
                .groupBy("itemid", hour_start("charttime").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("lab_events"),
                     F.count_if(is_abnormal("flag")).alias("abnormal_count"),
                     F.count_if(F.col("valuenum").isNull()).alias("missing_value_count")))
    got = sj.read_result(spark, table, sj.HOURLY_COLUMNS, sj.HOURLY_KEYS)
    assert rows(got, sj.HOURLY_COLUMNS) == rows(expected, sj.HOURLY_COLUMNS)
    distinct_ids = batch_labs(spark).select("labevent_id").distinct().count()
    assert got.agg(F.sum("lab_events")).first()[0] == distinct_ids


def test_dedup_landing_holds_each_result_once(spark, feed, tmp_path):
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    run_twice(spark, feed, tmp_path, lambda s: sj.run_lab_dedup(s, table, cp))
    got = spark.read.parquet(table)
    expected = batch_labs(spark).dropDuplicates()
    cols = expected.columns
    assert got.count() == got.select("labevent_id").distinct().count()
    assert rows(got, cols) == rows(expected, cols)


def test_quality_monitor_survives_a_restart(spark, feed, tmp_path):
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    items = spark.read.parquet(os.path.join(data_root("sf0.01"), "d_labitems.parquet"))
    run_twice(spark, feed, tmp_path, lambda s: sj.run_lab_quality_monitor(s, items, table, cp))
    labs = batch_labs(spark).dropDuplicates(["labevent_id"])
    known = items.select("itemid").distinct().withColumn("k", F.lit(1))
    late = F.col("storetime") > F.col("charttime") + F.expr("INTERVAL 24 HOURS")
    expected = labs.join(known, "itemid", "left").groupBy(F.to_date("charttime").alias("day")).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("k").isNull()).alias("orphan_itemid_results"),
        F.count_if(F.col("valuenum").isNull()).alias("missing_valuenum_results"),
        F.count_if(F.col("hadm_id").isNull()).alias("no_admission_results"),
        F.count_if(late).alias("late_results"))
    got = sj.read_result(spark, table, sj.QUALITY_COLUMNS, sj.QUALITY_KEYS)
    assert rows(got, sj.QUALITY_COLUMNS) == rows(expected, sj.QUALITY_COLUMNS)


def test_admission_metrics_match_a_batch_count(spark):
    from wardstats import jobs
    root = data_root("odd")
    got = jobs.incremental_admission_metrics(spark, root)
    t = {n: spark.read.parquet(os.path.join(root, f"{n}.parquet"))
         for n in ("diagnoses_icd", "labevents", "icustays")}
    dx = t["diagnoses_icd"].dropDuplicates(["hadm_id", "seq_num"]).groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("diagnosis_count"))
    labs = t["labevents"].filter("hadm_id IS NOT NULL").dropDuplicates(["labevent_id"]) \
        .groupBy("hadm_id").agg(F.count(F.lit(1)).alias("lab_event_count"),
                                F.count_if(is_abnormal("flag")).alias("abnormal_lab_count"),
                                F.count_if(F.col("valuenum").isNull()).alias("missing_lab_value_count"))
    icu = t["icustays"].dropDuplicates(["stay_id"]).groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("icu_stay_count"),
        F.coalesce(F.sum("los"), F.lit(0.0)).alias("total_icu_los_days"))
    keys = dx.select("hadm_id").union(labs.select("hadm_id")).union(icu.select("hadm_id")) \
        .filter("hadm_id IS NOT NULL").distinct()
    expected = keys.join(dx, "hadm_id", "left").join(labs, "hadm_id", "left") \
        .join(icu, "hadm_id", "left").fillna(0)
    cols = list(sj.ADMISSION_METRIC_COLUMNS)
    a, e = rows(got, cols), rows(expected, cols)
    assert len(a) == len(e)
    for x, y in zip(a, e):
        assert x[:-1] == y[:-1] and abs(x[-1] - y[-1]) < 1e-9
