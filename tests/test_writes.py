"""Jobs that must write: typed admissions with quarantine, deduplicated labs,
orphan quarantine, and SQL views that read the current tables."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import data_root
from wardstats.functions import parse_timestamp
from wardstats.plans import quality, views
from wardstats.sources import Tables


def test_conformed_admissions_and_quarantine(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root("odd"), "admissions.parquet"))
    typed = quality.write_conformed_admissions(raw, str(tmp_path))
    assert typed.count() == raw.count()
    assert dict(typed.dtypes)["dischtime"] == "timestamp_ntz"
    bad = F.lit(False)
    for c in ("admittime", "dischtime", "deathtime"):
        bad = bad | (F.col(c).isNotNull() & parse_timestamp(c).isNull())
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantined.count() == raw.filter(bad).count() > 0
    assert quarantined.columns == raw.columns


def test_dedup_labevents_written_once_per_result(spark, tmp_path):
    labs = spark.read.parquet(os.path.join(data_root("odd"), "labevents.parquet"))
    out = quality.write_dedup_labevents(labs, str(tmp_path))
    assert out.count() == labs.select("labevent_id").distinct().count()
    assert spark.read.parquet(str(tmp_path / "labevents")).count() == out.count()


def test_orphan_rows_quarantined_by_relation(spark, tmp_path):
    t = Tables(spark, data_root("odd"))
    quality.write_orphan_quarantine(t, str(tmp_path))
    q = spark.read.parquet(str(tmp_path / "quarantine"))
    per_relation = {r[0]: r[1] for r in q.groupBy("relation").count().collect()}
    expected = {r[0]: r[1] for r in quality.orphan_records(t).groupBy("relation")
                .agg(F.sum("orphan_rows")).collect()}
    assert per_relation == expected


def test_views_read_current_tables_and_registering_twice_replaces_them(spark, tmp_path):
    src = data_root("sf0.001")
    for name in views.SOURCE_TABLES:
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")),
                       tmp_path / f"{name}.parquet")
    relations = views.parquet_relations(str(tmp_path))
    first = {r[0]: r[1] for r in
             views.register_analytics_views(spark, relations, "ward_test").collect()}
    assert len(first) == 9
    again = {r[0]: r[1] for r in
             views.register_analytics_views(spark, relations, "ward_test").collect()}
    assert again == first
    adm = pq.read_table(tmp_path / "admissions.parquet")
    pq.write_table(adm.slice(0, 10), tmp_path / "admissions.parquet")
    assert spark.table("ward_test.admission_length_of_stay").count() == 10
