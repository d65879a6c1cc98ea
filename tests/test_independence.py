"""Results do not depend on the session time zone or partition counts, and the
plans stay inside the JVM (no Python evaluation) except where documented."""

import pytest

from tests.compare import data_root
from wardstats import jobs

TIME_SENSITIVE = ["admissions_summary", "admission_length_of_stay", "readmissions_30d",
                  "care_episodes", "careunit_daily_census", "admissions_per_month",
                  "lab_turnaround_times", "icu_bounceback_72h", "patient_utilization"]


def collect(spark, name, root):
    return sorted(map(repr, getattr(jobs, name)(spark, root).collect()))


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_same_rows_in_any_time_zone_and_partitioning(spark, name):
    root = data_root("odd")
    base = collect(spark, name, root)
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = collect(spark, name, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert base == other


# Jobs allowed to run Python: the model pipelines.
PYTHON_ALLOWED = {"mortality_risk_model", "long_stay_risk_model"}
# Jobs that write or stream; their plans are checked through their parts elsewhere.
SIDE_EFFECTS = {"publish_reports", "register_analytics_views", "dedup_labevents",
                "conform_admissions", "orphan_records", "stream_lab_hourly_counts",
                "stream_lab_quality_monitor", "stream_dedup_labevents",
                "incremental_admission_metrics"}


def test_no_python_evaluation_in_plans(spark):
    root = data_root("sf0.001")
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == "wardstats.jobs"]
    checked = 0
    for name in names:
        if name in PYTHON_ALLOWED | SIDE_EFFECTS:
            continue
        plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                       "MapInPandas", "PythonUDF"):
            assert marker not in plan, (name, marker)
        checked += 1
    assert checked >= 55
