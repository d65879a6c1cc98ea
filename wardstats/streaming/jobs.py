"""Continuous jobs on the lab, diagnosis and ICU feeds.

Every job reads its feed as a file stream with a fixed schema, removes
re-delivered rows with keyed deduplication state (kept in the checkpoint,
spread over executors by key, and never expired because a copy may arrive
days late), and records progress in a checkpoint so that a restart neither
loses nor double counts rows.  ``run_*`` functions start a query; with
``once=True`` they process what is available and return when done.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstats.functions import hour_start, is_abnormal
from wardstats.operators.aggregates import exact_sum, sum_or_zero
from wardstats.streaming.sinks import read_latest, write_changes

LATE_HOURS = 24


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def lab_hourly_counts(labs: DataFrame) -> DataFrame:
    """Running hourly volume per test over distinct results."""
    return (labs.dropDuplicates(["labevent_id"])
                .groupBy("itemid", hour_start("charttime").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("lab_events"),
                     F.count_if(is_abnormal("flag")).alias("abnormal_count"),
                     F.count_if(F.col("valuenum").isNull()).alias("missing_value_count")))


HOURLY_KEYS = ("itemid", "hour_start")
HOURLY_COLUMNS = ("itemid", "hour_start", "lab_events", "abnormal_count", "missing_value_count")


def run_lab_hourly_counts(labs: DataFrame, table_path: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Store changed hourly counts in ``table_path``; ``read_result`` gives the current ones."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table_path, batch_id)
    writer = lab_hourly_counts(labs).writeStream.outputMode("update").foreachBatch(store)
    return _start(writer, checkpoint, once)


def lab_quality_daily(labs: DataFrame, d_labitems: DataFrame,
                      late_hours: int = LATE_HOURS) -> DataFrame:
    """Running daily quality counts over distinct results.

    The lab dictionary is a static side of a stream-static join; adaptive
    execution broadcasts it when its measured size allows.
    """
    known = d_labitems.select("itemid").distinct().withColumn("__known", F.lit(True))
    late = F.col("storetime") > F.col("charttime") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    return (labs.dropDuplicates(["labevent_id"])
                .join(known, on="itemid", how="left")
                .groupBy(F.to_date("charttime").alias("day"))
                .agg(F.count(F.lit(1)).alias("results"),
                     F.count_if(F.col("__known").isNull()).alias("orphan_itemid_results"),
                     F.count_if(F.col("valuenum").isNull()).alias("missing_valuenum_results"),
                     F.count_if(F.col("hadm_id").isNull()).alias("no_admission_results"),
                     F.count_if(late).alias("late_results")))


QUALITY_KEYS = ("day",)
QUALITY_COLUMNS = ("day", "results", "orphan_itemid_results", "missing_valuenum_results",
                   "no_admission_results", "late_results")


def run_lab_quality_monitor(labs: DataFrame, d_labitems: DataFrame, table_path: str,
                            checkpoint: str, once: bool = True) -> StreamingQuery:
    def store(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table_path, batch_id)
    writer = lab_quality_daily(labs, d_labitems).writeStream.outputMode("update").foreachBatch(store)
    return _start(writer, checkpoint, once)


def run_lab_dedup(labs: DataFrame, table_path: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Append each result once to the Parquet table at ``table_path``.

    The file sink commits each batch with the checkpoint, so a restart
    neither repeats nor skips results.
    """
    writer = (labs.dropDuplicates(["labevent_id"]).writeStream.outputMode("append")
                  .format("parquet").option("path", table_path))
    return _start(writer, checkpoint, once)


def admission_child_metrics(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Running per-admission diagnosis, lab and ICU counts from three child feeds.

    Each feed is mapped onto one shape keyed by (kind, natural key), so one
    deduplication state covers all three and one aggregation sums them.
    """
    zero = F.lit(0).cast("bigint")
    dx = feeds["diagnoses_icd"].select(
        "hadm_id", F.lit("dx").alias("kind"),
        F.concat_ws(":", F.col("hadm_id").cast("string"), F.col("seq_num").cast("string")).alias("key"),
        F.lit(1).cast("bigint").alias("dx"), zero.alias("lab"), zero.alias("abn"),
        zero.alias("miss"), zero.alias("icu"), F.lit(None).cast("double").alias("los"))
    lab = feeds["labevents"].select(
        "hadm_id", F.lit("lab").alias("kind"), F.col("labevent_id").cast("string").alias("key"),
        zero.alias("dx"), F.lit(1).cast("bigint").alias("lab"),
        is_abnormal("flag").cast("bigint").alias("abn"),
        F.col("valuenum").isNull().cast("bigint").alias("miss"), zero.alias("icu"),
        F.lit(None).cast("double").alias("los"))
    icu = feeds["icustays"].select(
        "hadm_id", F.lit("icu").alias("kind"), F.col("stay_id").cast("string").alias("key"),
        zero.alias("dx"), zero.alias("lab"), zero.alias("abn"), zero.alias("miss"),
        F.lit(1).cast("bigint").alias("icu"), F.col("los").cast("double").alias("los"))
    rows = dx.unionByName(lab).unionByName(icu).filter(F.col("hadm_id").isNotNull())
    return (rows.dropDuplicates(["kind", "key"]).groupBy("hadm_id").agg(
        sum_or_zero("dx").alias("diagnosis_count"), sum_or_zero("lab").alias("lab_event_count"),
        sum_or_zero("abn").alias("abnormal_lab_count"),
        sum_or_zero("miss").alias("missing_lab_value_count"),
        sum_or_zero("icu").alias("icu_stay_count"),
        F.coalesce(exact_sum("los"), F.lit(0.0)).alias("total_icu_los_days")))


ADMISSION_METRIC_KEYS = ("hadm_id",)
ADMISSION_METRIC_COLUMNS = ("hadm_id", "diagnosis_count", "lab_event_count", "abnormal_lab_count",
                            "missing_lab_value_count", "icu_stay_count", "total_icu_los_days")


def run_admission_metrics(feeds: Mapping[str, DataFrame], table_path: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Store changed per-admission metrics in ``table_path``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table_path, batch_id)
    writer = admission_child_metrics(feeds).writeStream.outputMode("update").foreachBatch(store)
    return _start(writer, checkpoint, once)


def finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_result(spark: SparkSession, path: str, columns, keys=()) -> DataFrame:
    """The table a job keeps: its current rows per key, or all rows if it only appends."""
    return (read_latest(spark, path, keys) if keys else spark.read.parquet(path)).select(*columns)
