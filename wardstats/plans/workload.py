"""Workload of care units, for staffing and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions import duration_seconds, is_abnormal
from wardstats.operators.intervals import latest_covering


def unit_stays(transfers: DataFrame) -> DataFrame:
    """Stays in a care unit with a positive length, each transfer once."""
    return (transfers.select("transfer_id", "subject_id", "careunit", "intime", "outtime")
            .filter(F.col("careunit").isNotNull() & (F.col("intime") < F.col("outtime")))
            .dropDuplicates(["transfer_id"]))


def lab_demand_by_careunit(labevents: DataFrame, transfers: DataFrame) -> DataFrame:
    """Lab results per care unit, counted where the patient was when the sample was drawn.

    A result belongs to the patient's stay that covers its draw time,
    whatever admission number either carries; of overlapping stays, to the
    one that began last.  Results outside every stay form a row without a
    unit.  Results and transfers delivered twice count once, so ``results``
    sum to the number of distinct results.
    """
    stays = unit_stays(transfers)
    labs = labevents.select("labevent_id", "subject_id", "charttime", is_abnormal("flag").alias("abnormal"))
    placed = latest_covering(labs, "labevent_id", ["subject_id"], "charttime", stays,
                             "intime", "outtime", "transfer_id", ["careunit"])
    demand = placed.groupBy("careunit").agg(
        F.count(F.lit(1)).alias("results"), F.count_distinct("subject_id").alias("patients"),
        F.count_if("abnormal").alias("abnormal_results"))
    # Whole seconds and fractions are summed as decimals, in any order.
    presence = stays.groupBy("careunit").agg(
        (F.sum(duration_seconds("intime", "outtime")).cast("double") / 86400).alias("patient_days"))
    both = demand.unionByName(presence, allowMissingColumns=True).groupBy("careunit").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("results", "patients", "abnormal_results")],
        F.sum("patient_days").alias("patient_days"))
    return both.withColumn("results_per_patient_day", F.col("results") / F.col("patient_days"))
