"""Public reports that single nobody out.

A report row that describes few patients is withheld.  If that leaves exactly
one row withheld in a report, totals published elsewhere would give it away
by subtraction, so the next smallest rows are withheld with it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.operators.ordering import stack_results
from wardstats.operators.relational import lookup_join
from wardstats.plans import reports
from wardstats.plans.publish import check_roots
from wardstats.session import checkpoint_root
from wardstats.sources.csv_io import write_csv

Tables = Mapping[str, DataFrame]

MIN_PATIENTS = 10

# Columns that name a row of any report, with their types.
KEYS = {"admission_type": "string", "icd_code": "string", "icd_version": "int", "itemid": "bigint"}


def reports_with_patients(t: Tables) -> dict[str, DataFrame]:
    """The four grouped reports with the column ``patients``: distinct patients behind each row."""
    summary, icu = reports.admissions_summary(t), reports.icu_utilization(t)

    def count(report: DataFrame, rows: DataFrame) -> DataFrame:
        people = rows.groupBy("admission_type").agg(F.count_distinct("subject_id").alias("patients"))
        return lookup_join(report, people, "admission_type", null_safe=True)

    return {
        "admission_outcomes_summary": count(reports.admission_outcomes_summary(summary), summary),
        "icu_utilization_summary": count(reports.icu_utilization_summary(icu), icu),
        "diagnosis_profile": reports.diagnosis_profile(t).withColumn("patients", F.col("distinct_patients")),
        "lab_summary": reports.lab_summary(t).withColumn("patients", F.col("distinct_patients")),
    }


def mark_released(report: DataFrame, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """Add ``released``: 1 for rows that may be published, else 0.

    ``report`` is read several times, so it should be stored or cached.
    """
    small = F.col("patients") < min_patients
    withheld = report.select(F.count_if(small)).scalar()
    next_fewest = report.select(F.min(F.when(~small, F.col("patients")))).scalar()
    hidden = small | ((withheld == 1) & (F.col("patients") == next_fewest))
    return report.withColumn("released", F.when(hidden, 0).otherwise(1))


def disclosure_safe_reports(t: Tables, public_root: str, private_root: str,
                            min_patients: int = MIN_PATIENTS) -> DataFrame:
    """Write the released rows of each report publicly, and privately which rows those are.

    Returns the private list: one row per report row with its key, its number
    of patients and whether it was released.
    """
    check_roots(public_root, private_root)
    spark = t["patients"].sparkSession
    checkpoint_root(spark)
    listed = []
    for name, report in reports_with_patients(t).items():
        marked = mark_released(report.checkpoint(), min_patients)
        write_csv(marked.filter("released = 1").drop("patients", "released"), f"{public_root}/{name}")
        listed.append(marked.select(
            F.lit(name).alias("table_name"),
            *[(F.col(k) if k in marked.columns else F.lit(None)).cast(kind).alias(k) for k, kind in KEYS.items()],
            "patients", "released"))
    target = f"{private_root}/released_rows"
    stack_results(listed).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
