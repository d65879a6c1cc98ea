"""Datasets behind the six dashboard pages, and summaries built on the reports.

Each function takes already-built report tables (the admission fact table,
the ICU table, the profiles or the KPI rows) so a dashboard refresh reads
each report once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions import is_abnormal, percent, round_scaled
from wardstats.operators.aggregates import sum_or_zero
from wardstats.operators.ordering import rank_within, sort_report, top_k
from wardstats.plans.reports import outcome_measures, with_outcome_rates

OVERVIEW_METRICS = ("patients", "admissions", "icu_stays", "diagnosis_rows", "lab_events",
                    "mortality_rate_pct", "median_los_days", "long_los_rate_pct")
OUTCOME_METRICS = ("hospital_death_admissions", "mortality_rate_pct", "median_los_days",
                   "long_los_admissions")


def kpi_cards(kpis: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row holding the named KPI values as columns."""
    wide = kpis.groupBy().pivot("metric", list(metrics)).agg(F.first("value"))
    return wide.select(*[F.col(m).cast("double").alias(m) for m in metrics])


def overview_cards(kpis: DataFrame) -> DataFrame:
    return kpi_cards(kpis, OVERVIEW_METRICS)


def outcome_cards(kpis: DataFrame) -> DataFrame:
    return kpi_cards(kpis, OUTCOME_METRICS)


def admissions_by_dimension(summary: DataFrame,
                            dims: Sequence[str] = ("admission_type", "race", "insurance"),
                            ) -> DataFrame:
    """Distinct admissions per value of each dimension, stacked.

    One grouping-sets aggregation reads the fact table once for all
    dimensions; ``grouping_id`` tells which dimension a row belongs to, so a
    null value stays distinct from the other dimensions' rows.
    """
    return dimension_rollup(summary, dims, [F.count_distinct("hadm_id").alias("admissions")])


def dimension_rollup(summary: DataFrame, dims: Sequence[str], aggs) -> DataFrame:
    """Aggregate per value of each dimension in one grouping-sets pass.

    ``grouping_id`` tells which dimension a row belongs to, so a null value
    of one dimension stays apart from the other dimensions' rows.
    """
    dims = list(dims)
    n = len(dims)
    out = summary.groupingSets([[d] for d in dims], *dims).agg(
        F.grouping_id(*dims).alias("__gid"), *aggs)
    name_expr = F.lit(None).cast("string")
    value_expr = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        # Bit j of grouping_id is set when dims[j] is aggregated away.
        mask = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        name_expr = F.when(F.col("__gid") == mask, F.lit(d)).otherwise(name_expr)
        value_expr = F.when(F.col("__gid") == mask, F.col(d).cast("string")).otherwise(value_expr)
    agg_names = [c for c in out.columns if c not in dims and c != "__gid"]
    return out.select(name_expr.alias("dimension"), value_expr.alias("dimension_value"),
                      *agg_names)


OUTCOME_DIMENSIONS = ("admission_type", "admission_location", "insurance", "language",
                      "marital_status", "race")


def outcomes_by_dimension(summary: DataFrame, dims: Sequence[str] = OUTCOME_DIMENSIONS) -> DataFrame:
    """Admissions, deaths, long stays, ICU use and three rates per value of each dimension."""
    out = dimension_rollup(summary, dims, outcome_measures())
    return with_outcome_rates(out).select(
        "dimension", "dimension_value", "admissions", "hospital_death_admissions",
        "long_los_admissions", "icu_admissions", "mortality_rate_pct", "long_los_rate_pct",
        "icu_admission_rate_pct")


def los_histogram(summary: DataFrame, width: float = 1.0) -> DataFrame:
    """Admission records per length-of-stay bin; unknown stays form the null bin."""
    # Stays have two decimals; whole hundredths keep exact multiples in their bin.
    bin_expr = F.floor(F.rint(F.col("los_days") * 100) / F.lit(round(width * 100, 6))).cast("bigint")
    out = summary.groupBy(bin_expr.alias("los_bin")).agg(
        F.count(F.lit(1)).alias("admissions"))
    return sort_report(out, ["los_bin"])


def outcomes_by_type(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("admission_type", "admissions", "hospital_death_admissions",
                           "median_los_days", "mortality_rate_pct", "long_los_rate_pct",
                           "icu_admission_rate_pct")


def icu_cards(t, summary: DataFrame, icu: DataFrame) -> DataFrame:
    """ICU stays, admissions with ICU use, total and median ICU days in one row."""
    days = icu.select(F.struct(
        # whole hundredths keep the total exact and independent of order
        (sum_or_zero(F.rint(F.col("icu_los_days") * 100).cast("bigint")) / F.lit(100.0))
        .alias("total"),
        round_scaled(F.median("icu_los_days")).alias("median"))).scalar()
    return summary.sparkSession.range(1).select(
        t["icustays"].select(F.count(F.lit(1))).scalar().alias("icu_stays"),
        summary.select(sum_or_zero("icu_flag").cast("bigint")).scalar().alias("icu_admissions"),
        days.getField("total").alias("total_icu_los_days"),
        days.getField("median").alias("median_icu_los_days"))


def icu_by_type(icu_summary: DataFrame) -> DataFrame:
    return icu_summary.select("admission_type", "icu_stays", "distinct_admissions",
                              "median_icu_los_days", "average_icu_los_days",
                              "hospital_death_admissions", "icu_mortality_rate_pct")


PROFILE_COLUMNS = ("icd_code", "icd_version", "long_title", "diagnosis_rows",
                   "distinct_admissions", "distinct_patients")


def top_diagnoses(profile: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_k(profile, [("distinct_admissions", "desc"), ("diagnosis_rows", "desc"),
                             "icd_code", "icd_version"], k)
    return ranked.select("rank", *PROFILE_COLUMNS)


def search_diagnoses(profile: DataFrame, version: int = 10, text: str = "fracture") -> DataFrame:
    """Profile rows of one code version whose title contains ``text``, case ignored."""
    cond = (F.col("icd_version") == F.lit(version)) & \
        F.lower(F.col("long_title")).contains(F.lower(F.lit(text)))
    return profile.filter(cond).select(*PROFILE_COLUMNS)


def top_diagnoses_per_version(profile: DataFrame, k: int = 10) -> DataFrame:
    """Codes ranked by distinct admissions within each version; ties at the cut kept."""
    ranked = rank_within(profile.filter(F.col("icd_code").isNotNull()), ["icd_version"],
                         "distinct_admissions", k)
    return ranked.select("icd_version", "icd_code", "rank", "long_title", "distinct_admissions",
                         "diagnosis_rows")


def lab_cards(lab: DataFrame) -> DataFrame:
    s = lab.agg(sum_or_zero("lab_event_count").cast("bigint").alias("lab_events"),
                sum_or_zero("abnormal_count").cast("bigint").alias("abnormal_lab_count"),
                sum_or_zero("missing_numeric_value_count").cast("bigint")
                .alias("missing_numeric_value_count"))
    return s.withColumn("missing_numeric_value_rate_pct",
                        percent("missing_numeric_value_count", "lab_events"))


def top_labs_by_volume(lab: DataFrame, k: int = 15) -> DataFrame:
    return top_k(lab, [("lab_event_count", "desc"), "itemid"], k).select(
        "rank", "itemid", "label", "lab_event_count")


def top_labs_by_abnormal(lab: DataFrame, k: int = 15) -> DataFrame:
    return top_k(lab, [("abnormal_count", "desc"), "itemid"], k).select(
        "rank", "itemid", "label", "abnormal_count", "abnormal_rate_pct")


def lab_quality_table(lab: DataFrame) -> DataFrame:
    return lab.select("itemid", "label", "fluid", "category", "lab_event_count",
                      "abnormal_rate_pct", "missing_numeric_value_rate_pct")


def quality_cards(checks: DataFrame) -> DataFrame:
    return checks.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "PASS").alias("passed_checks"),
        F.count_if(F.col("status") == "WARN").alias("warning_checks"),
        sum_or_zero("issue_count").cast("bigint").alias("total_issues"))


def quality_monitor(checks: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    out = checks if names is None else checks.filter(F.col("check_name").isin(list(names)))
    return out.select("check_name", "table_name", "status", "issue_count", "details")


def lab_category_rollup(labevents: DataFrame, d_labitems: DataFrame) -> DataFrame:
    """Lab volume, abnormal and missing results per (category, fluid), per category and overall.

    Labs are counted per itemid first; the dictionary join and the rollup
    then work on one row per test.
    """
    per_item = labevents.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_abnormal("flag")).alias("ab"),
        F.count_if(F.col("valuenum").isNull()).alias("miss"))
    items = d_labitems.select("itemid", "category", "fluid")
    j = per_item.join(items, on="itemid", how="left")
    r = j.rollup("category", "fluid").agg(
        F.grouping_id("category", "fluid").alias("__gid"),
        sum_or_zero("n").cast("bigint").alias("lab_events"),
        sum_or_zero("ab").cast("bigint").alias("abnormal_count"),
        sum_or_zero("miss").cast("bigint").alias("missing_numeric_value_count"))
    level = (F.when(F.col("__gid") == 0, F.lit("detail"))
              .when(F.col("__gid") == 1, F.lit("category")).otherwise(F.lit("total")))
    return r.select(level.alias("level"), "category", "fluid", "lab_events", "abnormal_count",
                    "missing_numeric_value_count",
                    percent("abnormal_count", "lab_events").alias("abnormal_rate_pct"))


def los_percentiles_by_type(summary: DataFrame) -> DataFrame:
    """Exact 10th to 90th length-of-stay percentiles per admission type (interpolated)."""
    qs = [0.10, 0.25, 0.50, 0.75, 0.90]
    g = (summary.filter(F.col("los_days").isNotNull())
                .groupBy("admission_type", "los_days").agg(F.count(F.lit(1)).alias("w")))
    # One exact percentile aggregate over (value, frequency) pairs: the buffer
    # holds distinct stay lengths, not rows.
    out = g.groupBy("admission_type").agg(
        sum_or_zero("w").cast("bigint").alias("n_values"),
        F.percentile(F.col("los_days"), F.lit(qs), F.col("w")).alias("p"))
    return out.select("admission_type", "n_values",
                      *[F.col("p")[i].alias(f"p{int(q * 100)}_los_days")
                        for i, q in enumerate(qs)])


def admissions_per_month(summary: DataFrame) -> DataFrame:
    """Admissions, deaths, median stay and long-stay rate per month of admission."""
    month = F.trunc(F.to_date(F.col("admittime")), "month")
    g = summary.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("admission_rows"),
        F.count_distinct("hadm_id").alias("admissions"),
        sum_or_zero("mortality_flag").cast("bigint").alias("hospital_death_admissions"),
        round_scaled(F.median("los_days")).alias("median_los_days"),
        sum_or_zero("long_los_flag").cast("bigint").alias("__long"))
    out = g.withColumn("long_los_rate_pct", percent("__long", "admission_rows")).drop("__long")
    return sort_report(out, ["month"])

