"""Approximate statistics that stay cheap at any scale, and an exact stratified sample.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries: both are fixed-size per group and merge map-side, so a test or
type holding a large share of rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_patients_per_item(labevents: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return labevents.groupBy("itemid").agg(
        F.approx_count_distinct("subject_id", rsd).alias("approx_patients"))


def approx_los_quantiles(summary: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile length of stay per admission type."""
    g = summary.filter(F.col("los_days").isNotNull()).groupBy("admission_type").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("los_days", [0.5, 0.9], accuracy).alias("q"))
    return g.select("admission_type", "n_values", F.col("q")[0].alias("p50_los_days"),
                    F.col("q")[1].alias("p90_los_days"))


def approx_lab_value_median(labevents: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median numeric result per lab test."""
    g = labevents.filter(F.col("valuenum").isNotNull()).groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("valuenum", 0.5, accuracy).alias("approx_median"))
    return g.select("itemid", "n_values", "approx_median")


def approx_heavy_hitter_codes(diagnoses: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes holding at least ``share`` of the coded diagnosis rows.

    One pass counts rows per code with map-side combining (each partition
    sends one row per code it holds); the total comes from those counts, so
    the rows are read once.  The counts reported are exact, which is within
    any approximation bound.
    """
    counts = (diagnoses.filter(F.col("icd_code").isNotNull())
                       .groupBy("icd_code", "icd_version")
                       .agg(F.count(F.lit(1)).alias("estimated_rows")))
    total = counts.select(F.sum("estimated_rows")).scalar()
    return counts.filter(F.col("estimated_rows") >= total * F.lit(share))


HASH_BITS = 52
HISTOGRAM_BITS = 12


def stratified_admission_sample(admissions: DataFrame, fraction: float = 0.1,
                                seed: int = 42) -> DataFrame:
    """A reproducible sample holding a fixed fraction of the admissions of each type.

    Each type (null is its own type) keeps the ``round(fraction * n)`` of its
    n distinct hadm_ids with the smallest seeded hash, and all rows of those
    admissions, with ``sample_weight`` = n / kept.  The choice depends only
    on the ids and the seed, not on partitioning or file order.

    The cut is found without sorting a whole type in one task: hashes are
    counted in 4096 bins per type, the bin holding each type's cut is found
    from the bin counts, and only the admissions inside that one bin are
    ranked exactly.
    """
    mask = F.lit((1 << HASH_BITS) - 1)
    units = (admissions.select("admission_type", "hadm_id").distinct()
                       .withColumn("h", F.xxhash64(F.col("hadm_id"), F.lit(seed)).bitwiseAND(mask))
                       .withColumn("bin", F.shiftright(F.col("h"), HASH_BITS - HISTOGRAM_BITS)))
    bins = units.groupBy("admission_type", "bin").agg(F.count(F.lit(1)).alias("n_bin"))
    per_type = Window.partitionBy("admission_type")
    upto = per_type.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = (bins.withColumn("n", F.sum("n_bin").over(per_type))
                .withColumn("upto", F.sum("n_bin").over(upto)))
    bins = bins.withColumn("k", F.round(F.col("n") * F.lit(float(fraction))).cast("bigint"))
    # The bin where the running count first reaches k holds the cut; rows of
    # earlier bins are all kept, rows of later bins are all left out.
    cut = (bins.filter((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("n_bin") < F.col("k")))
               .select("admission_type", F.col("bin").alias("cut_bin"), "n", "k",
                       (F.col("k") - (F.col("upto") - F.col("n_bin"))).alias("need")))
    totals = bins.groupBy("admission_type").agg(F.first("n").alias("n"), F.first("k").alias("k"))
    on_type = units["admission_type"].eqNullSafe(cut["admission_type"])
    u = units.join(cut, on_type, "left").drop(cut["admission_type"])
    in_cut_bin = F.col("bin") == F.col("cut_bin")
    ranked = (u.filter(in_cut_bin)
               .withColumn("r", F.row_number().over(
                   Window.partitionBy("admission_type").orderBy("h", "hadm_id")))
               .filter(F.col("r") <= F.col("need")))
    below = u.filter(F.col("bin") < F.col("cut_bin"))
    chosen = below.select("admission_type", "hadm_id").unionByName(
        ranked.select("admission_type", "hadm_id"))
    weights = totals.select(F.col("admission_type").alias("__t"),
                            F.try_divide(F.col("n"), F.col("k")).alias("sample_weight"))
    chosen = chosen.join(weights, chosen["admission_type"].eqNullSafe(weights["__t"])).drop("__t")
    keys = chosen.select(F.col("admission_type").alias("__t"), F.col("hadm_id").alias("__h"),
                         "sample_weight")
    cond = (admissions["hadm_id"] == keys["__h"]) & \
        admissions["admission_type"].eqNullSafe(keys["__t"])
    return admissions.join(keys, cond, "inner").drop("__t", "__h")
