"""Deaths: fair comparison between wards, and contradictions in how they are recorded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions import fill_zero, parse_timestamp
from wardstats.operators.intervals import count_strictly_after

Tables = Mapping[str, DataFrame]


def admitting_wards(transfers: DataFrame) -> DataFrame:
    """The care unit of each admission's first transfer of type ``admit``."""
    first = F.struct("intime", "transfer_id")
    return (transfers.filter((F.col("eventtype") == "admit") & F.col("careunit").isNotNull()
                             & F.col("hadm_id").isNotNull())
            .groupBy("hadm_id").agg(F.min_by("careunit", first).alias("careunit")))


def adjusted_ward_mortality(t: Tables) -> DataFrame:
    """Observed and expected in-hospital deaths per admitting ward.

    An admission's expected risk is the death rate of its stratum (admission
    type, gender and ten-year age band) over all wards, so that wards with
    older or more urgent patients compare fairly.  Rows are those of the
    admission report: one per admission record and matching patient record.
    Missing values form strata and a ward of their own.
    """
    strata = ["admission_type", "gender", "age_band"]
    rows = (t["admissions"].select("subject_id", "hadm_id", "admission_type",
                                   fill_zero("hospital_expire_flag").alias("deaths"))
            .join(t["patients"].select("subject_id", "gender",
                                       F.floor(F.col("anchor_age") / 10).alias("age_band")),
                  "subject_id", "left")
            .join(admitting_wards(t["transfers"]), "hadm_id", "left"))
    # Everything below works on one row per ward and stratum.
    cells = rows.groupBy("careunit", *strata).agg(F.count(F.lit(1)).alias("rows"), F.sum("deaths").alias("deaths"))
    everywhere = Window.partitionBy(*strata)
    risk = F.sum("deaths").over(everywhere) / F.sum("rows").over(everywhere)
    wards = cells.withColumn("expected", F.col("rows") * risk).groupBy("careunit").agg(
        F.sum("rows").alias("admission_rows"), F.sum("deaths").alias("deaths"),
        F.sum("expected").alias("expected_deaths"))
    return wards.withColumn("observed_to_expected", F.try_divide(F.col("deaths"), F.col("expected_deaths")))


def death_record_conflicts(t: Tables) -> DataFrame:
    """Admissions whose death records contradict each other or later activity.

    One row per admission and kind of conflict, with the number of distinct
    admission records concerned: flagged without a time of death
    (``no_deathtime``) or the reverse (``not_flagged``), flagged but not
    discharged as dead or the reverse (``location``), a death outside the
    stay (``outside_stay``), and another date of death on the patient
    (``dod``).  ``later_admission`` and ``later_lab`` count the patient's
    other admissions and lab results after the death.  Missing values never
    compare as before, after or equal.
    """
    parse = lambda c: parse_timestamp(F.col(c).cast("string"))
    dods = (t["patients"].filter(F.col("dod").isNotNull()).groupBy("subject_id")
            .agg(F.min("dod").alias("first_dod"), F.max("dod").alias("last_dod")))
    records = (t["admissions"].distinct().join(dods, "subject_id", "left").select(
        "hadm_id", "subject_id", "first_dod", "last_dod", parse("admittime").alias("admitted"),
        parse("dischtime").alias("discharged"), parse("deathtime").alias("died"),
        F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False)).alias("flagged"),
        F.coalesce(F.col("discharge_location") == "DIED", F.lit(False)).alias("left_dead")))
    day = F.to_date("died")
    kinds = {
        "no_deathtime": F.col("flagged") & F.col("died").isNull(),
        "not_flagged": ~F.col("flagged") & F.col("died").isNotNull(),
        "location": F.col("flagged") != F.col("left_dead"),
        "outside_stay": (F.col("died") < F.col("admitted")) | (F.col("died") > F.col("discharged")),
        "dod": (F.col("first_dod") != day) | (F.col("last_dod") != day),
    }
    counts = records.groupBy("hadm_id").agg(*[F.count_if(rule).alias(name) for name, rule in kinds.items()])
    within = counts.select("hadm_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("conflict"), F.col(name).alias("records")) for name in kinds])))

    deaths = (records.filter(F.col("died").isNotNull() & F.col("subject_id").isNotNull())
              .groupBy("hadm_id", "subject_id").agg(F.min("died").alias("at")))
    after = within.unionByName(_later_admissions(records, deaths)).unionByName(_later_labs(t["labevents"], deaths))
    return after.filter(F.col("records") > 0)


def _later_labs(labevents: DataFrame, deaths: DataFrame) -> DataFrame:
    """Lab results of the patient drawn after the death, each result once."""
    labs = (labevents.select("labevent_id", "subject_id", F.col("charttime").alias("at"))
            .join(deaths.select("subject_id").distinct(), "subject_id", "left_semi").dropDuplicates(["labevent_id"]))
    return (count_strictly_after(deaths, labs, ["subject_id"], "at").groupBy("hadm_id")
            .agg(F.lit("later_lab").alias("conflict"), F.sum("later").alias("records")))


def _later_admissions(records: DataFrame, deaths: DataFrame) -> DataFrame:
    """Other admissions of the patient that begin after the death, each number once."""
    # An admission begins after a death if the latest of its records does.
    begun = (records.filter(F.col("admitted").isNotNull() & F.col("subject_id").isNotNull())
             .groupBy("subject_id", "hadm_id").agg(F.max("admitted").alias("at")))
    own = begun.select("subject_id", "hadm_id", F.col("at").alias("own_start"))
    owners = deaths.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("owners"))
    asked = deaths.join(owners, "hadm_id")
    one = count_strictly_after(asked.filter("owners = 1").select("hadm_id", "subject_id", "at"),
                               begun, ["subject_id"], "at")
    itself = F.when(F.col("own_start") > F.col("at"), 1).otherwise(0)
    one = (one.join(own, ["subject_id", "hadm_id"], "left")
              .select("hadm_id", (F.col("later") - itself).alias("records")))
    # A number recorded for several patients may find one admission through each of them.
    several = (asked.filter("owners > 1").select(F.col("hadm_id").alias("of"), "subject_id", F.col("at").alias("died"))
               .join(begun, "subject_id").filter("hadm_id != of and at > died")
               .groupBy(F.col("of").alias("hadm_id")).agg(F.count_distinct("hadm_id").alias("records")))
    return one.unionByName(several).select("hadm_id", F.lit("later_admission").alias("conflict"), "records")
